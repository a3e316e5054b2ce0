"""Byte-level BPE encoding and decoding of whole texts.

A text is cut by the split pattern and each piece is merged on its own.  A
segment tree over the byte positions of a piece holds, in every node, the
leftmost smallest pair rank below it.  The root names the next merge, and a
merge changes only the leaves of the live neighbours and their paths to the
root.  Short pieces are merged many at a time: their trees are rows of one
array and every step advances all of them.

Encoding follows the published rule of rank files: a piece that is itself a
token becomes that token; otherwise the pair of lowest rank is merged first,
the leftmost of equal ones.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossrate.llm.texts import chunks

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NONE = np.int64(2**62)
# Longer pieces are merged one by one: stepping a few huge rows together gains nothing.
LONG_PIECE = 128
# Characters encoded together, and pieces kept for later texts: both bound a worker's memory.
ENCODED_CHARS, CACHED_PIECES = 500_000, 200_000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (lines of base64 token and rank), ordered by rank.  The file must be readable here."""
    with open(path, "rb") as lines:
        ranked = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(ranked)
    for token, rank in ranked:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class BytePairCodec:
    """Encodes texts to token ids and ids back to bytes."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.split = regex.compile(pattern).findall
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.pairs = {(left << 32) | right: rank
                      for token, rank in self.ranks.items() for cut in range(1, len(token))
                      if (left := self.ranks.get(token[:cut])) is not None
                      and (right := self.ranks.get(token[cut:])) is not None}
        self.pair_keys = np.sort(np.fromiter(self.pairs, np.int64, len(self.pairs)))
        self.pair_ranks = np.fromiter((self.pairs[k] for k in self.pair_keys.tolist()), np.int64, len(self.pairs))
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text.  Pieces that are new to the worker are merged together."""
        pieces = [self.split(text) for text in texts]
        self._learn(set().union(*pieces))
        return [np.frombuffer(b"".join(map(self.cache.__getitem__, own)), np.int32) for own in pieces]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def _learn(self, pieces: set[str]) -> None:
        """Encode the pieces not met before.  A full cache keeps only the pieces at hand, common ones among them."""
        new = pieces.difference(self.cache)
        if len(self.cache) + len(new) > CACHED_PIECES:
            self.cache = {piece: self.cache[piece] for piece in pieces.difference(new)}
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in new:
            data = piece.encode("utf-8")
            rank = self.ranks.get(data)
            if rank is not None:
                self.cache[piece] = np.int32(rank).tobytes()
            elif len(data) > LONG_PIECE:
                self.cache[piece] = np.array(self._merge_long(data), np.int32).tobytes()
            else:
                by_width.setdefault(1 << (len(data) - 1).bit_length(), []).append((piece, data))
        for width, group in by_width.items():
            for start in range(0, len(group), 20_000):
                part = group[start:start + 20_000]
                flat, ends = self._merge_together([data for _, data in part], width)
                begin = 0
                for (piece, _), end in zip(part, ends):
                    self.cache[piece] = flat[begin:end]
                    begin = end

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, or NONE for pairs that never merge."""
        keys = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NONE)

    def _merge_together(self, pieces: list[bytes], width: int) -> tuple[bytes, list[int]]:
        """Merge pieces of at most ``width`` bytes; returns their ids joined, and where each ends (in bytes)."""
        count = len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, count)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(count, width)
        place = np.arange(width)
        # one dead column at the end takes the place of missing neighbours
        ids = np.full((count, width + 1), -1, np.int64)
        ids[:, :width] = np.where(place < lengths[:, None], self.byte_ids[raw], -1)
        after = np.minimum(np.tile(np.arange(1, width + 2), (count, 1)), width)
        before = np.tile(np.arange(-1, width), (count, 1))
        tree = np.full((count, 2 * width), NONE, np.int64)
        live = (place[1:] < lengths[:, None]).nonzero()
        rank = self._rank(ids[live], ids[live[0], live[1] + 1])
        tree[live[0], width + live[1]] = np.where(rank < NONE, rank * width + live[1], NONE)
        level = width // 2
        while level:
            np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2], out=tree[:, level:2 * level])
            level //= 2

        # The arrays are addressed flat from here on: row * stride + column.
        flat_ids, flat_after, flat_before, flat_tree = ids.ravel(), after.ravel(), before.ravel(), tree.ravel()
        rows = np.arange(count)
        while True:
            best = flat_tree.take(rows * (2 * width) + 1)
            going = best < NONE
            rows, best = rows[going], best[going]
            if not len(rows):
                break
            row, here, merged = rows * (width + 1), best % width, best // width
            gone = flat_after.take(row + here)
            right, left = flat_after.take(row + gone), flat_before.take(row + here)
            flat_ids[row + here], flat_ids[row + gone] = merged, -1
            flat_after[row + here], flat_before[row + right] = right, here
            # Two leaves get new ranks: the merged token with its right neighbour, the left neighbour with it.
            # Without a neighbour the id is -1, whose pairs have no rank.
            left_id = np.where(left >= 0, flat_ids.take(row + np.maximum(left, 0)), -1)
            rank = self._rank(np.stack([merged, left_id]), np.stack([flat_ids.take(row + right), merged]))
            at = np.stack([here, np.where(left >= 0, left, gone)])
            root = rows * (2 * width)
            flat_tree[root + width + gone] = NONE
            flat_tree[root + width + at] = np.where(rank < NONE, rank * width + at, NONE)
            node = width + np.concatenate([at, gone[None]])
            for _ in range(width.bit_length() - 1):
                node >>= 1
                below = root + 2 * node
                flat_tree[root + node] = np.minimum(flat_tree.take(below), flat_tree.take(below + 1))
        kept = ids[:, :width] >= 0
        return ids[:, :width][kept].astype(np.int32).tobytes(), (4 * np.cumsum(kept.sum(axis=1))).tolist()

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge one long piece with a tree of plain integers."""
        count = len(piece)
        width = 1 << (count - 1).bit_length()
        ids: list[int] = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        none, find = int(NONE), self.pairs.get
        tree = [none] * (2 * width)
        for i in range(count - 1):
            rank = find((ids[i] << 32) | ids[i + 1])
            if rank is not None:
                tree[width + i] = rank * width + i
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def put(at: int, other: int) -> None:
            rank = find((ids[at] << 32) | ids[other]) if other < count else None
            node = width + at
            tree[node] = none if rank is None else rank * width + at
            while node > 1:
                node >>= 1
                low, high = tree[2 * node], tree[2 * node + 1]
                tree[node] = low if low < high else high

        while tree[1] < none:
            merged, here = divmod(tree[1], width)
            gone = after[here]
            ids[here], ids[gone] = merged, -1
            after[here] = right = after[gone]
            put(gone, count)
            put(here, right)
            if right < count:
                before[right] = here
            if before[here] >= 0:
                put(before[here], here)
        return [i for i in ids if i >= 0]


@lru_cache(maxsize=1)
def _codec(tokens: tuple[bytes, ...], pattern: str) -> BytePairCodec:
    """The worker's codec; its cache serves all tasks of the worker."""
    return BytePairCodec(list(tokens), pattern)


def tokenize(documents: DataFrame, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode each document's whole text and decode it again.

    Returns one row per input row: ``doc_id``, ``token_ids`` (array of int)
    and ``decoded`` (the bytes the ids stand for).  A null or empty text has
    no tokens.  Rows with equal or null ids are kept apart; other columns are
    ignored.  Nothing is shuffled, and tasks hold a bounded part of a batch.
    """
    shared = documents.sparkSession.sparkContext.broadcast((tuple(tokens), pattern))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(*shared.value)
        for batch in batches:
            for part, texts in chunks(batch, chars=ENCODED_CHARS):
                encoded = codec.encode(texts)
                offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(encoded))),
                     pa.array([codec.decode(ids) for ids in encoded], pa.binary())],
                    names=["doc_id", "token_ids", "decoded"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, token_ids array<int>, decoded binary")


def token_digests(tokenized: DataFrame) -> DataFrame:
    """Token count and SHA-256 digests of the ids (decimal, joined by a space) and of the decoded bytes."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return tokenized.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                            F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
