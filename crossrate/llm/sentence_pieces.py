"""SentencePiece BPE encoding and decoding of whole texts by a table over prefixes.

Pair merging leaves exactly one token at the end of every prefix of a word.
An automaton finds all pieces that end at a position; the one that belongs
there is the one that merging would leave standing beside the last token of
the prefix before it.  Going through the table from the end of the word
recovers the ids.  The work grows linearly with the text.

Made for BPE models with byte fallback and without user-defined pieces, in
which no piece holds a word border (a space mark after another character).
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from crossrate.llm.texts import CACHE_ENTRIES, chunks

SPACE_MARK = "▁"
WORD = re.compile(f"{SPACE_MARK}*[^{SPACE_MARK}]+|{SPACE_MARK}+")
CACHED_WORD = 64  # longer words are encoded anew each time, so the cache stays small
NOTHING = -1  # the table's entry where no piece ends: the character is written as bytes


class PieceCodec:
    """Encodes texts to piece ids and ids back to text."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        special = [self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) for i in ids]
        self.pieces = [self.model.id_to_piece(i) for i in ids]
        self.byte_ids = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.scores = {self.pieces[i]: self.model.get_score(i) for i in ids if not special[i]}
        if not all(map(self.model.is_byte, self.byte_ids)):
            raise ValueError("the model has no byte fallback")
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in self.scores):
            raise ValueError("the model has pieces across word borders")
        if not {c for piece in self.scores for c in piece} <= self.scores.keys():
            raise ValueError("the model has pieces with characters that are no pieces")
        self.ends = ahocorasick.Automaton()
        for i in ids:
            if not special[i]:
                self.ends.add_word(self.pieces[i], i)
        self.ends.make_automaton()
        self.lengths = [len(piece) for piece in self.pieces]
        self.raw = [b"" if special[i] else self.pieces[i].replace(SPACE_MARK, " ").encode() for i in ids]
        for value, i in enumerate(self.byte_ids):
            self.raw[i] = bytes([value])
        self.together: dict[int, bool] = {}
        self.cache: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text by the merging rule itself: best score first, the leftmost of equal ones."""
        parts = list(text)
        while True:
            scores = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores, default=-np.inf)
            if best == -np.inf:
                return parts
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def compatible(self, before: int, piece: int) -> bool:
        """Whether merging leaves the two pieces standing side by side (``NOTHING``: the piece alone)."""
        key = (before + 1) << 32 | piece
        found = self.together.get(key)
        if found is None:
            if len(self.together) > 8 * CACHE_ENTRIES:
                self.together.clear()
            pair = [self.pieces[i] for i in (before, piece) if i != NOTHING]
            found = self.together[key] = self.merged("".join(pair)) == pair
        return found

    def encode_word(self, word: str) -> array:
        """The ids of one word: fill the table of last tokens, then read it backwards."""
        last = array("i", [NOTHING]) * (len(word) + 1)
        lengths, known, done = self.lengths, self.together, -1
        for end, piece in self.ends.iter(word):
            if end != done:
                before = last[end + 1 - lengths[piece]]
                fits = known.get((before + 1) << 32 | piece)
                if fits or fits is None and self.compatible(before, piece):
                    last[end + 1], done = piece, end
        ids, at = array("i"), len(word)
        while at:
            piece = last[at]
            if piece == NOTHING:
                ids.extend(self.byte_ids[b] for b in reversed(word[at - 1].encode("utf-8")))
                at -= 1
            else:
                ids.append(piece)
                at -= self.lengths[piece]
        ids.reverse()
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text."""
        words = WORD.findall(self.model.normalize(text))
        if len(self.cache) > CACHE_ENTRIES:
            self.cache.clear()
        known, parts = self.cache, []
        for word in words:
            ids = known.get(word)
            if ids is None:
                ids = self.encode_word(word).tobytes()
                if len(word) <= CACHED_WORD:
                    known[word] = ids
            parts.append(ids)
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for, without the space that encoding puts first."""
        text = b"".join(map(self.raw.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if len(ids) and self.pieces[ids[0]].startswith(SPACE_MARK) else text


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    """The worker's codec; its caches serve all tasks of the worker."""
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    """A model file as bytes.  The file must be readable here."""
    with open(path, "rb") as file:
        return file.read()


def tokenize(documents: DataFrame, model: bytes) -> DataFrame:
    """Encode each document's whole text and decode it again.

    Returns one row per input row: ``doc_id``, ``token_ids`` (array of int,
    without begin and end ids) and ``decoded``.  A null or empty text has no
    tokens.  Rows with equal or null ids are kept apart; other columns are
    ignored.  Nothing is shuffled, and tasks hold a bounded part of a batch.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            for part, texts in chunks(batch):
                encoded = [codec.encode(text) for text in texts]
                offsets = np.cumsum([0, *map(len, encoded)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(encoded))),
                     pa.array([codec.decode(ids) for ids in encoded], pa.string())],
                    names=["doc_id", "token_ids", "decoded"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, token_ids array<int>, decoded string")


def token_digests(tokenized: DataFrame) -> DataFrame:
    """Token count and SHA-256 digests of the ids (decimal, joined by commas) and of the decoded text."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return tokenized.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                            F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
