"""Secrets in whole texts, also below layers of encoding.

A layer is scanned for secrets, then every part of it that decodes (percent
escapes, Unicode escapes, base64, compressed data) becomes a layer of its own,
until nothing new turns up.  A layer seen before at the same place is not taken
again, so cycles end.  Spans found in a layer are mapped back, from layer to
layer, to the characters of the original text.

All kinds of secrets are plain ASCII.  Decoded bytes are therefore read one by
one as characters: bytes that are no text hide nothing around them, and places
need no table.  Layers are made one at a time, and large compressed ones in
overlapping parts, so memory stays a small multiple of the text.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossrate.llm.texts import chunks

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4})+|(?:\\x[0-9A-Fa-f]{2})+")
ESCAPE_WIDTHS = {"%": 3, "u": 6, "x": 4}
# A run may go on over line breaks.
BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}(?:\r?\n[ \t]*[A-Za-z0-9+/_-]+)*")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+")
STANDARD_ALPHABET = str.maketrans("-_", "+/")
# How gzip and zlib streams begin.
COMPRESSED = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
PART_BYTES = 16 << 20
OVERLAP_BYTES = 1 << 16

Span = tuple[int, int, str]


def scan_layer(text: str) -> list[Span]:
    """Secrets standing in the text as it is: (start, end, kind), leftmost first and never overlapping within a kind."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(*m.span(), "hex") for m in HEX.finditer(text)]
    return found


@dataclass(eq=False)
class Layer:
    """A decoded text, with the way from a range of its characters to their range in the layer above."""

    text: str
    above: Layer | None = None
    source: Callable[[int, int], tuple[int, int]] | None = None
    binary: bool = False

    def place(self, start: int, end: int) -> tuple[int, int]:
        """Where characters of the layer come from in the original text."""
        layer = self
        while layer.above is not None:
            start, end = layer.source(start, end)
            layer = layer.above
        return start, end


def pieces_source(pieces: list[tuple[int, int, int]]) -> Callable[[int, int], tuple[int, int]]:
    """The way up through pieces of (length, place above, characters above for each of its own)."""
    begins = [0, *accumulate(length for length, _, _ in pieces)]

    def source(start: int, end: int) -> tuple[int, int]:
        first, last = (bisect_right(begins, at, hi=len(pieces)) - 1 for at in (start, max(start, end - 1)))
        low = pieces[first][1] + (start - begins[first]) * pieces[first][2]
        return low, pieces[last][1] + (max(end, start + 1) - begins[last]) * pieces[last][2]

    return source


def unescaped(layer: Layer) -> Iterator[Layer]:
    """The layer with all its escapes replaced by the characters they name, if it has any."""
    parts, pieces, at = [], [], 0
    for m in ESCAPES.finditer(layer.text):
        width = ESCAPE_WIDTHS["%" if m[0][0] == "%" else m[0][1]]
        plain = "".join(chr(int(code, 16)) for code in re.split(r"%|\\[ux]", m[0])[1:])
        parts += [layer.text[at:m.start()], plain]
        pieces += [(m.start() - at, at, 1), (len(plain), m.start(), width)]
        at = m.end()
    if parts:
        pieces.append((len(layer.text) - at + 1, at, 1))
        yield Layer("".join(parts) + layer.text[at:], layer, pieces_source([p for p in pieces if p[0]]), layer.binary)


def from_base64(layer: Layer) -> Iterator[Layer]:
    """What base64 runs stand for.

    Paths and long words next to an encoded part use the same characters, so
    a run is decoded from each of its first four characters on: one of them
    is in step with the encoded part, wherever that begins.
    """
    for m in BASE64.finditer(layer.text):
        lines = [(line.start(), line[0]) for line in BASE64_LINE.finditer(m[0])]
        run = "".join(line for _, line in lines).translate(STANDARD_ALPHABET)
        above = pieces_source([(len(line), m.start() + start, 1) for start, line in lines])
        for shift in range(4):
            length = len(run) - shift
            length -= length % 4 == 1
            data = base64.b64decode(run[shift:shift + length] + "=" * (-length % 4))

            def source(start: int, end: int, size: int = 1, shift: int = shift, length: int = length) -> tuple[int, int]:
                return above(shift + start * size * 4 // 3, shift + min(length, -(-end * size * 4 // 3)))

            yield Layer(data.decode("latin-1"), layer, source, binary=True)
            if data.count(0) >= len(data) // 4 > 0:  # two bytes for each character
                for first in (0, 1):
                    yield Layer(data[first::2].decode("latin-1"), layer, lambda i, j, up=source: up(i, j, 2), binary=True)


def inflated(stream: Iterator[bytes], unread: list[int]) -> Iterator[bytes]:
    """The content of a compressed stream and of all streams that follow it, as far as it can be read.

    The number of bytes that could not be read is put into ``unread``.
    """
    inflate = zlib.decompressobj(zlib.MAX_WBITS | 32)
    for data in stream:
        while data:
            try:
                part = inflate.decompress(data, PART_BYTES)
            except zlib.error:
                unread[:] = [len(data)]
                return
            if part:
                yield part
            if inflate.eof:
                data, inflate = inflate.unused_data, zlib.decompressobj(zlib.MAX_WBITS | 32)
            else:
                data = inflate.unconsumed_tail


def decompressed(layer: Layer) -> Iterator[Layer]:
    """The content of compressed data in a binary layer; its characters all come from the whole of the data."""
    data = layer.text.encode("latin-1", "replace")
    done = 0
    for m in COMPRESSED.finditer(data):
        if m.start() < done:  # the same data, already read as part of a longer stream
            continue
        start, unread = m.start(), [0]
        parts = inflated(iter([data[start:]]), unread)
        first, second = next(parts, b""), next(parts, None)
        while second is not None and COMPRESSED.match(first):  # compressed again, and too large for one layer
            parts = inflated(chain([first, second], parts), [0])
            first, second = next(parts, b""), next(parts, None)
        before = b""
        for part in chain([first], [second] if second else [], parts):
            if part:
                yield Layer((before + part).decode("latin-1"), layer, lambda i, j, start=start: (start, len(data)), binary=True)
            before = part[-OVERLAP_BYTES:]
        done = len(data) - unread[0]


def layers_below(layer: Layer) -> Iterator[Layer]:
    """All layers one step below."""
    if "%" in layer.text or "\\" in layer.text:
        yield from unescaped(layer)
    yield from from_base64(layer)
    if layer.binary:
        yield from decompressed(layer)


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """The spans in the text itself, and all spans with those of decoded layers, both in order of position and kind."""
    def order(span: Span) -> tuple[int, int, int]:
        return span[0], KINDS.index(span[2]), span[1]

    base = sorted(scan_layer(text), key=order)
    spans, seen = set(base), {(hash(text), 0, len(text))}
    worklist = [layers_below(Layer(text))]
    while worklist:
        layer = next(worklist[-1], None)
        if layer is None:
            worklist.pop()
            continue
        key = (hash(layer.text), *layer.place(0, len(layer.text)))
        if key not in seen:
            seen.add(key)
            spans.update((*layer.place(start, end), kind) for start, end, kind in scan_layer(layer.text))
            worklist.append(layers_below(layer))
    return base, sorted(spans, key=order)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Every secret of each document's whole text.

    Returns one row per input row: ``doc_id``, ``base`` and ``spans``, arrays
    of (start, end, kind) in code points with the end exclusive.  ``base``
    holds what stands in the text as it is, ``spans`` adds what decoding
    brings to light.  Null and empty texts have none.
    """
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks(batch):
                base, spans = zip(*map(find_secrets, texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), *[pa.array([[dict(zip(("start", "end", "kind"), s)) for s in own]
                                                        for own in column], span) for column in (base, spans)]],
                    names=["doc_id", "base", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    spans = "array<struct<start:int,end:int,kind:string>>"
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, base {spans}, spans {spans}")


def secret_digests(scanned: DataFrame) -> DataFrame:
    """Counts by kind and the spans written out as kind:start:end, joined by commas."""
    def written(column: str):
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scanned.select("doc_id", *map(count, KINDS), F.sha2(written("base"), 256).alias("base_sha256"),
                          written("spans").alias("spans"))
