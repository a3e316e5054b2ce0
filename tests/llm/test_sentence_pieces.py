"""Sentence pieces against the public library, on texts made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from crossrate.llm import sentence_pieces
from crossrate.llm.queries import piece_path


@pytest.fixture(scope="module")
def model() -> bytes:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return sentence_pieces.read_model(piece_path())


def odd_texts(pieces: list[str]) -> list[str]:
    """Mixed alphabets, random pieces side by side, and long runs of spaces before and between words."""
    chance = random.Random(3)
    texts = ["", " ", "   ", "a" * 3000, "日本🎉" * 80, "<s> </s> <unk> <0x41>", "a\0b▁c﻿", "tab\there\r\n"]
    for _ in range(400):
        texts += ["".join(chance.choices("ab ▁éß\t\n日本語😀0123 eint́​", k=chance.randint(1, 40))),
                  "".join(chance.choices(pieces, k=chance.randint(1, 8))),
                  " " * chance.randint(0, 40) + "".join(chance.choices("etaoinshr ", k=60))]
    return texts


def test_ids_and_texts_equal_the_public_library(model):
    codec = sentence_pieces.PieceCodec(model)
    for text in odd_texts(codec.pieces):
        expected = codec.model.encode(text)
        assert codec.encode(text).tolist() == expected, repr(text)
        assert codec.decode(np.array(expected, np.int32)) == codec.model.decode(expected), repr(text)


def test_every_row_is_encoded(spark, model):
    rows = [(1, "The same text.", "x"), (1, "The same text.", "x"), (None, "  spaces  ", "y"), (2, None, None), (3, "", None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    found = sentence_pieces.tokenize(documents, model).collect()
    assert sorted((r.doc_id or 0, r.decoded, len(r.token_ids) > 0) for r in found) == [
        (0, "  spaces  ", True), (1, "The same text.", True), (1, "The same text.", True), (2, "", False), (3, "", False)]
    assert sentence_pieces.tokenize(documents.limit(0), model).count() == 0
