"""Near-duplicate classes equal those from comparing every two texts, however buckets are dealt into blocks."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from crossrate.llm import order_minhash

WORDS = [a + b for a in "bcdfghjklmnp" for b in ("ale", "ino", "ust", "ord", "ep", "y")]


def labelled_runs(text: str) -> list[tuple]:
    words, seen, runs = text.split(), Counter(), []
    for start in range(len(words) - 4):
        run = tuple(words[start:start + 5])
        runs.append((run, seen[run]))
        seen[run] += 1
    return runs


def similar(left: list, right: list) -> bool:
    """The longest common subsequence makes up at least 0.8 of all runs of both."""
    row = [0] * (len(right) + 1)
    for a in left:
        above = row
        row = [0]
        for place, b in enumerate(right):
            row.append(above[place] + 1 if a == b else max(row[-1], above[place + 1]))
    return row[-1] >= 0.8 * (len(left) + len(right) - row[-1])


def plain_classes(texts: dict[int, str]) -> dict[int, int]:
    runs, root = {i: labelled_runs(t) for i, t in texts.items()}, {i: i for i in texts}
    for i in texts:
        for j in texts:
            if i < j and root[i] != root[j] and set(runs[i]) & set(runs[j]) and similar(runs[i], runs[j]):
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


@pytest.mark.parametrize("small_bucket, block_texts", [(64, 1024), (1, 3)])
def test_classes_equal_comparing_all_pairs(spark, monkeypatch, small_bucket, block_texts):
    monkeypatch.setattr(order_minhash, "SMALL_BUCKET", small_bucket)
    monkeypatch.setattr(order_minhash, "BLOCK_TEXTS", block_texts)
    rng = random.Random(11)
    texts = {}
    for _ in range(4):
        words = rng.choices(WORDS, k=90)
        for _ in range(16):  # every text changes a word of an earlier one, so classes are chains that drift apart
            texts[len(texts)] = " ".join(words)
            if rng.random() < 0.8:
                words = [*words]
                words[rng.randrange(len(words))] = rng.choice(WORDS)
            else:
                words = words[3:] + rng.choices(WORDS, k=rng.randint(0, 12))
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in order_minhash.near_duplicates(rows).collect()}
    assert found == plain_classes(texts)


def test_members_of_the_largest_class_meet_only_strangers(spark, monkeypatch):
    monkeypatch.setattr(order_minhash, "BLOCK_TEXTS", 2)
    text = order_minhash.labelled_kmers(order_minhash.word_hashes(" ".join(WORDS)))
    stored = text.astype("uint32").tobytes()
    kmers = spark.createDataFrame([(key, bytearray(stored)) for key in range(12)], "key long, kmers binary")
    members = spark.createDataFrame([(1, key, 0 if key < 9 else key, 72) for key in range(12)],
                                    "bucket long, key long, root long, words long")
    links = order_minhash._block_links(members, kmers, 0.8).collect()
    joined = {frozenset((r.low if r.low >= 9 else 0, r.high if r.high >= 9 else 0)) for r in links}
    assert frozenset((0,)) not in joined
    assert {9, 10, 11} <= {k for link in joined for k in link}
