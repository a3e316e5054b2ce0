"""The corpus pipeline and the quality model on small tables.  All texts are made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from crossrate.llm import quality
from crossrate.llm.texts import labelled_sample

RANDOM = random.Random(11)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(2, 7))) for _ in range(2000)]
SCHEMA = "doc_id long, text string, part string"


def prose(count: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=count))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of tables with one case for every stage, beside clean, empty and null texts."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    item, text = prose(30), prose(200)
    near = text.split()
    near[100] = "other"
    rows = {i: prose(40) for i in range(100)} | {i: f"{prose(40)} scum" for i in range(100, 150)}
    cases = [(200, text), (201, text.replace(" ", "\t", 3)), (202, " ".join(near)), (203, f"{prose(50)} {item}"), (204, ""), (205, None),
             (206, f"{prose(20)} scum"), (None, prose(40)), (207, prose(60)), (207, prose(60))]
    documents = [(i, t, "x") for i, t in [*rows.items(), *cases]]
    spark.createDataFrame(documents, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 0, int(i >= 100)) for i in rows], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def left_by(spark, corpus, name: str) -> list:
    """Ids from 200 on (and null) that are left after a stage alone has seen all documents."""
    documents = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = dict(corpus_pipeline.STAGES)[name](spark, documents, corpus)
    assert kept.columns == documents.columns
    clean = [r.doc_id for r in kept.collect()]
    assert set(range(100)) <= set(clean)
    return sorted((i for i in clean if i is None or i >= 200), key=lambda i: i or 0)


ALL = [None, 200, 201, 202, 203, 204, 205, 206, 207, 207]


@pytest.mark.parametrize("name, dropped", [("toxicity", {206}), ("exact duplicates", {201, 205}),
                                           ("near duplicates", {201, 202, 205}), ("benchmark decontamination", {203})])
def test_each_stage_drops_its_cases_only(spark, corpus, name, dropped):
    assert left_by(spark, corpus, name) == [i for i in ALL if i not in dropped]


def test_all_stages(spark, corpus):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    found = corpus_pipeline.run(spark, corpus).collect()
    assert sorted((r.doc_id for r in found if (r.doc_id or 0) >= 200 or r.doc_id is None), key=lambda i: i or 0) == [
        None, 200, 204, 207, 207]
    assert all(bytes(r.decoded) or not r.token_ids for r in found)
    empty = spark.read.parquet(f"{corpus}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, corpus).count() == 0


def test_quality_is_the_vote_of_the_nearest_texts(spark):
    good = [(i, prose(60).capitalize() + ".", 1) for i in range(40)]
    bad = [(i, " ".join(["$$ 99 !!"] * RANDOM.randint(3, 30)) + prose(3), 0) for i in range(40, 80)]
    sample = spark.createDataFrame(good + bad + [(3, good[3][1], 1)], "doc_id long, text string, label int")
    model = quality.train(sample)
    tests = [prose(50).capitalize() + ".", "$$ 99 !! $$ 99 !!", ""]
    space = model.project(np.stack([quality.describe(t) for t in tests]).astype(np.float32))
    for text, own, score in zip(tests, space, model.score(tests)):
        near = sorted(((float(own @ v), int(label)) for v, label in zip(model.vectors, model.labels)), reverse=True)[:quality.NEIGHBOURS]
        weights = np.exp([20 * (s - 1) for s, _ in near])
        assert score == pytest.approx(sum(w for w, (_, label) in zip(weights, near) if label) / weights.sum(), abs=1e-3), text
    assert model.score(tests)[0] > 0.7 > 0.3 > model.score(tests)[1]
    assert quality.train(sample.limit(0)) is None
    rows = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert rows.select(quality.quality_score(rows["text"], None, spark).alias("s")).first()["s"] == 0.5
    assert labelled_sample(rows, sample.select("doc_id", "label"), "label", 5, 0, 9).count() == 0
