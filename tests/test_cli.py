"""The command-line entry point lists and runs jobs."""

from __future__ import annotations

import os

from crossrate import jobs, session
from crossrate.__main__ import job_names, main
from crossrate.plans import table_store
from crossrate.sources import csv_files, profiles_json, tables


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    for name in ("build_country_profiles", "publish_map_layers", "streaming_review_extraction"):
        assert name in out
    assert len(job_names()) >= 60


def test_profiles_from_an_export_and_a_country_file(spark, odd, tmp_out):
    reviews, countries, target = (os.path.join(tmp_out, n) for n in ("reviews", "countries.csv", "profiles"))
    csv_files.write_reviews_csv(tables.film_reviews(spark, odd), reviews, rows_per_file=100)
    assert csv_files.read_reviews_csv(spark, reviews).rdd.getNumPartitions() > 1
    with open(countries, "w", encoding="utf-8") as out:
        out.write("nombre, iso2, iso3\n")
        for row in tables.country_names(spark, odd).orderBy("ord").collect():
            out.write(f"{row.name}, {row.iso2}, {row.iso3}\n")
    for _ in range(2):  # the second run replaces the first one's object
        assert main(["profiles_from_files", "--reviews", reviews, "--countries", countries, "--output", target]) == 0
    assert os.path.isfile(target) and not [n for n in os.listdir(tmp_out) if ".new-" in n]
    written = {r.country: r.asDict(True) for r in profiles_json.read_profiles_json(spark, target).collect()}
    expected = {r.country: r.asDict(True) for r in jobs.build_country_profiles(spark, odd).collect()}
    assert written.keys() == expected.keys() and len(written) > 3
    assert all(written[c]["votes_given"] == expected[c]["votes_given"] and written[c]["films"] == expected[c]["films"]
               for c in expected)


def test_refresh_builds_on_the_named_store(spark, sf0001, tmp_out):
    store = os.path.join(tmp_out, "store")
    first = jobs.refresh_reviews_from_recrawl(spark, sf0001, store)
    second = jobs.refresh_reviews_from_recrawl(spark, sf0001, store)
    assert table_store.committed_versions(spark, store) == [1, 2]
    assert first.count() == second.count() > 0
    assert first.exceptAll(second).isEmpty()


def test_runs_a_job_to_parquet(spark, sf0001, tmp_out):
    """The result stays, and no intermediate table does."""
    target = os.path.join(tmp_out, "summary")
    earlier = session.checkpointed(spark.range(3))
    stored = sorted(os.listdir(session.checkpoint_root(spark).removeprefix("file:")))
    assert main(["country_summary", sf0001, "--output", target]) == 0
    assert spark.read.parquet(target).count() > 0
    assert sorted(os.listdir(session.checkpoint_root(spark).removeprefix("file:"))) == stored
    assert earlier.count() == 3
