"""Reading the site's text formats; run in a non-UTC session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crossrate.functions import parsing as p


@pytest.fixture
def new_york(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", old)


def values(spark, inputs, expr, schema="t string"):
    df = spark.createDataFrame([(x,) for x in inputs], schema)
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_numbers(spark):
    assert values(spark, ["7,4", "--", "", None, "7.", "-1"], p.decimal_comma) == [7.4, None, None, None, None, None]
    assert values(spark, ["12.345", "1,234", "99999999999", "a1"], lambda c: p.grouped_count(c, ".,")) == [
        12345, 1234, None, None]
    assert values(spark, ["12.345", "1,234", ""], lambda c: p.grouped_count(c, ".")) == [12345, None, None]


def test_titles(spark):
    assert values(spark, ["Sol, sal & mar", None], p.title_name) == ["Sol. sal & mar", None]
    assert values(spark, ["(2004)", "(2010) (TV)", "", None, "(19999)", "(20 04)"], p.title_year) == [
        2004, None, None, None, None, 2004]


def test_locations(spark):
    inputs = ["Madrid (España)", "Santiago (RM) (Chile)", "Ámsterdam (Países Bajos (Holanda))", "(Perú)",
              "Lima", "-", "Quito (Ecuador) x", "A|B (Cuba)", "Roma  (Italia)", "Lima (Perú)\n"]
    df = values(spark, inputs, lambda c: F.struct(*p.location_parts(c)))
    assert [tuple(r) for r in df] == [
        ("Madrid", "España"), ("Santiago", "Chile"), ("Ámsterdam", "Holanda)"), ("", "Perú"), ("Lima", ""),
        ("-", ""), ("Quito (Ecuador) x", ""), ("A|B", "Cuba"), ("Roma ", "Italia"), ("Lima (Perú)\n", "")]


def test_review_dates_ignore_session_time_zone(new_york):
    inputs = ["5 de marzo de 2010", "5 DE MARCH DE 2010", "29 de febrero de 2012", "31 de febrero de 2010",
              "31 de abril de 2011", "32 de enero de 2010", "0 de enero de 2010", "ayer", "5  de marzo de 2010",
              "5 de marzo de 2010\n", "05 de Septiembre de 1999", None]
    assert values(new_york, inputs, p.review_date_ms) == [
        1267747200000, 1267747200000, 1330473600000, 1267315200000, 1304121600000, None, None, None, None,
        None, 936489600000, None]


def test_helpfulness(spark):
    rows = [("80%", ["3", "4"]), (None, ["3", "4"]), (None, ["0", "4"]), (None, ["3", "0"]), (None, ["3"]),
            (None, []), (None, ["900", "1.200"]), ("", []), ("abc%", []), (None, ["x", "4"])]
    df = spark.createDataFrame(rows, "b string, c array<string>")
    got = [r[0] for r in df.select(p.helpfulness(F.col("b"), F.col("c"))).collect()]
    assert got == [80.0, 75.0, 0.0, 0.0, 0.0, 0.0, 75000.0, None, None, None]


def test_scrub(spark):
    # Made-up text with the three characters the export cannot hold.
    got = values(spark, ["a|b c d", None, " keep  spaces\n", "plain"], p.scrub_text)
    assert got == ["abcd", "", " keep  spaces\n", "plain"]
    for text in got:
        assert not set(text) & {"|", " ", " "}
