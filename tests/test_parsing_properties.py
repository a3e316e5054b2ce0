"""Generated text against plain-Python statements of the reading rules."""

from __future__ import annotations

import calendar
import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crossrate.functions import parsing as p

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
MONTHS = p.SPANISH_MONTHS + p.ENGLISH_MONTHS


def run(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def py_location(text):
    if text is None:
        return (None, "")
    t = text.strip(" ")
    if t.endswith(")") and "(" in t:
        country = t[t.rindex("(") + 1:-1]
        city = t[:t.index("(")]
        return (city[:-1] if city.endswith(" ") else city, country)
    return (t, "")


def py_date(text):
    m = re.fullmatch(r"([0-9]{1,2}) ([dD][eE]) ([A-Za-z]+) ([dD][eE]) ([0-9]{4})", text or "")
    if not m or m.group(3).lower() not in MONTHS:
        return None
    day, year = int(m.group(1)), int(m.group(5))
    month = MONTHS.index(m.group(3).lower()) % 12 + 1
    if not 1 <= day <= 31 or year == 0:
        return None
    day = min(day, calendar.monthrange(year, month)[1])
    return (dt.date(year, month, day) - dt.date(1970, 1, 1)).days * 86_400_000


def py_decimal_comma(text):
    if text is None:
        return None
    t = text.replace(",", ".")
    return float(t) if re.fullmatch(r"[0-9]+(\.[0-9]+)?", t) else None


def py_count(text, separators):
    if text is None:
        return None
    t = "".join(ch for ch in text if ch not in separators)
    if not re.fullmatch(r"[0-9]+", t):
        return None
    value = int(t)
    return value if value <= 2**31 - 1 else None


location_text = st.lists(st.text(alphabet="ab (|)Ñ-", max_size=12), min_size=1, max_size=60)
date_text = st.lists(st.builds(
    lambda d, m, y, de1, de2: f"{d} {de1} {m} {de2} {y}",
    st.integers(0, 40), st.sampled_from(MONTHS + [m.upper() for m in MONTHS] + ["ayer", "Marzo", "setiembre"]),
    st.integers(1, 2100).map(lambda y: f"{y:04d}"), st.sampled_from(["de", "DE", "De"]), st.sampled_from(["de", "dE"]))
    | st.text(alphabet="0123456789 deabrilmayo", max_size=20), min_size=1, max_size=60)
number_text = st.lists(st.text(alphabet="0123456789.,-", max_size=12) | st.none(), min_size=1, max_size=60)


@SETTINGS
@given(values=location_text)
def test_locations(spark, values):
    got = [tuple(r) for r in run(spark, values, lambda c: F.struct(*p.location_parts(c)))]
    assert got == [py_location(v) for v in values]


@SETTINGS
@given(values=date_text)
def test_dates(spark, values):
    assert run(spark, values, p.review_date_ms) == [py_date(v) for v in values]


@SETTINGS
@given(values=number_text)
def test_numbers(spark, values):
    assert run(spark, values, p.decimal_comma) == [py_decimal_comma(v) for v in values]
    assert run(spark, values, lambda c: p.grouped_count(c, ".,")) == [py_count(v, ".,") for v in values]
    assert run(spark, values, lambda c: p.grouped_count(c, ".")) == [py_count(v, ".") for v in values]
