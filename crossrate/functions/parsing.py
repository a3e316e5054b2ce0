"""Column expressions that read the site's text formats.

All of them are built-in Spark expressions (JVM-side, inside whole-stage
codegen) and never fail on dirty text: a value that does not read gives
null, and the caller decides whether that rejects the row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: digits, optionally a '.' and more digits.
DECIMAL_PATTERN = r"\A[0-9]+(\.[0-9]+)?\z"
DIGITS_PATTERN = r"\A[0-9]+\z"
YEAR_PATTERN = r"\A[0-9]{4}\z"

# Full month names accepted in review dates, January to December: Spanish
# first, then English.
SPANISH_MONTHS = ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto",
                  "septiembre", "octubre", "noviembre", "diciembre"]
ENGLISH_MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august",
                  "september", "october", "november", "december"]

# '<d> de <month> de <yyyy>' with single spaces; 'de' in any case.
REVIEW_DATE_PATTERN = r"\A([0-9]{1,2}) (?i:de) ([A-Za-z]+) (?i:de) ([0-9]{4})\z"

MS_PER_DAY = 86_400_000


def read_decimal(col: Column) -> Column:
    """``col`` as a double when it is a plain decimal number, else null."""
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))


def read_whole(col: Column) -> Column:
    """``col`` as an int when it is all digits and within range, else null."""
    return F.when(col.rlike(DIGITS_PATTERN), col.try_cast("int"))


def decimal_comma(col: Column) -> Column:
    """Decimal comma to number: '7,4' -> 7.4; '--', '' and junk -> null."""
    return read_decimal(F.translate(col, ",", "."))


def grouped_count(col: Column, separators: str = ".,") -> Column:
    """Count with thousands separators removed: '12.345' -> 12345."""
    return read_whole(F.translate(col, separators, ""))


def title_name(col: Column) -> Column:
    """Stored title: commas become dots, everything else is kept."""
    return F.translate(col, ",", ".")


def title_year(col: Column) -> Column:
    """Year from the text beside the title link: '(2004)' -> 2004, else null."""
    bare = F.translate(col, "() ", "")
    return F.when(bare.rlike(YEAR_PATTERN), bare.try_cast("int"))


def location_parts(col: Column) -> tuple[Column, Column]:
    """Split 'City (Country)' into (city, country).

    With a final ')' and some '(': the country runs from after the last '('
    to before the final ')', and the city is what precedes the first '('
    less one space right before it.  Otherwise the whole text is the city
    and the country is ''.
    """
    t = F.trim(col)
    n = F.length(t)
    has_suffix = t.endswith(")") & t.contains("(")
    last_open = n - F.locate("(", F.reverse(t)) + 1
    country = F.substring(t, last_open + 1, n - last_open - 1)
    before = F.substring(t, F.lit(1), F.instr(t, "(") - 1)
    city = F.when(before.endswith(" "), F.substring(before, F.lit(1), F.length(before) - 1)).otherwise(before)
    return (F.when(has_suffix, city).otherwise(t),
            F.when(has_suffix, country).otherwise(F.lit("")))


def review_date_ms(col: Column) -> Column:
    """'<d> de <month> de <yyyy>' as epoch ms at UTC midnight, else null.

    Days 29-31 past the end of the month become its last day; day 0 and
    days above 31 do not read, nor does the year 0000.  The value does not depend on the session
    time zone: it is computed from the day number of the date.
    """
    ok = col.rlike(REVIEW_DATE_PATTERN)
    day = F.regexp_extract(col, REVIEW_DATE_PATTERN, 1).try_cast("int")
    month_name = F.lower(F.regexp_extract(col, REVIEW_DATE_PATTERN, 2))
    year = F.regexp_extract(col, REVIEW_DATE_PATTERN, 3).try_cast("int")
    position = F.array_position(F.array(*[F.lit(m) for m in SPANISH_MONTHS + ENGLISH_MONTHS]), month_name)
    month = ((position - 1) % 12 + 1).cast("int")
    valid = ok & (position > 0) & (day >= 1) & (day <= 31) & (year >= 1)
    first = F.make_date(F.when(valid, year), F.when(valid, month), F.lit(1))
    date = F.least(F.date_add(first, day - 1), F.last_day(first))
    return F.when(valid, F.unix_date(date).cast("long") * F.lit(MS_PER_DAY))


def helpfulness(bar_percent: Column, useful_counts: Column) -> Column:
    """Helpfulness percentage from the bar, else from 'a of b' counts, else 0.0.

    Bar: the percentage without '%' (null when empty or unreadable).
    Counts: exactly two, neither the text '0': a / b * 100, each read with
    '.' as decimal point (so '1.200' is 1.2); null when one does not read.
    """
    first = F.get(useful_counts, 0)
    second = F.get(useful_counts, 1)
    two = (F.size(useful_counts) == 2) & (first != "0") & (second != "0")
    ratio = F.try_multiply(F.try_divide(read_decimal(first), read_decimal(second)), F.lit(100.0))
    return (F.when(bar_percent.isNotNull(), read_decimal(F.translate(bar_percent, "%", "")))
            .when(F.coalesce(two, F.lit(False)), ratio)
            .otherwise(F.lit(0.0)))


def scrub_text(col: Column) -> Column:
    """Drop U+2028, U+2029 and '|' so the text fits a pipe-separated line; null -> ''."""
    return F.coalesce(F.translate(col, "\u2028\u2029|", ""), F.lit(""))


def first_failure(*checks: tuple[Column, str]) -> Column:
    """The label of the first check that is not true, else null."""
    out = None
    for ok, label in reversed(checks):
        cond = ~F.coalesce(ok, F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else F.when(cond, F.lit(label)).otherwise(out)
    return out
