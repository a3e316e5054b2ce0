"""Suggest known country names for names that the dimension cannot resolve."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from itertools import combinations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossrate.operators.countries import trimmed_dimension
from crossrate.session import checkpointed

MAX_EDITS = 2


def _spellings(names: DataFrame, edits: int) -> DataFrame:
    """Names with ``plain`` (lower case, accents composed, no outer spaces) and ``keys``, all ways to leave out up to ``edits`` letters."""
    @F.pandas_udf("plain string, keys array<string>")
    def spell(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            plain = [unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).lower().strip(" ")) for name in batch]
            keys = [sorted({"".join(kept) for left_out in range(edits + 1) for kept in combinations(name, max(0, len(name) - left_out))})
                    for name in plain]
            yield pd.DataFrame({"plain": plain, "keys": keys})

    return names.withColumn("_spelling", spell("name")).select(*names.columns, "_spelling.plain", "_spelling.keys")


def country_name_suggestions(unmatched: DataFrame, countries: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """The dimension entries spelled most like each unmatched name, at most ``max_edits`` edits away.

    Two names within n edits become equal when up to n letters are left out of
    each, so only names that share such a spelling are compared.  Names longer
    than any known name by more than ``max_edits`` have no suggestion.  All
    entries at the least distance are returned.
    """
    known = _spellings(trimmed_dimension(countries).select("name", F.col("iso3").alias("code")).distinct(), max_edits)
    known = checkpointed(known, "known-names")
    longest = (known.agg(F.max(F.length("plain"))).first()[0] or 0) + max_edits
    # composing accents shortens a name by at most the number of its combining marks
    short = F.length(F.regexp_replace(F.trim("name"), r"\p{M}", "")) <= longest
    names = _spellings(unmatched.select("name").filter(short), max_edits)
    pairs = (names.select("name", "plain", F.explode("keys").alias("key"))
             .join(known.select(F.col("name").alias("suggestion"), "code", F.col("plain").alias("known"), F.explode("keys").alias("key")), "key")
             .select("name", "suggestion", "code", F.levenshtein("plain", "known").alias("distance")).distinct()
             .filter(F.col("distance") <= max_edits))
    least = F.min("distance").over(Window.partitionBy("name"))
    return pairs.withColumn("least", least).filter("distance = least").drop("least")
