"""Country names: the observed set, resolution to codes, encoding, reports.

Review rows carry free-text country names.  A name resolves to the code of
the first dimension row (smallest ``ord``) whose trimmed name *contains* it
as a literal substring; names no dimension row contains resolve to ``''``.
Containment is a theta join, so it runs on the distinct names only, never
on the review rows; the review rows are then encoded with an equi-join on
the name -> code mapping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossrate.operators.sizing import MAX_BROADCAST_ROWS, fits_broadcast

# Dimension sizes up to this are matched by a broadcast nested-loop join of
# names against dimension rows, whose cost is names x rows.  Larger
# dimensions use an exact equi-join of names against every substring of
# every dimension name, whose cost grows with names + substrings instead.
MAX_NESTED_LOOP_DIMENSION_ROWS = 2_000


def trimmed_dimension(countries: DataFrame) -> DataFrame:
    """The dimension with leading and trailing spaces removed from its fields."""
    return countries.select(
        F.col("ord").cast("int").alias("ord"),
        F.trim("name").alias("name"),
        F.trim("iso2").alias("iso2"),
        F.trim("iso3").alias("iso3"),
    )


def country_names_observed(reviews: DataFrame, *columns: str) -> DataFrame:
    """Distinct non-null, non-empty names used in the given country columns.

    Defaults to ``movie_country`` and ``user_country``.  One scan of the
    input: both columns are unpivoted and de-duplicated together, which
    Spark aggregates partially before the shuffle.
    """
    cols = columns or ("movie_country", "user_country")
    names = reviews.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("name"))
    return names.filter(F.col("name").isNotNull() & (F.col("name") != "")).distinct()


def _substrings(col: Column) -> Column:
    """Every non-empty substring of ``col`` (by character), as an array."""
    n = F.length(col)
    return F.flatten(F.transform(
        F.sequence(F.lit(1), n),
        lambda start: F.transform(
            F.sequence(F.lit(1), n - start + F.lit(1)),
            lambda size: F.substring(col, start, size))))


def country_name_matches(names: DataFrame, countries: DataFrame, how: str = "inner",
                         max_nested_loop_rows: int = MAX_NESTED_LOOP_DIMENSION_ROWS) -> DataFrame:
    """Every (observed name, dimension row) pair where the row's name contains it.

    Returns ``name, ord, iso3``; with ``how="left"`` names without any
    containing row are kept once with null ``ord`` and ``iso3``.  A small
    dimension is broadcast and matched with ``contains``; a large one is
    expanded into its substrings and matched by an equi-join, which is exact
    and shuffles like any hash join.
    """
    dim = trimmed_dimension(countries).filter(F.col("name").isNotNull() & (F.length("name") > 0))
    names = names.select("name")
    if fits_broadcast(dim, max_nested_loop_rows):
        d = F.broadcast(dim.select(F.col("name").alias("dim_name"), "ord", "iso3"))
        return (names.join(d, F.col("dim_name").contains(F.col("name")), how)
                .select("name", "ord", "iso3"))
    subs = (dim.select("ord", "iso3", F.explode(F.array_distinct(_substrings(F.col("name")))).alias("sub")))
    return (names.join(subs, names["name"] == subs["sub"], how)
            .select("name", "ord", "iso3"))


def resolve_country_codes(names: DataFrame, countries: DataFrame, missing: tuple[str, ...] = ()) -> DataFrame:
    """Map each name to the code of the first dimension row containing it.

    Returns ``name, code`` with one row per input name; ``''`` when no row
    contains the name.  Names listed in ``missing`` (for example the
    missing-country marker ``'-'``) are treated as unknown and map to ``''``;
    by default the marker is looked up like any other name.  The names are
    read once: a left containment join keeps names without a match.
    """
    matches = country_name_matches(names, countries, how="left")
    code = F.coalesce(F.min_by("iso3", "ord"), F.lit(""))
    if missing:
        code = F.when(F.col("name").isin(list(missing)), F.lit("")).otherwise(code)
    return matches.groupBy("name").agg(code.alias("code"))


def country_codes(mapping: DataFrame) -> DataFrame:
    """The distinct codes of a name -> code mapping: the keys of the profiles."""
    return mapping.select(F.col("code").alias("country")).distinct()


# A name used by more than 1/HOT_NAME_DIVISOR of the rows in a role is hot.
# At most HOT_NAME_DIVISOR names can be hot, so the hot set is always small
# enough to broadcast.  Hot names are spread over SALTS join partitions.
HOT_NAME_DIVISOR = 1000
SALTS = 32


def hot_names(usage: DataFrame, role: str) -> DataFrame:
    """Names whose ``role`` count (``movie_rows`` or ``user_rows``) exceeds the hot share."""
    total = usage.agg(F.sum(role)).first()[0] or 0
    return usage.filter(F.col(role) > total / HOT_NAME_DIVISOR).select("name")


def encode_column(df: DataFrame, column: str, mapping: DataFrame, broadcastable: bool,
                  hot: DataFrame | None = None) -> DataFrame:
    """Replace one name column of ``df`` by its code (``''`` when unknown).

    With a broadcastable mapping the join is map-side.  Otherwise it
    shuffles; names listed in ``hot`` are then salted: their rows take one
    of ``SALTS`` salts from a hash of the row and their mapping row is
    repeated once per salt, so no single name fills one join partition.
    """
    name_col, code_col = f"_{column}_name", f"_{column}_code"
    lookup = mapping.select(F.col("name").alias(name_col), F.col("code").alias(code_col))
    if broadcastable:
        joined = df.join(F.broadcast(lookup), df[column] == lookup[name_col], "left")
    elif hot is None:
        joined = df.join(lookup, df[column] == lookup[name_col], "left")
    else:
        flags = F.broadcast(hot.select(F.col("name").alias("_hot_name"), F.lit(True).alias("_hot")))
        salted_lookup = (lookup.join(flags, lookup[name_col] == flags["_hot_name"], "left")
                         .select(name_col, code_col,
                                 F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(SALTS - 1)))
                                           .otherwise(F.array(F.lit(0)))).alias("_salt")))
        row_salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(SALTS)).cast("int")
        salted = (df.join(flags, df[column] == flags["_hot_name"], "left")
                  .withColumn("_row_salt", F.when(F.col("_hot"), row_salt).otherwise(F.lit(0)))
                  .drop("_hot_name", "_hot"))
        joined = salted.join(salted_lookup, (salted[column] == salted_lookup[name_col])
                             & (salted["_row_salt"] == salted_lookup["_salt"]), "left")
    return joined.select(*[F.coalesce(code_col, F.lit("")).alias(c) if c == column else F.col(c)
                           for c in df.columns])


def encode_countries(reviews: DataFrame, mapping: DataFrame, columns: tuple[str, ...] | None = None,
                     broadcastable: bool | None = None, usage: DataFrame | None = None) -> DataFrame:
    """Replace both country columns of every row by their codes.

    Null, empty and unmatched names become ``''``; the row count never
    changes.  ``columns`` picks the output columns (all input columns by
    default).  The mapping (one row per distinct name) is broadcast when its
    measured size allows.  Otherwise both joins shuffle; given the names'
    ``usage`` (see ``name_usage``), hot names are salted, else AQE splits
    skewed partitions.
    """
    if broadcastable is None:
        broadcastable = fits_broadcast(mapping, MAX_BROADCAST_ROWS)
    if columns:
        reviews = reviews.select(*columns)
    hot_movie = hot_names(usage, "movie_rows") if usage is not None and not broadcastable else None
    hot_user = hot_names(usage, "user_rows") if usage is not None and not broadcastable else None
    out = encode_column(reviews, "movie_country", mapping, broadcastable, hot_movie)
    return encode_column(out, "user_country", mapping, broadcastable, hot_user)


def name_usage(reviews: DataFrame) -> DataFrame:
    """Per non-empty country name: rows using it as film country and as reviewer country.

    One scan of the facts, aggregated partially before the shuffle; its
    ``name`` column is exactly the observed name set.
    """
    roles = reviews.select(F.explode(F.array(
        F.struct(F.col("movie_country").alias("name"), F.lit(1).alias("m"), F.lit(0).alias("u")),
        F.struct(F.col("user_country").alias("name"), F.lit(0).alias("m"), F.lit(1).alias("u")))).alias("e"))
    return (roles.select("e.*")
            .filter(F.col("name").isNotNull() & (F.col("name") != ""))
            .groupBy("name").agg(F.sum("m").cast("long").alias("movie_rows"),
                                 F.sum("u").cast("long").alias("user_rows")))


def unmatched_country_names(usage: DataFrame, mapping: DataFrame) -> DataFrame:
    """Names that resolve to ``''``, with how many rows use each in each role.

    ``usage`` is the result of ``name_usage`` over the facts.
    """
    unmatched = mapping.filter(F.col("code") == "").select("name")
    return unmatched.join(usage, "name", "left").select(
        "name",
        F.coalesce("movie_rows", F.lit(0).cast("long")).alias("movie_rows"),
        F.coalesce("user_rows", F.lit(0).cast("long")).alias("user_rows"))


def ambiguous_country_names(names: DataFrame, countries: DataFrame) -> DataFrame:
    """Names contained in dimension rows of two or more codes.

    For such names only row order decides the code.  Returns ``name, code``
    (the chosen code), ``candidates`` (distinct codes, ascending) and
    ``matches`` (number of containing rows).  Per name the candidates are
    bounded by the dimension size.
    """
    matches = country_name_matches(names, countries)
    return (matches.groupBy("name").agg(
        F.min_by("iso3", "ord").alias("code"),
        F.sort_array(F.collect_set("iso3")).alias("candidates"),
        F.count(F.lit(1)).alias("matches"))
        .filter(F.size("candidates") >= 2)
        .select("name", "code", "candidates", "matches"))


def validate_country_dimension(countries: DataFrame) -> DataFrame:
    """Rows of the dimension with duplicate names, shared or malformed codes, or padding.

    The dimension is small and fixed, yet the checks are plain aggregates
    joined back, so they need no single task to see the whole table.
    """
    dim = countries.select(
        "ord",
        F.trim("name").alias("name"), F.trim("iso3").alias("iso3"),
        ((F.trim("name") != F.col("name")) | (F.trim("iso2") != F.col("iso2"))
         | (F.trim("iso3") != F.col("iso3"))).alias("padded"))
    name_counts = dim.groupBy("name").agg(F.count(F.lit(1)).alias("_name_rows"))
    code_counts = dim.groupBy("iso3").agg(F.count(F.lit(1)).alias("_code_rows"))
    checked = (dim.join(name_counts, "name", "left").join(code_counts, "iso3", "left")
               .select("ord", "name", "iso3",
                       (F.col("_name_rows") > 1).alias("dup_name"),
                       (F.col("_code_rows") > 1).alias("shared_code"),
                       (~F.coalesce(F.col("iso3").rlike(r"\A[A-Z]{3}\z"), F.lit(False))).alias("bad_code"),
                       F.coalesce("padded", F.lit(False)).alias("padded")))
    return checked.filter(F.col("dup_name") | F.col("shared_code") | F.col("bad_code") | F.col("padded"))
