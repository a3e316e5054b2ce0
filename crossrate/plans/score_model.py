"""Predict the score a reviewer gives a film, and recommend films by it.

A score is the general mean plus what the two countries, the film and the
reviewer add to it.  These effects are fitted to what the others leave
unexplained, in turn and repeatedly, and held back where there are few scores.
The model is one table of effects, stored as Parquet, and can score any pair of
a reviewer and a film, known or not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crossrate.operators.sizing import fits_broadcast
from crossrate.operators.tastes import named_reviewers
from crossrate.session import checkpointed

# The columns an effect belongs to, and how many scores hold it back by half.
EFFECTS = {"countries": (("user_country", "movie_country"), 20), "film": (("movie_id",), 60),
           "reviewer": (("user_name", "user_country"), 60)}
ROUNDS = 2
LEARN_UNTIL_MS = 1_451_606_400_000  # 2016-01-01 00:00 UTC
RECOMMENDED = 10


def _key(columns: tuple[str, ...]) -> Column:
    """The values of the columns as one text; a missing value equals a missing value."""
    return F.to_json(F.array(*[F.col(c) for c in columns]))


def _with_effect(rows: DataFrame, effects: DataFrame, kind: str) -> DataFrame:
    """Rows with the effect of their key, 0 when the model does not know it."""
    own = effects.select(F.col("key").alias("_key"), F.col("effect").alias(kind))
    joined = rows.withColumn("_key", _key(EFFECTS[kind][0])).join(F.broadcast(own) if fits_broadcast(own) else own, "_key", "left")
    return joined.withColumn(kind, F.coalesce(kind, F.lit(0.0))).drop("_key")


def fit(reviews: DataFrame) -> DataFrame:
    """The model learned from all rows with a score: ``kind``, ``key``, ``effect``, and the general mean as kind ``mean``."""
    scored = reviews.filter(F.col("user_rating").isNotNull())
    mean = scored.agg(F.avg("user_rating")).first()[0]
    general = reviews.sparkSession.createDataFrame([("mean", "", mean)] if mean is not None else [], "kind string, key string, effect double")
    if mean is None:
        return general
    columns = sorted({c for keys, _ in EFFECTS.values() for c in keys})
    rest = scored.select(*columns, (F.col("user_rating") - mean).alias("rest"))
    parts = [general]
    for _ in range(ROUNDS):
        for kind, (keys, weight) in EFFECTS.items():
            rest = checkpointed(rest, "unexplained")
            found = checkpointed(rest.groupBy(_key(keys).alias("key"))
                                 .agg((F.sum("rest") / (F.count(F.lit(1)) + weight)).alias("effect")), "effects")
            parts.append(found.select(F.lit(kind).alias("kind"), "key", "effect"))
            rest = _with_effect(rest, found, kind).withColumn("rest", F.col("rest") - F.col(kind)).drop(kind)
    model = parts[0]
    for part in parts[1:]:
        model = model.union(part)
    return model.groupBy("kind", "key").agg(F.sum("effect").alias("effect"))


def predict(model: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows with ``predicted_rating``, from 1 to 10; null when the model has learned nothing.

    Only the film, the reviewer and their countries are looked at.
    """
    columns = rows.columns
    mean = model.filter("kind = 'mean'").select("effect").first()
    for kind in EFFECTS:
        rows = _with_effect(rows, model.filter(F.col("kind") == kind), kind)
    score = F.lit(mean["effect"] if mean else None).cast("double") + sum(F.col(kind) for kind in EFFECTS)
    return rows.select(*columns, F.when(score.isNotNull(), F.greatest(F.lit(1.0), F.least(F.lit(10.0), score))).alias("predicted_rating"))


def recommend(model: DataFrame, reviews: DataFrame, count: int = RECOMMENDED) -> DataFrame:
    """For every named reviewer the ``count`` films with the highest predicted scores that they have not reviewed.

    All reviewers of a country see the films in the same order, since their
    own effect is the same for every film.  A reviewer of n films therefore
    needs only the first n + ``count`` places of that order, and those come
    from the first places of each film country.  Film countries that nobody
    in the reviewer's country has reviewed are left out.  Equal predictions
    are ordered by film id.
    """
    reviewed = checkpointed(named_reviewers(reviews).select("user_name", "user_country", "movie_id").distinct(), "reviewed")
    people = reviewed.groupBy("user_name", "user_country").agg(F.count(F.lit(1)).alias("films"))
    places = people.groupBy(F.coalesce("user_country", F.lit("\0")).alias("country")).agg((F.max("films") + count).alias("places"))
    films = _with_effect(reviews.groupBy("movie_id").agg(F.min("movie_country").alias("movie_country")),
                         model.filter("kind = 'film'"), "film")
    films = films.withColumn("film_place", F.row_number().over(Window.partitionBy("movie_country").orderBy(F.desc("film"), "movie_id")))
    pairs = _with_effect(reviews.select("user_country", "movie_country").distinct(), model.filter("kind = 'countries'"), "countries")
    pairs = pairs.withColumn("country", F.coalesce("user_country", F.lit("\0"))).drop("user_country").join(places, "country")
    order = Window.partitionBy("country").orderBy(F.desc(F.col("countries") + F.col("film")), "movie_id")
    ranked = checkpointed(pairs.join(films, "movie_country").filter("film_place <= places")
                          .withColumn("place", F.row_number().over(order)).filter("place <= places")
                          .select("country", "place", "movie_id", "movie_country"), "ranked-films")
    offered = (people.select("*", F.coalesce("user_country", F.lit("\0")).alias("country"),
                             F.explode(F.sequence(F.lit(1), (F.col("films") + count).cast("int"))).alias("place"))
               .join(ranked, ["country", "place"]))
    same = [offered[c].eqNullSafe(reviewed[c]) for c in ("user_name", "user_country", "movie_id")]
    fresh = offered.join(reviewed, same[0] & same[1] & same[2], "left_anti")
    rank = F.row_number().over(Window.partitionBy("user_name", "user_country").orderBy("place"))
    chosen = fresh.withColumn("rank", rank).filter(F.col("rank") <= count).select("user_name", "user_country", "rank", "movie_id", "movie_country")
    return predict(model, chosen)
