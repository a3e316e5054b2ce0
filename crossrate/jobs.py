"""Ready-to-run jobs over a folder of stored tables.

Every function takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns the result as a lazy DataFrame
(some jobs also write files, as their documentation says).  The functions
are thin: the work is done by the operators and plans they call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossrate import schemas
from crossrate.operators import aggregates as agg
from crossrate.operators import cleaning, extract, insights, name_repair, pages, quality, tastes, timelines, views
from crossrate.operators import countries as ctry
from crossrate.plans import crawl as crawl_plan
from crossrate.plans import profiles as prof
from crossrate.plans import review_search, review_store, score_model, table_store
from crossrate.session import checkpointed, scratch_dir
from crossrate.sources import csv_files, profiles_json, tables
from crossrate.streaming import profiles as stream_profiles
from crossrate.streaming import reviews as stream_reviews


def _stats(spark: SparkSession, data_dir: str,
           groupings: tuple[int, ...] = (prof.PAIR_SET, prof.FILM_SET)) -> prof.CountryStatistics:
    return prof.country_statistics(tables.film_reviews(spark, data_dir), tables.country_names(spark, data_dir),
                                   groupings=groupings)


def _pair_stats(spark: SparkSession, data_dir: str) -> prof.CountryStatistics:
    return _stats(spark, data_dir, (prof.PAIR_SET,))


# --- country names --------------------------------------------------------

def country_names_observed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct country names used by films or reviewers."""
    return ctry.country_names_observed(tables.film_reviews(spark, data_dir))


def resolve_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each observed name with the code of the first dimension row containing it."""
    names = ctry.country_names_observed(tables.film_reviews(spark, data_dir))
    return ctry.resolve_country_codes(names, tables.country_names(spark, data_dir))


def encode_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review row with both country columns replaced by codes."""
    reviews = tables.film_reviews(spark, data_dir)
    usage = checkpointed(ctry.name_usage(reviews), "name-usage")
    mapping = checkpointed(ctry.resolve_country_codes(usage.select("name"), tables.country_names(spark, data_dir)))
    return ctry.encode_countries(reviews, mapping, columns=("movie_id", "movie_country", "user_country", "user_rating"),
                                 usage=usage)


def country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The codes that get a profile."""
    return _pair_stats(spark, data_dir).codes


def unmatched_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed names no dimension row contains, with their use counts (one pass over the facts)."""
    usage = checkpointed(ctry.name_usage(tables.film_reviews(spark, data_dir)), "name-usage")
    mapping = ctry.resolve_country_codes(usage.select("name"), tables.country_names(spark, data_dir))
    return ctry.unmatched_country_names(usage, mapping)


def ambiguous_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed names contained in dimension rows of different codes."""
    names = ctry.country_names_observed(tables.film_reviews(spark, data_dir))
    return ctry.ambiguous_country_names(names, tables.country_names(spark, data_dir))


def validate_country_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension rows with duplicate names, shared or malformed codes, or padding."""
    return ctry.validate_country_dimension(tables.country_names(spark, data_dir))


# --- country-pair aggregates ----------------------------------------------

def country_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, votes, score sum and mean per (reviewer code, film code)."""
    return _pair_stats(spark, data_dir).stats


def rating_given(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score reviewers of each code give films of each code."""
    return agg.rating_given(_pair_stats(spark, data_dir).stats)


def rating_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score films of each code receive from reviewers of each code."""
    return agg.rating_received(_pair_stats(spark, data_dir).stats)


def votes_given(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of scores reviewers of each code give films of each code."""
    return agg.votes_given(_pair_stats(spark, data_dir).stats)


def votes_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of scores films of each code receive from reviewers of each code."""
    return agg.votes_received(_pair_stats(spark, data_dir).stats)


def avg_rating_given(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-weighted mean score per reviewer code."""
    return agg.avg_rating_given(_pair_stats(spark, data_dir).stats)


def avg_rating_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-weighted mean score per film code."""
    return agg.avg_rating_received(_pair_stats(spark, data_dir).stats)


def films_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct reviewed films per film code."""
    return _stats(spark, data_dir, (prof.FILM_SET,)).films()


def approx_films_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based number of distinct reviewed films per film code."""
    return prof.approx_films_per_country(tables.film_reviews(spark, data_dir), tables.country_names(spark, data_dir))


def build_country_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship: one profile per country code."""
    return _stats(spark, data_dir).profiles()


# --- crawl pages -------------------------------------------------------------

def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing and review attempts tagged with kind, key and page number."""
    return pages.classify_pages(tables.crawl_pages(spark, data_dir))


def successful_page_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages a sequential crawler would have used, per letter or film."""
    return crawl_plan.kept_runs(tables.crawl_pages(spark, data_dir))


def crawl_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per letter or film: attempts, kept pages and the stopping status."""
    return pages.crawl_run_summary(pages.classify_pages(tables.crawl_pages(spark, data_dir)))


def unanswered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing and review urls that never got a response."""
    return pages.unanswered_urls(pages.classify_pages(tables.crawl_pages(spark, data_dir)))


def catalog_review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept review pages of catalogued films, once per catalogue listing."""
    runs = crawl_plan.kept_runs(tables.crawl_pages(spark, data_dir))
    return pages.catalog_review_pages(runs, tables.film_catalog(spark, data_dir))


# --- page extraction and cleaning ---------------------------------------------

def _crawl(spark: SparkSession, data_dir: str):
    crawl = tables.crawl_pages(spark, data_dir)
    return crawl, crawl_plan.kept_runs(crawl)


def extract_movie_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fields of every film card on the kept listing pages."""
    crawl, runs = _crawl(spark, data_dir)
    return extract.extract_movie_cards(crawl, runs)


def _parsed_review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    crawl, runs = _crawl(spark, data_dir)
    return extract.parse_review_pages(crawl, runs)


def extract_page_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film country, average and vote-count texts of every kept review page."""
    return extract.page_headers(_parsed_review_pages(spark, data_dir))


def extract_review_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fields of every review item on the kept review pages."""
    return extract.review_items(_parsed_review_pages(spark, data_dir))


def parse_card_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card rating and vote count read as numbers."""
    return cleaning.parse_card_numbers(extract_movie_cards(spark, data_dir))


def parse_header_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review-page average and vote count read as numbers."""
    return cleaning.parse_header_numbers(extract_page_headers(spark, data_dir))


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored title and release year of each film card."""
    return cleaning.clean_titles(extract_movie_cards(spark, data_dir))


def split_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewer city and country of each review item."""
    return cleaning.split_locations(extract_review_items(spark, data_dir))


def parse_review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review date of each item as epoch milliseconds at UTC midnight."""
    return cleaning.parse_review_dates(extract_review_items(spark, data_dir))


def score_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Helpfulness percentage of each review item."""
    return cleaning.score_helpfulness(extract_review_items(spark, data_dir))


def scrub_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review texts without line/paragraph separators and pipes."""
    return cleaning.scrub_review_text(extract_review_items(spark, data_dir))


def filter_valid_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film cards accepted as catalogue rows, with their page keys."""
    return cleaning.filter_valid_movies(extract_movie_cards(spark, data_dir))[0]


def movie_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film cards not accepted, with the first failed check."""
    return cleaning.filter_valid_movies(extract_movie_cards(spark, data_dir))[1]


def filter_valid_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review items accepted as fact rows, with their page keys."""
    return cleaning.filter_valid_reviews(extract_review_items(spark, data_dir))[0]


def review_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review items not accepted, with the first failed check."""
    return cleaning.filter_valid_reviews(extract_review_items(spark, data_dir))[1]


# --- end-to-end crawl jobs ---------------------------------------------------------

def build_catalog_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue from the stored listing pages; CSV and rejects written to a new scratch folder."""
    return crawl_plan.build_catalog(tables.crawl_pages(spark, data_dir), scratch_dir(spark, "catalog")).accepted


def build_reviews_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review facts from the stored review pages of catalogued films; export and rejects written."""
    return crawl_plan.build_reviews(tables.crawl_pages(spark, data_dir), tables.film_catalog(spark, data_dir),
                                    scratch_dir(spark, "reviews")).accepted


def load_or_build_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored catalogue (``film_catalog``) when present, else one built from the pages."""
    return crawl_plan.load_or_build_catalog(
        spark, tables.table_path(data_dir, "film_catalog"), tables.crawl_pages(spark, data_dir),
        reader=lambda s, p: s.read.parquet(p).select(*schemas.CATALOG_COLUMNS),
        writer=lambda df, p: df.write.parquet(p))


def pages_to_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl pages and stored catalogue to country profiles; reviews stored first, JSON written."""
    out = scratch_dir(spark, "pages-to-profiles")
    reviews = crawl_plan.build_reviews(tables.crawl_pages(spark, data_dir), tables.film_catalog(spark, data_dir)).accepted
    reviews.write.parquet(f"{out}/reviews")
    profiles = checkpointed(
        prof.build_country_profiles(spark.read.parquet(f"{out}/reviews"), tables.country_names(spark, data_dir)))
    profiles_json.write_profiles_json(profiles, f"{out}/profiles_json")
    return profiles


def refresh_reviews_from_recrawl(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The stored reviews with every recrawled film's reviews replaced, as a new committed version.

    The versions are kept in the folder ``store``, where the next run builds on them; it starts from
    ``film_reviews`` when the store is new.  Without ``store`` a new scratch folder is used.
    """
    recrawled = crawl_plan.build_reviews(tables.crawl_pages(spark, data_dir), tables.film_catalog(spark, data_dir)).accepted
    return review_store.refresh(spark, store or scratch_dir(spark, "review-store"), recrawled,
                                initial=tables.table_path(data_dir, "film_reviews"))


def _recrawled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl_plan.build_reviews(tables.crawl_pages(spark, data_dir), tables.film_catalog(spark, data_dir)).accepted


def preview_map_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country pairs whose votes or mean score the stored crawl would change; nothing stored is touched."""
    return review_store.pair_changes(tables.film_reviews(spark, data_dir), _recrawled_reviews(spark, data_dir),
                                     tables.country_names(spark, data_dir))


def refresh_catalog_from_recrawl(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The stored catalogue with the films of a new crawl added or renewed, kept in the folder ``store``."""
    listed = crawl_plan.build_catalog(tables.crawl_pages(spark, data_dir)).accepted
    return table_store.refresh(spark, store or scratch_dir(spark, "catalog-store"), schemas.CATALOG, listed,
                               initial=tables.film_catalog(spark, data_dir))


def update_map_from_crawls(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Country profiles after applying the crawl month by month to the stored reviews.

    The review table and the published object (``profiles.json``, replaced by
    each run) are kept in the folder ``store``, or in a new scratch folder.
    """
    root = store or scratch_dir(spark, "map-store")
    reviews = review_store.apply_crawls(
        spark, f"{root}/reviews", review_store.crawl_months(tables.crawl_pages(spark, data_dir)),
        tables.film_catalog(spark, data_dir), initial=tables.table_path(data_dir, "film_reviews"))
    profiles = checkpointed(prof.build_country_profiles(reviews, tables.country_names(spark, data_dir)))
    profiles_json.publish_profiles_json(profiles, f"{root}/profiles.json")
    return profiles


def crawl_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next page to fetch for every listing letter and catalogued film that is not complete."""
    return pages.crawl_worklist(pages.classify_pages(tables.crawl_pages(spark, data_dir)), tables.film_catalog(spark, data_dir))


def page_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every crawled url with the time it was valid."""
    return timelines.page_history(tables.crawl_pages(spark, data_dir))


# --- publishing: JSON object and map views --------------------------------------

def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpointed(_stats(spark, data_dir).profiles())


def export_profiles_json(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The profiles as one JSON object (one row, column ``json``), also written as a file.

    The file goes to the folder ``store``, which must not exist yet, or to a new scratch folder.
    """
    profiles = _profiles(spark, data_dir)
    out = store or scratch_dir(spark, "profiles-json")
    profiles_json.write_profiles_json(profiles, out, mode="errorifexists")
    return spark.read.text(out, wholetext=True).select(F.col("value").alias("json"))


def profiles_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the profiles object and read it back as one row per country."""
    out = scratch_dir(spark, "profiles-json")
    profiles_json.write_profiles_json(_profiles(spark, data_dir), out)
    return profiles_json.read_profiles_json(spark, out)


def country_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile and direction, the counterpart means and votes the map shows."""
    return views.country_slice(_profiles(spark, data_dir))


def map_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every view of the profiles joined to the map regions."""
    return views.map_layer(_profiles(spark, data_dir), tables.map_regions(spark, data_dir))


def color_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map layer rows coloured with the fixed and the country-average midpoint."""
    layer = views.map_layer(_profiles(spark, data_dir), tables.map_regions(spark, data_dir), with_country_avg=True)
    return views.color_layer(layer)


def label_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map layer rows with hover labels."""
    return views.label_layer(views.map_layer(_profiles(spark, data_dir), tables.map_regions(spark, data_dir)))


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side-panel text per profiled country with a map region."""
    return views.country_summary(_profiles(spark, data_dir), tables.map_regions(spark, data_dir))


def map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile codes without a region and regions without a profile."""
    return views.map_coverage(_profiles(spark, data_dir), tables.map_regions(spark, data_dir))


def publish_map_layers(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every map view precomputed and written as a Parquet table for the front end.

    The table goes to the folder ``store``, which must not exist yet, or to a new scratch folder.
    """
    layers = views.map_layers(_profiles(spark, data_dir), tables.map_regions(spark, data_dir))
    out = store or scratch_dir(spark, "map-layers")
    layers.write.parquet(out)
    return spark.read.parquet(out)


def country_map_view(spark: SparkSession, data_dir: str, country: str = "CAS", direction: str = "given",
                     use_avg: bool = False) -> DataFrame:
    """One view of the map: colour and label of every region for a country, direction and midpoint."""
    return views.map_view(_profiles(spark, data_dir), tables.map_regions(spark, data_dir), country, direction, use_avg)


# --- round trips of the exchanged files ------------------------------------------

def catalog_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the catalogue as quoted CSV and read it back by position."""
    out = scratch_dir(spark, "catalog-csv")
    csv_files.write_catalog_csv(tables.film_catalog(spark, data_dir), out)
    return csv_files.read_catalog_csv(spark, out)


# --- data quality ----------------------------------------------------------------

def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films listed without reviews and reviewed films missing from the catalogue."""
    return quality.catalog_coverage(tables.film_catalog(spark, data_dir), tables.film_reviews(spark, data_dir))


def duplicate_catalog_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films listed more than once in the stored catalogue."""
    return quality.duplicate_catalog_films(tables.film_catalog(spark, data_dir))


def repeated_review_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films whose review rows were exported more than once."""
    return quality.repeated_review_blocks(tables.film_reviews(spark, data_dir))


# --- streaming ---------------------------------------------------------------------

def streaming_country_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles kept current by a stream over the review rows; the state after all rows arrived."""
    root = scratch_dir(spark, "profile-stream")
    query = stream_profiles.start_profile_stream(
        stream_profiles.review_stream(spark, *tables.stream_source(spark, data_dir, "film_reviews")), root)
    query.awaitTermination()
    return stream_profiles.current_profiles(spark, root, tables.country_names(spark, data_dir))


def streaming_review_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review facts extracted by a stream over the crawl pages; all emitted rows after the last page."""
    root = scratch_dir(spark, "review-stream")
    query = stream_reviews.start_review_extraction_stream(
        stream_reviews.page_stream(spark, *tables.stream_source(spark, data_dir, "crawl_pages")), root)
    query.awaitTermination()
    return stream_reviews.extracted_reviews(spark, root, tables.film_catalog(spark, data_dir))


# --- further analyses ------------------------------------------------------------

def country_rating_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country pair, mean score minus the films' site average."""
    return insights.country_rating_bias(tables.film_reviews(spark, data_dir), tables.country_names(spark, data_dir))


def reviews_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer code and review year: rows, scores and mean score."""
    return insights.reviews_per_year(tables.film_reviews(spark, data_dir), tables.country_names(spark, data_dir))


def top_counterparts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer code, the three film codes it rates highest (at least five scores)."""
    return insights.top_counterparts(_pair_stats(spark, data_dir).stats)


def country_pair_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country pair, the mean score with its standard deviation and 95% interval half width."""
    return insights.country_pair_significance(tables.film_reviews(spark, data_dir),
                                              tables.country_names(spark, data_dir))


def film_country_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per film code and release year, the films reviewed and the mean score they received."""
    return insights.film_country_trend(tables.film_reviews(spark, data_dir), tables.film_catalog(spark, data_dir),
                                       tables.country_names(spark, data_dir))


def reviewer_country_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reviewer code, the change of its mean score from one review year to the next."""
    return timelines.reviewer_country_drift(reviews_per_year(spark, data_dir))


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each film's reviews follow each other closely."""
    return timelines.review_bursts(tables.film_reviews(spark, data_dir))


def similar_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the film scores of every two reviewer codes."""
    return tastes.similar_countries(tables.film_reviews(spark, data_dir), tables.country_names(spark, data_dir))


def films_reviewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of films that at least ten people have all reviewed."""
    return tastes.films_reviewed_together(tables.film_reviews(spark, data_dir))


def consensus_scores(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Film scores with unreliable reviewers counting less; their reliability is written to the folder ``store``."""
    films, reviewers = tastes.consensus_scores(tables.film_reviews(spark, data_dir))
    reviewers.write.parquet(store or scratch_dir(spark, "reviewer-reliability"))
    return films


def country_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known names spelled like the observed names that the dimension cannot resolve."""
    return name_repair.country_name_suggestions(unmatched_country_names(spark, data_dir), tables.country_names(spark, data_dir))


# --- score predictions and search ------------------------------------------------

def _stored_model(spark: SparkSession, reviews: DataFrame, store: str | None) -> DataFrame:
    """The score model learned from the older reviews, written to ``store`` and read back."""
    path = store or scratch_dir(spark, "score-model")
    score_model.fit(reviews.filter(F.col("timestamp_ms") < score_model.LEARN_UNTIL_MS)).write.parquet(path)
    return spark.read.parquet(path)


def predict_review_scores(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The newer reviews with the scores that a model of the older ones predicts; the model goes to the folder ``store``."""
    reviews = tables.film_reviews(spark, data_dir)
    newer = (reviews.filter(F.col("timestamp_ms") >= score_model.LEARN_UNTIL_MS)
             .select("movie_id", "movie_country", "user_name", "user_country", "timestamp_ms", "user_rating"))
    return score_model.predict(_stored_model(spark, reviews, store), newer)


def recommend_films(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Ten films for every named reviewer that they have not reviewed, by predicted score."""
    reviews = tables.film_reviews(spark, data_dir)
    return score_model.recommend(_stored_model(spark, reviews, store), reviews)


def search_reviews(spark: SparkSession, data_dir: str, searches: tuple[str, ...] = ("mar lor", "GUTÚ", "tú ñe bré"),
                   store: str | None = None) -> DataFrame:
    """The ten reviews that match each search best, from an index built in the new folder ``store``."""
    root = store or scratch_dir(spark, "review-index")
    review_search.build_index(tables.film_reviews(spark, data_dir), root)
    return review_search.search(spark, root, list(searches))
