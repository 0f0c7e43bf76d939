"""Runnable jobs: each reads the project tables from a folder and returns its result.

Every job takes ``(spark, folder)`` where ``folder`` holds the tables as
``{folder}/{name}.parquet``. Jobs that must leave files behind (reports, token
tables, merged tables, checkpoints) write them to a new folder under the
session's shared working folder (``spark.checkpoint.dir``) and return what
they wrote, read back where that is the point of the job.

Jobs that keep a table or a stream current also take ``state``, a folder that
stays from run to run. A run with the same ``state`` goes on from the tables and
checkpoints there, also after a run that was stopped; without it, a run starts afresh.

The analyses themselves are in :mod:`cinelex.plans`; these functions only wire
tables to them.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelex.operators.relational import spread
from cinelex.plans import (
    approximate,
    communities,
    cube,
    history,
    ingest,
    learning,
    lookups,
    maintenance,
    rating_rows,
    ratings,
    reports,
    reviews,
    search,
    spelling,
    taste,
)
from cinelex.sources import feed as fd
from cinelex.sources import files
from cinelex.sources import tables as t
from cinelex.sources import versioned
from cinelex.sources.text import write_tsv
from cinelex.streaming import jobs as streams
from cinelex.streaming import sittings
from cinelex.workspace import new_folder

log = logging.getLogger(__name__)


def _kept(spark: SparkSession, name: str, state: str | None) -> str:
    return f"{state.rstrip('/')}/{name}" if state else new_folder(spark, name)


def _made_once(spark: SparkSession, name: str, state: str | None, make: Callable[[str], None]) -> str:
    """The folder that ``make`` filled in this or an earlier run with the same ``state``.

    Each attempt gets a folder of its own. Only a finished one is listed, so a run
    that was stopped leaves nothing that a later one would take for whole.
    """
    listing = f"{_kept(spark, name, state)}/finished"
    known = versioned.read_existing(spark, listing, "folder string")
    first = None if known is None else known.first()
    if first:
        return first.folder
    made = f"{_kept(spark, name, state)}/{uuid.uuid4().hex[:12]}"
    make(made)
    spark.createDataFrame([(made,)], "folder string").coalesce(1).write.mode("append").parquet(listing)
    return made


# --- ratings ---------------------------------------------------------------

def movie_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.movie_rating_summary(t.ratings(spark, folder), t.movies(spark, folder))


def top_rated_movie(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.top_rated_movie(t.ratings(spark, folder), t.movies(spark, folder))


def most_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.most_rated_movies(t.ratings(spark, folder), t.movies(spark, folder))


def movie_rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.movie_rating_histogram(t.ratings(spark, folder), t.movies(spark, folder))


def movie_rating_span(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.movie_rating_span(t.ratings(spark, folder), t.movies(spark, folder))


def genre_rating_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.genre_rating_summary(t.ratings(spark, folder), t.movies(spark, folder))


def top_movies_per_genre(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.top_movies_per_genre(t.ratings(spark, folder), t.movies(spark, folder))


def rating_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.rating_by_gender(
        t.ratings(spark, folder), t.movies(spark, folder), t.raters(spark, folder)
    )


def rating_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.rating_by_age_group(
        t.ratings(spark, folder), t.movies(spark, folder), t.raters(spark, folder)
    )


def genre_rating_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.genre_rating_by_gender(
        t.ratings(spark, folder), t.movies(spark, folder), t.raters(spark, folder)
    )


def genre_rating_by_age_group(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.genre_rating_by_age_group(
        t.ratings(spark, folder), t.movies(spark, folder), t.raters(spark, folder)
    )


def rater_activity(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.rater_activity(t.ratings(spark, folder))


def monthly_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.monthly_rating_trend(t.ratings(spark, folder))


def genre_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.genre_rating_trend(t.ratings(spark, folder), t.movies(spark, folder))


def title_rating_drift(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.title_rating_drift(t.ratings(spark, folder), t.movies(spark, folder))


def rater_genre_affinity(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.rater_genre_affinity(t.ratings(spark, folder), t.movies(spark, folder))


def rater_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.rater_cohorts(t.ratings(spark, folder))


# --- rating rows and lookups -----------------------------------------------

def current_movies(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.current_movies(t.movies(spark, folder))


def current_raters(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.current_raters(t.raters(spark, folder))


def movie_genres(spark: SparkSession, folder: str) -> DataFrame:
    return lookups.movie_genres(t.movies(spark, folder))


def rated_with_titles(spark: SparkSession, folder: str) -> DataFrame:
    return rating_rows.rated_with_titles(t.ratings(spark, folder), t.movies(spark, folder))


def star_joined_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return rating_rows.star_joined_ratings(
        t.ratings(spark, folder), t.movies(spark, folder), t.raters(spark, folder)
    )


def rating_lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    return rating_rows.rating_lookup_misses(t.ratings(spark, folder), t.movies(spark, folder))


def rater_age_bands(spark: SparkSession, folder: str) -> DataFrame:
    return rating_rows.rater_age_bands(t.raters(spark, folder))


def title_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return rating_rows.title_collisions(t.movies(spark, folder))


def repeated_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    return rating_rows.repeated_rating_lines(t.ratings(spark, folder))


def late_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return rating_rows.late_ratings(t.ratings(spark, folder))


# --- reports ---------------------------------------------------------------

def _written(spark: SparkSession, name: str, report: DataFrame, order: list[str]) -> DataFrame:
    """Compute the report once into a table, write its text lines from that table, return the table."""
    out = new_folder(spark, name)
    report.write.parquet(f"{out}/rows")
    stored = spark.read.parquet(f"{out}/rows")
    reports.write_report(stored, f"{out}/text", order)
    return stored


def movie_rating_report(spark: SparkSession, folder: str) -> DataFrame:
    report = reports.movie_rating_report(t.ratings(spark, folder), t.movies(spark, folder))
    return _written(spark, "movie_rating_report", report, ["section", "title"])


def genre_rating_report(spark: SparkSession, folder: str) -> DataFrame:
    report = reports.genre_rating_report(t.ratings(spark, folder), t.movies(spark, folder))
    return _written(spark, "genre_rating_report", report, ["genre"])


def gender_rating_report(spark: SparkSession, folder: str) -> DataFrame:
    report = reports.gender_rating_report(
        t.ratings(spark, folder), t.movies(spark, folder), t.raters(spark, folder)
    )
    return _written(spark, "gender_rating_report", report, ["title"])


def age_group_rating_report(spark: SparkSession, folder: str) -> DataFrame:
    report = reports.age_group_rating_report(
        t.ratings(spark, folder), t.movies(spark, folder), t.raters(spark, folder)
    )
    return _written(spark, "age_group_rating_report", report, ["title"])


def rating_history_features(spark: SparkSession, folder: str) -> DataFrame:
    return history.rating_history_features(t.ratings(spark, folder), t.movies(spark, folder))


def rating_bursts(spark: SparkSession, folder: str) -> DataFrame:
    return history.rating_bursts(t.ratings(spark, folder), t.movies(spark, folder))


def rating_cube(spark: SparkSession, folder: str) -> DataFrame:
    return cube.rating_cube(t.ratings(spark, folder), t.movies(spark, folder), t.raters(spark, folder))


def misspelt_titles(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Pairs of titles of the movie table, landed movies included, that are probably one film spelt in two ways."""
    return spelling.misspelt_titles(_merged_movies(spark, folder, state))


# --- reviews ---------------------------------------------------------------

def _review_text(spark: SparkSession, folder: str) -> DataFrame:
    """The review table, spread over all task slots before its text is cleaned."""
    return spread(t.hotel_reviews(spark, folder))


def _tokens(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.review_tokens(_review_text(spark, folder), t.stopwords(spark, folder))


def review_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Store the review tokens as headerless tab-separated text for later jobs; return the stored rows."""
    out = new_folder(spark, "review_tokens")
    write_tsv(_tokens(spark, folder), out)
    return files.scan_tokens(spark, out)


def token_table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Store the tokens as tab-separated text and return them read back with their schema."""
    out = new_folder(spark, "review_tokens")
    write_tsv(_tokens(spark, folder), out)
    return files.scan_tokens(spark, out)


def normalized_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.normalized_reviews(_review_text(spark, folder))


def word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.word_frequencies(_tokens(spark, folder))


def frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.frequent_words(_tokens(spark, folder))


def stopword_hits(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.stopword_hits(_review_text(spark, folder), t.stopwords(spark, folder))


def category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.category_vocabulary(_tokens(spark, folder))


def review_length_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.review_length_by_category(
        _review_text(spark, folder), t.stopwords(spark, folder)
    )


def duplicate_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.duplicate_reviews(_review_text(spark, folder))


def reviews_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.reviews_by_label(t.hotel_reviews(spark, folder), "category")


def reviews_by_aspect(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.reviews_by_label(t.hotel_reviews(spark, folder), "aspect")


def review_label_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.review_label_matrix(t.hotel_reviews(spark, folder))


def negative_share_by_aspect(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.negative_share_by_aspect(t.hotel_reviews(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.preview_rows(t.hotel_reviews(spark, folder))


def top_negative_aspects(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.top_aspects(_tokens(spark, folder), "negative")


def top_positive_aspects(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.top_aspects(_tokens(spark, folder), "positive")


def top_negative_aspects_by_review(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.top_aspects(t.hotel_reviews(spark, folder), "negative", counted="id")


def top_positive_aspects_by_review(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.top_aspects(t.hotel_reviews(spark, folder), "positive", counted="id")


def top_positive_words(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.top_words_per_category(_tokens(spark, folder), "positive")


def top_negative_words(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.top_words_per_category(_tokens(spark, folder), "negative")


def top_category_words(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.top_words_per_category(_tokens(spark, folder))


def word_sentiment_lean(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.word_sentiment_lean(_tokens(spark, folder))


def top_words_per_aspect(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.top_words_per_aspect(_tokens(spark, folder))


def distinctive_category_words(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.distinctive_category_words(_tokens(spark, folder))


def review_phrases(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.review_phrases(_review_text(spark, folder))


def review_search(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The ten reviews that match each short landed review best, from a stored word index of all reviews."""
    stopwords = t.stopwords(spark, folder)
    index = _made_once(spark, "review_index", state, lambda out: search.build_index(_review_text(spark, folder), stopwords, out))
    landed = ingest.ingest_review_lines(t.feed_lines(spark, folder))
    return search.search(spark, index, search.search_words(landed, stopwords))


# --- landing and table maintenance -----------------------------------------

def _write_by_kind(rows: DataFrame, out: str) -> None:
    """Write ``rows`` with a folder for each of the two kinds; both files stay open, so that no task sorts its rows by kind."""
    conf, setting = rows.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, "2")
    try:
        rows.write.partitionBy("kind").parquet(out)
    finally:
        conf.set(setting, before)


def _parsed_once(spark: SparkSession, parsed: DataFrame, name: str) -> DataFrame:
    """Parsed lines, written in one pass and read again: good ones under ``kind=accepted``, others under ``kind=quarantine``."""
    out = new_folder(spark, name)
    rows = parsed.withColumn("kind", F.when(F.col("reason").isNull(), "accepted").otherwise("quarantine"))
    _write_by_kind(rows, out)
    return spark.read.schema(rows.schema).parquet(out)


def ingest_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landed rating lines; malformed ratings go to a quarantine table."""
    parsed = _parsed_once(spark, ingest.rating_lines(t.feed_lines(spark, folder)), "rating_lines")
    return fd.accepted(parsed.where("kind = 'accepted'"), fd.RATING_COLUMNS)


def ingest_movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_movie_lines(t.feed_lines(spark, folder))


def ingest_user_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Parse landed user lines; malformed ages go to a quarantine table."""
    parsed = _parsed_once(spark, ingest.user_lines(t.feed_lines(spark, folder)), "user_lines")
    return fd.accepted(parsed.where("kind = 'accepted'"), fd.USER_COLUMNS)


def ingest_review_lines(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Parse landed review lines and append each to a review table once."""
    rows = learning.stored(ingest.ingest_review_lines(t.feed_lines(spark, folder)), "review_lines")
    versioned.append_new(spark, rows, _kept(spark, "hotel_reviews_appended", state), "line_id")
    return rows


def upsert_movies(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Merge landed movie lines into a movie table and commit it as a new version."""
    return _merged_movies(spark, folder, state).select(*maintenance.MOVIE_FIELDS, "source")


def _merged_movies(spark: SparkSession, folder: str, state: str | None) -> DataFrame:
    return maintenance.apply_feed(
        _kept(spark, "movies", state), t.movies(spark, folder),
        ingest.ingest_movie_lines(t.feed_lines(spark, folder)), "movie_id", maintenance.MOVIE_FIELDS,
    )


def upsert_raters(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Merge landed user lines into a rater table and commit it as a new version."""
    merged = maintenance.apply_feed(
        _kept(spark, "raters", state), t.raters(spark, folder),
        ingest.ingest_user_lines(t.feed_lines(spark, folder)), "user_id", maintenance.RATER_FIELDS,
    )
    return merged.select(*maintenance.RATER_FIELDS, "source")


APPENDED_SCHEMA = (
    "line_id bigint, line_no bigint, user_id string, movie_id string, rating double, ts bigint"
)


def append_rating_batch(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Append the landed rating file to the ratings as shard 3, each line exactly once.

    The appended rows keep their feed ``line_id``; a rerun or a restart only
    adds lines the shard does not hold yet. Malformed lines are quarantined
    the same way.
    """
    shard = _kept(spark, "ratings_shard3", state)
    parsed = _parsed_once(spark, ingest.rating_lines(t.feed_lines(spark, folder)), "rating_lines")
    versioned.append_new(spark, fd.accepted(parsed, fd.RATING_COLUMNS), shard, "line_id")
    versioned.append_new(spark, fd.quarantined(parsed), f"{shard}_quarantine", "line_id")
    appended = ingest.as_rating_shard(versioned.read_appended(spark, shard, APPENDED_SCHEMA))
    return t.ratings(spark, folder).select(*ingest.APPENDED_RATING_COLUMNS).unionByName(appended)


def refresh_from_feed(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Bring the movie, rater and rating tables up to date with the landed files; returns each title's change.

    Malformed rating and user lines go to quarantine tables. Landed ratings are
    stored as a shard of their own beside the given ones.
    """
    movies = _merged_movies(spark, folder, state)
    upsert_raters(spark, folder, state)
    users = fd.quarantined(ingest.user_lines(t.feed_lines(spark, folder)))
    versioned.append_new(spark, users, _kept(spark, "raters_quarantine", state), "line_id")
    rated = append_rating_batch(spark, folder, state)
    return maintenance.summary_changes(t.ratings(spark, folder), t.movies(spark, folder), rated, movies)


def quarantine_bad_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every rating row: failing rows with reasons to a quarantine table, the rest to a clean one."""
    checked = maintenance.rating_checks(
        t.ratings(spark, folder), t.movies(spark, folder), t.raters(spark, folder)
    )
    out = new_folder(spark, "rating_checks")
    split = maintenance.split_checked(checked)
    _write_by_kind(split, out)
    # the schema is given, as a table without bad or without clean rows lacks that folder
    return spark.read.schema(split.schema).parquet(out).where("kind = 'quarantine'").select("shard", "line_no", "reason")


# --- approximate -------------------------------------------------------------

def approx_distinct_raters_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_distinct_raters_per_movie(
        t.ratings(spark, folder), t.movies(spark, folder)
    )


def approx_movie_rating_median(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_movie_rating_median(t.ratings(spark, folder), t.movies(spark, folder))


def approx_rating_quantiles_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_rating_quantiles_by_genre(
        t.ratings(spark, folder), t.movies(spark, folder)
    )


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    return approximate.approx_frequent_words(_tokens(spark, folder))


# --- streaming ---------------------------------------------------------------
# Each job streams the table's files to the end (available-now trigger) with a
# checkpoint and a published changelog beside it, then returns
# the published result.


def _stream(spark: SparkSession, folder: str, name: str):
    return streams.stream_table(spark, t.table_glob(folder, name), t.SCHEMAS[name])


def streaming_movie_rating_summary(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    base = _kept(spark, "streaming_movie_rating_summary", state)
    movies = t.movies(spark, folder)
    totals = streams.movie_rating_totals(_stream(spark, folder, "ratings"))
    streams.start(totals, f"{base}/checkpoint", f"{base}/table").awaitTermination()
    return streams.summary_from_totals(streams.current_rows(spark, f"{base}/table", "movie_id"), movies)


def streaming_hourly_rating_counts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    base = _kept(spark, "streaming_hourly_rating_counts", state)
    totals = streams.hourly_rating_totals(_stream(spark, folder, "ratings"))
    streams.start(totals, f"{base}/checkpoint", f"{base}/table").awaitTermination()
    return streams.hourly_from_totals(streams.current_rows(spark, f"{base}/table", "window_start"))


def streaming_review_word_counts(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    base = _kept(spark, "streaming_review_word_counts", state)
    counts = streams.review_word_counts(
        _stream(spark, folder, "hotel_reviews"), t.stopwords(spark, folder)
    )
    streams.start(counts, f"{base}/checkpoint", f"{base}/table").awaitTermination()
    return streams.current_rows(spark, f"{base}/table", "word")


def streaming_feed_ingest(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    base = _kept(spark, "streaming_feed_ingest", state)
    lines = streams.landed_rating_lines(_stream(spark, folder, "feed_lines"))
    writer = streams.feed_ingest_writer(f"{base}/ratings_shard3", f"{base}/quarantine")
    streams.start(lines, f"{base}/checkpoint", mode="append", writer=writer).awaitTermination()
    return streams.read_ingested(spark, f"{base}/ratings_shard3")


def streaming_rater_sessions(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Each rater's ratings grouped into sittings, which late lines may lengthen or join."""
    base = _kept(spark, "streaming_rater_sessions", state)
    changes = sittings.sitting_changes(_stream(spark, folder, "ratings"))
    streams.start(changes, f"{base}/checkpoint", f"{base}/table").awaitTermination()
    return sittings.current_sittings(spark, f"{base}/table")


# --- learning ----------------------------------------------------------------

def _sentiment_model(spark: SparkSession, folder: str, state: str | None) -> PipelineModel:
    """The stored model, learned from the labelled reviews first if need be; its held-out accuracy lies beside it."""

    def fit(out: str) -> None:
        reviews = _review_text(spark, folder)
        learning.fit_sentiment(reviews).write().save(f"{out}/model")
        learning.holdout_accuracy(PipelineModel.load(f"{out}/model"), reviews).write.parquet(f"{out}/metrics")
        metrics = spark.read.parquet(f"{out}/metrics").first()
        log.info("sentiment model in %s: held-out accuracy %.4f on %d reviews", out, metrics.accuracy or 0.0, metrics.n_test)

    return PipelineModel.load(f"{_made_once(spark, 'review_sentiment', state, fit)}/model")


def review_sentiment_classifier(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Label every review by the stored sentiment model, which is fitted to the training rows first if need be."""
    return learning.score_reviews(_sentiment_model(spark, folder, state), _review_text(spark, folder))


def score_landed_reviews(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Score newly landed reviews by the stored sentiment model, and say where it disagrees with their labels."""
    landed = spread(ingest.ingest_review_lines(t.feed_lines(spark, folder)))
    return learning.score_landed(_sentiment_model(spark, folder, state), landed)


def _rating_model(spark: SparkSession, folder: str, state: str | None) -> learning.RatingModel:
    """The model stored in ``state``; without one, it is fitted, and stored there if ``state`` is given."""

    def fit() -> learning.RatingModel:
        model = learning.fit_ratings(t.ratings(spark, folder), t.movies(spark, folder), t.raters(spark, folder))
        for row in model.metrics.collect():
            log.info("rating model: error %s on %d held-out ratings, %s by the mean alone", row.rmse, row.n_test, row.mean_rmse)
        return model

    if not state:
        return fit()
    return learning.load_model(spark, _made_once(spark, "rating_model", state, lambda out: learning.save_model(fit(), out)))


def rating_matrix_factorization(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The offset and factors of every rater and title, learned from the ratings."""
    return learning.factor_table(_rating_model(spark, folder, state))


def movie_recommendations(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Each rater's ten best-predicted titles they have never rated."""
    return learning.recommend_titles(_rating_model(spark, folder, state))


def recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Would the title each rater came to last have been offered? The shares of hits are stored beside the result."""
    out = new_folder(spark, "recommendation_backtest")
    learning.recommendation_backtest(t.ratings(spark, folder), t.movies(spark, folder)).write.parquet(f"{out}/raters")
    found = spark.read.parquet(f"{out}/raters")
    shares = found.agg(F.count("*").alias("n"), *[F.avg(F.col(c).cast("double")).alias(c) for c in ("popular_hit", "model_hit")])
    shares.write.parquet(f"{out}/shares")
    log.info("of %s raters, popularity and the model offered the next title to %s and %s", *spark.read.parquet(f"{out}/shares").first())
    return found


def similar_movies(spark: SparkSession, folder: str) -> DataFrame:
    return taste.similar_movies(t.ratings(spark, folder), t.movies(spark, folder))


def title_communities(spark: SparkSession, folder: str) -> DataFrame:
    """The titles sorted into groups that the same raters like."""
    return communities.title_communities(similar_movies(spark, folder))
