"""Approximate analyses with stated error bounds, computed from mergeable sketches.

Ratings are first reduced to one sketch per ``movie_id`` (a map-side combined
aggregation, so a movie holding a large share of the ratings costs one sketch
per task). The per-movie sketches are joined to the movies' current titles or
genre tags and merged there; the rating rows are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelex.operators import sketches as sk
from cinelex.plans.lookups import counted_ratings, movie_genres, movie_titles

QUARTILES = (0.25, 0.5, 0.75)
FREQUENT_ABOVE = 500
FREQUENT_ERROR = 0.001


def approx_distinct_raters_per_movie(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimated distinct user_ids per title (HyperLogLog; exact for small counts).

    Repeated lines never raise the estimate, since a sketch sees each id's hash.
    """
    per_movie = counted_ratings(ratings).groupBy("movie_id").agg(
        sk.distinct_sketch("user_id").alias("sketch")
    )
    return (
        per_movie.join(movie_titles(movies), "movie_id")
        .groupBy("title")
        .agg(sk.merge_distinct("sketch").alias("sketch"))
        .select("title", sk.distinct_estimate("sketch").alias("n_raters"))
    )


def _per_movie_quantile_sketches(ratings: DataFrame) -> DataFrame:
    return counted_ratings(ratings).groupBy("movie_id").agg(
        sk.quantile_sketch("rating").alias("sketch")
    )


def _quartiles(merged: DataFrame, key: str) -> DataFrame:
    s = F.col("sketch")
    return merged.select(
        key,
        sk.sketch_count(s).cast("long").alias("n_ratings"),
        *[sk.quantile(s, q).alias(f"p{int(q * 100)}") for q in QUARTILES],
    )


def approx_movie_rating_median(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per title: exact count and approximate 25th, 50th and 75th percentile ratings."""
    merged = (
        _per_movie_quantile_sketches(ratings)
        .join(movie_titles(movies), "movie_id")
        .groupBy("title")
        .agg(sk.merge_quantiles("sketch").alias("sketch"))
    )
    return _quartiles(merged, "title")


def approx_rating_quantiles_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre tag: exact contribution count and approximate quartiles.

    A movie's sketch is merged once per occurrence of the tag, so a tag listed
    twice counts its ratings twice, as in the genre summary.
    """
    merged = (
        _per_movie_quantile_sketches(ratings)
        .join(movie_genres(movies), "movie_id")
        .groupBy("genre")
        .agg(sk.merge_quantiles("sketch").alias("sketch"))
    )
    return _quartiles(merged, "genre")


def approx_frequent_words(tokens: DataFrame, above: int = FREQUENT_ABOVE,
                          error_fraction: float = FREQUENT_ERROR) -> DataFrame:
    """Words whose estimated count exceeds ``above``, with the estimate.

    Estimates are within ``error_fraction * N`` of the truth (N tokens): every word
    with more than ``above + error_fraction * N`` tokens is reported and none
    with at most ``above - error_fraction * N`` is.
    """
    counts = sk.frequent_items(tokens, "word", error_fraction)
    return counts.where(F.col("count") > above).select(
        F.col("item").alias("word"), F.col("count").cast("double").alias("count")
    )
