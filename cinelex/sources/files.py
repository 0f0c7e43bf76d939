"""Readers for the original text files, giving the same tables as the Parquet copies.

* Ratings: one or more files of ``user, movie, rating, ts`` lines (``", "``
  separated); the n-th path becomes shard n. Repeated lines are kept.
* Movies: ``id, title, genres`` lines; a title holding ``", "`` is cut there.
* Users: ``id, gender, age, occupation, zip`` lines.
* Reviews: ``id;review;category;aspect;sentiment`` lines with no quoting.
* Stop words: one entry per line, taken as written.
* Tokens: the stored token table, tab-separated with empty fields for nulls.

Line order within a file is kept in ``line_no`` so that later lines can
override earlier ones. Short lines are skipped; rating and user lines with a
malformed number carry a ``reason`` and are left out of the table by
:func:`good_rows`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelex.sources import feed as fd
from cinelex.sources.text import read_lines, read_tsv

TOKEN_SCHEMA = "word string, category string, aspect string, sentiment string"


def _lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    return read_lines(spark, path).withColumn("line_id", F.col("line_no"))


def strict(parsed: DataFrame, what: str) -> DataFrame:
    """Fail the job on the first row with a ``reason`` instead of keeping it aside.

    The check is a filter, so every row is evaluated; a failing expression in
    a column that a later projection drops would be pruned away and never run.
    """
    failure = F.raise_error(F.concat(F.lit(f"malformed {what} line: "), F.col("reason")))
    return parsed.where(F.when(F.col("reason").isNotNull(), failure).isNull())


def scan_ratings(spark: SparkSession, paths: Sequence[str], fail_on_malformed: bool = False) -> DataFrame:
    """Parsed rating lines of every file, with ``shard`` (1-based file position) and ``reason``.

    With ``fail_on_malformed`` a line with a malformed rating stops the job
    instead of being kept with its reason.
    """
    frames = []
    for shard, path in enumerate(paths, start=1):
        parsed = fd.parse_rating_lines(_lines(spark, path))
        frames.append(parsed.select(
            "user_id", "movie_id", "rating", "ts", F.lit(shard).alias("shard"), "line_no", "reason"
        ))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return strict(out, "rating") if fail_on_malformed else out


def scan_movies(spark: SparkSession, path: str) -> DataFrame:
    """The movie file as ``movie_id, title, genres, line_no``."""
    return fd.parse_movie_lines(_lines(spark, path)).select("movie_id", "title", "genres", "line_no")


def scan_users(spark: SparkSession, path: str) -> DataFrame:
    """The user file as the raters layout plus ``reason`` (malformed age)."""
    return fd.parse_user_lines(_lines(spark, path)).select(
        "user_id", "gender", "age", "occupation", "zip", "line_no", "reason"
    )


def scan_reviews(spark: SparkSession, path: str) -> DataFrame:
    """The review file as ``id, review, category, aspect, sentiment``."""
    return fd.parse_review_lines(_lines(spark, path)).select(
        "id", "review", "category", "aspect", "sentiment"
    )


def scan_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """One stop word per line, neither trimmed nor lowercased; blank lines are skipped."""
    return spark.read.text(path).select(F.col("value").alias("word")).where(F.col("word") != "")


def scan_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """A stored token table (tab-separated ``word, category, aspect, sentiment``; empty is null)."""
    return read_tsv(spark, folder, TOKEN_SCHEMA)


def good_rows(parsed: DataFrame) -> DataFrame:
    """Rows without a ``reason``, without that column."""
    return parsed.where(F.col("reason").isNull()).drop("reason")
