"""Readers for the project's Parquet tables, each with a fixed schema.

A table named ``name`` lives at ``{folder}/{name}.parquet`` (a file or a folder
of part files). Declaring the schema up front avoids footer inference and pins
the column types every analysis relies on; Catalyst still prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATINGS_SCHEMA = (
    "user_id string, movie_id string, rating double, ts bigint, shard int, line_no bigint"
)
MOVIES_SCHEMA = "movie_id string, title string, genres string, line_no bigint"
RATERS_SCHEMA = (
    "user_id string, gender string, age int, occupation string, zip string, line_no bigint"
)
REVIEWS_SCHEMA = "id bigint, review string, category string, aspect string, sentiment string"
STOPWORDS_SCHEMA = "word string"
FEED_LINES_SCHEMA = "line_id bigint, file string, line_no bigint, line string"

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "raters": RATERS_SCHEMA,
    "hotel_reviews": REVIEWS_SCHEMA,
    "stopwords": STOPWORDS_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def table_glob(folder: str, name: str) -> str:
    """A glob matching a table stored as one file or as a folder, for streaming reads.

    The streaming file source watches folders; the glob lets it take a table
    that is a single file as well.
    """
    return f"{table_path(folder, name)}*"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the project tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def ratings(spark: SparkSession, folder: str) -> DataFrame:
    """All rating rows of every rating file (both shards), repeated lines kept."""
    return read_table(spark, folder, "ratings")


def movies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "movies")


def raters(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raters")


def hotel_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hotel_reviews")


def stopwords(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stopwords")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")
