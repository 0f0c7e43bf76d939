"""Parsers for newly landed text lines of the rating, movie, user and review files.

Input is a DataFrame of raw lines with ``line_id``, ``file``, ``line_no`` and
``line`` (the landing table, or :func:`cinelex.sources.text.read_lines` over
files). Every parser is a projection of built-in expressions, so parsing runs
inside the scan's code-generated stage with no shuffle.

Layouts: ratings ``user, movie, rating, ts``; movies ``id, title, genres``;
users ``id, gender, age, occupation, zip`` (all separated by ``", "``, the last
field keeping the rest of the line); reviews ``id;review;category;aspect;
sentiment`` with no quoting. Lines too short to carry the required fields are
skipped silently; lines whose number field is malformed are quarantined with a
reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelex.functions.fields import (
    empty_to_null,
    field,
    parse_double,
    parse_int,
    parse_long,
    split_fields,
    trim_field,
)

RATINGS_FILE = "ratings_3.txt"
MOVIES_FILE = "movies_delta.txt"
USERS_FILE = "users_delta.txt"
REVIEWS_FILE = "reviews_delta.csv"

QUARANTINE_COLUMNS = ["line_id", "line_no", "line", "reason"]


def lines_of(feed: DataFrame, file: str) -> DataFrame:
    """The landed lines of one file."""
    return feed.where(F.col("file") == file)


def _trimmed_fields(limit: int):
    return F.transform(split_fields("line", limit=limit), lambda f: trim_field(f))


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Rating lines with at least three fields, parsed; ``reason`` is null for good lines.

    ``rating`` is field 3 as a decimal number ('malformed_rating' when it is
    not one); ``ts`` is field 4 as an integer, null when missing or malformed.
    Ids stay strings, possibly empty.
    """
    parts = _trimmed_fields(4)
    staged = lines.select("line_id", "line_no", "line", parts.alias("_f")).where(F.size("_f") >= 3)
    rating = parse_double(field(F.col("_f"), 2))
    return staged.select(
        "line_id",
        "line_no",
        "line",
        field(F.col("_f"), 0).alias("user_id"),
        field(F.col("_f"), 1).alias("movie_id"),
        rating.alias("rating"),
        parse_long(field(F.col("_f"), 3)).alias("ts"),
        F.when(rating.isNull(), F.lit("malformed_rating")).alias("reason"),
    )


RATING_COLUMNS = ["line_id", "line_no", "user_id", "movie_id", "rating", "ts"]


def accepted(parsed: DataFrame, columns: list[str]) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*columns)


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Movie lines with at least two fields: ``movie_id, title, genres`` (genres null if absent).

    A title holding ', ' is cut there and its tail starts the genres, as the
    movie file format has always behaved.
    """
    parts = _trimmed_fields(3)
    staged = lines.select("line_id", "line_no", parts.alias("_f")).where(F.size("_f") >= 2)
    return staged.select(
        "line_id",
        "line_no",
        field(F.col("_f"), 0).alias("movie_id"),
        field(F.col("_f"), 1).alias("title"),
        field(F.col("_f"), 2).alias("genres"),
    )


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """User lines with at least two fields, parsed; ``reason`` set when the age is malformed."""
    parts = _trimmed_fields(5)
    staged = lines.select("line_id", "line_no", "line", parts.alias("_f")).where(F.size("_f") >= 2)
    raw_age = field(F.col("_f"), 2)
    age = parse_int(raw_age)
    return staged.select(
        "line_id",
        "line_no",
        "line",
        field(F.col("_f"), 0).alias("user_id"),
        field(F.col("_f"), 1).alias("gender"),
        age.alias("age"),
        field(F.col("_f"), 3).alias("occupation"),
        field(F.col("_f"), 4).alias("zip"),
        F.when(raw_age.isNotNull() & age.isNull(), F.lit("malformed_age")).alias("reason"),
    )


USER_COLUMNS = ["line_id", "line_no", "user_id", "gender", "age", "occupation", "zip"]


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Non-blank review lines split at every ';' with no quote handling and no trimming.

    Fields after the fifth are ignored; missing or empty fields are null; an id
    that is not a 64-bit integer (a header-like 'id') is null.
    """
    parts = F.split(F.col("line"), ";", -1)
    staged = lines.where(trim_field("line") != "").select("line_id", "line_no", parts.alias("_f"))
    names = ["id", "review", "category", "aspect", "sentiment"]
    cols = [empty_to_null(field(F.col("_f"), i)).alias(n) for i, n in enumerate(names)]
    out = staged.select("line_id", "line_no", *cols)
    return out.withColumn("id", parse_long("id"))
