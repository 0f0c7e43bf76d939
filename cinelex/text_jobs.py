"""Make all reports from the original text files in one run.

    python -m cinelex.text_jobs --ratings FILE... --movies FILE --users FILE --out FOLDER
    python -m cinelex.text_jobs --reviews FILE --stopwords FILE --out FOLDER

FOLDER must not exist yet. From ratings it receives one folder of text lines a report
(``movie``, ``genre``, ``gender``, ``age_group``), the parsed ``tables``, and the
lines with malformed numbers under ``quarantine``. From reviews it receives the token
table (``tokens``) and one folder a result, as tab-separated text, and ``tables``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelex.operators.relational import spread
from cinelex.plans import reports
from cinelex.plans import reviews as rv
from cinelex.sources import feed as fd
from cinelex.sources import files
from cinelex.sources.text import read_lines, write_tsv


def _lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines whose ``line_no`` orders them by file name, then by place; a folder of parts reads as one file."""
    lines = read_lines(spark, paths).withColumn("line_id", F.col("line_no"))
    return lines.withColumn("line_no", F.struct("file", "line_no"))


def last_known(rows: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """One row per ``key``: each field from the last line that has it, and the last ``line_no``."""
    return rows.groupBy(key).agg(
        *[F.max_by(f, F.when(F.col(f).isNotNull(), F.col("line_no"))).alias(f) for f in fields],
        F.max("line_no").alias("line_no"),
    )


def rating_reports_from_text(spark: SparkSession, ratings: str | Sequence[str], movies: str | Sequence[str],
                             users: str | Sequence[str], out: str) -> DataFrame:
    """Write the four rating reports under ``out`` and return their lines: ``report, section, name, line``.

    Short lines are skipped. The files are parsed once, into tables that the
    reports share.
    """
    out = out.rstrip("/")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{out}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{out}/{name}")

    rated = stored(fd.parse_rating_lines(_lines(spark, ratings)), "tables/ratings")
    people = stored(fd.parse_user_lines(_lines(spark, users)), "tables/users")
    fd.quarantined(rated).write.parquet(f"{out}/quarantine/ratings")
    fd.quarantined(people).write.parquet(f"{out}/quarantine/users")
    good = rated.where(F.col("reason").isNull())
    titles = stored(last_known(fd.parse_movie_lines(_lines(spark, movies)), "movie_id", ["title", "genres"]), "tables/movies")
    raters = stored(last_known(people.where(F.col("reason").isNull()), "user_id", ["gender", "age"]), "tables/raters")

    made = {
        "movie": reports.movie_rating_report(good, titles).withColumnRenamed("title", "name"),
        "genre": reports.genre_rating_report(good, titles).withColumnRenamed("genre", "name"),
        "gender": reports.gender_rating_report(good, titles, raters).withColumnRenamed("title", "name"),
        "age_group": reports.age_group_rating_report(good, titles, raters).withColumnRenamed("title", "name"),
    }
    for report, rows in made.items():
        section = F.col("section") if "section" in rows.columns else F.lit(1)
        lines = stored(rows.select(section.alias("section"), "name", "line"), f"tables/{report}_report")
        reports.write_report(lines, f"{out}/{report}", ["section", "name"])
        made[report] = lines.select(F.lit(report).alias("report"), "section", "name", "line")
    first, *rest = made.values()
    for rows in rest:
        first = first.unionByName(rows)
    return first


def review_reports_from_text(spark: SparkSession, reviews: str | Sequence[str], stopwords: str, out: str) -> DataFrame:
    """Write all word, category and aspect results under ``out`` and return their rows: ``report, label, word, rank, count``.

    The review lines are parsed once, and their words are found once.
    """
    out = out.rstrip("/")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{out}/tables/{name}")
        return spark.read.schema(rows.schema).parquet(f"{out}/tables/{name}")

    rows = stored(files.scan_reviews(spark, reviews), "reviews")
    # Labels are kept as they are in this table; text with a tab in it would not survive the tab-separated one.
    tokens = stored(rv.review_tokens(spread(rows), files.scan_stopwords(spark, stopwords)), "tokens")
    write_tsv(tokens, f"{out}/tokens")
    made = {
        "frequent_words": rv.frequent_words(tokens),
        "reviews_by_category": rv.reviews_by_label(rows, "category"),
        "reviews_by_aspect": rv.reviews_by_label(rows, "aspect"),
        "top_negative_aspects": rv.top_aspects(tokens, "negative"),
        "top_positive_aspects": rv.top_aspects(tokens, "positive"),
        "top_positive_words": rv.top_words_per_category(tokens, "positive"),
        "top_negative_words": rv.top_words_per_category(tokens, "negative"),
        "top_category_words": rv.top_words_per_category(tokens),
    }
    every = []
    for report, result in made.items():
        result = stored(result, report)
        write_tsv(result, f"{out}/{report}")
        label = next((c for c in ("category", "aspect") if c in result.columns), None)
        column = lambda name, kind: F.col(name) if name in result.columns else F.lit(None).cast(kind)
        every.append(result.select(
            F.lit(report).alias("report"), (F.col(label) if label else F.lit(None).cast("string")).alias("label"),
            column("word", "string").alias("word"), column("rank", "int").alias("rank"), "count",
        ))
    return reduce(DataFrame.union, every)


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m cinelex.text_jobs", description=__doc__.splitlines()[0])
    parser.add_argument("--ratings", nargs="+")
    parser.add_argument("--reviews", nargs="+")
    for name in ("movies", "users", "stopwords"):
        parser.add_argument(f"--{name}")
    parser.add_argument("--out", required=True)
    args = parser.parse_args()
    from_ratings, from_reviews = (args.ratings, args.movies, args.users), (args.reviews, args.stopwords)
    if all(from_ratings) == all(from_reviews) or any(from_ratings) == any(from_reviews):
        parser.error("give --ratings, --movies and --users, or --reviews and --stopwords")
    spark = SparkSession.builder.appName("cinelex-text-reports").getOrCreate()
    if all(from_ratings):
        rating_reports_from_text(spark, *from_ratings, args.out)
    else:
        review_reports_from_text(spark, *from_reviews, args.out)


if __name__ == "__main__":
    main()
