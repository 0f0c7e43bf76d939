"""Keeping the tables current: merges, appends and validation of rating rows.

Merges pick the latest candidate per id with a ``max_by`` aggregate over an
ordering struct, so they shuffle one partial winner per id and task rather than
sorting whole groups. Appends are keyed by the landed line id, which makes
them safe to rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelex.operators.relational import latest_per_key, lookup_join
from cinelex.plans.ingest import APPEND_RATING_BATCH_SQL
from cinelex.plans.ratings import MOVIE_RATING_SUMMARY_SQL, movie_rating_summary
from cinelex.sources import versioned

MOVIE_FIELDS = ["movie_id", "title", "genres"]
RATER_FIELDS = ["user_id", "gender", "age", "occupation", "zip"]


def _candidates(table: DataFrame, feed_rows: DataFrame, fields: list[str]) -> DataFrame:
    """Table rows ordered by line_no, then feed rows ordered after all of them."""
    source = F.col("source") if "source" in table.columns else F.lit("table")
    old = table.select(
        *fields, source.alias("source"),
        F.struct(F.lit(0).alias("stage"), F.col("line_no").alias("pos")).alias("_order"),
    )
    new = feed_rows.select(
        *fields, F.lit("feed").alias("source"),
        F.struct(F.lit(1).alias("stage"), F.col("line_no").alias("pos")).alias("_order"),
    )
    return old.unionByName(new)


def merge_latest(table: DataFrame, feed_rows: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """For each ``key`` keep the last candidate; feed rows replace every field, nulls included.

    The result keeps ``line_no`` (the winner's position in its own file) so it
    can be merged again; merging the same feed twice gives the same rows.
    """
    merged = latest_per_key(_candidates(table, feed_rows, fields), key, order="_order")
    return merged.select(*fields, "source", F.col("_order.pos").alias("line_no"))


def upsert_movies(movies: DataFrame, feed_movies: DataFrame) -> DataFrame:
    """Movies table merged with parsed feed movie rows, latest line winning per movie_id."""
    return merge_latest(movies, feed_movies, "movie_id", MOVIE_FIELDS)


def upsert_raters(raters: DataFrame, feed_users: DataFrame) -> DataFrame:
    """Raters table merged with parsed feed user rows, latest line winning per user_id."""
    return merge_latest(raters, feed_users, "user_id", RATER_FIELDS)


def apply_feed(table: str, seed: DataFrame, feed_rows: DataFrame, key: str,
               fields: list[str]) -> DataFrame:
    """Merge ``feed_rows`` into the versioned table at ``table`` and commit the next version.

    The merge starts from the table's latest committed version, or from
    ``seed`` (the raw table) when nothing has been committed yet. Applying the
    same feed again commits a version with the same rows. Returns the rows of
    the new version.
    """
    spark = seed.sparkSession
    current = versioned.read_current(spark, table)
    base = current if current is not None else seed
    versioned.commit_version(spark, merge_latest(base, feed_rows, key, fields), table)
    return versioned.read_current(spark, table)


UPSERT_MOVIES_SQL = """
WITH feed AS (
  SELECT line_no, string_split(line, ', ') AS f FROM feed_lines WHERE file = 'movies_delta.txt'
), parsed AS (
  SELECT line_no,
         list_transform(f, lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS f,
         f AS raw FROM feed
), rows AS (
  SELECT line_no, f[1] AS movie_id, f[2] AS title,
         CASE WHEN len(f) >= 3 THEN regexp_replace(array_to_string(raw[3:], ', '),
              '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') END AS genres
  FROM parsed WHERE len(f) >= 2
), cand AS (
  SELECT movie_id, title, genres, 'table' AS source, 0 AS stage, line_no FROM movies
  UNION ALL
  SELECT movie_id, title, genres, 'feed', 1, line_no FROM rows
)
SELECT movie_id, title, genres, source FROM cand
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY stage DESC, line_no DESC) = 1
"""

UPSERT_RATERS_SQL = """
WITH feed AS (
  SELECT line_no, string_split(line, ', ') AS raw FROM feed_lines WHERE file = 'users_delta.txt'
), parsed AS (
  SELECT line_no,
         list_transform(raw[1:4], lambda x: regexp_replace(x, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'))
         || CASE WHEN len(raw) >= 5 THEN [regexp_replace(array_to_string(raw[5:], ', '),
              '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')] ELSE [] END AS f
  FROM feed
), rows AS (
  SELECT line_no, f[1] AS user_id, f[2] AS gender,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS age,
         f[4] AS occupation, f[5] AS zip, f[3] AS raw_age
  FROM parsed WHERE len(f) >= 2
), good AS (
  SELECT * FROM rows WHERE raw_age IS NULL OR age IS NOT NULL
), cand AS (
  SELECT user_id, gender, age, occupation, zip, 'table' AS source, 0 AS stage, line_no FROM raters
  UNION ALL
  SELECT user_id, gender, age, occupation, zip, 'feed', 1, line_no FROM good
)
SELECT user_id, gender, age, occupation, zip, source FROM cand
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY stage DESC, line_no DESC) = 1
"""


# ---------------------------------------------------------------------------
# Rating validation
# ---------------------------------------------------------------------------

REASONS = ["null_rating", "bad_rating", "null_ts", "unknown_movie", "unknown_user"]


def rating_checks(ratings: DataFrame, movies: DataFrame, raters: DataFrame) -> DataFrame:
    """Rating rows with ``reasons``: the array of checks each row fails (empty when clean).

    Known ids come from all movie and rater rows, compared as exact strings.
    The id lists are de-duplicated before the joins, so the joins never
    multiply rating rows.
    """
    known_movies = movies.select("movie_id").distinct().withColumn("_movie_known", F.lit(True))
    known_users = raters.select("user_id").distinct().withColumn("_user_known", F.lit(True))
    rating = F.col("rating")
    checks = [
        F.when(rating.isNull(), F.lit("null_rating")),
        F.when((rating < 0) | (rating > 5) | ((rating * 2) % 1 != 0), F.lit("bad_rating")),
        F.when(F.col("ts").isNull(), F.lit("null_ts")),
        F.when(F.col("_movie_known").isNull(), F.lit("unknown_movie")),
        F.when(F.col("_user_known").isNull(), F.lit("unknown_user")),
    ]
    joined = lookup_join(
        lookup_join(ratings, known_movies, "movie_id", "left", bound=movies, counted=ratings),
        known_users, "user_id", "left", bound=raters, counted=ratings,
    )
    return joined.select(
        "shard", "line_no", "user_id", "movie_id", "rating", "ts",
        F.filter(F.array(*checks), lambda c: c.isNotNull()).alias("reasons"),
    )


def split_checked(checked: DataFrame) -> DataFrame:
    """Both outputs of the checks in one pass: ``kind`` is 'clean' or 'quarantine'.

    Clean rows carry the ratings layout and a null ``reason``; failing rows
    appear once per failed check with their ``reason``.
    """
    return checked.select(
        "user_id", "movie_id", "rating", "ts", "shard", "line_no",
        F.explode_outer("reasons").alias("reason"),
    ).withColumn("kind", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))


def quarantine_rows(checked: DataFrame) -> DataFrame:
    """One row per (rating row, failed check): ``shard, line_no, reason``."""
    return checked.select("shard", "line_no", F.explode("reasons").alias("reason"))


def clean_rows(checked: DataFrame) -> DataFrame:
    """Rating rows that pass every check, in the ratings layout."""
    return checked.where(F.size("reasons") == 0).select(
        "user_id", "movie_id", "rating", "ts", "shard", "line_no"
    )


QUARANTINE_BAD_RATINGS_SQL = """
WITH r AS (
  SELECT shard, line_no, rating, ts,
         movie_id IN (SELECT movie_id FROM movies) AS movie_known,
         user_id IN (SELECT user_id FROM raters) AS user_known
  FROM ratings
)
SELECT shard, line_no, 'null_rating' AS reason FROM r WHERE rating IS NULL
UNION ALL
SELECT shard, line_no, 'bad_rating' FROM r
  WHERE rating < 0 OR rating > 5 OR rating * 2 <> floor(rating * 2)
UNION ALL
SELECT shard, line_no, 'null_ts' FROM r WHERE ts IS NULL
UNION ALL
SELECT shard, line_no, 'unknown_movie' FROM r WHERE NOT movie_known
UNION ALL
SELECT shard, line_no, 'unknown_user' FROM r WHERE NOT user_known
"""


def summary_changes(ratings: DataFrame, movies: DataFrame, new_ratings: DataFrame, new_movies: DataFrame) -> DataFrame:
    """Per title found before or after a refresh: its number of ratings (0 if absent) and mean, before and after."""

    def summary(rows: DataFrame, titles: DataFrame, when: str) -> DataFrame:
        return movie_rating_summary(rows, titles).select(
            "title", F.col("n_ratings").alias(f"n_{when}"), F.col("avg_rating").alias(f"avg_{when}")
        )

    both = summary(ratings, movies, "before").join(summary(new_ratings, new_movies, "after"), "title", "full")
    return both.fillna(0, ["n_before", "n_after"]).select("title", "n_before", "n_after", "avg_before", "avg_after")


REFRESH_FROM_FEED_SQL = f"""
WITH b AS ({MOVIE_RATING_SUMMARY_SQL}),
a AS (
  SELECT title, count(*) AS n, avg(rating) AS mean
  FROM ({APPEND_RATING_BATCH_SQL}) JOIN ({UPSERT_MOVIES_SQL}) USING (movie_id) WHERE rating IS NOT NULL GROUP BY title
)
SELECT title, coalesce(n_ratings, 0) AS n_before, coalesce(n, 0) AS n_after, avg_rating AS avg_before, mean AS avg_after
FROM b FULL JOIN a USING (title)
"""
