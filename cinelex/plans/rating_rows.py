"""Row-level views of the rating files: enrichment, lookup misses, copies and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelex.functions.labels import age_band
from cinelex.operators.relational import lookup_join
from cinelex.operators.sequences import prior_max
from cinelex.plans.lookups import (
    CURRENT_MOVIES_SQL,
    CURRENT_RATERS_SQL,
    current_movies,
    current_raters,
)

RATING_ROW_COLUMNS = ["shard", "line_no", "user_id", "movie_id", "rating", "ts"]

ONE_DAY = 86_400


def rated_with_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating row (null ratings kept) with its movie's current title; unknown movies dropped."""
    titles = current_movies(movies, ["title"])
    return lookup_join(ratings, titles, "movie_id", bound=movies, counted=ratings).select(*RATING_ROW_COLUMNS, "title")


RATED_WITH_TITLES_SQL = f"""
SELECT r.shard, r.line_no, r.user_id, r.movie_id, r.rating, r.ts, m.title
FROM ratings r JOIN ({CURRENT_MOVIES_SQL}) m USING (movie_id)
"""


def star_joined_ratings(ratings: DataFrame, movies: DataFrame, raters: DataFrame) -> DataFrame:
    """Rating rows with title, gender and age; a row needs both its movie and its rater."""
    titles = current_movies(movies, ["title"])
    people = current_raters(raters, ["gender", "age"])
    with_titles = lookup_join(ratings, titles, "movie_id", bound=movies, counted=ratings)
    return lookup_join(with_titles, people, "user_id", bound=raters, counted=ratings).select(
        *RATING_ROW_COLUMNS, "title", "gender", "age"
    )


STAR_JOINED_RATINGS_SQL = f"""
SELECT r.shard, r.line_no, r.user_id, r.movie_id, r.rating, r.ts, m.title, u.gender, u.age
FROM ratings r JOIN ({CURRENT_MOVIES_SQL}) m USING (movie_id)
JOIN ({CURRENT_RATERS_SQL}) u USING (user_id)
"""


def rating_lookup_misses(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Movie ids used by ratings that no movie row carries, with the rating rows each loses.

    Ratings are counted per id first, so the anti join sees one row per id.
    """
    per_id = ratings.groupBy("movie_id").agg(F.count("*").alias("n_rows"))
    known = movies.select("movie_id")
    return per_id.join(known, "movie_id", "left_anti")


RATING_LOOKUP_MISSES_SQL = """
SELECT movie_id, count(*) AS n_rows FROM ratings
WHERE movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY movie_id
"""


def rater_age_bands(raters: DataFrame) -> DataFrame:
    """Each rater's current age and its upper-inclusive age band (null for no age)."""
    return current_raters(raters, ["age"]).select("user_id", "age", age_band("age").alias("age_band"))


RATER_AGE_BANDS_SQL = f"""
SELECT user_id, age,
       CASE WHEN age <= 18 THEN '0-18' WHEN age <= 35 THEN '18-35'
            WHEN age <= 50 THEN '35-50' WHEN age > 50 THEN '50+' END AS age_band
FROM ({CURRENT_RATERS_SQL})
"""


def title_collisions(movies: DataFrame) -> DataFrame:
    """Titles carried by the current rows of two or more movie ids, with the ids sorted.

    The id list is the result itself, so each row holds as many ids as share
    its title; the count per title is a partial (map-side) aggregation.
    """
    pairs = current_movies(movies, ["title"])
    return (
        pairs.groupBy("title")
        .agg(F.count("*").alias("n_ids"), F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
        .where(F.col("n_ids") >= 2)
    )


TITLE_COLLISIONS_SQL = f"""
SELECT title, count(*) AS n_ids, list_sort(list(movie_id)) AS movie_ids
FROM ({CURRENT_MOVIES_SQL}) GROUP BY title HAVING count(*) >= 2
"""


def repeated_rating_lines(ratings: DataFrame) -> DataFrame:
    """Rating lines (user, movie, rating, ts; null equals null) occurring more than once."""
    keys = ["user_id", "movie_id", "rating", "ts"]
    per_shard = ratings.groupBy(*keys, "shard").agg(F.count("*").alias("n"))
    return (
        per_shard.groupBy(*keys)
        .agg(F.sum("n").alias("n_copies"), F.count("shard").alias("n_shards"))
        .where(F.col("n_copies") > 1)
    )


REPEATED_RATING_LINES_SQL = """
SELECT user_id, movie_id, rating, ts, count(*) AS n_copies, count(DISTINCT shard) AS n_shards
FROM ratings GROUP BY user_id, movie_id, rating, ts HAVING count(*) > 1
"""


def late_ratings(ratings: DataFrame, tolerance_seconds: int = ONE_DAY,
                 block_size: int | None = None) -> DataFrame:
    """Rows whose ts is more than ``tolerance_seconds`` below the largest ts seen earlier in its file.

    Arrival order within a shard is line_no. The running maximum is computed
    block by block (see :mod:`cinelex.operators.sequences`), so a whole file is
    never ranked in one task.
    """
    kwargs = {"block_size": block_size} if block_size else {}
    rows = ratings.select("shard", "line_no", "ts")
    marked = prior_max(rows, "shard", "line_no", "ts", "max_prior_ts", **kwargs)
    lateness = F.col("max_prior_ts") - F.col("ts")
    return marked.where(F.col("ts").isNotNull() & (lateness > tolerance_seconds)).select(
        "shard", "line_no", "ts", "max_prior_ts", lateness.alias("lateness")
    )


LATE_RATINGS_SQL = """
SELECT shard, line_no, ts, max_prior_ts, max_prior_ts - ts AS lateness FROM (
  SELECT shard, line_no, ts,
         max(ts) OVER (PARTITION BY shard ORDER BY line_no
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ts
  FROM ratings
) WHERE ts IS NOT NULL AND max_prior_ts - ts > 86400
"""
