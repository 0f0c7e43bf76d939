"""Ratings counted for every combination of genre, gender, age band and year, with all subtotals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelex.functions.labels import age_band
from cinelex.operators.relational import lookup_join
from cinelex.plans.learning import stored
from cinelex.plans.lookups import MOVIE_GENRES_SQL, current_movies, movie_genres
from cinelex.plans.rating_rows import STAR_JOINED_RATINGS_SQL
from cinelex.plans.ratings import rated_by_known_raters

SEGMENTS = ["gender", "age_band", "year"]


def _subtotals(cells: DataFrame, *always: str) -> DataFrame:
    """Sums over every subset of the segments, each with ``always``; ``dimensions`` lists the columns that a row keeps."""
    names = [*always, *SEGMENTS]
    subsets = [[*always, *some] for size in range(len(SEGMENTS) + 1) for some in combinations(SEGMENTS, size)]
    held = cells.groupBy(*names).agg(F.sum("total").alias("total"), F.sum("n").alias("n"))  # few rows, before they are multiplied
    return held.groupingSets([[F.col(name) for name in some] for some in subsets], *names).agg(
        F.concat_ws(",", *[F.when(F.grouping(name) == 0, name) for name in names]).alias("dimensions"),
        F.sum("total").alias("total"), F.sum("n").alias("n"),
    )


def rating_cube(ratings: DataFrame, movies: DataFrame, raters: DataFrame) -> DataFrame:
    """Number and mean of ratings for each combination that occurs of each subset of the four dimensions.

    Only ratings of known movies by known raters count. With genre, a rating counts
    once for every tag of its movie; without, once. A missing gender, age or time is
    a value like any other. Ratings are summed per movie and segment before genres
    and subtotals multiply the rows.
    """
    rated = rated_by_known_raters(ratings, raters)
    year = F.year(F.timestamp_seconds("ts"))
    cells = rated.groupBy("movie_id", F.upper("gender").alias("gender"), age_band("age").alias("age_band"), year.alias("year")).agg(
        F.sum("rating").alias("total"), F.count("*").alias("n")
    )
    cells = stored(lookup_join(cells, current_movies(movies, []).select("movie_id"), "movie_id", bound=movies), "rating_cells")
    plain, tagged = _subtotals(cells), _subtotals(cells.join(movie_genres(movies), "movie_id"), "genre")
    return plain.unionByName(tagged, allowMissingColumns=True).select(
        "dimensions", "genre", *SEGMENTS, F.col("n").alias("n_ratings"), (F.col("total") / F.col("n")).alias("avg_rating")
    )


def _cube_sql() -> str:
    rows = f"""
SELECT movie_id, rating, upper(gender) AS gender,
       CASE WHEN age <= 18 THEN '0-18' WHEN age <= 35 THEN '18-35' WHEN age <= 50 THEN '35-50' WHEN age > 50 THEN '50+' END AS age_band,
       CAST(year(to_timestamp(ts) AT TIME ZONE 'UTC') AS INTEGER) AS year
FROM ({STAR_JOINED_RATINGS_SQL}) WHERE rating IS NOT NULL"""
    parts = []
    for subset in range(16):
        names = [name for i, name in enumerate(["genre", *SEGMENTS]) if subset >> i & 1]
        columns = ", ".join(name if name in names else f"NULL AS {name}" for name in ["genre", *SEGMENTS])
        source = f"({rows}) JOIN ({MOVIE_GENRES_SQL}) USING (movie_id)" if "genre" in names else f"({rows})"
        group = f"GROUP BY {', '.join(names)}" if names else "HAVING count(*) > 0"
        parts.append(f"SELECT '{','.join(names)}' AS dimensions, {columns}, count(*) AS n_ratings, avg(rating) AS avg_rating FROM {source} {group}")
    return "\nUNION ALL ".join(parts)


RATING_CUBE_SQL = _cube_sql()
