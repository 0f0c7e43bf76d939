"""Text reports over the rating analyses, one line per row, written in key order.

Analyses return typed, unrounded columns; this module renders them. Means are
printed with :mod:`cinelex.functions.formatting`, which rounds half away from
zero on the exact mean (4.25 gives 4.3, 3.775 gives 3.78).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelex.functions.formatting import fixed, fixed_or
from cinelex.functions.labels import AGE_BAND_COLUMNS, AGE_BANDS
from cinelex.plans import ratings as r
from cinelex.plans.lookups import CURRENT_MOVIES_SQL, CURRENT_RATERS_SQL, MOVIE_GENRES_SQL
from cinelex.sources.text import write_lines


def _tab():
    return F.lit("\t")


def movie_rating_report(ratings: DataFrame, movies: DataFrame, min_ratings: int = r.MIN_RATINGS) -> DataFrame:
    """``section, title, line``: one body line per title, then the best title's closing line.

    Body (section 1): ``title<TAB>Average rating: A (Total ratings: N)``.
    Closing (section 2), only when a title qualifies:
    ``T is the highest rated movie with an average rating of A among movies
    with at least 5 ratings.`` followed by a tab.
    """
    summary = r.movie_rating_summary(ratings, movies)
    body = summary.select(
        F.lit(1).alias("section"),
        "title",
        F.concat(
            F.col("title"), _tab(), F.lit("Average rating: "), fixed("avg_rating", 1),
            F.lit(" (Total ratings: "), F.col("n_ratings").cast("string"), F.lit(")"),
        ).alias("line"),
    )
    best = r.top_rated_movie(ratings, movies, min_ratings).select(
        F.lit(2).alias("section"),
        "title",
        F.concat(
            F.col("title"), F.lit(" is the highest rated movie with an average rating of "),
            fixed("avg_rating", 1),
            F.lit(f" among movies with at least {min_ratings} ratings."), _tab(),
        ).alias("line"),
    )
    return body.unionByName(best)


def genre_rating_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``genre, line`` with line ``genre<TAB>Avg: A, Count: N`` (A to two decimals)."""
    g = r.genre_rating_summary(ratings, movies)
    return g.select(
        "genre",
        F.concat(
            F.col("genre"), _tab(), F.lit("Avg: "), fixed("avg_rating", 2),
            F.lit(", Count: "), F.col("n_ratings").cast("string"),
        ).alias("line"),
    )


def gender_rating_report(ratings: DataFrame, movies: DataFrame, raters: DataFrame) -> DataFrame:
    """``title, line`` with line ``title<TAB>Male: M, Female: F`` (two decimals; 0.00 when none)."""
    g = r.rating_by_gender(ratings, movies, raters)
    return g.select(
        "title",
        F.concat(
            F.col("title"), _tab(), F.lit("Male: "), fixed("male_avg", 2),
            F.lit(", Female: "), fixed("female_avg", 2),
        ).alias("line"),
    )


def age_group_rating_report(ratings: DataFrame, movies: DataFrame, raters: DataFrame) -> DataFrame:
    """``title, line``: band means to two decimals or NA, joined by two spaces."""
    a = r.rating_by_age_group(ratings, movies, raters)
    bands = [
        F.concat(F.lit(f"{band}: "), fixed_or(col, 2, "NA"))
        for band, col in zip(AGE_BANDS, AGE_BAND_COLUMNS)
    ]
    return a.select("title", F.concat(F.col("title"), _tab(), F.concat_ws("  ", *bands)).alias("line"))


def write_report(report: DataFrame, folder: str, order: list[str]) -> None:
    """Write the report's lines to a new folder, sorted by ``order``; fails if it exists."""
    write_lines(report, folder, [F.col(c) for c in order])


# --- oracles ---------------------------------------------------------------
# Half-away-from-zero rounding of s/n to d decimals, in exact arithmetic on
# the sum s (a multiple of 0.5) and count n.


def _rounded(s: str, n: str, scale: int) -> str:
    return f"sign({s}) * floor((abs({s}) * {2 * scale} + {n}) / (2 * {n})) / {scale}"


MOVIE_RATING_REPORT_SQL = f"""
WITH s AS (
  SELECT m.title, sum(r.rating) AS s, count(*) AS n
  FROM ratings r JOIN ({CURRENT_MOVIES_SQL}) m USING (movie_id)
  WHERE r.rating IS NOT NULL GROUP BY m.title
), best AS (
  SELECT * FROM s WHERE n >= 5 AND s / n > 0 ORDER BY s / n DESC, title LIMIT 1
)
SELECT 1 AS section, title,
       title || chr(9) || 'Average rating: ' || printf('%.1f', {_rounded('s', 'n', 10)})
             || ' (Total ratings: ' || n || ')' AS line
FROM s
UNION ALL
SELECT 2, title,
       title || ' is the highest rated movie with an average rating of '
             || printf('%.1f', {_rounded('s', 'n', 10)})
             || ' among movies with at least 5 ratings.' || chr(9)
FROM best
"""

GENRE_RATING_REPORT_SQL = f"""
SELECT genre, genre || chr(9) || 'Avg: ' || printf('%.2f', {_rounded('s', 'n', 100)})
              || ', Count: ' || n AS line
FROM (
  SELECT g.genre, sum(r.rating) AS s, count(*) AS n
  FROM ratings r JOIN ({MOVIE_GENRES_SQL}) g USING (movie_id)
  WHERE r.rating IS NOT NULL GROUP BY g.genre
)
"""

_SEGMENT_SUMS_SQL = f"""
SELECT m.title, r.rating, upper(u.gender) AS g,
       CASE WHEN u.age <= 18 THEN '0-18' WHEN u.age <= 35 THEN '18-35'
            WHEN u.age <= 50 THEN '35-50' WHEN u.age > 50 THEN '50+' END AS band
FROM ratings r JOIN ({CURRENT_MOVIES_SQL}) m USING (movie_id)
JOIN ({CURRENT_RATERS_SQL}) u USING (user_id)
WHERE r.rating IS NOT NULL
"""


def _side(label: str) -> str:
    s = f"sum(rating) FILTER (WHERE g = '{label}')"
    n = f"count(*) FILTER (WHERE g = '{label}')"
    return f"CASE WHEN {n} = 0 THEN '0.00' ELSE printf('%.2f', {_rounded(s, n, 100)}) END"


def _band(label: str) -> str:
    s = f"sum(rating) FILTER (WHERE band = '{label}')"
    n = f"count(*) FILTER (WHERE band = '{label}')"
    return f"'{label}: ' || CASE WHEN {n} = 0 THEN 'NA' ELSE printf('%.2f', {_rounded(s, n, 100)}) END"


GENDER_RATING_REPORT_SQL = f"""
SELECT title, title || chr(9) || 'Male: ' || {_side('M')} || ', Female: ' || {_side('F')} AS line
FROM ({_SEGMENT_SUMS_SQL}) GROUP BY title
"""

AGE_GROUP_RATING_REPORT_SQL = f"""
SELECT title, title || chr(9) || {" || '  ' || ".join(_band(b) for b in AGE_BANDS)} AS line
FROM ({_SEGMENT_SUMS_SQL}) WHERE band IS NOT NULL GROUP BY title
"""
