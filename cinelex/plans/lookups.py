"""Current lookup rows and the joins every rating analysis shares.

The movie and rater files may list an id more than once; the later line is the
current one. Lookups always go through these current rows, so a join against
them never multiplies rating rows.

Ids are compared as exact strings: '0318' does not match '318'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelex.functions.labels import genre_tags
from cinelex.operators.relational import latest_per_key

MOVIE_COLUMNS = ["movie_id", "title", "genres", "line_no"]
RATER_COLUMNS = ["user_id", "gender", "age", "occupation", "zip", "line_no"]


def _current(df: DataFrame, key: str, columns: list[str], wanted: list[str] | None) -> DataFrame:
    # Only the wanted columns go into the max_by struct: the optimizer cannot
    # prune fields of an aggregate's struct, so unused ones would be shuffled.
    keep = [c for c in columns if c == key or c == "line_no" or wanted is None or c in wanted]
    out = [c for c in keep if c == key or wanted is None or c in wanted]
    return latest_per_key(df.select(*keep), key).select(*out)


def current_movies(movies: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per movie_id: the line with the largest line_no, copied unchanged.

    With ``columns``, only those are taken from the current line (plus movie_id).
    """
    return _current(movies, "movie_id", MOVIE_COLUMNS, columns)


def current_raters(raters: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per user_id: the line with the largest line_no, copied unchanged.

    With ``columns``, only those are taken from the current line (plus user_id).
    """
    return _current(raters, "user_id", RATER_COLUMNS, columns)


def movie_titles(movies: DataFrame) -> DataFrame:
    """``movie_id, title`` of each current movie row."""
    return current_movies(movies, ["title"])


def movie_genres(movies: DataFrame, distinct: bool = False) -> DataFrame:
    """One row per genre tag occurrence of each current movie row: ``movie_id, genre``.

    Tags are split on '|', trimmed and kept when non-empty; a tag listed twice
    gives two rows unless ``distinct`` is set.
    """
    tags = genre_tags("genres")
    if distinct:
        tags = F.array_distinct(tags)
    exploded = current_movies(movies, ["genres"]).select("movie_id", F.explode_outer(tags).alias("genre"))
    return exploded.where(F.col("genre").isNotNull())


def counted_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows that carry a rating; out-of-range values count as given."""
    return ratings.where(F.col("rating").isNotNull())


CURRENT_MOVIES_SQL = """
SELECT movie_id, title, genres, line_no FROM movies
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
"""

CURRENT_RATERS_SQL = """
SELECT user_id, gender, age, occupation, zip, line_no FROM raters
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
"""

# Genre tags of the current movie rows, one row per tag occurrence.
MOVIE_GENRES_SQL = f"""
SELECT movie_id, genre FROM (
  SELECT movie_id,
         regexp_replace(unnest(string_split(genres, '|')), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS genre
  FROM ({CURRENT_MOVIES_SQL}) WHERE genres IS NOT NULL
) WHERE genre <> ''
"""
