"""Rating analyses: means and counts per title, genre, gender and age band.

Plan shape. Ratings are the large fact table and one movie may hold a large
share of them, so every analysis that groups by a movie attribute first reduces
the ratings to partial sums per ``movie_id`` (or per ``movie_id`` and rater
segment). That aggregation combines map-side, so a hot movie costs one row per
task, and the join with the movie lookup then sees one row per movie instead of
one per rating. Titles and genres are grouped last, from those partial sums.

Means are exact: ratings come in half steps, whose sums are exact in double
precision, so summing partial sums gives the same mean as averaging the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelex.functions.labels import AGE_BAND_COLUMNS, AGE_BANDS, age_band, gender_side, genre_tags
from cinelex.operators.relational import (
    arg_max,
    lookup_join,
    rating_totals,
    top_k,
    top_k_per_group,
)
from cinelex.plans.lookups import (
    CURRENT_MOVIES_SQL,
    CURRENT_RATERS_SQL,
    MOVIE_GENRES_SQL,
    counted_ratings,
    current_movies,
    current_raters,
    movie_genres,
    movie_titles,
)

MIN_RATINGS = 5


def _mean(total: Column, n: Column) -> Column:
    return F.when(n > 0, total / n)


# ---------------------------------------------------------------------------
# Per title
# ---------------------------------------------------------------------------


def title_totals(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``title, total, n``: rating sums and counts per title, from per-movie partial sums."""
    per_movie = rating_totals(counted_ratings(ratings), "movie_id")
    return (
        per_movie.join(movie_titles(movies), "movie_id")
        .groupBy("title")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    )


def movie_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating and number of ratings per title, over both rating files.

    A rating joins its movie's current row by exact movie_id; null ratings and
    ratings of unknown movies are left out. Ids sharing a title merge.
    """
    t = title_totals(ratings, movies)
    return t.select(
        "title",
        (F.col("total") / F.col("n")).alias("avg_rating"),
        F.col("n").alias("n_ratings"),
    )


MOVIE_RATING_SUMMARY_SQL = f"""
SELECT m.title, avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN ({CURRENT_MOVIES_SQL}) m USING (movie_id)
WHERE r.rating IS NOT NULL
GROUP BY m.title
"""


def top_rated_movie(ratings: DataFrame, movies: DataFrame, min_ratings: int = MIN_RATINGS) -> DataFrame:
    """The title with the highest mean among titles with at least ``min_ratings`` ratings.

    Only means above 0 qualify; on a tie the smallest title (binary order)
    wins. Zero rows when nothing qualifies.
    """
    summary = movie_rating_summary(ratings, movies)
    eligible = summary.where((F.col("n_ratings") >= min_ratings) & (F.col("avg_rating") > 0))
    return arg_max(eligible, [F.desc("avg_rating"), F.asc("title")])


TOP_RATED_MOVIE_SQL = f"""
SELECT title, avg_rating, n_ratings FROM ({MOVIE_RATING_SUMMARY_SQL})
WHERE n_ratings >= {MIN_RATINGS} AND avg_rating > 0
ORDER BY avg_rating DESC, title ASC LIMIT 1
"""


def most_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` titles with the most ratings (smaller title first on ties), ranked."""
    summary = movie_rating_summary(ratings, movies)
    best = top_k(summary, [F.desc("n_ratings"), F.asc("title")], k)
    return best.select("rank", "title", "n_ratings", "avg_rating")


MOST_RATED_MOVIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, title) AS INTEGER) AS rank,
       title, n_ratings, avg_rating
FROM ({MOVIE_RATING_SUMMARY_SQL})
ORDER BY n_ratings DESC, title LIMIT 20
"""


def movie_rating_histogram(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per title, how many times each rating value was given."""
    per_movie = counted_ratings(ratings).groupBy("movie_id", "rating").agg(F.count("*").alias("n"))
    return (
        per_movie.join(movie_titles(movies), "movie_id")
        .groupBy("title", "rating")
        .agg(F.sum("n").alias("n"))
    )


MOVIE_RATING_HISTOGRAM_SQL = f"""
SELECT m.title, r.rating, count(*) AS n
FROM ratings r JOIN ({CURRENT_MOVIES_SQL}) m USING (movie_id)
WHERE r.rating IS NOT NULL
GROUP BY m.title, r.rating
"""


def movie_rating_span(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per title, the first and last rating time (non-null ts) and the number of ratings."""
    per_movie = counted_ratings(ratings).groupBy("movie_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("n")
    )
    return (
        per_movie.join(movie_titles(movies), "movie_id")
        .groupBy("title")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("n").alias("n_ratings"),
        )
    )


MOVIE_RATING_SPAN_SQL = f"""
SELECT m.title, min(r.ts) AS first_ts, max(r.ts) AS last_ts, count(*) AS n_ratings
FROM ratings r JOIN ({CURRENT_MOVIES_SQL}) m USING (movie_id)
WHERE r.rating IS NOT NULL
GROUP BY m.title
"""


# ---------------------------------------------------------------------------
# Per genre
# ---------------------------------------------------------------------------


def genre_rating_summary(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating and count per genre tag; a rating counts once per tag occurrence.

    The genre fan-out happens on the movie table, not on the ratings: per-movie
    partial sums are joined to the exploded tags.
    """
    per_movie = rating_totals(counted_ratings(ratings), "movie_id")
    return (
        per_movie.join(movie_genres(movies), "movie_id")
        .groupBy("genre")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
        .select("genre", (F.col("total") / F.col("n")).alias("avg_rating"),
                F.col("n").alias("n_ratings"))
    )


GENRE_RATING_SUMMARY_SQL = f"""
SELECT g.genre, avg(r.rating) AS avg_rating, count(*) AS n_ratings
FROM ratings r JOIN ({MOVIE_GENRES_SQL}) g USING (movie_id)
WHERE r.rating IS NOT NULL
GROUP BY g.genre
"""


def top_movies_per_genre(
    ratings: DataFrame, movies: DataFrame, k: int = 5, min_ratings: int = MIN_RATINGS
) -> DataFrame:
    """Per genre, the ``k`` best-rated titles with at least ``min_ratings`` ratings in it.

    A movie counts once under each distinct tag. Means must be above 0; ties
    go to the smaller title.
    """
    per_movie = rating_totals(counted_ratings(ratings), "movie_id")
    current = current_movies(movies, ["title", "genres"])
    tags = F.array_distinct(genre_tags("genres"))
    tagged = current.select("movie_id", "title", F.explode_outer(tags).alias("genre")).where(
        F.col("genre").isNotNull()
    )
    pairs = (
        per_movie.join(tagged, "movie_id")
        .groupBy("genre", "title")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n_ratings"))
        .withColumn("avg_rating", F.col("total") / F.col("n_ratings"))
        .where((F.col("n_ratings") >= min_ratings) & (F.col("avg_rating") > 0))
    )
    best = top_k_per_group(pairs, "genre", [F.desc("avg_rating"), F.asc("title")], k)
    return best.select("genre", "rank", "title", "avg_rating", "n_ratings")


TOP_MOVIES_PER_GENRE_SQL = f"""
WITH tags AS (SELECT DISTINCT movie_id, genre FROM ({MOVIE_GENRES_SQL})),
pairs AS (
  SELECT t.genre, m.title, avg(r.rating) AS avg_rating, count(*) AS n_ratings
  FROM ratings r JOIN ({CURRENT_MOVIES_SQL}) m USING (movie_id) JOIN tags t USING (movie_id)
  WHERE r.rating IS NOT NULL
  GROUP BY t.genre, m.title
  HAVING count(*) >= {MIN_RATINGS} AND avg(r.rating) > 0
)
SELECT genre, CAST(rank AS INTEGER) AS rank, title, avg_rating, n_ratings FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY avg_rating DESC, title) AS rank FROM pairs
) WHERE rank <= 5
"""


# ---------------------------------------------------------------------------
# Per rater segment (gender side, age band)
# ---------------------------------------------------------------------------


def rated_by_known_raters(ratings: DataFrame, raters: DataFrame) -> DataFrame:
    """Non-null ratings joined to their rater's current row (``gender``, ``age``)."""
    people = current_raters(raters, ["gender", "age"])
    return lookup_join(counted_ratings(ratings), people, "user_id", bound=raters, counted=ratings)


def segment_totals(rated: DataFrame, segment: Column, labels: list[str], names: list[str],
                   keys: list[str]) -> DataFrame:
    """Per key: ``{name}_total`` and ``{name}_n`` for rows whose segment equals each label, and ``n``.

    One pass computes every segment's partial sums (a pivot of means over a
    fixed label list); rows with other labels still count in ``n``, so their
    key keeps a row.
    """
    aggs = []
    for label, name in zip(labels, names):
        picked = F.when(segment == label, F.col("rating"))
        aggs += [F.sum(picked).alias(f"{name}_total"), F.count(picked).alias(f"{name}_n")]
    aggs.append(F.count("rating").alias("n"))
    return rated.groupBy(*keys).agg(*aggs)


def merge_segments(per_movie: DataFrame, lookup: DataFrame, key: str, names: list[str]) -> DataFrame:
    """Join per-movie segment sums to a lookup and add them up per ``key`` (title or genre)."""
    sums = [F.sum(f"{name}_{part}").alias(f"{name}_{part}") for name in names for part in ("total", "n")]
    return per_movie.join(lookup, "movie_id").groupBy(key).agg(*sums, F.sum("n").alias("n"))


def rating_by_gender(ratings: DataFrame, movies: DataFrame, raters: DataFrame) -> DataFrame:
    """Per title, the mean rating of male and of female raters; 0.0 for a side with none.

    Gender is compared after upper-casing; other or missing genders still give
    the title a row but enter neither mean.
    """
    rated = rated_by_known_raters(ratings, raters)
    per_movie = segment_totals(rated, gender_side("gender"), ["M", "F"], ["male", "female"],
                                ["movie_id"])
    t = merge_segments(per_movie, movie_titles(movies), "title", ["male", "female"])
    return t.select(
        "title",
        F.coalesce(_mean(F.col("male_total"), F.col("male_n")), F.lit(0.0)).alias("male_avg"),
        F.coalesce(_mean(F.col("female_total"), F.col("female_n")), F.lit(0.0)).alias("female_avg"),
    )


_STAR_JOIN_SQL = f"""
SELECT r.rating, m.movie_id, m.title, m.genres, u.gender, u.age
FROM ratings r JOIN ({CURRENT_MOVIES_SQL}) m USING (movie_id)
JOIN ({CURRENT_RATERS_SQL}) u USING (user_id)
WHERE r.rating IS NOT NULL
"""

RATING_BY_GENDER_SQL = f"""
SELECT title,
       coalesce(avg(rating) FILTER (WHERE upper(gender) = 'M'), 0.0) AS male_avg,
       coalesce(avg(rating) FILTER (WHERE upper(gender) = 'F'), 0.0) AS female_avg
FROM ({_STAR_JOIN_SQL})
GROUP BY title
"""


def rating_by_age_group(ratings: DataFrame, movies: DataFrame, raters: DataFrame) -> DataFrame:
    """Per title, the mean rating in each of four rater age bands; null for an empty band.

    Ratings whose rater has no age are dropped before grouping.
    """
    rated = rated_by_known_raters(ratings, raters).where(F.col("age").isNotNull())
    names = [c.removeprefix("avg_") for c in AGE_BAND_COLUMNS]
    per_movie = segment_totals(rated, age_band("age"), list(AGE_BANDS), names, ["movie_id"])
    t = merge_segments(per_movie, movie_titles(movies), "title", names)
    return t.select(
        "title",
        *[_mean(F.col(f"{n}_total"), F.col(f"{n}_n")).alias(c) for n, c in zip(names, AGE_BAND_COLUMNS)],
    )


_AGE_BAND_SQL = """
CASE WHEN age <= 18 THEN '0-18' WHEN age <= 35 THEN '18-35'
     WHEN age <= 50 THEN '35-50' WHEN age > 50 THEN '50+' END
"""

RATING_BY_AGE_GROUP_SQL = f"""
SELECT title,
       avg(rating) FILTER (WHERE band = '0-18') AS avg_0_18,
       avg(rating) FILTER (WHERE band = '18-35') AS avg_18_35,
       avg(rating) FILTER (WHERE band = '35-50') AS avg_35_50,
       avg(rating) FILTER (WHERE band = '50+') AS avg_50_plus
FROM (SELECT *, {_AGE_BAND_SQL} AS band FROM ({_STAR_JOIN_SQL}) WHERE age IS NOT NULL)
GROUP BY title
"""


def genre_rating_by_gender(ratings: DataFrame, movies: DataFrame, raters: DataFrame) -> DataFrame:
    """Per genre tag, male and female mean ratings (0.0 when none) and all contributions."""
    rated = rated_by_known_raters(ratings, raters)
    per_movie = segment_totals(rated, gender_side("gender"), ["M", "F"], ["male", "female"],
                                ["movie_id"])
    g = merge_segments(per_movie, movie_genres(movies), "genre", ["male", "female"])
    return g.select(
        "genre",
        F.coalesce(_mean(F.col("male_total"), F.col("male_n")), F.lit(0.0)).alias("male_avg"),
        F.coalesce(_mean(F.col("female_total"), F.col("female_n")), F.lit(0.0)).alias("female_avg"),
        F.col("n").alias("n_ratings"),
    )


GENRE_RATING_BY_GENDER_SQL = f"""
SELECT g.genre,
       coalesce(avg(s.rating) FILTER (WHERE upper(s.gender) = 'M'), 0.0) AS male_avg,
       coalesce(avg(s.rating) FILTER (WHERE upper(s.gender) = 'F'), 0.0) AS female_avg,
       count(*) AS n_ratings
FROM ({_STAR_JOIN_SQL}) s JOIN ({MOVIE_GENRES_SQL}) g USING (movie_id)
GROUP BY g.genre
"""


def genre_rating_by_age_group(ratings: DataFrame, movies: DataFrame, raters: DataFrame) -> DataFrame:
    """Per genre tag, the mean rating in each of four rater age bands; null for an empty band."""
    rated = rated_by_known_raters(ratings, raters).where(F.col("age").isNotNull())
    names = [c.removeprefix("avg_") for c in AGE_BAND_COLUMNS]
    per_movie = segment_totals(rated, age_band("age"), list(AGE_BANDS), names, ["movie_id"])
    g = merge_segments(per_movie, movie_genres(movies), "genre", names)
    return g.select(
        "genre",
        *[_mean(F.col(f"{n}_total"), F.col(f"{n}_n")).alias(c) for n, c in zip(names, AGE_BAND_COLUMNS)],
    )


GENRE_RATING_BY_AGE_GROUP_SQL = f"""
SELECT g.genre,
       avg(s.rating) FILTER (WHERE band = '0-18') AS avg_0_18,
       avg(s.rating) FILTER (WHERE band = '18-35') AS avg_18_35,
       avg(s.rating) FILTER (WHERE band = '35-50') AS avg_35_50,
       avg(s.rating) FILTER (WHERE band = '50+') AS avg_50_plus
FROM (SELECT *, {_AGE_BAND_SQL} AS band FROM ({_STAR_JOIN_SQL}) WHERE age IS NOT NULL) s
JOIN ({MOVIE_GENRES_SQL}) g USING (movie_id)
GROUP BY g.genre
"""


# ---------------------------------------------------------------------------
# Per rater and per month
# ---------------------------------------------------------------------------


def rater_activity(ratings: DataFrame) -> DataFrame:
    """Per user_id in the rating files: count, mean, first and last rating time."""
    return counted_ratings(ratings).groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


RATER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS n_ratings, avg(rating) AS avg_rating,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
"""


def utc_month(ts_seconds: Column) -> Column:
    """'YYYY-MM' of a Unix time in UTC, whatever the session time zone."""
    day = F.floor(ts_seconds / F.lit(86400)).cast("int")
    return F.date_format(F.date_from_unix_date(day), "yyyy-MM")


def monthly_rating_trend(ratings: DataFrame) -> DataFrame:
    """Number of ratings and mean rating per UTC calendar month of ``ts``."""
    rows = counted_ratings(ratings).where(F.col("ts").isNotNull())
    return rows.groupBy(utc_month(F.col("ts")).alias("month")).agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )


MONTHLY_RATING_TREND_SQL = """
SELECT strftime(make_timestamp(ts * 1000000), '%Y-%m') AS month,
       count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL GROUP BY 1
"""


def rater_cohorts(ratings: DataFrame) -> DataFrame:
    """Raters grouped by the UTC month of their first rating: how many, their ratings and mean.

    Reduced per rater first (first time, sum, count), so the cohort step sees
    one row per rater. Rows with null rating or null ts are left out.
    """
    rows = counted_ratings(ratings).where(F.col("ts").isNotNull())
    per_rater = rows.groupBy("user_id").agg(
        F.min("ts").alias("first_ts"), F.sum("rating").alias("total"), F.count("*").alias("n")
    )
    return (
        per_rater.groupBy(utc_month(F.col("first_ts")).alias("cohort"))
        .agg(F.count("*").alias("n_raters"), F.sum("n").alias("n_ratings"),
             F.sum("total").alias("total"))
        .select("cohort", "n_raters", "n_ratings",
                (F.col("total") / F.col("n_ratings")).alias("avg_rating"))
    )


RATER_COHORTS_SQL = """
WITH r AS (SELECT * FROM ratings WHERE rating IS NOT NULL AND ts IS NOT NULL),
firsts AS (SELECT user_id, min(ts) AS first_ts FROM r GROUP BY user_id)
SELECT strftime(make_timestamp(f.first_ts * 1000000), '%Y-%m') AS cohort,
       count(DISTINCT r.user_id) AS n_raters, count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM r JOIN firsts f USING (user_id) GROUP BY 1
"""


def utc_year(ts_seconds: Column) -> Column:
    """The UTC calendar year of a Unix time, whatever the session time zone."""
    day = F.floor(ts_seconds / F.lit(86400)).cast("int")
    return F.year(F.date_from_unix_date(day))


def genre_rating_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre tag and UTC year of the rating: number of ratings and their mean.

    Ratings are summed per (movie_id, year) first, then fanned out to the
    movie's tags, so the rating rows are never multiplied by their tags.
    Rows with null rating or null ts are left out.
    """
    rows = counted_ratings(ratings).where(F.col("ts").isNotNull())
    per_movie = rating_totals(rows.withColumn("year", utc_year(F.col("ts"))), ["movie_id", "year"])
    return (
        per_movie.join(movie_genres(movies), "movie_id")
        .groupBy("genre", "year")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n_ratings"))
        .select("genre", "year", "n_ratings", (F.col("total") / F.col("n_ratings")).alias("avg_rating"))
    )


GENRE_RATING_TREND_SQL = f"""
SELECT g.genre, CAST(year(make_timestamp(r.ts * 1000000)) AS INTEGER) AS year,
       count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN ({MOVIE_GENRES_SQL}) g USING (movie_id)
WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL
GROUP BY 1, 2
"""


AFFINITY_MIN_RATINGS = 5


def rater_genre_affinity(ratings: DataFrame, movies: DataFrame,
                         min_ratings: int = AFFINITY_MIN_RATINGS) -> DataFrame:
    """Per rater, the genre whose ratings sit furthest above the rater's own mean.

    Only ratings of known movies count. A rater's mean is over their ratings;
    a genre's mean counts each rating once per tag occurrence, and a genre
    needs ``min_ratings`` contributions to qualify. Ties go to the smaller
    genre. Ratings are reduced per (rater, movie) before the tag fan-out.
    """
    per_pair = rating_totals(counted_ratings(ratings), ["user_id", "movie_id"])
    per_pair = per_pair.join(movie_titles(movies).select("movie_id"), "movie_id")
    per_rater = per_pair.groupBy("user_id").agg(
        (F.sum("total") / F.sum("n")).alias("rater_avg")
    )
    per_genre = (
        lookup_join(per_pair, movie_genres(movies), "movie_id")
        .groupBy("user_id", "genre")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n_ratings"))
        .where(F.col("n_ratings") >= min_ratings)
        .withColumn("genre_avg", F.col("total") / F.col("n_ratings"))
    )
    scored = per_genre.join(per_rater, "user_id").withColumn(
        "affinity", F.col("genre_avg") - F.col("rater_avg")
    )
    best = top_k_per_group(scored, "user_id", [F.desc("affinity"), F.asc("genre")], 1)
    return best.select("user_id", "genre", "n_ratings", "genre_avg", "rater_avg", "affinity")


RATER_GENRE_AFFINITY_SQL = f"""
WITH r AS (
  SELECT r.user_id, r.movie_id, r.rating FROM ratings r
  JOIN ({CURRENT_MOVIES_SQL}) m USING (movie_id) WHERE r.rating IS NOT NULL
), raters_avg AS (
  SELECT user_id, avg(rating) AS rater_avg FROM r GROUP BY user_id
), genres AS (
  SELECT r.user_id, g.genre, count(*) AS n_ratings, avg(r.rating) AS genre_avg
  FROM r JOIN ({MOVIE_GENRES_SQL}) g USING (movie_id)
  GROUP BY r.user_id, g.genre HAVING count(*) >= {AFFINITY_MIN_RATINGS}
)
SELECT user_id, genre, n_ratings, genre_avg, rater_avg, genre_avg - rater_avg AS affinity FROM (
  SELECT g.*, a.rater_avg,
         row_number() OVER (PARTITION BY g.user_id ORDER BY g.genre_avg - a.rater_avg DESC, g.genre) AS k
  FROM genres g JOIN raters_avg a USING (user_id)
) WHERE k = 1
"""


def title_rating_drift(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per title and UTC year of the rating: number of ratings and their mean.

    Summed per (movie_id, year) before the title lookup, so a movie holding
    many ratings costs one partial row per task and year. Rows with null
    rating or null ts are left out.
    """
    rows = counted_ratings(ratings).where(F.col("ts").isNotNull())
    per_movie = rating_totals(rows.withColumn("year", utc_year(F.col("ts"))), ["movie_id", "year"])
    return (
        per_movie.join(movie_titles(movies), "movie_id")
        .groupBy("title", "year")
        .agg(F.sum("total").alias("total"), F.sum("n").alias("n_ratings"))
        .select("title", "year", "n_ratings", (F.col("total") / F.col("n_ratings")).alias("avg_rating"))
    )


TITLE_RATING_DRIFT_SQL = f"""
SELECT m.title, CAST(year(make_timestamp(r.ts * 1000000)) AS INTEGER) AS year,
       count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN ({CURRENT_MOVIES_SQL}) m USING (movie_id)
WHERE r.rating IS NOT NULL AND r.ts IS NOT NULL
GROUP BY 1, 2
"""
