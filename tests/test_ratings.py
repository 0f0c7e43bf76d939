"""Rating analyses against DuckDB, on the clean and the odd tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows

from cinelex.plans import rating_rows as rr
from cinelex.plans import ratings as r
from cinelex.sources import tables as t

CASES = [
    ("summary", lambda s, d: r.movie_rating_summary(t.ratings(s, d), t.movies(s, d)),
     r.MOVIE_RATING_SUMMARY_SQL),
    ("top_rated", lambda s, d: r.top_rated_movie(t.ratings(s, d), t.movies(s, d)),
     r.TOP_RATED_MOVIE_SQL),
    ("most_rated", lambda s, d: r.most_rated_movies(t.ratings(s, d), t.movies(s, d)),
     r.MOST_RATED_MOVIES_SQL),
    ("histogram", lambda s, d: r.movie_rating_histogram(t.ratings(s, d), t.movies(s, d)),
     r.MOVIE_RATING_HISTOGRAM_SQL),
    ("span", lambda s, d: r.movie_rating_span(t.ratings(s, d), t.movies(s, d)),
     r.MOVIE_RATING_SPAN_SQL),
    ("genre", lambda s, d: r.genre_rating_summary(t.ratings(s, d), t.movies(s, d)),
     r.GENRE_RATING_SUMMARY_SQL),
    ("top_per_genre", lambda s, d: r.top_movies_per_genre(t.ratings(s, d), t.movies(s, d)),
     r.TOP_MOVIES_PER_GENRE_SQL),
    ("gender", lambda s, d: r.rating_by_gender(t.ratings(s, d), t.movies(s, d), t.raters(s, d)),
     r.RATING_BY_GENDER_SQL),
    ("age", lambda s, d: r.rating_by_age_group(t.ratings(s, d), t.movies(s, d), t.raters(s, d)),
     r.RATING_BY_AGE_GROUP_SQL),
    ("genre_gender",
     lambda s, d: r.genre_rating_by_gender(t.ratings(s, d), t.movies(s, d), t.raters(s, d)),
     r.GENRE_RATING_BY_GENDER_SQL),
    ("genre_age",
     lambda s, d: r.genre_rating_by_age_group(t.ratings(s, d), t.movies(s, d), t.raters(s, d)),
     r.GENRE_RATING_BY_AGE_GROUP_SQL),
    ("rater_activity", lambda s, d: r.rater_activity(t.ratings(s, d)), r.RATER_ACTIVITY_SQL),
    ("genre_trend", lambda s, d: r.genre_rating_trend(t.ratings(s, d), t.movies(s, d)),
     r.GENRE_RATING_TREND_SQL),
    ("affinity", lambda s, d: r.rater_genre_affinity(t.ratings(s, d), t.movies(s, d)),
     r.RATER_GENRE_AFFINITY_SQL),
    ("title_drift", lambda s, d: r.title_rating_drift(t.ratings(s, d), t.movies(s, d)),
     r.TITLE_RATING_DRIFT_SQL),
    ("cohorts", lambda s, d: r.rater_cohorts(t.ratings(s, d)), r.RATER_COHORTS_SQL),
    ("monthly", lambda s, d: r.monthly_rating_trend(t.ratings(s, d)), r.MONTHLY_RATING_TREND_SQL),
    ("with_titles", lambda s, d: rr.rated_with_titles(t.ratings(s, d), t.movies(s, d)),
     rr.RATED_WITH_TITLES_SQL),
    ("star", lambda s, d: rr.star_joined_ratings(t.ratings(s, d), t.movies(s, d), t.raters(s, d)),
     rr.STAR_JOINED_RATINGS_SQL),
    ("misses", lambda s, d: rr.rating_lookup_misses(t.ratings(s, d), t.movies(s, d)),
     rr.RATING_LOOKUP_MISSES_SQL),
    ("age_bands", lambda s, d: rr.rater_age_bands(t.raters(s, d)), rr.RATER_AGE_BANDS_SQL),
    ("collisions", lambda s, d: rr.title_collisions(t.movies(s, d)), rr.TITLE_COLLISIONS_SQL),
    ("repeated", lambda s, d: rr.repeated_rating_lines(t.ratings(s, d)),
     rr.REPEATED_RATING_LINES_SQL),
    ("late", lambda s, d: rr.late_ratings(t.ratings(s, d)), rr.LATE_RATINGS_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_matches_oracle(spark, request, scale, name, build, sql):
    folder = request.getfixturevalue(scale)
    assert_same_rows(build(spark, folder), folder, sql)


def test_late_ratings_small_blocks_equal_one_block(spark, medium):
    """Cutting each file into many blocks gives the same late rows as one block."""
    ratings = t.ratings(spark, medium)
    many = rr.late_ratings(ratings, block_size=997)
    assert_same_rows(many, medium, rr.LATE_RATINGS_SQL)
