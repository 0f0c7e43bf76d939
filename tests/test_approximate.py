"""Approximate analyses stay within their stated error against exact DuckDB answers."""

from __future__ import annotations

import math

import pytest
from conftest import oracle

from cinelex.plans import approximate as ap
from cinelex.plans import reviews as rv
from cinelex.plans.lookups import CURRENT_MOVIES_SQL, MOVIE_GENRES_SQL
from cinelex.sources import tables as t

EXACT_DISTINCT_SQL = f"""
SELECT m.title, count(DISTINCT r.user_id) AS exact
FROM ratings r JOIN ({CURRENT_MOVIES_SQL}) m USING (movie_id)
WHERE r.rating IS NOT NULL GROUP BY m.title
"""

TITLE_VALUES_SQL = f"""
SELECT m.title AS key, r.rating AS value
FROM ratings r JOIN ({CURRENT_MOVIES_SQL}) m USING (movie_id) WHERE r.rating IS NOT NULL
"""

GENRE_VALUES_SQL = f"""
SELECT g.genre AS key, r.rating AS value
FROM ratings r JOIN ({MOVIE_GENRES_SQL}) g USING (movie_id) WHERE r.rating IS NOT NULL
"""


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_distinct_raters_within_five_percent(spark, request, scale):
    folder = request.getfixturevalue(scale)
    got = {r.title: r.n_raters for r in
           ap.approx_distinct_raters_per_movie(t.ratings(spark, folder), t.movies(spark, folder)).collect()}
    _, rows = oracle(folder, EXACT_DISTINCT_SQL)
    exact = dict(rows)
    assert set(got) == set(exact)
    for title, n in exact.items():
        if n <= 100:
            assert got[title] == n, title
        else:
            assert abs(got[title] - n) <= 0.05 * n, title


def _check_quantiles(result_rows, key: str, folder: str, values_sql: str):
    _, rows = oracle(folder, values_sql)
    groups: dict = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    assert {r[key] for r in result_rows} == set(groups)
    for r in result_rows:
        values = sorted(groups[r[key]])
        n = len(values)
        assert r.n_ratings == n
        tol = max(1.0, 0.01 * n)
        for q, got in zip(ap.QUARTILES, (r.p25, r.p50, r.p75)):
            target = math.ceil(q * n)
            lo = sum(1 for v in values if v < got) + 1
            hi = sum(1 for v in values if v <= got)
            assert hi >= lo, (r[key], q, got)
            assert lo - tol <= target <= hi + tol, (r[key], q, got, target, lo, hi)


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_title_quartiles_within_one_percent_of_rank(spark, request, scale):
    folder = request.getfixturevalue(scale)
    result = ap.approx_movie_rating_median(t.ratings(spark, folder), t.movies(spark, folder)).collect()
    _check_quantiles(result, "title", folder, TITLE_VALUES_SQL)


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_genre_quartiles_within_one_percent_of_rank(spark, request, scale):
    folder = request.getfixturevalue(scale)
    result = ap.approx_rating_quantiles_by_genre(
        t.ratings(spark, folder), t.movies(spark, folder)
    ).collect()
    _check_quantiles(result, "genre", folder, GENRE_VALUES_SQL)


@pytest.mark.parametrize("scale", ["medium", "odd"])
def test_frequent_words_within_bounds(spark, request, scale):
    folder = request.getfixturevalue(scale)
    tokens = rv.review_tokens(t.hotel_reviews(spark, folder), t.stopwords(spark, folder))
    got = {r.word: r["count"] for r in ap.approx_frequent_words(tokens).collect()}
    _, rows = oracle(folder, rv.WORD_FREQUENCIES_SQL)
    exact = dict(rows)
    n = sum(exact.values())
    slack = ap.FREQUENT_ERROR * n
    for word, c in exact.items():
        if c > 500 + slack:
            assert word in got, word
        if c <= 500 - slack:
            assert word not in got, word
    for word, est in got.items():
        assert abs(est - exact[word]) <= slack, word


def test_frequent_items_keep_their_bound_with_few_items_tracked(spark):
    """Many more distinct items than are tracked."""
    from cinelex.operators.sketches import frequent_items

    words = [f"w{i % 3000}" for i in range(60_000)] + ["hot"] * 30_000 + ["warm"] * 6_000
    df = spark.createDataFrame([(w,) for w in [*words, None]], "word string").repartition(4)
    got = {r.item: r["count"] for r in frequent_items(df, "word", 0.05).collect()}
    assert {"hot", "warm"} <= set(got)
    for w, c in got.items():
        assert abs(c - words.count(w)) <= 0.05 * len(words)
    assert frequent_items(df.limit(0), "word", 0.05).isEmpty()
