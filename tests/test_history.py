"""Histories, bursts and the rating cube against SQL, and their splitting into blocks against plain loops."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cinelex.operators.sequences import prior_totals, with_prior_totals
from cinelex.plans import cube, history
from cinelex.sources import tables as t
from conftest import assert_same_rows


def test_history_features(spark, medium, odd):
    for folder in (medium, odd):
        assert_same_rows(history.rating_history_features(t.ratings(spark, folder), t.movies(spark, folder)), folder, history.RATING_HISTORY_FEATURES_SQL)


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_prior_totals_in_blocks(spark, block):
    draw = random.Random(block)
    rows = [(draw.choice("aab"), draw.randint(-30, 30), draw.choice([None, 0.5, 2.0])) for _ in range(200)]
    found = prior_totals(spark.createDataFrame(rows, "key string, at int, value double"), "key", "at", "value", block).collect()
    earlier = {(k, at): [v for key, other, v in rows if key == k and other < at and v is not None] for k, at, _ in rows}
    assert {(r.key, r["at"]): (r.n, r.total) for r in found} == {pair: (len(v), sum(v)) for pair, v in earlier.items()}


def test_bursts(spark, small, odd):
    for folder in (small, odd):
        found = history.rating_bursts(t.ratings(spark, folder), t.movies(spark, folder))
        assert_same_rows(found.withColumns({c: F.round(c, 7) for c in ("expected", "score")}), folder, f"SELECT * REPLACE (round(expected, 7) AS expected, round(score, 7) AS score) FROM ({history.RATING_BURSTS_SQL})")


def test_a_planted_burst_is_found(spark):
    """Made-up ratings: title 3 gets 40 ratings within three days, all others an even pace."""
    draw = random.Random(9)
    times = [(m, draw.randrange(0, 400 * history.DAY), 3.0) for m in range(6) for _ in range(80)]
    times += [(3, 200 * history.DAY + draw.randrange(0, 3 * history.DAY), 5.0) for _ in range(40)]
    ratings = spark.createDataFrame([(str(i), str(m), r, ts, 1, i) for i, (m, ts, r) in enumerate(times)], t.SCHEMAS["ratings"])
    movies = spark.createDataFrame([(str(m), f"Title {m}", None, m) for m in range(6)], t.SCHEMAS["movies"])
    found = {r.title: r for r in history.rating_bursts(ratings, movies).collect()}
    first = found["Title 3"]
    assert (first.first_day - first.first_day.replace(year=1970, month=1, day=1)).days in range(195, 204) and first.n_ratings >= 40
    assert first.avg_inside > 4.5 > first.avg_outside
    assert first.score > 4 * max(r.score for title, r in found.items() if title != "Title 3")


def test_rating_cube(spark, small, odd):
    for folder in (small, odd):
        assert_same_rows(cube.rating_cube(t.ratings(spark, folder), t.movies(spark, folder), t.raters(spark, folder)), folder, cube.RATING_CUBE_SQL)


def test_only_the_history_of_hot_keys_is_cut_into_blocks(spark):
    draw = random.Random(4)
    rows = [(draw.choice("aab"), draw.randint(-30, 30), draw.choice([None, 0.5, 2.0])) for _ in range(200)] + [(None, 1, 0.5)]
    hot = spark.createDataFrame([("a", True)], "key string, _hot boolean")
    found = with_prior_totals(spark.createDataFrame(rows, "key string, at int, value double"), "key", "at", "value", ("n", "total"), hot, 7).collect()
    earlier = [[v for key, other, v in rows if key == k and other < at and v is not None] for k, at, _ in rows if k]
    expected = [(k, at, value, len(v), float(sum(v))) for (k, at, value), v in zip(rows, earlier)]
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_spans_of_days_are_not_sorted_as_rows(spark, small):
    plan = history.rating_bursts(t.ratings(spark, small), t.movies(spark, small))._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "SortAggregate" not in plan
