"""Titles liked by the same raters, against SQL and a count over sets."""

from __future__ import annotations

import random
import time
from itertools import combinations

from cinelex.plans import taste
from cinelex.sources import tables as t
from conftest import assert_same_rows


def test_similar_movies(spark, small, medium, odd):
    for folder in (small, medium, odd):
        found = taste.similar_movies(t.ratings(spark, folder), t.movies(spark, folder))
        assert_same_rows(found, folder, taste.SIMILAR_MOVIES_SQL)


def test_raters_with_many_titles_are_split_without_losing_pairs(spark):
    draw = random.Random(6)
    fans = {user: set(draw.sample(range(40), draw.choice([0, 1, 2, 7, 39]))) for user in range(60)}
    liked = spark.createDataFrame([(str(u), f"t{i:02}") for u, titles in fans.items() for i in titles], "user_id string, title string")
    admirers = {i: {u for u, titles in fans.items() if i in titles} for i in range(40)}
    expected = {
        (f"t{a:02}", f"t{b:02}", len(admirers[a]), len(admirers[b]), len(both))
        for a, b in combinations(range(40), 2) if len(both := admirers[a] & admirers[b]) >= 3
    }
    for block in (1, 4, 100):
        found = [tuple(row) for row in taste.liked_together(liked, 3, block).collect()]
        assert len(found) == len(expected) and set(found) == expected


def test_a_rater_who_likes_everything_makes_no_pairs_alone(spark):
    n, start = 20_000, time.monotonic()
    fans = spark.range(4 * n).selectExpr("concat('one ', id) user_id", f"id % {n} title")
    every = spark.range(n).selectExpr("'all' user_id", "id title")
    both = spark.range(4).crossJoin(spark.range(2)).toDF("user", "title").selectExpr("concat('two ', user) user_id", "title")
    found = taste.liked_together(fans.union(every).union(both)).collect()
    assert [tuple(row) for row in found] == [(0, 1, 9, 9, 5)] and time.monotonic() - start < 40
