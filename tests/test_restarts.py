"""Jobs that keep tables and streams current: a second run with the same state changes nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from cinelex.operators.relational import lookup_join
from cinelex.plans import ratings, reviews
from cinelex.sources import tables as t


def test_two_large_lookups_read_the_fact_table_once(spark, small):
    facts, movies, raters = t.ratings(spark, small), t.movies(spark, small), t.raters(spark, small)
    titles = movies.groupBy("movie_id").agg(F.max("title").alias("title"))
    people = raters.groupBy("user_id").agg(F.max("age").alias("age"))
    options = {"max_broadcast_rows": 0, "hot_key_rows": 100, "counted": facts}
    joined = lookup_join(lookup_join(facts, titles, "movie_id", **options), people, "user_id", **options)
    plan = joined._jdf.queryExecution().optimizedPlan().toString().split("\n")
    assert sum("Relation" in line and ",rating#" in line for line in plan) == 1
    assert joined.count() == facts.join(titles, "movie_id").join(people, "user_id").count()
