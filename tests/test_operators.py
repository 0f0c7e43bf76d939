"""Operators on their own: the salted join, latest rows and the block-wise running maximum."""

from __future__ import annotations

from conftest import rows_of_spark
from pyspark.sql import functions as F

from cinelex.operators.relational import latest_per_key, lookup_join
from cinelex.operators.sequences import prior_max
from cinelex.plans.lookups import current_movies, current_raters
from cinelex.sources import tables as t


def test_salted_join_equals_plain_join(spark, odd):
    ratings = t.ratings(spark, odd)
    titles = current_movies(t.movies(spark, odd), ["title"])
    plain = ratings.join(titles, "movie_id")
    # No broadcast allowed and a low hot-key bar, so the hot movie is salted.
    salted = lookup_join(ratings, titles, "movie_id", max_broadcast_rows=0, hot_key_rows=500, buckets=7)
    assert rows_of_spark(salted.select(*plain.columns)) == rows_of_spark(plain)


def test_salted_left_and_semi_joins(spark, odd):
    ratings = t.ratings(spark, odd)
    known = current_raters(t.raters(spark, odd), []).select("user_id")
    for how in ["left", "left_semi", "left_anti"]:
        plain = ratings.join(known, "user_id", how)
        salted = lookup_join(ratings, known, "user_id", how, max_broadcast_rows=0, hot_key_rows=50,
                             buckets=5)
        assert rows_of_spark(salted.select(*plain.columns)) == rows_of_spark(plain), how


def test_latest_per_key_picks_the_largest_order(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "z"), ("a", 2, "y"), ("b", 1, None)], "k string, line_no long, v string"
    )
    got = sorted(map(tuple, latest_per_key(df, "k").select("k", "line_no", "v").collect()), key=repr)
    assert got == [("a", 3, "z"), ("b", 1, None)]


def test_prior_max_matches_a_running_maximum(spark):
    import random

    rng = random.Random(5)
    rows = [(s, i, rng.choice([None, rng.randint(0, 1000)])) for s in (1, 2) for i in range(3000)]
    df = spark.createDataFrame(rows, "shard int, line_no long, ts long")
    got = {(r.shard, r.line_no): r.prior for r in
           prior_max(df, "shard", "line_no", "ts", "prior", block_size=97).collect()}
    for shard in (1, 2):
        best = None
        for s, i, ts in rows:
            if s != shard:
                continue
            assert got[(s, i)] == best, (s, i)
            if ts is not None:
                best = ts if best is None else max(best, ts)


def test_a_hot_key_is_split_across_tasks(spark):
    # Made-up fact rows: one key holds a third of them.
    fact = spark.range(90_000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 500).cast("string"))).alias("key"),
        F.col("id"),
    )
    lookup = fact.select("key").distinct().withColumn("label", F.upper("key"))
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        joined = lookup_join(fact, lookup, "key", max_broadcast_rows=0, hot_key_rows=10_000, buckets=8)
        tasks = joined.where("key = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
        assert joined.count() == 90_000
    finally:
        spark.conf.set(key, before)
    assert tasks > 1
