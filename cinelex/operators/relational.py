"""Relational building blocks shared by the analyses.

All operators are DataFrame-to-DataFrame functions made of built-in Spark
operators. They never collect data to the driver and never force a single
partition. Joins against lookup tables are left to the optimizer: with adaptive
query execution a side that turns out small at run time is broadcast, and a
large or skewed one is shuffled and split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import PySparkAttributeError, PySparkNotImplementedError
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelex.workspace import new_folder


def _names(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str = "line_no") -> DataFrame:
    """The row with the largest ``order`` value for each key; all columns kept.

    Written as a ``max_by`` aggregate, so each task reduces its rows to one
    candidate per key before the shuffle: a key repeated millions of times
    costs one row per task, not a sort of the whole group.
    """
    keys = _names(key)
    rest = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in rest])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(packed, F.col(order)).alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in rest])
    )


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``max_rows`` rows.

    The check is a plain count, of which each task sends one row. A larger table
    is returned unmarked, so the join falls back to a shuffle join.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


# A lookup table is broadcast to every task only up to this many rows.
LOOKUP_BROADCAST_ROWS = 2_000_000

# In a shuffle join, a key with at least this many fact rows is spread over
# ``SALT_BUCKETS`` tasks instead of landing in one.
HOT_KEY_ROWS = 1_000_000
SALT_BUCKETS = 64


def lookup_join(
    fact: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    max_broadcast_rows: int = LOOKUP_BROADCAST_ROWS,
    hot_key_rows: int = HOT_KEY_ROWS,
    buckets: int = SALT_BUCKETS,
    bound: DataFrame | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join a large fact table to a lookup holding at most one row per ``key``.

    A lookup proven small by a row count is broadcast, so the fact table is not
    shuffled at all. ``bound`` may name a table with at least as many rows as
    the lookup (the raw table the lookup was derived from); counting it is
    cheaper than computing the lookup. A larger lookup is joined by shuffle, with the keys that
    carry at least ``hot_key_rows`` fact rows salted: their fact rows are spread
    over ``buckets`` salt values and their lookup row is copied once per salt,
    so a key holding a third of the fact table still splits across many tasks.
    The hot keys are those of ``counted``, the raw table that ``fact`` was
    derived from, or of ``fact`` itself.
    """
    if (lookup if bound is None else bound).count() <= max_broadcast_rows:
        return fact.join(F.broadcast(lookup), key, how)
    hot = hot_keys(fact if counted is None else counted, key, hot_key_rows)
    return salted_join(fact, lookup, key, how, hot, buckets)


def hot_keys(fact: DataFrame, key: str, at_least: int) -> DataFrame:
    """The keys with ``at_least`` so many rows, with a true ``_hot``.

    They are counted once and stored, so that both sides of a join read the
    short list instead of counting again. Its length is bounded by (fact rows /
    ``at_least``), and it is broadcast only after a size check.
    """
    path = new_folder(fact.sparkSession, "hot-keys")
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    found = counts.where(F.col("_n") >= at_least).select(key, F.lit(True).alias("_hot"))
    found.write.parquet(path)
    return bounded_broadcast(fact.sparkSession.read.schema(found.schema).parquet(path), LOOKUP_BROADCAST_ROWS)


def salted_join(fact: DataFrame, lookup: DataFrame, key: str, how: str,
                hot: DataFrame, buckets: int) -> DataFrame:
    """Shuffle join that spreads each key in ``hot``, and null keys, over ``buckets`` salts."""
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    salted_fact = fact.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col("_hot") | F.col(key).isNull(), F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0))
    ).drop("_hot")
    copies = F.when(
        F.col("_hot"), F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))
    ).otherwise(F.array(F.lit(0).cast("long")))
    salted_lookup = lookup.join(hot, key, "left").select(
        *lookup.columns, F.explode(copies).alias("_salt")
    )
    return salted_fact.join(salted_lookup, [key, "_salt"], how).drop("_salt")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Repartition ``df`` only when it has fewer partitions than the cluster has task slots.

    A large input already arrives in many splits and is returned unchanged; a
    few unsplittable files (one Parquet row group each) would otherwise feed
    CPU-heavy work such as text cleaning to a handful of tasks.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except (PySparkNotImplementedError, PySparkAttributeError):
        # A remote (Spark Connect) session exposes neither; leave the input as it is.
        return df
    if current >= target:
        return df
    return df.repartition(target)


def rating_totals(df: DataFrame, keys: str | Sequence[str], value: str = "rating") -> DataFrame:
    """Partial mean state per key: ``total`` (sum) and ``n`` (count of non-null values).

    Summing such partial states and dividing at the end gives the exact mean
    for values whose sums are exact in double precision (ratings in half
    steps); it lets a fact table be reduced before it meets a lookup table.
    """
    return df.groupBy(*_names(keys)).agg(
        F.sum(value).alias("total"), F.count(value).alias("n")
    )


def count_by_key(df: DataFrame, keys: str | Sequence[str], counted: str | None = None,
                 name: str = "count") -> DataFrame:
    """Rows per key (null keys form one group); with ``counted``, only rows where it is not null."""
    agg = F.count(counted) if counted else F.count(F.lit(1))
    return df.groupBy(*_names(keys)).agg(agg.alias(name))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    The sort-and-limit runs as a take-ordered operator: each task keeps its own
    k best rows and only those reach the final merge.
    """
    best = df.orderBy(*order).limit(k)
    # The unpartitioned window only numbers the k rows left by the limit.
    return best.withColumn(
        rank_name, F.row_number().over(Window.orderBy(*order)).cast("int")
    )


def top_k_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """At most ``k`` rows per group in ``order``; ties at the cut do not add rows.

    The optimizer turns the ``row_number() <= k`` filter into a window group
    limit that is also applied before the shuffle, so a huge group sends only
    k rows per task to the final ranking.
    """
    w = Window.partitionBy(*_names(group)).orderBy(*order)
    return (
        df.withColumn(rank_name, F.row_number().over(w).cast("int"))
        .where(F.col(rank_name) <= k)
    )


def arg_max(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The single first row in ``order``; no row for empty input."""
    return df.orderBy(*order).limit(1)
