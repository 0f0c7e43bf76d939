"""Order-dependent operators that stay distributed when one sequence is huge.

A running aggregate over a whole file ordered by line number is, written
naively, a window partitioned by file: every row of the file lands in a single
task. Here the sequence is cut into fixed-size blocks of the order column.
Each block is summarised (one row per block), the summaries are combined into a
carry-in value per block, and the running value inside a block is computed by a
window partitioned by (sequence, block). No task ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def prior_max(
    df: DataFrame,
    partition: str | Sequence[str],
    order: str,
    value: str,
    out: str,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows of the same partition with smaller ``order``.

    Nulls in ``value`` are ignored; ``out`` is null when no earlier row has a
    value. ``order`` must be an integral column; rows that share an ``order``
    value do not count as earlier than each other.
    """
    parts = [partition] if isinstance(partition, str) else list(partition)
    blk = "_block"
    keyed = df.withColumn(blk, F.floor(F.col(order) / F.lit(block_size)).cast("long"))

    # One row per block: its maximum, then the maximum over all earlier blocks.
    block_max = keyed.groupBy(*parts, blk).agg(F.max(value).alias("_block_max"))
    earlier = Window.partitionBy(*parts).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = block_max.select(*parts, blk, F.max("_block_max").over(earlier).alias("_carry"))

    # A range frame ending at order - 1: strictly smaller positions only, so
    # rows sharing a position never count as each other's predecessors.
    within = (
        Window.partitionBy(*parts, blk).orderBy(order)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        keyed.join(carry, [*parts, blk], "left")
        .withColumn(out, F.greatest(F.max(value).over(within), F.col("_carry")))
        .drop(blk, "_carry")
    )


def with_prior_totals(df: DataFrame, key: str, order: str, value: str, out: tuple[str, str],
                      hot: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add to each row the number and the sum of the key's values with a smaller ``order``, named ``out``.

    ``order`` must be an integral column, and rows without a key are dropped. The
    rows are shuffled once. Only the history of keys in ``hot`` (key, ``_hot``) is cut into
    blocks of ``order``, so that none of them lies in a single task.
    """
    n, total = out
    block = F.when(F.col("_hot"), F.floor(F.col(order) / F.lit(block_size))).otherwise(0).cast("long")
    keyed = df.where(F.col(key).isNotNull()).join(hot, key, "left").withColumn("_block", block)
    sums = keyed.where("_hot").groupBy(key, "_block").agg(F.count(value).alias("_n"), F.sum(value).alias("_total"))
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = sums.select(key, "_block", F.sum("_n").over(earlier).alias("_n"), F.sum("_total").over(earlier).alias("_total"))
    within = Window.partitionBy(key, "_block").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    plus = lambda carry, here: F.coalesce(carry, F.lit(0)) + F.coalesce(here, F.lit(0))
    return keyed.join(carried, [key, "_block"], "left").select(
        *df.columns, plus(F.col("_n"), F.count(value).over(within)).alias(n), plus(F.col("_total"), F.sum(value).over(within)).alias(total)
    )


def prior_totals(df: DataFrame, key: str, order: str, value: str, block_size: int = 1 << 16) -> DataFrame:
    """``key, order, n, total``: the number and sum of the key's values with a smaller ``order``, once for each pair that occurs."""
    every = df.select(key).distinct().withColumn("_hot", F.lit(True))
    return with_prior_totals(df.select(key, order, value), key, order, value, ("n", "total"), every, block_size).select(key, order, "n", "total").distinct()
