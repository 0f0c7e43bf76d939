"""Running sums over groups of any size, without collecting a group in one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from cinelex.llm.common import stored

#: Rows that one window partition holds on average, at most.
BUCKET_ROWS = 64
#: The longest group that a plain window sums.
PLAIN_ROWS = 256
#: Positions are whole numbers from 0 to 2 ** POSITION_BITS - 1, spread evenly.
POSITION_BITS = 48


def shuffled_position(*key: Column) -> Column:
    """A position for each row by the hash of ``key``: a fixed random order."""
    return F.shiftrightunsigned(F.xxhash64(*key), 64 - POSITION_BITS)


def running_totals(rows: DataFrame, groups: list[str], value: str, ties: list[str], bits: int = POSITION_BITS) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the group's rows that come earlier by ``position``, then by ``ties``.

    Long groups are cut into ranges of positions. The ranges' sums are summed
    up first, by this same function, and each range then starts from the sum
    before it. Rows that agree in position and ties follow in any order. ``rows``
    is read several times, so pass a stored table.
    """
    longest = rows.groupBy(*groups).count().agg(F.max("count")).first()[0] or 0
    if longest <= PLAIN_ROWS or bits <= 0:
        order = Window.partitionBy(*groups).orderBy("position", *ties).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumn("before", F.coalesce(F.sum(value).over(order), F.lit(0)))
    kept = min(bits, math.ceil(math.log2(longest / BUCKET_ROWS)))
    ranged = rows.withColumn("_range", F.shiftright("position", bits - kept))
    sums = stored(
        ranged.groupBy(*groups, "_range").agg(F.sum(value).alias("_sum")).withColumnRenamed("_range", "position"),
        "range-sums",
    )
    starts = running_totals(sums, groups, "_sum", [], kept).select(
        *[F.col(g).alias(f"_{g}") for g in groups], F.col("position").alias("_of"), F.col("before").alias("_start")
    )
    same = F.col("_range") == F.col("_of")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_{g}"))
    order = Window.partitionBy(*groups, "_range").orderBy("position", *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_inside", F.coalesce(F.sum(value).over(order), F.lit(0)))
        .join(starts, same)
        .select(*rows.columns, (F.col("_start") + F.col("_inside")).alias("before"))
    )
