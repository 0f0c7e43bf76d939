"""Mergeable sketches: distinct counts, quantiles and frequent items in bounded memory.

Distinct counts and quantiles use Spark's built-in HyperLogLog and KLL sketch
aggregates. Both are mergeable, so a fact table can be reduced to one sketch per
fine key (a movie id), joined to a lookup, and merged per coarse key (a title
or genre) without touching the rows again.

Frequent items use Spark's ``approx_top_k``. It tracks a set number of items in each
task, so memory is bounded whatever the number of distinct items.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HyperLogLog register count: 2^14 registers give about 0.8%
# relative standard error, and the sketch counts exactly while it is small.
DISTINCT_LG_K = 14

# KLL accuracy parameter: about 0.3% normalized rank error, and exact while a
# sketch holds fewer items than this.
QUANTILE_K = 1000


def distinct_sketch(col: Column | str, lg_k: int = DISTINCT_LG_K) -> Column:
    return F.hll_sketch_agg(col, lg_k)


def merge_distinct(sketch: Column | str) -> Column:
    return F.hll_union_agg(sketch)


def distinct_estimate(sketch: Column | str) -> Column:
    return F.hll_sketch_estimate(sketch).cast("double")


def quantile_sketch(col: Column | str, k: int = QUANTILE_K) -> Column:
    return F.kll_sketch_agg_double(col, k)


def merge_quantiles(sketch: Column | str, k: int = QUANTILE_K) -> Column:
    return F.kll_merge_agg_double(sketch, k)


def quantile(sketch: Column | str, q: float) -> Column:
    """The value at rank ceil(q * n) of the sketched items (approximately)."""
    return F.kll_sketch_get_quantile_double(sketch, F.lit(q))


def sketch_count(sketch: Column | str) -> Column:
    return F.kll_sketch_get_n_double(sketch)


def frequent_items(df: DataFrame, col: str, error_fraction: float) -> DataFrame:
    """``item, count``: estimated counts of the most frequent non-null values of ``col``.

    Each estimate is within ``error_fraction * N`` of the true count, and every item
    that makes up more than ``error_fraction`` of all N is present.
    """
    tracked, k = math.ceil(4 / error_fraction), math.ceil(2 / error_fraction)
    found = df.where(F.col(col).isNotNull()).select(F.expr(f"approx_top_k(`{col}`, {k}, {tracked})").alias("found"))
    return found.select(F.inline("found"))
