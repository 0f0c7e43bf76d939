"""Count how many groups hold each pair of numbers.

Groups make far more pairs than they have members, so a row a pair would be mostly
shuffle. Here a task sorts some millions of pairs at once and hands on only the gaps between
them, compressed: a byte or two a pair. Each pair belongs to one part, and a part is added up in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pairs that a task sorts at once.
SORTED = 1 << 23
#: Pairs that one part gets on average, at most.
ADDED = 1 << 24


def _pairs(values: np.ndarray, sizes: np.ndarray, apart: np.ndarray):
    """Arrays of larger and smaller numbers of all pairs in each group, at most about ``SORTED`` at a time.

    In groups marked ``apart`` only members of different sides meet; a value is twice the number plus its side.
    """
    group = np.repeat(np.arange(len(sizes)), sizes)
    values = values[np.lexsort((values & 1, group))]
    number, side, place = values >> 1, values & 1, np.arange(len(values))
    start = np.repeat(np.cumsum(sizes) - sizes, sizes)
    first_side = np.bincount(group, 1 - side, len(sizes)).astype(np.int64)[group]
    n = np.where(apart[group], side * first_side, place - start)  # each member meets the first n of its group
    cuts = np.searchsorted(np.cumsum(n), np.arange(0, n.sum() + SORTED, SORTED), "right")
    for a, b in zip(cuts, [*cuts[1:], len(n)]):
        some = n[a:b]
        other = np.arange(some.sum()) + np.repeat(start[a:b] - np.cumsum(some) + some, some)
        one, other = np.repeat(number[a:b], some), number[other]
        yield np.maximum(one, other), np.minimum(one, other)


def _packed(gaps: np.ndarray) -> bytes:
    # Equal places of all gaps side by side: the high bytes are nearly all zero.
    return pa.compress(np.ascontiguousarray(gaps.view(np.uint8).reshape(-1, 8).T), "zstd", asbytes=True)


def _unpacked(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.int64).ravel()


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every, times = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(every, kind="stable")  # merges what is sorted already
    every = every[order]
    first = np.flatnonzero(np.diff(every, prepend=-1))
    return every[first], np.add.reduceat(times[order], first) if len(first) else times


def pair_counts(groups: DataFrame, numbers: int, pairs: int, at_least: int = 1) -> DataFrame:
    """``low, high, n`` for each pair of numbers (low < high) that ``n`` groups hold, if ``at_least`` so many do.

    ``groups`` has ``members`` (array<long>: twice the number plus 0 or 1, its side)
    and ``apart`` (whether only members of different sides make pairs). Numbers lie below ``numbers``. Rare
    ones are best given high numbers, which decide the part. ``pairs`` is about how many pairs all groups make.
    """
    spark = groups.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), pairs // ADDED + 1)
    rows = numbers // parts + 1  # larger numbers in a part

    def make(batches):
        held, size = [], 0

        def out():
            keys = np.sort(np.concatenate(held))
            ends = np.searchsorted(keys, np.arange(parts + 1) * rows * numbers)
            found = [(part, keys[a:b]) for part, (a, b) in enumerate(zip(ends[:-1], ends[1:])) if a < b]
            yield pa.RecordBatch.from_arrays([
                pa.array([part for part, _ in found], pa.int32()), pa.array([len(own) for _, own in found], pa.int32()),
                pa.array([_packed(np.diff(own, prepend=0)) for _, own in found], pa.binary()),
            ], ["part", "size", "gaps"])

        for batch in batches:
            members = batch["members"]
            sizes = np.diff(members.offsets.to_numpy())
            for high, low in _pairs(members.flatten().to_numpy(), sizes, batch["apart"].to_numpy(zero_copy_only=False)):
                held.append((high % parts * rows + high // parts) * numbers + low)
                size += len(low)
                if size >= SORTED:
                    yield from out()
                    held, size = [], 0
        if size:
            yield from out()

    def add(batches):
        keys, counts, waiting = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], 0
        for batch in batches:
            for size, gaps in zip(batch["size"].to_pylist(), batch["gaps"]):
                keys.append(np.cumsum(_unpacked(gaps.as_py(), size)))
                counts.append(np.ones(size, np.int32))
                waiting += size
                if waiting > max(ADDED, len(keys[0])):
                    keys, counts = ([whole] for whole in _summed(keys, counts))
                    waiting = 0
        keys, counts = _summed(keys, counts)
        keys, counts = keys[counts >= at_least], counts[counts >= at_least]
        for start in range(0, len(keys), 1 << 16):
            place, low = np.divmod(keys[start : start + (1 << 16)], numbers)
            high = place % rows * parts + place // rows
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int32)) for c in (low, high, counts[start : start + (1 << 16)])], ["low", "high", "n"])

    made = groups.select("members", "apart").mapInArrow(make, "part int, size int, gaps binary")
    return made.repartitionById(parts, F.col("part")).mapInArrow(add, "low int, high int, n int")
