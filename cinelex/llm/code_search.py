"""Exact nearest neighbours among vectors by cosine, and among binary codes.

Vectors are compared block by block with matrix products, so none is missed.
Codes are searched by incremental multi-index hashing. A code is cut into segments. If two codes differ in few bits, some segment
differs in very few, so neighbours are looked up by segment value, at growing
radii. After radius r in each of m segments, every code within m * (r + 1) - 1
bits has been met; a query is done once its k-th neighbour lies within that.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from cinelex.llm.common import map_batches, stored

#: Distinct codes in one block of the index, and queries that look them up together.
BLOCK_CODES, QUERIES_AT_ONCE = 1 << 15, 1 << 9
#: Numbers in one block of vectors; rows of it that are compared with a block of queries at once.
BLOCK_NUMBERS, ROWS_AT_ONCE = 1 << 21, 1 << 8


class SegmentIndex:
    """Distinct codes (uint64), with their places sorted by each segment's value."""

    def __init__(self, codes: np.ndarray, segments: int):
        self.codes, self.width = codes, 64 // segments
        self.values = [(codes >> np.uint64(self.width * s)) & np.uint64((1 << self.width) - 1) for s in range(segments)]
        self.orders = [np.argsort(v, kind="stable") for v in self.values]
        self.starts = [np.searchsorted(v[o], np.arange((1 << self.width) + 1)) for v, o in zip(self.values, self.orders)]

    def nearest(self, queries: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, code, distance) of the nearest codes that stand for at least ``k`` rows, ties included.

        ``weights`` has the number of rows of each code. The radius grows for
        the queries that are not done yet.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        open_ = np.arange(len(queries))
        results = []
        for radius in range(self.width + 1):
            proven = len(self.orders) * (radius + 1) - 1
            flips = np.array([sum(1 << b for b in bits) for bits in combinations(range(self.width), radius)], np.uint64)
            scan = len(flips) > len(self.codes)
            if scan:  # more values to look up than codes: compare them all
                found.append((np.repeat(open_, len(self.codes)), np.tile(np.arange(len(self.codes)), len(open_))))
            for s, (order, starts) in enumerate(zip(self.orders, self.starts) if not scan else ()):
                value = (queries[open_] >> np.uint64(self.width * s)) & np.uint64((1 << self.width) - 1)
                for some in np.array_split(flips, len(flips) * len(open_) // (1 << 20) + 1):
                    probes = (value[:, None] ^ some).astype(np.int64).ravel()
                    sizes = starts[probes + 1] - starts[probes]
                    owner = np.repeat(np.repeat(open_, len(some)), sizes)
                    first = np.repeat(starts[probes] - np.cumsum(sizes) + sizes, sizes)
                    found.append((owner, order[first + np.arange(len(owner))]))
            query, code = np.unique(np.stack([np.concatenate(c) for c in zip(*found)]), axis=1)
            distance = np.bitwise_count(queries[query] ^ self.codes[code]).astype(np.int64)
            ranked = np.lexsort((distance, query))
            query, code, distance = query[ranked], code[ranked], distance[ranked]
            before = np.cumsum(weights[code]) - weights[code]
            starts_ = np.searchsorted(query, query)
            before -= before[starts_] if len(query) else 0
            # the distance at which a query's k-th row lies; all codes up to it belong to the result
            limit = np.full(len(queries), 65)
            enough = before + weights[code] >= k
            np.minimum.at(limit, query[enough], distance[enough])
            done = (limit <= proven) | scan | (radius == self.width)
            take = done[query] & (distance <= limit[query])
            results.append((query[take], code[take], distance[take]))
            open_ = open_[~done[open_]]
            if not len(open_):
                break
            left = ~done[query]
            found = [(query[left], code[left])]
        return tuple(np.concatenate(c) for c in zip(*results))


def unit_rows(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of length one, shorter ones filled up with zeros; what is not a number counts as zero."""
    lists = vectors.combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = np.nan_to_num(lists.flatten().to_numpy(zero_copy_only=False).astype(float), posinf=0, neginf=0)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``: query_id, rank, vec_id, distance.

    Both tables have vec_id and embedding. Distance is one less the cosine, to
    nine decimals; ties go to the smaller id, and a row is not its own
    neighbour. Rows without an id or with a null or empty vector are left out.
    Rows that repeat an id and vector count once.

    The result is exact: each query meets every vector. Both tables are dealt
    into blocks, and each pair of blocks hands on ``k`` rows a query.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def blocks(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
        whole = rows.where("vec_id is not null and size(embedding) > 0").select("vec_id", "embedding").distinct()
        kept = stored(whole.withColumn("row", F.xxhash64("vec_id", "embedding")), name)
        return kept, (kept.agg(F.sum(F.size("embedding"))).first()[0] or 0) // BLOCK_NUMBERS + 1

    (held, n_held), (asked, n_asked) = blocks(vectors, "vectors"), blocks(queries, "query-vectors")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = held.withColumn("block", F.pmod("row", F.lit(n_held))).withColumn("part", every(n_asked))
    right = asked.withColumn("part", F.pmod("row", F.lit(n_asked))).withColumn("block", every(n_held))

    def search(some: pa.Table, ask: pa.Table) -> pa.Table:
        some = some.sort_by("vec_id")
        owner, near, apart = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if some.num_rows and ask.num_rows:
            width = max(pc.max(pc.list_value_length(t["embedding"])).as_py() for t in (some, ask))
            rows, wanted = unit_rows(some["embedding"], width), unit_rows(ask["embedding"], width)
            own = pc.index_in(ask["vec_id"], some["vec_id"].combine_chunks()).to_pylist()
            ends = pc.value_counts(some["vec_id"]).field("counts").to_numpy()
            same = dict(zip((np.cumsum(ends) - ends).tolist(), ends.tolist()))
            for start in range(0, len(wanted), ROWS_AT_ONCE):
                for i, distance in enumerate(np.round(1 - wanted[start : start + ROWS_AT_ONCE] @ rows.T, 9), start):
                    if own[i] is not None:
                        distance[own[i] : own[i] + same[own[i]]] = np.inf
                    limit = np.partition(distance, k - 1)[k - 1] if len(distance) > k else np.inf
                    close = np.flatnonzero((distance <= limit) & (distance < np.inf))
                    close = close[np.argsort(distance[close], kind="stable")[:k]]
                    owner.append(np.full(len(close), i))
                    near.append(close)
                    apart.append(distance[close])
        owner, near = pa.array(np.concatenate(owner)), pa.array(np.concatenate(near))
        return pa.table({
            "query_id": ask["vec_id"].take(owner), "row": ask["row"].take(owner), "vec_id": some["vec_id"].take(near), "_d": np.concatenate(apart),
        })

    found = left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(search, f"query_id {kind}, row bigint, vec_id {kind}, _d double")
    best = _smallest(stored(found, "near-vectors"), ["query_id", "row"], k)
    order = Window.partitionBy("query_id", "row").orderBy("_d", "vec_id")
    return best.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", F.col("_d").alias("distance"))


def sign_codes(vectors: DataFrame) -> DataFrame:
    """(vec_id, code): 64 bits, each the sign of the sum of every 64th number; null or empty vectors have none."""
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def rows(batches):
        for batch in batches:
            codes = []
            for vector in batch["embedding"]:
                numbers = np.nan_to_num(np.array(vector.as_py() or (), float))
                padded = np.pad(numbers, (0, -len(numbers) % 64)).reshape(-1, 64).sum(0)
                codes.append(int(np.packbits(padded > 0, bitorder="little").view("<i8")[0]) if len(numbers) else None)
            yield {"vec_id": batch["vec_id"], "code": pa.array(codes, pa.int64())}

    return map_batches(vectors.select("vec_id", "embedding"), rows, f"vec_id {kind}, code bigint")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, segments: int = 4) -> DataFrame:
    """The ``k`` nearest rows of ``codes`` for each row of ``queries``: query_id, rank, vec_id, distance.

    Both tables have vec_id and code (a signed 64-bit number). Distance is the
    number of differing bits; ties go to the smaller id, and a row is not its
    own neighbour. Rows without an id or a code are left out. Rows that repeat
    an id and code count once.

    Equal codes are indexed once, with their ``k + 1`` smallest ids, since no
    more can be needed. The distinct codes are dealt into blocks; each is
    searched for all distinct query codes, in batches, and the blocks' results
    are merged with a bounded list for each query.
    """
    whole = codes.where("vec_id is not null and code is not null").select("vec_id", "code").distinct()
    rows = stored(whole, "codes")
    asked = stored(queries.where("vec_id is not null and code is not null").select("vec_id", "code").distinct(), "query-codes")
    merged = stored(_smallest(rows.withColumn("_d", F.lit(0)), ["code"], k + 1).groupBy("code").agg(F.collect_list("vec_id").alias("ids")), "distinct-codes")
    wanted = asked.select("code").distinct()
    blocks = merged.count() // BLOCK_CODES + 1
    parts = wanted.count() // QUERIES_AT_ONCE + 1
    index = merged.select(F.pmod(F.xxhash64("code"), F.lit(blocks)).alias("block"), "code", F.size("ids").alias("n")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    )
    lookups = wanted.select(F.pmod(F.xxhash64("code"), F.lit(parts)).cast("int").alias("part"), "code").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))
    )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        held, ask = left["code"].to_numpy().view(np.uint64), right["code"].to_numpy().view(np.uint64)
        if not len(held) or not len(ask):
            return pa.table({"query": pa.array([], pa.int64()), "code": pa.array([], pa.int64()), "distance": pa.array([], pa.int32())})
        query, code, distance = SegmentIndex(held, segments).nearest(ask, left["n"].to_numpy().astype(np.int64), k + 1)
        return pa.table({"query": ask[query].view(np.int64), "code": held[code].view(np.int64), "distance": pa.array(distance, pa.int32())})

    near = index.groupBy("block", "part").cogroup(lookups.groupBy("block", "part")).applyInArrow(search, "query bigint, code bigint, distance int")
    ids = merged.select("code", F.explode("ids").alias("vec_id"))
    # a query code needs its k + 1 nearest rows: one of them may be the query itself
    best = stored(
        _smallest(near.join(ids, "code").select("query", "vec_id", F.col("distance").alias("_d")), ["query"], k + 1)
        .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("_d", "vec_id"))).alias("_near")),
        "nearest-rows",
    )
    lists = asked.join(best, asked["code"] == best["query"]).select(
        F.col("vec_id").alias("query_id"), F.slice(F.filter("_near", lambda x: x["vec_id"] != F.col("vec_id")), 1, k).alias("_near")
    )
    return lists.select("query_id", F.posexplode("_near").alias("_at", "_n")).select(
        "query_id", (F.col("_at") + 1).alias("rank"), F.col("_n.vec_id").alias("vec_id"), F.col("_n._d").alias("distance")
    )


def _smallest(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    """The ``n`` rows of each key that are smallest by (_d, vec_id); long groups are cut down in shares first."""
    def cut(frame: DataFrame, by: list) -> DataFrame:
        order = Window.partitionBy(*by).orderBy("_d", "vec_id")
        return frame.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= n).drop("_rank")

    shares = rows.withColumn("_share", F.pmod(F.xxhash64("vec_id"), F.lit(64)))
    return cut(cut(shares, [*keys, "_share"]).drop("_share"), keys)
