"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from cinelex.llm.common import join_counted, map_batches, stored
from cinelex.llm.components import components
from cinelex.llm.hamming_index import linked_groups

#: Fingerprints that an index should hold, and how many it may hold.
INDEX_CODES, MOST_CODES = 1 << 12, 1 << 16
SHINGLES_AT_ONCE = 65536


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's lower-cased word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    ends, at = [], -1
    for w in words:
        at += len(w) + 1
        ends.append(at)
    joined, digest = b" ".join(words), xxhash.xxh64_intdigest
    starts = [0, *[e + 1 for e in ends]]
    spans = zip(starts, ends[min(shingle_words, len(words)) - 1 :]) if words else ()
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[i : i + SHINGLES_AT_ONCE].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row."""

    def rows(batches):
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield {"doc_id": batch["doc_id"], "fingerprint": pa.array(found.view(np.int64))}

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_batches(documents.select("doc_id", "text"), rows, f"doc_id {kind}, fingerprint bigint")


def _bits(step: int, width: int, blocks: Iterable[int]) -> int:
    """A signed 64-bit mask of the first ``width`` bits of the given blocks, which start every ``step`` bits."""
    mask = sum(((1 << width) - 1) << (step * i) for i in blocks)
    return mask - 2**64 if mask >> 63 else mask


def _dealt(codes: DataFrame, masks: list[int]) -> DataFrame:
    """Each fingerprint once for each mask, with the bits that the mask leaves: fingerprint, _mask, _shared."""
    copies = codes.select("fingerprint", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias("_mask", "_bits"))
    return copies.select("fingerprint", "_mask", F.col("fingerprint").bitwiseAND(F.col("_bits")).alias("_shared"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable over links. Null and blank
    texts have fingerprint 0, and link like any other. Rows without an id take
    part but never name a component, unless no linked row has an id (then null).

    Copies fall together first, as one fingerprint. Fingerprints are then dealt
    into groups that agree in one of ``max_bits + 1`` blocks of bits, so any two within
    the distance meet in a group. Blocks are as wide as it takes for a group to hold some
    thousand fingerprints. Where many are alike and a group grows too large, its members
    are dealt again into groups that agree in all but ``max_bits`` of 8 blocks: with 2
    bits, these differ in 16 bits only, so they hold at most 65,536.
    Each group's index finds its links, and the groups' links are joined up.
    """
    found = stored(fingerprints(documents, shingle_words), "fingerprints")
    distinct = stored(
        found.groupBy("fingerprint").agg(F.count("*").alias("_n"), F.min("doc_id").alias("_first")), "distinct-fingerprints"
    )
    wide = min(64 // (max_bits + 1), max(distinct.count() // INDEX_CODES, 1).bit_length())
    dealt = stored(_dealt(distinct, [_bits(64 // (max_bits + 1), wide, [i]) for i in range(max_bits + 1)]), "dealt-fingerprints")
    sizes = stored(dealt.groupBy("_mask", "_shared").agg(F.count("*").alias("_size")), "group-sizes")
    sized = stored(join_counted(dealt, sizes, ["_mask", "_shared"], "_size", "fingerprint"), "sized-fingerprints")
    crowded = sized.where(F.col("_size") > MOST_CODES).select("fingerprint").distinct()
    again = _dealt(crowded, [_bits(8, 8, kept) for kept in combinations(range(8), 8 - max_bits)])
    every = sized.where(F.col("_size") <= MOST_CODES).drop("_size").union(again.withColumn("_mask", -1 - F.col("_mask")))
    # Few bytes make much work here, so the number of tasks is set: by size, adaptive execution would choose one.
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    groups = (
        every.repartition(tasks, "_mask", "_shared").groupBy("_mask", "_shared")
        .agg(F.collect_list("fingerprint").alias("_codes")).where(F.size("_codes") > 1)
    )

    def links(batches):
        for batch in batches:
            for codes in batch["_codes"]:
                a, b = linked_groups(codes.values.to_numpy().view(np.uint64), max_bits)
                yield {"a": pa.array(a[a != b].view(np.int64)), "b": pa.array(b[a != b].view(np.int64))}

    roots = components(map_batches(groups.select("_codes"), links, "a bigint, b bigint"))
    joined = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    joined = stored(joined, "fingerprint-roots")
    smallest = stored(joined.groupBy("root").agg(F.min("_first").alias("component_id"), F.count("*").alias("_fingerprints")), "components")
    named = stored(
        join_counted(joined, smallest, ["root"], "_fingerprints", "fingerprint").select("fingerprint", "component_id", "_n"),
        "named-fingerprints",
    )
    return join_counted(found, named, ["fingerprint"], "_n", "doc_id").select("doc_id", "fingerprint", "component_id")


def keep_first(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``documents`` without those that have a near duplicate with a smaller id.

    A row is kept if its id is its component's. Equal ids in one component all
    stay; rows without an id stay only where no linked row has one.
    """
    named = near_duplicates(documents, shingle_words, max_bits)
    kept = named.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_id"), F.col("fingerprint").alias("_print")).distinct()
    plain = documents.select(F.struct("*").alias("_row"))
    return plain.join(kept.select("_id").distinct(), F.col("_row.doc_id").eqNullSafe(F.col("_id")), "left_semi").select("_row.*")
