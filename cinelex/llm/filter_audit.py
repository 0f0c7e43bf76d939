"""See how filters overlap: what each one removes in every order they could run in.

Every filter keeps, per part of the corpus and range of document ids, the sorted
list of the documents that fail it. What a filter removes after others have run is
its list less the union of theirs. Lists are merged by galloping: a stretch of one
list that lies before the next entry of the others is skipped or taken at once.
A range is merged by itself, and only counts are added up across ranges.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import combinations, permutations
from math import factorial

import xxhash
from pyspark.sql import DataFrame, functions as F

from cinelex.llm.common import join_counted, map_batches, stored

UPPER = bytes(range(65, 91))
SYMBOLS = re.compile(r"[#$%&*|]")
#: The filters of :func:`text_failures`, in this order.
TEXT_FILTERS = "ABCDE"


def text_failures(documents: DataFrame) -> DataFrame:
    """Per row of (doc_id, text, lang): doc_id, ``part`` (its lang), and whether it fails each filter, as columns A to E.

    A: under 100 words; B: under 80% of the words distinct; C: over 10% of the
    characters in A-Z; D: any of #$%&*|; E: the text of a document with a smaller
    id. A null text is an empty one. A row without an id never fails E.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()

    def rows(batches):
        for batch in batches:
            out = {k: [] for k in ("A", "B", "C", "D", "key", "check")}
            for value in batch["text"]:
                text = value.as_py() or ""
                raw = text.encode()
                words = raw.split()
                digest = xxhash.xxh3_128_digest(raw)
                out["A"].append(len(words) < 100)
                out["B"].append(100 * len(set(words)) < 80 * len(words))
                out["C"].append(100 * (len(raw) - len(raw.translate(None, UPPER))) > 10 * len(text))
                out["D"].append(SYMBOLS.search(text) is not None)
                out["key"].append(int.from_bytes(digest[:8], "big", signed=True))
                out["check"].append(int.from_bytes(digest[8:], "big", signed=True))
            yield out | {"doc_id": batch["doc_id"], "part": batch["lang"]}

    found = stored(
        map_batches(documents.select("doc_id", "text", "lang"), rows, f"doc_id {kind}, part string, A boolean, B boolean, C boolean, D boolean, key bigint, check bigint"),
        "filter-failures",
    )
    repeated = stored(found.groupBy("key", "check").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1"), "repeated-texts")
    joined = join_counted(found, repeated, ["key", "check"], "n", "doc_id")
    return joined.select("doc_id", "part", *"ABCD", F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).alias("E"))


def gallop(ids: list[int], start: int, target: int) -> int:
    """The first place from ``start`` on whose id is at least ``target``, found in steps that double."""
    step = 1
    while start + step < len(ids) and ids[start + step] < target:
        step *= 2
    return bisect_left(ids, target, start + step // 2, min(start + step + 1, len(ids)))


def union(lists: list[list[int]]) -> list[int]:
    """All ids of some sorted lists, sorted, each once."""
    lists, out = [ids for ids in lists if ids], []
    at = [0] * len(lists)
    while lists:
        heads = [ids[i] for ids, i in zip(lists, at)]
        first = min(heads)
        some = heads.index(first)
        heads[some] = float("inf")
        other = min(heads)
        if other == first:  # it comes again from the other list
            at[some] += 1
        else:
            end = gallop(lists[some], at[some], other) if len(lists) > 1 else len(lists[some])
            out += lists[some][at[some] : end]
            at[some] = end
        if at[some] == len(lists[some]):
            del lists[some], at[some]
    return out


def difference(ids: list[int], others: list[int]) -> list[int]:
    """The ids of one sorted list that another lacks."""
    out, i, j = [], 0, 0
    while i < len(ids):
        j = gallop(others, j, ids[i]) if j < len(others) else j
        if j == len(others):
            return out + ids[i:]
        if others[j] == ids[i]:
            i += 1
        else:
            end = gallop(ids, i, others[j])
            out += ids[i:end]
            i = end
    return out


def posting_lists(rows: DataFrame, lists: list[str]) -> DataFrame:
    """``part``, ``n`` and, for each boolean column in ``lists``, the sorted ids of the rows where it is true.

    One row for each part and range of doc_id. An id here is the row's place in
    its range, so rows that share a doc_id, or have none, count one by one.
    ``rows`` should be a stored table, as its ids are sampled first.
    """

    def build(batches):
        found, at = {}, 0
        for batch in batches:
            for part, *flags in zip(*(batch[name].to_pylist() for name in ("part", *lists))):
                held = found.setdefault(part, [0, *([] for _ in lists)])
                held[0] += 1
                for ids, flag in zip(held[1:], flags):
                    if flag:
                        ids.append(at)
                at += 1
        for part, (n, *ids) in found.items():
            yield {"part": [part], "n": [n]} | {name: [each] for name, each in zip(lists, ids)}

    order = ["doc_id", F.xxhash64("part", *lists)]
    ranged = rows.select("doc_id", "part", *lists).repartitionByRange(*order).sortWithinPartitions(*order)
    return map_batches(ranged, build, f"part string, n bigint, {', '.join(f'{name} array<int>' for name in lists)}")


def audit(rows: DataFrame, filters: str, good: str, toxic: str) -> DataFrame:
    """What each filter removes, per part, order of the filters and step in it.

    ``rows`` has doc_id, part (null: an empty string) and boolean columns: one for
    each letter of ``filters`` (true: the row fails it), and ``good`` and ``toxic``
    for rows whose loss is counted. A null flag is false. Returns part,
    filter_order, step, and the counts kept, removed, redundant, unique_fails,
    good_lost, toxic_lost and shapley (removed by this step's filter, over all
    orders). Other columns are ignored; an empty table gives an empty result.
    """
    lists = [*filters, good, toxic]
    flags = rows.select("doc_id", F.coalesce("part", F.lit("")).alias("part"), *[F.coalesce(c, F.lit(False)).alias(c) for c in lists])
    postings = stored(posting_lists(stored(flags, "filter-flags"), lists), "posting-lists")

    def count(batches):
        for batch in batches:
            for row in batch.to_pylist():
                found = []
                for size in range(len(filters)):
                    for earlier in combinations(range(len(filters)), size):
                        gone = union([row[filters[i]] for i in earlier])
                        for i in set(range(len(filters))).difference(earlier):
                            removed = difference(row[filters[i]], gone)
                            lost = [len(removed) - len(difference(removed, row[c])) for c in (good, toxic)]
                            left = row["n"] - len(gone) - len(removed)
                            found.append((filters[i], sum(1 << j for j in earlier), left, len(removed), len(row[filters[i]]), *lost))
                yield dict(zip(("filter", "earlier", "kept", "removed", "failing", "good_lost", "toxic_lost"), zip(*found))) | {"part": [row["part"]] * len(found)}

    sums = ["kept", "removed", "failing", "good_lost", "toxic_lost"]
    counts = map_batches(postings, count, f"part string, filter string, earlier int, {', '.join(f'{c} bigint' for c in sums)}")
    # one row for each part, filter and set of earlier filters
    totals = stored(counts.groupBy("part", "filter", "earlier").agg(*[F.sum(c).alias(c) for c in sums]), "filter-counts")
    before = F.bit_count("earlier")
    orders = F.element_at(F.array(*[F.lit(factorial(n) * factorial(len(filters) - 1 - n)) for n in range(len(filters))]), before + 1)
    alone = F.max(F.when(before == len(filters) - 1, F.col("removed")))
    overall = totals.groupBy("part", "filter").agg(alone.alias("unique_fails"), F.sum(F.col("removed") * orders).alias("shapley"))
    steps = []
    for order in permutations(filters):
        for step, letter in enumerate(order, 1):
            steps.append(("".join(order), step, letter, sum(1 << filters.index(c) for c in order[: step - 1])))
    steps = rows.sparkSession.createDataFrame(steps, "filter_order string, step int, filter string, earlier int")
    return totals.join(overall, ["part", "filter"]).join(F.broadcast(steps), ["filter", "earlier"]).select(
        "part", "filter_order", "step", "kept", "removed", (F.col("failing") - F.col("removed")).alias("redundant"),
        "unique_fails", "good_lost", "toxic_lost", "shapley",
    )


def audit_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of :func:`text_failures` per ``lang`` of the documents.

    ``labels`` (doc_id, quality, toxic) names good and toxic documents by a 1;
    where it repeats an id, any 1 counts.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit(text_failures(documents).join(marks, "doc_id", "left"), TEXT_FILTERS, "good", "toxic")
