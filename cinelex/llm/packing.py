"""Pack documents into training sequences by cutting-stock column generation.

A histogram of piece lengths stands for all pieces. A linear program over
patterns (which lengths fill one sequence) is solved by column generation: a
knapsack over the current prices finds the best new pattern until none helps.
Rounded patterns are then handed out to the pieces, ranked within their length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import Counter

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, Window, functions as F

from cinelex.llm.common import map_batches, stored
from cinelex.llm.running_totals import running_totals, shuffled_position

#: How the vocabulary's own tokenizer cuts a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 1
#: The one special token of the vocabulary: a text that holds it gets the id after all ranks.
SPECIAL = "<|endoftext|>"
#: Lengths are counted in units of a power of two, rounded up, such that the longest piece has at most this many.
SIZES = 128


def load_encoder(ranks: bytes):
    """The byte-level BPE encoder for the lines of a vocabulary: base64 tokens and ranks."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={SPECIAL: len(merges)})


def token_pieces(documents: DataFrame, capacity: int, ranks: str) -> DataFrame:
    """One row a piece: doc_id, start, length, ids_crc32, doc_tokens. Only documents over ``capacity`` are cut."""
    with open(ranks, "rb") as f:
        vocabulary = documents.sparkSession.sparkContext.broadcast(f.read())
    kind = documents.schema["doc_id"].dataType.simpleString()

    def rows(batches):
        encoder = load_encoder(vocabulary.value)
        for batch in batches:
            out = {k: [] for k in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")}
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all").astype("<u4"), np.uint32(END))
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    for k, v in zip(out, (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))):
                        out[k].append(v)
            yield out

    return map_batches(documents.select("doc_id", "text"), rows, f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint")


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The knapsack: how often to take each size so that the total price is highest."""
    values = [np.zeros(capacity + 1)]  # by room, when only the sizes so far may be taken
    for size, price in zip(sizes.tolist(), prices.tolist()):
        rows = capacity // size + 1
        ahead = np.zeros(rows * size)
        ahead[: min(capacity + 1, rows * size)] = values[-1][: rows * size]
        ahead[capacity + 1 :] = -np.inf
        rise = max(price, 0) * np.arange(rows)[:, None]
        values.append((np.maximum.accumulate(ahead.reshape(rows, size) - rise, 0) + rise).ravel()[: capacity + 1])
    taken, room = np.zeros(len(sizes), np.int64), capacity
    for i in range(len(sizes) - 1, -1, -1):
        while values[i + 1][room] > values[i][room] + 1e-12:
            taken[i] += 1
            room -= sizes[i]
    return values[-1][capacity], taken


def cutting_stock(demand: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns (how many pieces of each size) and how many sequences use each; together they hold ``demand`` exactly."""
    sizes = np.array(sorted(s for s, n in demand.items() if n), np.int64)
    if not len(sizes):
        return []
    wanted = np.array([demand[s] for s in sizes.tolist()], float)
    basis = np.diag((capacity // sizes).astype(float))
    while True:
        amounts = np.linalg.solve(basis, wanted)
        value, pattern = best_pattern(np.linalg.solve(basis.T, np.ones(len(sizes))), sizes, capacity)
        if value <= 1 + 1e-7:
            break
        change = np.linalg.solve(basis, pattern.astype(float))
        ratio = np.where(change > 1e-9, np.maximum(amounts, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(np.argmin(ratio))] = pattern
    left = wanted.astype(np.int64)
    plan: list[tuple[dict[int, int], int]] = []

    def use(pattern: np.ndarray, times: int) -> None:
        nonlocal left
        if times:
            plan.append(({int(s): int(n) for s, n in zip(sizes, pattern) if n}, int(times)))
            left = left - pattern * times

    for pattern, amount in zip(basis.T.astype(np.int64), amounts):
        use(pattern, int(min(np.floor(max(amount, 0) + 1e-9), *(left[pattern > 0] // pattern[pattern > 0]))))
    while left.any():  # what rounding left: fewer pieces than sizes times the pieces of a sequence
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for i in np.argsort(-sizes):
            pattern[i] = min(left[i], room // sizes[i])
            room -= pattern[i] * sizes[i]
        use(pattern, int((left[pattern > 0] // pattern[pattern > 0]).min()))
    return plan


def pack(documents: DataFrame, capacity: int = 2048, ranks: str | None = None) -> DataFrame:
    """Where each piece of each document goes: doc_id, start, length, ids_crc32, doc_tokens, sequence_id and offset.

    A document's tokens are its text's ids (null text: none) and an end mark.
    Documents over ``capacity`` are cut into full sequences and a rest; others
    stay whole. ``ranks`` is the vocabulary file, ``byte_bpe_50k.tiktoken`` in
    ``$TOKENIZER_DIR`` if not given. Repeated rows are packed each by itself.
    An empty table gives an empty table.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = stored(
        token_pieces(documents, capacity, ranks)
        .withColumn("position", shuffled_position("doc_id", "start", "ids_crc32")).withColumn("_one", F.lit(1)),
        "pieces",
    )
    longest = pieces.agg(F.max("length")).first()[0] or 1
    unit = 1 << ((longest - 1) // SIZES).bit_length()
    pieces = pieces.withColumn("size", F.ceil(F.col("length") / unit).cast("int"))
    plan = cutting_stock(dict(pieces.groupBy("size").count().collect()), capacity // unit)
    ranges, first, given = [], 0, Counter()
    for pattern, times in plan:
        for size, each in pattern.items():
            ranges.append((size, given[size], given[size] + each * times, each, first))
            given[size] += each * times
        first += times
    spark = documents.sparkSession
    # at most one row for each size and pattern: a few thousand, whatever the input
    ranges = spark.createDataFrame(ranges, "_size int, _from long, _to long, _each int, _first long")
    ranked = running_totals(pieces, ["size"], "_one", ["doc_id", "start"])
    placed = ranked.join(
        F.broadcast(ranges), (F.col("size") == F.col("_size")) & (F.col("before") >= F.col("_from")) & (F.col("before") < F.col("_to"))
    ).withColumn("sequence_id", F.col("_first") + F.floor((F.col("before") - F.col("_from")) / F.col("_each")))
    inside = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "before").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0))).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
