"""Mix sources to target weights by weighted fair queueing.

Each source's documents are shuffled and queued, up to a number of times. A
copy's virtual finish time is the words its source has given when it is
through, divided by the source's target. All copies are ordered by that time,
and the order is cut where the total budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from cinelex.llm.common import WORD, stored
from cinelex.llm.running_totals import POSITION_BITS, running_totals, shuffled_position

KEY = ["doc_id", "source", "_text"]


def rotating_weights(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1)) -> DataFrame:
    """Give the sources, one row each, ``weights`` in turn by code point, null last."""
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return sources.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))


def share_out(sources: DataFrame, max_copies: int) -> DataFrame:
    """Add ``target``: shares of all words by ``weight``, none above ``max_copies`` times the source's words.

    ``sources`` is a stored table of source, source_size and weight. What a
    capped source can't use goes to the others by weight, until none is above.
    """
    cap = F.col("source_size") * max_copies
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        full = cap <= F.col("weight") * level
        n, used, weight = sources.agg(
            F.count_if(full), F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if n == capped or not weight:
            break
        capped, level = n, (total - (used or 0)) / weight
    return sources.withColumn("target", F.least(cap.cast("double"), F.col("weight") * level))


def plan_mix(documents: DataFrame, weights=rotating_weights, max_copies: int = 3) -> DataFrame:
    """Per distinct document: doc_id, source, ``_text`` (its text's hash), size, source_size, target and copies.

    ``size`` is the number of words (null text: 0). ``weights`` adds a column
    ``weight`` to the table of sources. No document is taken more than
    ``max_copies`` times. Copies are whole, so a source ends within about one
    document of its target. Rows equal in id, source and text are taken
    together, and their sizes are added up. The result is the same on each run.
    A source without words has target 0; an empty table gives an empty table.
    """
    rows = stored(
        documents.select("doc_id", "source", F.xxhash64("text").alias("_text"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
        .groupBy(*KEY).agg(F.sum("size").alias("size")).withColumn("position", shuffled_position("doc_id", "_text")),
        "mix-sizes",
    )
    sources = stored(weights(rows.groupBy("source").agg(F.sum("size").alias("source_size"))), "mix-sources")
    targets = stored(share_out(sources, max_copies), "mix-targets")
    budget = targets.agg(F.sum("target")).first()[0] or 0.0

    queued = running_totals(rows, ["source"], "size", ["doc_id", "_text"])
    # one row a source: bounded by the number of sources, and far smaller than the documents
    queued = stored(
        queued.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source", "weight", "position"),
        "mix-queues",
    )
    began = F.col("before") + F.col("_turn") * F.col("source_size")
    copies = stored(
        queued.where("size > 0 and target > 0")
        .withColumn("_turn", F.explode(F.sequence(F.lit(0), F.lit(max_copies - 1))))
        .where(began < F.col("target"))
        .withColumn("finish", (began + F.col("size")) / F.col("target"))
        .select(*KEY, "size", "finish", _time(F.col("finish")).alias("position")),
        "mix-copies",
    )
    taken = (
        running_totals(copies.withColumn("_all", F.lit(0)), ["_all"], "size", ["finish", "doc_id", "_text"])
        .where(F.col("before") + F.col("size") <= budget + 0.5)
        .groupBy(*[F.col(k).alias(f"_{k}") for k in KEY]).agg(F.count("*").alias("copies"))
    )
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in KEY]
    return queued.join(taken, same[0] & same[1] & same[2], "left").select(
        *KEY, "size", "source_size", "target", F.coalesce("copies", F.lit(0)).alias("copies")
    )


def _time(finish: Column) -> Column:
    """Finish times up to 2 as positions; the few later ones, one a source at most, share the last."""
    return F.least(finish * 2.0 ** (POSITION_BITS - 1), F.lit(2.0**POSITION_BITS - 1)).cast("long")


def mix_sources(documents: DataFrame, weights=rotating_weights, max_copies: int = 3) -> DataFrame:
    """The mixed corpus: each row of ``documents`` as often as :func:`plan_mix` takes it, columns unchanged."""
    plan = plan_mix(documents, weights, max_copies).where("copies > 0").select(*[F.col(k).alias(f"_{k}") for k in KEY], F.col("copies").alias("_copies"))
    rows = documents.select(F.struct("*").alias("_row"), F.xxhash64("text").alias("_hash"))
    return (
        rows.join(plan, F.col("_row.doc_id").eqNullSafe(F.col("_doc_id")) & F.col("_row.source").eqNullSafe(F.col("_source")) & (F.col("_hash") == F.col("__text")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
        .select("_row.*")
    )
