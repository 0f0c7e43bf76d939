"""Drop lines that many documents share, keeping each in its first document.

Lines are exploded, normalised and hashed; distinct documents are counted per
hash; lines over the threshold are dropped everywhere but in the document with
the smallest id, and each text is put together again by line position. All of
it is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cinelex.llm.common import SPACES, ascii_lower, join_counted, stored


def drop_shared_lines(documents: DataFrame, min_documents: int = 2, min_chars: int = 10) -> DataFrame:
    """``documents`` with shared lines taken out of ``text``, and ``n_lines`` (before) and ``n_dropped``.

    A line's key is the line without white space at its ends, A-Z lower-cased.
    Keys of at least ``min_chars`` characters in at least ``min_documents``
    distinct ``doc_id`` lose their lines, except in the smallest ``doc_id``.

    A null or empty text is one empty line and becomes an empty text. Rows
    without an id don't count as documents and lose shared lines. Equal rows
    are treated alike. Columns of the input stay; ``n_lines`` and ``n_dropped``
    replace input columns of these names. An empty table gives an empty table.
    """
    rest = [c for c in documents.columns if c not in ("doc_id", "text")]
    text = F.coalesce("text", F.lit(""))
    split = documents.select(
        "doc_id", F.xxhash64(text).alias("_text"), F.split(text, "\n", -1).alias("_lines"),
        F.struct(*rest, F.lit(0).alias("_none")).alias("_rest"),
    )
    key = ascii_lower(F.btrim("_line", F.lit(SPACES)))
    lines = (
        split.select("doc_id", "_text", F.posexplode("_lines").alias("_at", "_line"))
        .where(F.length(key) >= min_chars)
        .select("doc_id", "_text", "_at", F.xxhash64(key).alias("_key"), F.xxhash64(F.lit(1), key).alias("_check"))
    )
    shared = stored(
        lines.groupBy("_key", "_check")
        .agg(F.count_distinct("doc_id").alias("_documents"), F.min("doc_id").alias("_keeper"), F.count("*").alias("_n"))
        .where(F.col("_documents") >= min_documents)
        .select("_key", "_check", "_keeper", "_n"),
        "shared-lines",
    )
    dropped = (
        join_counted(lines, shared, ["_key", "_check"], "_n", "_text")
        .where(F.col("_keeper").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("_keeper")))
        .groupBy(F.col("doc_id").alias("_id"), F.col("_text").alias("_of"))
        .agg(F.collect_set("_at").alias("_dropped"))
    )
    joined = split.join(dropped, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_of")), "left")
    gone = F.coalesce("_dropped", F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), gone)
    made = {
        "doc_id": F.col("doc_id"),
        "text": F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dropped": F.size(gone).cast("long"),
    }
    names = [*documents.columns, *[c for c in ("n_lines", "n_dropped") if c not in documents.columns]]
    return joined.select(*[made.get(c, F.col(f"_rest.`{c}`")).alias(c) for c in names])
