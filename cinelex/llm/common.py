"""Column expressions and Spark helpers that the corpus operators share.

A *word* is a run of characters other than space and the ASCII control
characters 0x09 to 0x0D. Only A-Z are lower-cased, so keys do not depend on a
locale. In Python, ``text.encode().lower().split()`` gives the same words,
since ``bytes`` methods treat exactly these characters as letters and space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cinelex.workspace import new_folder

SPACES = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: A key that holds more than this share of all rows is joined by broadcast; fewer than 1 / share such keys exist.
HOT_SHARE = 1 / 2048


def ascii_lower(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def in_held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether the CRC-32 of the id's decimal text leaves ``part`` on division by ``parts`` (null id: no)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % parts == part, F.lit(False))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: a cut in the lineage that survives lost executors."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str) -> DataFrame:
    """Run ``rows`` over Arrow batches; it yields dicts of equally long columns, which are cast to ``schema``."""
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def column(values, kind: pa.DataType) -> pa.Array:
        if not isinstance(values, pa.Array):
            return pa.array(values, kind)
        return values if pa.types.is_nested(kind) else values.cast(kind)

    def run(batches):
        for out in rows(batches):
            yield pa.RecordBatch.from_arrays([column(out[f.name], f.type) for f in fields], names=fields.names)

    return df.mapInArrow(run, schema)


def join_counted(left: DataFrame, right: DataFrame, keys: list[str], count: str, spread: str) -> DataFrame:
    """Left join to a stored table that has one row a key and, in ``count``, how many left rows hold it.

    Keys with more than ``HOT_SHARE`` of all counted rows are broadcast: their
    number is bounded by the share, whatever the data. Their left rows are then
    dealt out by ``spread`` instead of the key, so no task receives a hot key.
    """
    total = right.agg(F.sum(count)).first()[0] or 0
    values = [c for c in right.columns if c not in keys]
    packed = right.select(*keys, F.struct(*values).alias("_match"), (F.col(count) > total * HOT_SHARE).alias("_hot"))
    hot = packed.where("_hot").select(*keys, F.col("_match").alias("_found"))
    cold = packed.where("not _hot").select(*keys, "_match", F.lit(0).alias("_part"))
    known = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    joined = (
        left.join(F.broadcast(hot), keys, "left")
        .withColumn("_part", F.when(F.col("_found").isNull() & known, 0).otherwise(F.hash(spread).bitwiseOR(1)))
        .join(cold, [*keys, "_part"], "left")
        .withColumn("_found", F.coalesce("_found", "_match"))
    )
    return joined.select(*left.columns, *[F.col(f"_found.{v}").alias(v) for v in values])


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows (doc_id, text, label) of each label, or all where there are fewer, by a hash of the row.

    The labels are few: one row a label is counted and broadcast.
    """
    share = rows.groupBy(label).agg((F.lit(float(per_label)) / F.count("*")).alias("_share"))
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 16) / F.lit(2.0**48)
    return rows.join(F.broadcast(share), label).where(place < F.col("_share")).drop("_share")
