"""Delimited text at the edges: headerless, unquoted TSV and ordered report lines.

The text formats here have no quoting or escaping. A null is written as an
empty field and an empty field reads back as null, so values must not contain
the separator, a newline, or be the empty string if they are to round-trip.

Writers never overwrite: writing into an existing folder fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TAB = "\t"


def tsv_line(columns: Sequence[str], sep: str = TAB) -> Column:
    """One line of text from ``columns``; null becomes an empty field.

    ``concat_ws`` skips nulls, which would shift later columns, so every value
    is coalesced to '' first.
    """
    return F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns])


def write_tsv(df: DataFrame, folder: str, sep: str = TAB) -> None:
    """Store ``df`` as headerless, unquoted separated text in a new folder."""
    df.select(tsv_line(df.columns, sep).alias("value")).write.mode("errorifexists").text(folder)


def read_tsv(spark: SparkSession, folder: str, schema: str | T.StructType, sep: str = TAB) -> DataFrame:
    """Read headerless, unquoted separated text with a fixed schema.

    Each line is split at every separator; fields beyond the schema are
    ignored, missing ones are null, and an empty field reads as null. Values
    are cast to the schema's types (null when they do not parse).
    """
    struct = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    parts = F.split(F.col("value"), sep, -1)
    cols = []
    for i, f in enumerate(struct.fields):
        raw = F.get(parts, i)
        raw = F.when(raw != "", raw)
        value = raw if isinstance(f.dataType, T.StringType) else raw.try_cast(f.dataType)
        cols.append(value.alias(f.name))
    return spark.read.text(folder).select(*cols)


def write_lines(df: DataFrame, folder: str, order: Sequence[Column | str], line: str = "line") -> None:
    """Write one text line per row, globally sorted by ``order``, into a new folder.

    The sort is a range-partitioned distributed sort, so the part files read
    in name order give the lines in order.
    """
    df.orderBy(*order).select(F.col(line).alias("value")).write.mode("errorifexists").text(folder)


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of text files: ``file``, ``line_no`` (arrival order within the file) and ``line``.

    ``line_no`` is not a dense line number: it orders lines by the file
    position of their split and their place within it, which is the arrival
    order that later-line-wins lookups need.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    # Within a split, monotonically_increasing_id grows with the line; splits
    # of one file are ordered by their start offset, which is spread into the
    # high bits so that the combined number orders the whole file.
    pos_in_split = F.col("_pos").bitwiseAND(F.lit((1 << 33) - 1))
    order = F.col("_block") * F.lit(1 << 20) + pos_in_split
    return raw.select("file", order.alias("line_no"), "line")
