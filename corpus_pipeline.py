"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the one before kept, and its result is
written and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinelex.llm import language_id, line_dedup, mixing, packing, simhash
from cinelex.llm.common import in_held_out, stored
from cinelex.llm.queries import documents


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language: one that the labelled documents are in."""
    held_out = in_held_out(F.col("doc_id"), 8, 1)
    network = language_id.train(docs.where(~held_out))
    return language_id.keep_known(docs, network, language_id.least_score(docs.where(held_out), network))


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document has."""
    return line_dedup.drop_shared_lines(docs).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.keep_first(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its target asks for."""
    return mixing.mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each piece of each document its place in a training sequence."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("shared lines", without_shared_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
