"""One function per corpus job: it reads the tables in a folder and returns the job's full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from cinelex.llm import (
    code_search,
    filter_audit,
    language_id,
    license_scan,
    line_dedup,
    mixing,
    packing,
    quality,
    scoring,
    simhash,
    span_dedup,
    token_files,
)
from cinelex.llm.common import in_held_out
from cinelex.workspace import new_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its lines, how many are dropped as shared, and the SHA-256 of the rest."""
    kept = line_dedup.drop_shared_lines(documents(spark, folder))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes of it."""
    plan = mixing.plan_mix(documents(spark, folder))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash fingerprint in hexadecimal and the smallest document that it is linked to."""
    found = simhash.near_duplicates(documents(spark, folder))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per piece of a document: its tokens and its place in a training sequence."""
    return packing.pack(documents(spark, folder))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, the places of plain licence phrases, and the labels of all licence notices."""
    return license_scan.scan_licenses(documents(spark, folder)).drop("notices")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its language by the network, which never sees the held-out third while it learns."""
    rows = documents(spark, folder)
    network = language_id.train(rows.where(~in_held_out(F.col("doc_id"), 3, 1)))
    found = language_id.predict(rows, network)
    return found.select("doc_id", in_held_out(F.col("doc_id"), 3, 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its counts, whether the fixed rules fail it, and whether it is kept.

    The line labeller learns from the documents that ``labels`` calls good or bad.
    """
    rows = documents(spark, folder)
    labelled = quality.with_labels(rows, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.judge(rows, quality.train(labelled)).drop("content_share")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its text without passages that stand elsewhere before, and how many sentences went."""
    return span_dedup.drop_repeated_passages(documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its log10 probability by word counts and by the mixing model, learned without the held-out seventh."""
    held_out = in_held_out(F.col("doc_id"), 7, 2)
    found = scoring.score(documents(spark, folder), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector: its ten nearest among all, by cosine."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return code_search.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its place and the checksum of its ids, read back from the corpus stored as token ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_corpus(documents(spark, folder), new_folder(spark, "token-ids"), vocabulary, end=2)
    ids = token_files.read_corpus(files)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def filter_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, order of five text filters and step: what the step removes, alone and after the others."""
    return filter_audit.audit_texts(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))
