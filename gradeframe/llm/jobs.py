"""The corpus jobs by name: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the tables as Parquet (``documents``, ``labels``,
``conversations``). Tokenizer files are looked up in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeframe.llm import (chat, exactcopies, nearcopies, packing, quality, search, secretscan, sentencepieces,
                            tokencounts, toxicity)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return f"{os.environ['TOKENIZER_DIR'].rstrip('/')}/{name}"


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    found = sentencepieces.encode(_read(spark, data_dir, "documents").select("doc_id", "text"),
                                  tokenizer_file("piece_bpe_32k.model"))
    return found.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than ``limit``."""
    found = tokencounts.count_tokens(_read(spark, data_dir, "documents").select("doc_id", "text"),
                                     tokenizer_file("byte_bpe_50k.json"))
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens."""
    return packing.pack(_read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of them is held out of training."""
    found = toxicity.score(_read(spark, data_dir, "documents").select("doc_id", "text"),
                           _read(spark, data_dir, "labels"))
    return found.select("doc_id", toxicity.held_out().alias("held_out"), "score", "predicted")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stands for all with the same text."""
    return exactcopies.find_copies(_read(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each known kind, and where all are."""
    found = secretscan.scan(_read(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}")
              for kind in secretscan.KINDS[:3]]
    base = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select("doc_id", *counts, F.sha2(secretscan.listed(base), 256).alias("base_sha256"),
                        secretscan.listed(F.col("spans")).alias("spans"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its class of near copies, and whether it stands for the class."""
    return nearcopies.find_near_copies(_read(spark, data_dir, "documents")).drop("text_key")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by its text and by its metadata, and the verdict."""
    found = quality.classify(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))
    return found.select("doc_id", toxicity.held_out().alias("held_out"), "content_score", "metadata_score", "quality",
                        "accepted")


def related_documents(spark: SparkSession, data_dir: str, every: int = 50, k: int = 10) -> DataFrame:
    """The best matches among all documents for every fiftieth one."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    return search.similar_documents(docs, docs.where(F.col("doc_id") % every == 0).withColumnRenamed("doc_id", "query_id"), k)


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation with legal turns, part by part."""
    return chat.format_chats(_read(spark, data_dir, "conversations"))
