"""Exact copies, found by recipes of content-defined chunks.

A text is cut where its own content says so: at the first sign of punctuation
past a minimum length. A chunk gets a short identifier, which is then verified:
all chunks of the table with the same identifier must have the same SHA-256
digest. Two texts are equal when their ordered lists of identifiers are. The
shuffles move identifiers and digests only, never a document's text.

Everything here is a DataFrame expression that runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeframe.llm.rows import keep_rows
from gradeframe.llm.store import stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
CHUNK = r"(?s).{512,4095}?[.,;:!?] |.{1,4096}"


def normalized(text: str) -> Column:
    """The text with each run of white space as one space; null as the empty text."""
    return F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), WHITE_SPACE, " ")


def find_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                identifier: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` (of the normalized text).

    Of equal texts the row with the smallest id stays; a row without an id stays
    only where no other has one. Of repeated rows one stays. Other columns are
    not read. ``identifier`` may clash: texts with a clashing chunk are told apart
    by their digests.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), normalized(text).alias("normal"))
    recipes = stored(texts.select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.sha2("normal", 256).alias("text_sha256"),
        F.transform(F.regexp_extract_all("normal", F.lit(CHUNK), F.lit(0)), lambda chunk: F.struct(
            identifier(chunk).alias("id"), F.unhex(F.sha2(chunk, 256)).alias("digest"))).alias("chunks")))
    chunks = recipes.select("text_sha256", F.inline("chunks"))
    clashes = stored(chunks.groupBy("id").agg(F.min("digest").alias("least"), F.max("digest").alias("most")).where(
        "least != most").select("id"))
    if clashes.isEmpty():
        marked = recipes.withColumn("apart", F.lit(""))
    else:
        apart = chunks.join(clashes, "id").select("text_sha256", F.col("text_sha256").alias("apart")).distinct()
        marked = recipes.join(apart, "text_sha256", "left").fillna("", "apart")
    keyed = marked.select("doc_id", "row", "text_sha256", F.col("chunks.id").alias("ids"), "apart")
    groups = keyed.groupBy("ids", "apart").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")).alias("first"))
    repeated = groups.where("group_size > 1")
    found = keyed.join(repeated, ["ids", "apart"], "left")
    alone = F.col("group_size").isNull()
    return found.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("row") == F.col("first.row"))).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all its columns unchanged."""
    found = find_copies(docs, doc_id, text).withColumnRenamed("text_sha256", "digest")
    return keep_rows(docs, found, doc_id, F.sha2(normalized(text), 256))
