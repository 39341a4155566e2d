"""Exact deduplication of texts by a tree merge of sorted digest runs.

Every input partition is one run of text digests. Runs merge in rounds: each round brings
``2**fan_in_bits`` neighbouring runs together and keeps, per digest, the smallest document id and the
number of rows, until one run is left. A digest that a third of the corpus shares is down to one row per run
before it is first exchanged, so no task ever gathers a group of copies. Digests are verified by the
text's length and a second hash, which belong to the merge key at every level.

Defined results: a null text equals an empty one. Of rows with equal texts the smallest id stays, null ids
last; of repeated rows with the same id, exactly one stays. An empty table gives an empty result.
Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widerow.llm.rows import WHITE_SPACE, keep_rows
from widerow.sources.scratch import stored
from widerow.sources.tables import landing

#: One row per document by a plain window, for small tables (DuckDB).
EXACT_DUPLICATES_SQL = r"""
WITH t AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER (PARTITION BY text_sha256) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       doc_id = min(doc_id) OVER (PARTITION BY text_sha256) AS kept,
       text_sha256
FROM t
"""

TEXT_KEY = ["digest", "length", "checksum"]


def text_digests(docs: DataFrame) -> DataFrame:
    """One narrow row per document: its run and place, and the SHA-256, length and second hash of its normalised text."""
    normal = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " ").alias("normal"),
    )
    return normal.select(
        "doc_id",
        "text_hash",
        F.unhex(F.sha2("normal", 256)).alias("digest"),
        F.octet_length("normal").alias("length"),
        F.xxhash64("normal").alias("checksum"),
        F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("row_no"),
    )


def merge_runs(digests: DataFrame, fan_in_bits: int = 4) -> DataFrame:
    """One row per distinct text: its key, ``first`` (the row that stays) and ``size``."""
    last_run = digests.agg(F.max("run")).first()[0] or 0
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_no")
    merged = digests.select("run", *TEXT_KEY, first.alias("first"), F.lit(1).cast("long").alias("size"))
    while True:
        merged = merged.groupBy(F.shiftright("run", fan_in_bits).alias("run"), *TEXT_KEY).agg(
            F.min("first").alias("first"), F.sum("size").alias("size")
        )
        last_run >>= fan_in_bits
        if last_run == 0:
            return merged.drop("run")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, text_hash, keep_id, group_size, kept, text_sha256``."""
    digests = stored(text_digests(docs), "text-digests")
    repeated = merge_runs(digests).where("size > 1")
    return digests.join(repeated, TEXT_KEY, "left").select(
        "doc_id",
        "text_hash",
        F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("row_no") == F.col("first.row_no"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row per distinct text."""
    return keep_rows(docs, stored(exact_duplicates(docs).select("doc_id", "text_hash", "kept"), "exact-copies"))


def exact_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document each document of the corpus repeats, and whether it stays."""
    return exact_duplicates(landing(spark, tables_dir, "documents")).drop("text_hash")
