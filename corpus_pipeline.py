"""The corpus pipeline: from raw documents to a deduplicated, clean and balanced training mix.

Each stage takes the session, the documents its predecessor kept and the folder of the tables, and returns
documents. ``run`` writes each stage's result as Parquet in the session's shared folder, and the next stage reads it back,
so a lost executor never repeats an earlier stage.

Null and empty texts, which have no lines to judge, are scored like any others, and at most one of them is left by the second stage. Repeated
rows are one document from then on. Texts without words count nothing towards the size of their source. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from widerow.llm.decontaminate import without_benchmark_text
from widerow.llm.exact_dedup import without_exact_copies
from widerow.llm.line_quality import without_poor_documents
from widerow.llm.simhash import without_near_copies
from widerow.llm.source_mix import mixed
from widerow.sources.scratch import stored
from widerow.sources.tables import landing


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the line-quality model does not reject."""
    return without_poor_documents(docs, landing(spark, sf_dir, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per distinct text."""
    return without_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document per group of near-duplicates."""
    return without_near_copies(docs)


def benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return without_benchmark_text(docs, landing(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that each source comes to its target size."""
    return mixed(docs)


STAGES = [
    ("quality", quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("benchmark text", benchmark_text),
    ("source mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the ``documents`` table."""
    docs = landing(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
