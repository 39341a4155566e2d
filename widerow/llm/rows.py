"""Helpers that the corpus operators share: choosing rows by per-document decisions, spare column names, sampled labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of the six ASCII white-space characters.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
#: Runs of anything else: the words of a text.
WORD = r"[^\x20\x09-\x0D]+"


def spare_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def keep_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``decisions`` keeps, with the columns of ``docs``.

    ``decisions`` holds one row per row of ``docs``: ``doc_id``, ``text_hash`` (``xxhash64`` of the
    text as stored) and ``kept``. It is read several times, so it should be a stored table. Rows
    that share both id and text cannot be told apart; of those, one stays if any is kept while others go.
    """
    counts = decisions.groupBy("doc_id", "text_hash").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("kept").alias("kept_rows")
    )
    changed = counts.where(F.col("kept_rows") < F.col("rows"))
    same_row = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.xxhash64("d.text") == F.col("c.text_hash"))
    staying = docs.alias("d").join(changed.alias("c"), same_row, "left_anti")
    thinned = changed.where(F.col("kept_rows") > 0)
    if thinned.isEmpty():
        return staying
    return staying.unionByName(docs.alias("d").join(thinned.alias("c"), same_row, "left_semi").dropDuplicates(["doc_id", "text"]))


def in_training_fold(doc_id: Column) -> Column:
    """Whether a document's label may be learnt from: four fifths of the ids, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 != 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, bound: int) -> DataFrame:
    """About ``bound`` labelled training documents at most: ``doc_id, text, label``, chosen by the hash of their id.

    Only the training fold counts. Ids with several different labels, null ids and null labels are
    left out. The chosen labels are a bounded table, so they are broadcast to the documents.
    """
    usable = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & in_training_fold(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("other"))
        .where("label = other")
    )
    share = min(1.0, bound / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("doc_id", "label")
    return docs.select("doc_id", "text").where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id")
