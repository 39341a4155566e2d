"""Mixing sources to target weights by whole repetitions and one seeded draw.

Tokens are summed per source, and each source gets a target size. Its repetition rate is target over
size: every document is taken ``floor(rate)`` times, plus once more when a hash of its id falls below
the rate's fraction. Of a few hash seeds, each source uses the one whose draw comes nearest its target,
so that sources with few or very uneven documents also come out close.

Defined results: a null text has no words. Documents without a source form a source of their own, last
in order. Documents without an id share one draw per source; repeated rows are drawn alike. An empty
table gives an empty result, and a corpus without words takes nothing. Extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from widerow.llm.rows import WORD, spare_name
from widerow.sources.scratch import stored
from widerow.sources.tables import landing

#: Relative weights of the sources in code-point order of their names, repeating.
WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
SEEDS = 24


def document_sizes(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Per source: ``source, source_size, target``. One row per source passes through the windows.

    All targets are ``weight * level``, cut at ``max_repeats`` times the source's size. With sources in order of
    the level at which they are cut, running sums give the level left for the others after each cut.
    """
    in_order = W.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(in_order) - 1) % len(weights) + 1
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place))
        .withColumn("most", F.col("source_size") * float(max_repeats))
    )
    everything = W.partitionBy()
    by_cut = W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_cut.rowsBetween(W.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything)

    def left_over(column: str, whole: Column) -> Column:
        return whole - F.coalesce(F.sum(column).over(before), F.lit(0.0))

    levels = sources.select(
        "*",
        total.alias("total"),
        F.sum("weight").over(everything).alias("all_weight"),
        (left_over("most", total) / left_over("weight", F.sum("weight").over(everything))).alias("level"),
    ).withColumn("cut", F.col("level") * F.col("weight") >= F.col("most"))
    cut_size = F.sum(F.when(F.col("cut"), F.col("most")).otherwise(0.0)).over(everything)
    cut_weight = F.sum(F.when(F.col("cut"), F.col("weight")).otherwise(0.0)).over(everything)
    shared = F.col("weight") * F.try_divide(F.col("total") - cut_size, F.col("all_weight") - cut_weight)
    return levels.select("source", "source_size", F.when(F.col("cut"), F.col("most")).otherwise(shared).alias("target"))


def drawn(doc_id: Column, seed: Column, fraction: Column) -> Column:
    """1 when the document's draw under ``seed``, uniform in [0, 1), falls below ``fraction``, else 0."""
    return (F.shiftrightunsigned(F.xxhash64(doc_id, seed), 11) / float(2**53) < fraction).cast("long")


def mixing_rates(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes, and per source its size, target, whole repetitions, fraction and seed; both stored."""
    sizes = stored(document_sizes(docs), "document-sizes")
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rates = stored(
        source_targets(sizes).select("*", F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("fraction")), "source-rates"
    )
    trials = [F.sum(F.col("size") * drawn(F.col("doc_id"), F.lit(k), F.col("fraction"))) for k in range(SEEDS)]
    extra = _with_source(sizes, rates).groupBy(F.col("r.source").alias("source")).agg(F.array(*trials).alias("extra"))
    missed = F.transform("extra", lambda taken, k: F.struct(F.abs(taken - F.col("source_size") * F.col("fraction")).alias("by"), k.alias("seed")))
    seeds = rates.alias("r").join(extra.alias("e"), F.col("r.source").eqNullSafe(F.col("e.source")))
    return sizes, stored(seeds.select("r.*", F.array_min(missed)["seed"].alias("seed")), "source-seeds")


def _with_source(df: DataFrame, rates: DataFrame) -> DataFrame:
    """``df`` as ``d`` beside its source's row of ``rates`` as ``r``."""
    return df.alias("d").join(rates.alias("r"), F.col("d.source").eqNullSafe(F.col("r.source")))


def _copies() -> Column:
    return F.col("r.whole") + drawn(F.col("d.doc_id"), F.col("r.seed"), F.col("r.fraction"))


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, and the number of the copy from 1."""
    copy_no = spare_name(docs, "copy_no")
    copies = F.explode(F.sequence(F.lit(1).cast("long"), _copies()))
    _, rates = mixing_rates(docs)
    return _with_source(docs, rates).where(_copies() > 0).select("d.*", copies.alias(copy_no))


def source_mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document of the corpus, beside its source's size and target."""
    sizes, rates = mixing_rates(landing(spark, tables_dir, "documents"))
    return _with_source(sizes, rates).select(
        "d.doc_id", "d.size", "r.source_size", "r.target", (F.col("d.size") * _copies()).alias("taken")
    )
