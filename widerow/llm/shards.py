"""Dealing rows into shards of nearly equal size by sampled splitters.

Rows are put in order by a hash of their group, so equal texts lie side by side. A sample drawn with a chance in proportion to
size gives the quantiles at which that order is cut into ranges, many for each shard. One task then sorts each range, and the
exact sizes of the ranges before it tell where in the whole order its rows lie. A shard is an equal stretch of that order: a range that
overfills its shard is divided between it and the next.

A group larger than a range draws several splitters of its own and is spread over several ranges, so no task gathers it. The
rows of a group that share a range also share a shard; only a group at the end of a shard or larger than a shard is parted.

Defined results: a null text has no bytes and is grouped with empty ones. Repeated rows, and rows without an id, get places of their own.
Shards may stay empty where there are few rows or one text outweighs a shard. An empty table gives an empty result. Extra columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from widerow.llm.rows import spare_name
from widerow.sources.scratch import stored
from widerow.sources.tables import landing

SHARDS = 24
#: Bytes that a stored row takes beside its text.
ROW_BYTES = 8
#: Ranges for each shard at least, and rows for each range at most, on average.
RANGES_PER_SHARD = 32
ROWS_PER_RANGE = 1_000_000
SAMPLES_PER_RANGE = 32
#: The low bits of a row's key tell the rows of one group apart.
ROW_BITS = 20


def range_of(key: Column, splitters: list[int]) -> Column:
    """How many of the ascending ``splitters`` are at most ``key``, by binary search."""
    if not splitters:
        return F.lit(0)
    steps = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]
    held = F.lit(splitters).cast("array<long>")
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(F.get(held, at + step - 1) <= key, at + step).otherwise(at))


def sampled_splitters(rows: DataFrame, shards: int) -> list[int]:
    """Quantiles of the keys of ``rows`` (``key, size``) by size, from a sample.

    A splitter moves to the start of its group, unless the group holds several of them.
    """
    total = rows.agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).first()
    ranges = max(shards * RANGES_PER_SHARD, total["rows"] // ROWS_PER_RANGE)
    chance = F.col("size") * (ranges * SAMPLES_PER_RANGE / max(1, total["size"] or 0))
    draw = F.shiftrightunsigned(F.xxhash64("key", F.lit("sample")), 11) / float(2**53)
    cuts = [k / ranges for k in range(1, ranges)]
    sample = rows.where(draw < chance).agg(F.percentile_approx("key", cuts, 10 * ranges).alias("keys")).first()["keys"] or []
    groups = [key >> ROW_BITS for key in sample]
    repeated = {a for a, b in zip(groups, groups[1:]) if a == b}
    return sorted({key if key >> ROW_BITS in repeated else key >> ROW_BITS << ROW_BITS for key in sample})


def places(rows: DataFrame, size: Column, group: Column, shards: int = SHARDS) -> DataFrame:
    """The rows as ``row``, each with its ``shard`` and its ``place`` in the order of all rows, from 0."""
    numbered = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
        size.cast("long").alias("size"),
        F.shiftright(F.xxhash64(group), ROW_BITS).alias("group"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    low_bits = F.shiftrightunsigned(F.xxhash64("row_no"), 64 - ROW_BITS)
    keyed = stored(numbered.withColumn("key", F.shiftleft("group", ROW_BITS).bitwiseOR(low_bits)), "shard-keys")
    ranged = keyed.withColumn("range", range_of(F.col("key"), sampled_splitters(keyed, shards)))

    sizes = ranged.groupBy("range").agg(F.sum("size").alias("range_size"), F.count(F.lit(1)).alias("range_rows"))
    earlier = W.orderBy("range").rowsBetween(W.unboundedPreceding, -1)
    starts = sizes.select(
        "range",
        F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("size_before"),
        F.coalesce(F.sum("range_rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("range_size").over(W.partitionBy()).alias("total"),
    )
    by_group = W.partitionBy("range").orderBy("group")
    in_range = (
        ranged.withColumn("number", F.row_number().over(W.partitionBy("range").orderBy("group", "row_no")))
        .withColumn("start", F.coalesce(F.sum("size").over(by_group.rangeBetween(W.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("end", F.sum("size").over(by_group.rangeBetween(W.unboundedPreceding, 0)))
    )
    middle = F.col("size_before") + (F.col("start") + F.col("end")) / 2
    return in_range.join(starts, "range").select(
        "row",
        F.least(F.lit(shards - 1), F.floor(middle * shards / F.col("total"))).cast("int").alias("shard"),
        (F.col("rows_before") + F.col("number") - 1).alias("place"),
    )


def dealt(rows: DataFrame, size: Column, group: Column, shards: int = SHARDS) -> DataFrame:
    """``rows`` with their ``shard`` from 0 and their ``slot`` in it from 0 as the last columns.

    Shards come near the same sum of ``size``, a positive whole number. Rows with an equal ``group`` stay together where that is possible.
    """
    placed = stored(places(rows, size, group, shards), "shard-places")
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    slot = (F.col("place") - F.col("first")).alias(spare_name(rows, "slot"))
    return placed.join(firsts, "shard").select("row.*", F.col("shard").alias(spare_name(rows, "shard")), slot)


def text_size(text: Column) -> Column:
    """The bytes that a document takes in a shard."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write ``docs`` as Parquet into a folder per shard under ``path``, which must not exist; a shard may take several files."""
    placed = places(docs, text_size(F.col("text")), F.coalesce("text", F.lit("")), shards)
    shard = spare_name(docs, "shard")
    in_order = placed.repartitionByRange("place").sortWithinPartitions("place")
    in_order.select("row.*", F.col("shard").alias(shard)).write.partitionBy(shard).parquet(path)


def shard_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document of the corpus."""
    docs = landing(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    narrow = docs.select("doc_id", text_size(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    return dealt(narrow, F.col("size"), F.col("text_hash")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
