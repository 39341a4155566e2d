"""Structured Streaming jobs over the play feed.

The input is a stream of landing rows (``line_id``, ``source_file``, ``line_no``, ``received_at``,
``line``), normally a folder where delivered files land as Parquet; :func:`landing_stream` reads
it oldest file first. Each job parses lines exactly as the batch jobs do, starts one streaming
query with its state and progress in ``checkpoint_path``, and returns the running
:class:`StreamingQuery`. ``trigger`` defaults to ``availableNow``: process what has landed, then
stop; pass e.g. ``{"processingTime": "1 minute"}`` to keep running.

Outputs that only grow are written by the exactly-once Parquet file sink. Outputs whose rows
change (updated counts) or that go to two places (quarantine and output) are written by
``foreachBatch`` into one folder per micro-batch id, overwritten when a batch is replayed after a
restart, so nothing is doubled; the ``read_*`` functions fold those folders into the result.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from widerow.plans import feeds
from widerow.plans.denormalize import DENORM_FIELDS, QUARANTINE_COLUMNS, denormalized_rows
from widerow.plans.play_jobs import typed_facts
from widerow.sources.jsonl import write_json_lines
from widerow.sources.tables import spread

# The task-side helpers travel with the functions, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANDING_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("source_file", StringType()),
        StructField("line_no", IntegerType()),
        StructField("received_at", TimestampType()),
        StructField("line", StringType()),
    ]
)
AVAILABLE_NOW = {"availableNow": True}
DEDUPE_COLUMNS = ["line_id", "streamid", *feeds.PLAY_FIELDS]


def landing_stream(spark: SparkSession, source: str, files_per_trigger: int = 1) -> DataFrame:
    """Stream the Parquet landing files under ``source`` (a folder or glob), oldest first."""
    return spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(source)


def _start(writer: DataStreamWriter, checkpoint_path: str, trigger: dict | None, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_path).trigger(**(trigger or AVAILABLE_NOW))
    return writer.start(path) if path is not None else writer.start()


def _per_batch(path: str, write: Callable[[DataFrame, str], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch into ``path/batch_id=N``, replacing a replay."""

    def run(batch: DataFrame, batch_id: int) -> None:
        write(batch, f"{path}/batch_id={batch_id}")

    return run


def _accepted_plays(lines: DataFrame, keep: list[str], extra: list[str] | None = None) -> DataFrame:
    return feeds.prepare(lines, feeds.PLAY_FIELDS, keep=keep, extra=extra)


# --- repeated deliveries -------------------------------------------------------------------------

_DEDUPE_SCHEMA = StructType(
    [StructField("line_id", LongType()), StructField("streamid", StringType())] + [StructField(f, StringType()) for f in feeds.PLAY_FIELDS]
)


def _earliest(rows: pd.DataFrame) -> pd.DataFrame:
    return rows.sort_values(["received_at", "line_id"]).drop_duplicates("play")


def _earliest_in_batch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The earliest copy of each play in one partition, reduced frame by frame so that a play with very many copies takes no room."""
    found = [_earliest(rows) for rows in frames]
    if found:
        yield _earliest(pd.concat(found, ignore_index=True))


def first_copies(plays: DataFrame) -> DataFrame:
    """A stream of prepared plays (with line_id, received_at and streamid) without later copies of a play.

    The plays must arrive in received_at order. A play with the same non-empty streamid as an earlier one is dropped; plays with an empty streamid
    always pass. Copies within a micro-batch meet in one partition, which passes on the earliest by (received_at, line_id); Spark's
    own state then drops those of plays that were seen before.
    """
    play = F.when(F.col("streamid") == "", F.concat(F.lit("line "), "line_id")).otherwise(F.concat(F.lit("stream "), "streamid"))
    keyed = plays.withColumn("play", play).repartition("play")
    return keyed.mapInPandas(_earliest_in_batch, keyed.schema).dropDuplicates(["play"]).drop("play")


def dedupe_plays_stream(lines: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each accepted play unless a play with the same non-empty streamid arrived before it.

    Seen streamids live in the query's state store, so they survive restarts.

    The state keeps one key per play ever seen, so it grows with the plays; on large streams
    run it with the RocksDB state store (``spark.sql.streaming.stateStore.providerClass``), which
    keeps state on local disk instead of executor memory.
    """
    plays = first_copies(_accepted_plays(lines, ["line_id", "received_at"], ["streamid"]))
    return _start(plays.select(*DEDUPE_COLUMNS).writeStream.format("parquet").outputMode("append"), checkpoint_path, trigger, output_path)


def read_deduped(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.schema(_DEDUPE_SCHEMA).parquet(output_path)


# --- hourly counts -------------------------------------------------------------------------------


def _timed_plays(lines: DataFrame) -> DataFrame:
    return typed_facts(_accepted_plays(lines, ["line_id"])).where(F.col("played_at").isNotNull())


def _write_parquet(batch: DataFrame, path: str) -> None:
    batch.write.mode("overwrite").parquet(path)


def hourly_title_counts_stream(lines: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Plays per UTC hour of played_at and media_id, kept in state and re-emitted when late plays change them.

    No watermark: no late play is dropped, and the state holds one count per (hour, title).
    Each micro-batch's updated counts go to ``output_path/batch_id=N``.
    """
    counts = _timed_plays(lines).groupBy(F.window("played_at", "1 hour").alias("w"), "media_id").agg(F.count(F.lit(1)).alias("plays"))
    updates = counts.select(F.col("w.start").alias("window_start"), "media_id", "plays")
    writer = updates.writeStream.outputMode("update").foreachBatch(_per_batch(output_path, _write_parquet))
    return _start(writer, checkpoint_path, trigger)


def read_latest_counts(spark: SparkSession, output_path: str, keys: list[str], value: str) -> DataFrame:
    """The last emitted ``value`` per ``keys`` across the per-batch update folders."""
    return spark.read.parquet(output_path).groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))


def watermarked_hourly_counts_stream(
    lines: DataFrame, output_path: str, checkpoint_path: str, delay: str = "2 hours", trigger: dict | None = None
) -> StreamingQuery:
    """Plays per UTC hour and media_id, each hour written once when the watermark passes its end.

    The watermark trails the latest played_at seen by ``delay``; plays older than it are dropped
    and closed hours leave the state, so state stays bounded however long the stream runs.
    """
    counts = (
        _timed_plays(lines)
        .withWatermark("played_at", delay)
        .groupBy(F.window("played_at", "1 hour").alias("w"), "media_id")
        .agg(F.count(F.lit(1)).alias("plays"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "media_id", "plays")
    )
    return _start(counts.writeStream.format("parquet").outputMode("append"), checkpoint_path, trigger, output_path)


# --- sliding distinct accounts -------------------------------------------------------------------


def _count_new_pairs(batch: DataFrame, path: str) -> None:
    batch.groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("new_users")).write.mode("overwrite").parquet(path)


def sliding_active_users_stream(
    lines: DataFrame, output_path: str, checkpoint_path: str, length: str = "1 hour", slide: str = "15 minutes", trigger: dict | None = None
) -> StreamingQuery:
    """Distinct user_id texts per sliding window of played_at, counted exactly.

    Each play is expanded to the windows holding it; a stateful ``dropDuplicates`` on (window,
    user_id) passes each pair the first time it is seen, and each micro-batch writes how many new
    pairs every window got. The state is keyed by pair, so a heavily active account adds one key
    per window and no group grows with the data. Without a watermark no late play is dropped and
    the pairs stay in state; where late data has a known horizon, a watermark on played_at before
    this job would let closed windows leave the state.
    """
    plays = _timed_plays(lines).where(F.col("user_id") != "")
    pairs = plays.select(F.window("played_at", length, slide).alias("w"), "user_id").select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "user_id"
    )
    firsts = pairs.dropDuplicates(["window_start", "window_end", "user_id"])
    writer = firsts.writeStream.outputMode("append").foreachBatch(_per_batch(output_path, _count_new_pairs))
    return _start(writer, checkpoint_path, trigger)


def read_sliding_users(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path).groupBy("window_start", "window_end").agg(F.sum("new_users").alias("users"))


# --- the flagship as a stream --------------------------------------------------------------------


def denormalize_stream(
    lines: DataFrame,
    media: DataFrame,
    users: DataFrame,
    output_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Enrich each accepted play line with its title and user fields as it arrives.

    ``media`` and ``users`` are prepared dimension tables (``line_id`` and the kept fields),
    ideally read from stored files so each micro-batch does not re-parse them. Each micro-batch is
    parsed once and kept while its rejected lines go to ``quarantine_path/batch_id=N`` (Parquet)
    and its enriched rows to ``output_path/batch_id=N`` (gzip JSON lines).
    """
    fields = feeds.PLAY_FIELDS

    def write(batch: DataFrame, batch_id: int) -> None:
        pk = F.col("pk")
        parsed = feeds.picked(spread(batch), fields, ["line_id", "source_file", "line_no", "line"]).persist()
        try:
            parsed.where(~feeds.pick_accepted(pk)).select(
                F.lit("stream_lines").alias("table"),
                "line_id",
                "source_file",
                "line_no",
                "line",
                feeds.pick_reason(pk).alias("reason"),
                pk["bad_field"].alias("field"),
            ).select(*QUARANTINE_COLUMNS).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
            plays = parsed.where(feeds.pick_accepted(pk)).select("line_id", *feeds.picked_columns(fields))
            rows = denormalized_rows(plays, media, users).select(*DENORM_FIELDS)
            write_json_lines(rows, f"{output_path}/batch_id={batch_id}", overwrite=True)
        finally:
            parsed.unpersist()

    return _start(lines.writeStream.foreachBatch(write), checkpoint_path, trigger)
