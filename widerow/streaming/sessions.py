"""Viewing sessions per account, kept up to date from the play stream with no late play dropped.

Spark's session windows hold the sessions as state in the checkpoint folder, so a restart goes on where the last run stopped. A late play can open a
session, extend one, or bridge two sessions into one; since that may change any earlier session, every micro-batch
replaces the whole output. There is no watermark, so sessions stay in the state for good. A stream that may drop plays
after some days should set one and write closed sessions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from widerow.plans import feeds
from widerow.plans.play_jobs import SESSION_GAP_SECONDS, typed_facts
from widerow.streaming.plays import _start

SESSION_COLUMNS = ["user_id", "session_start", "session_end", "plays", "minutes", "titles"]


def user_sessions_stream(
    lines: DataFrame, output_path: str, checkpoint_path: str, gap_seconds: int = SESSION_GAP_SECONDS, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the sessions of all play lines so far as Parquet in ``output_path``.

    A play that starts ``gap_seconds`` or more after the account's previous one opens a new session. Plays without a readable event time
    or with an empty user_id take no part. Read the sessions with :func:`read_sessions`.
    """
    facts = typed_facts(feeds.prepare_plays(lines)).where(F.col("played_at").isNotNull() & (F.col("user_id") != ""))
    # A window also takes in a play at its very end, so it ends just before a whole gap has passed.
    window = F.session_window("played_at", f"{gap_seconds * 1_000_000 - 1} microseconds")
    sessions = facts.groupBy("user_id", window).agg(
        F.min("played_at").alias("session_start"),
        F.max("played_at").alias("session_end"),
        F.count(F.lit(1)).alias("plays"),
        F.sum("minutes").alias("minutes"),
        F.size(F.collect_set("media_id")).cast("long").alias("titles"),
    )

    def replace(rows: DataFrame, batch_id: int) -> None:
        rows.select(*SESSION_COLUMNS).write.mode("overwrite").parquet(output_path)

    return _start(sessions.writeStream.outputMode("complete").foreachBatch(replace), checkpoint_path, trigger)


def read_sessions(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.parquet(output_path)
