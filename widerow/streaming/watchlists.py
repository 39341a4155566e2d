"""Each account's started but unfinished titles, kept up to date from the play stream.

Spark's state holds which plays were seen and how many minutes of each title an account has watched, so a restart neither loses nor doubles a play, and a
play counts however late it arrives. A micro-batch writes only the list entries that it changes. An entry whose title is finished is written once
more, so that readers drop it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from widerow.functions import typed
from widerow.plans.play_jobs import typed_facts
from widerow.streaming.plays import _accepted_plays, _per_batch, _start, first_copies

# Sums of fractional minutes may miss the runtime by a rounding error; less than this is nothing left to watch.
LEAST_LEFT = 1e-6


def titles_with_runtime(catalog: DataFrame) -> DataFrame:
    """``media_id, primaryTitle, runtime`` of the catalog's titles whose runtimeMinutes reads as a number above 0."""
    return catalog.select("media_id", "primaryTitle", typed.json_number("runtimeMinutes").alias("runtime")).where("runtime > 0")


def continue_watching_stream(
    lines: DataFrame, titles: DataFrame, output_path: str, checkpoint_path: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write the changed list entries of each micro-batch of play lines into ``output_path/batch_id=N``.

    ``titles`` has the columns of :func:`titles_with_runtime`, one row per media_id, ideally read from a stored file. Lines must arrive in
    received_at order. Plays without an account, a title, a readable time or minutes above 0 take no part. Read the lists with
    :func:`read_continue_watching`.
    """
    plays = typed_facts(first_copies(_accepted_plays(lines, ["line_id", "received_at"], ["streamid"])))
    counted = plays.where((F.col("user_id") != "") & (F.col("media_id") != "") & F.col("played_at").isNotNull() & (F.col("minutes") > 0))
    watched = counted.groupBy("user_id", "media_id").agg(F.sum("minutes").alias("watched"), F.max("played_at").alias("last_played_at"))

    def write(changed: DataFrame, path: str) -> None:
        entries = changed.join(titles, "media_id").withColumn("minutes_left", F.col("runtime") - F.col("watched"))
        entries.select("user_id", "media_id", "primaryTitle", "minutes_left", "last_played_at").write.mode("overwrite").parquet(path)

    return _start(watched.writeStream.outputMode("update").foreachBatch(_per_batch(output_path, write)), checkpoint_path, trigger)


def read_continue_watching(spark: SparkSession, output_path: str) -> DataFrame:
    """The lists as of the last micro-batch; ``position`` 1 is the title that the account watched last, ties by media_id.

    An account has one entry per title at most, so its list is no longer than the catalog.
    """
    values = ["primaryTitle", "minutes_left", "last_played_at"]
    latest = F.max_by(F.struct(*values), "batch_id").alias("entry")
    entries = spark.read.parquet(output_path).groupBy("user_id", "media_id").agg(latest).select("user_id", "media_id", "entry.*")
    place = F.row_number().over(W.partitionBy("user_id").orderBy(F.desc("last_played_at"), "media_id"))
    return entries.where(F.col("minutes_left") >= LEAST_LEFT).withColumn("position", place)
