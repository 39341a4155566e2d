"""The flagship run incrementally: play files are denormalized as they land, each source file once.

State lives in two tables next to each other:

* the output, Parquet partitioned by ``run_id`` and ``delivery_date`` (the UTC date the play file
  landed), with the 17 wide fields plus ``source_file``;
* a ledger of processed source files, appended once a run's output is committed.

A run takes the first delivery of every source file missing from the ledger (in received_at
order, optionally at most ``max_files``), denormalizes its accepted lines against the whole title
and user tables, adds them to the output under its own run id, and then records the files. Stored
rows are never rewritten. A row counts only if the ledger has its file under the same run, so
whatever a stopped run left behind is ignored and its files are simply done again: nothing is lost or
doubled. Later deliveries of a recorded file are skipped whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from widerow.plans.denormalize import DENORM_FIELDS
from widerow.plans.feeds import MEDIA_FIELDS, PLAY_FIELDS, USER_FIELDS, prepare
from widerow.plans.play_jobs import utc_date
from widerow.sources.scratch import new_folder, path_exists
from widerow.sources.tables import media_lines, stream_lines, user_lines

LEDGER_SCHEMA = StructType(
    [StructField("source_file", StringType()), StructField("received_at", TimestampType()), StructField("run_id", StringType())]
)
OUTPUT_COLUMNS = [*DENORM_FIELDS, "delivery_date"]


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Processed source files with the delivery that was used and the run that used it."""
    if not path_exists(spark, ledger_path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def pending_files(play_lines: DataFrame, ledger: DataFrame, max_files: int | None = None) -> DataFrame:
    """First delivery (earliest received_at) of each source file not in the ledger, oldest first."""
    firsts = play_lines.groupBy("source_file").agg(F.min("received_at").alias("received_at"))
    pending = firsts.join(ledger.select("source_file"), "source_file", "left_anti")
    if max_files is not None:
        pending = pending.orderBy("received_at", "source_file").limit(max_files)
    return pending


def denormalize_new_files(
    play_lines: DataFrame,
    media: DataFrame,
    users: DataFrame,
    output_path: str,
    ledger_path: str,
    max_files: int | None = None,
) -> int:
    """Process the pending play files once; returns how many files this run recorded.

    ``play_lines`` is the play landing table; ``media`` and ``users`` are prepared title and user
    rows (``line_id`` and their kept fields).
    """
    spark = play_lines.sparkSession
    run_id = f"run-{uuid.uuid4().hex}"
    # The run's file list is small (one row per file) and is stored so every step sees the same files.
    run_path = new_folder(spark, "incremental-run")
    pending_files(play_lines, read_ledger(spark, ledger_path), max_files).write.parquet(run_path)
    files = spark.read.parquet(run_path)
    recorded = files.count()
    if recorded == 0:
        return 0

    lines = play_lines.join(files, ["source_file", "received_at"], "left_semi")
    plays = prepare(lines, PLAY_FIELDS, keep=["line_id", "source_file", "received_at"]).drop("line_id")
    # The flagship's two joins, carrying each play's file and delivery day through them.
    enriched = plays.join(media.drop("line_id"), "media_id")
    wide = enriched.join(users.drop("line_id"), "user_id")
    new_rows = wide.select(*DENORM_FIELDS, "source_file", utc_date("received_at").alias("delivery_date"))

    # No repartition by day: a day holds a large share of the plays, so every task writes its own
    # file into each day it holds rather than one task writing a whole day.
    new_rows.withColumn("run_id", F.lit(run_id)).write.mode("append").partitionBy("run_id", "delivery_date").parquet(output_path)
    files.select("source_file", "received_at", F.lit(run_id).alias("run_id")).write.mode("append").parquet(ledger_path)
    return recorded


def read_incremental_output(spark: SparkSession, output_path: str, ledger_path: str) -> DataFrame:
    """The 17 wide fields and delivery_date of every processed play."""
    recorded = read_ledger(spark, ledger_path).select("run_id", "source_file").distinct()
    return spark.read.parquet(output_path).join(recorded, ["run_id", "source_file"], "left_semi").select(*OUTPUT_COLUMNS)


def denormalize_incremental_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the incremental flagship over the landing tables into a new output and ledger; returns the output."""
    media = prepare(media_lines(spark, tables_dir), MEDIA_FIELDS)
    users = prepare(user_lines(spark, tables_dir), USER_FIELDS)
    output, ledger = new_folder(spark, "incremental-output"), new_folder(spark, "incremental-ledger")
    denormalize_new_files(stream_lines(spark, tables_dir), media, users, output, ledger)
    return read_incremental_output(spark, output, ledger)
