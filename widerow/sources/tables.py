"""Landing tables: one Parquet table per feed, one row per delivered line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEEDS = ("stream_lines", "media_lines", "user_lines")


def landing(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The landing table ``name`` stored as ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(lines: DataFrame) -> DataFrame:
    """Spread rows just read from files over the cluster's cores when the files give fewer splits.

    One unsplittable gzip file or one Parquet row group is read by a single task, while parsing its lines is the
    costly step. Inputs with at least as many splits as cores, the normal case for large data, are left alone.
    Call this on a plain read: counting the splits of a plan that holds a join would run that join.
    """
    cores = lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(cores) if lines.rdd.getNumPartitions() < cores else lines


def feed_lines(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The landing table ``name``, spread for parsing."""
    return spread(landing(spark, tables_dir, name))


def stream_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_lines(spark, tables_dir, "stream_lines")


def media_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_lines(spark, tables_dir, "media_lines")


def user_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_lines(spark, tables_dir, "user_lines")
