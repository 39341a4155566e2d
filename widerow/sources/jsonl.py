"""Gzip JSON-lines files: read as raw lines, write as one JSON object per line.

Reading keeps every line byte for byte (blank lines included) so that validation sees exactly what
was delivered. The codec is chosen by file extension, so gzip inputs must end in ``.gz``. A gzip
file cannot be split: each file is read by one task, so large feeds should arrive as many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read every file matched by ``path`` (a glob, folder or list) as one ``line`` per text line.

    Spark raises when the glob matches no file. Lines end at ``\\n`` only: a blank line is kept as '', and a
    carriage return, which is white space to JSON, stays in its line.
    """
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def write_lines(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write a single string column as gzip text files, one value per line."""
    (
        df.write.mode("overwrite" if overwrite else "errorifexists")
        .option("compression", "gzip")
        .text(path)
    )


def write_json_lines(df: DataFrame, path: str, overwrite: bool = False) -> None:
    """Write each row as one compact JSON object per line into gzip files in the folder ``path``.

    Fails if the folder exists unless ``overwrite`` is set. NULL fields are left out; empty strings
    are kept as ``""``.
    """
    (
        df.write.mode("overwrite" if overwrite else "errorifexists")
        .option("compression", "gzip")
        .option("ignoreNullFields", "true")
        .json(path)
    )


def read_json_records(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read JSON-lines files written by :func:`write_json_lines` with a fixed schema, failing on any bad line."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
