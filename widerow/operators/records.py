"""Schemaless records: join, merge and write whole JSON records whose fields are not known in advance.

A record is the ``members`` array of a parsed line (see :mod:`widerow.functions.jsontext`),
reduced here to ``name`` and those of ``kind``, ``text`` and ``json`` that a job needs. Merging is a shallow union of two records'
members: a name on both sides takes the right side's value even when that value is '' or null,
nested values are taken whole, and a name whose merged value is null is left out.

Everything is built-in higher-order array functions, so a merge runs inside the join's stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widerow.functions.jsontext import is_object, parsed, whole_record
from widerow.sources.jsonl import read_lines, write_lines
from widerow.sources.scratch import stored
from widerow.sources.tables import spread

#: What a document holds of each value. Spark can't leave out unused fields of array elements, so a job that joins documents names those it needs.
VALUE = ("kind", "text", "json")


def document(record: Column | str, value: Sequence[str] = VALUE) -> Column:
    """The members of a record as an array of structs of ``name`` and ``value`` (NULL unless an object); ``json`` needs a whole record."""
    d = F.col(record) if isinstance(record, str) else record
    return F.when(is_object(d), F.transform(d["members"], lambda m: F.struct(*[m[f].alias(f) for f in ["name", *value]])))


def united(left: Column | str, right: Column | str) -> Column:
    """The members of ``right`` and those of ``left`` whose names ``right`` lacks, as a pair of arrays: left members, then right members."""
    lcol = F.col(left) if isinstance(left, str) else left
    rcol = F.col(right) if isinstance(right, str) else right
    # The right side's names are an element of an array, so that they are listed once and not for every left member.
    names = F.array(rcol["name"])
    return F.concat(F.transform(names, lambda taken: F.filter(lcol, lambda m: ~F.array_contains(taken, m["name"]))), F.array(rcol))


def merged(left: Column | str, right: Column | str, value: Sequence[str] = VALUE) -> Column:
    """Shallow merge of two documents that hold ``value``, right winning; each member gains ``side`` ('left'/'right').

    Members whose merged value is JSON null are left out, so ``value`` must name ``kind``.
    """

    def tagged(members: Column, right_side: Column) -> Column:
        side = F.when(right_side == 1, F.lit("right")).otherwise(F.lit("left"))
        present = F.filter(members, lambda m: m["kind"] != F.lit("null"))
        return F.transform(present, lambda m: F.struct(m["name"].alias("name"), side.alias("side"), *[m[f].alias(f) for f in value]))

    return F.flatten(F.transform(united(left, right), tagged))


def merged_json(left: Column | str, right: Column | str) -> Column:
    """The merge of two documents of ``name, json`` as one line of compact JSON, its names in code-point order and null members left out."""
    in_order = F.array_sort(F.flatten(united(left, right)))
    # Joining texts skips NULL, which stands for a null member.
    return F.concat(F.lit("{"), F.array_join(in_order["json"], ","), F.lit("}"))


def key_text(record: Column, key: str) -> Column:
    """The field text of the top-level ``key``; NULL when absent or not acceptable."""
    return F.get(F.filter(record["members"], lambda m: m["name"] == F.lit(key)), 0)["ftext"]


def keyed_documents(lines: DataFrame, key: str, carry: list[str], value: Sequence[str] = VALUE) -> DataFrame:
    """Object lines that hold an acceptable ``key`` member, as ``carry`` columns, ``key`` text and ``doc``.

    A record without the key is dropped; '' is a key like any other.
    """
    read = whole_record if "json" in value else parsed
    p = lines.select(*carry, read("line").alias("p"))
    return (
        p.where(is_object(F.col("p")))
        .select(*carry, key_text(F.col("p"), key).alias("key"), document("p", value).alias("doc"))
        .where(F.col("key").isNotNull())
    )


def join_records(left_lines: DataFrame, right_lines: DataFrame, key: str, left_id: str, right_id: str, value: Sequence[str] = VALUE) -> DataFrame:
    """Inner many-to-many join of two JSON-lines datasets on the text of the top-level ``key``.

    Each input has an id column and ``line``. Returns one row per matching pair: both ids, ``key``
    and ``doc``, the merged record (right wins) with ``value`` of each member. Both sides shuffle on the key; adaptive execution
    splits a hot key's partition.
    """
    left, right = (
        keyed_documents(lines, key, [number], value).withColumnRenamed("doc", doc)
        for lines, number, doc in ((left_lines, left_id, "left_doc"), (right_lines, right_id, "right_doc"))
    )
    doc = merged("left_doc", "right_doc", value)
    return left.join(right, "key", "inner").select(left_id, right_id, "key", doc.alias("doc"))


def _checked_documents(spark: SparkSession, path: str, key: str) -> DataFrame:
    """``key, doc`` of the records in a file that have the key, stored. A line that is no object or has a bad key fails the run."""
    p = F.col("p")
    lines = spread(read_lines(spark, path)).select(whole_record("line").alias("p"))
    bad_key = F.exists(p["members"], lambda m: (m["name"] == F.lit(key)) & m["ftext"].isNull())
    problem = F.when(~is_object(p), p["status"]).when(bad_key, F.lit(f"bad value of {key}"))
    checked = lines.where(F.assert_true(problem.isNull(), F.concat(F.lit(f"rejected line of {path}: "), problem)).isNull())
    keyed = checked.select(key_text(p, key).alias("key"), document(p, ["json"]).alias("doc"))
    return stored(keyed.where(F.col("key").isNotNull()), "checked-records")


def join_json_datasets(spark: SparkSession, left_path: str, right_path: str, key: str, output_path: str) -> None:
    """Join two gzip JSON-lines datasets on the text of the top-level ``key`` and write each merged record as a JSON line.

    The paths may be globs. Records without the key are dropped, '' is a key like any other, and repeated records multiply. The right
    side wins clashes. Every line is checked before anything is joined, so a run that fails leaves no output.
    """
    left, right = (_checked_documents(spark, path, key) for path in (left_path, right_path))
    pairs = left.withColumnRenamed("doc", "left_doc").join(right.withColumnRenamed("doc", "right_doc"), "key")
    write_lines(pairs.select(merged_json("left_doc", "right_doc")), output_path)
