"""Ordered operations within a key (running totals, previous row) that stay parallel for hot keys.

A plain window ``partitionBy(key).orderBy(t)`` sends all rows of one key to one task, so one
shared account holding a large share of all plays would serialize the job. Here each key's rows are
cut into time buckets: the window runs per ``(key, bucket)``, a small per-bucket summary is
windowed per key to carry totals and last rows across buckets, and the two are joined back on
``(key, bucket)``. The result is exact and equals the single-window result.

Time buckets do not help where very many rows of a key share one time. :func:`in_ordered_parts` then cuts the rows into parts of about equal size
wherever a key begins or ends, and :func:`neighbour` looks across the ends of parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from widerow.sources.scratch import stored

# Default bucket width: one hour of event time.
DEFAULT_BUCKET_SECONDS = 3600


def time_bucket(ts: Column | str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    """Bucket number of a timestamp; monotone in time and independent of the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(t) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def running_totals(
    df: DataFrame,
    key: str,
    order: list[str],
    values: dict[str, Column],
    bucket: Column,
    number_col: str | None = None,
) -> DataFrame:
    """Add, per row, running sums of ``values`` over the key's rows up to and including this one.

    ``order`` must start with the column that ``bucket`` is computed from, so bucket order agrees
    with row order. ``values`` maps an output name to a numeric column (NULL adds nothing).
    ``number_col`` names an optional 1-based row number within the key.
    """
    local_w = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    staged = df.withColumn("_bucket", bucket)
    for i, (name, v) in enumerate(values.items()):
        staged = staged.withColumn(f"_v{i}", F.coalesce(v.cast("double"), F.lit(0.0)))
    local = staged
    for i, name in enumerate(values):
        local = local.withColumn(f"_local{i}", F.sum(f"_v{i}").over(local_w))
    if number_col:
        local = local.withColumn("_local_n", F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(*order)))

    totals = staged.groupBy(key, "_bucket").agg(
        F.count(F.lit(1)).alias("_bn"), *[F.sum(f"_v{i}").alias(f"_bs{i}") for i in range(len(values))]
    )
    before_w = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        key,
        "_bucket",
        F.coalesce(F.sum("_bn").over(before_w), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_bs{i}").over(before_w), F.lit(0.0)).alias(f"_off{i}") for i in range(len(values))],
    )
    out = local.join(offsets, [key, "_bucket"], "inner")
    for i, name in enumerate(values):
        out = out.withColumn(name, F.col(f"_local{i}") + F.col(f"_off{i}"))
    if number_col:
        out = out.withColumn(number_col, (F.col("_local_n") + F.col("_off_n")).cast("int"))
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def previous_row(df: DataFrame, key: str, order: list[str], carry: list[str], bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each column in ``carry``: its value on the key's previous row, NULL on the first.

    ``order`` must start with the column ``bucket`` is computed from and make the order total.
    """
    staged = df.withColumn("_bucket", bucket)
    local_w = Window.partitionBy(key, "_bucket").orderBy(*order)
    local = staged.withColumn("_prev", F.lag(F.struct(*carry)).over(local_w))
    ordered_last = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], *carry)
    last = staged.groupBy(key, "_bucket").agg(F.max(ordered_last).alias("_last"))
    carried = last.select(
        key, "_bucket", F.lag(F.struct(*[F.col("_last")[c].alias(c) for c in carry])).over(Window.partitionBy(key).orderBy("_bucket")).alias("_before")
    )
    out = local.join(carried, [key, "_bucket"], "inner")
    for c in carry:
        out = out.withColumn(prefix + c, F.when(F.col("_prev").isNotNull(), F.col("_prev")[c]).otherwise(F.col("_before")[c]))
    return out.drop("_bucket", "_prev", "_before")


def in_ordered_parts(df: DataFrame, order: list[str]) -> DataFrame:
    """``df``, stored, with a number ``part`` that never falls along ``order``; rows of equal ``order`` share a part."""
    return stored(df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ordered-parts")


def neighbour(rows: DataFrame, key: str, order: list[str], carry: list[str], name: str, following: bool = False) -> DataFrame:
    """Add ``name``: the struct of ``carry`` on the key's previous (or ``following``) row, NULL where it has none.

    ``rows`` come from :func:`in_ordered_parts` with the same ``order``, which starts with ``key`` and is total; some of them may have been
    dropped since. Only the row at the end of each part is looked at across parts, so what is sent to all tasks is bounded by the number of parts.
    """
    step, end = (F.lead, F.min_by) if following else (F.lag, F.max_by)
    row = F.struct(F.col(key).alias("key"), F.struct(*carry).alias("values"))
    ends = rows.groupBy("part").agg(end(row, F.struct(*order)).alias("end"))
    beyond = ends.select("part", step("end").over(Window.orderBy("part")).alias("_beyond"))
    near = rows.withColumn("_near", step(row).over(Window.partitionBy("part").orderBy(*order))).join(F.broadcast(beyond), "part")
    found = F.coalesce("_near", "_beyond")
    return near.withColumn(name, F.when(found["key"] == F.col(key), found["values"])).drop("_near", "_beyond")
