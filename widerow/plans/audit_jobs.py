"""Feed-health and data-quality reports over the landing tables.

Every job takes the Spark session and the folder of landing tables and returns a DataFrame. Each
table is parsed once per job; reports over all three feeds union per-table aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widerow.functions.jsontext import has_member, is_object, member
from widerow.plans import feeds
from widerow.plans.play_jobs import utc_date
from widerow.sources.scratch import stored
from widerow.sources.tables import FEEDS, feed_lines, landing, stream_lines

# Field names each feed is known to carry, kept or not; anything else is schema drift.
KNOWN_FIELDS = {
    "stream_lines": ["message", "version", "user_id", "media_id", "timestamp", "length_min", "device_type", "os", "streamid"],
    "media_lines": [
        "media_id", "primaryTitle", "originalTitle", "runtimeMinutes", "startYear", "endYear", "genres", "titleType",
        "isAdult", "message", "version",
    ],
    "user_lines": ["user_id", "country", "gender", "birth_year", "access", "type", "message", "version"],
}

# Categorical kept fields whose distinct values are reported, per feed.
CATEGORICAL_FIELDS = {
    "stream_lines": ["message", "version", "device_type", "os"],
    "media_lines": ["titleType"],
    "user_lines": ["country", "gender", "access"],
}

# Join keys whose emptiness is reported, per feed.
JOIN_KEYS = [("stream_lines", "media_id"), ("stream_lines", "user_id"), ("media_lines", "media_id"), ("user_lines", "user_id")]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _members(spark: SparkSession, tables_dir: str, table: str, carry: list[str]) -> DataFrame:
    """One row per distinct top-level member of each object line of ``table``."""
    lines = feeds.with_doc(feed_lines(spark, tables_dir, table).select(*carry, "line"))
    return lines.where(is_object(F.col("doc"))).select(*carry, F.explode("doc.members").alias("m"))


def keyless_records_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted rows whose join key text is '' (absent included) and rows lacking the key, per table and key."""
    frames = []
    for table in FEEDS:
        keys = [f for t, f in JOIN_KEYS if t == table]
        acc = feeds.accepted(feed_lines(spark, tables_dir, table), feeds.FEED_FIELDS[table])
        doc = F.col("doc")
        aggs = []
        for f in keys:
            aggs += [
                F.count(F.when(feeds.value_of(doc, f) == "", 1)).alias(f"{f}_empty"),
                F.count(F.when(~has_member(doc, f), 1)).alias(f"{f}_absent"),
            ]
        # One aggregate per table, turned into one row per key, so each table is parsed once.
        per_key = F.explode(
            F.array(*[F.struct(F.lit(f).alias("field"), F.col(f"{f}_empty").alias("empty_rows"), F.col(f"{f}_absent").alias("absent_rows")) for f in keys])
        ).alias("k")
        frames.append(
            acc.agg(*aggs).select(per_key).select(F.lit(table).alias("table"), "k.field", "k.empty_rows", "k.absent_rows")
        )
    return _union(frames)


def value_domain_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct text of the feeds' categorical kept fields, with its row count."""
    frames = []
    for table, fields in CATEGORICAL_FIELDS.items():
        rows = feeds.prepare(feed_lines(spark, tables_dir, table), feeds.FEED_FIELDS[table])
        pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])).alias("p")
        frames.append(
            rows.select(pairs)
            .groupBy(F.col("p.field").alias("field"), F.col("p.value").alias("value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table"), "field", "value", "rows")
        )
    return _union(frames)


def duplicate_play_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ids (JSON strings) held by two or more object lines: rows, distinct line texts and files."""
    lines = feeds.with_doc(stream_lines(spark, tables_dir).select("line_id", "source_file", "line"))
    sid = member(F.col("doc"), "streamid")
    keyed = lines.where(is_object(F.col("doc")) & (sid["kind"] == "string")).select(sid["text"].alias("streamid"), "line", "source_file")
    return (
        keyed.groupBy("streamid")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("line").alias("distinct_lines"), F.countDistinct("source_file").alias("files"))
        .where(F.col("rows") >= 2)
    )


# The same report stated in plain SQL over the three landing tables (DuckDB dialect), used as a check.
REDELIVERED_FILES_SQL = """
WITH all_rows AS (
    SELECT 'stream_lines' AS feed, source_file, received_at, line_no, line FROM stream_lines
    UNION ALL SELECT 'media_lines', source_file, received_at, line_no, line FROM media_lines
    UNION ALL SELECT 'user_lines', source_file, received_at, line_no, line FROM user_lines
),
deliveries AS (
    SELECT feed, source_file, received_at, count(*) AS lines FROM all_rows GROUP BY feed, source_file, received_at
),
files AS (
    SELECT feed, source_file, count(*) AS deliveries, min(received_at) AS first_received_at,
           max(received_at) AS last_received_at, arg_min(lines, received_at) AS first_lines
    FROM deliveries GROUP BY feed, source_file HAVING count(*) >= 2
),
copies AS (
    SELECT r.feed, r.source_file, r.received_at, r.line_no, r.line, count(*) AS n
    FROM all_rows r JOIN files f ON r.feed = f.feed AND r.source_file = f.source_file
    GROUP BY r.feed, r.source_file, r.received_at, r.line_no, r.line
),
pairs AS (
    SELECT feed, source_file, line_no, line, count(*) AS holders, min(n) AS lo, max(n) AS hi
    FROM copies GROUP BY feed, source_file, line_no, line
)
SELECT f.feed AS "table", f.source_file, f.deliveries, f.first_received_at, f.last_received_at, f.first_lines,
       bool_and(p.holders = f.deliveries AND p.lo = p.hi) AS identical
FROM files f JOIN pairs p ON p.feed = f.feed AND p.source_file = f.source_file
GROUP BY f.feed, f.source_file, f.deliveries, f.first_received_at, f.last_received_at, f.first_lines
"""


def redelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once (same source_file, several received_at), and whether the copies are identical.

    Copies are compared exactly: every (line_no, line) pair must occur the same number of times in
    every delivery. Only lines of redelivered files take part in the comparison.
    """
    frames = []
    for table in FEEDS:
        rows = landing(spark, tables_dir, table).select("source_file", "received_at", "line_no", "line")
        deliveries = rows.groupBy("source_file", "received_at").agg(F.count(F.lit(1)).alias("lines"))
        files = (
            deliveries.groupBy("source_file")
            .agg(
                F.count(F.lit(1)).alias("deliveries"),
                F.min("received_at").alias("first_received_at"),
                F.max("received_at").alias("last_received_at"),
                F.min_by("lines", "received_at").alias("first_lines"),
            )
            .where(F.col("deliveries") >= 2)
        )
        copies = (
            rows.join(files.select("source_file", "deliveries"), "source_file", "left_semi")
            .groupBy("source_file", "received_at", "line_no", F.xxhash64("line").alias("h"), "line")
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy("source_file", "line_no", "h", "line")
            .agg(F.count(F.lit(1)).alias("holders"), F.min("n").alias("lo"), F.max("n").alias("hi"))
        )
        same = (
            copies.join(files.select("source_file", "deliveries"), "source_file")
            .groupBy("source_file")
            .agg(F.min((F.col("holders") == F.col("deliveries")) & (F.col("lo") == F.col("hi"))).alias("identical"))
        )
        frames.append(
            files.join(same, "source_file", "left").select(
                F.lit(table).alias("table"), "source_file", "deliveries", "first_received_at", "last_received_at", "first_lines",
                F.coalesce("identical", F.lit(True)).alias("identical"),
            )
        )
    return _union(frames)


def rejects_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery (table, source_file, received_at): its lines and its rejected lines by reason."""
    frames = []
    for table in FEEDS:
        lines = feeds.with_doc(feed_lines(spark, tables_dir, table).select("source_file", "received_at", "line"))
        reason = feeds.reject_reason(F.col("doc"), feeds.FEED_FIELDS[table])
        frames.append(
            lines.select("source_file", "received_at", reason.alias("reason"))
            .groupBy("source_file", "received_at")
            .agg(
                F.count(F.lit(1)).alias("lines"),
                *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in ("not_json", "not_object", "bad_value")],
            )
            .select(F.lit(table).alias("table"), "source_file", "received_at", "lines", "not_json", "not_object", "bad_value")
        )
    return _union(frames)


REJECT_REASONS = ("not_json", "not_object", "bad_value")


def quarantine_reason_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, UTC delivery day and reject reason: rejected lines, lines delivered and their ratio.

    Every reason gets a row for every day the feed delivered anything, zeros included, so a
    producer that starts sending bad lines shows as a step in the series. One partial aggregate
    per task and one small shuffle by day per feed; the result has days x 3 rows per feed.
    """
    frames = []
    for table in FEEDS:
        lines = feeds.with_doc(feed_lines(spark, tables_dir, table).select("received_at", "line"))
        reason = feeds.reject_reason(F.col("doc"), feeds.FEED_FIELDS[table])
        per_day = (
            lines.select(utc_date("received_at").alias("delivery_date"), reason.alias("reason"))
            .groupBy("delivery_date")
            .agg(F.count(F.lit(1)).alias("delivered_lines"), *[F.count(F.when(F.col("reason") == r, 1)).alias(r) for r in REJECT_REASONS])
        )
        stacked = ", ".join(f"'{r}', {r}" for r in REJECT_REASONS)
        frames.append(
            per_day.select(
                F.lit(table).alias("table"),
                "delivery_date",
                F.expr(f"stack({len(REJECT_REASONS)}, {stacked}) as (reason, rejected_lines)"),
                "delivered_lines",
            ).withColumn("rejected_share", F.col("rejected_lines") / F.col("delivered_lines"))
        )
    return _union(frames)


def repeated_name_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Object lines that give one top-level name two or more times, with the last occurrence's field text."""
    frames = [
        _members(spark, tables_dir, table, ["line_id"])
        .where(F.col("m.count") >= 2)
        .select(F.lit(table).alias("table"), "line_id", F.col("m.name").alias("name"), F.col("m.count").alias("occurrences"), F.col("m.ftext").alias("last_text"))
        for table in FEEDS
    ]
    return _union(frames)


def field_presence_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per table and top-level name: object lines having it, lacking it, and the JSON kinds it holds.

    One parse and one aggregation per table: every object line yields one row per member (one row
    with no member for ``{}``), and the rows at position 0 or with no member count the object
    lines. The per-name result is small (one row per field name), so the total is summed over it.
    """
    frames = []
    for table in FEEDS:
        objects = feeds.with_doc(feed_lines(spark, tables_dir, table).select("line")).where(is_object(F.col("doc")))
        rows = objects.select(F.posexplode_outer("doc.members").alias("pos", "m"))
        kind = F.col("m.kind")
        per_name = rows.groupBy(F.col("m.name").alias("name")).agg(
            F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), 1)).alias("line_starts"),
            F.count("m").alias("present"),
            F.count(F.when(kind == "string", 1)).alias("strings"),
            F.count(F.when((kind == "string") & (F.col("m.text") == ""), 1)).alias("empty_strings"),
            F.count(F.when(kind == "number", 1)).alias("numbers"),
            F.count(F.when(kind == "boolean", 1)).alias("booleans"),
            F.count(F.when(kind == "null", 1)).alias("nulls"),
            F.count(F.when(kind == "array", 1)).alias("arrays"),
            F.count(F.when(kind == "object", 1)).alias("objects_"),
        )
        per_name = stored(per_name, "field-profile")
        total = F.lit(per_name.agg(F.sum("line_starts")).first()[0] or 0)
        frames.append(
            per_name.withColumn("lines", total)
            .where(F.col("name").isNotNull())
            .select(
                F.lit(table).alias("table"), "name", "present", (F.col("lines") - F.col("present")).alias("absent"),
                "strings", "empty_strings", "numbers", "booleans", "nulls", "arrays", F.col("objects_").alias("objects"),
            )
        )
    return _union(frames)


def unknown_fields_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level names beyond each feed's known field list, with how many object lines carry them and when."""
    frames = []
    for table in FEEDS:
        known = F.array(*[F.lit(n) for n in KNOWN_FIELDS[table]])
        frames.append(
            _members(spark, tables_dir, table, ["received_at"])
            .where(~F.array_contains(known, F.col("m.name")))
            .groupBy(F.col("m.name").alias("name"))
            .agg(F.count(F.lit(1)).alias("lines"), F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"))
            .select(F.lit(table).alias("table"), "name", "lines", "first_received_at", "last_received_at")
        )
    return _union(frames)


#: Play files by name: the UTC day, given twice, the hour their six-hour window starts, and the producer.
PLAY_FILE = r"^streams/([0-9]{4}-[0-9]{2}-[0-9]{2})/streams-\1T(00|06|12|18)-(p[0-9]{3})\.json\.gz\z"
WINDOW_SECONDS = 6 * 3600


def delivery_lag_by_producer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many minutes after its six-hour window closed each producer's play file first landed.

    Every producer has a row for every window from the earliest to the latest that any file names; files that
    never landed have no lag. A second delivery of a file changes nothing.
    """
    files = stream_lines(spark, tables_dir).groupBy("source_file").agg(F.min("received_at").alias("first_received_at"))
    day, hour, producer = (F.regexp_extract("source_file", PLAY_FILE, k) for k in (1, 2, 3))
    starts = (F.unix_date(day.try_cast("date")) * 24 + hour.try_cast("int")).cast("long") * 3600
    named = stored(
        files.where(F.col("source_file").rlike(PLAY_FILE))
        .select(producer.alias("producer"), starts.alias("start"), "first_received_at")
        .where("start IS NOT NULL"),
        "play-files",
    )
    first, last = named.agg(F.min("start"), F.max("start")).first()
    windows = F.sequence(F.lit(first).cast("long"), F.lit(last).cast("long"), F.lit(WINDOW_SECONDS).cast("long"))
    grid = named.select("producer").distinct().select("producer", F.explode(windows).alias("start"))
    late = F.unix_micros("first_received_at") - (F.col("start") + WINDOW_SECONDS) * 1_000_000
    return grid.join(named, ["producer", "start"], "left").select(
        "producer", F.timestamp_seconds("start").alias("window_start"), "first_received_at", (late / 60_000_000).alias("lag_minutes")
    )
