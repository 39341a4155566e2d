"""Per-play and per-account jobs over typed plays: summaries, running totals, gaps, sessions,
cohorts, concurrency, time histograms and sampling.

Every job takes the Spark session and the folder of landing tables and returns a DataFrame.
Ordered work within an account goes through :mod:`widerow.operators.sequence`, which keeps one
heavily shared account from landing in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from widerow.functions import typed
from widerow.operators.sequence import previous_row, running_totals, time_bucket
from widerow.plans import feeds
from widerow.sources.scratch import stored
from widerow.sources.tables import stream_lines

SESSION_GAP_SECONDS = 30 * 60
LATE_AFTER_HOURS = 12


def typed_facts(plays: DataFrame) -> DataFrame:
    """Prepared plays with a real event time ``played_at`` and a numeric length ``minutes``."""
    extra = [c for c in plays.columns if c not in feeds.PLAY_FIELDS and c != "line_id"]
    return plays.select(
        F.col("line_id").alias("play_line_id"),
        "user_id",
        "media_id",
        "device_type",
        "os",
        typed.event_time("timestamp").alias("played_at"),
        typed.json_number("length_min").alias("minutes"),
        *extra,
    )


def typed_play_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted play with played_at (UTC timestamp or NULL) and minutes (double or NULL)."""
    return typed_facts(feeds.prepare_plays(stream_lines(spark, tables_dir)))


def timed_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_play_facts(spark, tables_dir).where(F.col("played_at").isNotNull())


def user_watch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user_id text: plays, minutes, distinct titles, first and last play time."""
    return (
        typed_play_facts(spark, tables_dir)
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.sum("minutes").alias("minutes"),
            F.countDistinct("media_id").alias("titles"),
            F.min("played_at").alias("first_played_at"),
            F.max("played_at").alias("last_played_at"),
        )
    )


def user_running_minutes(spark: SparkSession, tables_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """Each timed play with its 1-based position in the account's history and the running minutes."""
    facts = stored(timed_facts(spark, tables_dir).select("play_line_id", "user_id", "played_at", "minutes"), "timed-plays")
    out = running_totals(
        facts,
        "user_id",
        ["played_at", "play_line_id"],
        {"running_minutes": F.col("minutes")},
        time_bucket("played_at", bucket_seconds),
        number_col="play_number",
    )
    return out.select("play_line_id", "user_id", "played_at", "play_number", "running_minutes")


def play_gaps_per_user(spark: SparkSession, tables_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """Each timed play with whole seconds since the account's previous play and that play's media_id."""
    facts = stored(timed_facts(spark, tables_dir).select("play_line_id", "user_id", "played_at", "media_id"), "timed-plays")
    out = previous_row(facts, "user_id", ["played_at", "play_line_id"], ["played_at", "media_id"], time_bucket("played_at", bucket_seconds))
    gap = F.floor((F.unix_micros("played_at") - F.unix_micros("prev_played_at")) / F.lit(1_000_000)).cast("long")
    return out.select("play_line_id", "user_id", gap.alias("gap_seconds"), F.col("prev_media_id"))


def _apart(start: str, before: str, order: WindowSpec, gap_seconds: int) -> Column:
    """1 where ``start`` lies ``gap_seconds`` or more after the previous row's ``before``, else 0."""
    return F.when(F.unix_micros(start) - F.lag(F.unix_micros(before)).over(order) >= gap_seconds * 1_000_000, 1).otherwise(0)


def sessionize_plays(spark: SparkSession, tables_dir: str, gap_seconds: int = SESSION_GAP_SECONDS, bucket_seconds: int = 3600) -> DataFrame:
    """Viewing sessions per account: a play starting ``gap_seconds`` or more after the previous one opens a new session.

    Plays are first gathered into runs within each hour of an account. However many plays an account has, it has few runs, so these can be put
    in order in one task and joined into sessions across hours.
    """
    facts = timed_facts(spark, tables_dir).where(F.col("user_id") != "").withColumn("bucket", time_bucket("played_at", bucket_seconds))
    in_bucket = Window.partitionBy("user_id", "bucket").orderBy("played_at")
    opened = facts.withColumn("opens", _apart("played_at", "played_at", in_bucket, gap_seconds))
    parts = opened.withColumn("run", F.sum("opens").over(in_bucket)).groupBy("user_id", "bucket", "run", "media_id").agg(
        F.min("played_at").alias("first_at"), F.max("played_at").alias("last_at"), F.count(F.lit(1)).alias("plays"), F.sum("minutes").alias("minutes")
    )
    parts = stored(parts, "session-parts")
    runs = parts.groupBy("user_id", "bucket", "run").agg(F.min("first_at").alias("run_start"), F.max("last_at").alias("run_end"))
    in_order = Window.partitionBy("user_id").orderBy("run_start")
    numbered = runs.withColumn("opens", _apart("run_start", "run_end", in_order, gap_seconds)).withColumn("session_no", F.sum("opens").over(in_order))
    return parts.join(numbered.select("user_id", "bucket", "run", "session_no"), ["user_id", "bucket", "run"]).groupBy("user_id", "session_no").agg(
        F.min("first_at").alias("session_start"),
        F.max("last_at").alias("session_end"),
        F.sum("plays").alias("plays"),
        F.sum("minutes").alias("minutes"),
        F.countDistinct("media_id").alias("titles"),
    ).drop("session_no")


# 9999-12-31 23:59:59.999999 UTC.
LAST_MICROS = 253_402_300_799_999_999


def concurrent_streams_per_user(spark: SparkSession, tables_dir: str, bucket_seconds: int = 3600) -> DataFrame:
    """Per account, the most plays running at one instant; a play covers [played_at, played_at + minutes).

    A sweep over +1 (start) and -1 (end) events in time order, ends before starts at equal times,
    with the running sum computed per time bucket and carried across buckets. A play that would end
    after the last timestamp never ends.
    """
    facts = timed_facts(spark, tables_dir).where((F.col("minutes") > 0) & (F.col("user_id") != ""))
    length = F.round(F.col("minutes") * 60_000_000).try_cast("long")
    end = F.try_add(F.unix_micros("played_at"), length)
    ends = F.when(end <= LAST_MICROS, F.timestamp_micros(end))
    events = facts.select(
        "user_id",
        "play_line_id",
        F.explode(F.array(F.struct(F.col("played_at").alias("at"), F.lit(1).alias("delta")), F.struct(ends.alias("at"), F.lit(-1).alias("delta")))).alias("e"),
    ).where("e.at IS NOT NULL").select("user_id", "play_line_id", F.col("e.at").alias("at"), F.col("e.delta").alias("delta"))
    running = running_totals(stored(events, "play-edges"), "user_id", ["at", "delta", "play_line_id"], {"open": F.col("delta")}, time_bucket("at", bucket_seconds))
    return running.groupBy("user_id").agg(
        F.sum(F.when(F.col("delta") == 1, 1).otherwise(0)).cast("long").alias("plays"),
        F.max("open").cast("int").alias("max_concurrent"),
    )


def _unix_date(ts: str):
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")


def utc_date(ts: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(_unix_date(ts))


def hourly_play_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and distinct viewers by ISO weekday (1 = Monday) and UTC hour of the play."""
    facts = timed_facts(spark, tables_dir)
    seconds_of_day = F.pmod(F.floor(F.unix_micros("played_at") / F.lit(1_000_000)), F.lit(86_400))
    return (
        facts.select(
            (F.pmod(_unix_date("played_at") + 3, F.lit(7)) + 1).cast("int").alias("weekday"),
            F.floor(seconds_of_day / 3600).cast("int").alias("hour"),
            "user_id",
        )
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("plays"), F.countDistinct("user_id").alias("users"))
    )


def weekly_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts grouped by the Monday of their first play's week, with how many play in each later week.

    One parse and one pass: the distinct (account, week) rows get their account's first week by a
    window per account (at most one row per week, so no account is large), and the cohort's size
    is its offset-0 count, since every account is active in its own first week.
    """
    day = _unix_date("played_at")
    weeks = (
        timed_facts(spark, tables_dir)
        .where(F.col("user_id") != "")
        .select("user_id", (day - F.pmod(day + 3, F.lit(7))).alias("week"))
        .distinct()
    )
    with_cohort = weeks.withColumn("cohort", F.min("week").over(Window.partitionBy("user_id")))
    counts = with_cohort.groupBy("cohort", (F.col("week") - F.col("cohort")).alias("d")).agg(F.count(F.lit(1)).alias("active_users"))
    # The aggregate has one row per cohort and offset, so this window is small.
    size = F.max(F.when(F.col("d") == 0, F.col("active_users"))).over(Window.partitionBy("cohort"))
    return counts.select(
        F.date_from_unix_date("cohort").alias("cohort_week"),
        (F.col("d") / 7).cast("int").alias("week_offset"),
        size.alias("cohort_users"),
        "active_users",
    )


def active_accounts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day with plays: the distinct accounts that played on it, in the 7 days ending with it and in the 28 days ending with it.

    An account counts from an active day until its next one or until the span has passed, so it enters and leaves a count once for each
    active day, and a running sum over days gives exact distinct counts without a copy of the account for every day of a span.
    """
    days = timed_facts(spark, tables_dir).where(F.col("user_id") != "").select("user_id", _unix_date("played_at").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))

    def change(day: Column, daily: int, weekly: int, monthly: int) -> Column:
        return F.struct(day.alias("day"), F.lit(daily).alias("daily"), F.lit(weekly).alias("weekly"), F.lit(monthly).alias("monthly"))

    day = F.col("day")
    changes = F.array(
        change(day, 1, 1, 1), change(F.least(day + 7, "following"), 0, -1, 0), change(F.least(day + 28, "following"), 0, 0, -1)
    )
    by_day = days.withColumn("following", following).select(F.inline(changes)).groupBy("day").agg(*[F.sum(c).alias(c) for c in ("daily", "weekly", "monthly")])
    # One row per day, so this window is small.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = by_day.select("day", "daily", F.sum("weekly").over(so_far).alias("weekly"), F.sum("monthly").over(so_far).alias("monthly"))
    return counts.where("daily > 0").select(
        F.date_from_unix_date("day").alias("day"), F.col("daily").alias("accounts"), F.col("weekly").alias("accounts_7_days"), F.col("monthly").alias("accounts_28_days")
    )


def late_plays_report(spark: SparkSession, tables_dir: str, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per UTC delivery date: timed plays, plays landing more than ``late_after_hours`` after they happened, largest delay."""
    plays = feeds.prepare_plays(stream_lines(spark, tables_dir), keep=["line_id", "received_at"])
    facts = typed_facts(plays).where(F.col("played_at").isNotNull())
    delay = (F.unix_micros("received_at") - F.unix_micros("played_at")) / F.lit(3_600_000_000.0)
    return (
        facts.select(utc_date("received_at").alias("delivery_date"), delay.alias("delay"))
        .groupBy("delivery_date")
        .agg(
            F.count(F.lit(1)).alias("plays"),
            F.count(F.when(F.col("delay") > late_after_hours, 1)).alias("late_plays"),
            F.max("delay").alias("max_delay_hours"),
        )
    )


def bad_timestamp_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted plays whose timestamp text is not a real time in the form yyyy-MM-dd HH:mm:ss UTC."""
    plays = feeds.prepare_plays(stream_lines(spark, tables_dir))
    return plays.where(typed.event_time("timestamp").isNull()).select(F.col("line_id").alias("play_line_id"), "timestamp")


def stratified_play_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each typed play kept independently with probability ``fraction``, so every device type is sampled at that rate.

    A Bernoulli draw per row needs no per-stratum counts and no shuffle. The draw depends on the
    seed and on how the input is split into partitions.
    """
    facts = typed_play_facts(spark, tables_dir).select("play_line_id", "device_type", "user_id", "media_id")
    return facts.where(F.rand(seed) < F.lit(fraction))
