"""The session summary and the audience metrics derived from it.

Both raw tables can contain duplicate sessions. The metrics project and pre-aggregate their inputs
before joining, so duplicates on both sides do not cause join fan-out.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    explode,
    greatest,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    months_between,
    sequence,
    struct,
    trunc,
    when,
)

from martwright.functions.dates import timestamp_ntz_literal
from martwright.operators.joins import join_per_key, lookup_by_ids
from martwright.operators.ordering import top_k_per_group
from martwright.operators.quality import ColumnTests
from martwright.operators.snapshots import count_records_per_key

SUMMARY_COLUMNS = ("user_id", "session_id", "channel", "ts")
SUMMARY_TESTS = {
    "session_summary": ColumnTests(not_null=["session_id"], unique=["session_id"])
}


def filter_loaded_through(raw: DataFrame, day: date) -> DataFrame:
    """Return the rows of a raw table loaded on or before ``day``."""
    return raw.filter(col("load_date") <= timestamp_ntz_literal(day).cast("date"))


def stg_user_session_channel(raw: DataFrame) -> DataFrame:
    """Select each session's user and acquisition channel."""
    return raw.select("user_id", "session_id", "channel")


def stg_session_timestamp(raw: DataFrame) -> DataFrame:
    """Select each session's timestamp."""
    return raw.select("session_id", "ts")


def session_summary(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Join each session's user, channel and timestamp. Duplicates yield one row per match so tests can detect them."""
    joined = stg_user_session_channel(channels).join(
        stg_session_timestamp(timestamps), "session_id"
    )
    return joined.select(*SUMMARY_COLUMNS)


def session_summary_with_counts(
    channels: DataFrame, timestamps: DataFrame
) -> DataFrame:
    """Return one summary row per session, with its row count in ``session_summary`` as ``n_records``."""
    left = count_records_per_key(stg_user_session_channel(channels), "session_id")
    right = count_records_per_key(
        stg_session_timestamp(timestamps), "session_id"
    ).withColumnRenamed("n_records", "times")
    match_count = (col("n_records") * col("times")).alias("n_records")
    return left.join(right, "session_id").select(*SUMMARY_COLUMNS, match_count)


def weighted_summary_for_key(
    key: str, channels: DataFrame, timestamps: DataFrame
) -> DataFrame:
    """Return one summary row per matched row of the table containing ``key``, weighted by ``n_records``.

    This is enough to count every key value and avoids fan-out when a session is heavily duplicated in both tables.
    """
    sides = [stg_user_session_channel(channels), stg_session_timestamp(timestamps)]
    key_side, other_side = sides if key in sides[0].columns else sides[::-1]
    match_counts = count_records_per_key(
        other_side.filter(isnotnull("session_id")), "session_id"
    )
    return join_per_key(key_side, match_counts, ["session_id"]).select(
        *SUMMARY_COLUMNS, "n_records"
    )


def session_arrivals(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Return each session's first summary row with its ``complete_from`` and ``repeats_from`` load dates.

    A session is complete once both tables have a row for it, and duplicated once either also has a second row.
    """

    def get_first_arrivals(raw: DataFrame, side: str, *columns: str) -> DataFrame:
        earliest = top_k_per_group(
            raw.select("session_id", "load_date", *columns),
            ["session_id"],
            ["load_date"],
            2,
        )
        dates = [
            F.min(when(col("place") == rank, col("load_date"))).alias(f"{side}_{rank}")
            for rank in (1, 2)
        ]
        return earliest.groupBy("session_id").agg(
            *dates, *(min_by(name, "place").alias(name) for name in columns)
        )

    def get_match_date(left_col: str, right_col: str) -> Column:
        return when(isnotnull(left_col), greatest(left_col, right_col))

    joined = get_first_arrivals(channels, "channel", "user_id", "channel").join(
        get_first_arrivals(timestamps, "time", "ts"), "session_id"
    )
    repeats_from = least(
        get_match_date("channel_2", "time_1"), get_match_date("time_2", "channel_1")
    ).alias("repeats_from")
    return joined.select(
        *SUMMARY_COLUMNS,
        get_match_date("channel_1", "time_1").alias("complete_from"),
        repeats_from,
    )


def _filter_loaded_between(raw: DataFrame, after: date, through: date) -> DataFrame:
    return filter_loaded_through(raw, through).filter(col("load_date") > lit(after))


def pairs_with_recent(
    channels: DataFrame,
    timestamps: DataFrame,
    recent_channels: DataFrame,
    recent_timestamps: DataFrame,
    after: date,
    through: date,
) -> DataFrame:
    """Return the summary rows whose later source row has a load date in ``(after, through]``.

    The recent tables must include all rows loaded in that interval. Each side of each join is a single scan.
    """
    by_channel = session_summary(
        _filter_loaded_between(recent_channels, after, through),
        filter_loaded_through(timestamps, through),
    )
    by_time = session_summary(
        filter_loaded_through(channels, after),
        _filter_loaded_between(recent_timestamps, after, through),
    )
    return by_channel.union(by_time)


def join_new_session_pairs(
    channels: DataFrame, timestamps: DataFrame, after: date, through: date
) -> DataFrame:
    """Run ``pairs_with_recent`` on unbucketed tables, filtering them by session ID before the shuffle."""
    new_channels, new_timestamps = (
        _filter_loaded_between(raw, after, through) for raw in (channels, timestamps)
    )
    channels = lookup_by_ids(channels, new_timestamps, "session_id")
    timestamps = lookup_by_ids(timestamps, new_channels, "session_id")
    return pairs_with_recent(
        channels, timestamps, new_channels, new_timestamps, after, through
    )


def _filter_valid_timestamps(timestamps: DataFrame) -> DataFrame:
    return timestamps.filter(isnotnull("session_id") & isnotnull("ts"))


def _month_start() -> Column:
    return trunc(col("ts").cast("date"), "month").alias("month_start")


def _visits_by_period(
    channels: DataFrame, timestamps: DataFrame, period: Column
) -> DataFrame:
    """Return each channel row once per calendar period in which its session has a timestamp."""
    periods = (
        _filter_valid_timestamps(timestamps).select("session_id", period).distinct()
    )
    return join_per_key(stg_user_session_channel(channels), periods, ["session_id"])


def monthly_active_users(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Compute exact monthly distinct user and session counts, per channel and overall (``all_channels``)."""
    visits = _visits_by_period(channels, timestamps, _month_start())
    counts = visits.groupingSets(
        [["month_start", "channel"], ["month_start"]], "month_start", "channel"
    ).agg(
        (grouping("channel") == 1).alias("all_channels"),
        count_distinct("user_id").alias("active_users"),
        count_distinct("session_id").alias("sessions"),
    )
    return counts.select(
        "month_start", "all_channels", "channel", "active_users", "sessions"
    )


def monthly_retention(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Compute monthly active users and retention rate per ``cohort_month``, the month a user was first seen."""
    user_months = (
        _visits_by_period(channels, timestamps, _month_start())
        .select("user_id", "month_start")
        .distinct()
    )
    cohorts = user_months.withColumn(
        "cohort_month", F.min("month_start").over(Window.partitionBy("user_id"))
    )
    cohort_age = (
        months_between("month_start", "cohort_month").cast("int").alias("months_later")
    )
    active_counts = cohorts.groupBy("cohort_month", cohort_age).agg(
        count("*").alias("active_users")
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    return active_counts.withColumn("retention", col("active_users") / cohort_size)


def rolling_active_users(
    channels: DataFrame,
    timestamps: DataFrame,
    window_days: int = 30,
    precision: int = 14,
) -> DataFrame:
    """Estimate distinct users for each active day and for the trailing ``window_days`` ending on that day.

    Builds one HyperLogLog sketch per day and merges the sketches for each window, so sessions are read
    once. The standard error is about ``2 ** (-precision / 2)``.
    """
    visits = _visits_by_period(
        channels, timestamps, col("ts").cast("date").alias("day")
    )
    sketches = visits.groupBy("day").agg(
        hll_sketch_agg("user_id", precision).alias("sketch")
    )
    exploded = sketches.withColumn(
        "activity_date", explode(sequence("day", date_add("day", window_days - 1)))
    )
    daily_users = when(
        col("day") == col("activity_date"), hll_sketch_estimate("sketch")
    )
    estimates = exploded.groupBy("activity_date").agg(
        F.max(daily_users).alias("daily_users"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("monthly_users"),
    )
    return estimates.filter(isnotnull("daily_users"))


def daily_channel_sessions(channels: DataFrame, timestamps: DataFrame) -> DataFrame:
    """Count distinct ``sessions`` per non-null channel and ``day``."""
    known_channels = channels.filter(isnotnull("channel"))
    visits = _visits_by_period(
        known_channels, timestamps, col("ts").cast("date").alias("day")
    )
    return visits.groupBy("channel", "day").agg(
        count_distinct("session_id").alias("sessions")
    )


def first_and_last_touch_attribution(
    channels: DataFrame, timestamps: DataFrame
) -> DataFrame:
    """Attribute each user to the channels of their first and latest sessions.

    Uses min and max instead of a sort, so a heavily skewed user's rows are partially aggregated
    before the shuffle.
    """
    spans = (
        _filter_valid_timestamps(timestamps)
        .groupBy("session_id")
        .agg(F.min("ts").alias("earliest"), F.max("ts").alias("latest"))
    )
    tiebreakers = ("session_id", isnull("channel").alias("unknown"), "channel")
    users = (
        join_per_key(stg_user_session_channel(channels), spans, ["session_id"])
        .groupBy("user_id")
        .agg(
            F.min(struct("earliest", *tiebreakers)).alias("first"),
            F.max(struct("latest", *tiebreakers)).alias("last"),
            count_distinct("session_id").alias("sessions"),
        )
    )
    return users.selectExpr(
        "user_id",
        "first.earliest AS first_ts",
        "first.channel AS first_channel",
        "last.latest AS last_ts",
        "last.channel AS last_channel",
        "sessions",
    )
