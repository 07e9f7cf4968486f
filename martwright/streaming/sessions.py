"""Streaming jobs for web sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from martwright.functions.dates import hour_start
from martwright.jobs.sessions import create_raw_tables
from martwright.operators.columns import union_by_name
from martwright.operators.ordering import preceding_rows_window
from martwright.session import cached
from martwright.sinks.change_log import ChangeLog
from martwright.sinks.tables import create_table_if_absent
from martwright.sinks.warehouse import Load, Warehouse
from martwright.sources import session_files
from martwright.streaming.runner import run_stream
from martwright.streaming.state import (
    ONE_DAY,
    event_time,
    preaggregate_max,
    state_settings,
)

QUARANTINE = "session_lines_quarantined"
HOURLY_COUNTS = "session_hourly_counts"
LATE_ROWS = "session_late_rows"


def load_session_files(
    scanned: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append valid lines from landing files to the raw tables, and quarantine invalid lines.

    ``scanned`` is the output of ``stream_landing``.
    """
    create_raw_tables(warehouse)

    def process_batch(batch: DataFrame, load: Load) -> None:
        with session_files.parsed_files(batch) as parsed:
            invalid = session_files.bad_lines(parsed).select(
                *session_files.FILE_KEY, "line_text", "violations"
            )
            load.write_all(
                append={
                    **session_files.split_into_raw_tables(parsed),
                    QUARANTINE: invalid,
                }
            )

    return run_stream(scanned, warehouse, "session-files", process_batch, every)


def _find_new_sessions_and_late_rows(
    timestamps: DataFrame, late_after_days: int
) -> DataFrame:
    """Return one ``hour_start`` row per distinct session and hour, plus the late rows unchanged.

    A session stays in state until its day's lateness cutoff. One future-dated row could advance that watermark
    too far, but Spark uses the minimum of the two watermarks, and the other is based on the load date.
    """
    time_cols = {
        "arrival": event_time("load_date"),
        "closes": event_time(col("ts").cast("date"), late_after_days),
    }
    events = timestamps.filter(isnotnull("session_id") & isnotnull("ts")).withColumns(
        time_cols
    )
    late = events.withWatermark("arrival", ONE_DAY).filter("arrival > closes")
    on_time = events.withWatermark("closes", ONE_DAY).filter("arrival <= closes")
    new_sessions = on_time.select(
        hour_start(col("ts")).alias("hour_start"), "session_id", "closes"
    ).dropDuplicates()
    return union_by_name(
        [new_sessions.select("hour_start"), late.select(timestamps.columns)]
    )


def count_sessions_hourly(
    timestamps: DataFrame,
    warehouse: Warehouse,
    late_after_days: int = 3,
    state_partitions: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain exact counts of distinct sessions per hour, routing late-arriving rows to ``LATE_ROWS``.

    Loads must arrive in date order, because session IDs are retained only for hours that are still open.
    """
    create_table_if_absent(
        warehouse, HOURLY_COUNTS, "hour_start timestamp_ntz, sessions bigint"
    )

    def process_batch(batch: DataFrame, load: Load) -> None:
        with cached(batch):
            increments = batch.filter(isnotnull("hour_start")).select(
                "hour_start", lit(1).alias("sessions")
            )
            counts = (
                union_by_name([increments, warehouse.read(HOURLY_COUNTS)])
                .groupBy("hour_start")
                .sum("sessions")
            )
            late = batch.filter(isnull("hour_start")).drop("hour_start")
            load.write_all(
                {HOURLY_COUNTS: counts.toDF(*increments.columns)}, {LATE_ROWS: late}
            )

    spark_conf = state_settings(warehouse.spark, state_partitions)
    return run_stream(
        _find_new_sessions_and_late_rows(timestamps, late_after_days),
        warehouse,
        HOURLY_COUNTS,
        process_batch,
        every,
        spark_conf,
    )


def session_time_history(warehouse: Warehouse) -> ChangeLog:
    """Return the ``track_session_times`` history: one version per session and load that advanced its timestamp."""
    schema = "session_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, load_date date"
    return ChangeLog(warehouse, "session_time_history", schema, ["session_id"])


def _build_versions(sessions: DataFrame) -> DataFrame:
    """Build all SCD Type 2 versions of the given sessions from their ``sightings`` column."""
    observations = sessions.select("session_id", inline("sightings"))
    per_load = observations.groupBy("session_id", "load_date").agg(
        F.max("ts").alias("valid_from")
    )
    prev_max = F.max("valid_from").over(
        preceding_rows_window(["session_id"], ["load_date"])
    )
    versions = per_load.withColumn("record", prev_max).filter(
        "record IS NULL OR valid_from > record"
    )
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("session_id").orderBy("load_date")
    )
    return versions.withColumn("valid_to", next_valid_from)


def track_session_times(
    timestamps: DataFrame,
    warehouse: Warehouse,
    state_partitions: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Keep a type-2 history of session times: a later load with a strictly later time starts a version.

    Sessions are many and seldom come again, so the state of each is simply its few sightings. The versions of
    the sessions in a batch are worked out afresh from those, and take the place of their stored ones; loads that
    are split over batches, or come out of order, therefore end the same.
    """
    history = session_time_history(warehouse)
    events = timestamps.select("session_id", "load_date", "ts").dropna()
    observations = collect_set(struct("load_date", "ts")).alias("sightings")
    updated_sessions = (
        preaggregate_max(events, "ts").groupBy("session_id").agg(observations)
    )

    def process_batch(batch: DataFrame, load: Load) -> None:
        history.append(load, _build_versions(batch))

    spark_conf = state_settings(warehouse.spark, state_partitions)
    return run_stream(
        updated_sessions,
        warehouse,
        history.name,
        process_batch,
        every,
        spark_conf,
        output_mode="update",
    )
