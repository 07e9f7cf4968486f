"""Web session pipeline: load delivered files, build a validated summary and track its history.

The raw tables and the summaries share the same bucketing by session, so each row is shuffled only once, when it
is loaded. Jobs that take the raw tables as arguments also accept plain DataFrames, for externally stored tables.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit

from martwright.models.sessions import (
    SUMMARY_COLUMNS,
    SUMMARY_TESTS,
    session_summary_with_counts,
    filter_loaded_through,
    join_new_session_pairs,
    pairs_with_recent,
    session_arrivals,
    session_summary,
    weighted_summary_for_key,
)
from martwright.operators.incremental import distinct_dates
from martwright.operators.quality import check_unique, run_checks
from martwright.operators.snapshots import scd2_initial, split_by_key_validity
from martwright.session import cached
from martwright.sinks.bucketed import BucketedTable, apply_by_key
from martwright.sinks.compaction import compact_small_loads
from martwright.sinks.files import FileStore
from martwright.sinks.histories import merge_history
from martwright.sinks.layouts import Buckets
from martwright.sinks.tables import (
    DuplicateKeyError,
    lay_out_table,
    materialize_table,
    publish_preaggregated,
    require_unique,
)
from martwright.sinks.warehouse import Load, Warehouse, load_number, run_label
from martwright.sources import session_files
from martwright.sources.session_files import (
    CHANNEL_FILES,
    FILE_KEY,
    FILE_KINDS,
    FILE_SCHEMA,
)

log = logging.getLogger(__name__)

SUMMARY = "session_summary"
SUMMARY_MODEL = "session_summary_model"
HISTORY = "session_history"
HISTORY_REJECTS = "session_history_rejects"
LOADED_FILES = "session_files_loaded"
REFUSED_LINES = "session_lines_refused"
STRAY_FILES = "session_files_stray"
TESTS = "session_tests"
GROWING_SUMMARY = "session_summary_growing"

# Spark session config that overrides the bucket count. When the count changes, the next nightly run rebuckets the tables.
BUCKETS_SETTING = "spark.martwright.sessions.buckets"
BUCKET_ROWS = 20_000_000

RawTable = BucketedTable | DataFrame

_BEFORE_ANY_LOAD = date(1900, 1, 1)
# Completion marker, published by each load that brings the summary fully up to date.
_COMPLETE = f"{SUMMARY}_complete"


@dataclass(frozen=True)
class DeliveryReport:
    """Result of a load: loaded deliveries, bad line counts per rejected delivery, and the unrecognized file count."""

    loaded: list[date] = field(default_factory=list)
    refused: dict[date, int] = field(default_factory=dict)
    stray_files: int = 0


@dataclass(frozen=True)
class NightlyLoadReport:
    """Validation results for a nightly run's two files, and whether the summary passed its tests."""

    bad_lines: int
    missing_files: list[str]
    unknown_files: list[str]
    snapshot_taken: bool

    @property
    def loaded(self) -> bool:
        """Whether the files were loaded into the raw tables."""
        return not (self.bad_lines or self.missing_files or self.unknown_files)


@dataclass(frozen=True)
class IngestReport:
    """Result of an ingest: deliveries, dates whose summary was rejected, and the first duplicate session ID."""

    deliveries: DeliveryReport
    refused_summaries: list[date]
    repeated_session: str | None


def session_buckets(warehouse: Warehouse, dated_by: str | None = None) -> Buckets:
    """Return the session tables' bucket layout: one bucket per core initially, quadrupled whenever they fill up."""
    if configured_buckets := warehouse.spark.conf.get(BUCKETS_SETTING, None):
        return Buckets("session_id", int(configured_buckets), dated_by)
    num_buckets = warehouse.spark.sparkContext.defaultParallelism
    row_count = 0
    if (
        latest_part := warehouse.newest_part(CHANNEL_FILES.table)
    ) and latest_part.layout:
        num_buckets = latest_part.layout.count
        row_count = latest_part.rows_before + latest_part.rows
    elif latest_part:
        row_count = warehouse.read(CHANNEL_FILES.table).count()
    while row_count > num_buckets * BUCKET_ROWS:
        num_buckets *= 4
    return Buckets("session_id", num_buckets, dated_by)


def create_raw_tables(warehouse: Warehouse) -> None:
    """Ensure that both raw tables exist and share the same bucket layout."""
    layout = session_buckets(warehouse, "load_date")
    for kind in FILE_KINDS:
        lay_out_table(warehouse, kind.table, kind.schema, layout)


def raw_tables(warehouse: Warehouse, load: Load | None = None) -> list[BucketedTable]:
    """Return the raw channel and timestamp tables, including the writes staged in ``load`` if given."""
    return [BucketedTable.stored(warehouse, kind.table, load) for kind in FILE_KINDS]


def _load_files(
    landing: str, files: DataFrame, days: list[date], warehouse: Warehouse
) -> dict[date, int]:
    """Load the valid deliveries in ``files`` and return the bad line count of each rejected delivery."""
    scanned = session_files.scan_deliveries(warehouse.spark, landing, days)
    with session_files.parsed_files(scanned) as delivered, warehouse.load(
        "deliveries"
    ) as load:
        parsed = delivered.join(files, list(FILE_KEY), "left_semi")
        bad_lines = session_files.bad_lines(parsed).select(
            *FILE_KEY, "line_text", "violations"
        )
        rejected = dict(
            load.replace(REFUSED_LINES, bad_lines)
            .groupBy("delivery_date")
            .count()
            .collect()
        )
        is_valid = ~col("delivery_date").isin(list(rejected))
        load.write_all(
            append={
                **session_files.split_into_raw_tables(parsed.filter(is_valid)),
                LOADED_FILES: files.filter(is_valid),
            }
        )
    return rejected


def load_deliveries(landing: str, warehouse: Warehouse) -> DeliveryReport:
    """Append new files from the landing directory to the two raw tables.

    A delivery with any bad line is rejected entirely; its bad lines are recorded in a table, and it is
    retried on the next run. Both raw tables and the loaded-files log are updated atomically, so no file is
    ever loaded twice. Fully loaded deliveries are not read again. Files outside the expected directory
    layout, or of an unknown kind, are never loaded; they are recorded in a table on every run that finds them.
    """
    create_raw_tables(warehouse)
    landed = session_files.list_landing(warehouse.spark, landing)
    loaded = warehouse.read(LOADED_FILES, if_absent=FILE_SCHEMA)
    with cached(landed.join(loaded, list(FILE_KEY), "left_anti")) as unloaded:
        pending = unloaded.filter(isnull("stray")).drop("stray")
        unrecognized = unloaded.select("stray").dropna()
        if (unrecognized_count := unrecognized.count()) or warehouse.exists(
            STRAY_FILES
        ):
            materialize_table(warehouse, STRAY_FILES, unrecognized.toDF("path"))
        delivery_dates = distinct_dates(pending, "delivery_date")
        rejected = (
            _load_files(landing, pending, delivery_dates, warehouse)
            if delivery_dates
            else {}
        )
    for day, count in sorted(rejected.items()):
        log.warning("the delivery of %s was refused for %d bad lines", day, count)
    if unrecognized_count:
        log.warning(
            "%d files are misplaced or of an unknown kind; see %s",
            unrecognized_count,
            STRAY_FILES,
        )
    return DeliveryReport(
        [day for day in delivery_dates if day not in rejected],
        rejected,
        unrecognized_count,
    )


def _filter_raw_as_of(run_date: date, *raw_dfs: DataFrame) -> list[DataFrame]:
    return [filter_loaded_through(df, run_date) for df in raw_dfs]


def publish_summary(
    channels: DataFrame,
    timestamps: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    table: str = SUMMARY,
    key: str = "session_id",
) -> DuplicateKeyError | None:
    """Rebuild the summary in staging from the rows loaded through ``run_date``, and publish it if its key is unique.

    A duplicate key error, with the most frequent key, is logged and returned; the live table is then left unchanged.
    """
    weighted_summary = weighted_summary_for_key(
        key, *_filter_raw_as_of(run_date, channels, timestamps)
    )
    dated_summary = weighted_summary.withColumn("published_on", lit(run_date))
    try:
        publish_preaggregated(
            warehouse, table, dated_summary, key, run_label(table, run_date)
        )
    except DuplicateKeyError as error:
        log.warning("%s", error)
        return error
    return None


def _get_summary_watermark(warehouse: Warehouse) -> int:
    """Return the last load number the summary fully covers, or 0 if it or a raw table has been replaced since."""
    if not warehouse.exists(_COMPLETE):
        return 0
    watermark = load_number(warehouse.folder(_COMPLETE))
    tables = [SUMMARY, *(kind.table for kind in FILE_KINDS)]
    return (
        watermark
        if all(
            load_number(warehouse.folders(table)[0]) <= watermark for table in tables
        )
        else 0
    )


def compact_session_tables(warehouse: Warehouse) -> dict[str, int]:
    """Compact small files in the raw tables and the summary, so that runs open few files as loads accumulate."""
    return compact_small_loads(
        warehouse,
        [SUMMARY, *(kind.table for kind in FILE_KINDS)],
        _get_summary_watermark(warehouse),
    )


def get_pending_sessions(warehouse: Warehouse) -> DataFrame:
    """Return ``session_arrivals`` for sessions loaded after the summary watermark, with an ``is_live`` flag."""
    raw = raw_tables(warehouse)
    watermark = _get_summary_watermark(warehouse)
    if not watermark:
        return apply_by_key(session_arrivals, *raw).withColumn("is_live", lit(False))

    def flag_live_sessions(
        channels: DataFrame, timestamps: DataFrame, summary: DataFrame
    ) -> DataFrame:
        live = summary.select("session_id", lit(True).alias("is_live"))
        return (
            session_arrivals(channels, timestamps)
            .join(live, "session_id", "left")
            .fillna({"is_live": False})
        )

    recent = [table.after_load(watermark) for table in raw]
    stored = [*raw, BucketedTable.stored(warehouse, SUMMARY)]
    return apply_by_key(
        flag_live_sessions, *(table.with_keys_of(*recent) for table in stored)
    )


def write_summary(
    load: Load,
    arrivals: DataFrame,
    append: bool = False,
    is_complete: bool = True,
    layout: Buckets | None = None,
) -> None:
    """Stage sessions to overwrite or append to the summary, and check key uniqueness before ``load`` is published.

    ``published_on`` is the date a row became complete. ``layout`` is the ``session_buckets`` result, if already known.
    """
    rows = arrivals.select(*SUMMARY_COLUMNS, col("complete_from").alias("published_on"))
    if append:
        staged = load.append(SUMMARY, rows)
    else:
        staged = load.replace(
            SUMMARY,
            rows,
            layout=layout or session_buckets(load.warehouse),
            unique_keys=True,
        )
    require_unique(SUMMARY, staged, "session_id")
    if is_complete:
        load.warehouse.files.write(f"{load.folder(_COMPLETE)}/complete")


def _get_load_dates(warehouse: Warehouse) -> list[date]:
    """Return the sorted dates of loaded deliveries and of loads written by other jobs."""
    delivery_dates = distinct_dates(
        warehouse.read(LOADED_FILES, if_absent=FILE_SCHEMA), "delivery_date"
    )
    part_max_dates = (
        part.last_day for table in raw_tables(warehouse) for part in table.parts
    )
    return sorted(
        {*delivery_dates, *map(date.fromisoformat, filter(None, part_max_dates))}
    )


def session_ingest(landing: str, warehouse: Warehouse) -> IngestReport:
    """Load all pending deliveries, and publish the summary as of the latest date without duplicate sessions.

    The raw tables are append-only, so a session duplicated in one summary is duplicated in every later one, until
    ``repair_session_keys`` is run. Publishing the last date before the first duplicate yields the same live table
    as processing each date in order. Only newly delivered sessions can become complete or duplicated, so only
    those are joined and tested, and their rows are appended to the live table.
    """
    compact_session_tables(warehouse)
    deliveries = load_deliveries(landing, warehouse)
    load_dates = _get_load_dates(warehouse)
    is_incremental = _get_summary_watermark(warehouse) > 0
    with cached(get_pending_sessions(warehouse)) as arrivals:
        duplicate = (
            arrivals.filter(isnotnull("repeats_from"))
            .orderBy("repeats_from", "session_id")
            .first()
        )
        rejected_dates = [
            day for day in load_dates if duplicate and day >= duplicate.repeats_from
        ]
        last_valid_date = max(
            (day for day in load_dates if day not in rejected_dates),
            default=_BEFORE_ANY_LOAD,
        )
        label = run_label(SUMMARY, last_valid_date)
        if not (rejected_dates and warehouse.has_reached(label)):
            new_sessions = arrivals.filter(
                ~col("is_live") & (col("complete_from") <= lit(last_valid_date))
            )
            with warehouse.load(label) as load:
                write_summary(
                    load, new_sessions, is_incremental, is_complete=not rejected_dates
                )
    if duplicate:
        log.warning(
            "summaries from %s on were refused: session %r repeats",
            duplicate.repeats_from,
            duplicate.session_id,
        )
    return IngestReport(deliveries, rejected_dates, duplicate and duplicate.session_id)


def start_session_history(
    channels: DataFrame, timestamps: DataFrame, warehouse: Warehouse
) -> dict[str, int]:
    """Write the initial SCD2 snapshot of the summary and return the row count written per table.

    Sessions that would be duplicated in the summary are excluded and recorded in a rejects table.
    """
    if warehouse.exists(HISTORY):
        raise FileExistsError(f"{HISTORY} has already been started in {warehouse.root}")
    with cached(
        session_summary_with_counts(channels, timestamps)
    ) as summary, warehouse.load(HISTORY) as load:
        valid, rejected = split_by_key_validity(summary, "session_id")
        load.write_all(
            {
                HISTORY: scd2_initial(valid, "session_id", "ts"),
                HISTORY_REJECTS: rejected,
            }
        )
    return load.row_counts


def build_test_snapshot(
    channels: RawTable, timestamps: RawTable, warehouse: Warehouse, run_ts: date
) -> bool:
    """Build and test the summary, then merge it into its history; return whether the tests passed.

    The summary is stored even if a test fails, so it uses a different name from the table with enforced key
    uniqueness. A failure blocks the merge. Sessions no longer in the summary are closed at ``run_ts``.
    """
    joined = apply_by_key(
        lambda *raw_dfs: session_summary(*_filter_raw_as_of(run_ts, *raw_dfs)),
        channels,
        timestamps,
    )
    with warehouse.load(SUMMARY_MODEL) as load:
        summary = load.replace(SUMMARY_MODEL, joined)
        test_results = load.replace(
            TESTS, run_checks({SUMMARY: summary}, SUMMARY_TESTS)
        )
    failed_tests = test_results.filter("should_error").collect()
    for test in failed_tests:
        log.warning(
            "%s of %s has %d failures, so no snapshot was taken",
            test.test,
            test.column_name,
            test.failures,
        )
    label = run_label("session-snapshot", run_ts)
    if not failed_tests and not warehouse.has_reached(label):
        with warehouse.load(label) as load:
            merge_history(load, HISTORY, summary, "session_id", "ts", deleted_at=run_ts)
    return not failed_tests


def _load_plain_files(
    folder: str, names: list[str], warehouse: Warehouse, run_ts: date, is_complete: bool
) -> int:
    """Record the files' bad lines and return their count; load the files if there are none and ``is_complete``."""
    scanned = session_files.scan_plain_files(warehouse.spark, folder, names)
    with session_files.parsed_files(scanned, plain=True) as lines:
        parsed = lines.withColumn(
            "delivery_date", lit(date(run_ts.year, run_ts.month, run_ts.day))
        )
        bad_lines = session_files.bad_lines(parsed).select(
            "delivery_date", "file_name", "line_text", "violations"
        )
        bad_line_count = materialize_table(warehouse, REFUSED_LINES, bad_lines).count()
        if is_complete and not bad_line_count:
            with warehouse.load(run_label("plain-files", run_ts)) as load:
                load.write_all(append=session_files.split_into_raw_tables(parsed))
    return bad_line_count


def refresh_sessions(
    folder: str, warehouse: Warehouse, run_ts: date
) -> NightlyLoadReport:
    """Run the nightly pipeline: load the folder's two plain files, then build, test and snapshot the summary.

    File names are the same every night, so ``run_ts`` serves as the idempotency key. A bad line, a missing
    file or an unknown file causes both files to be rejected; the remaining steps still run.
    """
    create_raw_tables(warehouse)
    compact_session_tables(warehouse)
    bad_line_count, missing, unknown = 0, [], []
    if run_label("plain-files", run_ts) not in warehouse.labels():
        expected = {kind.plain_name for kind in FILE_KINDS}
        found = {
            name
            for name in FileStore(warehouse.spark, folder).names(folder)
            if not name.startswith((".", "_"))
        }
        missing = sorted(expected - found)
        unknown = sorted(found - expected)
        if present := sorted(found & expected):
            bad_line_count = _load_plain_files(
                folder, present, warehouse, run_ts, is_complete=found == expected
            )
        if bad_line_count or found != expected:
            log.warning(
                "%s was refused: %d bad lines, missing %s, unknown %s",
                folder,
                bad_line_count,
                missing,
                unknown,
            )
    return NightlyLoadReport(
        bad_line_count,
        missing,
        unknown,
        build_test_snapshot(*raw_tables(warehouse), warehouse, run_ts),
    )


def _build_watermark_row(warehouse: Warehouse, day: date, rows_added: int) -> DataFrame:
    columns = {
        "covered_through": lit(day),
        "rows_added": lit(rows_added).cast("bigint"),
    }
    return warehouse.spark.range(0, 1, 1, 1).withColumns(columns).drop("id")


def init_incremental_summary(
    rows: DataFrame,
    warehouse: Warehouse,
    watermark: date = _BEFORE_ANY_LOAD,
    table: str = GROWING_SUMMARY,
) -> None:
    """Initialize the table that ``extend_summary`` appends to, with rows covering the loads through ``watermark``."""
    if warehouse.exists(table):
        raise FileExistsError(f"{table} has already been started in {warehouse.root}")
    with warehouse.load(run_label(table, watermark)) as load:
        initial_rows = rows.select(
            *SUMMARY_COLUMNS, lit(None).cast("date").alias("added_on")
        )
        load.replace(table, initial_rows, layout=session_buckets(warehouse))
        load.replace(f"{table}_runs", _build_watermark_row(warehouse, watermark, 0))


def get_incremental_summary_rows(
    channels: RawTable, timestamps: RawTable, after: date, through: date
) -> DataFrame:
    """Return the summary rows completed by loads in the date range ``(after, through]``."""
    if isinstance(channels, DataFrame):
        return join_new_session_pairs(channels, timestamps, after, through)
    recent = (table.reaching_past(after).hashed() for table in (channels, timestamps))
    return apply_by_key(
        partial(pairs_with_recent, after=after, through=through),
        channels,
        timestamps,
        *recent,
    )


def extend_summary(
    channels: RawTable,
    timestamps: RawTable,
    warehouse: Warehouse,
    run_date: date,
    table: str = GROWING_SUMMARY,
) -> int:
    """Append the channel/timestamp pairs completed by loads since the watermark, and return their count.

    The table is append-only. ``<table>_runs`` logs each run's date and row count in the same commit, so a rerun
    or a failed run changes nothing. ``<table>_repeats`` records the sessions that a run left with duplicate rows.
    """
    watermark = warehouse.read(f"{table}_runs").agg(F.max("covered_through")).first()[0]
    if run_date <= watermark:
        return 0
    lay_out_table(warehouse, table, warehouse.schema(table), session_buckets(warehouse))
    compact_small_loads(warehouse, [table])
    new_rows = get_incremental_summary_rows(
        channels, timestamps, watermark, run_date
    ).withColumn("added_on", lit(run_date))
    with warehouse.load(run_label(table, run_date)) as load:
        load.append(table, new_rows)
        updated = BucketedTable.stored(warehouse, table, load)
        affected = updated.with_keys_of(updated.after_load(load.number - 1))
        duplicates = apply_by_key(
            partial(check_unique, column="session_id"), affected
        ).toDF("session_id", "n_records")
        watermark_row = _build_watermark_row(
            warehouse, run_date, load.row_counts[table]
        )
        reports = {
            f"{table}_runs": watermark_row,
            f"{table}_repeats": duplicates.withColumn("run_date", lit(run_date)),
        }
        load.write_all(append=reports)
    return load.row_counts[table]
