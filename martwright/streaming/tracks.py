"""Streaming change detection for track popularity."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    date_from_unix_date,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from martwright.sinks.change_log import ChangeLog
from martwright.sinks.warehouse import Load, Warehouse
from martwright.streaming.backfill import backfill
from martwright.streaming.runner import run_stream
from martwright.streaming.state import (
    pin_initial_value,
    preaggregate_max,
    state_partitions_for,
    state_settings,
)

_EVENT = (
    "track_id string, changed_on date, old_popularity bigint, new_popularity bigint"
)
# Per-track state: the latest load date in days since the epoch, and the popularity before and in that load.
_READING = "track_id string, day int, old_popularity bigint, new_popularity bigint"
# Accessing one state key costs about as much as processing several hundred readings.
_TRACKS_PER_GROUP = 1_024


def _event_log(warehouse: Warehouse) -> ChangeLog:
    return ChangeLog(
        warehouse, "track_popularity_events", _EVENT, ["track_id", "changed_on"]
    )


def popularity_changes(warehouse: Warehouse) -> DataFrame:
    """Return the change events that ``watch_popularity`` has published so far."""
    return _event_log(warehouse).read().where("old_popularity <> new_popularity")


def _update_track_state(
    _: tuple, arrived: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a track group's state and emit change events. An event with equal values retracts an earlier one."""
    daily_max = {}
    for pdf in arrived:
        for track_id, day, value in zip(
            *(pdf[name].tolist() for name in ("track_id", "day", "value"))
        ):
            daily_max[track_id, day] = max(value, daily_max.get((track_id, day), value))
    readings = {
        reading[0]: tuple(reading) for reading in (state.get[0] if state.exists else [])
    }
    events = []
    for (track_id, day), value in sorted(daily_max.items()):
        _, last_day, last_baseline, last_value = readings.get(
            track_id, (track_id, day - 1, None, None)
        )
        if day > last_day or (day == last_day and value > last_value):
            baseline = last_value if day > last_day else last_baseline
            readings[track_id] = track_id, day, baseline, value
            if baseline is not None and value != last_value:
                events.append(readings[track_id])
    state.update((list(readings.values()),))
    if events:
        yield pd.DataFrame(
            events, columns=["track_id", "day", "old_popularity", "new_popularity"]
        )


def watch_popularity(
    tracks: DataFrame,
    warehouse: Warehouse,
    state_partitions: int | None = None,
    groups: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Publish an event whenever a track's popularity differs from its value in the last load that contained it.

    A track's popularity in a load is its maximum in that load. If a load spans several batches, a later batch can
    raise that maximum; the load's event is then updated, or retracted if there is no net change.
    State holds only three numbers per track, so rows older than the track's latest load are ignored.

    By default each track is its own state key. When batches contain most tracks, it is much faster to hash them into
    ``groups`` buckets with one key each. Like ``state_partitions``, this value is fixed on the first run.
    """
    event_log = _event_log(warehouse)
    valid = tracks.dropna(subset=["track_id", "track_popularity", "ingestion_date"])
    observations = valid.selectExpr(
        "track_id", "unix_date(ingestion_date) AS day", "track_popularity AS value"
    )
    groups = pin_initial_value(warehouse, f"{event_log.name}_groups", groups)
    state_key = pmod(xxhash64("track_id"), lit(groups)) if groups else col("track_id")
    keyed = preaggregate_max(observations, "value").withColumn("key", state_key)
    state_schema = f"readings array<struct<{_READING}>>"
    changes = keyed.groupBy("key").applyInPandasWithState(
        _update_track_state,
        _READING,
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )

    def process_batch(batch: DataFrame, load: Load) -> None:
        event_log.append(
            load, batch.withColumn("changed_on", date_from_unix_date("day"))
        )

    return run_stream(
        changes,
        warehouse,
        event_log.name,
        process_batch,
        every,
        state_settings(warehouse.spark, state_partitions),
    )


def backfill_popularity_changes(
    tracks: DataFrame, warehouse: Warehouse, rows_per_batch: int | None = None
) -> None:
    """Backfill popularity changes from historical loads, also using them to size the state."""
    num_groups = (
        tracks.agg(approx_count_distinct("track_id")).first()[0] // _TRACKS_PER_GROUP
        + 1
    )
    job = partial(
        watch_popularity,
        warehouse=warehouse,
        state_partitions=state_partitions_for(tracks),
        groups=num_groups,
    )
    backfill(job, [tracks], "ingestion_date", rows_per_batch)
