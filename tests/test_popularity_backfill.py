"""The popularity change backfill uses few state keys, which limits calls into Python."""

from martwright.streaming import tracks
from tests.compare import collect_rows


def test_backfill_groups_many_tracks_per_state_key(spark, warehouse, monkeypatch):
    original_watch = tracks.watch_popularity
    queries = []
    monkeypatch.setattr(
        tracks,
        "watch_popularity",
        lambda *args, **kwargs: queries.append(original_watch(*args, **kwargs)),
    )
    columns = "string(id % 10000) track_id", "id DIV 10000 track_popularity"
    loads = spark.range(20_000).selectExpr(
        *columns, "DATE '2025-05-01' + int(id / 10000) ingestion_date"
    )
    tracks.backfill_popularity_changes(loads, warehouse, rows_per_batch=7_000)
    assert (
        max(query.lastProgress.stateOperators[0].numRowsUpdated for query in queries)
        < 20
    )
    changes = (
        tracks.popularity_changes(warehouse)
        .groupBy("old_popularity", "new_popularity")
        .count()
    )
    assert collect_rows(changes) == [(0, 1, 10_000)]
