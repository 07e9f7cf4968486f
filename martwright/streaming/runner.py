"""Write a stream to a warehouse with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.operators.columns import Schema
from martwright.session import overriding
from martwright.sinks.warehouse import Load, Warehouse


def read_parquet_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in a directory, oldest first, with an explicit schema."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(schema).options(**options).parquet(path)


def make_append_handler(table: str) -> Callable[[DataFrame, Load], object]:
    """Return a handler that appends each micro-batch to ``table``."""
    return lambda batch, load: load.append(table, batch)


def _get_last_batch_id(warehouse: Warehouse, stream_name: str) -> int:
    prefix = f"{stream_name}-batch-"
    return next(
        (
            int(label.removeprefix(prefix))
            for label in warehouse.labels()
            if label.startswith(prefix)
        ),
        -1,
    )


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[DataFrame, Load], object],
    every: str | None = None,
    spark_conf: Mapping[str, object] | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run a streaming query in which ``process_batch`` writes each micro-batch in a separate load.

    A batch's table changes are committed together under its batch ID, which is used to skip batches that
    Spark replays after a restart. If ``every`` is a trigger interval, such as ``"1 minute"``, the query
    keeps running; otherwise it processes the available data and terminates before this function returns.
    ``spark_conf`` overrides session settings for this stream only. A batch produced by a stateful operator
    must be consumed fully, and only once.
    """
    checkpoint_dir = f"{warehouse.root}/_streams/{stream_name}"
    if (
        not warehouse.files.names(checkpoint_dir)
        and _get_last_batch_id(warehouse, stream_name) >= 0
    ):
        raise RuntimeError(
            f"{checkpoint_dir} is gone; new batches would be mistaken for replays and skipped"
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= _get_last_batch_id(warehouse, stream_name):
            # Upstream stateful operators commit their state only if their output is consumed.
            batch.write.format("noop").mode("append").save()
            return
        with warehouse.load(f"{stream_name}-batch-{batch_id}") as load:
            process_batch(batch, load)

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with overriding(stream.sparkSession, spark_conf or {}):
        query = writer.start(checkpointLocation=checkpoint_dir)
    if every is None:
        query.awaitTermination()
    return query
