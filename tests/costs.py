"""Capture Spark read, shuffle and write metrics for a block of code using a dedicated event log."""

from __future__ import annotations

import json
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}
# Vectored reads are missing from task byte counts, and a large read-ahead buffer would inflate the counts.
READ_METRICS_CONF = {
    "parquet.hadoop.vectored.io.enabled": False,
    "io.file.buffer.size": 4096,
    "fs.file.impl.disable.cache": True,
}


@dataclass
class TaskMetrics:
    """Metrics for all finished tasks."""

    tasks: list[dict] = field(default_factory=list)

    def _per_task(self, group: str, metric: str) -> list[int]:
        return [task[f"{group} Metrics"][metric] for task in self.tasks]

    @property
    def reads(self) -> list[int]:
        """Number of rows each task read from files or the cache."""
        return self._per_task("Input", "Records Read")

    @property
    def bytes_read(self) -> int:
        return sum(self._per_task("Input", "Bytes Read"))

    @property
    def rows_shuffled(self) -> int:
        return sum(self._per_task("Shuffle Write", "Shuffle Records Written"))

    @property
    def largest_task(self) -> int:
        """Maximum number of rows read by a single task, including shuffle reads."""
        return max(
            map(
                sum,
                zip(self.reads, self._per_task("Shuffle Read", "Total Records Read")),
            )
        )


@contextmanager
def measured(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Record task metrics for the enclosed block. The yielded object is populated on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = TaskMetrics()
    log_conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with tempfile.TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "events").open() as log_file:
            task_end_events = (
                json.loads(line)
                for line in log_file
                if line.startswith('{"Event":"SparkListenerTaskEnd"')
            )
            metrics.tasks += [
                event["Task Metrics"]
                for event in task_end_events
                if "Task Metrics" in event
            ]


def get_file_scans(df: DataFrame) -> list[tuple[str, bool]]:
    """Return the description of each Parquet scan in the physical plan and whether it feeds a shuffle."""

    def find_scans(node, is_shuffled: bool) -> Iterator[tuple[str, bool]]:
        if node.nodeName().startswith("Scan parquet"):
            yield node.simpleString(100), is_shuffled
        for i in range(node.children().size()):
            yield from find_scans(
                node.children().apply(i), is_shuffled or node.nodeName() == "Exchange"
            )

    plan = df._jdf.queryExecution().executedPlan()
    return list(
        find_scans(
            plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan,
            False,
        )
    )
