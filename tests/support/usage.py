"""Collect task metrics from Spark's status store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

_JOB_GROUP_KEY = "spark.jobGroup.id"


@dataclass
class TaskMetrics:
    """Total shuffle records written, plus the maximum input records and result size per task."""

    shuffled_rows: int = 0
    most_rows_read: int = 0
    most_bytes_returned: int = 0


@contextmanager
def measuring(spark: SparkSession) -> Iterator[TaskMetrics]:
    """Yield task metrics for the jobs run in a ``with`` block, populated when the block exits."""
    sc = spark.sparkContext
    group_id = uuid4().hex
    summary = TaskMetrics()
    sc.setLocalProperty(_JOB_GROUP_KEY, group_id)
    try:
        yield summary
    finally:
        sc.setLocalProperty(_JOB_GROUP_KEY, None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = store.taskList(stage_id, 0, 10_000)
        for metrics in (tasks.apply(i).taskMetrics() for i in range(tasks.size())):
            if metrics.isDefined():
                summary.shuffled_rows += (
                    metrics.get().shuffleWriteMetrics().recordsWritten()
                )
                records_read = metrics.get().inputMetrics().recordsRead()
                summary.most_rows_read = max(summary.most_rows_read, records_read)
                result_size = metrics.get().resultSize()
                summary.most_bytes_returned = max(
                    summary.most_bytes_returned, result_size
                )
