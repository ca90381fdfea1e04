"""Collect row metrics from Spark's status store for jobs run inside a ``with`` block."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class RowMetrics:
    """Counts of rows read from files, shuffled, and written to tables."""

    read: int = 0
    shuffled: int = 0
    written: int = 0


@contextmanager
def work_of(spark: SparkSession) -> Iterator[RowMetrics]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    metrics = RowMetrics()
    sc.setJobGroup(job_group_id, "measured")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage in map(
        status_store.lastStageAttempt, filter(tracker.getStageInfo, stage_ids)
    ):
        metrics.read += stage.inputRecords()
        metrics.shuffled += stage.shuffleWriteRecords()
        metrics.written += stage.outputRecords()
