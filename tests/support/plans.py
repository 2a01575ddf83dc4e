"""Helpers to inspect a job's shuffles and stage metrics."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def get_shuffle_columns(df: DataFrame) -> list[set[str]]:
    """Return the column names of each shuffle exchange in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan()
    stack = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    shuffle_columns = []
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            shuffle_columns.append(set(node.schema().fieldNames()))
    return shuffle_columns


@contextmanager
def shuffles_of_writes() -> Iterator[list[set[str]]]:
    """Capture :func:`get_shuffle_columns` for every DataFrame written inside the ``with`` block."""
    shuffle_columns = []

    def record_shuffles(write):
        def wrapper(writer, *args, **kwargs):
            shuffle_columns.extend(get_shuffle_columns(writer._df))
            return write(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for method in ("save", "parquet", "csv"):
            patch.setattr(
                DataFrameWriter,
                method,
                record_shuffles(getattr(DataFrameWriter, method)),
            )
        yield shuffle_columns


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[list[JavaObject]]:
    """Capture metrics for the stages run inside the ``with`` block. The yielded list is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stage_metrics = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stage_metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    stage_metrics.extend(
        map(
            sc._jsc.sc().statusStore().lastStageAttempt,
            filter(tracker.getStageInfo, stage_ids),
        )
    )
