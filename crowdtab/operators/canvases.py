"""Drawn marks, keyed by the canvas they were drawn on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtab.operators.ballots import ITEM_KEYS, subject_records
from crowdtab.operators.normalize import Tables

# Marks can be compared if they were drawn for the same task on the same frame of a subject, with the same tool.
CANVAS_KEYS = (*ITEM_KEYS, "frame", "tool")


def subject_marks(tables: Tables) -> DataFrame:
    """Return each non-empty ``marking`` with its ``details``, ``CANVAS_KEYS``, record ``id`` and ``volunteer``."""
    marks = tables.annotations.select(
        "id", "task", "frame", "tool", "marking", "details"
    )
    records = subject_records(tables).select(
        "id", "workflow_id", "subject", "volunteer"
    )
    return records.join(marks.filter(F.array_size("marking") > 0), "id")


def count_per_canvas(marks: DataFrame, column: str, output_col: str) -> DataFrame:
    """Count the distinct values of ``column`` per canvas."""
    return marks.groupBy(*CANVAS_KEYS).agg(F.count_distinct(column).alias(output_col))
