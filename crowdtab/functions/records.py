"""Derived record columns shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def volunteer_key() -> Column:
    """Return the volunteer key: ``u:<user_id>``, falling back to ``ip:<user_ip>``, or null if both are null."""
    return F.coalesce(
        F.concat(F.lit("u:"), F.col("user_id").cast("string")),
        F.concat(F.lit("ip:"), "user_ip"),
    )


def first_subject_id() -> Column:
    """Return the record's first subject ID, or null if it is missing or empty."""
    return F.nullif(F.get("subject_ids", 0), F.lit(""))


def is_gold() -> Column:
    """Return whether the record is a gold-standard answer; never null."""
    return F.col("gold_standard").eqNullSafe(True)


def viewport_size(dimension: str) -> Column:
    """Return the ``height`` or ``width`` of the browser viewport."""
    return F.col("viewport")[dimension]


def image_size(key: str) -> Column:
    """Return a dimension, such as ``naturalWidth``, of the first non-null frame, with no fallback to later frames."""
    return F.get(F.array_compact("subject_dimensions"), 0)[key]


def comparable_annotations() -> Column:
    """Return the record's annotations with maps converted to sorted entry arrays, so that Spark can compare them."""

    def make_comparable(annotation: Column) -> Column:
        answers, filters = (
            F.sort_array(F.map_entries(annotation[name]))
            for name in ("answers", "filters")
        )
        return annotation.withField("answers", answers).withField("filters", filters)

    return F.transform("annotations", make_comparable)
