"""Serialize warehouse rows as JSON messages; the inverse of ``decode``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdtab import schemas
from crowdtab.functions.expressions import all_of

_REQUIRED_FIELDS = (
    "id",
    "project_id",
    "workflow_id",
    "completed",
    "expert_classifier",
    "workflow_version",
    "user_ip",
)
_OPTIONAL_FIELDS = ("user_id", "user_group_id", "gold_standard")
_TIMESTAMP_FIELDS = ("created_at", "updated_at")
_INT32_RANGE = (-(2**31), 2**31 - 1)
_CANONICAL_ID_PATTERN = r"\A(0|[1-9][0-9]{0,17})\z"


def _to_json_object(*fields: Column | str) -> Column:
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def _all_not_null(*col_names: str) -> Column:
    return all_of(F.col(name).isNotNull() for name in col_names)


def encode_annotation() -> Column:
    """Encode an annotation row as a JSON entry; null unless it is a complete answer, survey choice or drawing."""
    cases = [
        (_all_not_null("value"), F.col("value")),
        (
            _all_not_null("choice", "answers", "filters"),
            F.struct("choice", "answers", "filters"),
        ),
        (
            _all_not_null("marking", "frame", "tool", "details"),
            F.array(_encode_drawing()),
        ),
    ]
    return F.coalesce(
        *(
            F.when(is_complete, _to_json_object("task", value.alias("value")))
            for is_complete, value in cases
        )
    )


def _encode_drawing() -> Column:
    def to_map_entry(key: Column, value: Column) -> Column:
        return F.struct(key.alias("key"), value.cast("variant").alias("value"))

    def encode_point(point: Column, index: Column) -> Column:
        return F.array(
            *(
                to_map_entry(F.concat(F.lit(axis), index.cast("string")), point[axis])
                for axis in "xy"
            )
        )

    fixed_entries = F.array(
        *(
            to_map_entry(F.lit(name), F.col(name))
            for name in ("tool", "frame", "details")
        )
    )
    return F.map_from_entries(
        F.concat(fixed_entries, F.flatten(F.transform("marking", encode_point)))
    )


def is_encodable() -> Column:
    """Return whether a classification row has all required message fields, with values that round-trip unchanged."""
    timestamps_in_range = all_of(
        F.unix_seconds(name).between(*_INT32_RANGE) for name in _TIMESTAMP_FIELDS
    )
    return (
        _all_not_null(*_REQUIRED_FIELDS)
        & timestamps_in_range
        & F.forall(
            "subject_ids", lambda subject_id: subject_id.rlike(_CANONICAL_ID_PATTERN)
        )
    )


def build_message_payload(entries: Column) -> Column:
    """Build a message from a row's classification and metadata columns and its array of JSON annotation ``entries``."""
    fields_json = _to_json_object(
        *_REQUIRED_FIELDS,
        *_OPTIONAL_FIELDS,
        *(F.unix_seconds(name).alias(name) for name in _TIMESTAMP_FIELDS),
        F.col("subject_ids").cast("array<bigint>").alias("subject_ids"),
        F.struct(*schemas.METADATA_FIELDS.names).alias("metadata"),
    )
    return F.concat(
        F.lit('{"annotations":['),
        F.concat_ws(",", entries),
        F.lit("],"),
        F.substr(fields_json, F.lit(2)),
    )
