"""Schemas for every table that the library reads or writes."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Merge ``base_schemas`` and then ``fields`` into an all-nullable schema. Duplicates keep their first position."""
    field_types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


STRINGS = ArrayType(STRING)
SIZES = MapType(STRING, INT)
POINTS = ArrayType(build_schema(x=DOUBLE, y=DOUBLE))

RECORD_KEYS = build_schema(id=LONG, project_id=LONG, workflow_id=LONG)

_RECORD_BASE_FIELDS = build_schema(
    id=LONG,
    project_id=LONG,
    user_id=LONG,
    workflow_id=LONG,
    updated_at=TIMESTAMP,
    created_at=TIMESTAMP,
    user_group_id=LONG,
    completed=BOOLEAN,
    gold_standard=BOOLEAN,
    expert_classifier=INT,
    workflow_version=STRING,
)

# Submission metadata reported by the volunteer's browser.
METADATA_FIELDS = build_schema(
    viewport=SIZES,
    started_at=STRING,
    finished_at=STRING,
    user_agent=STRING,
    utc_offset=STRING,
    user_language=STRING,
    subject_dimensions=ArrayType(SIZES),
)

# An answer sets value; a survey choice sets choice, answers and filters; a drawing mark sets the remaining fields.
ANNOTATION_FIELDS = build_schema(
    task=STRING,
    value=INT,
    choice=STRING,
    answers=MapType(STRING, STRINGS),
    filters=MapType(STRING, STRING),
    marking=POINTS,
    frame=INT,
    tool=INT,
    details=ArrayType(INT),
)

# Source database tables.
SOURCE_RECORDS = build_schema(
    _RECORD_BASE_FIELDS,
    subject_ids=STRING,
    metadata=STRING,
    annotations=STRING,
    user_ip=STRING,
)
WORKFLOWS = build_schema(
    id=LONG, project_id=LONG, primary_language=STRING, pairwise=BOOLEAN
)
WORKFLOW_CONTENTS = build_schema(
    id=LONG, workflow_id=LONG, language=STRING, strings=STRING
)

# Message log.
MESSAGE_POSITION = build_schema(topic=STRING, msg_partition=INT, msg_offset=LONG)
MESSAGES = build_schema(
    MESSAGE_POSITION, received_at=TIMESTAMP, msg_key=STRING, payload=STRING
)

# Warehouse tables.
CLASSIFICATIONS = build_schema(
    _RECORD_BASE_FIELDS, subject_ids=STRINGS, user_ip=STRING, answered_tasks=STRINGS
)
METADATA = build_schema(RECORD_KEYS, METADATA_FIELDS)
ANNOTATIONS = build_schema(RECORD_KEYS, ANNOTATION_FIELDS)

# A complete decoded record: the common schema for database and log input, from which the three tables are derived.
RECORDS = build_schema(
    CLASSIFICATIONS, METADATA_FIELDS, annotations=ArrayType(ANNOTATION_FIELDS)
)

# Requests from users to erase their identifying data.
ERASURE_REQUESTS = build_schema(id=LONG, user_id=LONG, requested_at=TIMESTAMP)

# Quarantined malformed input.
QUARANTINED_RECORDS = build_schema(
    RECORD_KEYS,
    metadata_fault=STRING,
    annotations_fault=STRING,
    first_bad_entry=INT,
    reason=STRING,
    metadata=STRING,
    annotations=STRING,
)
QUARANTINED_TEXTS = build_schema(WORKFLOW_CONTENTS, fault=STRING)
DEAD_LETTERS = build_schema(
    MESSAGE_POSITION, received_at=TIMESTAMP, fault=STRING, payload=STRING
)
SALVAGE_REPORTS = build_schema(
    RECORD_KEYS,
    salvaged=BOOLEAN,
    dropped_entries=ArrayType(INT),
    dropped_fields=STRINGS,
)

# Load audit tables: the results of all-or-nothing loads, and the messages that became a record's current version.
LOAD_RESULTS = build_schema(
    project_id=LONG,
    records=LONG,
    malformed=LONG,
    first_malformed_id=LONG,
    published=BOOLEAN,
)
MESSAGE_VERSIONS = build_schema(
    MESSAGE_POSITION, id=LONG, updated_at=TIMESTAMP, received_at=TIMESTAMP
)

# The 37 columns of a CSV export, in header order.
EXPORT = build_schema(
    id=LONG,
    user_id=LONG,
    updated_at=TIMESTAMP,
    created_at=TIMESTAMP,
    user_group_id=LONG,
    completed=BOOLEAN,
    gold_standard=BOOLEAN,
    expert_classifier=INT,
    workflow_version=STRING,
    subject_ids=STRING,
    user_ip=STRING,
    answered_tasks=STRING,
    project_id=LONG,
    workflow_id=LONG,
    task=STRING,
    value=INT,
    choice=STRING,
    answers=STRING,
    filters=STRING,
    marking=STRING,
    frame=INT,
    tool=INT,
    details=STRING,
    started_at=STRING,
    finished_at=STRING,
    user_agent=STRING,
    utc_offset=STRING,
    user_language=STRING,
    task_label=STRING,
    tool_label=STRING,
    value_label=STRING,
    viewport_height=INT,
    viewport_width=INT,
    client_height=INT,
    client_width=INT,
    natural_height=INT,
    natural_width=INT,
)

# An incremental export: rows that were 'added' or 'removed' since the previous delivery.
EXPORT_CHANGES = build_schema(build_schema(change=STRING), EXPORT)

# A pseudonymized public release, without user ids, group ids or IP addresses.
PUBLIC_RELEASE = build_schema(
    RECORD_KEYS,
    alias=LONG,
    signed_in=BOOLEAN,
    created_on=DATE,
    subject_ids=STRINGS,
    answered_tasks=STRINGS,
)
