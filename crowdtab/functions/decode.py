"""JSON decoders for a record's metadata, its annotations and the message that contains both.

Each ``read_*`` function takes JSON text and returns the typed value, or null if the text is malformed. It validates
the JSON types of all values against a shape, parses with ``from_json``, and then checks what a shape cannot: that
required fields are present and that numbers, truncated toward zero, fit their target type.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from crowdtab import schemas
from crowdtab.functions.expressions import all_of, bind, bind_text, deduplicate_map_keys
from crowdtab.functions.json_values import (
    BOOLEAN,
    ID,
    INT,
    NUMBER,
    STRING,
    one_of,
    from_json,
    get_json_type,
    list_of,
    map_of,
    get_object_member,
    nullable,
    object_of,
    object_with,
    parse_json,
)

_STRING_MAP = map_of(STRING)

# Metadata: every field is optional and nullable.
_METADATA_STRING_FIELDS = (
    "started_at",
    "finished_at",
    "user_agent",
    "utc_offset",
    "user_language",
)
_DIMENSIONS = nullable(map_of(INT))
_METADATA = object_with(
    {
        "viewport": _DIMENSIONS,
        **dict.fromkeys(_METADATA_STRING_FIELDS, nullable(STRING)),
        "subject_dimensions": nullable(list_of(_DIMENSIONS)),
    }
)

# Annotations: an entry's value is an answer, a survey choice, or an array that may mix answers, choices and drawings.
_SURVEY_CHOICE = object_with(
    {
        "choice": STRING,
        "answers": map_of(one_of(STRING, list_of(STRING))),
        "filters": _STRING_MAP,
    },
    recognised_by="choice",
)
_DRAWING = object_of(
    {"tool": INT, "frame": INT, "details": list_of(INT)},
    {r'"[xy](?:0|[1-9]\d*+)"': NUMBER},
    lacking="choice",
)
_ENTRY = object_with(
    {
        "task": STRING,
        "value": one_of(
            INT, _SURVEY_CHOICE, list_of(one_of(INT, _DRAWING, _SURVEY_CHOICE))
        ),
    }
)
_ANNOTATIONS = list_of(_ENTRY)

# Messages: these top-level fields, plus the nested annotations and metadata.
_MESSAGE_ID_FIELDS = ("id", "project_id", "workflow_id")
_MESSAGE_OPTIONAL_ID_FIELDS = ("user_id", "user_group_id")
_MESSAGE_TIMESTAMP_FIELDS = ("created_at", "updated_at")
_MESSAGE_STRING_FIELDS = ("workflow_version", "user_ip")
_MESSAGE_FIELDS = {
    **dict.fromkeys(_MESSAGE_ID_FIELDS, ID),
    **dict.fromkeys(_MESSAGE_OPTIONAL_ID_FIELDS, nullable(ID)),
    **dict.fromkeys((*_MESSAGE_TIMESTAMP_FIELDS, "expert_classifier"), INT),
    **dict.fromkeys(_MESSAGE_STRING_FIELDS, STRING),
    "completed": BOOLEAN,
    "gold_standard": nullable(BOOLEAN),
    "subject_ids": list_of(ID),
}
_MESSAGE = object_with(
    _MESSAGE_FIELDS | {"annotations": _ANNOTATIONS, "metadata": _METADATA}
)

# Schemas for parsing validated JSON. Numbers are parsed into wider types than their final ones because they may have
# fractional parts. Values whose type varies are left as JSON strings.
_ID_DECIMAL_TYPE = "decimal(38,18)"
_METADATA_DDL = ", ".join(
    [
        "viewport map<string,double>",
        *(f"{name} string" for name in _METADATA_STRING_FIELDS),
        "subject_dimensions array<map<string,double>>",
    ]
)
_ANNOTATIONS_DDL = "array<struct<task string, value string>>"
_SURVEY_CHOICE_DDL = (
    "choice string, answers map<string,variant>, filters map<string,string>"
)
_DRAWING_DDL = "tool double, frame double, details array<double>"
_MESSAGE_FIELDS_DDL = ", ".join(
    [
        *(
            f"{name} {_ID_DECIMAL_TYPE}"
            for name in (*_MESSAGE_ID_FIELDS, *_MESSAGE_OPTIONAL_ID_FIELDS)
        ),
        *(
            f"{name} double"
            for name in (*_MESSAGE_TIMESTAMP_FIELDS, "expert_classifier")
        ),
        *(f"{name} string" for name in _MESSAGE_STRING_FIELDS),
        f"completed boolean, gold_standard boolean, subject_ids array<{_ID_DECIMAL_TYPE}>",
    ]
)
_MESSAGE_DDL = f"{_MESSAGE_FIELDS_DDL}, annotations {_ANNOTATIONS_DDL}, metadata struct<{_METADATA_DDL}>"


def parse_string_map(text: Column) -> Column:
    """Parse a JSON object of strings, such as a workflow's texts, into a map."""
    return deduplicate_map_keys(
        from_json(_STRING_MAP.check(text), "map<string,string>")
    )


def read_metadata(text: Column) -> Column:
    """Parse browser metadata into a struct of ``schemas.METADATA_FIELDS``."""
    return _parse_object(_METADATA.check(text), _METADATA_DDL, _metadata)


def read_annotations(text: Column) -> Column:
    """Parse a JSON array of entries into structs of ``schemas.ANNOTATION_FIELDS``, preserving input order."""
    return bind_text(
        _ANNOTATIONS.check(text),
        lambda validated: _decode_annotations(from_json(validated, _ANNOTATIONS_DDL)),
    )


def is_refused_entry(entry: Column) -> Column:
    """Return whether a single entry, given as a VARIANT, is malformed."""
    return read_annotations(F.to_json(F.array(entry))).isNull()


def read_message(payload: Column) -> Column:
    """Parse a message into a struct of its 13 top-level fields plus ``annotations`` and ``metadata``."""

    def convert_message(parsed: Column) -> Column:
        nested = {
            "annotations": _decode_annotations(parsed["annotations"]),
            "metadata": _metadata(parsed["metadata"]),
        }
        return _convert_message_fields(parsed, **nested)

    return _parse_object(_MESSAGE.check(payload), _MESSAGE_DDL, convert_message)


def get_message_error(payload: Column) -> Column:
    """Return the first validation error for a payload that :func:`read_message` rejects."""
    fields = _parse_object(
        object_with(_MESSAGE_FIELDS).check(payload),
        _MESSAGE_FIELDS_DDL,
        _convert_message_fields,
    )
    return bind(
        parse_json(payload),
        lambda parsed: (
            F.when(payload.isNull(), "missing")
            .when(parsed.isNull(), "not_json")
            .when(get_json_type(parsed) != "object", "not_object")
            .when(fields.isNull(), "bad_field")
            .when(
                read_annotations(
                    F.to_json(get_object_member(parsed, "annotations"))
                ).isNull(),
                "bad_annotations",
            )
            .otherwise("bad_metadata")
        ),
    )


def _parse_object(
    text: Column, schema_ddl: str, convert: Callable[[Column], Column]
) -> Column:
    """Parse and convert a JSON object. Corrupt records return null rather than a partial result."""

    def parse_and_convert(validated: Column) -> Column:
        parsed = from_json(
            validated,
            f"{schema_ddl}, unparsed string",
            columnNameOfCorruptRecord="unparsed",
        )
        return bind(
            parsed, lambda bound: F.when(bound["unparsed"].isNull(), convert(bound))
        )

    return bind_text(text, parse_and_convert)


def _metadata(parsed: Column) -> Column:
    def cast_dimensions(dimensions: Column) -> Column:
        return F.transform_values(
            deduplicate_map_keys(dimensions), lambda _, size: size.try_cast("int")
        )

    def is_valid(dimensions: Column) -> Column:
        return dimensions.isNull() | F.forall(F.map_values(dimensions), F.isnotnull)

    def has_valid_dimensions(struct: Column) -> Column:
        return is_valid(struct["viewport"]) & F.coalesce(
            F.forall(struct["subject_dimensions"], is_valid), F.lit(True)
        )

    metadata = F.struct(
        cast_dimensions(parsed["viewport"]).alias("viewport"),
        *(parsed[name].alias(name) for name in _METADATA_STRING_FIELDS),
        F.transform(parsed["subject_dimensions"], cast_dimensions).alias(
            "subject_dimensions"
        ),
    )
    return F.when(
        parsed.isNotNull(),
        bind(metadata, lambda bound: F.when(has_valid_dimensions(bound), bound)),
    )


def _convert_message_fields(parsed: Column, **nested: Column) -> Column:
    required = {
        **{name: parsed[name].try_cast("bigint") for name in _MESSAGE_ID_FIELDS},
        **{
            name: F.timestamp_seconds(parsed[name].try_cast("int"))
            for name in _MESSAGE_TIMESTAMP_FIELDS
        },
        **{name: parsed[name] for name in (*_MESSAGE_STRING_FIELDS, "completed")},
        "expert_classifier": parsed["expert_classifier"].try_cast("int"),
        "subject_ids": _try_cast_array(parsed["subject_ids"], "array<bigint>").cast(
            schemas.STRINGS
        ),
        **nested,
    }
    optional = {
        name: parsed[name].try_cast("bigint") for name in _MESSAGE_OPTIONAL_ID_FIELDS
    }
    optional_ids_valid = all_of(
        parsed[name].isNull() | cast_id.isNotNull()
        for name, cast_id in optional.items()
    )
    fields = required | optional | {"gold_standard": parsed["gold_standard"]}
    return F.when(optional_ids_valid, _struct_if_complete(fields, *required))


def _decode_annotations(entries: Column) -> Column:
    def decode_entry(entry: Column) -> Column:
        task, value = entry["task"], entry["value"]
        items = F.when(
            value.startswith("["), from_json(value, "array<string>")
        ).otherwise(F.array(value))
        return F.when(
            task.isNotNull(),
            F.transform(items, lambda item: _decode_annotation(task, item)),
        )

    return _null_if_any_null(F.flatten(F.transform(entries, decode_entry)))


def _decode_annotation(task: Column, item: Column) -> Column:
    def build_annotation(**fields: Column) -> Column:
        null_defaults = {
            field.name: F.lit(None).cast(field.dataType)
            for field in schemas.ANNOTATION_FIELDS
        }
        return _struct_if_complete(null_defaults | {"task": task} | fields, *fields)

    def decode_survey_choice(parsed: Column) -> Column:
        answers = F.transform_values(
            deduplicate_map_keys(parsed["answers"]),
            lambda _, answer: _to_string_array(answer),
        )
        return build_annotation(
            choice=parsed["choice"],
            answers=answers,
            filters=deduplicate_map_keys(parsed["filters"]),
        )

    def decode_drawing(parsed: Column) -> Column:
        return build_annotation(
            marking=_extract_points(item),
            frame=parsed["frame"].try_cast("int"),
            tool=parsed["tool"].try_cast("int"),
            details=_try_cast_array(parsed["details"], "array<int>"),
        )

    return (
        F.when(
            ~item.startswith("{"),
            build_annotation(value=item.try_cast("double").try_cast("int")),
        )
        .when(
            _DRAWING.matches(item), bind(from_json(item, _DRAWING_DDL), decode_drawing)
        )
        .otherwise(bind(from_json(item, _SURVEY_CHOICE_DDL), decode_survey_choice))
    )


def _to_string_array(answer: Column) -> Column:
    return F.coalesce(
        F.try_variant_get(answer, "$", "array<string>"), F.array(answer.cast("string"))
    )


def _extract_points(drawing: Column) -> Column:
    """Return a drawing's points sorted by index, or null if any x or y coordinate is unpaired."""

    def extract_coords(axis: str) -> Column:
        indexes = F.regexp_extract_all(drawing, F.lit(rf'"{axis}(\d+)'))
        values = F.regexp_extract_all(
            drawing, F.lit(rf'"{axis}\d+"\s*:([^,}}]+)')
        ).cast("array<double>")
        return F.arrays_zip(indexes.alias("index"), values.alias("at"))

    def deduplicate_and_sort(coords: Column) -> Column:
        indexes, count = coords["index"], F.size(coords)
        last_per_index = F.filter(
            coords,
            lambda coord, i: ~F.array_contains(
                F.slice(indexes, i + 2, count), coord["index"]
            ),
        )
        deduplicated = F.when(
            F.size(F.array_distinct(indexes)) < count, last_per_index
        ).otherwise(coords)
        # Indexes are strings without leading zeros, so sorting by length first gives numeric order.
        sortable = F.transform(
            deduplicated,
            lambda coord: F.struct(F.length(coord["index"]), coord.alias("one")),
        )
        return F.sort_array(sortable)["one"]

    def zip_axes(axes: Column) -> Column:
        xs, ys = axes[0], axes[1]
        return F.when(
            xs["index"] == ys["index"],
            F.arrays_zip(xs["at"].alias("x"), ys["at"].alias("y")),
        )

    return bind(
        F.transform(
            F.array(extract_coords("x"), extract_coords("y")), deduplicate_and_sort
        ),
        zip_axes,
    )


def _try_cast_array(numbers: Column, array_type: DataType | str) -> Column:
    """Cast a numeric array, truncating toward zero; return null if any element overflows."""
    return _null_if_any_null(numbers.try_cast(array_type))


def _null_if_any_null(items: Column) -> Column:
    return bind(items, lambda bound: F.when(F.forall(bound, F.isnotnull), bound))


def _struct_if_complete(fields: dict[str, Column], *required: str) -> Column:
    struct = F.struct(*(column.alias(name) for name, column in fields.items()))
    return bind(
        struct,
        lambda bound: F.when(
            all_of(bound[name].isNotNull() for name in required), bound
        ),
    )
