"""Pure-Python reference implementations of the JSON parsers and the export, used to verify the Spark versions."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from crowdtab import schemas

EPOCH = datetime.fromtimestamp(0, UTC)


class MalformedError(Exception):
    """Raised for malformed input, with the fault code as its argument."""


def group_by(rows, *keys):
    """Group rows by ``keys``, each of which is a column name or a function of a row."""
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(key(row) if callable(key) else row[key] for key in keys)].append(
            row
        )
    return groups


def select_columns(row, columns):
    return {name: row[name] for name in columns}


def volunteer(record):
    if record["user_id"] is not None:
        return f"u:{record['user_id']}"
    return None if record["user_ip"] is None else f"ip:{record['user_ip']}"


def parse(text):
    def reject_constant(constant):
        raise ValueError(constant)

    if text is None:
        raise MalformedError("missing")
    try:
        return json.loads(
            text, parse_int=Decimal, parse_float=Decimal, parse_constant=reject_constant
        )
    except ValueError:
        raise MalformedError("not_json") from None


def try_parse(parser, value):
    """Apply ``parser`` and return ``(result, None)``, or ``(None, fault)`` if the value is malformed."""
    try:
        return parser(value), None
    except MalformedError as error:
        return None, error.args[0]


def kind(value):
    type_names = {
        type(None): "null",
        bool: "boolean",
        Decimal: "number",
        str: "string",
        dict: "object",
        list: "list",
    }
    return type_names[type(value)]


def of(wanted, value):
    if type(value) is not wanted:
        raise MalformedError("wrong_shape")
    return value


def parse_integer(value, bits=32):
    number = int(of(Decimal, value))
    if not -(2 ** (bits - 1)) <= number < 2 ** (bits - 1):
        raise MalformedError("wrong_shape")
    return number


def parse_optional(parser, value):
    return None if value is None else parser(value)


def texts(value):
    return {key: of(str, text) for key, text in of(dict, value).items()}


def metadata(value):
    def parse_sizes(sizes):
        return {key: parse_integer(size) for key, size in of(dict, sizes).items()}

    parsers = {
        "viewport": parse_sizes,
        "subject_dimensions": lambda frames: [
            parse_optional(parse_sizes, frame) for frame in of(list, frames)
        ],
    }
    return {
        name: parse_optional(
            parsers.get(name, lambda text: of(str, text)), of(dict, value).get(name)
        )
        for name in schemas.METADATA_FIELDS.names
    }


def _parse_choice(item):
    answers = {
        question: (
            [answer]
            if isinstance(answer, str)
            else [of(str, option) for option in of(list, answer)]
        )
        for question, answer in of(dict, item.get("answers")).items()
    }
    return {
        "choice": of(str, item.get("choice")),
        "answers": answers,
        "filters": texts(item.get("filters")),
    }


def _parse_drawing(item):
    indexes = sorted(
        int(key[1:]) for key in item if re.fullmatch("x(0|[1-9][0-9]*)", key)
    )
    if set(item) != {"tool", "frame", "details"} | {
        f"{axis}{index}" for index in indexes for axis in "xy"
    }:
        raise MalformedError("wrong_shape")
    return {
        "marking": [
            {axis: float(of(Decimal, item[f"{axis}{index}"])) for axis in "xy"}
            for index in indexes
        ],
        "frame": parse_integer(item["frame"]),
        "tool": parse_integer(item["tool"]),
        "details": [parse_integer(detail) for detail in of(list, item["details"])],
    }


def parse_annotation_entry(value):
    defaults = dict.fromkeys(schemas.ANNOTATION_FIELDS.names) | {
        "task": of(str, of(dict, value).get("task"))
    }
    is_list = isinstance(value.get("value"), list)

    def parse_item(item):
        if not isinstance(item, dict):
            return {"value": parse_integer(item)}
        return (
            _parse_drawing(item)
            if is_list and "choice" not in item
            else _parse_choice(item)
        )

    return [
        defaults | parse_item(item)
        for item in (value["value"] if is_list else [value.get("value")])
    ]


def annotations(value):
    return [
        annotation
        for entry in of(list, value)
        for annotation in parse_annotation_entry(entry)
    ]


def _build_record_body(parsed_metadata, parsed_annotations):
    tasks = [annotation["task"] for annotation in parsed_annotations]
    return parsed_metadata | {
        "annotations": parsed_annotations,
        "answered_tasks": tasks,
    }


def record(raw):
    body = _build_record_body(
        metadata(parse(raw["metadata"])), annotations(parse(raw["annotations"]))
    )
    subject_ids = parse_optional(lambda text: text.split(","), raw["subject_ids"])
    return select_columns(
        raw | body | {"subject_ids": subject_ids}, schemas.RECORDS.names
    )


def _parse_message_fields(payload):
    def parse_id(value):
        return parse_integer(value, 64)

    return {
        **{
            name: parse_id(payload.get(name))
            for name in ("id", "project_id", "workflow_id")
        },
        **{
            name: parse_optional(parse_id, payload.get(name))
            for name in ("user_id", "user_group_id")
        },
        **{
            name: EPOCH + timedelta(seconds=parse_integer(payload.get(name)))
            for name in ("created_at", "updated_at")
        },
        **{
            name: of(str, payload.get(name)) for name in ("workflow_version", "user_ip")
        },
        "completed": of(bool, payload.get("completed")),
        "gold_standard": parse_optional(
            lambda value: of(bool, value), payload.get("gold_standard")
        ),
        "expert_classifier": parse_integer(payload.get("expert_classifier")),
        "subject_ids": [
            str(parse_id(subject)) for subject in of(list, payload.get("subject_ids"))
        ],
    }


def message(text):
    payload = parse(text)
    if not isinstance(payload, dict):
        raise MalformedError("not_object")
    parse_results = {
        "bad_field": try_parse(_parse_message_fields, payload),
        "bad_annotations": try_parse(annotations, payload.get("annotations")),
        "bad_metadata": try_parse(metadata, payload.get("metadata")),
    }
    for fault, (_, error) in parse_results.items():
        if error:
            raise MalformedError(fault)
    fields, parsed_annotations, parsed_metadata = (
        result for result, _ in parse_results.values()
    )
    return select_columns(
        fields | _build_record_body(parsed_metadata, parsed_annotations),
        schemas.RECORDS.names,
    )


def tables(records):
    """Split records into rows for the classifications, metadata and annotations tables."""
    return (
        [select_columns(rec, schemas.CLASSIFICATIONS.names) for rec in records],
        [select_columns(rec, schemas.METADATA.names) for rec in records],
        [
            select_columns(rec, schemas.RECORD_KEYS.names) | annotation
            for rec in records
            for annotation in rec["annotations"]
        ],
    )


def totals(annotation_rows):
    return {
        "annotation_rows": len(annotation_rows),
        "value_sum": sum(row["value"] or 0 for row in annotation_rows),
        "picks": sum(row["choice"] is not None for row in annotation_rows),
        "points": sum(len(row["marking"] or []) for row in annotation_rows),
    }


def get_latest_messages(messages):
    def version_key(msg):
        return (
            msg["updated_at"],
            msg["received_at"],
            msg["topic"],
            msg["msg_partition"],
            msg["msg_offset"],
        )

    return [
        max(versions, key=version_key) for versions in group_by(messages, "id").values()
    ]


def clean(label):
    def strip_margin(line):
        stripped = line.lstrip("".join(map(chr, range(33))))
        return stripped[1:] if stripped.startswith("|") else line

    return "".join(map(strip_margin, re.split("(?<=[\n\f])", label))).replace("\n", " ")


def get_image_dimensions(rec):
    return next(
        (frame for frame in rec["subject_dimensions"] or [] if frame is not None), {}
    )


def export(records, workflows, contents):
    """Build the expected export rows, leaving ``answers`` and ``filters`` as dictionaries."""

    def join_with_commas(items):
        return parse_optional(lambda values: ",".join(map(str, values)), items)

    languages = {
        (row["id"], row["primary_language"])
        for row in workflows
        if row["primary_language"] is not None
    }
    primary_contents = group_by(
        (row for row in contents if (row["workflow_id"], row["language"]) in languages),
        "workflow_id",
    )
    strings_by_workflow = {
        key: [
            try_parse(lambda row: texts(parse(row["strings"])), row)[0] for row in rows
        ]
        for key, rows in primary_contents.items()
    }
    rows = []
    for rec in records:
        flat = rec | {
            name: join_with_commas(rec[name])
            for name in ("subject_ids", "answered_tasks")
        }
        for dim in ("height", "width"):
            flat[f"viewport_{dim}"] = (rec["viewport"] or {}).get(dim)
            flat |= {
                f"{prefix}_{dim}": get_image_dimensions(rec).get(prefix + dim.title())
                for prefix in ("client", "natural")
            }
        for strings in strings_by_workflow.get((rec["workflow_id"],), []):
            for annotation in rec["annotations"] if strings is not None else []:
                label_keys = {
                    "task_label": "{task}.question",
                    "tool_label": "{task}.tools.{tool}.label",
                    "value_label": "{task}.answers.{value}.label",
                }
                labels = {
                    name: clean(strings.get(key.format(**annotation), ""))
                    for name, key in label_keys.items()
                }
                points = parse_optional(
                    lambda marking: [f"[{p['x']},{p['y']}]" for p in marking],
                    annotation["marking"],
                )
                list_columns = {
                    "marking": join_with_commas(points),
                    "details": join_with_commas(annotation["details"]),
                }
                rows.append(
                    select_columns(
                        flat | annotation | labels | list_columns, schemas.EXPORT.names
                    )
                )
    return rows
