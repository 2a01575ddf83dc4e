"""Small edge-case tables with ties, nulls, skewed keys and adversarial strings.

All data is synthetic, including the IP addresses and the deliberately corrupted JSON.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta

from crowdtab import schemas
from tests.support import plain

TEXTS = [
    "a",
    "b",
    "B",
    "",
    " a ",
    'say "hi"',
    "x,y",
    "back\\slash",
    "two\nlines",
    "cr\r\nlf\r",
    "é🦎",
    "￮",
    '["a"]',
]
TASKS = ["T0", "T0", "T0", "T1", "T1", "T2", "t0", "", 'tâche,"1"']
LANGUAGES = [
    "en",
    "en",
    "EN",
    "en-GB",
    "de",
    "pt-br",
    "PT-BR",
    "pt",
    " en",
    "",
    "İ",
    None,
]
VERSIONS = [
    "9.9",
    "9.10",
    "09.10",
    "10.1",
    "10.1",
    "9",
    "1.2.3",
    "9.9\n",
    "1234567890.1",
    None,
]
UTC_OFFSETS = [
    "0",
    "3600",
    "-43200",
    "50400",
    "50401",
    "-0",
    "19800",
    "+3600",
    " 60",
    "60\n",
    "1e3",
    "٣",
    "",
    None,
]
USER_AGENTS = [
    "Quill/1.0 (x)",
    "Quill/2",
    "quill/2",
    "Tin/3\n4",
    "/1",
    "Tin 3/",
    "Ünder/1",
    " Tin/1",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    "",
    "2023-02-30T10:00:00Z",
    "2023-04-05 06:07:08Z",
    "2023-04-05T06:07:08",
]
INVALID_TIMESTAMPS += ["2023-04-05T06:07:08.12Z", None]
PAUSES = [0, 0, 0.000001, 1, 4.5, 5, 5, 5.000001, 59.999999, 60, 600, 601]
PAUSES += [1799, 1800, 1800.000001, 86400, 86401, 600000]
MISTYPED_VALUES = [
    None,
    True,
    "5",
    5,
    1.5,
    2**31,
    -(2**63) - 1,
    [],
    [[1]],
    {},
    {"a": [1, {"b": None}]},
    "text",
]


class EdgeCaseTables:
    """Seeded generator of edge-case tables. ``rows`` maps each table name to its rows."""

    def __init__(self, seed: int = 7, size: int = 700):
        self.random = random.Random(seed)
        ids = self.random.sample(
            [*range(1, 3 * size), *range(2**40, 2**62, 2**55), *range(65400, 65700)],
            3 * size,
        )
        stored = self._history(ids[:size], datetime(2023, 1, 1, tzinfo=UTC))
        recent = self._history(
            ids[size * 9 // 10 : size * 16 // 10], datetime(2024, 1, 1, tzinfo=UTC)
        )
        for updated, original in zip(
            recent[:20], stored[size * 9 // 10 :], strict=False
        ):
            updated["updated_at"] = original["updated_at"]
        streamed = recent[-size // 3 :] + self._history(
            ids[-size // 3 :], datetime(2024, 6, 1, tzinfo=UTC)
        )
        self.rows = {
            "classifications": [self._source_row(record) for record in recent],
            "classification_messages": self._log(streamed),
            **self._wording(),
            **self._stored(stored),
            "erasure_requests": [
                {"id": key, "user_id": user}
                for key, user in enumerate([1, 1, 7, 12, None, 10**9])
            ],
        }

    def _any(self, *choices):
        return self.random.choice(choices)

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _some(self, factory, *counts):
        return [factory() for _ in range(self._any(*counts))]

    def _history(self, ids: list[int], timestamp: datetime) -> list[dict]:
        """Generate records in chronological order, with runs of duplicates and one burst from a single user."""
        records = []
        for index, record_id in enumerate(ids):
            in_burst = 100 <= index < 150
            timestamp += timedelta(
                seconds=self._any(0, 3, 4, 5, 6) if in_burst else self._any(*PAUSES)
            )
            record = (
                dict(records[-1])
                if records and self._chance(0.9 if in_burst else 0.15)
                else self._record()
            )
            updated_at = timestamp + timedelta(seconds=self._any(0, 0, 90))
            record |= {
                "id": record_id,
                "created_at": timestamp,
                "updated_at": updated_at,
            }
            record |= {"user_id": 1} if in_burst else {}
            nullable = set(record) - {"id", "metadata", "annotations"}
            records.append(
                record | {name: None for name in sorted(nullable) if self._chance(0.02)}
            )
        return records

    def _record(self) -> dict:
        workflow_id = self._any(7, 7, 7, 7, 7, 1, 1, 2, 3, 4, 5, 99)
        user_id = self._any(
            None, 1, self.random.randint(2, 60), self.random.randint(2, 60)
        )
        ip_offset = self.random.randint(0, 1) + (user_id or 0)
        return {
            "project_id": {7: 3, 1: 3, 2: 3, 3: 2, 4: 5}.get(workflow_id, 2**35),
            "workflow_id": workflow_id,
            "user_id": user_id,
            "user_ip": (
                "192.0.2.1"
                if ip_offset < 4
                else f"198.51.100.{ip_offset + (user_id // 10) * 2}"
            ),
            "user_group_id": self._any(None, None, self.random.randint(1, 14)),
            "completed": self._chance(0.85),
            "gold_standard": self._any(
                None, None, None, None, False, False, False, True
            ),
            "expert_classifier": self._any(0, 0, 1, 2),
            "workflow_version": self._any(*VERSIONS),
            "subject_ids": self._some(
                lambda: self._any(10, 10, 10, 9, 15, 21, 0, 2**33),
                0,
                1,
                1,
                1,
                2,
                2,
                2,
                3,
            ),
            "metadata": self._metadata(),
            "annotations": self._some(self._entry, 0, 2, 3, 3, 4, 5),
        }

    def _metadata(self) -> dict:
        def make_sizes(*keys):
            return {
                key: self._any(0, -1, 100, 767, 768, 1279.9, 1280)
                for key in keys
                if self._chance(0.9)
            }

        def make_frame():
            return self._any(
                None,
                {},
                *[
                    make_sizes(
                        "clientHeight", "clientWidth", "naturalHeight", "naturalWidth"
                    )
                ]
                * 4,
            )

        def make_timestamp(seconds):
            timestamp = datetime(2023, 4, 5) + timedelta(seconds=seconds)
            text = timestamp.isoformat(timespec=self._any("seconds", "milliseconds"))
            text += self._any("Z", "Z", "Z", "Z", "+02:00")
            return self._any(*INVALID_TIMESTAMPS) if self._chance(0.1) else text

        fields = {
            "viewport": self._any(None, *[make_sizes("height", "width")] * 6),
            "started_at": make_timestamp(0),
            "finished_at": make_timestamp(
                self._any(
                    0,
                    1.5,
                    20,
                    65.535,
                    65.536,
                    3600,
                    200000,
                    self.random.uniform(0, 300),
                )
            ),
            "user_agent": self._any(*USER_AGENTS),
            "utc_offset": self._any(*UTC_OFFSETS),
            "user_language": self._any(*LANGUAGES),
            "subject_dimensions": self._any(
                None, *[self._some(make_frame, 0, 1, 1, 2, 3)] * 6
            ),
        }
        return {name: value for name, value in fields.items() if self._chance(0.95)}

    def _entry(self) -> dict:
        def make_answer():
            return self._any(0, 0, 0, 1, 1, 2, 1.9, -1.7, 2**31 - 1)

        def make_text():
            return self._any(*TEXTS[:3]) if self._chance(0.7) else self._any(*TEXTS)

        def make_choice():
            answers = {
                make_text(): self._any(make_text(), self._some(make_text, 0, 1, 3))
                for _ in range(self._any(0, 1, 2))
            }
            choice = make_text()
            filters = {make_text(): make_text() for _ in range(self._any(0, 1, 2))}
            return {"choice": choice, "answers": answers, "filters": filters}

        def make_drawing():
            indexes = self.random.sample(
                range(13), self._any(0, 1, 1, 1, 1, 2, 2, 3, 12)
            )
            points = {
                f"{axis}{index}": self._coordinate()
                for index in indexes
                for axis in "xy"
            }
            return points | {
                "tool": self._any(0, 0, 0, 1.5),
                "frame": 0,
                "details": self._some(make_answer, 0, 1, 2),
            }

        make_value = self._any(
            *[make_answer] * 5,
            make_choice,
            lambda: self._some(make_choice, 2, 3, 5),
            lambda: self._some(make_drawing, 1, 2, 4),
            lambda: self._some(
                lambda: self._any(
                    make_answer, make_answer, make_choice, make_drawing
                )(),
                0,
                2,
                3,
            ),
        )
        return {"task": self._any(*TASKS), "value": make_value()}

    def _coordinate(self) -> float:
        return self._any(
            self.random.randint(-1, 8) * 20, round(self.random.uniform(1, 260), 1)
        )

    def _spelled(self, value, damage: float) -> str | None:
        """Serialize ``value`` as randomly formatted JSON.

        The output may be truncated or have altered, missing, extra or duplicate fields.
        """
        if self._chance(damage / 3):
            text = json.dumps(value)
            corrupted = [
                text[:-1],
                text + "]",
                text + " x",
                f"[{text}]",
                text.replace('"', "'"),
            ]
            return self._any(None, "", "null", "7", *corrupted)
        pad = self._any("", "", " ", "\n\t ")
        ensure_ascii = self._chance(0.5)
        mutation_rate = self._any(0.01, 0.03) if self._chance(2 * damage) else 0

        def serialize(node) -> str:
            if self._chance(mutation_rate):
                return json.dumps(self._any(*MISTYPED_VALUES))
            if isinstance(node, list):
                return f"[{pad}{f'{pad},'.join(map(serialize, node))}]"
            if not isinstance(node, dict):
                return json.dumps(node, ensure_ascii=ensure_ascii)
            members = [
                (key, serialize(item))
                for key, item in node.items()
                if not self._chance(mutation_rate)
            ]
            self.random.shuffle(members)
            if members and self._chance(0.03):
                key, text = self._any(*members)
                members.insert(
                    0,
                    (
                        key,
                        self._any(
                            text,
                            "0",
                            '"first"',
                            json.dumps(self._any(*MISTYPED_VALUES)),
                        ),
                    ),
                )
            if self._chance(0.03) and {"task", "choice", "user_ip", "user_agent"} & set(
                node
            ):
                members.append(
                    (
                        self._any("note", "Task", "tool"),
                        json.dumps(self._any(*MISTYPED_VALUES)),
                    )
                )
            return f"{{{','.join(f'{pad}{serialize_key(key)}{pad}:{pad}{text}' for key, text in members)}{pad}}}"

        def serialize_key(key: str) -> str:
            if key.isascii() and self._chance(0.005):
                return '"' + "".join(f"\\u{ord(char):04x}" for char in key) + '"'
            return json.dumps(key)

        return pad + serialize(value) + pad

    def _source_row(self, record: dict, damage: float = 0.15) -> dict:
        damage = 0 if record["project_id"] in (2, 5) else damage
        subject_ids = plain.parse_optional(
            lambda ids: ",".join(map(str, ids)), record["subject_ids"]
        )
        if self._chance(0.04):
            subject_ids = self._any(",10", "10,", " 10", "010", "a")
        json_columns = {
            name: self._spelled(record[name], damage)
            for name in ("metadata", "annotations")
        }
        if self._chance(0.6):
            json_columns["annotations"] = json.dumps(record["annotations"])
        return record | json_columns | {"subject_ids": subject_ids}

    def _log(self, records: list[dict]) -> list[dict]:
        """Generate messages for one or more versions of each record, with duplicate and out-of-order deliveries."""
        deliveries = []
        for record in records:
            timestamps = {
                name: record[name] and int(record[name].timestamp())
                for name in ("created_at", "updated_at")
            }
            version = record | timestamps
            for _ in range(self._any(1, 1, 2, 4)):
                payload = self._spelled(version, damage=0.08)
                delays = self._some(lambda: self._any(0, 0, 0, 9, 400), 1, 1, 1, 2)
                deliveries += [(len(deliveries) + delay, payload) for delay in delays]
                column_groups = (
                    [],
                    ["annotations"],
                    ["project_id", "workflow_id", "subject_ids"],
                )
                updates = plain.select_columns(
                    self._record(), self._any(*column_groups)
                )
                columns_to_shift = self._any(["updated_at"], timestamps)
                shifted = {
                    name: (version[name] or 0) + int(self._any(*PAUSES))
                    for name in columns_to_shift
                }
                version = version | updates | shifted | {"completed": self._chance(0.6)}

        offsets, messages = {}, []
        for index, (_, payload) in enumerate(
            sorted(deliveries, key=lambda delivery: delivery[0])
        ):
            topic_partition = (self._any("web", "web", "mobile"), self._any(0, 0, 1))
            offsets[topic_partition] = offsets.get(
                topic_partition, 2**32 - 40
            ) + self._any(*[1] * 20, 2, 9, 2**14)
            received_at = datetime(2024, 7, 1, 0, 0, 0, 500, tzinfo=UTC) + timedelta(
                minutes=index // 3 * 17
            )
            values = (
                *topic_partition,
                offsets[topic_partition],
                received_at,
                self._any(None, "key"),
                payload,
            )
            messages.append(dict(zip(schemas.MESSAGES.names, values, strict=True)))
        return self.random.sample(messages, len(messages))

    def _wording(self) -> dict[str, list[dict]]:
        def make_label():
            return "".join(
                self._some(
                    lambda: self._any(*TEXTS, "|", " |", "\n", "\f", "\t||"), 0, 1, 2, 4
                )
            )

        def make_strings():
            suffixes = [
                "question",
                *(
                    f"{part}.{index}.label"
                    for part in ("answers", "tools")
                    for index in (0, 1, -1)
                ),
            ]
            keys = [
                f"{task}.{suffix}"
                for task in dict.fromkeys(TASKS)
                for suffix in suffixes
            ]
            return self._spelled(
                {key: make_label() for key in keys if self._chance(0.7)}, damage=0
            )

        languages = {7: "en", 1: "pt-br", 2: None, 3: "de", 4: "en", 5: "EN"}
        workflows = [
            (key, 3, language, key == 7 or self._any(True, None))
            for key, language in languages.items()
        ]
        contents = [
            (7, "en", invalid)
            for invalid in (
                "[]",
                '{"T0.question": 1}',
                '{"T0.question": null}',
                "{",
                None,
            )
        ]
        contents += [
            (key, language, make_strings())
            for key in (7, 1, 2, 99, None)
            for language in LANGUAGES
        ]
        contents += [
            (3, "de", "{}"),
            (4, "EN", make_strings()),
            (5, "EN", make_strings()),
        ]
        return {
            "workflows": [
                dict(zip(schemas.WORKFLOWS.names, row, strict=True))
                for row in workflows
            ],
            "workflow_contents": [
                dict(zip(schemas.WORKFLOW_CONTENTS.names, (key, *row), strict=True))
                for key, row in enumerate(contents)
            ],
        }

    def _stored(self, records: list[dict]) -> dict[str, list[dict]]:
        """Generate three inconsistent stored tables, with missing or duplicate rows, mismatched keys and nulls."""

        def corrupt_row(row):
            non_nullable = ("id", "task", "answered_tasks")
            key_overrides = (
                {"project_id": 3, "workflow_id": 1} if self._chance(0.01) else {}
            )
            return (
                row
                | key_overrides
                | {
                    name: None
                    for name in row
                    if name not in non_nullable and self._chance(0.01)
                }
            )

        parsed = [
            plain.record(self._source_row(record, damage=0)) for record in records
        ]
        classifications, metadata, annotations = (
            [corrupt_row(row) for row in rows if self._chance(0.97)]
            for rows in plain.tables(parsed)
        )
        variations = {}, {}, {"value": 1}, {"choice": "a"}
        annotations += [
            row | self._any(*variations) for row in annotations if self._chance(0.03)
        ]
        return {
            "stored_classifications": classifications,
            "stored_metadata": metadata,
            "stored_annotations": self.random.sample(annotations, len(annotations)),
        }
