"""Tests for strict decoding of records and messages. All JSON here is synthetic and often intentionally malformed."""

import json

import pytest
from pyspark.sql import functions as F

from crowdtab import schemas
from crowdtab.functions import decode
from crowdtab.functions.json_values import allow_duplicate_keys, get_rejection_reason
from crowdtab.plans import queries as jobs
from tests.support import plain
from tests.support.compare import assert_same_rows, run_query, rows_of

BLANK_ANNOTATION = dict.fromkeys(schemas.ANNOTATION_FIELDS.names) | {"task": "T"}
DRAWING_ANNOTATION = BLANK_ANNOTATION | {"tool": 2, "frame": 1, "details": []}

MESSAGE = {
    "id": 1,
    "project_id": 2,
    "workflow_id": 3,
    "created_at": 10,
    "updated_at": 20,
    "expert_classifier": 0,
    "completed": True,
    "workflow_version": "1.1",
    "user_ip": "192.0.2.1",
    "subject_ids": [4],
    "annotations": [],
    "metadata": {},
}


def decode_texts(spark, decoder, texts):
    allow_duplicate_keys(spark)
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [
        row["value"]
        for row in rows_of(df.select(decoder(F.col("text")).alias("value")))
    ]


def with_value(value):
    return f'[{{"task":"T","value":{value}}}]'


def with_drawing(members):
    return with_value(f'[{{"tool":2,"frame":1,"details":[]{members}}}]')


def make_marking(*points):
    return {"marking": [{"x": x, "y": y} for x, y in points]}


def test_decodes_valid_annotations(spark):
    cases = {
        "[]": [],
        with_value("[]"): [],
        with_value("[1.9,-1.7,1e2,2147483647.9]"): [
            BLANK_ANNOTATION | {"value": value} for value in (1, -1, 100, 2**31 - 1)
        ],
        with_value('"wrong","value":2'): [BLANK_ANNOTATION | {"value": 2}],
        ' [ { "\\u0074ask" : "T" , "note" : [{"a": {}}], "value" : 0 } ] ': [
            BLANK_ANNOTATION | {"value": 0}
        ],
        with_value(
            '{"choice":"C","answers":{"q":"[1]","r":["2","3"],"s":[]},"filters":{"f":"1","f":"2"},"x":[[]]}'
        ): [
            BLANK_ANNOTATION
            | {
                "choice": "C",
                "answers": {"q": ["[1]"], "r": ["2", "3"], "s": []},
                "filters": {"f": "2"},
            }
        ],
        with_drawing(""): [DRAWING_ANNOTATION | make_marking()],
        with_drawing(',"x10":1,"y10":3,"y9":2,"x9":1'): [
            DRAWING_ANNOTATION | make_marking((1, 2), (1, 3))
        ],
        with_drawing(f',"x{10**50}":1,"y{10**50}":3,"y9":2,"x9":1'): [
            DRAWING_ANNOTATION | make_marking((1, 2), (1, 3))
        ],
        with_drawing(',"x0":1,"y0":2,"x0":0.30000000000000004'): [
            DRAWING_ANNOTATION | make_marking((0.1 + 0.2, 2))
        ],
    }
    assert decode_texts(spark, decode.read_annotations, cases) == list(cases.values())


def test_rejects_invalid_annotations(spark):
    values = [
        "null",
        '"5"',
        "true",
        "[[1]]",
        "[null]",
        "2147483648",
        "1e400",
        "01",
        "NaN",
        "[1,]",
        "{}",
        "[{}]",
    ]
    values += [
        '{"choice":"C","answers":{}}',
        '{"choice":"C","answers":{"q":1},"filters":{}}',
    ]
    values += [
        '{"tool":0,"frame":0,"details":[]}',
        '[{"tool":0,"frame":0,"details":"[]"}]',
    ]
    values += ['[{"frame":0,"details":[]}]']
    members = [
        ',"x":1,"y":2',
        ',"x0":1',
        ',"x0":1,"y1":2',
        ',"x01":1,"y01":2',
        ',"x0":"1","y0":2',
        ',"choice":null',
    ]
    texts = [
        None,
        "",
        "null",
        "[1]",
        "[null]",
        "[] x",
        "[]]",
        "[],[]",
        '{"task":"T","value":1}',
        '[{"task":"T"}]',
    ]
    texts += [
        '[{"value":[]}]',
        '[{"task":5,"value":1}]',
        '[{"Task":"T","value":1}]',
        '[{"task":"a\tb","value":1}]',
    ]
    texts += [*map(with_value, values), *map(with_drawing, members)]
    assert dict(
        zip(texts, decode_texts(spark, decode.read_annotations, texts), strict=True)
    ) == dict.fromkeys(texts)


def test_decodes_long_inputs_without_truncation(spark):
    long_drawing = with_drawing(
        "".join(f',"x{index}":{index},"y{index}":0.5' for index in range(20_000))
    )
    many_entries = json.dumps(
        [{"task": '"\\é' * 20, "value": index} for index in range(20_000)]
    )
    many_escapes = json.dumps([{"task": "\n" * 500_000, "value": 1, "note": {}}])
    texts = [long_drawing, many_entries, many_escapes]
    expected = [plain.annotations(plain.parse(text)) for text in texts]
    assert decode_texts(
        spark, decode.read_annotations, [*texts, many_entries[:-1]]
    ) == [*expected, None]


@pytest.mark.parametrize("bits", [32, 64])
def test_truncates_to_integers_without_float_rounding(spark, bits):
    cases = {
        "0.99999999999999999": 0,
        "2147483647.9999999": 2147483647,
        "1717200000.999999999": 1717200000,
    }
    cases |= {
        "-0.2147483648999999999e10": -2147483648,
        "0." + "9" * 1100: 0,
        "1" + "0" * 1100 + "e-1099": 10,
    }
    cases |= {"9.99999999999999999e-1": 0, "0e99999999999": 0, "5E-99999999999": 0}
    if bits == 64:
        cases |= dict.fromkeys(
            ["9.007199254740993e15", "9.007199254740993E15"], 9007199254740993
        )
        fields = '"id":N,"user_id":N,"subject_ids":[N]'
    else:
        entries = '{"task":"T","value":N},{"task":"T","value":[N,{"tool":N,"frame":N,"details":[N],"x0":N,"y0":N}]}'
        metadata = '{"viewport":{"w":N},"subject_dimensions":[{"h":N}]}'
        fields = f'"updated_at":N,"expert_classifier":N,"annotations":[{entries}],"metadata":{metadata}'
    texts = [
        f"{json.dumps(MESSAGE)[:-1]},{fields.replace('N', literal)}}}"
        for literal in cases
    ]

    for (literal, expected), actual in zip(
        cases.items(), decode_texts(spark, decode.read_message, texts), strict=True
    ):
        if bits == 64:
            assert (actual["id"], actual["user_id"], actual["subject_ids"]) == (
                expected,
                expected,
                [str(expected)],
            )
            continue
        drawing = (
            BLANK_ANNOTATION
            | {"tool": expected, "frame": expected, "details": [expected]}
            | make_marking((float(literal), float(literal)))
        )
        assert actual["annotations"] == [
            BLANK_ANNOTATION | {"value": expected},
            BLANK_ANNOTATION | {"value": expected},
            drawing,
        ]
        assert (actual["updated_at"].timestamp(), actual["expert_classifier"]) == (
            expected,
            expected,
        )
        assert (
            actual["metadata"]["viewport"],
            actual["metadata"]["subject_dimensions"],
        ) == ({"w": expected}, [{"h": expected}])


def test_json_has_no_size_limits(spark):
    long_user_agent = "a" * 21_000_000
    nested_json = '[1,{"]":' * 1100 + "0" + "},2]" * 1100
    unknown_members = [
        f'"{"k" * 60_000}":1',
        f'"deep":{nested_json}',
        f'"long":{"9" * 1100}',
        f'"wide":[{"[]," * 2000}[]]',
    ]
    valid_texts = [
        f'{{"user_agent":"{long_user_agent}"{suffix}}}'
        for suffix in ("", ',"nested":{}')
    ]
    valid_texts += [f'{{{member},"user_agent":"a"}}' for member in unknown_members]
    malformed_values = [
        nested_json.replace("0", "0,"),
        nested_json.replace("0}", "0]"),
        nested_json[:-1],
        nested_json + "]",
        f"{nested_json} 1",
        "0" + "9" * 1100,
    ]
    malformed_texts = [f'{{"deep":{value}}}' for value in malformed_values] + [
        f'{{"{"k" * 60_000}\\x":1}}'
    ]

    def get_length_or_error(text):
        length = F.length(decode.read_metadata(text)["user_agent"]).cast("string")
        return F.coalesce(length, get_rejection_reason(text))

    expected = (
        ["21000000"] * 2
        + ["1"] * 4
        + ["not_json"] * len(malformed_texts)
        + ["wrong_shape"]
    )
    assert (
        decode_texts(
            spark, get_length_or_error, [*valid_texts, *malformed_texts, nested_json]
        )
        == expected
    )


def test_metadata_edge_cases(spark):
    texts = [
        "{}",
        "[]",
        "null",
        "{} {}",
        '{"viewport":{}}',
        '{"viewport":{"w":null}}',
        '{"viewport":{"w":3e9}}',
    ]
    texts += ['{"viewport":{"w":3e9,"w":1.9}}']
    texts += ['{"subject_dimensions":[null,{}]}', '{"subject_dimensions":[{"h":3e9}]}']
    texts += [
        '{"utc_offset":0}',
        '{"utc_offset":"0","utc_offset":null}',
        '{"unparsed":"x"}',
        '{"Viewport":[1]}',
    ]
    expected = [
        plain.try_parse(lambda text: plain.metadata(plain.parse(text)), text)[0]
        for text in texts
    ]
    assert decode_texts(spark, decode.read_metadata, texts) == expected


def test_validates_every_message_field(spark):
    values = [
        "null",
        "true",
        '"1"',
        "-1.5",
        "2147483648",
        "[]",
        "[1.5]",
        "[null]",
        "{}",
        "1e18",
        "1e19",
        "1e30",
    ]
    values += [
        "9223372036854775807",
        "9223372036854775808",
        "[9223372036854775808]",
        "-9223372036854775808.9",
    ]
    field_names = [*MESSAGE, "user_id", "user_group_id", "gold_standard", "unknown"]
    valid_json = json.dumps(MESSAGE)
    texts = [
        f'{valid_json[:-1]}, "{name}": {value}}}'
        for name in field_names
        for value in values
    ]
    texts += [
        f'{{"{name}": {value}, {valid_json[1:]}' for name in MESSAGE for value in values
    ]
    texts += [
        json.dumps({key: value for key, value in MESSAGE.items() if key != name})
        for name in MESSAGE
    ]

    def decode_with_error(text):
        message = decode.read_message(text)
        error = F.when(message.isNull(), decode.get_message_error(text))
        return F.struct(
            message.dropFields("metadata").alias("message"), error.alias("fault")
        )

    for text, actual in zip(
        texts, decode_texts(spark, decode_with_error, texts), strict=True
    ):
        message, error = plain.try_parse(plain.message, text)
        assert actual["fault"] == error, text
        assert actual["message"] == (
            message and plain.select_columns(message, actual["message"])
        ), text


@pytest.mark.parametrize(
    "table", range(3), ids=["classifications", "metadata", "annotations"]
)
def test_normalized_tables(spark, data, table):
    query = (
        jobs.normalize_classifications,
        jobs.normalize_metadata,
        jobs.normalize_annotations,
    )[table]
    schema = (schemas.CLASSIFICATIONS, schemas.METADATA, schemas.ANNOTATIONS)[table]
    result = run_query(query, spark, data.path)
    assert result.schema.simpleString() == schema.simpleString()
    assert_same_rows(result, plain.tables(data.records)[table])


def test_normalization_filters_by_project(spark, odd):
    expected = [record for record in odd.records if record["project_id"] == 2]
    assert_same_rows(
        run_query(jobs.normalize_classifications, spark, odd.path, project_id=2),
        expected,
    )


def test_record_history(spark, data):
    expected = []
    for messages in plain.group_by(data.messages, "id").values():
        versions, previous_tasks = (
            sorted(plain.group_by(messages, "updated_at").items()),
            {},
        )
        for version_no, (_, version_messages) in enumerate(versions, 1):
            (latest,) = plain.get_latest_messages(version_messages)
            current_tasks = plain.group_by(latest["annotations"], "task")
            changed_tasks = sorted(
                key[0]
                for key in previous_tasks.keys() | current_tasks.keys()
                if previous_tasks.get(key) != current_tasks.get(key)
            )
            valid_to = (
                versions[version_no][1][0]["updated_at"]
                if version_no < len(versions)
                else None
            )
            period = {"valid_from": latest["updated_at"], "valid_to": valid_to}
            expected.append(
                latest
                | period
                | {
                    "version_no": version_no,
                    "messages": len(version_messages),
                    "changed_tasks": changed_tasks,
                }
            )
            previous_tasks = current_tasks
    assert_same_rows(run_query(jobs.record_history, spark, data.path), expected)


def test_decoded_messages(spark, data):
    assert_same_rows(run_query(jobs.decode_messages, spark, data.path), data.messages)


def test_messages_to_source_rows(spark, data):
    latest_by_id = {
        message["id"]: message for message in plain.get_latest_messages(data.messages)
    }
    result = run_query(jobs.messages_to_source_rows, spark, data.path)
    assert result.schema.simpleString() == schemas.SOURCE_RECORDS.simpleString()
    rows = rows_of(result)
    assert_same_rows(
        [plain.record(row) | {"subject_ids": row["subject_ids"]} for row in rows],
        [
            message | {"subject_ids": ",".join(message["subject_ids"])}
            for message in latest_by_id.values()
        ],
    )
    for row in rows:
        payload = json.loads(latest_by_id[row["id"]]["payload"])
        assert all(
            json.loads(row[name]) == payload[name]
            for name in ("metadata", "annotations")
        )
