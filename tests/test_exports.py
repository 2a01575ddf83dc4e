"""Tests for CSV and other export formats."""

import csv
import itertools
import random
import struct

import pytest
from pyspark.sql import functions as F
from crowdtab.functions.text import clean_label, format_decimal
from crowdtab.plans import exporting_sql
from crowdtab.plans import queries as jobs
from crowdtab.sources.warehouse import QUARANTINED_RECORDS, QUARANTINED_TEXTS
from tests.support import plain
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("name", ["workflow_texts"])
def test_export_matches_sql(spark, data, name):
    expected = data.sql(getattr(exporting_sql, name.upper()))
    result = getattr(jobs, name)(spark, data.path)
    assert result.columns == list(expected[0])
    assert_same_rows(result, expected)


def test_label_cleaning(spark):
    labels = [
        "".join(chars)
        for chars in itertools.product(
            ["|", " ", "\n", "\f", "\r", "a", "\x85"], repeat=4
        )
    ]
    cleaned_df = spark.createDataFrame(
        [(label,) for label in labels], "label string"
    ).select(clean_label(F.col("label")))
    assert [row[0] for row in cleaned_df.collect()] == [
        plain.clean(label) for label in labels
    ]


def test_formats_coordinates_without_scientific_notation(spark):
    cases = {3.0: "3.0", 4.25: "4.25", 1e7: "10000000.0", -12345678.5: "-12345678.5"}
    cases |= {1.5e-4: "0.00015", -1e-7: "-0.0000001"}
    rng = random.Random(1)
    bit_patterns = [struct.pack("q", rng.getrandbits(62) + 2**61) for _ in range(500)]
    numbers = [*cases, *(struct.unpack("d", bits)[0] for bits in bit_patterns)]
    formatted_df = spark.createDataFrame(
        [(number,) for number in numbers], "x double"
    ).select(format_decimal(F.col("x")))
    texts = [row[0] for row in formatted_df.collect()]
    assert texts[: len(cases)] == list(cases.values())
    assert list(map(float, texts)) == numbers
    assert "E" not in "".join(texts)


def explode_annotations(records):
    return [
        record | annotation | {"annotation_no": index}
        for record in records
        for index, annotation in enumerate(record["annotations"])
    ]
