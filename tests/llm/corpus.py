"""Helpers for building small synthetic corpora."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators also use, included to test for name collisions.
CONFLICTING_COLUMN_NAMES = "size hash count score word node row key path host salt target copies kept ids vector level toxic".split()

ENGLISH_WORDS = (
    "the of and to in is that it was for on are as with they be at one have this from or had by word but what some we "
    "can out other were all there when up use your how said an each which do their time if will way about many then "
    "them write would like so these long make thing see two has look more day could go come did number sound no most "
    "people over know water than call first who may down side been now find river morning garden window answer"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Größe É 漢字 🦎\x00 x\x1fy",
    "  padded \n\n lines \n",
]


def prose(seed: int, words: int = 120) -> str:
    return " ".join(random.Random(seed).choices(ENGLISH_WORDS, k=words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns whose names collide with operator columns."""
    df = spark.createDataFrame(rows, schema).coalesce(3)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_document_rows(texts: list[str | None]) -> list[tuple]:
    """Return one document row per text, followed by a duplicate of the first row and an all-null row."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    return [*rows, rows[0], (None, None, None, None)]


def uses_python_udf(rows: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", rows._jdf.queryExecution().executedPlan().toString()
        )
    )
