"""Preprocessing pipeline that turns raw documents into the token ids of a training mix.

Each stage takes the Spark session, the previous stage's output and the directory of input tables. All stages except
the last preserve the input columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtab.llm import jaccard_join, pieces, pii, queries
from crowdtab.llm.tables import store, exclude_rejected
from crowdtab.llm.vocabularies import vocabulary_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows predicted to be toxic. Keep null or empty texts, and non-toxic rows with a shared or null id."""
    predictions = queries.predict_toxicity(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return exclude_rejected(docs, predictions.filter(F.col("predicted") == 1))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop repeated rows and exact or near duplicates, keeping the lowest id per group and all texts with no words."""
    return jaccard_join.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in ``text`` and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    pseudonymized = docs.withColumn(
        "text",
        pii.pseudonymize_text(F.col("text"), queries.pseudonym_key(spark))["text"],
    )
    return pseudonymized.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the standard mix, emitting each row 0, 1 or 2 times. Null is treated as a separate source."""
    return queries.standard_mix(docs).documents(queries.MIX_SHARE)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``ids``, ``n_tokens``, ``round_trip`` per row, including duplicates. Null text has no ids."""
    return pieces.encode(docs, vocabulary_path(queries.PIECE_MODEL))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next to read."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
