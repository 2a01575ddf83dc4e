"""Queries that run each operator with production parameters on a full ``<name>.parquet`` table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtab.llm import (
    html_extraction,
    jaccard_join,
    language_model,
    mixing,
    neighbours,
    pieces,
    pii,
    quality,
    toxicity,
)
from crowdtab.llm.tables import fold_id
from crowdtab.llm.vocabularies import vocabulary_path

MIX_SHARE = 1.5
TOXICITY_THRESHOLD = 0.7
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_MODEL = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    """Return the ``spark.crowdtab.pseudonym.secret`` setting. The default is public and only suitable for testing."""
    return spark.conf.get("spark.crowdtab.pseudonym.secret", "public trial key")


def standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 150% of all words with cyclic source weights 3, 1, 2, sampling each document at most twice."""
    return mixing.plan_mix(
        docs, mixing.cyclic_weights([3, 1, 2]), [MIX_SHARE], max_repeats=2
    )


def predict_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return scores and predictions, training on two thirds of the labels; the rest are ``held_out`` for evaluation."""
    held_out = fold_id(3).eqNullSafe(1)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    scores = toxicity.score_toxicity(docs, labels.filter(~held_out))
    predictions = scores.withColumns({"held_out": held_out, "predicted": predicted})
    evidence_columns = ["terms", "neighbours", "whole_text_neighbours"]
    return predictions.select(
        "doc_id", "held_out", "score", "predicted", *evidence_columns, "text_hash"
    )


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words the standard mix samples from each document, with its source's size and target."""
    return standard_mix(read_table(spark, sf_dir, "documents")).report(MIX_SHARE)


def extract_html(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return html_extraction.extract_main_text(read_table(spark, sf_dir, "pages"))


def pseudonymize_pii(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace PII in each document's text with pseudonyms."""
    return pii.pseudonymize(
        read_table(spark, sf_dir, "documents"), pseudonym_key(spark)
    )


def fertility_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's metrics under two public vocabularies and whether it passes the quality rules."""
    vocabularies = {
        "piece": vocabulary_path(PIECE_MODEL),
        "byte": vocabulary_path(BYTE_MODEL),
    }
    return quality.evaluate_quality(
        read_table(spark, sf_dir, "documents"), vocabularies
    )


def score_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-mixing and unigram models trained on 90% of the corpus."""
    return language_model.score_documents(
        read_table(spark, sf_dir, "documents"), fold_id(10) == 0
    )


def join_similar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard similarity 0.8 on five-word shingles."""
    return jaccard_join.cluster_near_duplicates(read_table(spark, sf_dir, "documents"))


def search_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose ID is divisible by 20."""
    return neighbours.find_nearest_neighbours(
        read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0
    )


def rate_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with the supporting terms and examples."""
    return predict_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )


def encode_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece IDs and whether they decode back to the original text."""
    return pieces.encode(
        read_table(spark, sf_dir, "documents"), vocabulary_path(PIECE_MODEL)
    )
