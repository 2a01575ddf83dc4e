"""Volunteer answers per subject, shared by all consensus and accuracy reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtab.functions.records import is_gold, first_subject_id, volunteer_key
from crowdtab.operators.groups import attach
from crowdtab.operators.normalize import Tables

QUESTION_KEYS = ("workflow_id", "task")
ITEM_KEYS = ("workflow_id", "subject", "task")


def subject_records(tables: Tables) -> DataFrame:
    """Add ``subject`` and ``volunteer`` to classifications, dropping rows with a null workflow or subject."""
    records = tables.classifications.withColumns(
        {"subject": first_subject_id(), "volunteer": volunteer_key()}
    )
    return records.filter(
        F.col("workflow_id").isNotNull() & F.col("subject").isNotNull()
    )


def ballots(tables: Tables) -> DataFrame:
    """Deduplicate completed records by workflow, subject and volunteer, keeping the lowest ``id``."""
    eligible = subject_records(tables).filter(
        F.col("completed") & F.col("volunteer").isNotNull()
    )
    return eligible.groupBy("workflow_id", "subject", "volunteer").agg(
        F.min("id").alias("id")
    )


def answer_sets(annotations: DataFrame, column: str = "value") -> DataFrame:
    """Collect the sorted distinct values of ``column`` per record and task as ``chosen``, after dropping null rows."""
    answered = annotations.filter(F.col(column).isNotNull())
    return answered.groupBy("id", "task").agg(
        F.sort_array(F.collect_set(column)).alias("chosen")
    )


def single_value_answers(annotations: DataFrame, column: str = "value") -> DataFrame:
    """Return ``column`` for each record and task that has exactly one distinct non-null value."""
    value_ranges = annotations.filter(F.col(column).isNotNull()).groupBy("id", "task")
    value_ranges = value_ranges.agg(
        F.min(column).alias(column), F.max(column).alias("greatest")
    )
    return value_ranges.filter(F.col(column) == F.col("greatest")).drop("greatest")


def votes(tables: Tables) -> DataFrame:
    """Return one row per ballot and task answered with a single ``value``."""
    return ballots(tables).join(single_value_answers(tables.annotations), "id")


def most_voted(column: str) -> Column:
    """Build an aggregate that selects the ``column`` value with the most ``votes``. Ties go to the smallest value."""
    return F.min(F.struct(-F.col("votes"), column))[column]


def gold_answers(answers: DataFrame, column: str) -> DataFrame:
    """Return ``column`` from each item's highest-id gold-standard record in ``answers``, as ``gold``."""
    return (
        answers.filter(is_gold())
        .groupBy(*ITEM_KEYS)
        .agg(F.max_by(column, "id").alias("gold"))
    )


def join_gold_answers(tables: Tables, answers: DataFrame, column: str) -> DataFrame:
    """Join non-gold ``answers`` to their item's ``gold`` answer, dropping items that have none."""
    record_answers = subject_records(tables).join(answers, "id")
    return attach(
        record_answers.filter(~is_gold()),
        gold_answers(record_answers, column),
        ITEM_KEYS,
    )


def gold_attempts(tables: Tables) -> DataFrame:
    """Return answer sets for items with a gold answer set, flagging exact matches as ``correct``."""
    with_gold = join_gold_answers(tables, answer_sets(tables.annotations), "chosen")
    return with_gold.withColumn("correct", F.col("chosen") == F.col("gold"))
