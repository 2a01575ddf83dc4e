"""Reports on per-subject consensus, inter-rater agreement and accuracy against gold-standard answers.

Votes are aggregated before ranking, so window partitions hold an item's distinct answers rather than its ballots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtab.functions.records import volunteer_key
from crowdtab.functions.text import answer_key
from crowdtab.operators.ballots import (
    ITEM_KEYS,
    QUESTION_KEYS,
    answer_sets,
    ballots,
    gold_attempts,
    join_gold_answers,
    most_voted,
    single_value_answers,
    votes,
)
from crowdtab.operators.groups import attach, share_within, top_per_group
from crowdtab.operators.normalize import Tables
from crowdtab.operators.ordered import sum_before
from crowdtab.operators.wording import WorkflowTexts
from crowdtab.scratch import materialize

_ALPHA_EPSILON = 1e-9


def _count_votes(votes_df: DataFrame, *keys: str) -> DataFrame:
    return votes_df.groupBy(*ITEM_KEYS, *keys, "value").agg(F.count("*").alias("votes"))


def compute_question_consensus(
    tables: Tables, workflow_texts: WorkflowTexts
) -> DataFrame:
    """Return the labelled plurality answer per subject and question. A ballot may vote for multiple answers."""
    item_window = Window.partitionBy(*ITEM_KEYS)
    counts = (
        ballots(tables)
        .join(answer_sets(tables.annotations), "id")
        .select(*ITEM_KEYS, F.posexplode("chosen").alias("place", "value"))
        .groupBy(*ITEM_KEYS, "value")
        .agg(
            F.count("*").alias("support"),
            F.count_if(F.col("place") == 0).alias("first_choices"),
        )
        .withColumns(
            {
                "voters": F.sum("first_choices").over(item_window),
                "votes": F.max("support").over(item_window),
            }
        )
    )
    plurality_value = F.when(F.col("support") == F.col("votes"), F.col("value"))
    majority_value = F.when(2 * F.col("support") > F.col("voters"), F.col("value"))
    consensus = counts.groupBy(*ITEM_KEYS, "voters", "votes").agg(
        F.min(plurality_value).alias("value"),
        (F.col("votes") / F.col("voters")).alias("share"),
        (F.count(plurality_value) > 1).alias("tied"),
        F.sort_array(F.collect_list(majority_value)).alias("majority_values"),
    )
    labelled = workflow_texts.label_once(consensus, value_label=answer_key())
    return labelled.select(
        *ITEM_KEYS,
        "voters",
        "value",
        "value_label",
        "votes",
        "share",
        "tied",
        "majority_values",
    )


def compute_survey_consensus(tables: Tables) -> DataFrame:
    """Return each subject's top N survey choices and their modal follow-up answers. N is the median ballot size."""

    def to_question_answer_pairs(entry: Column) -> Column:
        question = entry["key"].alias("question")
        return F.transform(
            entry["value"], lambda answer: F.struct(question, answer.alias("answer"))
        )

    follow_ups = F.flatten(
        F.transform(F.map_entries("answers"), to_question_answer_pairs)
    )
    choices = materialize(
        tables.annotations.filter(F.col("choice").isNotNull())
        .groupBy("id", "task", "choice")
        .agg(F.array_distinct(F.flatten(F.collect_set(follow_ups))).alias("follow_ups"))
        .withColumn("named", F.count("*").over(Window.partitionBy("id", "task")))
        .join(ballots(tables).drop("volunteer"), "id")
    )

    item_window = Window.partitionBy(*ITEM_KEYS)
    medians = (
        choices.groupBy(*ITEM_KEYS, "named")
        .agg(F.expr("count(*) div named").alias("ballots"))
        .withColumns(
            {
                "voters": F.sum("ballots").over(item_window),
                "so_far": F.sum("ballots").over(item_window.orderBy("named")),
            }
        )
        .filter(2 * F.col("so_far") >= F.col("voters"))
        .groupBy(*ITEM_KEYS, "voters")
        .agg(F.min("named").alias("median_named"))
    )
    top_answers = (
        choices.select(*ITEM_KEYS, "choice", F.inline("follow_ups"))
        .groupBy(*ITEM_KEYS, "choice", "question", "answer")
        .agg(F.count("*").alias("votes"))
        .groupBy(*ITEM_KEYS, "choice", "question")
        .agg(F.concat("question", F.lit("="), most_voted("answer")).alias("usual"))
        .groupBy(*ITEM_KEYS, "choice")
        .agg(F.sort_array(F.collect_list("usual")).alias("top_answers"))
    )
    return (
        choices.groupBy(*ITEM_KEYS, "choice")
        .agg(F.count("*").alias("votes"))
        .withColumn(
            "rank", F.row_number().over(item_window.orderBy(F.desc("votes"), "choice"))
        )
        .join(medians, list(ITEM_KEYS))
        .filter(F.col("rank") <= F.col("median_named"))
        .join(top_answers, [*ITEM_KEYS, "choice"], "left")
        .withColumns(
            {
                "share": F.col("votes") / F.col("voters"),
                "top_answers": F.coalesce("top_answers", F.array()),
            }
        )
        .select(*ITEM_KEYS, "choice", "rank", "voters", "votes", "share", "top_answers")
    )


def compute_subject_retirement(classifications: DataFrame, limit: int = 5) -> DataFrame:
    """Find when ``limit`` distinct volunteers had completed each subject, and count later records as ``surplus``."""
    subject_keys = ["workflow_id", "subject"]
    sort_key = F.struct("created_at", "id")
    subject_records = (
        classifications.withColumn("volunteer", volunteer_key())
        .filter("completed")
        .dropna(subset=["workflow_id", "created_at", "volunteer"])
        .withColumn("subject", F.explode(F.array_distinct("subject_ids")))
        .filter(F.col("subject") != "")
    )
    first_records = subject_records.groupBy(*subject_keys, "volunteer").agg(
        F.min(sort_key).alias("retired")
    )
    retirements = top_per_group(first_records, subject_keys, ["retired"], limit).filter(
        F.col("rank") == limit
    )
    return (
        attach(
            subject_records,
            retirements.select(*subject_keys, "retired"),
            subject_keys,
            "left",
        )
        .groupBy(*subject_keys)
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("volunteer").alias("volunteers"),
            F.min("created_at").alias("first_at"),
            F.min("retired.created_at").alias("retired_at"),
            F.count_if(sort_key > F.col("retired")).alias("surplus"),
        )
    )


def find_contested_subjects(
    tables: Tables, limit: int = 20, min_votes: int = 5
) -> DataFrame:
    """Return the ``limit`` items per workflow with the smallest top-two vote margin, for expert review."""
    ranked_answers = (
        _count_votes(votes(tables))
        .groupBy(*ITEM_KEYS)
        .agg(
            F.sum("votes").alias("voters"),
            F.sort_array(
                F.collect_list(F.struct(-F.col("votes"), "value", "votes"))
            ).alias("standings"),
        )
        .filter((F.col("voters") >= min_votes) & (F.size("standings") > 1))
    )
    first = F.get("standings", 0)
    second = F.get("standings", 1)
    margins = ranked_answers.withColumns(
        {
            "first_value": first["value"],
            "second_value": second["value"],
            "margin": (first["votes"] - second["votes"]) / F.col("voters"),
        }
    )
    most_contested = top_per_group(
        margins, ["workflow_id"], ["margin", F.desc("voters"), "subject", "task"], limit
    )
    return most_contested.select(
        "workflow_id",
        "rank",
        "subject",
        "task",
        "voters",
        "first_value",
        "second_value",
        "margin",
    )


def compute_task_agreement(tables: Tables) -> DataFrame:
    """Compute Krippendorff's ``alpha`` per question from ``observed`` and ``expected`` disagreement.

    Disagreeing pairs are counted without a self-join: each of n identical votes out of m disagrees with m - n others.
    """
    value_votes = F.col("votes").cast("double")
    total_votes = F.col("cast")
    item_window = Window.partitionBy(*ITEM_KEYS)
    per_value = (
        _count_votes(votes(tables))
        .withColumns(
            {
                "cast": F.sum("votes").over(item_window),
                "smallest": F.min("value").over(item_window),
            }
        )
        .filter(total_votes > 1)
        .groupBy(*QUESTION_KEYS, "value")
        .agg(
            F.count_if(F.col("value") == F.col("smallest")).alias("subjects"),
            F.sum("votes").alias("votes"),
            F.sum(value_votes * (total_votes - value_votes) / (total_votes - 1)).alias(
                "disagreement"
            ),
        )
        .withColumn("cast", F.sum("votes").over(Window.partitionBy(*QUESTION_KEYS)))
    )
    totals = per_value.groupBy(*QUESTION_KEYS).agg(
        F.sum("subjects").alias("subjects"),
        F.sum("votes").alias("votes"),
        (F.sum("disagreement") / F.sum(value_votes)).alias("observed"),
        (
            F.sum(value_votes * (total_votes - value_votes))
            / (F.sum(value_votes) * (F.sum(value_votes) - 1))
        ).alias("expected"),
    )
    alpha = 1 - F.try_divide("observed", "expected")
    return totals.withColumn(
        "alpha", F.when(F.abs(alpha) <= _ALPHA_EPSILON, 0.0).otherwise(alpha)
    )


def compute_crowd_size_curve(
    tables: Tables, crowd_sizes: Sequence[int] = (1, 3, 5, 7, 10, 15)
) -> DataFrame:
    """Compute how often the first N votes yield a subject's final consensus, per question and crowd size N."""
    votes_df = materialize(votes(tables).drop("volunteer"))
    final_consensus = (
        _count_votes(votes_df)
        .groupBy(*ITEM_KEYS)
        .agg(F.sum("votes").alias("cast"), most_voted("value").alias("final"))
    )
    early_votes = (
        top_per_group(votes_df, ITEM_KEYS, ["id"], max(crowd_sizes))
        .join(final_consensus, list(ITEM_KEYS))
        .withColumn("crowd_size", F.explode(F.lit(list(crowd_sizes))))
        .filter(
            (F.col("rank") <= F.col("crowd_size"))
            & (F.col("crowd_size") < F.col("cast"))
        )
    )
    return (
        _count_votes(early_votes, "crowd_size", "final")
        .groupBy(*ITEM_KEYS, "crowd_size", "final")
        .agg(most_voted("value").alias("early"))
        .groupBy(*QUESTION_KEYS, "crowd_size")
        .agg(
            F.count("*").alias("subjects"),
            F.count_if(F.col("early") == F.col("final")).alias("settled"),
        )
        .withColumn("share", F.col("settled") / F.col("subjects"))
    )


def compute_gold_accuracy(tables: Tables) -> DataFrame:
    """Compute accuracy against the gold-standard answers per workflow and volunteer."""
    return (
        gold_attempts(tables)
        .filter(F.col("volunteer").isNotNull())
        .groupBy("workflow_id", "volunteer")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if("correct").alias("correct"),
            (F.count_if("correct") / F.count("*")).alias("accuracy"),
            F.count_distinct("subject").alias("subjects"),
        )
    )


def compute_learning_curve(tables: Tables) -> DataFrame:
    """Compute accuracy against the gold standard per workflow and ``experience`` bucket.

    Experience is the number of the volunteer's earlier records in the workflow, rounded down to a power of two.
    """
    partition_keys = ["workflow_id", "volunteer"]
    created_micros = F.unix_micros("created_at").alias("instant")
    timestamp_counts = (
        tables.classifications.groupBy(
            "workflow_id", volunteer_key().alias("volunteer"), created_micros
        )
        .count()
        .dropna()
    )
    # Compute the prefix sum in blocks of about a minute, then of about two weeks.
    prior_counts = sum_before(
        timestamp_counts,
        partition_keys,
        "instant",
        F.col("count"),
        "earlier",
        block_bits=(26, 14),
    )
    experience = F.zeroifnull(F.pow(2, F.length(F.bin("earlier")) - 1).cast("long"))
    return (
        attach(
            gold_attempts(tables).select(*partition_keys, created_micros, "correct"),
            prior_counts,
            [*partition_keys, "instant"],
        )
        .groupBy("workflow_id", experience.alias("experience"))
        .agg(
            F.count_distinct("volunteer").alias("volunteers"),
            F.count("*").alias("attempts"),
            F.count_if("correct").alias("correct"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("attempts"))
    )


def compute_gold_confusion_matrix(tables: Tables) -> DataFrame:
    """Compute the confusion matrix of volunteer choices against gold-standard choices for each survey task."""
    return (
        join_gold_answers(
            tables, single_value_answers(tables.annotations, "choice"), "choice"
        )
        .groupBy(*QUESTION_KEYS, F.col("gold").alias("gold_choice"), "choice")
        .agg(F.count("*").alias("records"))
        .withColumn(
            "share_of_gold", share_within("records", *QUESTION_KEYS, "gold_choice")
        )
        .withColumn(
            "share_of_choice", share_within("records", *QUESTION_KEYS, "choice")
        )
    )
