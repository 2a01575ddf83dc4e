"""Subject rankings from pairwise comparison workflows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtab.operators.ballots import QUESTION_KEYS, single_value_answers
from crowdtab.operators.groups import number_groups
from crowdtab.operators.normalize import Tables
from crowdtab.scratch import iterate, materialize


def _count_pairwise_results(tables: Tables, workflows: DataFrame) -> DataFrame:
    """Count games and wins per subject and opponent. Answer 0 selects the first subject, 1 the second."""
    subjects = [F.get("subject_ids", index) for index in (0, 1)]
    pairwise_workflows = workflows.filter("pairwise").select(
        F.col("id").alias("workflow_id")
    )
    comparisons = (
        tables.classifications.filter(
            F.col("completed")
            & (F.size("subject_ids") == 2)
            & (subjects[0] != subjects[1])
        )
        .join(pairwise_workflows, "workflow_id", "left_semi")
        .join(
            single_value_answers(tables.annotations).filter(F.col("value").isin(0, 1)),
            "id",
        )
    )

    def build_outcome(index: int) -> Column:
        won = F.col("value") == index
        return F.struct(
            subjects[index].alias("subject"),
            subjects[1 - index].alias("opponent"),
            won.alias("won"),
        )

    return (
        comparisons.select(
            *QUESTION_KEYS, F.inline(F.array(build_outcome(0), build_outcome(1)))
        )
        .groupBy(*QUESTION_KEYS, "subject", "opponent")
        .agg(F.count("*").alias("games"), F.count_if("won").alias("wins"))
    )


def fit_subject_strengths(
    tables: Tables, workflows: DataFrame, iterations: int = 20
) -> DataFrame:
    """Fit the Bradley-Terry ``strength`` of each subject per question using Hunter's (2004) MM algorithm.

    Each subject gets a pseudo-count of one win and one loss against an opponent of strength 1. This fixes the
    scale and keeps the strengths of undefeated subjects finite.
    """
    pair_counts = materialize(_count_pairwise_results(tables, workflows))
    totals = [F.sum(name).alias(name) for name in ("games", "wins")]
    players = number_groups(pair_counts, [*QUESTION_KEYS, "subject"], "player", *totals)
    player_ids = players.drop("games", "wins")
    encoded_pairs = materialize(
        pair_counts.join(player_ids, [*QUESTION_KEYS, "subject"])
        .join(
            player_ids.withColumnsRenamed({"subject": "opponent", "player": "rival"}),
            [*QUESTION_KEYS, "opponent"],
        )
        .select("player", "rival", "games", "wins")
    )

    def update_strengths(strengths: DataFrame) -> DataFrame:
        own_strength = F.col("own")
        denominator = 2 / (own_strength + 1) + F.sum(
            F.col("games") / (own_strength + F.col("other"))
        )
        return (
            encoded_pairs.join(strengths.toDF("player", "own"), "player")
            .join(strengths.toDF("rival", "other"), "rival")
            .groupBy("player", "own")
            .agg(((F.sum("wins") + 1) / denominator).alias("strength"))
            .drop("own")
        )

    strengths = iterate(
        players.select("player", F.lit(1.0).alias("strength")),
        update_strengths,
        iterations,
    )
    return players.join(strengths, "player").select(
        *QUESTION_KEYS, "subject", "games", "wins", "strength"
    )
