"""Joint estimation of volunteer skill and subject difficulty without gold labels.

A volunteer is ``exp(skill - difficulty)`` times as likely to give an item's true answer as any given wrong answer,
similar to Whitehill et al. (2009). True answers are unknown, so the model is fitted by expectation-maximisation (EM).
Volunteers and subjects are both entities (``party``) whose ``effect`` adds to the log odds of a correct answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdtab.operators.ballots import ITEM_KEYS, QUESTION_KEYS, votes
from crowdtab.operators.blocks import Blocks, Codes
from crowdtab.operators.groups import attach, number_groups
from crowdtab.operators.normalize import Tables
from crowdtab.scratch import iterate, materialize

_ENTITY_KINDS = ["volunteer", "subject"]
_SUM_COLUMNS = ["weight", "right", "surplus", "variance"]

# Damp Newton steps by this factor, because volunteer and subject effects are updated simultaneously.
_DAMPING = 1.5


def fit_skill_and_difficulty(
    tables: Tables,
    iterations: int = 12,
    prior_skill: float = 2.0,
    block_answers: int = 2**20,
) -> DataFrame:
    """Return one row per volunteer and per subject, with the fitted skill or difficulty as ``estimate``.

    Unit-variance normal priors shrink skills toward ``prior_skill`` and difficulties toward 0, which regularises
    estimates based on few answers. ``accuracy`` is the expected fraction of the row's ``answers`` that are correct.
    ``standard_error`` treats all other estimates and the true answers as known, so it is a lower bound.

    Subjects are hash-partitioned into blocks of about ``block_answers`` answers. Each block exchanges one row per
    entity per iteration. Hot subjects that exceed the block size on their own are processed with joins instead.
    """
    votes_df = materialize(votes(tables))
    entity_votes = votes_df.unpivot([], _ENTITY_KINDS, "kind", "name")
    entities = number_groups(
        entity_votes, ["kind", "name"], "party", F.count("*").alias("answers")
    )
    answers = materialize(_encode_answers(votes_df, entities))
    hot_subjects = entities.filter(
        (F.col("kind") == "subject") & (F.col("answers") > block_answers)
    )
    hot_ids = materialize(hot_subjects.select(F.col("party").alias("subject_no")))
    block_id = F.pmod(
        F.xxhash64("subject_no"), F.lit(1 + answers.count() // block_answers)
    )
    bucketed = answers.join(hot_ids, "subject_no", "anti").withColumn("block", block_id)
    has_hot = not hot_ids.isEmpty()
    codes = {"option": ["item", "value"], "item": ["item"]} | {
        kind: [f"{kind}_no"] for kind in _ENTITY_KINDS
    }
    blocks = Blocks.of(bucketed, ["block"], "classes", **codes)
    exploded_entities = F.posexplode(
        F.array(*(f"{kind}_no" for kind in _ENTITY_KINDS))
    ).alias("kind", "party")
    block_entities = materialize(bucketed.select("block", exploded_entities).distinct())

    def compute_stats(effects: DataFrame) -> DataFrame:
        """Return each entity's ``accuracy`` and the log posterior's ``slope`` and ``curvature`` in its ``effect``."""
        sums = _sums_in_blocks(
            blocks, block_entities.join(effects, "party"), prior_skill
        )
        if has_hot:
            sums = sums.unionByName(
                _sums_by_joins(
                    answers.join(hot_ids, "subject_no"), effects, prior_skill
                )
            )
        totals = sums.groupBy("party").agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
        return totals.join(effects, "party").select(
            "party",
            "effect",
            (F.col("right") / F.col("weight")).alias("accuracy"),
            (F.col("surplus") - F.col("effect")).alias("slope"),
            (F.col("variance") + 1).alias("curvature"),
        )

    def update_effects(effects: DataFrame) -> DataFrame:
        step = F.tanh(F.col("slope") / (_DAMPING * F.col("curvature")))
        return compute_stats(effects).select(
            "party", (F.col("effect") + step).alias("effect")
        )

    effects = iterate(
        entities.select("party", F.lit(0.0).alias("effect")), update_effects, iterations
    )
    estimate = F.when(
        F.col("kind") == "volunteer", prior_skill + F.col("effect")
    ).otherwise(-F.col("effect"))
    return (
        entities.join(compute_stats(effects), "party")
        .withColumns({"estimate": estimate, "standard_error": 1 / F.sqrt("curvature")})
        .select("kind", "name", "answers", "estimate", "standard_error", "accuracy")
    )


def _encode_answers(votes_df: DataFrame, entities: DataFrame) -> DataFrame:
    """Encode each vote as integers: item, value, volunteer, subject and its question's number of ``classes``.

    Item-level attributes are looked up once per item, so the votes themselves go through only two joins.
    """
    volunteers, subjects = (
        entities.filter(F.col("kind") == kind)
        .select("name", "party")
        .toDF(kind, f"{kind}_no")
        for kind in _ENTITY_KINDS
    )
    class_counts = votes_df.groupBy(*QUESTION_KEYS).agg(
        F.count_distinct("value").alias("classes")
    )
    items = number_groups(votes_df, ITEM_KEYS, "item", F.count("*").alias("voters"))
    enriched_items = attach(items, materialize(class_counts), QUESTION_KEYS).join(
        subjects, "subject"
    )
    answers = votes_df.join(enriched_items, list(ITEM_KEYS)).join(
        volunteers, "volunteer"
    )
    return answers.select("item", "value", "classes", "volunteer_no", "subject_no")


def _sums_in_blocks(
    blocks: Blocks, block_entities: DataFrame, prior_skill: float
) -> DataFrame:
    """Sum posterior correctness (``right``), its residual (``surplus``) and its variance per block and entity."""

    def aggregate_block(answers: Codes, entities: pa.Table) -> pa.Table:
        entities = entities.sort_by([("kind", "ascending"), ("party", "ascending")])
        effects = entities["effect"].to_numpy()
        option = answers["option"]
        n_classes = answers["classes"]
        entity_indices = (
            answers["volunteer"],
            answers["subject"] + answers["volunteer"].max() + 1,
        )
        log_odds = prior_skill + effects[entity_indices[0]] + effects[entity_indices[1]]

        scores, (item, n_options) = np.bincount(option, log_odds), np.empty(
            (2, option.max() + 1), np.intp
        )
        item[option], n_options[option] = answers["item"], n_classes
        starts = np.flatnonzero(np.diff(item, prepend=-1))
        with np.errstate(divide="ignore"):
            log_z = np.logaddexp(
                np.logaddexp.reduceat(scores, starts),
                np.log(n_options[starts] - np.bincount(item)),
            )
        p_correct = np.exp(scores - log_z[item])[option]
        expected = 1 / (1 + (n_classes - 1) * np.exp(-log_odds))
        terms = (
            np.ones(len(p_correct)),
            p_correct,
            p_correct - expected,
            expected * (1 - expected),
        )
        sums = (
            sum(np.bincount(indices, term, len(entities)) for indices in entity_indices)
            for term in terms
        )
        return pa.table([entities["party"], *sums], ["party", *_SUM_COLUMNS])

    return blocks.meet(
        block_entities,
        aggregate_block,
        ", ".join(["party bigint", *(f"{c} double" for c in _SUM_COLUMNS)]),
    )


def _sums_by_joins(
    answers: DataFrame, effects: DataFrame, prior_skill: float
) -> DataFrame:
    """Compute the terms of ``_sums_in_blocks`` per answer and entity, using joins to handle subjects of any size."""
    for kind in _ENTITY_KINDS:
        answers = answers.join(
            effects.toDF(f"{kind}_no", f"{kind}_effect"), f"{kind}_no"
        )
    scored = answers.withColumn(
        "log_odds", prior_skill + F.col("volunteer_effect") + F.col("subject_effect")
    )
    expected = 1 / (1 + (F.col("classes") - 1) * F.exp(-F.col("log_odds")))
    terms = (
        F.lit(1.0),
        F.col("right"),
        F.col("right") - expected,
        expected * (1 - expected),
    )
    return attach(scored, _truth_probabilities(scored), ["item", "value"]).select(
        F.explode(F.array(*(f"{kind}_no" for kind in _ENTITY_KINDS))).alias("party"),
        *(term.alias(name) for term, name in zip(terms, _SUM_COLUMNS)),
    )


def _truth_probabilities(scored: DataFrame) -> DataFrame:
    """Compute each voted value's posterior (``right``) as a softmax of summed log odds. Unvoted values score 0."""
    item_window = Window.partitionBy("item")
    n_unvoted = F.col("classes") - F.count("*").over(item_window)
    return (
        scored.groupBy("item", "classes", "value")
        .agg(F.sum("log_odds").alias("score"))
        .withColumn("rest", F.ln(n_unvoted))
        .withColumn("top", F.greatest(F.max("score").over(item_window), "rest"))
        .withColumn("odds", F.exp(F.col("score") - F.col("top")))
        .withColumn(
            "total",
            F.sum("odds").over(item_window)
            + F.zeroifnull(F.exp(F.col("rest") - F.col("top"))),
        )
        .select("item", "value", (F.col("odds") / F.col("total")).alias("right"))
    )
