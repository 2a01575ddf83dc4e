"""Consensus that takes into account who voted, estimated from the votes alone.

An *item* is a task on a subject. Each method alternates between what it believes about the items and what it
believes about the volunteers. Both steps are sums over the votes, by joins or within bounded blocks, so neither a
popular subject nor a busy volunteer ends up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtab.operators.ballots import ITEM_KEYS, QUESTION_KEYS, votes
from crowdtab.operators.blocks import Blocks, Codes
from crowdtab.operators.groups import attach, number_groups, share_within
from crowdtab.operators.hints import compute_once
from crowdtab.operators.normalize import Tables
from crowdtab.scratch import iterate, materialize

_TIE_TOLERANCE = 1e-9
_EVIDENCE_SCHEMA = "question bigint, item bigint, block bigint, logs array<double>"


class _EncodedVotes(NamedTuple):
    """Votes as ``question``, ``item``, ``voter`` and ``value``, and the tables that explain these numbers."""

    votes: DataFrame
    questions: DataFrame
    items: DataFrame
    voters: DataFrame


def _encode_votes(tables: Tables, voter_keys: Sequence[str]) -> _EncodedVotes:
    cast = materialize(votes(tables))
    questions = number_groups(
        cast, QUESTION_KEYS, "question", F.collect_set("value").alias("classes")
    )
    items = number_groups(cast, ITEM_KEYS, "item", F.count("*").alias("voters"))
    voters = number_groups(cast, voter_keys, "voter", F.count("*").alias("answers"))
    coded = (
        cast.join(questions, list(QUESTION_KEYS))
        .join(items, list(ITEM_KEYS))
        .join(voters, list(voter_keys))
    )
    return _EncodedVotes(
        materialize(coded.select("question", "item", "voter", "value")),
        questions,
        items,
        voters,
    )


def weighted_consensus(tables: Tables, iterations: int = 5) -> DataFrame:
    """Each answer's ``share`` of an item when a vote counts by its volunteer's weight in the workflow.

    Weights start equal. Each iteration sets them to the mean share of the answers that the volunteer voted for.
    """
    election = _encode_votes(tables, ["workflow_id", "volunteer"])

    def shares(weights: DataFrame) -> DataFrame:
        return (
            election.votes.join(weights, "voter")
            .groupBy("item", "value")
            .agg(F.count("*").alias("votes"), F.sum("weight").alias("weight"))
            .withColumn("share", share_within("weight", "item"))
        )

    def reweighed(weights: DataFrame) -> DataFrame:
        backed = attach(election.votes, shares(weights), ["item", "value"])
        return backed.groupBy("voter").agg(F.avg("share").alias("weight"))

    weights = iterate(
        election.voters.select("voter", F.lit(1.0).alias("weight")),
        reweighed,
        iterations,
    )
    return election.items.join(shares(weights), "item").select(
        *ITEM_KEYS, "value", "votes", "share"
    )


def confusion_weighted_consensus(
    tables: Tables, iterations: int = 10, block_cells: int = 2**22
) -> DataFrame:
    """Each item's likeliest ``value`` and its ``probability`` under the model of Dawid and Skene (1979).

    Per question, every volunteer has a rate of giving each answer when each answer is true. Rates and the priors of
    the answers are smoothed by adding one. Likelihoods are summed as logarithms, so any number of votes is fine.

    A question's volunteers are dealt into blocks of about ``block_cells`` votes times classes. Their rates never leave
    the block; it gets one row per item, ``p`` by class, and gives one back. Volunteers who would overfill a block on
    their own are weighed by joins instead.
    """
    election = _encode_votes(tables, [*QUESTION_KEYS, "volunteer"])
    classes = election.questions.select(
        "question", F.sort_array("classes").alias("classes")
    )
    voters = election.voters.join(election.questions, list(QUESTION_KEYS))
    cells = F.col("answers") * F.size("classes")
    busy = materialize(
        voters.filter(cells > block_cells).select("voter", F.lit(True).alias("busy"))
    )
    sizes = materialize(
        voters.groupBy("question").agg(
            F.ceil(F.sum(cells) / block_cells).alias("blocks")
        )
    )
    block = F.when(F.col("busy").isNull(), F.pmod(F.xxhash64("voter"), F.col("blocks")))
    dealt = (
        election.votes.join(sizes, "question")
        .join(busy, "voter", "left")
        .withColumn("block", block)
    )
    codes = {"habit": ["voter", "value"], "voter": ["voter"], "item": ["item"]}
    blocks = Blocks.of(dealt.filter("busy IS NULL"), ["question", "block"], **codes)
    any_busy = not busy.isEmpty()

    def updated(beliefs: DataFrame) -> DataFrame:
        sent = beliefs.select(
            "question", "item", F.explode("blocks").alias("block"), "p"
        )
        evidence = _evidence_in_blocks(blocks, sent)
        if any_busy:
            evidence = evidence.unionByName(
                _evidence_by_joins(dealt.filter("busy"), beliefs),
                allowMissingColumns=True,
            )
        items = evidence.groupBy("question", "item").agg(
            F.collect_list("block").alias("blocks"),
            F.collect_list("logs").alias("logs"),
        )
        scores = F.aggregate(
            "logs",
            "log_priors",
            lambda sums, logs: F.zip_with(sums, logs, lambda a, b: a + b),
        )
        return (
            compute_once(
                items.join(materialize(_log_priors(beliefs)), "question"), scores=scores
            )
            .transform(compute_once, top=F.array_max("scores"))
            .transform(
                _normalise_odds,
                F.transform("scores", lambda score: F.exp(score - F.col("top"))),
            )
        )

    counts = dealt.groupBy("question", "item", "value").agg(
        F.count("*").alias("n"), F.collect_set("block").alias("of")
    )
    tallies = counts.groupBy("question", "item").agg(
        F.array_distinct(F.flatten(F.collect_list("of"))).alias("blocks"),
        F.map_from_entries(F.collect_list(F.struct("value", "n"))).alias("tally"),
    )
    by_class = F.transform(
        "classes", lambda value: F.zeroifnull(F.try_element_at("tally", value))
    )
    beliefs = iterate(
        materialize(_normalise_odds(tallies.join(classes, "question"), by_class)),
        updated,
        iterations,
    )
    likeliest = F.filter(
        "classes",
        lambda _, truth: F.col("p")[truth] >= F.col("probability") - _TIE_TOLERANCE,
    )
    verdicts = beliefs.join(classes, "question").withColumn(
        "probability", F.array_max("p")
    )
    verdicts = verdicts.select("item", likeliest[0].alias("value"), "probability")
    return election.items.join(verdicts, "item").select(
        *ITEM_KEYS, "voters", "value", "probability"
    )


def _normalise_odds(items: DataFrame, odds: Column) -> DataFrame:
    """Each item's ``blocks``, and its probabilities ``p`` in proportion to the array ``odds``."""
    total = F.aggregate("odds", F.lit(0.0), lambda a, b: a + b)
    summed = compute_once(items, odds=odds).transform(compute_once, total=total)
    return summed.select(
        "question",
        "item",
        "blocks",
        F.transform("odds", lambda one: one / F.col("total")).alias("p"),
    )


def _sum_by_true_class(beliefs: DataFrame, *kept: str) -> DataFrame:
    """The sum of ``p`` per value of ``kept`` and ``truth``, which is a place among so many ``classes``."""
    spread = beliefs.select(
        *kept, F.size("p").alias("classes"), F.posexplode("p").alias("truth", "share")
    )
    return spread.groupBy(*kept, "classes", "truth").agg(F.sum("share").alias("p"))


def _collect_in_class_order(column: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("truth", column)))[column]


def _smoothed_log(*within: str) -> Column:
    return F.ln(
        (1 + F.col("p"))
        / (F.col("classes") + F.sum("p").over(Window.partitionBy(*within)))
    )


def _log_priors(beliefs: DataFrame) -> DataFrame:
    priors = _sum_by_true_class(beliefs, "question").withColumn(
        "log", _smoothed_log("question")
    )
    return priors.groupBy("question").agg(
        _collect_in_class_order("log").alias("log_priors")
    )


def _evidence_in_blocks(blocks: Blocks, beliefs: DataFrame) -> DataFrame:
    """Per block and item, the ``logs`` of the likelihood of the block's votes under each class."""

    def weigh(cast: Codes, items: pa.Table) -> pa.Table:
        items = items.sort_by("item")
        habit = cast["habit"]
        item = cast["item"]
        p = pc.list_flatten(items["p"]).to_numpy().reshape(len(items), -1)
        logs = np.empty_like(p)
        classes = p.shape[1]
        voter = np.empty(habit.max() + 1, np.intp)
        voter[habit] = cast["voter"]
        for truth in range(classes):
            given = np.bincount(habit, p[item, truth])
            log_rates = np.log(
                (1 + given) / (classes + np.bincount(voter, given)[voter])
            )
            logs[:, truth] = np.bincount(item, log_rates[habit])
        offsets = np.arange(0, logs.size + 1, classes, dtype=np.int32)
        return items.drop_columns("p").append_column(
            "logs", pa.ListArray.from_arrays(offsets, logs.ravel())
        )

    return blocks.meet(beliefs, weigh, _EVIDENCE_SCHEMA)


def _evidence_by_joins(cast: DataFrame, beliefs: DataFrame) -> DataFrame:
    """The same per item, for volunteers with any number of votes."""
    given = _sum_by_true_class(
        cast.join(beliefs.select("item", "p"), "item"), "voter", "value"
    )
    rates = given.select(
        "voter", "value", "truth", _smoothed_log("voter", "truth").alias("log")
    )
    logs = (
        cast.join(rates, ["voter", "value"])
        .groupBy("question", "item", "truth")
        .agg(F.sum("log").alias("log"))
    )
    return logs.groupBy("question", "item").agg(
        _collect_in_class_order("log").alias("logs")
    )
