"""Supervised models. Each is fitted on a training split and returns predictions for the held-out split."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtab.functions.clock import duration_seconds, to_micros
from crowdtab.functions.records import is_gold, viewport_size, volunteer_key
from crowdtab.operators.ballots import (
    ITEM_KEYS,
    answer_sets,
    gold_answers,
    subject_records,
)
from crowdtab.operators.groups import attach
from crowdtab.operators.hints import compute_once
from crowdtab.operators.normalize import Tables
from crowdtab.scratch import materialize, materialize_with_metrics

_HELD_OUT_ONE_IN = 5
_FIRST_DAY = timedelta(hours=24)
_RETURN_PERIOD = timedelta(days=31)
_MAX_WORK_SECONDS = 3600
_DEFAULT_WORK_SECONDS = 30


def _predict_held_out(
    examples: DataFrame, label_col: str, features: dict[str, Column]
) -> DataFrame:
    """Fit a logistic regression on the training rows and return the ``held_out`` rows with their ``probability``.

    Null features are imputed with 0. If the training set lacks either class, every probability is 0.5.
    """
    imputed = {
        name: F.zeroifnull(feature.cast("double")) for name, feature in features.items()
    }
    label = F.col(label_col)
    is_train = ~F.col("held_out")
    examples, class_counts = materialize_with_metrics(
        examples.withColumns(imputed),
        positive=F.count_if(is_train & label),
        negative=F.count_if(is_train & ~label),
    )
    if not (class_counts.positive and class_counts.negative):
        return examples.filter("held_out").withColumn("probability", F.lit(0.5))

    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    train_set = assembled.filter(is_train).withColumn("label", label.cast("double"))
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-5).fit(train_set)
    return model.transform(assembled.filter("held_out")).withColumn(
        "probability", vector_to_array("probability")[1]
    )


def predict_answer_correctness(tables: Tables) -> DataFrame:
    """Predict the ``probability`` that each answer is ``correct``, for gold subjects whose id ends in 0 or 5.

    Gold records are used only for labels. All features come from non-gold records, so the model can also score
    subjects that have no gold answer.
    """
    records = subject_records(tables).select(
        "id",
        "workflow_id",
        "subject",
        "volunteer",
        "completed",
        "expert_classifier",
        "gold_standard",
    )
    answers = materialize(records.join(answer_sets(tables.annotations), "id"))
    examples = (
        attach(
            _with_peer_features(answers.filter(~is_gold())),
            gold_answers(answers, "chosen"),
            ITEM_KEYS,
        )
        .join(
            tables.metadata.select("id", duration_seconds().alias("seconds")),
            "id",
            "left",
        )
        .withColumns(
            {
                "correct": F.col("chosen") == F.col("gold"),
                "held_out": F.col("subject").rlike(r"[05]\z"),
            }
        )
    )
    features = {
        "agreement": (F.col("agreeing") + 0.5) / (F.col("peers") + 1),
        "lead": F.tanh((F.col("agreeing") + 1 - F.col("strongest_rival")) / 2),
        "log_agreeing": F.log1p("agreeing"),
        "log_peers": F.log1p("peers"),
        "usual_agreement": F.coalesce("usual_agreement", F.lit(0.5)),
        "values_chosen": F.log1p(F.size("chosen")),
        "is_expert": F.col("expert_classifier") > 0,
        "is_draft": ~F.col("completed"),
        "haste": 1 / (1 + F.col("seconds")),
    }
    return _predict_held_out(examples, "correct", features).select(
        "id", "task", "correct", "probability"
    )


def _with_peer_features(answers: DataFrame) -> DataFrame:
    """Add per-item peer agreement counts and the volunteer's smoothed mean agreement rate to each answer."""
    by_count = Window.partitionBy(*ITEM_KEYS).orderBy(F.desc("count"))
    item_window = by_count.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    top_count, second_count = (
        F.nth_value("count", rank).over(item_window) for rank in (1, 2)
    )
    vote_counts = (
        answers.groupBy(*ITEM_KEYS, "chosen")
        .count()
        .select(
            *ITEM_KEYS,
            "chosen",
            (F.col("count") - 1).alias("agreeing"),
            (F.sum("count").over(item_window) - 1).alias("peers"),
            F.when(F.col("count") < top_count, top_count)
            .otherwise(F.zeroifnull(second_count))
            .alias("strongest_rival"),
        )
    )
    with_counts = attach(answers, vote_counts, [*ITEM_KEYS, "chosen"])
    agreement = F.try_divide("agreeing", "peers")
    volunteer_agreement = (
        with_counts.filter(F.col("volunteer").isNotNull())
        .groupBy("volunteer")
        .agg(
            ((F.sum(agreement) + 2) / (F.count(agreement) + 4)).alias("usual_agreement")
        )
    )
    return attach(with_counts, volunteer_agreement, ["volunteer"], "left")


def volunteer_return(tables: Tables) -> DataFrame:
    """Predict the ``probability`` that each held-out user returns after their first 24 hours and within 31 days.

    One in five users is held out. Features cover only the first 24 hours. Users who started too recently for the
    outcome to be known (right-censored) are excluded.
    """
    records = tables.classifications.dropna(subset=["user_id", "created_at"])
    event_time = F.unix_micros("created_at")
    users, metrics = materialize_with_metrics(
        records.groupBy("user_id").agg(
            F.min(event_time).alias("start"), F.max(event_time).alias("end")
        ),
        end=F.max("end"),
    )
    eligible_users = users.filter(
        F.col("start") + to_micros(_RETURN_PERIOD) <= metrics.end
    )
    tenure = event_time - F.col("start")

    def when_first_day(value: Column) -> Column:
        return F.when(tenure < to_micros(_FIRST_DAY), value)

    devices = tables.metadata.select(
        "id", duration_seconds().alias("seconds"), viewport_size("width").alias("width")
    )
    examples = (
        attach(records, eligible_users, ["user_id"])
        .filter(tenure < to_micros(_RETURN_PERIOD))
        .join(devices, "id", "left")
        .groupBy("user_id")
        .agg(
            F.count_if(tenure < to_micros(_FIRST_DAY)).alias("first_day_records"),
            F.bool_or(tenure >= to_micros(_FIRST_DAY)).alias("returned"),
            (F.max(when_first_day(tenure)) / 1e6).alias("span_seconds"),
            F.avg(when_first_day(F.log1p("seconds"))).alias("pace"),
            F.avg(when_first_day(F.col("completed").cast("int"))).alias(
                "completed_share"
            ),
            F.bool_or(when_first_day(F.col("user_group_id").isNotNull())).alias(
                "in_group"
            ),
            F.max(when_first_day(F.col("width"))).alias("width"),
        )
        .withColumn("held_out", F.col("user_id") % _HELD_OUT_ONE_IN == 0)
    )
    features = {
        "log_records": F.ln("first_day_records"),
        "log_span": F.log1p("span_seconds"),
        "log_width": F.log1p("width"),
        **{name: F.col(name) for name in ("pace", "completed_share", "in_group")},
    }
    predictions = _predict_held_out(examples, "returned", features)
    return predictions.select("user_id", "first_day_records", "returned", "probability")


def predict_durations(
    tables: Tables, n_passes: int = 2, shrinkage: float = 2.0
) -> DataFrame:
    """Return actual ``seconds`` and ``predicted_seconds`` for the held-out records (one in five).

    Durations over an hour are excluded. Log duration is modelled as the sum of a workflow effect, a volunteer effect
    and a per-workflow task count effect. The effects are estimated by backfitting: each is the mean residual given
    the others, shrunk towards zero by a pseudo-count of ``shrinkage``. Unseen workflows and volunteers therefore have
    zero effect.
    """
    durations = compute_once(tables.metadata, seconds=duration_seconds()).select(
        "id", "seconds"
    )
    is_train = F.col("id") % _HELD_OUT_ONE_IN != 0
    features = tables.classifications.select(
        "id",
        "workflow_id",
        volunteer_key().alias("volunteer"),
        F.size("answered_tasks").alias("work"),
    )
    records, metrics = materialize_with_metrics(
        features.join(
            durations.filter(
                (F.col("seconds") > 0) & (F.col("seconds") <= _MAX_WORK_SECONDS)
            ),
            "id",
        ),
        mean=F.coalesce(
            F.avg(F.when(is_train, F.ln("seconds"))),
            F.lit(math.log(_DEFAULT_WORK_SECONDS)),
        ),
    )
    factor_keys = {
        "of_workflow": ["workflow_id"],
        "of_volunteer": ["volunteer"],
        "of_work": ["workflow_id", "work"],
    }
    effects: dict[str, DataFrame] = {}

    def with_prediction(df: DataFrame) -> DataFrame:
        for name, effect in effects.items():
            df = attach(df, effect, factor_keys[name], "left")
        return df.withColumn(
            "predicted", sum(map(F.zeroifnull, effects), F.lit(metrics.mean))
        )

    for name in list(factor_keys) * n_passes:
        effects.pop(name, None)
        effect = F.sum(F.ln("seconds") - F.col("predicted")) / (
            F.count("*") + shrinkage
        )
        partial_predictions = with_prediction(records.filter(is_train))
        effects[name] = materialize(
            partial_predictions.groupBy(*factor_keys[name]).agg(effect.alias(name))
        )

    held_out = with_prediction(records.filter(~is_train))
    return held_out.select(
        "id", "workflow_id", "seconds", F.exp("predicted").alias("predicted_seconds")
    )
