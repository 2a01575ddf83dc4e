"""Answer statistics across all subjects: distributions, drift between versions and survey usage patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdtab.functions.text import answer_key, question_key
from crowdtab.operators.ballots import QUESTION_KEYS, answer_sets
from crowdtab.operators.groups import attach, share_within
from crowdtab.operators.itemsets import frequent_itemsets
from crowdtab.operators.normalize import Tables
from crowdtab.operators.wording import WorkflowTexts
from crowdtab.scratch import materialize

_VERSION_PATTERN = r"\A\d{1,9}\.\d{1,9}\z"


def compute_answer_distribution(
    tables: Tables, workflow_texts: WorkflowTexts
) -> DataFrame:
    """Count completed records per labelled answer, with their share of the completed records that answered the task."""
    records = tables.classifications.filter(
        F.col("completed") & F.col("workflow_id").isNotNull()
    )
    counts = (
        records.join(answer_sets(tables.annotations), "id")
        .select(*QUESTION_KEYS, F.posexplode("chosen").alias("place", "value"))
        .groupBy(*QUESTION_KEYS, "value")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("place") == 0).alias("first_choices"),
        )
        .withColumn(
            "share",
            F.col("records")
            / F.sum("first_choices").over(Window.partitionBy(*QUESTION_KEYS)),
        )
    )
    labelled = workflow_texts.label_once(
        counts, task_label=question_key(), value_label=answer_key()
    )
    return labelled.select(
        *QUESTION_KEYS, "value", "task_label", "value_label", "records", "share"
    )


def compute_version_drift(tables: Tables) -> DataFrame:
    """Compute each task's total variation ``distance`` between the answers of consecutive workflow versions."""
    version_keys = [*QUESTION_KEYS, "workflow_version"]
    records = tables.classifications.filter(
        F.col("workflow_id").isNotNull()
        & F.col("workflow_version").rlike(_VERSION_PATTERN)
    )
    answers = (
        tables.annotations.filter(F.col("value").isNotNull())
        .select("id", "task", "value")
        .distinct()
    )
    counts = materialize(
        records.join(answers, "id").groupBy(*version_keys, "value").count()
    )

    version_parts = F.split("workflow_version", r"\.").cast("array<int>")
    version_window = Window.partitionBy(*QUESTION_KEYS).orderBy(
        version_parts, "workflow_version"
    )
    version_pairs = (
        counts.groupBy(*version_keys)
        .agg(F.sum("count").alias("answers"))
        .withColumn("previous_version", F.lag("workflow_version").over(version_window))
        .withColumn("previous_answers", F.lag("answers").over(version_window))
        .filter(F.col("previous_version").isNotNull())
    )
    pair_keys = [*version_keys, "previous_version", "answers", "previous_answers"]
    current = version_pairs.join(counts, version_keys).select(
        *pair_keys, "value", (F.col("count") / F.col("answers")).alias("change")
    )
    previous_counts = counts.withColumnRenamed("workflow_version", "previous_version")
    previous = version_pairs.join(previous_counts, [*QUESTION_KEYS, "previous_version"])
    return (
        current.union(
            previous.select(
                *pair_keys, "value", -F.col("count") / F.col("previous_answers")
            )
        )
        .groupBy(*pair_keys, "value")
        .agg(F.abs(F.sum("change")).alias("change"))
        .groupBy(*pair_keys)
        .agg(F.least(F.sum("change") / 2, F.lit(1.0)).alias("distance"))
    )


def count_task_transitions(classifications: DataFrame) -> DataFrame:
    """Count transitions between different tasks. A null task marks the start or end of a record."""
    null_padding = F.array(F.lit(None).cast("string"))
    from_tasks = F.concat(null_padding, "answered_tasks")
    to_tasks = F.concat("answered_tasks", null_padding)
    return (
        classifications.filter(F.col("workflow_id").isNotNull())
        .select(
            "workflow_id",
            "completed",
            F.inline(F.arrays_zip(from_tasks, to_tasks)).alias("from_task", "to_task"),
        )
        .filter(~(F.col("from_task") == F.col("to_task")).eqNullSafe(True))
        .groupBy("workflow_id", "from_task", "to_task")
        .agg(
            F.count("*").alias("moves"),
            F.count_if(~F.col("completed")).alias("draft_moves"),
        )
        .withColumn("share", share_within("moves", "workflow_id", "from_task"))
    )


def _filter_survey_choices(annotations: DataFrame) -> DataFrame:
    return annotations.filter(
        F.col("choice").isNotNull() & F.col("workflow_id").isNotNull()
    )


def compute_filter_usage(annotations: DataFrame) -> DataFrame:
    """Count choices per survey filter. ``lift`` is a choice's share under the filter divided by its overall share."""
    choices = _filter_survey_choices(annotations)
    filter_keys = [*QUESTION_KEYS, "filter_name", "filter_value"]
    overall = choices.groupBy(*QUESTION_KEYS, "choice").count()
    overall = overall.select(
        *QUESTION_KEYS,
        "choice",
        share_within("count", *QUESTION_KEYS).alias("overall_share"),
    )
    return (
        choices.select(
            *QUESTION_KEYS,
            "choice",
            F.explode("filters").alias("filter_name", "filter_value"),
        )
        .groupBy(*filter_keys, "choice")
        .agg(F.count("*").alias("picks"))
        .withColumn("share", share_within("picks", *filter_keys))
        .join(overall, [*QUESTION_KEYS, "choice"])
        .select(
            *filter_keys,
            "choice",
            "picks",
            "share",
            (F.col("share") / F.col("overall_share")).alias("lift"),
        )
    )


def mine_association_rules(
    annotations: DataFrame, min_baskets: int = 2, support_denominator: int = 500
) -> DataFrame:
    """Mine association rules between survey choices, with confidence and lift.

    Each record's distinct choices form a basket. An itemset yields rules if it occurs in at least ``min_baskets`` of
    its workflow's baskets and its support in that workflow is at least ``1 / support_denominator``.
    """
    basket_counts = materialize(
        _filter_survey_choices(annotations)
        .groupBy("workflow_id", "id")
        .agg(F.sort_array(F.collect_set("choice")).alias("items"))
        .groupBy("workflow_id", "items")
        .agg(F.count("*").alias("baskets"))
    )
    totals = basket_counts.groupBy("workflow_id").agg(F.sum("baskets").alias("total"))
    is_frequent = (F.col("baskets") >= min_baskets) & (
        F.col("baskets") * support_denominator >= F.col("total")
    )
    itemsets = frequent_itemsets(
        attach(basket_counts, totals, ["workflow_id"]),
        ["workflow_id", "total"],
        is_frequent,
    )

    antecedents = itemsets.select(
        "workflow_id",
        F.col("itemset").alias("antecedent"),
        F.col("baskets").alias("given"),
    )
    consequents = itemsets.filter(F.size("itemset") == 1).select(
        "workflow_id",
        F.col("itemset")[0].alias("consequent"),
        (F.col("baskets") / F.col("total")).alias("base_rate"),
    )
    confidence = F.col("baskets") / F.col("given")
    return (
        itemsets.filter(F.size("itemset") > 1)
        .withColumn("consequent", F.explode("itemset"))
        .withColumn("antecedent", F.array_remove("itemset", F.col("consequent")))
        .join(antecedents, ["workflow_id", "antecedent"])
        .join(consequents, ["workflow_id", "consequent"])
        .withColumns(
            {"confidence": confidence, "lift": confidence / F.col("base_rate")}
        )
        .select(
            "workflow_id", "antecedent", "consequent", "baskets", "confidence", "lift"
        )
    )
