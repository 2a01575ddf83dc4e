"""Warehouse data quality checks: consistency across the three tables, and data that an export would lose."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtab.functions.text import answer_key, question_key, tool_key
from crowdtab.operators.normalize import Tables
from crowdtab.operators.wording import WorkflowTexts, extract_labels


def audit_consistency(tables: Tables) -> DataFrame:
    """Return one row per record id and problem: 'no_classification', 'no_metadata', 'tasks_differ' or 'keys_differ'."""
    keys = F.struct("project_id", "workflow_id")
    annotation_summary_df = (
        tables.annotations.groupBy("id", "task", keys.alias("keys"))
        .count()
        .groupBy("id")
        .agg(
            F.sum("count").alias("annotation_rows"),
            F.sort_array(F.collect_list(F.struct("task", "count", "keys"))).alias(
                "stored"
            ),
        )
    )
    joined_df = (
        tables.classifications.select("id", keys.alias("keys"), "answered_tasks")
        .join(tables.metadata.select("id", keys.alias("metadata_keys")), "id", "full")
        .join(annotation_summary_df, "id", "full")
        .fillna(0, ["annotation_rows"])
    )

    def repeat_task(group: Column) -> Column:
        return F.array_repeat(group["task"], group["count"].cast("int"))

    tasks_differ = (F.col("annotation_rows") != F.array_size("answered_tasks")) | (
        F.sort_array("answered_tasks") != F.flatten(F.transform("stored", repeat_task))
    )
    annotation_keys_differ = F.exists(
        "stored", lambda group: group["keys"] != F.col("keys")
    )
    keys_differ = (F.col("metadata_keys") != F.col("keys")) | annotation_keys_differ
    checks = {
        "no_classification": F.col("keys").isNull(),
        "no_metadata": F.col("keys").isNotNull() & F.col("metadata_keys").isNull(),
        "tasks_differ": tasks_differ,
        "keys_differ": keys_differ,
    }
    failed_checks = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return joined_df.select(
        "id", F.explode(failed_checks).alias("problem"), "annotation_rows"
    )


def count_export_losses(tables: Tables, texts: WorkflowTexts) -> DataFrame:
    """Count the records an export would include, duplicate or drop (by reason), per project and workflow."""
    text_counts_df = (
        texts.primary_texts().groupBy("workflow_id").agg(F.count("*").alias("texts"))
    )
    workflows_df = (
        texts.primary_languages()
        .join(text_counts_df, "workflow_id", "left")
        .fillna(0, ["texts"])
    )
    record_counts_df = (
        tables.classifications.select("id", "project_id", "workflow_id")
        .join(
            tables.annotations.groupBy("id").agg(F.count("*").alias("annotations")),
            "id",
            "left",
        )
        .join(
            tables.metadata.select("id", F.lit(True).alias("has_metadata")),
            "id",
            "left",
        )
        .groupBy(
            "project_id",
            "workflow_id",
            "has_metadata",
            F.col("annotations").isNotNull().alias("has_annotations"),
        )
        .agg(
            F.count("*").alias("records"),
            F.zeroifnull(F.sum("annotations")).alias("annotation_rows"),
        )
    )
    outcome = (
        F.when(F.col("project_id").isNull(), "no_project")
        .when(~F.col("has_annotations"), "no_annotations")
        .when(F.col("has_metadata").isNull(), "no_metadata")
        .when(F.col("texts").isNull(), "no_workflow")
        .when(F.col("texts") == 0, "no_text")
        .when(F.col("texts") > 1, "multiplied")
        .otherwise("exported")
    )
    fanout = F.when(
        F.col("outcome").isin("multiplied", "exported"), F.col("texts")
    ).otherwise(0)
    return (
        record_counts_df.join(workflows_df, "workflow_id", "left")
        .withColumn("outcome", outcome)
        .groupBy("project_id", "workflow_id", "outcome")
        .agg(
            F.sum("records").alias("records"),
            F.sum("annotation_rows").alias("annotation_rows"),
            F.sum(F.col("annotation_rows") * fanout).alias("export_rows"),
        )
    )


def find_missing_labels(tables: Tables, texts: WorkflowTexts) -> DataFrame:
    """Find question, answer and tool keys used by annotations but missing from all primary texts of their workflow."""
    records_df = tables.classifications.filter(F.col("workflow_id").isNotNull()).select(
        "id", "workflow_id", "created_at"
    )
    label_keys_df = texts.lookup_side(
        extract_labels(texts.primary_texts()).select("workflow_id", "text_key")
    )
    return (
        tables.annotations.select("id", "task", "value", "tool")
        .join(records_df, "id")
        .withColumn(
            "text_key", F.explode(F.array(question_key(), answer_key(), tool_key()))
        )
        .filter(F.col("text_key").isNotNull())
        .join(label_keys_df, ["workflow_id", "text_key"], "left_anti")
        .groupBy("workflow_id", "text_key")
        .agg(
            F.count("*").alias("annotations"),
            F.count_distinct("id").alias("records"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
    )
