"""Report entry points that take a Spark session and a directory of tables (see ``sources.folder``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdtab.analytics import (
    answers,
    behaviour,
    consensus,
    marks,
    participation,
    sketches,
    warehouse_quality,
)
from crowdtab.scratch import materialize
from crowdtab.sources.folder import TableFolder


def warehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that are inconsistent across the three warehouse tables."""
    return warehouse_quality.audit_consistency(TableFolder(spark, data_dir).tables())


def export_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored records by export outcome: exported, duplicated or dropped."""
    folder = TableFolder(spark, data_dir)
    return warehouse_quality.count_export_losses(folder.tables(), folder.wording())


def missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that annotations reference but their workflow does not define."""
    folder = TableFolder(spark, data_dir)
    return warehouse_quality.find_missing_labels(folder.tables(), folder.wording())


def answer_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each labelled answer."""
    folder = TableFolder(spark, data_dir)
    return answers.compute_answer_distribution(folder.tables(), folder.wording())


def version_answer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the answer distribution between consecutive workflow versions."""
    return answers.compute_version_drift(TableFolder(spark, data_dir).tables())


def task_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between tasks, including exit points."""
    return answers.count_task_transitions(
        TableFolder(spark, data_dir).tables().classifications
    )


def survey_filter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize survey filter usage by resulting choice."""
    return answers.compute_filter_usage(
        TableFolder(spark, data_dir).tables().annotations
    )


def choice_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules for co-occurring survey choices."""
    return answers.mine_association_rules(
        TableFolder(spark, data_dir).tables().annotations
    )


def question_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the majority answer per subject and question."""
    folder = TableFolder(spark, data_dir)
    return consensus.compute_question_consensus(folder.tables(), folder.wording())


def survey_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consensus survey choices for each subject."""
    return consensus.compute_survey_consensus(TableFolder(spark, data_dir).tables())


def subject_retirement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each subject reached five volunteers and the classifications it received afterwards."""
    return consensus.compute_subject_retirement(
        TableFolder(spark, data_dir).tables().classifications
    )


def contested_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty subject-question pairs with the most disagreement per workflow."""
    return consensus.find_contested_subjects(TableFolder(spark, data_dir).tables())


def task_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chance-corrected inter-rater agreement for each question."""
    return consensus.compute_task_agreement(TableFolder(spark, data_dir).tables())


def crowd_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many votes a question needs for its majority answer to converge."""
    return consensus.compute_crowd_size_curve(TableFolder(spark, data_dir).tables())


def gold_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each volunteer's accuracy against the gold-standard answers."""
    return consensus.compute_gold_accuracy(TableFolder(spark, data_dir).tables())


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy on gold-standard subjects by volunteer experience in the workflow."""
    return consensus.compute_learning_curve(TableFolder(spark, data_dir).tables())


def gold_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of survey choices against the gold standard."""
    return consensus.compute_gold_confusion_matrix(
        TableFolder(spark, data_dir).tables()
    )


def mark_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bounding box, length and area of each mark."""
    return marks.compute_geometry(TableFolder(spark, data_dir).tables().annotations)


def mark_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heatmap of image positions for each drawing tool."""
    return marks.compute_heatmap(TableFolder(spark, data_dir).tables())


def mark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure bounding box overlap between marks from different records on the same subject."""
    return marks.compute_overlap(TableFolder(spark, data_dir).tables())


def mark_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the clicks on each subject into objects."""
    return marks.find_clusters(TableFolder(spark, data_dir).tables())


def mark_detail_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plurality answer to each follow-up question for each click cluster."""
    return marks.compute_detail_consensus(TableFolder(spark, data_dir).tables())


def click_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each volunteer's click precision and recall against the consensus clusters."""
    return marks.compute_click_accuracy(TableFolder(spark, data_dir).tables())


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and distinct volunteers per workflow, per project and overall."""
    return participation.compute_activity_rollup(
        TableFolder(spark, data_dir).tables().classifications
    )


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and active, new and weekly active volunteers per project and day."""
    return participation.compute_daily_activity(
        TableFolder(spark, data_dir).tables().classifications
    )


def project_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most active users and groups per project and month."""
    return participation.build_leaderboard(
        TableFolder(spark, data_dir).tables().classifications
    )


def effort_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each project's records are among its top contributors."""
    return participation.compute_effort_concentration(
        TableFolder(spark, data_dir).tables().classifications
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new users."""
    return participation.compute_cohort_retention(
        TableFolder(spark, data_dir).tables().classifications
    )


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each project's activity by the volunteer's local weekday and hour."""
    return participation.count_by_local_hour(TableFolder(spark, data_dir).tables())


def display_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize usage, image scale and record duration by browser and screen size."""
    return participation.summarize_displays(
        TableFolder(spark, data_dir).tables().metadata
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to fifty completed records per workflow for manual review."""
    return participation.sample_for_review(
        TableFolder(spark, data_dir).tables().classifications
    )


def volunteer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each volunteer's activity and report the time spent per session."""
    return behaviour.sessionize(TableFolder(spark, data_dir).tables())


def rapid_submitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find volunteers whose submission rate is implausibly high for a human."""
    return behaviour.find_rapid_submitters(
        TableFolder(spark, data_dir).tables().classifications
    )


def anonymous_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute anonymous records to the user who subsequently signed in from the same IP address."""
    return behaviour.attribute_anonymous_records(
        TableFolder(spark, data_dir).tables().classifications
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user accounts linked by shared IP addresses."""
    return behaviour.find_linked_accounts(
        TableFolder(spark, data_dir).tables().classifications
    )


def approx_volunteer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct volunteers and subjects per project and month, with totals, from materialized sketches."""
    monthly_sketches = materialize(
        sketches.build_monthly_sketches(
            TableFolder(spark, data_dir).tables().classifications
        )
    )
    return sketches.estimate_distinct_counts(monthly_sketches)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 record duration per workflow."""
    return sketches.estimate_duration_quantiles(
        TableFolder(spark, data_dir).tables().metadata
    )


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IP addresses by their estimated share of all records."""
    return sketches.find_heavy_hitter_ips(
        TableFolder(spark, data_dir).read("classifications")
    )


def approx_project_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of volunteers shared by each pair of projects."""
    return sketches.estimate_project_overlap(
        TableFolder(spark, data_dir).tables().classifications
    )
