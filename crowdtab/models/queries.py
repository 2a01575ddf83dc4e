"""Model entry points, each taking a SparkSession and a directory of tables (see ``sources.folder``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crowdtab.models import audience, outlines, predictions, ranking, skill, voting
from crowdtab.sources.folder import TableFolder


def weighted_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each answer's vote share, weighting volunteers by their agreement with other volunteers."""
    return voting.weighted_consensus(TableFolder(spark, data_dir).tables())


def confusion_weighted_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each subject's most likely answer using per-volunteer confusion matrices."""
    return voting.confusion_weighted_consensus(TableFolder(spark, data_dir).tables())


def skill_and_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate volunteer skill and subject difficulty without gold labels."""
    return skill.fit_skill_and_difficulty(TableFolder(spark, data_dir).tables())


def pairwise_subject_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a strength score for each subject from pairwise comparisons."""
    folder = TableFolder(spark, data_dir)
    return ranking.fit_subject_strengths(folder.tables(), folder.read("workflows"))


def outline_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a consensus line or polygon for each object that volunteers drew."""
    return outlines.outline_consensus(TableFolder(spark, data_dir).tables())


def predict_answer_correct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each answer on a held-out gold subject is correct."""
    return predictions.predict_answer_correctness(TableFolder(spark, data_dir).tables())


def predict_volunteer_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each held-out user returns within a month, based on first-day activity."""
    return predictions.volunteer_return(TableFolder(spark, data_dir).tables())


def predict_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each held-out record."""
    return predictions.predict_durations(TableFolder(spark, data_dir).tables())


def volunteer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by activity profile."""
    return audience.segment_users(TableFolder(spark, data_dir).tables().classifications)


def recommend_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three new projects per user, holding out one in five users' latest project to measure hit rate."""
    train_memberships = audience.hold_out_last_projects(
        TableFolder(spark, data_dir).tables().classifications
    )
    return audience.recommend_projects(train_memberships)
