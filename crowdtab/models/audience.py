"""User segmentation and project recommendation models."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdtab.functions.clock import utc_day
from crowdtab.operators.groups import attach, share_within, top_per_group
from crowdtab.scratch import materialize
from crowdtab.session import run_concurrently

_PROFILE_FEATURES = ("records", "active_days", "projects", "span_days")


def segment_users(
    classifications: DataFrame, n_segments: int = 5, n_init: int = 4
) -> DataFrame:
    """Return each user's record count, active days, project count, activity span in days and ``segment``.

    Segments are k-means clusters of the four features after log transformation and standardisation, taken from the
    lowest-cost of ``n_init`` runs. They are numbered from least to most active.
    """
    day = utc_day("created_at")
    users = materialize(
        classifications.dropna(subset=["user_id", "project_id", "created_at"])
        .groupBy("user_id")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct(day).alias("active_days"),
            F.count_distinct("project_id").alias("projects"),
            (F.datediff(F.max(day), F.min(day)) + 1).alias("span_days"),
        )
    )
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))

    log_features = users.withColumn(
        "logarithms", array_to_vector(F.array(*map(F.ln, _PROFILE_FEATURES)))
    )
    scaler = StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
    profiles = scaler.fit(log_features).transform(log_features)

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=n_segments, seed=seed, tol=1e-3).fit(profiles)

    models = run_concurrently(classifications.sparkSession, fit_kmeans, range(n_init))
    best = min(models, key=lambda model: model.summary.trainingCost)
    activity = [
        (centroid.sum(), cluster)
        for cluster, centroid in enumerate(best.clusterCenters())
    ]
    segment_ids = [sorted(activity).index(entry) for entry in activity]
    return best.transform(profiles).select(
        *users.columns, F.lit(segment_ids)[F.col("prediction")].alias("segment")
    )


def hold_out_last_projects(
    classifications: DataFrame, holdout_modulus: int = 5
) -> DataFrame:
    """Return user-project pairs, holding out the most recently joined project of one in ``holdout_modulus`` users.

    A user's only project is never held out. A recommender trained on the result can be evaluated by its hit rate on
    the held-out projects.
    """
    by_user = Window.partitionBy("user_id")
    memberships = classifications.dropna(subset=["user_id", "project_id"]).groupBy(
        "user_id", "project_id"
    )
    is_holdout_candidate = (F.col("first_id") == F.max("first_id").over(by_user)) & (
        F.count("*").over(by_user) > 1
    )
    return (
        memberships.agg(F.min("id").alias("first_id"))
        .withColumn(
            "hidden", (F.col("user_id") % holdout_modulus == 0) & is_holdout_candidate
        )
        .filter(~F.col("hidden"))
        .select("user_id", "project_id")
    )


def recommend_projects(
    memberships: DataFrame, top_k: int = 3, popularity_weight: float = 0.05
) -> DataFrame:
    """Recommend the ``top_k`` highest-scoring projects that each user has not worked on.

    A project's score is the probability of reaching it by a two-step random walk (project -> member -> project) from
    one of the user's projects. A small popularity term breaks ties and acts as a fallback when the walk reaches no
    new projects. Each distinct set of projects is scored once, against every project; the model has one row per
    project pair.
    """
    users = materialize(
        memberships.dropna(subset=["user_id", "project_id"])
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set("project_id")).alias("projects"))
    )
    # Add every user to a null sentinel project; transitions from it measure global popularity.
    origins = (
        users.groupBy("projects")
        .count()
        .withColumn("origin", F.explode(F.array_append("projects", F.lit(None))))
    )
    transitions = (
        origins.withColumn("project_id", F.explode("projects"))
        .groupBy("origin", "project_id")
        .agg(F.sum(F.col("count") / F.size("projects")).alias("flow"))
        .withColumn("chance", share_within("flow", "origin"))
    )
    weight = F.when(F.col("origin").isNull(), popularity_weight).otherwise(
        (1 - popularity_weight) / F.size("projects")
    )
    scores = (
        attach(origins, transitions, ["origin"])
        .filter(~F.array_contains("projects", F.col("project_id")))
        .groupBy("projects", "project_id")
        .agg(F.sum(weight * F.col("chance")).alias("score"))
    )
    top_projects = top_per_group(
        scores, ["projects"], [F.desc("score"), "project_id"], top_k
    )
    return attach(users, top_projects, ["projects"]).select(
        "user_id", "rank", "project_id", "score"
    )
