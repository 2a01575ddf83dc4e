"""Test exact models against SQL, and fitted models for ground-truth recovery, held-out accuracy and data leakage."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from crowdtab.analytics.consensus_sql import GOLD_ACCURACY
from crowdtab.models import queries as models
from crowdtab.models.audience_sql import MEMBERSHIPS, USER_PROFILES
from crowdtab.models.outlines import outline_consensus
from crowdtab.models.predictions_sql import (
    RECORDS_WITH_TENURE,
    HELD_OUT_ATTEMPTS,
    HELD_OUT_USERS,
    TIMED_RECORDS,
)
from crowdtab.models.ranking_sql import PAIRWISE_SUBJECT_RANKING
from crowdtab.models.skill import fit_skill_and_difficulty
from crowdtab.models.voting import confusion_weighted_consensus
from crowdtab.models.voting_sql import CONFUSION_WEIGHTED_CONSENSUS, WEIGHTED_CONSENSUS
from crowdtab.operators.shared_sql import VOTES
from crowdtab.session import overridden
from crowdtab.sources.folder import TableFolder
from tests.support import plain
from tests.support.compare import assert_same_rows, run_query, rows_of
from tests.support.dataset import Dataset
from tests.support.plans import shuffles_of_writes

EXACT_MODELS = {
    models.weighted_consensus: WEIGHTED_CONSENSUS,
    models.confusion_weighted_consensus: CONFUSION_WEIGHTED_CONSENSUS,
    models.pairwise_subject_ranking: PAIRWISE_SUBJECT_RANKING,
}


def to_pandas(result):
    return pd.DataFrame(rows_of(result))


def roc_auc(labels, scores):
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def make_stored_tables(folder, submissions):
    """Write stored tables with one record per (user, subject, annotation) tuple."""
    records, annotations = [], []
    for record_id, (user_id, subject, annotation) in enumerate(submissions):
        records.append(
            {
                "id": record_id,
                "workflow_id": 1,
                "user_id": user_id,
                "subject_ids": [subject],
                "completed": True,
            }
        )
        annotations.append({"id": record_id, "task": "T"} | annotation)
    return Dataset.write(
        folder, stored_classifications=records, stored_annotations=annotations
    )


@pytest.mark.parametrize("model", EXACT_MODELS)
def test_model_matches_sql(spark, data, model):
    expected = data.sql(EXACT_MODELS[model])
    result = run_query(model, spark, data.path)
    assert result.columns == list(expected[0])
    assert_same_rows(result, expected)


def test_blocked_consensus_handles_volunteer_skew_and_avoids_shuffling_confusion_rates(
    spark, tmp_path
):
    pairs = [
        (user, subject)
        for user in range(12)
        for subject in range(30)
        if user == 0 or (user + subject) % 4 == 0
    ]
    dataset = make_stored_tables(
        tmp_path,
        [
            (user, str(subject), {"value": (subject + user // 9) % 3})
            for user, subject in pairs
        ],
    )
    tables = TableFolder(spark, dataset.path).tables()
    assert_same_rows(
        confusion_weighted_consensus(tables, block_cells=60),
        dataset.sql(CONFUSION_WEIGHTED_CONSENSUS),
    )
    with shuffles_of_writes() as shuffles:
        confusion_weighted_consensus(tables, iterations=1)
    assert not any({"voter", "truth"} <= columns for columns in shuffles)


def test_thousands_of_votes_on_one_subject_do_not_underflow(spark, tmp_path):
    dataset = make_stored_tables(
        tmp_path,
        [(user, "popular", {"value": int(user % 5 > 1)}) for user in range(5000)],
    )
    (consensus,) = rows_of(
        run_query(models.confusion_weighted_consensus, spark, dataset.path)
    )
    assert (consensus["voters"], consensus["value"], consensus["probability"]) == (
        5000,
        1,
        pytest.approx(1),
    )


def test_blocked_skill_fit_handles_subject_skew_and_avoids_shuffling_answers(
    spark, tmp_path
):
    pairs = [
        (user, subject)
        for user in range(30)
        for subject in range(12)
        if not subject or (user + subject) % 4 == 0
    ]
    dataset = make_stored_tables(
        tmp_path,
        [
            (user, str(subject), {"value": (subject + user // 20) % 3})
            for user, subject in pairs
        ],
    )
    tables = TableFolder(spark, dataset.path).tables()
    with shuffles_of_writes() as shuffles:
        single_block_rows = rows_of(fit_skill_and_difficulty(tables, iterations=2))
    assert not any("volunteer_effect" in columns for columns in shuffles)
    assert_same_rows(
        fit_skill_and_difficulty(tables, iterations=2, block_answers=20),
        single_block_rows,
    )


def test_recovers_simulated_skills_and_difficulties(spark, tmp_path):
    rng = random.Random(3)
    skills = {user: rng.gauss(2, 1) for user in range(60)}
    difficulties = {str(subject): rng.gauss(0, 1) for subject in range(150)}

    def simulate_answer(user, subject):
        odds = math.exp(skills[user] - difficulties[subject])
        return {"value": (int(subject) + rng.choices(range(3), [odds, 1, 1])[0]) % 3}

    dataset = make_stored_tables(
        tmp_path,
        [
            (user, subject, simulate_answer(user, subject))
            for user in skills
            for subject in difficulties
        ],
    )
    estimates = (
        to_pandas(run_query(models.skill_and_difficulty, spark, dataset.path))
        .set_index(["kind", "name"])
        .estimate
    )
    assert (
        estimates["volunteer"].corr(
            pd.Series({f"u:{user}": skill for user, skill in skills.items()})
        )
        > 0.9
    )
    assert estimates["subject"].corr(pd.Series(difficulties)) > 0.9


def test_unsupervised_skill_correlates_with_gold_accuracy(spark, large_sample):
    skills = to_pandas(
        run_query(models.skill_and_difficulty, spark, large_sample.path)
    ).query("kind == 'volunteer'")
    gold_scores = (
        to_pandas(large_sample.sql(GOLD_ACCURACY))
        .groupby("volunteer")
        .sum()
        .query("attempts >= 20")
    )
    assert len(gold_scores) >= 100
    assert (
        skills.set_index("name").estimate.corr(
            gold_scores.correct / gold_scores.attempts
        )
        > 0.7
    )


def test_every_volunteer_and_subject_gets_a_finite_estimate(spark, odd):
    estimates = rows_of(run_query(models.skill_and_difficulty, spark, odd.path))
    counts_sql = (
        "SELECT '{0}' AS kind, {0} AS name, count(*) AS answers FROM votes GROUP BY ALL"
    )
    expected = odd.sql(
        f"WITH {VOTES} {counts_sql.format('volunteer')} UNION ALL {counts_sql.format('subject')}"
    )
    assert_same_rows(expected, estimates)
    assert all(
        math.isfinite(row["estimate"]) and 0 <= row["accuracy"] <= 1
        for row in estimates
    )


def test_outline_consensus_ignores_direction_start_point_and_redundant_vertices(
    spark, tmp_path
):
    def make_drawing(user, *points):
        return user, "image", {"marking": [{"x": x, "y": y} for x, y in points]}

    square = [(100, 100), (200, 100), (200, 200), (100, 200)]
    drawings = [
        make_drawing(1, *square),
        make_drawing(2, *reversed(square)),
        make_drawing(3, *square[2:], *square[:2]),
        make_drawing(4, (100, 100), (100, 100), (130, 100), *square[1:], (100, 100)),
        make_drawing(5, (92, 95), (210, 104), (205, 212), (96, 190)),
        make_drawing(5, *square),
        make_drawing(1, (500, 0), (500, 300)),
        make_drawing(2, (502, 300), (498, 0)),
        make_drawing(3, (502, 0), (498, 300)),
        # These should be dropped: each was drawn by only one volunteer or has zero length.
        make_drawing(6, (350, 150), (650, 150)),
        make_drawing(7, (0, 0), (300, 0), (300, 300), (0, 300)),
        make_drawing(8, (9, 9), (9, 9)),
        make_drawing(9, (9, 9), (9, 9)),
    ]
    outlines = rows_of(
        run_query(
            models.outline_consensus, spark, make_stored_tables(tmp_path, drawings).path
        )
    )
    line, polygon = sorted(outlines, key=lambda row: row["kind"])
    assert (line["volunteers"], polygon["volunteers"], polygon["support"]) == (
        3,
        5,
        5 / 7,
    )
    assert sorted((endpoint["x"], endpoint["y"]) for endpoint in line["outline"]) == [
        (500, 0),
        (500, 300),
    ]
    centre_distances = [
        max(abs(vertex["x"] - 150), abs(vertex["y"] - 150))
        for vertex in polygon["outline"]
    ]
    assert centre_distances == pytest.approx([50] * 24)


def test_outline_consensus_does_not_merge_nearby_objects(spark, tmp_path):
    def make_box(x, y, width, height):
        return [
            (x + dx * width / 2, y + dy * height / 2)
            for dx, dy in ((-1, -1), (1, -1), (1, 1), (-1, 1))
        ]

    shapes_by_subject = {
        "squares": [make_box(105, 105, 10, 10), make_box(123, 105, 10, 10)],
        "bars": [make_box(300, 300, 200, 20), make_box(300, 300, 20, 200)],
        "nested": [make_box(300, 300, 20, 20), make_box(300, 300, 45, 45)],
        "lines": [[(0, 100), (300, 100)], [(0, 110), (300, 110)]],
        "field": [
            make_box(16 * x, 16 * y, 9 + x % 3, 9 + y % 3)
            for x in range(10)
            for y in range(10)
        ],
    }
    rng = random.Random(5)
    records = []
    annotations = []
    for subject, user_id in itertools.product(shapes_by_subject, range(4)):
        record = {
            "id": len(records),
            "workflow_id": 1,
            "user_id": user_id,
            "subject_ids": [subject],
        }
        records.append(record | {"completed": True})
        for shape in rng.sample(
            shapes_by_subject[subject], len(shapes_by_subject[subject])
        ):
            marking = [
                {"x": x + rng.uniform(-1, 1), "y": y + rng.uniform(-1, 1)}
                for x, y in shape
            ]
            annotations += [
                {"id": records[-1]["id"], "task": "T", "marking": marking}
            ] * (1 + user_id % 2)
    dataset = Dataset.write(
        tmp_path, stored_classifications=records, stored_annotations=annotations
    )

    outlines = rows_of(run_query(models.outline_consensus, spark, dataset.path))
    assert Counter(row["subject"] for row in outlines) == {
        subject: len(shapes) for subject, shapes in shapes_by_subject.items()
    }
    assert all(row["volunteers"] == 4 and row["spread"] < 3 for row in outlines)


def test_outlines_of_edge_case_shapes_are_complete_and_finite(spark, odd):
    outlines = rows_of(
        outline_consensus(TableFolder(spark, odd.path).tables(), min_volunteers=1)
    )
    assert {(row["kind"], len(row["outline"])) for row in outlines} == {
        ("line", 2),
        ("polygon", 24),
    }
    assert all(
        math.isfinite(row["spread"]) and 0 < row["support"] <= 1 for row in outlines
    )


def test_answer_correctness_model_meets_auc_threshold(spark, large_sample):
    predictions = to_pandas(
        run_query(models.predict_answer_correct, spark, large_sample.path)
    )
    assert roc_auc(predictions.correct, predictions.probability) >= 0.8


def test_held_out_gold_answers_do_not_leak(spark, odd, tmp_path):
    def is_held_out_gold(record):
        return (
            record["gold_standard"]
            and record["subject_ids"]
            and record["subject_ids"][0].endswith(("0", "5"))
        )

    held_out_ids = {
        record["id"]
        for record in odd.rows("stored_classifications")
        if is_held_out_gold(record)
    }
    modified = odd.edited(
        tmp_path,
        "stored_annotations",
        lambda row: row["id"] in held_out_ids and row["value"] is not None,
        value=77,
    )
    before, after = (
        rows_of(run_query(models.predict_answer_correct, spark, dataset.path))
        for dataset in (odd, modified)
    )
    assert_same_rows(odd.sql(HELD_OUT_ATTEMPTS), before)
    assert (
        any(row["correct"] for row in before)
        and len({row["probability"] for row in before}) > 1
    )
    assert_same_rows(after, [row | {"correct": False} for row in before])


def test_probability_defaults_to_half_for_single_class_training_data(
    spark, odd, tmp_path
):
    single_class_dataset = odd.edited(
        tmp_path, "stored_annotations", lambda row: True, value=1
    )
    predictions = rows_of(
        run_query(models.predict_answer_correct, spark, single_class_dataset.path)
    )
    assert {row["probability"] for row in predictions} == {0.5}


def test_volunteer_return_model_beats_random_baseline(spark, large_sample):
    predictions = rows_of(
        run_query(models.predict_volunteer_return, spark, large_sample.path)
    )
    assert_same_rows(large_sample.sql(HELD_OUT_USERS), predictions)
    assert (
        roc_auc(to_pandas(predictions).returned, to_pandas(predictions).probability)
        >= 0.56
    )


def test_user_activity_after_first_day_does_not_leak(spark, sample, tmp_path):
    later_record_ids = {
        row["id"]
        for row in sample.sql(RECORDS_WITH_TENURE)
        if row["days"] >= 1 and row["user_id"] % 5 == 0
    }
    (latest,) = sample.sql(
        "SELECT max(created_at) AS created_at FROM stored_classifications WHERE user_id IS NOT NULL"
    )
    modified = sample.edited(
        tmp_path,
        "stored_classifications",
        lambda row: row["id"] in later_record_ids,
        **latest,
        project_id=-1,
    )
    before, after = (
        rows_of(run_query(models.predict_volunteer_return, spark, dataset.path))
        for dataset in (sample, modified)
    )
    assert any(row["returned"] for row in before)
    assert_same_rows(after, [row | {"returned": False} for row in before])


def test_duration_model_beats_mean_baseline(spark, large_sample):
    durations = to_pandas(large_sample.sql(TIMED_RECORDS))
    predictions = to_pandas(
        run_query(models.predict_duration, spark, large_sample.path)
    )
    model_error = np.log(predictions.seconds / predictions.predicted_seconds)
    baseline_error = (
        np.log(predictions.seconds)
        - np.log(durations.seconds[durations.id % 5 != 0]).mean()
    )
    assert np.linalg.norm(model_error) <= 0.75 * np.linalg.norm(baseline_error)


def test_held_out_durations_do_not_leak(spark, odd, tmp_path):
    held_out = [row for row in odd.sql(TIMED_RECORDS) if row["id"] % 5 == 0]
    timestamps = {
        "started_at": "2023-01-01T00:00:00Z",
        "finished_at": "2023-01-01T00:00:07Z",
    }
    held_out_ids = {row["id"] for row in held_out}
    modified = odd.edited(
        tmp_path, "stored_metadata", lambda row: row["id"] in held_out_ids, **timestamps
    )
    before, after = (
        rows_of(run_query(models.predict_duration, spark, dataset.path))
        for dataset in (odd, modified)
    )
    assert_same_rows(held_out, before)
    assert all(0 < row["predicted_seconds"] < math.inf for row in before)
    assert_same_rows(after, [row | {"seconds": 7.0} for row in before])


def test_segments_group_similar_users(spark, sample):
    users = to_pandas(run_query(models.volunteer_segments, spark, sample.path))
    log_features = np.log(users.drop(columns=["user_id", "segment"]))
    scaled_features = (log_features - log_features.mean()) / log_features.std()
    residuals = scaled_features - scaled_features.groupby(users.segment).transform(
        "mean"
    )
    assert set(users.segment) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.2 * (scaled_features**2).sum().sum()
    assert (
        scaled_features.sum(axis="columns")
        .groupby(users.segment)
        .mean()
        .is_monotonic_increasing
    )


def test_identical_profiles_share_a_segment(spark, odd):
    users = rows_of(run_query(models.volunteer_segments, spark, odd.path))
    assert_same_rows(odd.sql(USER_PROFILES), users)
    users_by_profile = plain.group_by(
        users, "records", "active_days", "projects", "span_days"
    )
    assert all(
        len(plain.group_by(group, "segment")) == 1
        for group in users_by_profile.values()
    )


def test_recommendations_meet_recall_threshold_on_held_out_projects(
    spark, large_sample
):
    held_out = to_pandas(large_sample.sql(MEMBERSHIPS)).query("hidden")
    recommendations = to_pandas(
        run_query(models.recommend_projects, spark, large_sample.path)
    )
    assert len(held_out.merge(recommendations)) >= 0.4 * len(held_out)


def test_recommends_top_unseen_projects_for_every_user(spark, data):
    training_rows = [row for row in data.sql(MEMBERSHIPS) if not row["hidden"]]
    recommendations = sorted(
        rows_of(run_query(models.recommend_projects, spark, data.path)),
        key=lambda row: row["rank"],
    )
    recs_by_user = plain.group_by(recommendations, "user_id")
    for user, memberships in plain.group_by(training_rows, "user_id").items():
        unseen_ids = {row["project_id"] for row in training_rows} - {
            row["project_id"] for row in memberships
        }
        scores = [row["score"] for row in recs_by_user[user]]
        assert (
            len(unseen_ids & {row["project_id"] for row in recs_by_user[user]})
            == len(scores)
            == min(3, len(unseen_ids))
        )
        assert [row["rank"] for row in recs_by_user[user]] == [1, 2, 3][: len(scores)]
        assert scores == sorted(scores, reverse=True)


def test_shape_clustering_does_not_shuffle_paths(spark, tmp_path):
    square = [
        {"x": float(x), "y": float(y)} for x, y in ((0, 0), (50, 0), (50, 50), (0, 50))
    ]
    dataset = make_stored_tables(
        tmp_path,
        [
            (user, "image", {"frame": 0, "tool": 0, "marking": square})
            for user in range(3)
        ],
    )
    with shuffles_of_writes() as shuffles:
        (consensus,) = rows_of(
            outline_consensus(TableFolder(spark, dataset.path).tables())
        )
    assert consensus["volunteers"] == 3
    assert sum("path" in columns for columns in shuffles) <= 2


def test_each_clustering_pass_shuffles_only_the_features_it_compares(spark, tmp_path):
    line = [{"x": 0.0, "y": 0.0}, {"x": 50.0, "y": 0.0}]
    dataset = make_stored_tables(
        tmp_path,
        [
            (user, "image", {"frame": 0, "tool": 0, "marking": line})
            for user in range(3)
        ],
    )
    with overridden(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), shuffles_of_writes() as shuffles:
        (consensus,) = rows_of(
            outline_consensus(TableFolder(spark, dataset.path).tables())
        )
    assert consensus["volunteers"] == 3
    point_shuffles = [columns for columns in shuffles if {"shape", "x", "y"} <= columns]
    assert point_shuffles and not any(
        columns & {"drawer", "centre", "stretch"} for columns in point_shuffles
    )
