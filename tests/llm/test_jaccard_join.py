"""Tests for the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import pytest

from crowdtab.llm.chosen_path import compute_required_runs
from crowdtab.llm.jaccard_join import JoinSettings, cluster_near_duplicates
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    prose,
    table,
    split_words,
)
from tests.support.compare import assert_same_rows


def edited(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def brute_force(rows):
    def get_shingles(text):
        words = [word.lower() for word in split_words(text)]
        return {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [get_shingles(row[1]) for row in rows]
    link_counts = [0] * len(rows)
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 5 * len(shingle_sets[a] & shingle_sets[b]) >= 4 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            if clusters[a] is not clusters[b]:
                merged = clusters[a] | clusters[b]
                for member in merged:
                    clusters[member] = merged
    return [
        {
            "doc_id": row[0],
            "class_id": min(rows[i][0] for i in members),
            "n_links": count,
            "class_size": len(members),
        }
        for row, members, count in zip(rows, clusters, link_counts)
    ]


def test_clusters_and_link_counts_match_brute_force(spark):
    unique_words = [f"w{i}" for i in range(400)]
    texts = [
        prose(0),
        prose(0).upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        prose(1, 3000),
        edited(prose(1, 3000), 0, 20),
    ]
    texts += [edited(prose(2, 150), seed, seed % 4) for seed in range(150)]
    texts += [f"{prose(3, 80)} {prose(100 + seed, 20 + seed)}" for seed in range(80)]
    texts += [edited(prose(200 + seed // 3), seed, seed % 3) for seed in range(60)]
    # Add a chain of texts whose adjacent pairs are exactly at the similarity threshold, plus one text just below it.
    texts += [
        " ".join(unique_words[start : start + 94])
        for start in (*range(0, 200, 10), 201)
    ]
    rows = make_document_rows(texts)
    result = cluster_near_duplicates(
        table(spark, rows, DOCUMENTS_SCHEMA), JoinSettings(block_shingles=25_000)
    )
    assert result.dtypes == [
        (name, "bigint") for name in ("doc_id", "class_id", "n_links", "class_size")
    ]
    assert_same_rows(result, brute_force(rows))


def test_higher_recall_requires_more_runs():
    assert (
        compute_required_runs(1.0, 0.999)
        == 1
        < compute_required_runs(0.8, 0.9)
        < compute_required_runs(0.8, 0.999)
    )
    with pytest.raises(ValueError, match="out of reach"):
        compute_required_runs(0.8, 1.0)


def test_empty_table(spark):
    assert cluster_near_duplicates(table(spark, [], DOCUMENTS_SCHEMA)).isEmpty()
