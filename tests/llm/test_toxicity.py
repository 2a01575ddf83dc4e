"""Test the index against brute-force search and the classifier on held-out texts. All insults are fictional."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from crowdtab.llm import toxicity, whole_vectors
from crowdtab.llm.block_max import BlockMaxIndex
from crowdtab.llm.example_index import ExampleIndex, pack_shard
from crowdtab.llm.queries import rate_toxicity
from crowdtab.llm.toxicity import ToxicitySettings, score_toxicity
from crowdtab.llm.words import Words, hash_strings, lengths_to_offsets
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    prose,
    table,
)
from tests.support.compare import rows_of

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grobnik", "snarfle", "blätzer", "wumpus"]


@pytest.mark.parametrize("k", [1, 10, 5000])
def test_block_max_pruning_matches_brute_force(k):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 9, (3000, 40)) * (rng.random((3000, 40)) < 0.08) / 8
    index = BlockMaxIndex.build(*np.nonzero(matrix), matrix[matrix > 0], 41)
    for query in matrix[:100]:
        products = matrix @ query
        expected_ids = np.argsort(-products, kind="stable")[
            : min(k, np.count_nonzero(products))
        ]
        ids, scores = index.nearest(np.flatnonzero(query), query[query > 0], k)
        assert (ids.tolist(), scores.tolist()) == (
            expected_ids.tolist(),
            products[expected_ids].tolist(),
        )


def test_detects_injected_insults_without_flagging_cooccurring_words(spark):
    def make_text(seed):
        insults = (
            random.Random(seed).sample(INSULTS, 1 + seed % 2) if seed % 5 == 0 else []
        )
        return " ".join([prose(seed), *insults])

    shared_prefix_texts = [f"grobnik marmalade {prose(i, 5)}" for i in range(40)]
    held_out_texts = [
        f"{prose(1, 100_000)} (WUMPUS!)",
        "Blätzer",
        "marmalade",
        *EDGE_CASE_TEXTS,
    ]
    rows = make_document_rows(
        [*map(make_text, range(300)), *shared_prefix_texts, *held_out_texts]
    )
    toxic_ids = {*range(0, 300, 5), *range(300, 342)}
    labels = [
        (doc_id, int(doc_id in toxic_ids)) for doc_id in (*range(200), *range(300, 340))
    ]
    labels += [(0, 0), (201, None), (None, 1), (999, 1)]
    result = rows_of(
        score_toxicity(
            table(spark, rows, DOCUMENTS_SCHEMA), table(spark, labels, LABELS_SCHEMA)
        )
    )

    assert len(result) == len(rows)
    for row in result:
        assert (
            (0.7 < row["score"] <= 1)
            if row["doc_id"] in toxic_ids
            else (0 <= row["score"] < 0.1)
        )
        assert set(row["terms"]) <= set(INSULTS)
        assert bool(row["neighbours"]) == (row["doc_id"] in toxic_ids)
        assert all(neighbour["doc_id"] in toxic_ids for neighbour in row["neighbours"])


def test_duplicates_count_once_in_term_selection_and_postings(spark):
    texts = [
        f"{prose(i)} {'grobnik ' * (i % 5 == 0) * (1 + i // 5)}" for i in range(100)
    ]
    rows = make_document_rows([*texts, *["the grobnik is a bird"] * 200])
    labels = table(
        spark,
        [(doc_id, int(doc_id < 100 and doc_id % 5 == 0)) for doc_id in range(300)],
        LABELS_SCHEMA,
    )
    result = rows_of(
        score_toxicity(
            table(spark, rows, DOCUMENTS_SCHEMA),
            labels,
            ToxicitySettings(max_postings=20),
        )
    )
    toxic_rows = [row for row in result if row["doc_id"] in range(0, 100, 5)]
    assert [(row["terms"], len(row["neighbours"])) for row in toxic_rows] == [
        (["grobnik"], 10)
    ] * 21


def test_texts_without_discriminative_terms_get_exact_neighbours_over_all_terms(spark):
    texts = [f"{prose(i, 12)} only{i} pair{i // 2}" for i in range(80)]
    texts += [f"{texts[7]} too"]
    docs = table(spark, list(enumerate(texts)), "doc_id bigint, text string")
    labels = table(
        spark,
        [(doc_id, int(doc_id in (7, 20, 33, 46))) for doc_id in range(60)],
        LABELS_SCHEMA,
    )
    result = rows_of(score_toxicity(docs, labels, ToxicitySettings(max_postings=500)))

    counts = pd.DataFrame([Counter(text.split()) for text in texts])
    vectors = (
        ((1 + np.log(counts)) * (1 + np.log((1 + len(texts)) / (1 + counts.count()))))
        .fillna(0)
        .to_numpy()
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for row in result:
        cosines, neighbours = (
            unit_vectors[:60] @ unit_vectors[row["doc_id"]],
            row["whole_text_neighbours"],
        )
        assert [hit["cosine"] for hit in neighbours] == pytest.approx(
            sorted(cosines)[::-1][:10], abs=1e-5
        )
        assert all(
            hit["cosine"] == pytest.approx(cosines[hit["doc_id"]], abs=1e-5)
            for hit in neighbours
        )
    assert {row["doc_id"] for row in result if row["score"] > 0.7} == {
        7,
        20,
        33,
        46,
        80,
    }


def test_held_out_accuracy_and_calibration(spark, large_sample):
    scored = (
        rate_toxicity(spark, large_sample.path)
        .where("held_out")
        .select("doc_id", "score", "predicted")
        .toPandas()
    )
    labelled = scored.merge(pd.read_parquet(f"{large_sample.path}/labels.parquet"))
    assert labelled[labelled.toxic == 1].predicted.mean() >= 0.85
    assert labelled[labelled.toxic == 0].predicted.mean() <= 0.003
    assert labelled.score.mean() == pytest.approx(labelled.toxic.mean(), abs=0.02)


@pytest.mark.parametrize("rows", [[], make_document_rows(["some text"])])
def test_score_is_neutral_without_labels(spark, rows):
    result = rows_of(
        score_toxicity(
            table(spark, rows, DOCUMENTS_SCHEMA), table(spark, [], LABELS_SCHEMA)
        )
    )
    assert [row["score"] for row in result] == [0.5] * len(rows)


def test_searches_once_per_index_and_multi_pass_matches_single_pass(spark, monkeypatch):
    texts = [f"{prose(i, 12)} only{i} pair{i // 2}" for i in range(80)]
    docs = table(spark, make_document_rows(texts), DOCUMENTS_SCHEMA)
    labels = table(spark, [(doc_id, 0) for doc_id in range(60)], LABELS_SCHEMA)
    search_calls = []
    original_search = whole_vectors._search
    monkeypatch.setattr(
        whole_vectors,
        "_search",
        lambda *args: search_calls.append(1) or original_search(*args),
    )

    def compute_cosines(max_postings):
        scored = score_toxicity(
            docs, labels, ToxicitySettings(max_postings=max_postings)
        ).orderBy("doc_id")
        return [
            hit["cosine"]
            for row in rows_of(scored)
            for hit in row["whole_text_neighbours"]
        ]

    single_pass_cosines = compute_cosines(100)
    assert len(search_calls) == 1
    assert compute_cosines(30) == pytest.approx(single_pass_cosines, abs=1e-6)
    assert len(search_calls) == 3


def test_combined_matrix_and_postings_scores_match_brute_force():
    rng = np.random.default_rng(0)
    term_probs = np.where(np.arange(1500)[:, None] % 3, 2 / np.arange(1, 301), 0.01)
    counts = rng.integers(1, 4, term_probs.shape) * (
        rng.random(term_probs.shape) < term_probs
    )
    (doc_ids, term_ids), idf = np.nonzero(counts), 1 + rng.random(300)
    index = ExampleIndex(
        [
            pack_shard(
                np.arange(300), idf, term_ids, doc_ids, counts[counts > 0], len(counts)
            )
        ]
    )
    texts = Words(
        pa.array(np.arange(300)),
        term_ids,
        lengths_to_offsets(np.count_nonzero(counts, axis=1)),
    )

    vectors = (1 + np.log(np.maximum(counts, 1))) * (counts > 0) * idf
    expected = vectors @ vectors.T / np.maximum(np.linalg.norm(vectors, axis=1), 1)
    for products, (ids, scores) in zip(
        expected, index.nearest(texts, 1 + np.log(counts[counts > 0]), 10), strict=True
    ):
        np.testing.assert_allclose(
            scores, np.sort(products[products > 0])[::-1][:10], rtol=1e-5
        )
        np.testing.assert_allclose(scores, products[ids], rtol=1e-5)


def test_builds_one_matrix_per_language_and_mixed_language_queries_match_brute_force():
    rng = np.random.default_rng(0)
    same_language = np.arange(1800)[:, None] % 3 == np.arange(900) % 3
    term_probs = 3 / (1 + np.arange(900) // 3)
    counts = rng.integers(1, 4, same_language.shape) * (
        rng.random(same_language.shape) < np.where(same_language, term_probs, 0.002)
    )
    (doc_ids, term_ids), idf = np.nonzero(counts), 1 + np.log(
        len(counts) / np.count_nonzero(counts, axis=0)
    )
    index = ExampleIndex(
        [
            pack_shard(
                np.arange(900), idf, term_ids, doc_ids, counts[counts > 0], len(counts)
            )
        ]
    )
    assert sorted(tuple(set(group.terms % 3)) for group in index._groups) == [
        (0,),
        (1,),
        (2,),
    ]

    sampled_tf = counts[:300] * (rng.random((300, 900)) < 0.15)
    query_tf = np.vstack(
        [
            counts[:300],
            counts[:300] + counts[1:301],
            counts[1:301] + sampled_tf,
            sampled_tf,
            0 * counts[:5],
        ]
    )
    texts = Words(
        pa.array(np.arange(900)),
        np.nonzero(query_tf)[1],
        lengths_to_offsets(np.count_nonzero(query_tf, axis=1)),
    )
    queries, vectors = (
        (1 + np.log(np.maximum(tf, 1))) * (tf > 0) * idf for tf in (query_tf, counts)
    )
    expected = queries @ vectors.T / np.linalg.norm(vectors, axis=1)
    for products, (ids, scores) in zip(
        expected,
        index.nearest(texts, 1 + np.log(query_tf[query_tf > 0]), 10),
        strict=True,
    ):
        np.testing.assert_allclose(
            scores, np.sort(products[products > 0])[::-1][:10], rtol=1e-5
        )
        np.testing.assert_allclose(scores, products[ids], rtol=1e-5)


def test_computes_term_vectors_and_all_document_frequencies_in_one_pass(spark):
    texts = ["Wumpus, GROBNIK!", "«Blätzer»—wumpus_wumpus", None]
    docs = table(spark, list(enumerate(texts)), "doc_id bigint, text string")
    result = (
        toxicity._term_counts(
            toxicity._select_texts(docs), pa.array(["grobnik", "wumpus"])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.terms, row.counts) for row in result] == [
        ([0, 1], [1, 1]),
        ([1], [2]),
        ([], []),
    ]
    doc_frequencies = sum(
        (Counter(dict(zip(row.word, row.holders))) for row in result), Counter()
    )
    hashes = (
        hash_strings(pa.array(["wumpus", "grobnik", "blätzer"])).view(np.int64).tolist()
    )
    assert doc_frequencies == dict(zip(hashes, [2, 1, 1]))
