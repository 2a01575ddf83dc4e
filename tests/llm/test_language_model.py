"""Test the unigram baseline against reference counts, and the context-mixing model on invariants and held-out text."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crowdtab.llm.context_counts import CountedRows, EventReaderConfig
from crowdtab.llm.context_mixing import (
    REGISTER_BITS,
    Mixer,
    WordStartEvents,
    SpellingEvents,
    pool_evidence,
)
from crowdtab.llm.language_model import score_documents
from crowdtab.llm.queries import score_language
from crowdtab.llm.words import Words
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    prose,
    table,
    split_words,
)
from tests.support.compare import assert_same_rows, rows_of


def story(seed, sentences=30):
    return " ".join(
        prose(sentence_seed, 6)
        for sentence_seed in random.Random(seed).choices(range(12), k=sentences)
    )


def tokenize(text):
    return [word.encode().lower() for word in split_words(text)] + [None]


@pytest.fixture(params=["openings", "spellings"])
def events_of(request):
    """Return a function that builds events from texts. For spelling events, each text is joined into one word."""
    if request.param == "openings":
        return lambda texts: WordStartEvents(Words.of(pa.array(texts)))
    return lambda texts: SpellingEvents(
        pa.array(["@_" + "_".join(text.split()) for text in texts]), np.ones(len(texts))
    )


@pytest.fixture
def evidence(events_of):
    """Return a function that computes evidence for events from the context counts of 50 training texts."""
    training_counts, _ = events_of([story(seed) for seed in range(50)]).tally()

    def get_evidence(events):
        query_counts, _ = events.tally()
        return next(
            pool_evidence(
                [
                    query_counts._replace(amounts=0 * query_counts.amounts),
                    training_counts,
                ]
            )
        )[0]

    return get_evidence


def test_online_learning_increases_likelihood_of_unseen_text(evidence, events_of):
    test_events = events_of([story(99)])
    mixer = Mixer(test_events.predictors)
    initial_score = test_events.totals(
        mixer.log_probabilities(test_events, evidence(test_events))
    )
    training_events = events_of([story(seed) for seed in range(50, 60)])
    mixer.learn(training_events, evidence(training_events))
    assert (
        initial_score
        < test_events.totals(
            mixer.log_probabilities(test_events, evidence(test_events))
        )
        < 0
    )


def test_next_byte_probabilities_sum_to_one(evidence, events_of):
    events = events_of([story(99, 2), "zzz"])
    mixer = Mixer(events.predictors)
    mixer.learn(events, evidence(events))
    total = 0
    for byte in range(256):
        events.targets[:] = byte
        total += np.exp(mixer.log_probabilities(events, evidence(events)))
    assert total == pytest.approx(1, abs=1e-4)


def test_scores_are_independent_of_batching(evidence, events_of):
    def score_texts(texts):
        events = events_of(texts)
        return events.totals(
            Mixer(events.predictors).log_probabilities(events, evidence(events))
        ).tolist()

    texts = [story(1), *EDGE_CASE_TEXTS[1:], "x" * 1000]
    assert score_texts(texts) == [score_texts([text])[0] for text in texts]


def test_counts_are_aggregated_per_context_across_blocks(spark):
    rng = random.Random(0)
    weights = {
        "@" + "".join(rng.choices("abcxyz19", k=7)): rng.randrange(4)
        for _ in range(3000)
    }

    def get_prefix_bit_pairs(word):
        bits = "".join(f"{byte:08b}" for byte in f"{word} ".encode())
        return [(bits[:i], int(bits[i])) for i in range(16, len(bits))]

    def get_full_prefix_logits(blocks):
        for batch, events, evidence in blocks:
            quantized_logits = evidence[events.tally()[1][-1][events.numbers], 0]
            yield pa.record_batch(
                {
                    "word": batch["word"],
                    "steps": quantized_logits.reshape(len(batch), -1).tolist(),
                }
            )

    counts = Counter(
        pair
        for word, weight in weights.items()
        for pair in get_prefix_bit_pairs(word) * weight
    )
    reader_config = EventReaderConfig(
        "word",
        2000,
        SpellingEvents.predictors,
        lambda batch: SpellingEvents(batch["word"], batch["weight"].to_numpy()),
    )
    counted_rows = CountedRows.of(
        spark.createDataFrame(list(weights.items()), "word string, weight bigint"),
        reader_config,
    )
    for leave_one_out in (0, 1):
        logits_by_word = dict(
            counted_rows.map_blocks(
                get_full_prefix_logits,
                "word string, steps array<bigint>",
                bool(leave_one_out),
            ).collect()
        )
        assert logits_by_word.keys() == weights.keys()
        for word, quantized_logits in logits_by_word.items():
            odds = [
                (max(counts[prefix, bit] - leave_one_out, 0) + 0.4)
                / (counts[prefix, 1 - bit] + 0.4)
                for prefix, bit in get_prefix_bit_pairs(word)
            ]
            assert np.abs(np.array(quantized_logits) / 10 - np.log(odds)).max() < 0.0501


def test_corpus_scores_match_reference_baseline_and_rank_by_fluency(spark):
    fluent = story(999)
    shuffled = " ".join(random.Random(0).sample(fluent.split(), len(fluent.split())))
    junk = "".join(random.Random(0).choices("qzxj#7 ", k=len(fluent)))
    training_texts = [*EDGE_CASE_TEXTS, *map(story, range(60)), story(7, 9000)]
    rows = make_document_rows(
        [story(0), fluent, shuffled, junk, fluent.upper(), *training_texts]
    )
    held_out_ids = range(1, 5)
    docs_df = table(spark, rows, DOCUMENTS_SCHEMA)
    scored_df = score_documents(
        docs_df, F.col("doc_id").isin(*held_out_ids), head_bytes=400
    )
    result = rows_of(scored_df)

    counts = Counter(
        token
        for doc_id, text, *_ in rows
        if doc_id not in held_out_ids
        for token in tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        {
            "doc_id": doc_id,
            "held_out": doc_id in held_out_ids,
            "n_tokens": len(tokenize(text)),
        }
        | {
            "n_known": sum(token in counts for token in tokenize(text)),
            "train_tokens": counts.total(),
        }
        | {
            "base_score": sum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in tokenize(text)
            )
        }
        for doc_id, text, *_ in rows
    ]
    assert scored_df.columns == [*expected[0], "score", "bits_per_byte"]
    assert_same_rows(expected, result)
    bits_per_byte = {row["doc_id"]: row["bits_per_byte"] for row in result}
    assert (
        bits_per_byte[1] == bits_per_byte[4] < 1
        and 1.5 * bits_per_byte[1] < bits_per_byte[2] < bits_per_byte[3] / 2
    )
    assert all(-math.inf < row["score"] < 0 for row in result)


def test_model_outperforms_unigram_baseline_on_held_out_texts(spark, large_sample):
    held_out_df = score_language(spark, large_sample.path).filter("held_out")
    gain, num_tokens = held_out_df.agg(
        F.sum(F.col("score") - F.col("base_score")), F.sum("n_tokens")
    ).first()
    assert gain / num_tokens > 0.05


def test_match_length_grows_with_repetition_and_resets_between_texts():
    events = WordStartEvents(Words.of(pa.array(["a b c d e a b c d e x", "a b c"])))
    assert events.places[events.numbers].tolist() == [0] * 7 + [1, 2, 3, 3, 0] + [0] * 4


def test_words_differing_only_in_the_middle_have_distinct_contexts():
    events = WordStartEvents(
        Words.of(pa.array(["interchangeable x", "intrachangeable x"]))
    )
    previous_word_contexts = events.contexts(events.numbers)[-1]
    assert previous_word_contexts[1] != previous_word_contexts[4]


def test_register_context_is_unaffected_by_matches():
    events = WordStartEvents(Words.of(pa.array(["a b c a b c a b c"])))
    register_contexts, match_contexts, _ = events.contexts(events.numbers)
    assert len(set(register_contexts)) == 1 < len(set(match_contexts))


def test_untrained_model_uses_eight_bits_per_byte(spark):
    result = rows_of(
        score_documents(
            table(spark, make_document_rows(["two words"]), DOCUMENTS_SCHEMA),
            F.lit(True),
        )
    )
    assert [(row["n_known"], row["base_score"]) for row in result] == [(0, 0)] * 3
    encoded_texts = [
        "\n" if row["doc_id"] is None else "two words \n" for row in result
    ]
    assert [row["bits_per_byte"] for row in result] == pytest.approx(
        [8 + REGISTER_BITS / len(text) for text in encoded_texts]
    )


def test_empty_table(spark):
    assert score_documents(table(spark, [], DOCUMENTS_SCHEMA), F.lit(False)).isEmpty()
