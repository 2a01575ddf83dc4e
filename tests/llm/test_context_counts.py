"""Tests that a large corpus is joined to its evidence in multiple passes and its events are computed only once."""

import math
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from crowdtab.llm import context_counts, context_mixing, language_model
from crowdtab.llm.context_counts import CountedRows, EventReaderConfig
from crowdtab.llm.context_mixing import (
    ContextCounts,
    WordStartEvents,
    SpellingEvents,
    add_register_markers,
)
from crowdtab.llm.words import Words
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.support.plans import get_shuffle_columns, shuffles_of_writes, stages_run


def test_two_pass_shuffle_matches_single_pass_evidence(spark, monkeypatch):
    def compute_digests(blocks):
        for batch, _, evidence in blocks:
            yield pa.record_batch(
                {
                    "words": [batch["word"].to_pylist()],
                    "digest": [zlib.crc32(evidence.tobytes())],
                }
            )

    def collect_digests():
        return sorted(
            counted_rows.map_blocks(
                compute_digests, "words array<string>, digest bigint"
            ).collect()
        )

    words_df = spark.range(300, numPartitions=2).selectExpr(
        "concat('word', id) AS word", "id % 3 + 1 AS weight"
    )
    reader_config = EventReaderConfig(
        "word",
        100,
        SpellingEvents.predictors,
        lambda batch: SpellingEvents(batch["word"], batch["weight"].to_numpy()),
    )
    counted_rows = CountedRows.of(words_df, reader_config)
    with shuffles_of_writes() as shuffles:
        two_pass_digests = collect_digests()
    assert sum("evidence" in columns for columns in shuffles) == 2
    assert sum(len(row.words) for row in two_pass_digests) == 300

    monkeypatch.setattr(context_counts, "_BLOCKS_AT_ONCE", counted_rows.blocks)
    assert two_pass_digests == collect_digests()


def test_texts_are_read_once_and_events_and_words_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS[1:], *map(prose, range(40))]
    rows_read = spark.sparkContext.accumulator(0)

    def build_events(batch):
        rows_read.add(len(batch))
        return WordStartEvents(Words.of(batch["text"]))

    def verify_blocks(blocks):
        for batch, restored, _ in blocks:
            words = Words.of(pa.array(texts).take(batch["id"]))
            expected = WordStartEvents(words)
            for name in ("numbers", "offsets", "counts", "targets", "places"):
                np.testing.assert_array_equal(
                    getattr(restored, name), getattr(expected, name)
                )
            np.testing.assert_array_equal(restored.tally()[1], expected.tally()[1])
            np.testing.assert_equal(
                restored.marked_words().as_lists().to_pylist(),
                add_register_markers(words).as_lists().to_pylist(),
            )
            yield batch.select(["id"])

    docs_df = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    counted_rows = CountedRows.of(
        docs_df,
        EventReaderConfig("text", 1000, WordStartEvents.predictors, build_events),
    )
    assert sorted(
        row.id for row in counted_rows.map_blocks(verify_blocks, "id bigint").collect()
    ) == list(range(len(texts)))
    assert rows_read.value == len(texts)


def test_mixer_parameters_are_averaged_as_whole_vectors(spark, monkeypatch):
    parameters_df = spark.createDataFrame(
        [(1, [4.0, 0.0]), (3, [0.0, -2.0])], "volume bigint, parameters array<double>"
    )
    counted_rows = SimpleNamespace(
        reading=SimpleNamespace(predictors=1), map_lessons=lambda *_: parameters_df
    )
    shuffles = []
    original_collect = type(parameters_df).collect
    monkeypatch.setattr(
        type(parameters_df),
        "collect",
        lambda df: shuffles.extend(get_shuffle_columns(df)) or original_collect(df),
    )
    np.testing.assert_allclose(language_model._train(counted_rows), [1.0, -1.5])
    assert [len(columns) for columns in shuffles] == [1]


def test_each_pass_reads_only_its_own_blocks(spark, monkeypatch):
    def count_block_rows(blocks):
        return (pa.record_batch({"words": [len(batch)]}) for batch, _, _ in blocks)

    words_df = spark.range(24_000, numPartitions=2).selectExpr(
        "md5(string(id)) AS word", "1 AS weight"
    )
    reader_config = EventReaderConfig(
        "word",
        2**16,
        SpellingEvents.predictors,
        lambda batch: SpellingEvents(batch["word"], batch["weight"].to_numpy()),
    )
    counted_rows = CountedRows.of(words_df, reader_config)
    monkeypatch.setattr(context_counts, "_BLOCKS_AT_ONCE", 2)
    with stages_run(spark) as stages:
        six_pass_df = counted_rows.map_blocks(count_block_rows, "words bigint")
    assert sum(row.words for row in six_pass_df.collect()) == 24_000
    assert sum(stage.inputRecords() for stage in stages) < 3 * (
        counted_rows.blocks + counted_rows.evidence.count()
    )


def test_chunked_and_single_target_evidence_matches_bitwise_computation(monkeypatch):
    rng = np.random.default_rng(0)
    contexts = rng.zipf(1.2, 3000).astype(np.uint64)
    targets = rng.integers(256, size=3000, dtype=np.uint8)
    counts, _ = ContextCounts.summed(contexts, targets, rng.integers(5, size=3000) ** 9)
    monkeypatch.setattr(context_mixing, "_ENTRIES_AT_ONCE", 50)
    np.testing.assert_array_equal(
        counts.evidence().view(np.uint64)[..., 0],
        counts._bit_by_bit().transpose(0, 2, 1),
    )


def test_packed_arrays_preserve_dtypes_signs_and_high_bytes():
    arrays = [
        np.array([], np.int32),
        np.array([True, False]),
        np.array([0, 256]),
        np.array([-1, 5], np.int32),
    ]
    arrays += [np.zeros(3, np.uint64), np.array([2**64 - 1], np.uint64)]
    unpacked = context_counts._unpack_arrays(
        pa.scalar(list(map(context_counts._pack_byte_planes, arrays)))
    )
    for restored, original in zip(unpacked, arrays, strict=True):
        np.testing.assert_array_equal(restored, original, strict=True)


def test_log_probability_sum_is_order_independent(spark):
    terms = np.random.default_rng(0).normal(-20, 30, 2000).tolist()
    dfs = (
        spark.createDataFrame(ordering, "double") for ordering in (terms, sorted(terms))
    )
    (total,) = {
        df.agg(language_model._deterministic_sum(df["value"])).first()[0] for df in dfs
    }
    assert total == pytest.approx(math.fsum(terms), rel=1e-15)
