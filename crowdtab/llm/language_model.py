"""Score texts with a context-mixing language model and a unigram baseline.

The word-start model is trained on all training texts. The spelling model is trained on their distinct words, weighted
by count, so each word's spelling is scored once per register it occurs in. Each model takes two passes. The first
counts the bytes following every context, in a table that grows with the corpus. In the second, each task trains a mixer
online against those counts, and the mixers are averaged. During scoring, the only new information a text uses is its
own preceding words, so identical texts get identical scores and held-out texts never leak into the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextvars import Context, copy_context

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdtab.llm.context_counts import (
    BlockIterator,
    CountedRows,
    TrainingBatches,
    EventReaderConfig,
)
from crowdtab.llm.context_mixing import (
    REGISTER_BITS,
    Mixer,
    WordStartEvents,
    SpellingEvents,
    add_register_markers,
)
from crowdtab.llm.lexicon import (
    HEAD_BYTES,
    broadcast_head,
    lookup_head_rows,
    compute_word_counts,
)
from crowdtab.llm.tables import store
from crowdtab.llm.words import Words, text_or_empty
from crowdtab.scratch import scratch_scope

_SMOOTHING = 0.1
# Events use dozens of bytes of memory per byte of text, and more per byte of distinct words.
_TEXT_BYTES, _WORD_BYTES = 4 * 2**20, 2**20
_PARTIAL_MEANS = 32

_WORD_START_CONFIG = EventReaderConfig(
    "text",
    _TEXT_BYTES,
    WordStartEvents.predictors,
    lambda batch: WordStartEvents(
        _words(batch["text"]), ~batch["held_out"].to_numpy(False)
    ),
    dropped=("text",),
)
_SPELLING_CONFIG = EventReaderConfig(
    "word",
    _WORD_BYTES,
    SpellingEvents.predictors,
    lambda batch: SpellingEvents(batch["word"], batch["weight"].to_numpy()),
)


def score_documents(
    docs: DataFrame, held_out: Column, head_bytes: int = HEAD_BYTES
) -> DataFrame:
    """Train on the rows of ``docs`` (``doc_id``, ``text``) that are not ``held_out``, and score every row.

    Tokens are the ASCII-lowercased words plus one end token. ``score`` is their log10 probability under the model, and
    ``bits_per_byte`` expresses it as a code length. ``base_score`` is the log10 probability under a unigram model with
    add-0.1 smoothing. ``n_known`` of the ``n_tokens`` occur among the ``train_tokens``. Each context is counted
    separately.

    A null or blank text is a single end token, and a null ``held_out`` is treated as false. Long texts are scored in
    full. Duplicate rows each contribute to training and are all returned. With no training rows, every bit has
    probability 0.5. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        "doc_id", held_out.eqNullSafe(True).alias("held_out"), text_or_empty()
    )
    lexicon = _build_lexicon(texts)
    outer_context = copy_context()
    # Free the events and their evidence before joining the rare words.
    with scratch_scope(docs.sparkSession):
        partial_scores = _compute_partial_scores(
            texts, lexicon, head_bytes, outer_context
        )
    return _add_rare_word_scores(partial_scores, lexicon)


def _compute_partial_scores(
    texts: DataFrame, lexicon: DataFrame, head_bytes: int, outer_context: Context
) -> DataFrame:
    """Score the word starts and frequent words of each ``row``, and list its ``rare`` words.

    The result is materialized in ``outer_context``.
    """
    word_start_counts = CountedRows.of(texts, _WORD_START_CONFIG)
    parameters = _train(word_start_counts)
    head = broadcast_head(lexicon, F.lit(16), head_bytes)

    def score_blocks(blocks: BlockIterator) -> Iterator[pa.RecordBatch]:
        mixer = Mixer(WordStartEvents.predictors, parameters)
        next_row_id = TaskContext.get().taskAttemptId() << 32
        head_columns = [
            np.append(head.value[name].to_numpy(), 0)
            for name in ("trained", "spelling")
        ]
        for batch, events, evidence in blocks:
            words = events.marked_words()
            start_log_probs = events.totals(
                mixer.log_probabilities(events, evidence)
            ) - REGISTER_BITS * np.log(2)
            head_indices = lookup_head_rows(head.value, words.vocabulary)
            counts, spelling_log_probs = (
                values.take(head_indices) for values in head_columns
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": words.lengths + 1,
                    # Each word's register marker has the same length as its trailing space.
                    "n_bytes": words.totals(
                        pc.binary_length(words.vocabulary).to_numpy()
                    )
                    + 1,
                    "log_probability": start_log_probs
                    + words.totals(spelling_log_probs),
                    "known": words.totals(counts > 0),
                    "gain": words.totals(np.log10(counts / _SMOOTHING + 1)),
                    "rare": words.keeping(head_indices < 0).as_lists(),
                    "row": next_row_id + np.arange(len(batch)),
                }
            )
            next_row_id += len(batch)

    metrics_ddl = "n_tokens bigint, n_bytes bigint, log_probability double, known bigint, gain double, rare array<string>"
    return outer_context.run(
        word_start_counts.map_blocks,
        score_blocks,
        f"{texts.drop('text').schema.toDDL()}, {metrics_ddl}, row bigint",
    )


def _words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts))


def _build_lexicon(docs: DataFrame) -> DataFrame:
    """Return each distinct marked ``word`` with its ``count``, training ``weight`` and ``spelling`` log probability.

    ``trained`` is the word's total weight across registers. ``first`` flags exactly one of the word's register rows.
    """
    weighted_docs = docs.withColumn("weight", ~F.col("held_out"))
    counts = compute_word_counts(
        weighted_docs, lambda texts: add_register_markers(_words(texts)), "weight"
    )
    word_window = Window.partitionBy(F.substr("word", F.lit(2)))
    window_columns = {
        "trained": F.sum("weight").over(word_window),
        "first": F.col("word") == F.min("word").over(word_window),
    }
    # The window leaves the words sorted, so words in a batch share the events of their common prefixes.
    word_counts = counts.withColumns(window_columns)
    outer_context = copy_context()
    # The context counts are several times the size of the lexicon, so only the lexicon outlives this scope.
    with scratch_scope(docs.sparkSession):
        return _spelled(word_counts, outer_context)


def _spelled(word_counts: DataFrame, outer_context: Context) -> DataFrame:
    spelling_counts = CountedRows.of(word_counts, _SPELLING_CONFIG)
    parameters = _train(spelling_counts)

    def score_spellings(blocks: BlockIterator) -> Iterator[pa.RecordBatch]:
        mixer = Mixer(SpellingEvents.predictors, parameters)
        for batch, events, evidence in blocks:
            yield batch.append_column(
                "spelling",
                pa.array(events.totals(mixer.log_probabilities(events, evidence))),
            )

    return outer_context.run(
        spelling_counts.map_blocks,
        score_spellings,
        f"{word_counts.schema.toDDL()}, spelling double",
    )


def _add_rare_word_scores(partial_scores: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add the rare words to both scores. A token's gain is its baseline score minus that of an unknown token."""
    n_train_docs, n_train_tokens = (
        partial_scores.filter(~F.col("held_out"))
        .agg(F.count("*"), F.zeroifnull(F.sum("n_tokens")))
        .first()
    )
    vocab_size = lexicon.filter("first AND trained > 0").count() + (n_train_docs > 0)
    unknown_log_prob = float(
        np.log10(_SMOOTHING / (n_train_tokens + _SMOOTHING * (vocab_size + 1)))
    )
    rare_words = partial_scores.select("row", F.explode("rare").alias("word")).join(
        lexicon, "word"
    )
    rare_scores = rare_words.groupBy("row").agg(
        F.count_if(F.col("trained") > 0).alias("rare_known"),
        _deterministic_sum(F.log10(F.col("trained") / _SMOOTHING + 1)).alias(
            "rare_gain"
        ),
        _deterministic_sum(F.col("spelling")).alias("rare_spelling"),
    )
    gain = (
        F.col("gain")
        + F.zeroifnull("rare_gain")
        + float(np.log10(n_train_docs / _SMOOTHING + 1))
    )
    log_probability = F.col("log_probability") + F.zeroifnull("rare_spelling")
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("known") + F.zeroifnull("rare_known") + int(n_train_docs > 0)).alias(
            "n_known"
        ),
        F.lit(n_train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("n_tokens") * unknown_log_prob + gain).alias("base_score"),
        (log_probability / float(np.log(10))).alias("score"),
        (-log_probability / float(np.log(2)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _deterministic_sum(terms: Column) -> Column:
    """Compute an order-independent sum with 50 fractional bits. Two integer sums are far faster than a decimal sum."""
    high_bits = F.floor(terms * 2**20)
    low_bits = F.rint((terms * 2**20 - high_bits) * 2**30).cast("bigint")
    return (F.sum(high_bits) + F.sum(low_bits) / 2**30) / 2**20


def _train(counted_rows: CountedRows) -> np.ndarray | None:
    """Train one mixer per task and return their weighted mean parameters, or None if there is no training data."""
    predictors = counted_rows.reading.predictors

    def train_partition(batches: TrainingBatches) -> Iterator[pa.RecordBatch]:
        mixer, n_events = Mixer(predictors), 0
        for events, evidence in batches:
            if events.counts.any():
                mixer.learn(events, evidence)
                n_events += int(events.counts.sum())
        if n_events:
            yield pa.record_batch(
                {
                    "volume": [n_events],
                    "parameters": [mixer.parameters.astype(np.float64)],
                }
            )

    task_parameters = store(
        counted_rows.map_lessons(
            train_partition, "volume bigint, parameters array<double>"
        )
    )
    if task_parameters.isEmpty():
        return None
    weighted_mean = Summarizer.mean(
        array_to_vector("parameters"), F.col("volume").cast("double")
    )
    return (
        task_parameters.coalesce(_PARTIAL_MEANS).agg(weighted_mean).first()[0].toArray()
    )
