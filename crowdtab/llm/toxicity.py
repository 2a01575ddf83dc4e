"""Score toxicity by k-nearest-neighbour voting over labelled examples, using exact TF-IDF cosine similarity.

Toxicity comes from a few words in a text, so neighbours computed over all words merely share its language and topic.
The vectors are therefore restricted to terms associated with toxic labels. A bounded sample of examples is indexed
and broadcast. A text with no toxic terms is instead compared, over all its terms, with the examples that also have
none, because the labels of the other examples are explained by terms it lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from crowdtab.llm.neighbour_votes import NeighbourVotes, WholeTextVotes
from crowdtab.llm.tables import join_lookup, store, text_hash, exclude_rejected
from crowdtab.llm.whole_vectors import (
    FREQUENCIES,
    batch_document_frequencies,
    find_nearest_examples,
)
from crowdtab.llm.words import (
    Words,
    bounded_batches,
    to_list_array,
    text_or_empty,
    utf8_bytes,
)
from crowdtab.operators.groups import attach
from crowdtab.scratch import scratch_scope

# Normalizing ASCII at the byte level first leaves far fewer distinct words, and few that the regex has to split.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_TERMS_TYPE = pa.list_(pa.string())
_NEIGHBOURS_TYPE = pa.list_(
    pa.struct({"doc_id": pa.int64(), "cosine": pa.float64(), "toxic": pa.float64()})
)
_KEY_FIELDS = {"doc_id": pa.int64(), "text_hash": pa.int64()}
_SCORES_SCHEMA = pa.schema(
    _KEY_FIELDS
    | {"score": pa.float64(), "terms": _TERMS_TYPE, "neighbours": _NEIGHBOURS_TYPE}
)
_WHOLE_TEXT_SCHEMA = pa.schema(
    {
        "text_hash": pa.int64(),
        "whole_text_score": pa.float64(),
        "whole_text_neighbours": _NEIGHBOURS_TYPE,
    }
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Toxicity model settings. Training uses at most ``max_examples`` labelled rows, sampled by hash.

    A term is selected if its fraction of toxic examples reaches ``min_precision`` and its G statistic reaches
    ``min_evidence`` (10.83 is significance at 0.1%); duplicate texts count once. The top ``max_terms`` are used, and
    the distinct vectors over them are limited to ``max_postings`` postings in total. Vectors over all terms are
    indexed in shards of up to that size.
    """

    neighbours: int = 10
    max_examples: int = 100_000
    max_postings: int = 2_000_000
    max_terms: int = 50_000
    min_precision: float = 0.8
    min_evidence: float = 10.83


def score_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Return ``doc_id``, ``score`` and the supporting ``terms`` and ``neighbours`` for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` (``doc_id``, ``toxic``) is the training data. The score is a
    calibrated probability that depends only on the text. A text with no toxic terms has ``whole_text_neighbours`` as
    evidence instead; if it shares no term with any example (e.g. null or empty text), it is scored as if all its
    neighbours were clean.

    Null labels and labels with no matching document are ignored, and duplicate labels resolve to the maximum. With no
    labels, all scores are 0.5. Tied neighbours are ordered by their terms. Long texts are not truncated, and duplicate
    rows are preserved; ``text_hash`` distinguishes rows with a duplicate or null ID. Other columns are ignored, and
    empty input returns no rows.
    """
    texts = _select_texts(docs)
    valid_labels = labels.select(
        F.col("doc_id").cast("bigint"), (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    train_labels = F.broadcast(
        store(deduped_labels.orderBy(F.xxhash64("doc_id")).limit(settings.max_examples))
    )

    with scratch_scope(docs.sparkSession):
        vocabulary = _select_toxic_terms(
            store(
                texts.join(train_labels, "doc_id").select("text", "toxic").distinct()
            ),
            settings,
        )
    term_counts = store(_term_counts(texts, vocabulary))
    vectors = term_counts.select(*_KEY_FIELDS, "terms", "counts")
    examples = _build_examples(
        vectors.join(train_labels, "doc_id"), settings.max_postings
    )
    fitted_model = NeighbourVotes.fit(
        examples, _idf(vectors, len(vocabulary)), settings.neighbours
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(fitted_model))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = NeighbourVotes(*broadcast_model.value)
        term_names = vocabulary.to_numpy(False)
        for batch in filter(len, batches):
            cache, rows = {}, []
            for terms, counts in zip(
                batch["terms"].to_numpy(False), batch["counts"].to_numpy(False)
            ):
                key = terms.tobytes(), counts.tobytes()
                if key not in cache:
                    cache[key] = (
                        *model.judge(terms, counts),
                        term_names[terms[model.idf[terms] > 0]].tolist(),
                    )
                rows.append(cache[key])
            scores, neighbours, matched_terms = zip(*rows)
            yield pa.record_batch(
                [
                    *(batch[name] for name in _KEY_FIELDS),
                    scores,
                    matched_terms,
                    neighbours,
                ],
                _SCORES_SCHEMA,
            )

    scored = store(vectors.mapInArrow(score_batches, from_arrow_schema(_SCORES_SCHEMA)))
    joined = join_lookup(
        scored,
        store(_score_whole_texts(docs, term_counts, scored, train_labels, settings)),
        "text_hash",
    )
    fallback_neighbours = F.coalesce("whole_text_neighbours", F.array()).alias(
        "whole_text_neighbours"
    )
    return joined.select(
        *_KEY_FIELDS,
        F.coalesce("whole_text_score", "score").alias("score"),
        "terms",
        "neighbours",
        fallback_neighbours,
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint"), text_hash(), text_or_empty())


def _score_whole_texts(
    docs: DataFrame,
    term_counts: DataFrame,
    scored: DataFrame,
    train_labels: DataFrame,
    settings: ToxicitySettings,
) -> DataFrame:
    """Compute a fallback score and neighbours, over all terms, for each distinct text with no toxic terms."""
    k = settings.neighbours
    has_toxic_terms = F.size("terms") > 0
    unmatched = scored.where(~has_toxic_terms)
    first_ids = scored.groupBy("text_hash").agg(F.min("doc_id").alias("first"))
    excluded = attach(scored, first_ids, ["text_hash"]).where(
        has_toxic_terms | ~F.col("doc_id").eqNullSafe(F.col("first"))
    )
    queries = _select_texts(exclude_rejected(docs.select("doc_id", "text"), excluded))
    examples = store(
        _aggregate_examples(unmatched.join(train_labels, "doc_id"), "text_hash")
    )
    neighbours = store(
        find_nearest_examples(
            term_counts,
            queries,
            examples,
            _term_frequencies,
            k + 1,
            settings.max_postings,
        )
    )
    model = WholeTextVotes.fit(
        examples.join(neighbours, "text_hash").toArrow(), unmatched.count(), k
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(
                [batch["text_hash"], *zip(*model.judge(batch["found"]))],
                _WHOLE_TEXT_SCHEMA,
            )

    return neighbours.mapInArrow(score_batches, from_arrow_schema(_WHOLE_TEXT_SCHEMA))


def _term_frequencies(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return each text's distinct terms (lowercased alphanumeric runs) and their counts."""
    data, byte_offsets = utf8_bytes(texts)
    buffers = map(
        pa.py_buffer,
        (byte_offsets.astype(np.int32), data.tobytes().translate(_NORMALIZATION_TABLE)),
    )
    words = Words.of(pa.StringArray.from_buffers(len(texts), *buffers))
    word_terms = Words.of_lists(
        pc.split_pattern_regex(pc.utf8_lower(words.vocabulary), r"[^\pL\pN\pM]+")
    )

    text_terms = words.expanded(to_list_array(word_terms.codes, word_terms.offsets))
    n_terms = max(len(word_terms.vocabulary), 1)
    text_indices = text_terms.value_parent_indices().to_numpy()
    flat_indices, counts = np.unique(
        text_indices * n_terms + text_terms.values.to_numpy(), return_counts=True
    )
    offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) * n_terms)
    return Words(
        word_terms.vocabulary, (flat_indices % n_terms).astype(np.int32), offsets
    ), counts.astype(np.int32)


def _select_toxic_terms(labelled: DataFrame, settings: ToxicitySettings) -> pa.Array:
    """Return the terms associated with toxic labels, ordered by descending G statistic."""

    def count_terms_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            terms, _ = _term_frequencies(batch["text"])
            flat_indices = (
                2 * terms.codes + batch["toxic"].to_numpy(False)[terms.owners]
            )
            clean, toxic = (
                np.bincount(flat_indices, minlength=2 * len(terms.vocabulary))
                .reshape(-1, 2)
                .T
            )
            yield pa.record_batch(
                {"term": terms.vocabulary, "toxic": toxic, "clean": clean}
            )

    def log_likelihood(a: Column, b: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / (a + b))).otherwise(0.0)
            for count in (a, b)
        )

    total_toxic, total_clean = map(
        F.lit, labelled.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    )
    partial_counts = labelled.select("text", "toxic").mapInArrow(
        count_terms_by_label, "term string, toxic bigint, clean bigint"
    )
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        total_toxic - toxic, total_clean - clean
    )
    g_statistic = 2 * (split_log_likelihood - log_likelihood(total_toxic, total_clean))
    candidates = counts.where(
        (toxic >= settings.min_precision * (toxic + clean))
        & (g_statistic >= settings.min_evidence)
    )
    top_terms = candidates.orderBy(g_statistic.desc(), "term").limit(settings.max_terms)
    return pa.array([row.term for row in top_terms.collect()], pa.string())


def _term_counts(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Compute each text's count vector over ``vocabulary`` and the document frequencies of all terms in one pass."""

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches):
            terms, counts = _term_frequencies(batch["text"])
            term_ids = (
                pc.index_in(terms.vocabulary, vocabulary)
                .fill_null(-1)
                .to_numpy()[terms.codes]
            )
            indices = np.flatnonzero(term_ids >= 0)
            offsets = np.searchsorted(indices, terms.offsets)
            indices = indices[
                np.lexsort(
                    (
                        term_ids[indices],
                        np.searchsorted(terms.offsets, indices, "right"),
                    )
                )
            ]
            vector = {
                "terms": to_list_array(term_ids[indices], offsets),
                "counts": to_list_array(counts[indices], offsets),
            }
            yield pa.record_batch(
                {name: batch[name] for name in _KEY_FIELDS}
                | vector
                | batch_document_frequencies(terms)
            )

    schema = f"doc_id bigint, text_hash bigint, terms array<int>, counts array<int>, {FREQUENCIES}"
    return texts.mapInArrow(vectorize_batches, schema)


def _idf(vectors: DataFrame, n_terms: int) -> np.ndarray:
    """Compute smoothed inverse document frequencies. A sentinel term appended to each vector counts the documents."""
    frequencies = np.zeros(n_terms + 1)
    doc_terms = vectors.select(
        F.explode(F.array_append("terms", n_terms)).alias("term")
    )
    for term, doc_count in doc_terms.groupBy("term").count().collect():
        frequencies[term] = doc_count
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))


def _build_examples(labelled: DataFrame, max_postings: int) -> pa.Table:
    """Return one row per distinct vector, sorted so that similar vectors are adjacent and block bounds stay tight."""
    examples = _aggregate_examples(labelled, "terms", "counts")
    n_postings = examples.agg(F.sum(F.size("terms"))).first()[0] or 1
    is_sampled = (
        F.pmod(F.hash("doc_id"), F.lit(2**30)) < 2**30 * max_postings / n_postings
    )
    table = examples.where(is_sampled | (F.size("terms") == 0)).toArrow()
    sort_keys = list(zip(table["terms"].to_pylist(), table["counts"].to_pylist()))
    return table.take(
        pa.array(sorted(range(len(sort_keys)), key=sort_keys.__getitem__), pa.int64())
    )


def _aggregate_examples(labelled: DataFrame, *keys: str) -> DataFrame:
    return labelled.groupBy(*keys).agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("examples"),
        F.count_if("toxic").alias("toxic"),
    )
