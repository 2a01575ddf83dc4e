"""An inverted index of full TF-IDF vectors for exact top-k search, computing each dot product by the cheapest method."""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from crowdtab.llm.words import Words, lengths_to_offsets, segment_sums

# Cost of reading one element of a single row, relative to one element in a matrix multiplication.
_ROW_COST = 24
# A term found in more than this fraction of a group is cheaper to score by matrix multiplication than by postings.
_DENSE_SHARE = 1 / 13
_DENSE_CELLS = 3 * 2**24
_PRODUCTS_AT_ONCE = 3 * 2**22
_TEXTS_AT_ONCE = 4
# Each member of a group contains over a third of the group's most frequent terms, its marker terms.
_GROUPS, _MARKS = 16, 16
_BLOCK_SIZE = 64
# Safety factor that keeps bounds valid despite float32 rounding errors.
_MARGIN = 1.01
_RUN_DTYPE = np.dtype([("weight", np.float32), ("length", np.int32)])


def packed(*arrays: np.ndarray) -> bytes:
    np.savez(buffer := io.BytesIO(), *arrays)
    return zstandard.compress(buffer.getbuffer(), 1)


def unpacked(content: bytes) -> list[np.ndarray]:
    return list(np.load(io.BytesIO(zstandard.decompress(content))).values())


def pack_shard(
    terms: np.ndarray,
    idf: np.ndarray,
    codes: np.ndarray,
    entries: np.ndarray,
    counts: np.ndarray,
    n_entries: int,
) -> bytes:
    """Serialize and deduplicate postings, each giving the frequency of one of the sorted ``terms`` in an entry.

    A *run* is a term's postings with equal frequency. They share a weight, so a posting takes little more than a byte.
    """
    runs, run_ids = np.unique(
        codes.astype(np.int64) << 32 | counts, return_inverse=True
    )
    run_ids, entries = np.divmod(
        np.unique(run_ids << 32 | entries, return_counts=True)[0], 2**32
    )
    run_terms, counts = np.divmod(runs, 2**32)
    weights, (term_ids, runs_per_term) = (1 + np.log(counts)) * idf[
        run_terms
    ], np.unique(run_terms, return_counts=True)
    squared_norms = np.bincount(entries, weights[run_ids] ** 2, n_entries)
    encoded = (
        arr.astype(np.int32)
        for arr in (runs_per_term, np.bincount(run_ids), np.diff(entries, prepend=0))
    )
    # The stored weight also includes the query-side IDF.
    return packed(
        terms[term_ids],
        (weights * idf[run_terms]).astype(np.float32),
        *encoded,
        squared_norms,
    )


class _QueryVector(NamedTuple):
    """The matrix ``rows`` and ``weights`` of a query's terms. ``most`` bounds their contribution to any score."""

    rows: np.ndarray
    weights: np.ndarray
    most: float


class _EntryGroup:
    """The entries in the slice ``places``, with a dense weight ``matrix`` that has one row per sorted term."""

    def __init__(
        self, span: slice, terms: np.ndarray, matrix: np.ndarray, scales: np.ndarray
    ):
        self.places = span
        self.terms = terms
        self.matrix = matrix
        self._scales = scales
        # The Cauchy-Schwarz bound holds for any factor moved from a row to the queries; the term's IDF is tightest.
        self._factors = np.sqrt([row[row > 0].min() for row in matrix])
        self._reach = (
            np.sqrt(
                sum((row / factor) ** 2 for row, factor in zip(matrix, self._factors))
            )
            * scales
        ).max()

    def vectors(
        self,
        terms: np.ndarray,
        codes: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
    ) -> list[_QueryVector]:
        idx = np.flatnonzero(np.isin(terms, self.terms)[codes])
        rows, weights, bounds = (
            np.searchsorted(self.terms, terms)[codes[idx]],
            weights[idx],
            np.searchsorted(idx, offsets),
        )
        max_scores = (
            np.sqrt(segment_sums((weights * self._factors[rows]) ** 2, bounds))
            * self._reach
            * _MARGIN
        )
        return [
            _QueryVector(rows[span], weights[span], max_score)
            for span, max_score in zip(_iter_slices(bounds), max_scores.tolist())
        ]

    def products(
        self, vectors: list[_QueryVector], batch_size: int
    ) -> Iterator[np.ndarray | _QueryVector]:
        """Yield each vector's dot products. The buffer is reused, so a result is only valid until the next is read.

        Vectors with few rows are yielded unchanged, to be scored by :meth:`complete`.
        """
        dense_mask = [
            len(vector.rows) * _ROW_COST > len(self.terms) for vector in vectors
        ]
        dense_scores = self._multiplied(list(compress(vectors, dense_mask)), batch_size)
        return (
            next(dense_scores) if is_dense else vector
            for vector, is_dense in zip(vectors, dense_mask)
        )

    def complete(
        self, scores: np.ndarray, vector: _QueryVector, threshold: float
    ) -> None:
        """Add the vector's contribution, in place, to the normalized scores that it could raise to ``threshold``."""
        group_scores = scores[self.places]
        (candidates,) = (group_scores >= threshold / _MARGIN - vector.most).nonzero()
        if len(candidates) * _ROW_COST > len(group_scores):
            group_scores += (
                vector.weights.dot(self.matrix.take(vector.rows, 0)) * self._scales
            )
        elif len(candidates):
            group_scores[candidates] += (
                vector.weights.dot(self.matrix[vector.rows[:, None], candidates])
                * self._scales[candidates]
            )

    def _multiplied(
        self, vectors: list[_QueryVector], batch_size: int
    ) -> Iterator[np.ndarray]:
        batch_size = min(batch_size, 1 + _PRODUCTS_AT_ONCE // len(self.terms))
        batches = np.array_split(range(len(vectors)), 1 + len(vectors) // batch_size)
        scores = np.empty((len(batches[0]), self.matrix.shape[1]), np.float32)
        for indices in batches:
            queries = np.zeros((len(indices), len(self.terms)), np.float32)
            for query, i in zip(queries, indices):
                query.put(vectors[i].rows, vectors[i].weights)
            yield from np.matmul(queries, self.matrix, out=scores[: len(indices)])


class ExampleIndex:
    """An index built from :func:`pack_shard` shards, which must be sorted by term.

    Entries that share their most frequent terms, such as those in one language, form a *group*. Terms that are frequent
    within a group are stored in its dense matrix, so a query is only multiplied with groups of similar entries. All
    other postings stay in posting lists.
    """

    def __init__(self, shards: Iterable[bytes]):
        postings = _Postings(shards)
        groups = list(postings.groups())
        norms = postings.norms
        group_ids = np.full(len(norms), len(groups))
        for group_id, (members, _) in enumerate(groups):
            group_ids[members] = group_id
        self._order = np.argsort(group_ids, kind="stable")
        positions = np.argsort(self._order)
        postings.renumber(positions)
        self._scales = np.zeros(-(-len(norms) // _BLOCK_SIZE) * _BLOCK_SIZE, np.float32)
        self._scales[positions[norms > 0]] = 1 / norms[norms > 0]

        self._groups = [
            _EntryGroup(
                span, terms, postings.moved_to_matrix(span, terms), self._scales[span]
            )
            for span, (_, terms) in zip(
                _iter_slices(lengths_to_offsets(np.bincount(group_ids))), groups
            )
        ]
        self._entry_type, (self._entries, self._runs) = (
            postings.entries.dtype,
            postings.per_term(),
        )
        self._terms = postings.terms

    def nearest(
        self, queries: Words, weights: np.ndarray, k: int
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the top ``k`` entries and their scores for each query.

        A score is the dot product of the query with the entry's unit vector. Only positive scores are returned, and
        ties go to the lower entry ID.
        """
        hashes, ranks = np.unique(queries.vocabulary.to_numpy(), return_inverse=True)
        terms, codes = (
            np.minimum(np.searchsorted(self._terms, hashes), len(self._terms) - 1),
            ranks[queries.codes],
        )
        known = (self._terms[terms] == hashes)[codes]
        codes, weights, offsets = (
            codes[known],
            weights[known].astype(np.float32),
            lengths_to_offsets(known)[queries.offsets],
        )

        vectors_by_group = [
            group.vectors(terms, codes, weights, offsets) for group in self._groups
        ]
        # Queries that match the same group read the same postings, so process them consecutively.
        best_groups = np.argmax(
            [
                np.zeros(len(offsets) - 1),
                *([len(v.rows) for v in vectors] for vectors in vectors_by_group),
            ],
            axis=0,
        )
        order = np.argsort(best_groups, kind="stable")
        batch_size = 1 + _PRODUCTS_AT_ONCE // len(self._scales)
        score_iters = [
            group.products([vectors[i] for i in order], batch_size)
            for group, vectors in zip(self._groups, vectors_by_group)
        ]

        scores = np.empty_like(self._scales)
        results = [None] * len(order)
        for query_idx, postings, *partials in zip(
            order, self._listed(terms[codes], weights, offsets, order), *score_iters
        ):
            scores.fill(0)
            deferred = []
            for group, partial in zip(self._groups, partials):
                if isinstance(partial, np.ndarray):
                    scores[group.places] = partial
                elif len(partial.rows):
                    deferred.append((group, partial))
            np.add.at(scores, *postings)
            scores *= self._scales
            threshold = _top_k_lower_bound(scores, k) if deferred else 0
            for group, vector in deferred:
                group.complete(scores, vector, threshold)
            results[query_idx] = self._largest(scores, k)
        return results

    def _listed(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        order: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query in ``order``, yield the entries in its terms' posting lists and their score contributions."""
        query_spans = list(_iter_slices(offsets))
        for start in range(0, len(order), _TEXTS_AT_ONCE):
            batch_spans = [
                query_spans[i] for i in order[start : start + _TEXTS_AT_ONCE]
            ]
            batch_terms, batch_weights = (
                np.concatenate([arr[span] for span in batch_spans])
                for arr in (terms, weights)
            )
            bounds = lengths_to_offsets(
                [span.stop - span.start for span in batch_spans]
            )
            entries, entry_offsets = _take_segments(
                self._entries, batch_terms, self._entry_type
            )
            runs, run_offsets = _take_segments(self._runs, batch_terms, _RUN_DTYPE)
            contributions = runs["weight"] * batch_weights.repeat(np.diff(run_offsets))
            for entry_span, run_span in zip(
                _iter_slices(entry_offsets[bounds]), _iter_slices(run_offsets[bounds])
            ):
                yield entries[entry_span], contributions[run_span].repeat(
                    runs["length"][run_span]
                )

    def _largest(self, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        threshold = _top_k_lower_bound(scores, k)
        (candidates,) = (scores >= threshold if threshold else scores > 0).nonzero()
        entries = self._order[candidates]
        candidate_scores = scores[candidates]
        top_k = np.lexsort((entries, -candidate_scores))[:k]
        return entries[top_k], candidate_scores[top_k]


class _Postings:
    """Deserialized shards, used as working state while building an index."""

    def __init__(self, shards: Iterable[bytes]):
        columns, squared_norms = [], 0
        for terms, weights, runs_per_term, lengths, deltas, shard_squared_norms in map(
            unpacked, shards
        ):
            entries = np.cumsum(deltas).astype(
                np.min_scalar_type(len(shard_squared_norms))
            )
            columns.append(
                (
                    terms,
                    runs_per_term,
                    np.rec.fromarrays([weights, lengths], _RUN_DTYPE),
                    entries,
                )
            )
            squared_norms += shard_squared_norms
        self.terms, runs_per_term, self._runs, self.entries = map(
            np.concatenate, zip(*columns)
        )
        self._first_runs = lengths_to_offsets(runs_per_term).astype(np.int32)
        self.norms = np.sqrt(squared_norms)
        self._firsts = lengths_to_offsets(self._runs["length"])[
            self._first_runs
        ].astype(np.int32)

    def groups(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each group's membership mask and frequent terms.

        Each group is seeded with the most frequent term among the unassigned entries.
        """
        n = len(self.norms)
        frequent, unassigned = np.flatnonzero(
            np.diff(self._firsts) > max(_DENSE_SHARE * n / _GROUPS, 1)
        ), np.ones(n, bool)

        def get_doc_freqs(entry_mask: np.ndarray) -> np.ndarray:
            return np.array(
                [np.count_nonzero(entry_mask.take(self._of(term))) for term in frequent]
            )

        def select_members(markers: np.ndarray) -> np.ndarray:
            return unassigned & (
                3
                * np.bincount(np.concatenate(list(map(self._of, markers))), minlength=n)
                > len(markers)
            )

        while len(frequent):
            members = unassigned
            for num_markers in (1, _MARKS, _MARKS):
                members = select_members(
                    frequent[np.argsort(-get_doc_freqs(members))[:num_markers]]
                )
            if members.sum() * _GROUPS <= n:
                return
            relative_freqs = get_doc_freqs(members) / members.sum()
            top_idx = np.argsort(-relative_freqs)[: _DENSE_CELLS // n]
            yield members, np.sort(
                frequent[top_idx[relative_freqs[top_idx] > _DENSE_SHARE]]
            )
            unassigned &= ~members

    def renumber(self, new_ids: np.ndarray) -> None:
        for chunk in np.array_split(self.entries, 1 + len(self.entries) // 2**18):
            chunk[:] = new_ids.take(chunk)

    def moved_to_matrix(self, span: slice, terms: np.ndarray) -> np.ndarray:
        """Move the postings of ``terms`` for the entries in ``span`` into a dense matrix and return it.

        The affected posting lists are padded with an out-of-range entry ID as a sentinel.
        """
        matrix = np.zeros((len(terms), span.stop - span.start), np.float32)
        for row, term in zip(matrix, terms):
            runs = self._runs[self._first_runs[term] : self._first_runs[term + 1]]
            entries = self._of(term)[: runs["length"].sum()]
            in_group = (span.start <= entries) & (entries < span.stop)
            row[entries[in_group] - span.start] = runs["weight"].repeat(runs["length"])[
                in_group
            ]
            runs["length"] = segment_sums(~in_group, lengths_to_offsets(runs["length"]))
            entries[:] = np.pad(
                entries[~in_group], (0, in_group.sum()), constant_values=len(self.norms)
            )
        return matrix

    def per_term(self) -> tuple[pa.Array, pa.Array]:
        """Drop the sentinel padding and return each term's remaining entries and runs as binary arrays."""
        self.entries = self.entries[self.entries != len(self.norms)]
        offsets = lengths_to_offsets(
            segment_sums(self._runs["length"], self._first_runs)
        )
        return _segments_to_binary(self.entries, offsets), _segments_to_binary(
            self._runs, self._first_runs
        )

    def _of(self, term: int) -> np.ndarray:
        return self.entries[self._firsts[term] : self._firsts[term + 1]]


def _segments_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap each segment as one binary value. Copying whole segments is several times faster than gathering elements."""
    buffers = map(
        pa.py_buffer,
        (offsets.astype(np.int64) * values.itemsize, values.view(np.uint8)),
    )
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, *buffers])


def _take_segments(
    segments: pa.Array, indices: np.ndarray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the selected segments of a :func:`_segments_to_binary` array."""
    _, offsets, values = segments.take(indices).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(indices) + 1) // dtype.itemsize
    return np.frombuffer(values, dtype, offsets[-1]), offsets


def _top_k_lower_bound(scores: np.ndarray, k: int) -> float:
    """Return the k-th largest block maximum, a lower bound on the top ``k`` scores that few other scores reach."""
    maxima = np.maximum.reduce(scores.reshape(_BLOCK_SIZE, -1))
    maxima.sort()
    return maxima[-k] if len(maxima) >= k else 0


def _iter_slices(bounds: np.ndarray) -> Iterator[slice]:
    return map(slice, bounds[:-1].tolist(), bounds[1:].tolist())
