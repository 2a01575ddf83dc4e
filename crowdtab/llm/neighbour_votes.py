"""A k-nearest-neighbours classifier with distance-weighted voting on TF-IDF vectors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from crowdtab.llm.block_max import BlockMaxIndex
from crowdtab.llm.words import lengths_to_offsets

# A neighbour at cosine distance d has weight 1 / (d + _SOFTENING), shifted to be zero at distance 1. _CLEAN_PRIOR is
# the weight of a non-toxic pseudo-neighbour, which stops distant neighbours from deciding the vote on their own.
_SOFTENING, _CLEAN_PRIOR = 0.1, 0.25
# A term must occur in _SUPPORT toxic examples, or in _UNEXPLAINED_SUPPORT that no higher-ranked term covers. It is
# redundant if a single higher-ranked term covers nearly all of its toxic examples.
_SUPPORT = 5
_UNEXPLAINED_SUPPORT = 2
_NEARLY_ALL = 0.9
# L2 penalties for calibration. The single-word coefficient is shrunk towards zero unless the data supports it.
_PENALTIES = np.array([1e-6, 0.5, 1e-6])


class NeighbourVotes(NamedTuple):
    """A k-NN model. Examples with the same terms share an index entry, with ``examples`` and ``toxic`` counts."""

    index: tuple[np.ndarray, ...]
    idf: np.ndarray
    doc_ids: np.ndarray
    examples: np.ndarray
    toxic: np.ndarray
    k: int
    calibration: np.ndarray | None = None

    @classmethod
    def fit(cls, examples: pa.Table, idf: np.ndarray, k: int) -> NeighbourVotes:
        """Index ``examples`` (``terms``, ``counts``, ``doc_id``, ``examples``, ``toxic``) and calibrate their votes.

        Term ids are ordered from most to least predictive. Calibration uses leave-one-out votes.
        """
        doc_ids, sizes, toxic = (
            examples[name].to_numpy() for name in ("doc_id", "examples", "toxic")
        )
        vectors = list(zip(examples["terms"].to_numpy(), examples["counts"].to_numpy()))
        idf = idf * _select_terms(examples["terms"].combine_chunks(), toxic, len(idf))
        unit_vectors = [
            _normalized_tfidf(terms, counts, idf) for terms, counts in vectors
        ]
        entries = np.repeat(
            np.arange(len(unit_vectors)), [len(terms) for terms, _ in unit_vectors]
        )
        terms, weights = map(
            np.concatenate, zip((np.zeros(0, np.int32), np.zeros(0)), *unit_vectors)
        )
        model = cls(
            tuple(BlockMaxIndex.build(entries, terms, weights, len(idf))),
            idf,
            doc_ids,
            sizes,
            toxic,
            k,
        )

        samples = []
        for entry, vector in enumerate(vectors):
            hits, cosines = model.neighbours(*vector, k + 1)
            for label, count in ((1, toxic[entry]), (0, sizes[entry] - toxic[entry])):
                if count:
                    n_examples = sizes[hits] - (hits == entry)
                    n_toxic = toxic[hits] - label * (hits == entry)
                    top_k = np.flatnonzero(n_examples)[:k]
                    vote = _weighted_vote(
                        cosines[top_k], n_toxic[top_k] / n_examples[top_k]
                    )
                    samples.append((label, count, *model._grounds(vote, *vector)))
        labels, count, *features = np.array(samples).reshape(-1, 2 + len(_PENALTIES)).T
        return model._replace(
            calibration=_fit_platt_scaling(np.array(features), labels, count)
        )

    def neighbours(
        self, terms: np.ndarray, counts: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``k`` nearest index entries and their cosine similarities."""
        return BlockMaxIndex(*self.index).nearest(
            *_normalized_tfidf(terms, counts, self.idf), k
        )

    def judge(
        self, terms: np.ndarray, counts: np.ndarray
    ) -> tuple[float, list[tuple[int, float, float]]]:
        """Return the toxicity probability and each neighbour's ``doc_id``, cosine similarity and toxic rate."""
        hits, cosines = self.neighbours(terms, counts, self.k)
        toxic_rates = self.toxic[hits] / self.examples[hits]
        score = 1 / (
            1
            + np.exp(
                -self.calibration
                @ self._grounds(_weighted_vote(cosines, toxic_rates), terms, counts)
            )
        )
        return score, list(
            zip(self.doc_ids[hits].tolist(), cosines.tolist(), toxic_rates.tolist())
        )

    def _grounds(
        self, vote: float, terms: np.ndarray, counts: np.ndarray
    ) -> tuple[float, float, float]:
        """Return the calibration features: the vote, its interaction with a single-word indicator, and an intercept.

        Cosine similarity cannot tell one matching word from many. The square root reduces the impact of label noise.
        """
        return vote**0.5, vote**0.5 * (counts[self.idf[terms] > 0].sum() == 1), 1.0


class WholeTextVotes(NamedTuple):
    """A k-NN model over all terms. Most of its neighbours are distant, so it is calibrated separately."""

    k: int
    calibration: np.ndarray

    @classmethod
    def fit(cls, examples: pa.Table, n_rows: int, k: int) -> WholeTextVotes:
        """Calibrate on ``examples`` (``examples``, ``toxic``, and ``k + 1`` neighbours in ``found``).

        Of the ``n_rows`` rows to be scored, only the labelled ones appear among their own neighbours. Each example is
        therefore scored with and without its self-match, weighted by the labelled and unlabelled fractions.
        """
        sizes, toxic = (examples[name].to_numpy() for name in ("examples", "toxic"))
        labelled_fraction = min(sizes.sum() / max(n_rows, 1), 1)
        samples = []
        for size, positives, hits in zip(
            sizes, toxic, _iter_column_arrays(examples["found"].combine_chunks())
        ):
            for label, count in ((1, positives), (0, size - positives)):
                for held_out, weight in (
                    ((0, labelled_fraction), (hits["own"], 1 - labelled_fraction))
                    if count
                    else ()
                ):
                    n_examples = hits["examples"] - held_out
                    n_toxic = hits["toxic"] - label * held_out
                    top_k = np.flatnonzero(n_examples)[:k]
                    vote = _weighted_vote(
                        hits["cosine"][top_k], n_toxic[top_k] / n_examples[top_k]
                    )
                    samples.append((label, count * weight, vote, 0.0, 1.0))
        labels, count, *features = np.array(samples).reshape(-1, 2 + len(_PENALTIES)).T
        return cls(k, _fit_platt_scaling(np.array(features), labels, count))

    def judge(
        self, neighbours: pa.ListArray
    ) -> Iterator[tuple[float, list[tuple[int, float, float]]]]:
        """Score each text from its neighbours, yielding results in the format of :meth:`NeighbourVotes.judge`."""
        for hits in _iter_column_arrays(neighbours):
            cosines = hits["cosine"][: self.k]
            toxic_rates = (hits["toxic"] / hits["examples"])[: self.k]
            score = 1 / (
                1
                + np.exp(
                    -self.calibration @ (_weighted_vote(cosines, toxic_rates), 0.0, 1.0)
                )
            )
            yield score, list(
                zip(hits["doc_id"].tolist(), cosines.tolist(), toxic_rates.tolist())
            )


def _iter_column_arrays(lists: pa.ListArray) -> Iterator[dict[str, np.ndarray]]:
    flat = lists.flatten()
    columns = {
        field.name: flat.field(field.name).to_numpy(False) for field in flat.type
    }
    for start, stop in pairwise(lengths_to_offsets(lists.value_lengths().to_numpy())):
        yield {name: column[start:stop] for name, column in columns.items()}


def _normalized_tfidf(
    terms: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    weights = (1 + np.log(counts)) * idf[terms]
    return terms[weights > 0], weights[weights > 0] / np.linalg.norm(weights)


def _weighted_vote(cosines: np.ndarray, toxic_rates: np.ndarray) -> float:
    weights = 1 / (1 - cosines + _SOFTENING) - 1 / (1 + _SOFTENING)
    return float(weights @ toxic_rates / (weights.sum() + _CLEAN_PRIOR))


def _select_terms(
    term_lists: pa.ListArray, toxic: np.ndarray, n_terms: int
) -> np.ndarray:
    """Select terms by sequential covering, dropping benign words that only look toxic due to duplicated toxic texts."""
    terms = term_lists.flatten().to_numpy()
    entries = term_lists.value_parent_indices().to_numpy()
    order = np.argsort(terms, kind="stable")
    covered = np.zeros(len(toxic), bool)
    selected = np.zeros(n_terms, bool)
    for term, (start, stop) in enumerate(
        pairwise(np.searchsorted(terms[order], range(n_terms + 1)))
    ):
        postings = entries[order[start:stop]]
        positives = postings[toxic[postings] > 0]
        if (
            toxic[positives].sum() >= _SUPPORT
            or toxic[positives] @ ~covered[positives] >= _UNEXPLAINED_SUPPORT
        ):
            cooccurring = term_lists.take(positives).flatten().to_numpy()
            if np.bincount(cooccurring[selected[cooccurring]]).max(
                initial=0
            ) < _NEARLY_ALL * len(positives):
                selected[term] = covered[positives] = True
    return selected


def _fit_platt_scaling(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit one Platt scaling coefficient per row of ``features``, using smoothed targets and damped Newton steps."""
    positives = weights @ labels
    negatives = weights @ (1 - labels)
    targets = np.where(
        labels > 0, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    coefficients = np.zeros(len(features))
    for _ in range(100):
        predicted = 1 / (1 + np.exp(-coefficients @ features))
        hessian = (
            features * weights * predicted * (1 - predicted)
        ) @ features.T + np.diag(_PENALTIES)
        step = np.linalg.solve(
            hessian,
            features @ (weights * (targets - predicted)) - _PENALTIES * coefficients,
        )
        coefficients += step / max(1, np.abs(step).max())
    return coefficients
