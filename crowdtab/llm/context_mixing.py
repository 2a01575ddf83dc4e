"""Logistic context mixing (Mahoney, 2005), vectorized over all bytes in a batch of texts.

A text is encoded as its words, each followed by a space, and then a line feed. Each byte is eight binary decisions. A
word's first byte (the *word start*) is predicted from the preceding words, and the remaining bytes (its *spelling*)
from the word's prefix. Identical histories therefore recur throughout a batch, so each distinct (history, byte) pair,
called an *event*, is computed only once.

A text's encoding starts with its *register*: the hash bucket holding the most of its words. This is usually the bucket
of its most frequent word, so it separates languages and text types without labels. Contexts include the register.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crowdtab.llm.words import (
    Words,
    hash_strings,
    lengths_to_offsets,
    scrambled,
    segment_sums,
    utf8_bytes,
)

REGISTER_BITS = 6

_REGISTERS = 2**REGISTER_BITS
_MARKS = pa.array(map(chr, range(_REGISTERS, 2 * _REGISTERS)))
# Spelling predictors condition on the register and this many preceding bytes. Two more use the full word prefix,
# without and with the register.
_ORDERS = (1, 3)
_PLACES, _CONFIDENCES = 4, 8
_GATES = _PLACES * _CONFIDENCES**2
_LOGIT_STEP = 0.1
_LOGIT_LIMIT = 12
_PRIOR_COUNT = 0.4
_REFINER_BUCKETS = 2 * _LOGIT_LIMIT + 1
_LEARNING_RATE, _STEPS_PER_BATCH = 0.08, 200
_EVENTS_AT_ONCE, _ENTRIES_AT_ONCE = 4096, 2**15
_END = ord("\n")
_EVERY_BYTE = np.uint64(0x0101010101010101)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

# Lookup tables by byte and bit position: the bit's value and its node in the binary tree of bytes.
_BYTES = np.arange(256)[:, None]
_BITS = (_BYTES >> np.arange(7, -1, -1)) & 1
_NODES = (_BYTES + 256) >> np.arange(8, 0, -1)
_FIRST_BUCKETS = _NODES * _REFINER_BUCKETS
_SIGNS = (2 * _BITS - 1).astype(np.float32)


class ContextCounts(NamedTuple):
    """Counts of distinct (context, next byte) pairs, sorted by 64-bit context hash and then by byte."""

    contexts: np.ndarray
    targets: np.ndarray
    amounts: np.ndarray

    @classmethod
    def summed(
        cls, contexts: np.ndarray, targets: np.ndarray, amounts: np.ndarray
    ) -> tuple[ContextCounts, np.ndarray]:
        """Sum ``amounts`` by (context, target). Return the totals and the entry index of each input pair."""
        index_bits = len(contexts).bit_length()
        # Presort in place by the high hash bits, so the stable sort by full hash runs on nearly sorted input.
        order = (contexts >> index_bits + 8 << 8 | targets) << index_bits
        order |= np.arange(len(contexts), dtype=np.uint32)
        order.sort()
        order &= 2**index_bits - 1
        contexts = contexts.take(order.view(np.int64))
        order = order.view(np.int64).take(np.argsort(contexts, kind="stable"))
        contexts.sort(kind="stable")
        targets = targets.take(order)
        entries = np.empty(len(order), np.int32)
        is_first = np.append(
            True, (contexts[1:] != contexts[:-1]) | (targets[1:] != targets[:-1])
        )
        entries[order], starts = np.cumsum(
            is_first, dtype=np.int32
        ) - 1, np.flatnonzero(is_first)
        return (
            cls(
                contexts[starts],
                targets[starts],
                np.bincount(entries, amounts).astype(np.uint64),
            ),
            entries,
        )

    def evidence(self) -> np.ndarray:
        """Return, per entry, the log odds of its byte's eight bits followed by their eight confidence levels.

        The first axis holds two variants: in-sample, and leave-one-out, which excludes the bit's own count as if its
        text had been held out.
        """
        evidence = np.empty((2, len(self.targets), 2), np.uint64)
        starts = np.unique(
            np.searchsorted(self.contexts, self.contexts[::_ENTRIES_AT_ONCE])
        )
        for start, stop in pairwise([*starts, len(self.targets)]):
            ContextCounts(*(arr[start:stop] for arr in self))._judge(
                evidence[:, start:stop].transpose(0, 2, 1)
            )
        return evidence.view(np.int8).reshape(2, -1, 2, 8)

    def _judge(self, evidence: np.ndarray) -> None:
        """Fill ``evidence`` in place, packing the values for a byte's eight bits into one uint64.

        Most contexts are followed by only one distinct byte, so all eight bits have the same evidence.
        """
        amounts = self.amounts.astype(np.float32)
        is_boundary = _to_boundary_mask(self.contexts[1:] != self.contexts[:-1])
        multi_target_idx = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        packed = _estimate_evidence(amounts, amounts).view(np.uint8) * _EVERY_BYTE
        if len(multi_target_idx):
            packed[..., multi_target_idx] = ContextCounts(
                *(arr.take(multi_target_idx) for arr in self)
            )._bit_by_bit()
        for idx in np.ndindex(2, 2):
            evidence[idx] = packed[idx]

    def _bit_by_bit(self) -> np.ndarray:
        differences = (
            np.where(self.contexts[1:] != self.contexts[:-1], 256, 0)
            | self.targets[1:] ^ self.targets[:-1]
        )
        cumulative_counts = lengths_to_offsets(self.amounts.view(np.int64))

        def count_by_prefix(prefix_bits: int) -> np.ndarray:
            bounds = np.flatnonzero(
                _to_boundary_mask(differences >= 256 >> prefix_bits)
            )
            return np.repeat(
                np.diff(cumulative_counts.take(bounds)).astype(np.float32),
                np.diff(bounds),
            )

        by_bit = [
            _estimate_evidence(total, matching)
            for total, matching in pairwise(map(count_by_prefix, range(9)))
        ]
        return np.stack(by_bit, axis=-1).view(np.uint64)[..., 0]


class Events:
    """The distinct events in a batch and their training counts.

    Item ``i`` of the batch, a word or a text, consists of the events ``numbers[offsets[i]:offsets[i + 1]]``.
    """

    predictors: int
    numbers: np.ndarray
    offsets: np.ndarray
    counts: np.ndarray
    targets: np.ndarray
    places: np.ndarray

    def contexts(self, indices: slice | np.ndarray) -> list[np.ndarray]:
        """Return each predictor's contexts for the selected events. The two most specific predictors come last."""
        raise NotImplementedError

    def slices(self) -> Iterator[slice]:
        return (
            slice(start, start + _EVENTS_AT_ONCE)
            for start in range(0, len(self.targets), _EVENTS_AT_ONCE)
        )

    def tally(self) -> tuple[ContextCounts, np.ndarray]:
        """Return the batch's context counts across all predictors, and the entry index per predictor and event."""
        contexts = np.concatenate(list(map(scrambled, self.contexts(slice(None)))))
        counts, entries = ContextCounts.summed(
            contexts,
            *(np.tile(arr, self.predictors) for arr in (self.targets, self.counts)),
        )
        return counts, entries.reshape(self.predictors, -1)

    def totals(self, event_values: np.ndarray) -> np.ndarray:
        """Sum per-event values over the bytes of each item."""
        return segment_sums(event_values[self.numbers], self.offsets)

    def lesson(self, entries: np.ndarray) -> list[np.ndarray]:
        """Return the arrays that :class:`CachedEvents` needs to feed a mixer.

        Each predictor's ``entries`` are stored as dense ranks, which compress well.
        """
        arrays = [
            self.targets,
            self.places,
            self.counts.astype(np.min_scalar_type(self.counts.max())),
        ]
        for predictor_entries in entries:
            used = np.zeros(predictor_entries.max() + 1, bool)
            used[predictor_entries] = True
            arrays += [
                used,
                (np.cumsum(used, dtype=np.min_scalar_type(used.sum())) - 1).take(
                    predictor_entries
                ),
            ]
        return arrays

    def items(self, entries: np.ndarray) -> list[np.ndarray]:
        """Return the arrays that :class:`CachedEvents` needs in addition to :meth:`lesson` to map events to items."""
        return [self.numbers, self.offsets]


class CachedEvents(Events):
    """Precomputed events, restored from the output of :meth:`Events.lesson` and optionally :meth:`Events.items`."""

    def __init__(self, lesson: list[np.ndarray], items: list[np.ndarray] | None = None):
        self.targets, self.places, self.counts, *encoded = lesson
        self._entries = np.stack(
            [
                np.flatnonzero(used).take(ranks)
                for used, ranks in zip(encoded[::2], encoded[1::2])
            ]
        )
        self.predictors = len(self._entries)
        if items:
            self.numbers, self.offsets, *self._words = items

    def tally(self) -> tuple[None, np.ndarray]:
        """Return only the entry indices, since the counts have already been aggregated."""
        return None, self._entries

    def marked_words(self) -> Words:
        """Rebuild the texts' words as :func:`add_register_markers` returns them. Only valid for word-start events."""
        deltas, data, lengths = self._words
        buffers = map(
            pa.py_buffer, (lengths_to_offsets(lengths).astype(np.int32), data)
        )
        prev_codes = np.empty(len(deltas), np.int32)
        prev_codes[_stable_argsort(self._entries[-1])] = np.cumsum(deltas)
        codes = np.delete(prev_codes.take(self.numbers), self.offsets[:-1])
        offsets = lengths_to_offsets(np.diff(self.offsets) - 1)
        return Words(
            pa.StringArray.from_buffers(len(lengths), *buffers), codes, offsets
        )


class SpellingEvents(Events):
    """Events for each byte of a word after the first, including the trailing space.

    ``words`` come from :func:`add_register_markers`, and ``counts`` holds their frequencies.
    """

    predictors = len(_ORDERS) + 2

    def __init__(self, words: pa.Array, counts: np.ndarray):
        data, starts = utf8_bytes(pc.binary_join_element_wise(words, "", " "))
        lengths = np.diff(starts)
        marker_idx = np.repeat(starts[:-1], lengths)
        depths = np.arange(len(data)) - marker_idx
        prefix_hashes = np.cumsum(scrambled(depths.view(np.uint64) << 8 | data))
        prefix_hashes -= prefix_hashes[marker_idx]

        spelling_idx = np.flatnonzero(depths > 1)
        self.numbers, unique_idx = _factorize(
            prefix_hashes[spelling_idx] + data[marker_idx[spelling_idx]]
        )
        self.offsets = starts - 2 * np.arange(len(starts))
        self.counts = np.bincount(self.numbers, np.repeat(counts, lengths - 2)).astype(
            np.uint64
        )
        idx = spelling_idx[unique_idx]
        self.targets = data[idx]
        self.places = np.minimum((depths[idx] - 1) // 2, _PLACES - 1).astype(np.int8)
        self._histories = prefix_hashes[idx - 1]
        self._tails = _tails(data, idx, depths[idx] - 1)
        self._registers = data[marker_idx[idx]]

    def contexts(self, indices: slice | np.ndarray) -> list[np.ndarray]:
        tails = self._tails[indices]
        histories = self._histories[indices]
        registers = self._registers[indices].astype(np.uint64) << 8
        return [
            *((tails << 64 - 8 * order) + registers + order for order in _ORDERS),
            histories,
            histories + registers,
        ]


class WordStartEvents(Events):
    """Events for the first byte of each word and for the line feed that ends each text.

    The predictors condition on the register, the previous word and the *match*: the byte that followed the last
    occurrence of the preceding two words in the same text. ``places`` holds the match length. Only texts selected by
    ``trained`` contribute to the counts.
    """

    predictors = 3

    def __init__(self, words: Words, trained: np.ndarray | bool = True):
        (data, starts), hashes = utf8_bytes(words.vocabulary), hash_strings(
            words.vocabulary
        )
        self.words = words
        self.offsets = words.offsets + np.arange(len(words.offsets))
        # An empty sentinel word at the end of the vocabulary terminates each text, so it also precedes the next one.
        tokens = np.insert(words.codes, words.offsets[1:], len(words.vocabulary))
        prev_tokens = np.roll(tokens, 1)
        targets = np.append(data[starts[:-1]], np.uint8(_END)).take(tokens)
        registers = np.repeat(_registers(words, hashes), words.lengths + 1)
        matches = np.zeros(len(tokens), np.int32)
        match_idx, prev_idx, match_lengths = _matches(tokens, self.offsets)
        matches[match_idx] = match_lengths << 8 | targets[prev_idx]

        self.numbers, idx = _factorize(
            prev_tokens.astype(np.int64) << 32
            | ((matches << 8 | registers) << 8 | targets)
        )
        weights = np.repeat(
            np.broadcast_to(trained, len(words.lengths)), words.lengths + 1
        )
        self.counts = np.bincount(self.numbers, weights).astype(np.uint64)
        self.targets = targets[idx]
        self._registers = registers[idx]
        self._matches = matches[idx]
        self.places = (self._matches >> 8).astype(np.int8)
        self._codes_before = prev_tokens[idx]
        self._before = np.append(hashes, np.uint64(0)).take(self._codes_before)

    def contexts(self, indices: slice | np.ndarray) -> list[np.ndarray]:
        registers, matches = (
            values[indices].astype(np.uint64) << 8
            for values in (self._registers, self._matches)
        )
        return [registers + 1, matches + 2, self._before[indices]]

    def items(self, entries: np.ndarray) -> list[np.ndarray]:
        """Extend the item arrays with the register-marked word that precedes each event.

        Sorting by the last predictor's entries makes identical words adjacent.
        """
        order = _stable_argsort(entries[-1])
        with_sentinel = pa.concat_arrays([self.words.vocabulary, pa.array([""])])
        vocabulary, codes = _prefix_vocabulary(
            with_sentinel, self._codes_before.take(order), self._registers.take(order)
        )
        data, starts = utf8_bytes(vocabulary)
        deltas, lengths = (
            arr.astype(np.int32) for arr in (np.diff(codes, prepend=0), np.diff(starts))
        )
        return [*super().items(entries), deltas, data, lengths]


class Mixer:
    """Gated weights over the predictors' log odds, followed by an adaptive map that refines the mixed prediction.

    The gate is selected by the event's ``places`` value and the confidence of its two most specific contexts for the
    bit. ``parameters`` holds the weights and the map in one vector. ``evidence`` has one row per entry of
    :meth:`Events.tally`.
    """

    def __init__(self, predictors: int, parameters: np.ndarray | None = None):
        num_weights = predictors * _GATES
        defaults = np.append(
            np.full(num_weights, 1 / predictors), np.zeros(256 * _REFINER_BUCKETS)
        )
        self.parameters = np.array(
            defaults if parameters is None else parameters, np.float32
        )
        self._weights, self._refiner = (
            self.parameters[:num_weights].reshape(predictors, _GATES),
            self.parameters[num_weights:],
        )
        self._squared_gradients = np.ones(len(self.parameters))

    def log_probabilities(self, events: Events, evidence: np.ndarray) -> np.ndarray:
        """Return the natural logarithm of each event's probability."""
        _, entries = events.tally()
        logits = (
            self._predict(events, chunk, evidence.take(entries[:, chunk], 0))[0]
            for chunk in events.slices()
        )
        return np.concatenate(
            [-np.einsum("eb->e", np.log1p(np.exp(-logit))) for logit in logits]
        )

    def learn(self, events: Events, evidence: np.ndarray) -> None:
        """Update the parameters by online gradient ascent (AdaGrad) over mini-batches of events."""
        _, entries = events.tally()
        order = np.random.default_rng(0).permutation(np.flatnonzero(events.counts))
        for indices in np.array_split(
            order, max(min(_STEPS_PER_BATCH, len(order)), len(order) // _EVENTS_AT_ONCE)
        ):
            logits, inputs, gates, buckets = self._predict(
                events, indices, evidence.take(entries[:, indices], 0)
            )
            errors = events.counts[indices, None].astype(np.float32) / (
                1 + np.exp(logits)
            )
            weight_grads = [
                np.bincount(gates.ravel(), (log_odds * errors).ravel(), _GATES)
                for log_odds in inputs
            ]
            signed_errors = errors * _SIGNS.take(events.targets[indices], axis=0)
            refiner_grad = np.bincount(
                buckets.ravel(), signed_errors.ravel(), len(self._refiner)
            )
            gradient = np.concatenate([*weight_grads, refiner_grad])
            self._squared_gradients += gradient**2
            self.parameters += (
                _LEARNING_RATE * gradient / np.sqrt(self._squared_gradients)
            )

    def _predict(
        self, events: Events, indices: slice | np.ndarray, evidence: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the log odds of the observed bits, plus the inputs, gates and map buckets used to compute them."""
        # Process an event's eight bytes as a single uint64; each gate index fits in one byte.
        steps, confidences = np.moveaxis(evidence.view(np.uint64), 2, 0)
        inputs = steps.copy().view(np.int8) * np.float32(_LOGIT_STEP)
        targets = events.targets[indices]
        (coarse_conf, fine_conf), places = (
            confidences[-2:],
            events.places[indices, None].astype(np.uint64) * _EVERY_BYTE,
        )
        gates = (
            ((places * _CONFIDENCES + coarse_conf) * _CONFIDENCES + fine_conf)
            .view(np.uint8)
            .astype(np.intp)
        )
        mixed = np.clip(
            (self._weights.take(gates, axis=1) * inputs).sum(axis=0),
            -_LOGIT_LIMIT,
            _LOGIT_LIMIT,
        )
        signs = _SIGNS.take(targets, axis=0)
        levels = (mixed * signs + (_LOGIT_LIMIT + 0.5)).astype(np.int32)
        buckets = _FIRST_BUCKETS.take(targets, axis=0) + levels
        return mixed + signs * self._refiner.take(buckets), inputs, gates, buckets


def pool_evidence(partial_counts: list[ContextCounts]) -> Iterator[np.ndarray]:
    """Merge the partial counts and yield the resulting :meth:`ContextCounts.evidence` for each input's entries."""
    merged, entries = ContextCounts.summed(*map(np.concatenate, zip(*partial_counts)))
    evidence = merged.evidence()
    ends = np.cumsum([len(part.targets) for part in partial_counts])
    return (
        evidence.take(part_entries, axis=1)
        for part_entries in np.split(entries, ends[:-1])
    )


def add_register_markers(words: Words) -> Words:
    """Prefix each word with one character that identifies the register of its text."""
    registers = np.repeat(
        _registers(words, hash_strings(words.vocabulary)), words.lengths
    )
    return Words(
        *_prefix_vocabulary(words.vocabulary, words.codes, registers), words.offsets
    )


def _estimate_evidence(reached: np.ndarray, matching: np.ndarray) -> np.ndarray:
    """Estimate the quantized log odds and confidence of binary decisions, both in-sample and leave-one-out.

    ``reached`` counts all occurrences of each decision, and ``matching`` counts those with the observed outcome.
    """
    evidence = np.empty((2, 2, len(matching)), np.int8)
    non_matching = reached - matching + _PRIOR_COUNT
    for held_out, (steps, confidence) in enumerate(evidence):
        odds = (np.maximum(matching - held_out, 0) + _PRIOR_COUNT) / non_matching
        steps[:] = np.rint(np.log(odds).clip(-_LOGIT_LIMIT, _LOGIT_LIMIT) / _LOGIT_STEP)
        confidence[:] = np.minimum(
            np.ceil(np.log2(np.maximum(reached - held_out, 0) + 1) / 2),
            _CONFIDENCES - 1,
        )
    return evidence


def _to_boundary_mask(changes: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], changes, [True]])


def _prefix_vocabulary(
    vocabulary: pa.Array, codes: np.ndarray, registers: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    encoded = pa.array(
        codes.astype(np.int64) << REGISTER_BITS | registers
    ).dictionary_encode()
    entries, registers = np.divmod(encoded.dictionary.to_numpy(), _REGISTERS)
    return (
        pc.binary_join_element_wise(
            _MARKS.take(registers), vocabulary.take(entries), ""
        ),
        encoded.indices.to_numpy(),
    )


def _stable_argsort(entries: np.ndarray) -> np.ndarray:
    return np.sort(entries.astype(np.int64) << 32 | np.arange(len(entries))) & 2**32 - 1


def _registers(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return the hash bucket with the most words for each text. Ties go to the lowest bucket."""
    num_bins = len(words.lengths) * _REGISTERS
    buckets = (hashes % _REGISTERS).astype(np.uint8).take(words.codes)
    sizes = np.bincount(
        np.repeat(np.arange(0, num_bins, _REGISTERS), words.lengths) + buckets,
        minlength=num_bins,
    )
    return sizes.reshape(-1, _REGISTERS).argmax(axis=1).astype(np.uint8)


def _matches(
    tokens: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find positions whose preceding bigram occurred earlier in the same text.

    Return those positions, the most recent earlier position for each, and the match lengths. A match length is 1,
    plus up to 2 if the immediately preceding matches predicted their words correctly.
    """
    order, is_first = _group_equal_keys(
        np.roll(tokens, 2).astype(np.int64) << 32 | np.roll(tokens, 1)
    )
    text_ids = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    repeated = np.flatnonzero(~is_first)
    repeated = repeated[text_ids[order[repeated]] == text_ids[order[repeated - 1]]]
    match_idx = order[repeated]
    prev_idx = order[repeated - 1]
    is_correct = np.zeros(len(tokens), bool)
    is_correct[match_idx] = tokens[match_idx] == tokens[prev_idx]
    return (
        match_idx,
        prev_idx,
        1 + is_correct[match_idx - 1] * (1 + is_correct[match_idx - 2]),
    )


def _tails(data: np.ndarray, stops: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Pack the ``lengths`` bytes (at most eight) before each stop offset into one integer."""
    windows = np.ndarray(
        len(data) + 1, ">u8", np.append(np.zeros(8, np.uint8), data), strides=(1,)
    )
    return (
        windows[stops]
        & np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)[
            np.minimum(lengths, 8)
        ]
    )


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code for each key, and the index of one occurrence of each code."""
    (order, is_first), codes = _group_equal_keys(keys), np.empty(len(keys), np.int32)
    codes[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return codes, order[np.flatnonzero(is_first)]


def _group_equal_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a permutation that groups equal 64-bit keys in input order, and a mask of the group starts.

    Sorting hashes with the index in their low bits is several times faster than an argsort. A rare hash collision can
    split a group of equal keys, but never merges different keys.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    packed = keys.view(np.uint64) * _GOLDEN_RATIO
    packed &= ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    grouped_keys = keys.take(packed.view(np.int64))
    return packed.view(np.int64), np.append(True, grouped_keys[1:] != grouped_keys[:-1])
