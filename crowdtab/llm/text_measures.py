"""Batch text metrics for the quality rules: basic counts, dominant script and tokeniser fertility."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from crowdtab.llm.vocabularies import PieceVocabulary, RankVocabulary
from crowdtab.llm.words import WORD, Words, segment_sums, utf8_bytes

COUNT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
FERTILITY_METRICS = ("chars_per_token", "fallback_share", "token_entropy")

_SYMBOLS = b"#*$%&|<>"
# Unicode scripts that get their own IQR bounds.
_SCRIPTS = "Latin Cyrillic Greek Arabic Hebrew Devanagari Bengali Tamil Thai Hangul Hiragana Katakana Han".split()
# BPE merging is quadratic in word length, so longer words are tokenised in chunks of this many characters.
_MAX_WORD_CHARS = 1024
_WORD_BATCH_SIZE = 20_000


def compute_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Compute the ``COUNT_METRICS`` for each text."""
    data, offsets = utf8_bytes(words.vocabulary)
    lines = Words.of_lists(pc.split_pattern(texts, "\n"))
    lines = lines.keeping(
        pc.match_substring_regex(lines.vocabulary, WORD).to_numpy(False)
    )
    text_indices, _ = _histograms(lines.codes, lines.offsets, len(lines.vocabulary))
    return {
        "n_words": words.lengths,
        "word_chars": words.totals(pc.utf8_length(words.vocabulary).to_numpy()),
        "n_symbols": words.totals(segment_sums(np.isin(data, list(_SYMBOLS)), offsets)),
        "n_dup_lines": lines.lengths - np.bincount(text_indices, minlength=len(texts)),
        "n_repeat_words": segment_sums(_repeated_ngram_mask(words), words.offsets),
    }


def detect_dominant_scripts(words: Words) -> pa.Array:
    """Return the most common script among each text's word initials, or ``Other`` if none is recognised."""
    initials = pc.utf8_slice_codeunits(words.vocabulary, 0, 1).dictionary_encode()
    script_by_initial = np.zeros(len(initials.dictionary), np.int64)
    for script_id, name in enumerate(_SCRIPTS, 1):
        script_by_initial[
            pc.match_substring_regex(initials.dictionary, rf"\p{{{name}}}").to_numpy(
                False
            )
        ] = script_id
    n_scripts = len(_SCRIPTS) + 1
    flat_indices = (
        words.owners * n_scripts
        + script_by_initial[initials.indices.to_numpy()][words.codes]
    )
    script_counts = np.bincount(
        flat_indices, minlength=len(words.lengths) * n_scripts
    ).reshape(-1, n_scripts)
    script_counts[:, 0] = 0
    return pa.array(["Other", *_SCRIPTS]).take(script_counts.argmax(axis=1))


def compute_fertility(
    words: Words, char_counts: np.ndarray, tokeniser: PieceVocabulary | RankVocabulary
) -> list[np.ndarray]:
    """Compute the ``FERTILITY_METRICS`` for each text (all 0 if it has no words). Entropy is in bits per token."""
    batch_starts = range(0, max(len(words.vocabulary), 1), _WORD_BATCH_SIZE)
    token_ids = pa.concat_arrays(
        [
            tokeniser.encode(
                _split_long_words(words.vocabulary.slice(i, _WORD_BATCH_SIZE))
            )
            for i in batch_starts
        ]
    )
    tokens = words.expanded(token_ids)
    values = tokens.values.to_numpy()
    offsets = tokens.offsets.to_numpy()
    n_tokens = np.maximum(np.diff(offsets), 1)
    text_indices, counts = _histograms(values, offsets, len(tokeniser.is_fallback))
    probs = counts / n_tokens[text_indices]
    entropy = np.bincount(
        text_indices, probs * np.log2(1 / probs), minlength=len(n_tokens)
    ).astype(np.float64)
    return [
        char_counts / n_tokens,
        segment_sums(tokeniser.is_fallback[values], offsets) / n_tokens,
        entropy,
    ]


def _split_long_words(words: pa.Array) -> list[str]:
    return [
        (
            word
            if len(word) <= _MAX_WORD_CHARS
            else " ".join(
                word[i : i + _MAX_WORD_CHARS]
                for i in range(0, len(word), _MAX_WORD_CHARS)
            )
        )
        for word in words.to_numpy(False)
    ]


def _histograms(
    values: np.ndarray, offsets: np.ndarray, n_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment index and occurrence count of each distinct (segment, value) pair."""
    n_segments = len(offsets) - 1
    n_bins = max(n_bins, 1)
    base_indices = (
        np.arange(
            n_segments, dtype=np.int32 if n_segments * n_bins < 2**31 else np.int64
        )
        * n_bins
    )
    flat_indices, counts = np.unique(
        np.repeat(base_indices, np.diff(offsets)) + values, return_counts=True
    )
    return flat_indices // n_bins, counts


def _repeated_ngram_mask(words: Words, n: int = 3) -> np.ndarray:
    """Return a mask of the words in n-grams that occur more than once in their text. N-grams are compared exactly.

    Prefixes are extended one word at a time, and those that are already unique are pruned.
    """
    group_ids = words.owners
    starts = np.flatnonzero(
        np.arange(len(group_ids)) + n <= words.offsets[1:][group_ids]
    )
    group_ids = group_ids[starts]
    for offset in range(n):
        keys = group_ids * len(words.vocabulary) + words.codes[starts + offset]
        _, group_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        is_repeated = counts[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    mask = np.zeros(len(words.codes), bool)
    mask[starts[:, None] + np.arange(n)] = True
    return mask
