"""Dictionary encoding of the words in a size-bounded batch of texts.

Most words in a batch repeat, so word-level values are computed once per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"

_BATCH_BYTES = 8 * 2**20
# Batch size for operations that allocate dozens of bytes per byte of input text.
SMALL_BATCH_BYTES = 4 * 2**20


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def bounded_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = _BATCH_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most roughly ``max_bytes`` of ``column`` data. Rows are never split."""
    for batch in batches:
        if batch.num_rows:
            row_ends = np.cumsum(
                pc.binary_length(batch[column]).to_numpy() + 1, dtype=np.int64
            )
            boundaries = np.linspace(0, row_ends[-1], -(-row_ends[-1] // max_bytes) + 1)
            for start, stop in pairwise(
                np.unique(np.searchsorted(row_ends, boundaries, side="right"))
            ):
                yield batch.slice(start, stop - start)
                # Arrow's pool would otherwise retain this slice's memory, on top of what NumPy's allocator retains.
                pa.default_memory_pool().release_unused()
    # Workers are reused across tasks, and NumPy's underlying C allocator would otherwise retain its peak allocation.
    pa.system_memory_pool().release_unused()


class Words(NamedTuple):
    """Dictionary-encoded texts. ``codes[offsets[i]:offsets[i + 1]]`` holds the ``vocabulary`` indices of text ``i``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize non-null texts on ASCII whitespace, which is equivalent to matching ``WORD``."""
        return cls.of_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Words:
        """Dictionary-encode lists of strings, dropping empty strings."""
        encoded = lists.flatten().dictionary_encode()
        words = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )
        return words.keeping(pc.binary_length(words.vocabulary).to_numpy() > 0)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent text index of each word occurrence."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def keeping(self, vocab_mask: np.ndarray) -> Words:
        """Filter each text to the vocabulary entries selected by ``vocab_mask``."""
        if vocab_mask.all():
            return self
        code_mask = vocab_mask[self.codes]
        code_map = np.cumsum(vocab_mask, dtype=np.int32) - 1
        return Words(
            self.vocabulary.filter(vocab_mask),
            code_map[self.codes[code_mask]],
            lengths_to_offsets(code_mask)[self.offsets],
        )

    def totals(self, vocab_values: np.ndarray) -> np.ndarray:
        """Look up each word's value in ``vocab_values`` and sum the values per text."""
        return segment_sums(vocab_values[self.codes], self.offsets)

    def expanded(self, vocab_lists: pa.ListArray) -> pa.ListArray:
        """Look up each word's list in ``vocab_lists`` and concatenate the lists per text."""
        gathered = vocab_lists.take(self.codes)
        return pa.ListArray.from_arrays(
            gathered.offsets.take(self.offsets), gathered.values
        )

    def as_lists(self) -> pa.ListArray:
        return to_list_array(self.vocabulary.take(self.codes), self.offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment independently of the others. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def utf8_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and the byte offsets that delimit each text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes."""
    encoded = strings.cast(pa.binary()).to_numpy(False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def scrambled(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
