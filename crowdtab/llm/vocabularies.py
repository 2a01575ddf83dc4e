"""Word-level encoders for public tokenizer vocabularies."""

from __future__ import annotations

import base64
import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken

from crowdtab.llm.words import to_list_array, lengths_to_offsets

# Pre-tokenization regex for byte-level BPE. Assumes that words are separated by single spaces.
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


class PieceVocabulary:
    """Vocabulary loaded from a SentencePiece ``.model`` file. ``is_fallback`` flags byte-fallback token ids."""

    def __init__(self, content: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.is_fallback = np.array(
            self._processor.is_byte(list(range(len(self._processor))))
        )

    def encode(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word, encoded as if preceded by a space."""
        ids = self._processor.encode(words, num_threads=1)
        offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1]), offsets
        )


class RankVocabulary:
    """Byte-level BPE vocabulary from a ``.tiktoken`` file. ``is_fallback`` flags ids with partial UTF-8 characters."""

    def __init__(self, content: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "words", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self._lengths[list(ranks.values())] = [len(token) for token in ranks]
        self.is_fallback = np.zeros(len(self._lengths), bool)
        self.is_fallback[list(ranks.values())] = [
            token.decode(errors="ignore").encode() != token for token in ranks
        ]

    def encode(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each space-prefixed word. Tokens never span words, so one call encodes them all."""
        ids = self._encoding.encode_to_numpy(
            " ".join(["", *words]), disallowed_special=()
        ).astype(np.int32)
        word_offsets = lengths_to_offsets(
            np.fromiter(
                (len(word.encode()) + 1 for word in words), np.int64, len(words)
            )
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._lengths[ids]), word_offsets)
        )


READERS = {".model": PieceVocabulary, ".tiktoken": RankVocabulary}
