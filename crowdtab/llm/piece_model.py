"""Parse a SentencePiece model into a piece table and the lookup tables tasks use to pre-tokenize and decode."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import sentencepiece_model_pb2

from crowdtab.llm.words import Words, to_list_array, utf8_bytes

SPACE_MARKER = "▁"

_NEVER_MERGED = 2**31 - 1


class SurfaceTables(NamedTuple):
    """``surfaces`` maps token ids to bytes. ``joinable`` flags byte pairs that can occur within a piece or character."""

    surfaces: pa.BinaryArray
    joinable: np.ndarray
    prefix: str

    def words(self, texts: pa.Array) -> Words:
        """Split texts at boundaries no piece can span, such as before a space, so words can be encoded separately."""
        prefixed = pc.binary_join_element_wise(
            self.prefix, pc.replace_substring(texts, SPACE_MARKER, " "), ""
        )
        data, offsets = utf8_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary).astype(np.int32)
        parts = pa.StringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        return Words.of_lists(to_list_array(parts, np.searchsorted(starts, offsets)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of valid token ids to text. Invalid UTF-8 bytes become the replacement character."""
        data, offsets = utf8_bytes(self.surfaces.take(ids.flatten()))
        bounds = offsets[
            np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
        ]
        texts = (
            data[a:b].tobytes().decode(errors="replace").removeprefix(self.prefix)
            for a, b in pairwise(bounds)
        )
        return pa.array(list(texts), pa.string(), mask=ids.is_null().to_numpy(False))


class PieceModel:
    """A lossless unigram or BPE model: it uses byte fallback and does not normalize characters or whitespace."""

    def __init__(self, model_bytes: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model_bytes)
        trainer = proto.trainer_spec
        normalizer = proto.normalizer_spec
        piece_types = proto.SentencePiece
        if (
            trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
            or not trainer.byte_fallback
            or trainer.treat_whitespace_as_suffix
            or normalizer.precompiled_charsmap
            or normalizer.remove_extra_whitespaces
            or any(
                piece.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
                for piece in proto.pieces
            )
        ):
            raise ValueError(
                "only lossless unigram and BPE models without user-defined pieces are supported"
            )
        self.is_bpe = trainer.model_type == trainer.BPE
        self.byte_ids = [0] * 256
        self._ids = {}
        self._scores = {}
        surfaces = []
        for token_id, piece in enumerate(proto.pieces):
            if piece.type == piece_types.BYTE:
                surfaces.append(bytes.fromhex(piece.piece[3:5]))
                self.byte_ids[surfaces[-1][0]] = token_id
            elif piece.type == piece_types.NORMAL:
                text = piece.piece.replace(SPACE_MARKER, " ")
                surfaces.append(text.encode())
                self._ids[text], self._scores[text] = token_id, piece.score
            else:
                surfaces.append(
                    trainer.unk_surface.encode()
                    if piece.type == piece_types.UNKNOWN
                    else b""
                )

        joinable = np.zeros((256, 256), bool)
        joinable[:, 0x80:0xC0] = True
        for pair in {pair for text in self._ids for pair in pairwise(text.encode())}:
            joinable[pair] = True
        self.spelling = SurfaceTables(
            pa.array(surfaces, pa.binary()),
            joinable.ravel(),
            " " * normalizer.add_dummy_prefix,
        )
        self.longest_piece = max(map(len, self._ids))
        self.unknown_score = min(self._scores.values()) - 10
        normalizer.add_dummy_prefix = False
        self.content_without_prefix = proto.SerializeToString()

    def pieces(self) -> pa.Table:
        """Return a table of ``piece`` and ``id``, plus ``score`` (unigram) or the merge trace ``making`` (BPE)."""
        table = pa.table(
            {"piece": list(self._ids), "id": pa.array(self._ids.values(), pa.int32())}
        )
        if not self.is_bpe:
            return table.append_column(
                "score", pa.array(self._scores.values(), pa.float32())
            )
        ranks = {
            score: rank
            for rank, score in enumerate(
                sorted(set(self._scores.values()), reverse=True)
            )
        }
        ranks = {piece: ranks[score] for piece, score in self._scores.items()}
        trace_type = pa.struct({"merges": pa.list_(pa.int32()), "last_gap": pa.int32()})
        merge_traces = pa.array(
            [_trace_bpe_merges(piece, ranks) for piece in self._ids], trace_type
        )
        return table.append_column("making", merge_traces).drop_null()


def _trace_bpe_merges(
    piece: str, ranks: dict[str, int]
) -> tuple[list[int], int | None] | None:
    """Return each boundary's merge rank (ends included) and the last one merged, or None if BPE can't form the piece."""
    bounds = list(range(len(piece) + 1))
    merge_ranks = [_NEVER_MERGED] * (len(piece) + 1)
    max_rank = 0
    boundary = None
    while len(bounds) > 2:
        rank, boundary = min(
            (ranks.get(piece[a:c], _NEVER_MERGED), b)
            for a, b, c in zip(bounds, bounds[1:], bounds[2:])
        )
        if rank == _NEVER_MERGED:
            return None
        merge_ranks[boundary] = max_rank = max(max_rank, rank)
        bounds.remove(boundary)
    return merge_ranks, boundary
