"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over the pieces scans a text in one pass. At each position its output links list the
pieces that end there, and each of them may improve the best path to that position (Viterbi).

A unigram model's path score is the sum of its pieces' scores. A BPE model's scores are merge priorities, so
maximizing their sum does not give its segmentation. For BPE, two pieces may be adjacent only if encoding their
concatenation yields the same two pieces. This leaves exactly one path: the BPE segmentation of the whole text.
"""

from __future__ import annotations

import math
from array import array
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from barflow.llm.kernels import split_into_tokens, from_bytes, make_text_udf, to_bytes

_SPACE = "▁"
_MAX_CACHE_ENTRIES = 350_000

# Unigram score penalty for an out-of-vocabulary character, relative to the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model with column functions that match the ``sentencepiece`` library's output."""

    serialized: bytes
    merges_pairs: bool
    adds_space: bool
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: dict[int, int]
    unknown_id: int
    surfaces: list[bytes]

    def encode(self, text: Column) -> Column:
        """Encode a full text as token ids, without BOS or EOS ids. Null or empty text yields an empty array.

        Out-of-vocabulary characters use byte fallback, or the unknown id if the model has no byte pieces. Ties
        between paths are broken in favour of the longer last piece.
        """
        encode_udf = make_text_udf(lambda: _Encoder(self).encode, "array<int>")
        return encode_udf(F.coalesce(F.make_valid_utf8(text), F.lit("")))

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text. A null or empty array yields an empty string.

        Control ids are skipped, null or out-of-range ids decode to the unknown piece, and invalid UTF-8 bytes become
        replacement characters. SentencePiece represents a space as U+2581, so that character decodes to a space.
        """
        surfaces = pa.array(self.surfaces, pa.large_binary())
        decode_udf = make_text_udf(
            lambda: lambda id_lists: self._decode(id_lists, surfaces), "string"
        )
        return decode_udf(F.coalesce(ids, F.array().cast("array<int>")))

    def _decode(self, id_lists: pa.ListArray, surfaces: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = id_lists.offsets.to_numpy()
        data, ends = to_bytes(
            surfaces.take(
                np.where((ids >= 0) & (ids < len(surfaces)), ids, self.unknown_id)
            )
        )
        prefix = _SPACE * self.adds_space
        texts = (
            text.decode(errors="replace")
            for text in from_bytes(data, ends[offsets - offsets[0]]).to_pylist()
        )
        return pa.array(
            [text.removeprefix(prefix).replace(_SPACE, " ") for text in texts],
            pa.string(),
        )


def read_piece_model(path: str) -> PieceModel:
    """Read a ``.model`` file. Raises ValueError for unsupported model types and user-defined or unused pieces."""
    serialized = Path(path).read_bytes()
    proto = ModelProto.FromString(serialized)
    piece_types = ModelProto.SentencePiece
    if proto.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError(f"{path} is neither a unigram nor a byte-pair model")
    ids = {}
    scores = {}
    byte_ids = {}
    surfaces = []
    unknown_id = 0
    for piece_id, entry in enumerate(proto.pieces):
        surface = b""
        if entry.type == piece_types.NORMAL:
            ids[entry.piece], scores[entry.piece], surface = (
                piece_id,
                entry.score,
                entry.piece.encode(),
            )
        elif entry.type == piece_types.BYTE:
            surface = bytes.fromhex(entry.piece[3:5])
            byte_ids[surface[0]] = piece_id
        elif entry.type == piece_types.UNKNOWN:
            unknown_id = piece_id
            surface = proto.trainer_spec.unk_surface.encode()
        elif entry.type != piece_types.CONTROL:
            raise ValueError(f"{path} has user-defined or unused pieces")
        surfaces.append(surface)
    is_bpe = proto.trainer_spec.model_type == TrainerSpec.BPE
    adds_space = proto.normalizer_spec.add_dummy_prefix
    return PieceModel(
        serialized, is_bpe, adds_space, ids, scores, byte_ids, unknown_id, surfaces
    )


class _Encoder:
    """Per-task Aho-Corasick encoder with bounded LRU caches for words and piece pairs."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
        self._automaton = ahocorasick.Automaton()
        # Safe split points: byte pairs that never occur inside a character or a piece.
        self._is_seam = np.ones((256, 256), bool)
        self._is_seam[:, 0x80:0xC0] = False
        for piece, score in model.scores.items():
            self._automaton.add_word(
                piece, (piece, len(piece), 0.0 if model.merges_pairs else score)
            )
            for byte_pair in pairwise(piece.encode()):
                self._is_seam[byte_pair] = False
        self._automaton.make_automaton()
        self._unknown_score = min(model.scores.values()) - _UNKNOWN_PENALTY
        self._word_ids = lru_cache(_MAX_CACHE_ENTRIES)(self._packed_ids)
        self._may_follow = (
            lru_cache(_MAX_CACHE_ENTRIES)(self._stay_apart)
            if model.merges_pairs
            else lambda *_: True
        )
        self._merge_steps = lru_cache(None)(self._trace_merges)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids, splitting at safe split points and encoding each distinct word once."""
        data, offsets = to_bytes(
            pa.array(
                [self._normalize(text) for text in texts.to_pylist()], pa.large_string()
            )
        )
        words = split_into_tokens(
            data,
            offsets,
            self._is_seam.take(np.roll(data, 1).astype(np.uint16) << 8 | data),
        )
        packed, offsets = words.concatenate(
            list(map(self._word_ids, words.values.to_numpy(zero_copy_only=False)))
        )
        ids, offsets = packed.view(np.int32), offsets // 4
        # Collapse consecutive unknown characters into a single unknown piece.
        unknown_indices = np.flatnonzero(ids == self._model.unknown_id)
        duplicates = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
        )
        return pa.ListArray.from_arrays(
            offsets - np.searchsorted(duplicates, offsets), np.delete(ids, duplicates)
        )

    def _best_pieces(self, word: str) -> list[str]:
        """Return the last piece of the best path for each prefix of `word`, or "" for an unknown character."""
        best_scores = [0.0] + [-math.inf] * len(word)
        last_pieces = [""] * (len(word) + 1)
        may_follow, end = self._may_follow, 0
        for index, (piece, size, score) in self._automaton.iter(word):
            while end < index:
                end += 1
                best_scores[end] = best_scores[end - 1] + self._unknown_score
            end = index + 1
            path_score = best_scores[end - size] + score
            if path_score > best_scores[end] and may_follow(
                last_pieces[end - size], piece
            ):
                best_scores[end], last_pieces[end] = path_score, piece
        return last_pieces

    def _packed_ids(self, word: str) -> bytes:
        model, last_pieces, ids, end = (
            self._model,
            self._best_pieces(word),
            array("i"),
            len(word),
        )
        while end:
            if piece := last_pieces[end]:
                ids.append(model.ids[piece])
            elif model.byte_ids:
                ids.extend(
                    model.byte_ids[byte] for byte in reversed(word[end - 1].encode())
                )
            else:
                ids.append(model.unknown_id)
            end -= len(piece) or 1
        return ids[::-1].tobytes()

    def _stay_apart(self, left: str, right: str) -> bool:
        """Check whether BPE segments ``left + right`` into these two pieces by replaying their merges."""
        right_steps = self._merge_steps(right)
        if right_steps[-1][1] != right or not left:
            return right_steps[-1][1] == right
        left_steps = self._merge_steps(left)
        scores = self._model.scores
        left_idx = 0
        right_idx = 0
        while True:
            (left_score, _, left_symbol), (right_score, right_symbol, _) = (
                left_steps[left_idx],
                right_steps[right_idx],
            )
            boundary_score = scores.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            left_idx, right_idx = (
                (left_idx + 1, right_idx)
                if left_score >= right_score
                else (left_idx, right_idx + 1)
            )

    def _trace_merges(self, piece: str) -> list[tuple[float, str, str]]:
        """Apply BPE merges to a piece's characters, highest score first and leftmost on ties.

        Returns a (next merge score, first symbol, last symbol) tuple for each state.
        """
        symbols, steps = list(piece), []
        while True:
            pair_scores = [
                self._model.scores.get(a + b, -math.inf)
                for a, b in zip(symbols, symbols[1:])
            ]
            steps.append(
                (score := max(pair_scores, default=-math.inf), symbols[0], symbols[-1])
            )
            if score == -math.inf:
                return steps
            merge_idx = pair_scores.index(score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
