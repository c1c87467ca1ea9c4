"""Byte-pair encoding (BPE) tokenizers loaded from ``tokenizer.json`` and applied once per distinct text segment."""

from __future__ import annotations

import os
import re
import string
from array import array
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from barflow.llm.kernels import Tokens, split_into_tokens, to_bytes

_MAX_CACHED_SEGMENTS = 200_000

# ASCII and Latin-1 letters.
_LETTERS = string.ascii_letters + "".join(
    letter for letter in map(chr, range(0xC0, 0x100)) if letter.isalpha()
)

# Covers every type of segment boundary.
_PROBE_TEXT = (
    "It's  a TEST, n'est-ce pas?\n\nÉté.\r\n\t 12345 ½ <b>(x)</b>  \N{NO-BREAK SPACE} \N{IDEOGRAPHIC SPACE}語 "
    f"e\N{COMBINING ACUTE ACCENT}! {_LETTERS} \n"
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path to a vocabulary file in `directory` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> str:
    """Read and validate a tokenizer definition so it can be shipped to executors.

    Raises ValueError if its tokens can span the segment boundaries used by `BytePairTokenizer`.
    """
    definition = Path(path).read_text(encoding="utf-8")
    tokenizer = BytePairTokenizer(definition)
    probe = _PROBE_TEXT + " x ".join(tokenizer.added_ids) + " x"
    if (
        tokenizer.encode(pa.array([probe]))[0].tolist()
        != tokenizer.whole.encode(probe, add_special_tokens=False).ids
    ):
        raise ValueError(
            f"{path} does not split texts between words, punctuation and white space"
        )
    return definition


class BytePairTokenizer:
    """BPE tokenizer that matches the ``tokenizers`` library's IDs, without BOS/EOS tokens, truncation or padding."""

    def __init__(self, definition: str):
        self.whole = Tokenizer.from_str(definition)
        self.whole.no_truncation()
        self.whole.no_padding()
        self.added_ids = {
            token.content: token_id
            for token_id, token in self.whole.get_added_tokens_decoder().items()
        }
        self._merge = self.whole.model.tokenize
        longest_first = sorted(self.added_ids, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._is_plain = re.compile(f" ?[{_LETTERS}]+").fullmatch
        self._spelling = {
            ord(letter): "".join(self._split_fully(letter)) for letter in _LETTERS
        }
        self._spelling[ord(" ")] = "".join(self._split_fully(" a"))[:-1]
        self._punctuation = _byte_mask(
            set(string.punctuation + string.whitespace) - set("".join(self.added_ids))
        )
        # Bytes C2, E1, E2 and E3 may start non-ASCII whitespace, and an added token terminates the preceding text.
        non_word_bytes = [
            *range(33),
            0xC2,
            0xE1,
            0xE2,
            0xE3,
            *(token.encode()[0] for token in self.added_ids),
        ]
        self._word_starts = ~_byte_mask(map(chr, non_word_bytes))
        self._packed_ids = lru_cache(_MAX_CACHED_SEGMENTS)(self._pack_ids)

    def pre_tokens(self, texts: pa.Array) -> Tokens:
        """Split texts into pre-tokens (the units BPE merges apply to), encoded in the vocabulary's alphabet."""
        segments = self._stretches(texts)
        parts = pa.array(
            [self._split(segment) for segment in _distinct_token_strings(segments)],
            pa.list_(pa.string()),
        )
        encoded = parts.values.dictionary_encode()
        codes = pa.ListArray.from_arrays(parts.offsets, encoded.indices).take(
            segments.codes
        )
        return Tokens(
            encoded.dictionary,
            codes.values.to_numpy(),
            codes.offsets.to_numpy()[segments.bounds],
        )

    def count_pieces(self, pre_token: str) -> int:
        """Return the number of BPE tokens in a pre-token produced by `pre_tokens`."""
        return 1 if pre_token in self.added_ids else len(self._merge(pre_token))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the offsets of each text."""
        segments = self._stretches(texts)
        data, offsets = segments.concatenate(
            list(map(self._packed_ids, _distinct_token_strings(segments)))
        )
        return data.view(np.uint32), offsets // 4

    def _stretches(self, texts: pa.Array) -> Tokens:
        """Split at guaranteed pre-token boundaries: the last whitespace before a word, and after its last letter."""
        data, offsets = to_bytes(texts)
        padded = np.pad(data, 2)
        prev2_byte = padded[:-4]
        prev_byte = padded[1:-3]
        next_byte = padded[3:-1].copy()
        next_byte[offsets[offsets > 0] - 1] = 0
        is_last_space = (
            _byte_mask(string.whitespace)[data] & self._word_starts[next_byte]
        )
        follows_letter = _byte_mask(string.ascii_letters)[prev_byte] | (
            prev2_byte == 0xC3
        ) & (prev_byte | 0x20 != 0xB7)
        start_mask = is_last_space | follows_letter & self._punctuation[data]
        start_mask[1:] |= (is_last_space & (data != 32))[:-1]
        return split_into_tokens(data, offsets, start_mask)

    def _split(self, segment: str) -> list[str]:
        return (
            [segment.translate(self._spelling)]
            if self._is_plain(segment)
            else self._split_fully(segment)
        )

    def _split_fully(self, segment: str) -> list[str]:
        normalizer = self.whole.normalizer
        splitter = self.whole.pre_tokenizer
        pre_tokens = []
        for part in self._added.split(segment):
            if part in self.added_ids:
                pre_tokens.append(part)
            else:
                part = (
                    normalizer.normalize_str(part) if normalizer is not None else part
                )
                pre_tokens += (
                    [part]
                    if splitter is None
                    else [token for token, _ in splitter.pre_tokenize_str(part)]
                )
        return pre_tokens

    def _pack_ids(self, segment: str) -> bytes:
        ids = array("I")
        for part in self._split(segment):
            ids.extend(
                [self.added_ids[part]]
                if part in self.added_ids
                else [token.id for token in self._merge(part)]
            )
        return ids.tobytes()


def _distinct_token_strings(tokens: Tokens) -> np.ndarray:
    return tokens.values.to_numpy(zero_copy_only=False)


def _byte_mask(characters) -> np.ndarray:
    mask = np.zeros(256, bool)
    mask[[ord(character) for character in characters]] = True
    return mask
