"""Cheap, noisy labeling functions for toxic text: word lists and patterns. A label model learns their accuracies."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barflow.llm.kernels import Tokens, from_bytes, to_bytes, words

# Common abusive words, plus polite words that indicate non-toxic text. A trailing * marks a prefix match.
WORD_LISTS = {
    "insults": "idiot* moron* stupid* dumb dumbass imbecile* cretin* fool fools loser losers clown clowns jerk jerks",
    "contempt": "pathetic worthless useless disgusting repulsive despicable vile ugly brainless",
    "dehumanising": "scum scumbag* trash garbage vermin filth parasite parasites subhuman degenerate*",
    "profanity": "fuck* shit shitty bullshit bitch* bastard* asshole* crap damn wanker*",
    "violence": "kill murder strangle stab slaughter exterminate lynch",
    "german": "dummkopf trottel vollidiot* arschloch abschaum versager widerlich erbärmlich scheiße",
    "french": "abruti* connard* crétin* imbécile* ordure minable salaud* merde dégoûtant*",
    "spanish": "estúpid* imbécil gilipollas pendej* escoria basura asqueros* patétic* mierda",
    "courtesy": "please thanks thank sorry welcome appreciate* kindly regards",
}

# RE2 patterns for abuse that single-word matching cannot detect.
PATTERNS = {
    "direct_attack": r"(?i)\byou(?:'re| are)? (?:such |so )?(?:an? )?(?:idiot|moron|loser|stupid|pathetic|worthless)",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|kill yourself|nobody likes you|i hate you)\b",
    "masked_word": r"[A-Za-z][*@$#]{2,}[A-Za-z]",
    "shouting": r"(?:[A-Z]{3,}[!,.]* ){4}",
    "exclaiming": r"[!?]{3}",
}

# Each learned list has three votes: any match, two distinct words, and matches in at least this fraction of tokens.
DENSITY_THRESHOLD = 0.005

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_UNICODE_PUNCTUATION = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


class TermMatches(NamedTuple):
    """One row per text and distinct matched word: text index, list entry index, count and fraction of tokens."""

    text: np.ndarray
    entry: np.ndarray
    times: np.ndarray
    share: np.ndarray

    def where(self, mask: np.ndarray) -> TermMatches:
        """Return the matches selected by `mask`."""
        return TermMatches(*(column[mask] for column in self))

    def totals(self, n_texts: int) -> list[np.ndarray]:
        """Return each text's number of distinct matched words, total match count and fraction of tokens matched."""
        return [
            np.bincount(self.text, weights, n_texts)
            for weights in (None, self.times, self.share)
        ]


def tokenize_words(texts: pa.Array) -> Tokens:
    """Split texts into lowercase words on whitespace and punctuation."""
    data, offsets = to_bytes(
        pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")
    )
    cleaned = np.frombuffer(data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8)
    tokens = words(from_bytes(cleaned, offsets, pa.string()))
    lowercased = Tokens.of(pc.utf8_lower(tokens.values), tokens.bounds)
    return lowercased._replace(codes=lowercased.codes[tokens.codes])


def match_word_lists(
    tokens: Tokens, word_lists: Sequence[Sequence[str]]
) -> list[TermMatches]:
    """Return the matches for each word list. An exact match takes precedence, then the longest matching stem."""
    all_entries = sorted({entry for entries in word_lists for entry in entries})
    text_idx, codes, counts = tokens.frequencies(
        _find_entry_indices(tokens.values, all_entries) >= 0
    )
    unique_codes, codes = np.unique(codes, return_inverse=True)
    indices_per_list = (
        _find_entry_indices(tokens.values.take(unique_codes), entries)[codes]
        for entries in word_lists
    )
    return [
        TermMatches(
            text_idx, entry_idx, counts, counts / tokens.lengths()[text_idx]
        ).where(entry_idx >= 0)
        for entry_idx in indices_per_list
    ]


class LabelingFunctions(NamedTuple):
    """The built-in word lists and patterns, plus the lists `learned` from labelled examples."""

    learned: dict[str, list[str]]

    def names(self) -> list[str]:
        """Return the labeling function names in bit order."""
        learned_names = (
            f"{name}_{rule}"
            for name in self.learned
            for rule in ("any", "two", "dense")
        )
        return [*WORD_LISTS, *PATTERNS, *learned_names]

    def vote(self, texts: pa.Array) -> pa.Array:
        """Return a bitmask per text, with a bit set for each labeling function that fires."""
        tokens = tokenize_words(texts)
        matches_per_list = match_word_lists(
            tokens, [*map(str.split, WORD_LISTS.values()), *self.learned.values()]
        )
        totals = [matches.totals(len(texts)) for matches in matches_per_list]
        votes = [n_distinct > 0 for n_distinct, _, _ in totals[: len(WORD_LISTS)]]
        votes += [
            pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            for pattern in PATTERNS.values()
        ]
        for n_distinct, _, match_ratio in totals[len(WORD_LISTS) :]:
            votes += [n_distinct > 0, n_distinct > 1, match_ratio >= DENSITY_THRESHOLD]
        return pa.array(np.column_stack(votes) @ (1 << np.arange(len(votes))))

    def unpack(self, bitmasks: np.ndarray) -> np.ndarray:
        """Unpack the bitmasks from `vote` into a binary matrix with one column per labeling function."""
        return bitmasks[:, None] >> np.arange(len(self.names())) & 1


def _find_entry_indices(terms: pa.Array, entries: Sequence[str]) -> np.ndarray:
    """Return the index of the entry that each term matches, or -1 if there is none."""
    indices = pc.index_in(terms, pa.array(entries, pa.string()))
    for stem_length in sorted(
        {len(entry) - 1 for entry in entries if entry.endswith("*")}, reverse=True
    ):
        stems = [
            entry[:-1] if entry[stem_length:] == "*" else None for entry in entries
        ]
        indices = pc.coalesce(
            indices,
            pc.index_in(
                pc.utf8_slice_codeunits(terms, 0, stem_length),
                pa.array(stems, pa.string()),
            ),
        )
    return indices.fill_null(-1).to_numpy().astype(np.int64)
