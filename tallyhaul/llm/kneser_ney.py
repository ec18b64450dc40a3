"""Character language models with interpolated Kneser-Ney smoothing, stored in sorted hash arrays.

Each n-gram is an array row of code points. Texts are lowercased and everything between words is
collapsed to one space, so digits, punctuation and layout do not affect language identification.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

_ALPHABET = sys.maxunicode + 1
_SPACE = ord(" ")
_BEFORE_TEXT = 0
_GRAMS_AT_ONCE = 2**20

# The 64-bit golden ratio constant, an odd multiplier that mixes the input across all bits.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NGramBatch(NamedTuple):
    """A dictionary-encoded batch of n-grams, in text order.

    Attributes:
        text: the index of each n-gram's source text.
        kind: each n-gram's row index in `distinct`.
        distinct: the unique n-grams in the batch.
    """

    text: np.ndarray
    kind: np.ndarray
    distinct: np.ndarray


class _NGramTable(NamedTuple):
    hashes: np.ndarray
    values: np.ndarray

    def get(self, query_hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.hashes, query_hashes).clip(
            max=len(self.hashes) - 1
        )
        return np.where(
            self.hashes[indices] == query_hashes, self.values[indices], default
        )


@dataclass(frozen=True)
class CharacterModel:
    """Discounted n-gram probabilities and context backoff weights for each order, starting at 1."""

    levels: tuple[tuple[_NGramTable, _NGramTable], ...]

    @classmethod
    def estimate(cls, ngrams: np.ndarray, counts: np.ndarray) -> CharacterModel:
        """Fit a model from one or more distinct highest-order n-grams and their counts.

        Lower orders use continuation counts: the number of distinct preceding characters.
        """
        levels = []
        while ngrams.shape[1]:
            hashes, first_indices, ngram_ids = np.unique(
                _hash_ngrams(ngrams), return_index=True, return_inverse=True
            )
            ngrams = ngrams[first_indices]
            counts = np.bincount(ngram_ids, counts)
            # The standard discount estimate n1 / (n1 + 2 n2), smoothed so that it is never 0 or 1.
            n1 = np.sum(counts == 1) + 1
            n2 = np.sum(counts == 2) + 1
            discount = n1 / (n1 + 2 * n2)
            context_hashes, context_ids = np.unique(
                _hash_ngrams(ngrams[:, :-1]), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            discounted_probs = _NGramTable(
                hashes, (counts - discount) / totals[context_ids]
            )
            levels.append(
                (
                    discounted_probs,
                    _NGramTable(
                        context_hashes, discount * np.bincount(context_ids) / totals
                    ),
                )
            )
            ngrams, counts = ngrams[:, 1:], np.ones(len(ngrams))
        return cls(tuple(reversed(levels)))

    def surprisal(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last character given its context."""
        probability = np.full(len(ngrams), 1 / _ALPHABET)
        for order, (discounted_probs, backoff_weights) in enumerate(self.levels, 1):
            probability *= backoff_weights.get(_hash_ngrams(ngrams[:, -order:-1]), 1.0)
            probability += discounted_probs.get(_hash_ngrams(ngrams[:, -order:]), 0.0)
        return -np.log2(probability)


def iter_ngrams(texts: Sequence[str], order: int) -> Iterator[NGramBatch]:
    """Yield one n-gram per normalized character, in batches. Texts without letters yield none."""
    padding = np.full(order - 1, _BEFORE_TEXT, np.uint32)
    parts = [part for text in texts for part in (padding, _to_code_points(text))]
    code_points = np.concatenate(parts)
    end_offsets = np.cumsum([len(part) for part in parts])[1::2]
    for start in range(order - 1, len(code_points), _GRAMS_AT_ONCE):
        windows = sliding_window_view(
            code_points[start - order + 1 : start + _GRAMS_AT_ONCE], order
        )
        windows_per_text = np.diff(
            (end_offsets - start).clip(0, len(windows)), prepend=0
        )
        text = np.repeat(np.arange(len(texts)), windows_per_text)
        valid_indices = np.flatnonzero(windows[:, -1] != _BEFORE_TEXT)
        ngram_ids, hashes = pd.factorize(_hash_ngrams(windows)[valid_indices])
        unique_indices = np.empty(len(hashes), np.int64)
        unique_indices[ngram_ids] = valid_indices
        yield NGramBatch(text[valid_indices], ngram_ids, windows[unique_indices])


def _to_code_points(text: str) -> np.ndarray:
    """Return the code points of a text's normalized words, with one space after each word."""
    if not any(map(str.isalpha, text)):
        return np.empty(0, np.uint32)
    padded = f" {unicodedata.normalize('NFC', text)} "
    code_points = _case_folding_table().take(
        np.frombuffer(padded.encode("utf-32-le"), "<u4")
    )
    in_word = code_points != _SPACE
    return code_points[1:][in_word[1:] | in_word[:-1]]


@cache
def _case_folding_table() -> np.ndarray:
    """Build a lookup table mapping letters and marks to lowercase, and all else to a space."""
    folded = [
        (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LM"
            else _SPACE
        )
        for character in map(chr, range(_ALPHABET))
    ]
    return np.array(folded, np.uint32)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for code_points in ngrams.T:
        hashes += code_points
        hashes *= _MULTIPLIER
    return hashes
