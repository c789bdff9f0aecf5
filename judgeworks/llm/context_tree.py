"""Prediction by partial matching (PPM) with static counts, method C escapes and full exclusion.

An n-gram is a byte and its preceding context, packed into an integer with the most recent byte
least significant. Dropping the most significant byte moves one level up the context tree.
"""

from dataclasses import dataclass

import numpy as np

from judgeworks.llm.texts import Texts

MAX_ORDER = 6
# Pads the context before the start of a text. This byte never occurs in UTF-8.
_START_SYMBOL = 0xFF


@dataclass(frozen=True)
class _TreeLevel:
    """The sorted nodes at one depth, with the code length in bits of each byte and each escape."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """A PPM model for one language.

    A context followed by ``n`` bytes, ``d`` of them distinct, assigns a byte the probability
    ``count / (n + d)`` and escapes to the next shorter context with probability ``d / (n + d)``.
    Bytes predicted by the longer context are then excluded. The final fallback is a uniform
    distribution. Counts are static, so the gain from exclusion is folded into the escape cost.
    """

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_TreeLevel] = []
        for depth in range(order + 1):
            level_ngrams, inverse = np.unique(
                _last_n_bytes(ngrams, depth + 1), return_inverse=True
            )
            level_counts = np.bincount(inverse, counts)
            contexts, context_ids, n_distinct = np.unique(
                level_ngrams >> 8, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_ids, level_counts) + n_distinct
            excluded_prob = np.bincount(context_ids, np.exp2(-self.bits(level_ngrams)))
            escape_bits = np.log2(totals / n_distinct * (1 - excluded_prob))
            self._levels.append(
                _TreeLevel(
                    level_ngrams,
                    np.log2(totals[context_ids] / level_counts),
                    contexts,
                    escape_bits,
                )
            )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth, level in reversed(list(enumerate(self._levels))):
            suffixes = _last_n_bytes(ngrams[pending], depth + 1)
            indices, ngram_found = _lookup_sorted(level.grams, suffixes)
            bits[pending[ngram_found]] += level.gram_bits[indices[ngram_found]]
            pending = pending[~ngram_found]
            indices, context_found = _lookup_sorted(
                level.contexts, suffixes[~ngram_found] >> 8
            )
            bits[pending[context_found]] += level.escape_bits[indices[context_found]]
        bits[pending] += 8
        return bits


def extract_ngrams(texts: Texts, order: int) -> np.ndarray:
    """Return the n-gram ending at each byte, with ``order`` bytes of context from the same text."""
    ngrams = texts.data.astype(np.int64)
    text_starts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    lagged = texts.data
    for lag in range(1, order + 1):
        lagged = np.roll(lagged, 1)
        lagged[text_starts] = _START_SYMBOL
        ngrams |= np.left_shift(lagged, 8 * lag, dtype=np.int64)
    return ngrams


def _last_n_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & ((1 << 8 * n_bytes) - 1)


def _lookup_sorted(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    return indices, sorted_keys[indices] == queries
