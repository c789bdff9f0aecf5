"""Per-line surface statistics of texts, and the quality-model features derived from them."""

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd

from judgeworks.llm.texts import Spans, Texts, group_sums, bounds_to_group_ids

# Unlisted bytes default to the "other" class.
_BYTE_CLASSES = {
    "other": b"",
    "lower": string.ascii_lowercase.encode() + bytes(range(0xC0, 0x100)),
    "upper": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".",
    "pauses": b",;:",
    "shouts": b"!?",
    "symbols": b"#*$%&|<>",
    "uncounted": string.whitespace.encode() + bytes(range(0x80, 0xC0)),
}
_BYTE_CLASS_LOOKUP = np.zeros(256, np.uint8)
for _number, _members in enumerate(_BYTE_CLASSES.values()):
    _BYTE_CLASS_LOOKUP[list(_members)] = _number

_PER_CHARACTER_FEATURES = ("upper", "digits", "other")
_PER_WORD_FEATURES = (
    "stops",
    "pauses",
    "shouts",
    "symbols",
    "repeat_words",
    "echo_words",
)

Counts = dict[str, np.ndarray]


@dataclass(frozen=True)
class LineStats:
    """Statistics for non-blank lines. Text ``i`` has lines ``bounds[i]:bounds[i + 1]``.

    ``numbers`` holds each line's 0-based index among all lines of its text. In addition to the
    byte classes, ``counts`` contains for each line:

    - ``words`` and ``word_chars``: the number of words and of code points in them;
    - ``repeat_words``: words in a trigram that occurs at least twice in the text;
    - ``echo_words``: words equal to the previous word;
    - ``lines``: always 1;
    - ``dup_lines``: 1 if the line duplicates an earlier line of the same text.
    """

    counts: Counts
    numbers: np.ndarray
    bounds: np.ndarray

    def totals(self) -> Counts:
        """Sum the per-line counts for each text."""
        return {
            name: group_sums(values, self.bounds)
            for name, values in self.counts.items()
        }


def compute_line_stats(texts: Texts) -> LineStats:
    """Split texts on line feeds and compute exact counts for each non-blank line."""
    words = texts.words()
    line_offsets = np.union1d(np.flatnonzero(texts.data == 0x0A) + 1, texts.offsets)
    word_bounds = np.searchsorted(words.starts, line_offsets)
    in_repeated_trigram, equals_previous = _flag_repeated_words(texts, words)
    counts = _count_byte_classes(texts, line_offsets)
    counts["word_chars"] = np.diff(line_offsets) - counts.pop("uncounted")
    counts["words"] = np.diff(word_bounds)
    counts["repeat_words"] = group_sums(in_repeated_trigram, word_bounds)
    counts["echo_words"] = group_sums(equals_previous, word_bounds)

    non_blank = np.flatnonzero(counts["words"])
    counts = {name: values[non_blank] for name, values in counts.items()}
    starts = line_offsets[non_blank]
    ends = line_offsets[non_blank + 1]
    bounds = np.searchsorted(starts, texts.offsets)
    line_codes = _factorize_spans(
        texts, Spans(starts, ends - (texts.data[ends - 1] == 0x0A), bounds)
    )
    counts["lines"] = np.ones(len(non_blank), np.int64)
    counts["dup_lines"] = pd.Index(line_codes).duplicated().astype(np.int64)
    return LineStats(
        counts,
        non_blank
        - np.searchsorted(line_offsets, texts.offsets)[bounds_to_group_ids(bounds)],
        bounds,
    )


def compute_surface_features(counts: Counts) -> np.ndarray:
    """Return one row of roughly unit-scale features per line or text, finite even for empty ones."""
    n_words = np.maximum(counts["words"], 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    n_lines = np.maximum(counts["lines"], 1)
    ratios = np.column_stack(
        [
            *(counts[name] / n_chars for name in _PER_CHARACTER_FEATURES),
            *(np.minimum(counts[name] / n_words, 1) for name in _PER_WORD_FEATURES),
            counts["dup_lines"] / n_lines,
        ]
    )
    size_features = [
        np.log(n_words) / 5,
        1 / n_words,
        np.log(n_chars / n_words) / 2,
        np.log(n_lines) / 5,
    ]
    return np.column_stack([ratios, np.sqrt(ratios), *size_features])


def _count_byte_classes(texts: Texts, line_offsets: np.ndarray) -> Counts:
    n_classes = len(_BYTE_CLASSES)
    n_lines = len(line_offsets) - 1
    flat_indices = np.repeat(np.arange(n_lines) * n_classes, np.diff(line_offsets))
    flat_indices += _BYTE_CLASS_LOOKUP.take(texts.data)
    histogram = np.bincount(flat_indices, minlength=n_lines * n_classes).reshape(
        n_lines, n_classes
    )
    return dict(zip(_BYTE_CLASSES, histogram.T))


def _flag_repeated_words(texts: Texts, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for words in repeated trigrams and for words equal to the previous word."""
    word_codes = _factorize_spans(texts, words)
    # Codes are never shared between texts, so a trigram that crosses a text boundary is unique.
    trigram_codes = _factorize_pairs(
        _factorize_pairs(word_codes[:-2], word_codes[1:-1]), word_codes[2:]
    )
    is_duplicate = np.bincount(trigram_codes)[trigram_codes] > 1
    in_repeated_trigram = np.zeros(len(word_codes), bool)
    for offset in range(3):
        in_repeated_trigram[offset : offset + len(is_duplicate)] |= is_duplicate
    return in_repeated_trigram, np.diff(word_codes, prepend=-1) == 0


def _factorize_spans(texts: Texts, spans: Spans) -> np.ndarray:
    """Encode spans as integer codes that match only for equal spans within the same text."""
    return _factorize_pairs(bounds_to_group_ids(spans.bounds), texts.number(spans)[0])


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return pd.factorize(left * (right.max(initial=0) + 1) + right)[0]
