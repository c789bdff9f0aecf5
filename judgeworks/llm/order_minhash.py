"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019) over word shingles.

Each shingle is labelled with its occurrence index within the text. A sketch consists of the few
labelled shingles with the lowest hash values, stored *in text order*. Two sketches match only if
both texts contain those shingles in the same order.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from judgeworks.llm.texts import (
    Texts,
    sizes_to_bounds,
    bounds_to_group_ids,
    concat_ranges,
    mix_hash64,
)

_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Shingles:
    """Concatenated shingle hashes for a batch of texts; text ``i`` starts at ``bounds[i]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, width: int) -> "Shingles":
        """Hash every lowercased n-gram of ``width`` words. A shorter text yields one shingle."""
        texts = Texts.of(pc.utf8_lower(column))
        words = texts.words()
        word_ids, vocabulary = texts.number(words)
        n_words = np.diff(words.bounds)
        n_shingles = np.maximum(n_words - width + 1, 1)
        padded_bounds = sizes_to_bounds(n_shingles + width - 1)
        padded = np.zeros(padded_bounds[-1], np.uint64)
        word_hashes = pd.util.hash_array(vocabulary.to_numpy(False), categorize=False)
        padded[concat_ranges(padded_bounds[:-1], n_words)] = word_hashes[word_ids]
        hashes = padded
        for shift in range(1, width):
            hashes = mix_hash64(hashes[:-1]) + padded[shift:]
        return cls(
            hashes[concat_ranges(padded_bounds[:-1], n_shingles)],
            sizes_to_bounds(n_shingles),
        )

    def labelled(self) -> "Shingles":
        """Hash each shingle with its occurrence index, making the hashes unique within a text."""
        salted_hashes = self.hashes + mix_hash64(
            bounds_to_group_ids(self.bounds).view(np.uint64)
        )
        duplicate_indices = np.flatnonzero(pd.Index(salted_hashes).duplicated())
        duplicate_indices = duplicate_indices[
            salted_hashes[duplicate_indices].argsort(kind="stable")
        ]
        _, counts = np.unique(salted_hashes[duplicate_indices], return_counts=True)
        occurrence = np.zeros(len(salted_hashes), np.uint64)
        occurrence[duplicate_indices] = concat_ranges(np.ones_like(counts), counts)
        return Shingles(mix_hash64(mix_hash64(self.hashes + occurrence)), self.bounds)

    def by_text(self) -> list[np.ndarray]:
        """Return one array of hashes per text."""
        return [self.hashes[start:end] for start, end in pairwise(self.bounds)]


@dataclass(frozen=True)
class OrderMinHash:
    """LSH scheme with ``n_bands`` bands of ``sketches_per_band`` sketches of ``picks`` shingles.

    Long texts with similarity ``s`` collide in a given band with a probability of about
    ``s ** (picks * sketches_per_band)``. With the defaults, one in 16,000 pairs at similarity 0.8
    collides in no band.
    """

    shingle_words: int = 5
    picks: int = 3
    sketches_per_band: int = 2
    n_bands: int = 32

    def band_keys(self, shingles: Shingles) -> np.ndarray:
        """Return a matrix of signed 64-bit band keys with one row per text."""
        # Multiplying by an odd factor permutes the high 32 bits; the low 32 bits hold the position.
        high_bits = shingles.labelled().hashes & ~_LOW_32_BITS_MASK
        positions = np.arange(len(high_bits), dtype=np.uint64)
        seeds = np.arange(1, self.n_bands * self.sketches_per_band + 1, dtype=np.uint64)
        selected = np.empty(
            (len(shingles.bounds) - 1, len(seeds), self.picks), np.int64
        )
        permuted = np.empty_like(high_bits)
        for sketch_index, factor in enumerate(
            mix_hash64(mix_hash64(seeds)) | np.uint64(1)
        ):
            np.multiply(high_bits, factor, out=permuted)
            permuted |= positions
            for rank in range(self.picks):
                min_positions = (
                    np.minimum.reduceat(permuted, shingles.bounds[:-1])
                    & _LOW_32_BITS_MASK
                )
                selected[:, sketch_index, rank] = min_positions
                permuted[min_positions] |= ~_LOW_32_BITS_MASK
        ordered_hashes = shingles.hashes[np.sort(selected)].reshape(
            len(selected), self.n_bands, -1
        )
        keys = seeds[: self.n_bands]
        for sampled_hashes in np.moveaxis(ordered_hashes, 2, 0):
            keys = mix_hash64(keys) + sampled_hashes
        return keys.view(np.int64)
