"""Shingle sets and their min-max hash signatures (Ji et al., 2013), computed on executors."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradestrata.llm.arrays import combine_hashes, hash_words, sizes_to_offsets, mix64
from tradestrata.llm.columns import WHITESPACE

_WORD_BYTE_MASK = ~np.isin(np.arange(256), list(WHITESPACE.encode()))


@dataclass(frozen=True)
class MinMaxHash:
    """Configurable shingling, min-max hashing and LSH banding of texts.

    Each permutation yields a minimum and a maximum, so the default 200-value signature needs 100
    hash evaluations per shingle. With its 40 bands, the false negative rate is about 2e-5 at
    similarity 0.75 and about 1e-7 at similarity 0.8.
    """

    shingle_words: int = 5
    permutations: int = 100
    rows_per_band: int = 5
    seed: int = 1

    def __post_init__(self) -> None:
        if self.permutations % self.rows_per_band:
            raise ValueError("permutations must be a multiple of rows_per_band")

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes as a flat array and its offsets."""
        word_hashes, _, word_counts = hash_words(pc.ascii_lower(texts), _WORD_BYTE_MASK)
        # Zero-pad each text so that one shorter than the shingle size still yields one shingle.
        pad_width = self.shingle_words - 1
        padded = np.insert(word_hashes, np.repeat(np.cumsum(word_counts), pad_width), 0)
        shingles = padded
        for offset in range(1, self.shingle_words):
            shingles = combine_hashes(shingles[:-1], padded[offset:])
        shingles = mix64(shingles)

        starts = sizes_to_offsets(word_counts + pad_width)[:-1]
        ends = starts + np.maximum(word_counts - pad_width, np.minimum(word_counts, 1))
        sets = [
            _sorted_unique(shingles[span])
            for span in map(slice, starts.tolist(), ends.tolist())
        ]
        return np.concatenate(sets), sizes_to_offsets(
            np.array([len(shingle_set) for shingle_set in sets])
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature row per set: the per-permutation minima followed by the maxima."""
        nonempty_indices = np.flatnonzero(np.diff(offsets))
        starts = offsets[nonempty_indices]
        values = shingles.astype(np.uint32)
        extrema = np.empty((2, self.permutations, len(nonempty_indices)), np.uint32)
        coefficients = mix64(
            np.arange(2 * self.permutations, dtype=np.uint64) + (self.seed << 32)
        )
        for index, (multiplier, increment) in enumerate(
            coefficients.astype(np.uint32).reshape(-1, 2)
        ):
            permuted = values * (multiplier | 1)
            permuted += increment
            np.minimum.reduceat(permuted, starts, out=extrema[0, index])
            np.maximum.reduceat(permuted, starts, out=extrema[1, index])
        signatures = np.zeros((len(offsets) - 1, 2 * self.permutations), np.uint64)
        signatures[nonempty_indices] = extrema.reshape(
            2 * self.permutations, len(nonempty_indices)
        ).T
        return signatures

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each band. A permutation's min and max are correlated and never share a band."""
        bands = signatures.reshape(len(signatures), -1, self.rows_per_band)
        keys = np.arange(bands.shape[1], dtype=np.uint64)
        for row in range(self.rows_per_band):
            keys = mix64(combine_hashes(keys, bands[:, :, row]))
        return keys.view(np.int64)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
