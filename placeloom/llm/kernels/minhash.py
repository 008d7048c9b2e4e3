"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", 2021)."""

import numpy as np
import pyarrow as pa

from placeloom.functions.arrays import expand_ranges, run_start_mask
from placeloom.llm.kernels.batches import splitmix64, hash_words

UNIVERSE_SIZE = 1 << 20
_SHINGLES_PER_BATCH = 1024


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 64-bit hashes.

    A text with at least one word but fewer than `shingle_size` produces a single shingle.
    """
    words, text_idx = hash_words(texts)
    n_words = np.bincount(text_idx, minlength=len(texts))
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    # Zero-pad each text so that a short text's shingle does not include words from the next one.
    padded = np.zeros(len(words) + shingle_size * len(texts), np.uint64)
    padded[np.arange(len(words)) + shingle_size * text_idx] = words
    text_offsets = np.cumsum(n_words + shingle_size) - n_words - shingle_size
    _, starts = expand_ranges(text_offsets, text_offsets + n_shingles)
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        shingles = splitmix64(shingles ^ padded[starts + offset])
    sorted_shingles = map(
        np.sort, np.split(shingles.view(np.int64), np.cumsum(n_shingles)[:-1])
    )
    return [hashes[run_start_mask(hashes)] for hashes in sorted_shingles]


class CirculantMinHash:
    """Computes signatures from two permutations: the first randomizes shingle positions, the second ranks them.

    Coordinate k is the minimum rank under the second permutation circularly shifted by k positions.
    A shingle's ranks for all coordinates are therefore contiguous in memory and need only a lookup.
    """

    def __init__(self, n_coordinates: int, seed: int):
        rng = np.random.RandomState(seed)
        self.scatter, self.rank = (
            rng.permutation(UNIVERSE_SIZE).astype(np.int32) for _ in range(2)
        )
        wrapped = np.concatenate([self.rank, self.rank[: n_coordinates - 1]])
        self._shifted_ranks = np.lib.stride_tricks.sliding_window_view(
            wrapped, n_coordinates
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        indices = self.scatter[shingles & (UNIVERSE_SIZE - 1)]
        min_ranks = np.full(self._shifted_ranks.shape[1], UNIVERSE_SIZE, np.int32)
        for start in range(0, len(indices), _SHINGLES_PER_BATCH):
            np.minimum(
                min_ranks,
                self._shifted_ranks[indices[start : start + _SHINGLES_PER_BATCH]].min(
                    axis=0
                ),
                out=min_ranks,
            )
        return min_ranks


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each signature to one 64-bit key per LSH band, seeded with the band index."""
    bands = signatures.reshape(len(signatures), n_bands, -1).astype(np.uint64)
    keys = splitmix64(np.arange(n_bands, dtype=np.uint64))
    for row in range(bands.shape[2]):
        keys = splitmix64(keys ^ bands[:, :, row])
    return keys.view(np.int64)
