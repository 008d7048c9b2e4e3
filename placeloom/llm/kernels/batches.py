"""Helpers for reading Arrow text batches as flat NumPy arrays."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from placeloom.functions.arrays import run_start_mask, unnest

SLICE_BYTES = 2 << 20


def slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total weight, excluding the last item, is at most `limit`."""
    offsets = np.cumsum(weights, dtype=np.int64) - weights
    starts = np.flatnonzero(run_start_mask(offsets // limit)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(weights)]))


def iter_text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of whole texts, to bound a kernel's working memory regardless of batch size."""
    for text_slice in slices(pc.binary_length(texts).to_numpy(), limit):
        yield texts[text_slice]
        # Workers are reused across tasks, and Arrow's allocator would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word and the index of the text that contains it."""
    words, text_idx = unnest(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    return hashes[encoded.indices.to_numpy()[is_word]], text_idx[is_word]
