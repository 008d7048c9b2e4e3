"""Minimal perfect hashing using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Each key has two independent hashes. The bucket hash selects a bucket, and that bucket's pilot
(displacement value) maps the slot hashes of all its keys to free slots. As a result, n keys fill
exactly n slots, and a lookup reads a single pilot with no probing.
"""

import numpy as np

from placeloom.llm.kernels.batches import splitmix64

PILOT_DTYPE = np.dtype("<i4")

_KEYS_PER_BUCKET, _MAX_PILOT = 2, 1 << 20


def n_buckets(n_keys: int) -> int:
    return n_keys // _KEYS_PER_BUCKET + 1


def bucket_index(bucket_hashes: np.ndarray, n_keys: int) -> np.ndarray:
    return (bucket_hashes % np.uint64(n_buckets(n_keys))).astype(np.int64)


def slot_index(slot_hashes: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot given its bucket's pilot. A negative pilot is the slot's bitwise complement."""
    displaced = splitmix64(
        slot_hashes ^ splitmix64(pilots.astype(np.uint64))
    ) % np.uint64(n_keys)
    return np.where(pilots < 0, ~pilots, displaced.astype(np.int64))


def find_pilots(bucket_hashes: np.ndarray, slot_hashes: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket so that no two keys share a slot. Keys must be distinct.

    The largest buckets are placed first, while most slots are free. Each pilot is tried on all
    buckets of the same size at once. Single-key buckets are assigned the remaining slots.
    """
    n_keys = len(bucket_hashes)
    bucket_ids = bucket_index(bucket_hashes, n_keys)
    bucket_sizes = np.bincount(bucket_ids)[bucket_ids]
    pilots = np.zeros(n_buckets(n_keys), PILOT_DTYPE)
    is_occupied = np.zeros(n_keys, bool)
    for bucket_size in np.unique(bucket_sizes[bucket_sizes > 1])[::-1]:
        keys = np.flatnonzero(bucket_sizes == bucket_size)
        pending = keys[np.argsort(bucket_ids[keys], kind="stable")].reshape(
            -1, bucket_size
        )
        for pilot in range(_MAX_PILOT):
            slots = slot_index(slot_hashes[pending], np.array([pilot]), n_keys)
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            fits = (is_first_occurrence.reshape(slots.shape) & ~is_occupied[slots]).all(
                axis=1
            )
            pilots[bucket_ids[pending[fits, 0]]], is_occupied[slots[fits]] = pilot, True
            pending = pending[~fits]
            if not len(pending):
                break
        else:
            raise ValueError("two keys have the same hashes")
    pilots[bucket_ids[bucket_sizes == 1]] = ~np.flatnonzero(~is_occupied)
    return pilots
