"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Maps n distinct keys to the slots 0 to n - 1 without storing the keys. A key is a row of two 64-bit hashes: the
first selects the bucket, and the second is mixed with the bucket's displacement to select the slot.
"""

import numpy as np

_KEYS_PER_BUCKET = 2


def bucket_count(size: int) -> int:
    """Return the number of buckets, each with one displacement, for ``size`` keys."""
    return size // _KEYS_PER_BUCKET + 1


def bucket_indices(keys: np.ndarray, size: int) -> np.ndarray:
    """Return the bucket index of each key in a table of ``size`` slots."""
    return (keys[:, 0] % bucket_count(size)).astype(np.int64)


def slot_indices(keys: np.ndarray, displacements: np.ndarray, size: int) -> np.ndarray:
    """Return each key's slot, given its bucket's displacement. A negative displacement ``d`` encodes slot ``~d``."""
    return np.where(
        displacements < 0,
        ~displacements,
        _displaced(keys[:, 1], displacements.astype(np.uint64), size),
    )


def build_displacements(keys: np.ndarray) -> np.ndarray:
    """Compute each bucket's displacement, largest buckets first. Single-key buckets fill the remaining slots."""
    size = len(keys)
    order = np.lexsort([keys[:, 1], bucket_indices(keys, size)])
    buckets = bucket_indices(keys, size)[order]
    hashes = keys[order, 1]
    if ((buckets[1:] == buckets[:-1]) & (hashes[1:] == hashes[:-1])).any():
        raise ValueError("The keys of a perfect hash function must be distinct")
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(size))
    displacements = np.zeros(len(bucket_sizes), np.int32)
    occupied = np.zeros(size, bool)

    slot_owners = np.zeros(size, np.int64)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        displacement = 0
        pending_hashes = hashes[bucket_sizes[buckets] == bucket_size].reshape(
            -1, bucket_size
        )
        while len(pending):
            # Try this displacement for all pending buckets at once. If keys collide on a free slot, last write wins.
            slots = _displaced(pending_hashes, displacement, size)
            candidates = np.flatnonzero(~occupied[slots].any(axis=1))
            slot_owners[slots[candidates]] = key_ids = np.arange(
                len(candidates) * bucket_size
            ).reshape(-1, bucket_size)
            placed = candidates[(slot_owners[slots[candidates]] == key_ids).all(axis=1)]
            occupied[slots[placed]], displacements[pending[placed]] = True, displacement
            pending = np.delete(pending, placed)
            pending_hashes = np.delete(pending_hashes, placed, axis=0)
            displacement = displacement + 1
    displacements[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return displacements


def _displaced(
    hashes: np.ndarray, displacement: np.ndarray | int, size: int
) -> np.ndarray:
    """Map hashes to slots by mixing them with ``displacement``, using the SplitMix64 multipliers."""
    mixed = (hashes + displacement) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return ((mixed ^ (mixed >> 31)) % size).astype(np.int64)
