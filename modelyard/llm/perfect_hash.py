"""A minimal perfect hash function using hash and displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

It maps n known keys one-to-one onto slots 0 to n - 1. Each key is given as two independent 64-bit
hashes. The first selects a bucket of about two keys. The bucket's pilot either seeds the mapping of the
second hash to a slot or, if negative, directly encodes the slot of the bucket's only key.
"""

from __future__ import annotations

import numpy as np

from modelyard.errors import InvalidInput
from modelyard.llm.batches import sizes_to_offsets
from modelyard.llm.hashing import mix64

PILOT_DTYPE = np.dtype("<i4")

# Distinct keys need a few hundred attempts at most.
_MAX_ATTEMPTS = 100_000


def bucket_count(n_keys: int) -> int:
    """Return the number of buckets for ``n_keys`` keys. Each bucket has one pilot."""
    return n_keys // 2 + 1


def compute_buckets(first_hashes: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the bucket index of each key."""
    return (first_hashes % bucket_count(n_keys)).astype(np.int64)


def compute_slots(
    second_hashes: np.ndarray, pilots: np.ndarray | int, n_keys: int
) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. An unknown key collides with a known key's slot."""
    return np.where(
        pilots < 0,
        -1 - pilots,
        (mix64(second_hashes, pilots) % n_keys).astype(np.int64),
    )


def find_pilots(first_hashes: np.ndarray, second_hashes: np.ndarray) -> np.ndarray:
    """Find pilots that map every key to a unique slot. Buckets are processed in batches by size, largest first."""
    n_keys = len(first_hashes)
    buckets = compute_buckets(first_hashes, n_keys)
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    hashes_by_bucket = second_hashes[np.argsort(buckets)]
    offsets = sizes_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    occupied = np.zeros(n_keys, bool)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        pilot = 0
        while len(pending):
            if (pilot := pilot + 1) > _MAX_ATTEMPTS:
                raise InvalidInput(
                    "the keys of a perfect hash function must be distinct"
                )
            slots = compute_slots(
                hashes_by_bucket[offsets[pending, None] + np.arange(bucket_size)],
                pilot,
                n_keys,
            )
            eligible = np.flatnonzero(~occupied[slots].any(axis=1))
            _, inverse, slot_counts = np.unique(
                slots[eligible].ravel(), return_inverse=True, return_counts=True
            )
            collision_free = eligible[
                (slot_counts[inverse] == 1).reshape(-1, bucket_size).all(axis=1)
            ]
            occupied[slots[collision_free]], pilots[pending[collision_free]] = (
                True,
                pilot,
            )
            pending = np.delete(pending, collision_free)
    pilots[bucket_sizes == 1] = -1 - np.flatnonzero(~occupied)
    return pilots
