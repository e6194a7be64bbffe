"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009).

Keys are hashed into groups of about two. Each group stores one *pilot*, chosen so that the n keys
map to slots 0 to n - 1 without collisions. Looking up a key's slot reads a single pilot.
"""

from __future__ import annotations

import numpy as np

from assaynet.llm.arrays import mix64, sizes_to_offsets

PILOT_DTYPE = np.dtype("<i4")


def pilot_count(n_keys: int) -> int:
    """Return the number of pilots (one per group) for ``n_keys`` keys."""
    return n_keys // 2 + 1


def assign_groups(keys: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each 64-bit key's group id, which is also the index of its pilot."""
    return (mix64(keys) % np.uint64(pilot_count(n_keys))).astype(np.int64)


def compute_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Compute each key's slot from its pilot. A negative pilot directly encodes a singleton's slot.

    Unknown keys also map to a slot, so a table must store a key or fingerprint to verify lookups.
    """
    displaced = mix64(keys.astype(np.uint64) ^ mix64(pilots)) % np.uint64(n_keys)
    return np.where(pilots < 0, ~pilots, displaced.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find collision-free pilots for distinct 64-bit keys.

    The largest groups are placed first, while the most slots are free.
    """
    n_keys = len(keys)
    if len(np.unique(keys)) < n_keys:
        raise ValueError("a perfect hash needs distinct keys")
    group_ids = assign_groups(keys, n_keys)
    sizes = np.bincount(group_ids, minlength=pilot_count(n_keys))
    grouped_keys = keys[np.argsort(group_ids)]
    offsets = sizes_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT_DTYPE)
    occupied = np.zeros(n_keys, bool)
    for size in range(sizes.max(), 1, -1):
        pending_groups = np.flatnonzero(sizes == size)
        while len(pending_groups):
            pending_keys = grouped_keys[offsets[pending_groups, None] + np.arange(size)]
            slots = compute_slots(pending_keys, pilots[pending_groups, None], n_keys)
            is_first_occurrence = np.zeros(slots.size, bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            no_collision = (
                is_first_occurrence.reshape(slots.shape) & ~occupied[slots]
            ).all(axis=1)
            occupied[slots[no_collision]] = True
            pending_groups = pending_groups[~no_collision]
            pilots[pending_groups] += 1
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
