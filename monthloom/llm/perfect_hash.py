"""A minimal perfect hash table mapping byte strings to integers, built with hash-and-displace."""

from __future__ import annotations

import itertools
from array import array
from collections.abc import Mapping

from xxhash import xxh3_64_intdigest as seeded_hash


class PerfectHashTable:
    """Stores n keys in exactly n slots, so a lookup takes one comparison and no probing.

    Keys are hashed into buckets averaging two keys each. Buckets are processed largest first, and
    each is assigned the first seed that hashes all its keys to distinct free slots. A single-key
    bucket stores the bitwise complement of a free slot index instead of a seed.
    """

    def __init__(self, entries: Mapping[bytes, int]) -> None:
        if not entries:
            raise ValueError("a perfect table needs at least one key")
        size = len(entries)
        buckets: list[list[bytes]] = [[] for _ in range(size // 2 + 1)]
        for key in entries:
            buckets[seeded_hash(key) % len(buckets)].append(key)
        self._seeds = array("q", [0]) * len(buckets)
        key_by_slot: dict[int, bytes] = {}
        free_slots = (slot for slot in range(size) if slot not in key_by_slot)
        for bucket_index, keys in sorted(
            enumerate(buckets), key=lambda bucket: -len(bucket[1])
        ):
            if len(keys) == 1:
                slots = [next(free_slots)]
                seed = ~slots[0]
            else:
                for seed in itertools.count(1):
                    slots = [seeded_hash(key, seed) % size for key in keys]
                    if len(set(slots)) == len(slots) and key_by_slot.keys().isdisjoint(
                        slots
                    ):
                        break
            self._seeds[bucket_index] = seed
            key_by_slot.update(zip(slots, keys))
        self._keys = [key_by_slot[slot] for slot in range(size)]
        self._values = array("q", [entries[key] for key in self._keys])

    def __len__(self) -> int:
        return len(self._keys)

    def get(self, key: bytes) -> int:
        """Return the value for ``key``, or -1 if it is not in the table."""
        keys, seeds = self._keys, self._seeds
        seed = seeds[seeded_hash(key) % len(seeds)]
        slot = ~seed if seed < 0 else seeded_hash(key, seed) % len(keys)
        return self._values[slot] if keys[slot] == key else -1
