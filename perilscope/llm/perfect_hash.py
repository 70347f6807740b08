"""A minimal perfect hash function over 32-byte digests.

Follows Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017).
A key that hashes to a cell without collision sets that cell's bit, and colliding keys move to the next,
smaller level. A key's slot is the number of set bits before its own. This uses about 3 bits per key.
"""

from dataclasses import dataclass

import numpy as np

DIGEST_WORDS = 4

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct digests, given as rows of four 64-bit words, one-to-one onto the slots 0 to n - 1."""

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def build(cls, digests: np.ndarray) -> "PerfectHash":
        """Build the hash function for `digests`, which must be distinct."""
        sizes, occupied = [], np.zeros(0, bool)
        while len(digests):
            size = 2 * len(digests)
            cells = _hash_to_cells(digests, len(sizes), size)
            is_singleton = np.bincount(cells, minlength=size) == 1
            sizes.append(size)
            occupied = np.append(occupied, is_singleton)
            digests = digests[~is_singleton[cells]]
        return cls(sizes, np.packbits(occupied).tobytes())

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return the slot of each digest. An unknown digest maps to -1 or to another digest's slot."""
        occupied = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        cell_to_slot = np.where(occupied, np.cumsum(occupied) - 1, -1)
        slots = np.full(len(digests), -1)
        unresolved = np.arange(len(digests))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            slots[unresolved] = cell_to_slot[
                level_offset + _hash_to_cells(digests[unresolved], level, size)
            ]
            unresolved = unresolved[slots[unresolved] < 0]
            level_offset = level_offset + size
        return slots


def _hash_to_cells(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Hash digests to cells. Levels cycle through the digest words, so distinct digests eventually stop colliding."""
    mixed = digests[:, level % DIGEST_WORDS] + np.uint64(level * _INCREMENT % 2**64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(_FIRST_FACTOR)
    mixed = (mixed ^ mixed >> 27) * np.uint64(_SECOND_FACTOR)
    return ((mixed ^ mixed >> 31) % np.uint64(size)).astype(np.int64)
