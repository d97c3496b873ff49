"""A log-frequency Bloom filter that stores approximate counts of 64-bit keys in a few bits each.

A key whose count quantizes to level q is inserted q times, as (key, 1) through (key, q). Probing
successive levels until the first miss returns q, or occasionally an overestimate (Talbot and
Osborne, "Smoothed Bloom filter language models", 2007). The filter is sharded by key, and each
entry sets bits in a single machine word, so a probe needs only one memory read.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# These settings give a false positive rate of about 1% per probe.
BITS_PER_ENTRY = 12
_NUM_HASH_BITS = 5
MAX_LEVEL = 63


def count_to_level(counts: np.ndarray) -> np.ndarray:
    """Quantize counts by powers of two: 1 is level 1, 2 and 3 are level 2, and so on."""
    return np.frexp(counts)[1]


def level_to_count(levels: np.ndarray) -> np.ndarray:
    """Return the geometric midpoint of each level's count range, or 0 for level 0."""
    powers = 2.0 ** np.arange(MAX_LEVEL + 1)
    return np.sqrt(powers / 2 * (powers - 1))[levels]


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash keys with the SplitMix64 finalizer."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def scale_to_range(keys: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Map keys uniformly onto ``[0, size)``, preserving their order."""
    return ((keys >> 32) * np.uint64(size) >> 32).view(np.int64)


def _get_word_masks(
    keys: np.ndarray, level: int, num_words: int | np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the word index and bit mask of each key at the given level."""
    hashes = splitmix64(keys + np.uint64(level))
    masks = np.zeros_like(hashes)
    for n in range(_NUM_HASH_BITS):
        masks |= np.uint64(1) << (hashes >> (6 * n) & 63)
    return scale_to_range(hashes, num_words), masks


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a shard's word array, sized to fit the given distinct keys."""
    levels = count_to_level(counts)
    words = np.zeros(levels.sum() * BITS_PER_ENTRY // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_get_word_masks(keys, level, len(words)))
    return words


class LogBloomFilter(NamedTuple):
    """The concatenated words and offsets of all shards. A single shard is also a valid filter."""

    words: np.ndarray
    bounds: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's level by repeated membership probes. Never underestimates."""
        shard_ids = scale_to_range(keys, len(self.bounds) - 1)
        starts = self.bounds[shard_ids]
        sizes = np.diff(self.bounds)[shard_ids]
        levels = np.zeros(len(keys), np.uint8)
        active = np.flatnonzero(sizes)
        for level in range(1, MAX_LEVEL + 1):
            word_indices, masks = _get_word_masks(keys[active], level, sizes[active])
            active = active[self.words[starts[active] + word_indices] & masks == masks]
            if not len(active):
                break
            levels[active] = level
        return levels
