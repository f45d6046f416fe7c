"""A minimal perfect hash over 64-bit keys, built and probed with numpy."""

from __future__ import annotations

import numpy as np


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """Scramble 64-bit keys; each seed gives an independent order."""
    x = keys ^ np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def build(keys: np.ndarray) -> list[bytes]:
    """Levels of bit arrays that give each of the distinct ``keys`` its own
    number from 0 to ``len(keys) - 1``.

    A key settles in the first level where no other key falls on its bit;
    the rest go on to the next, smaller level.
    """
    levels = []
    while len(keys):
        place = mixed(keys, len(levels)) % np.uint64(16 * (1 + len(keys) // 8))
        alone = np.bincount(place.astype(np.int64), minlength=16 * (1 + len(keys) // 8)) == 1
        levels.append(np.packbits(alone).tobytes())
        keys = keys[~alone[place]]
    return levels


def slots(levels: list[bytes], keys: np.ndarray) -> np.ndarray:
    """The number of each key, or -1. A key that was not in the build may get
    any number, so callers compare what is stored there."""
    found = np.full(len(keys), -1, np.int64)
    left, before = np.arange(len(keys)), 0
    for seed, bits in enumerate(levels):
        alone = np.unpackbits(np.frombuffer(bits, np.uint8)).astype(bool)
        rank = np.cumsum(alone)
        place = (mixed(keys[left], seed) % np.uint64(len(alone))).astype(np.int64)
        here = alone[place]
        found[left[here]] = before + rank[place[here]] - 1
        left, before = left[~here], before + int(rank[-1])
    return found
