"""NumPy idioms that several operators need inside their tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths begin when laid end to end, followed by where the last ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of runs of these lengths, the number of its run and its place in it."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    return run, np.arange(len(run)) - lengths_to_offsets(lengths)[run]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before."""
    opens = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=opens[1:])
    return opens


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like ``np.unique``, whose hash table is many times slower than a sort on large integers."""
    values = np.sort(values)
    return values[is_run_start(values)]


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signed 64-bit values in order, and where each stood. For hashes this beats ``np.argsort``.

    The places ride in the low bits through a plain sort. A second sort, which is quick on what is
    nearly in order, settles the few values that differ only in those bits.
    """
    low = (1 << len(hashes).bit_length()) - 1
    places = hashes & ~low
    places |= np.arange(len(hashes))
    places.sort()
    places &= low
    hashes = hashes[places]
    if (hashes[1:] >= hashes[:-1]).all():
        return hashes, places
    settled = np.argsort(hashes, kind="stable")
    return hashes[settled], places[settled]


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices that exceed ``limit`` by less than their last element."""
    firsts = np.flatnonzero(is_run_start(lengths_to_offsets(weights)[:-1] // limit))
    return (slice(*ends) for ends in pairwise([*firsts.tolist(), len(weights)]))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a one-to-one mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
