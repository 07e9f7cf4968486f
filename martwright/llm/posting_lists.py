"""Set operations on sorted posting lists of distinct ids, using galloping search (Bentley and Yao, 1976).

Each search starts from the position of an earlier result and doubles its step size. Finding m ids among n takes
about m log(n / m) comparisons, so a filter that rejects few rows is cheap compared with one that rejects many.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def _galloping_search_from(
    ids: np.ndarray, targets: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Return each target's left insertion point in ``ids``, given the lower bounds in ``starts``."""
    positions = starts.copy()
    steps = np.ones(len(targets), np.int64)

    def advance(active: np.ndarray) -> np.ndarray:
        probe_idx = positions[active] + steps[active] - 1
        advanced = active[
            (probe_idx < len(ids))
            & (ids.take(probe_idx, mode="clip") < targets[active])
        ]
        positions[advanced] += steps[advanced]
        return advanced

    active = np.arange(len(targets))
    while len(active := advance(active)):
        steps[active] *= 2
    active = np.arange(len(targets))
    while len(active := active[steps[active] > 1]):
        steps[active] //= 2
        advance(active)
    return positions


def galloping_search(
    ids: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each target's insertion point in ``ids`` and a mask of the targets that are present.

    To vectorise the searches, each pass handles the targets midway between those already located.
    """
    positions = np.zeros(len(targets) + 1, np.int64)
    if not len(ids):
        return positions[1:], np.zeros(len(targets), bool)
    for level in reversed(range(len(targets).bit_length())):
        gap = 1 << level
        positions[gap :: 2 * gap] = _galloping_search_from(
            ids, targets[gap - 1 :: 2 * gap], positions[: -gap : 2 * gap]
        )
    return positions[1:], ids.take(positions[1:], mode="clip") == targets


def intersection(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Intersect two posting lists by looking up the ids of the shorter list in the longer one."""
    shorter, longer = sorted((left, right), key=len)
    return shorter[galloping_search(longer, shorter)[1]]


def merge(union: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the union of two posting lists and the ids that appear only in the second."""
    positions, is_present = galloping_search(union, ids)
    return np.insert(union, positions[~is_present], ids[~is_present]), ids[~is_present]


def iter_subset_unions(
    posting_lists: Sequence[np.ndarray],
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Compute the union of every subset of k posting lists by merging one list into a parent subset's union.

    Yields the parent and extended subsets as bitmasks, along with the newly added ids. The traversal is
    depth-first, so at most k unions are held in memory.
    """

    def extend(subset: int, union: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        for i in range(subset.bit_length(), len(posting_lists)):
            merged, new_ids = merge(union, posting_lists[i])
            yield subset, subset | 1 << i, new_ids
            yield from extend(subset | 1 << i, merged)

    return extend(0, np.empty(0, np.int64))
