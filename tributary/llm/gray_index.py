"""A hierarchical index of 64-bit fingerprints in Gray order.

Neighbours in Gray order share long bit patterns. FAN neighbours make a node
that holds the bits they all agree on; FAN nodes make a node of the level
above. Two nodes differ at least by the agreed bits in which they differ, and
descending only adds to that, so whole groups drop out as soon as their
accumulated differences exceed the allowed distance.
"""

from __future__ import annotations

import numpy as np

FAN = 8
#: Pairs of nodes examined at once.
FRONT = 200_000


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray, groups: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Per level, leaves first: bits that are 1 in all members, bits that are 1 in any, first and last group."""
    level = codes, codes, groups, groups
    levels = [level]
    while len(level[0]) > FAN:
        starts = np.arange(0, len(level[0]), FAN)
        level = (np.bitwise_and.reduceat(level[0], starts), np.bitwise_or.reduceat(level[1], starts),
                 np.minimum.reduceat(level[2], starts), np.maximum.reduceat(level[3], starts))
        levels.append(level)
    return levels


def near_pairs(codes: np.ndarray, groups: np.ndarray, distance: int):
    """Yield arrays (i, j), i < j, of positions of one group whose codes differ in at most ``distance`` bits.

    ``groups`` must ascend, and codes of a group should be in Gray order.
    """
    levels = _levels(codes, groups)
    top = len(levels) - 1
    i, j = np.triu_indices(len(levels[top][0]))
    fronts = [(top, i, j)]
    while fronts:
        depth, i, j = fronts.pop()
        if len(i) > FRONT:
            half = len(i) // 2
            fronts += [(depth, i[:half], j[:half]), (depth, i[half:], j[half:])]
            continue
        ones, some, first, last = levels[depth]
        agreed = ~((ones[i] ^ some[i]) | (ones[j] ^ some[j]))
        apart = np.bitwise_count((ones[i] ^ ones[j]) & agreed)
        near = (apart <= distance) & (first[i] <= last[j]) & (first[j] <= last[i])
        i, j = i[near], j[near]
        if depth == 0:
            other = i < j
            yield i[other], j[other]
            continue
        below = len(levels[depth - 1][0])
        step = np.arange(FAN)
        i, j = np.broadcast_arrays((i[:, None] * FAN + step)[:, :, None], (j[:, None] * FAN + step)[:, None, :])
        i, j = i.reshape(-1), j.reshape(-1)
        real = (i <= j) & (j < below)
        fronts.append((depth - 1, i[real], j[real]))


def group_roots(codes: np.ndarray, groups: np.ndarray, names: np.ndarray, distance: int) -> np.ndarray:
    """For each code the smallest of ``names`` among the codes of its group that near pairs connect it with."""
    label = names.copy()
    pairs = list(near_pairs(codes, groups, distance))
    while True:
        before = label.copy()
        for i, j in pairs:
            np.minimum.at(label, i, label[j])
            np.minimum.at(label, j, label[i])
        if (label == before).all():
            return label
