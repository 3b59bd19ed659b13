"""Find linked sets in a batch with a tree of signatures.

A set's signature has a bit for the low bits of each token. A node of the tree combines eight neighbours: the bits that any of
them has, and the range of their sizes. Two nodes can only hold linked sets if the tokens that could be common are enough.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BITS = 1024
_FAN = 8
_STEP = 1 << 14  # pairs of nodes that are weighed at once


class Nodes(NamedTuple):
    """One level of a tree. ``first`` is each node's first set, and ``slack`` the most tokens that share a bit with another of their set."""

    first: np.ndarray
    bits: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    slack: np.ndarray
    sides: np.ndarray


def signatures(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The signature of each set, as 64-bit parts; set i has the tokens from ``starts[i]`` to ``starts[i + 1]``."""
    marks = np.zeros((len(starts) - 1, BITS), np.uint8)
    marks[np.repeat(np.arange(len(marks)), np.diff(starts)), tokens.astype(np.uint64) % np.uint64(BITS)] = 1
    return np.packbits(marks, axis=1).view(np.uint64)


def build(tokens: np.ndarray, starts: np.ndarray, sides: np.ndarray) -> list[Nodes]:
    """The levels of a tree over sets in their given order, from the sets up to a single node."""
    sizes, bits = np.diff(starts), signatures(tokens, starts)
    tree = [Nodes(np.arange(len(sizes)), bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(1, dtype=np.int64), sides)]
    while len(tree[-1].first) > 1:
        low = tree[-1]
        groups = np.arange(0, len(low.first), _FAN)
        tree.append(Nodes(low.first[groups], np.bitwise_or.reduceat(low.bits, groups), np.minimum.reduceat(low.smallest, groups),
                          np.maximum.reduceat(low.largest, groups), np.maximum.reduceat(low.slack, groups), np.bitwise_or.reduceat(low.sides, groups)))
    return tree


def _possible(nodes: Nodes, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether two nodes may hold linked sets, by the most tokens that a set of each could have in common."""
    shared = np.bitwise_count(nodes.bits[a] & nodes.bits[b]).sum(1, dtype=np.int64)
    common = np.minimum(np.minimum(nodes.largest[a], nodes.largest[b]), shared + np.minimum(nodes.slack[a], nodes.slack[b]))
    return (100 + percent) * common >= percent * (nodes.smallest[a] + nodes.smallest[b])


def _tokens_of(sets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the sets' tokens one after another, and where each set's begin among them."""
    sizes = starts[sets + 1] - starts[sets]
    begins = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts[sets] - begins, sizes), begins


def links(tokens: np.ndarray, starts: np.ndarray, groups: np.ndarray, sides: np.ndarray, percent: int) -> np.ndarray:
    """Pairs of linked sets that join all sets that belong together.

    Args:
        tokens: the distinct tokens of every set, one set after another; no set is empty.
        starts: where each set begins, and the end.
        groups: equal for sets that are known to belong together; these are not compared.
        sides: 1 or 2 for sets that are only compared with the other side, or 3.
        percent: the least share of two linked sets' tokens that are in both.

    Nodes are met in pairs from the top down. A pair goes no further if it can't hold linked sets, or if all
    sets below it already belong together, so a large group of near copies takes few comparisons.
    """
    if len(groups) < 2:
        return np.zeros((0, 2), np.int64)
    group = np.unique(groups, return_inverse=True)[1]
    names = np.unique(tokens, return_inverse=True)[1]
    marked = np.zeros(len(names) + 1, bool)
    tree = build(tokens, starts, sides)
    found: list[tuple[int, int]] = []

    def compare(one: int, others: np.ndarray) -> None:
        others = others[group[others] != group[one]]
        if not len(others):
            return
        own = names[starts[one] : starts[one + 1]]
        places, begins = _tokens_of(others, starts)
        marked[own] = True
        common = np.add.reduceat(marked[names[places]].astype(np.int64), begins)
        marked[own] = False
        union = len(own) + starts[others + 1] - starts[others] - common
        for other in others[100 * common >= percent * union].tolist():
            if group[other] != group[one]:
                found.append((one, other))
                group[group == group[other]] = group[one]

    waiting = [(len(tree) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        level, a, b = waiting.pop()
        if len(a) > _STEP:
            waiting += [(level, a[i : i + _STEP], b[i : i + _STEP]) for i in range(0, len(a), _STEP)]
            continue
        nodes = tree[level]
        low, high = np.minimum.reduceat(group, nodes.first), np.maximum.reduceat(group, nodes.first)
        open_pairs = (np.minimum(low[a], low[b]) != np.maximum(high[a], high[b])) & ((nodes.sides[a] | nodes.sides[b]) == 3)
        a, b = a[open_pairs], b[open_pairs]
        near = _possible(nodes, a, b, percent)
        a, b = a[near], b[near]
        if level:
            below = len(tree[level - 1].first)
            left = (a[:, None] * _FAN + np.repeat(np.arange(_FAN), _FAN)).ravel()
            right = (b[:, None] * _FAN + np.tile(np.arange(_FAN), _FAN)).ravel()
            real = (left < below) & (right < below) & (left <= right)
            waiting.append((level - 1, left[real], right[real]))
        elif len(a):
            order = np.argsort(a, kind="stable")
            cuts = np.flatnonzero(np.diff(a[order])) + 1
            for part in np.split(order, cuts):
                compare(int(a[part[0]]), b[part])
    return np.array(found, np.int64).reshape(-1, 2)
