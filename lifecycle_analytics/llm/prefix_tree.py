"""Similarity join of item sets by a prefix tree.

The sets of a group are written in one common order of items, the most
frequent first, and stored as a tree in which sets that begin alike share
nodes.  A set is compared with all others by walking the tree: the overlap
with a shared beginning is counted once, and a subtree is left as soon as
even all its remaining items could not lift the overlap to the threshold.
Subtrees whose sets all belong to the probing set's component are left too,
so a group of near copies costs little more than one comparison per set.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Node(NamedTuple):
    first: int          # sets first:last lie below this node, in sorted order
    last: int
    items: np.ndarray   # the items that these sets share from here on
    rest: int           # most items that any of them has after these
    smallest: int       # size of the smallest of them
    children: list[int]


def build_tree(sets: list[np.ndarray], sizes: np.ndarray) -> list[Node]:
    """Nodes of the tree over sorted ``sets``; node 0 is the root."""
    lengths = np.array([len(s) for s in sets])
    shared = np.zeros(len(sets), np.int64)
    for i in range(1, len(sets)):
        n = min(lengths[i - 1], lengths[i])
        differ = np.flatnonzero(sets[i - 1][:n] != sets[i][:n])
        shared[i] = differ[0] if len(differ) else n
    nodes: list[Node] = []
    stack = [(0, len(sets), 0, -1)]
    while stack:
        first, last, depth, parent = stack.pop()
        end = int(shared[first + 1:last].min()) if last - first > 1 else int(lengths[first])
        if parent >= 0:
            nodes[parent].children.append(len(nodes))
        nodes.append(Node(first, last, sets[first][depth:end], int(lengths[first:last].max()) - end,
                          int(sizes[first:last].min()), []))
        if last - first > 1:
            cuts = [first, *(np.flatnonzero(shared[first + 1:last] == end) + first + 1), last]
            stack += [(int(a), int(b), end, len(nodes) - 1) for a, b in zip(cuts, cuts[1:])]
    return nodes


def link_sets(grams: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """A component number for each set: sets with a Jaccard similarity of at least ``percent`` link.

    ``grams`` may leave out items that no other set has; ``sizes`` counts all.
    """
    count = len(grams)
    if count == 1:
        return np.zeros(1, np.int64)
    _, item, often = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    rank = np.empty(len(often), np.int64)
    rank[np.argsort(-often, kind="stable")] = np.arange(len(often))
    borders = np.cumsum([0, *map(len, grams)])
    sets = [np.sort(rank[item[a:b]]) for a, b in zip(borders, borders[1:])]
    order = sorted(range(count), key=lambda i: sets[i].astype(">u4").tobytes())
    sets, sizes = [sets[i] for i in order], sizes[order]
    nodes = build_tree(sets, sizes)
    component = np.arange(count)
    has = np.zeros(len(often), bool)
    for i, own in enumerate(sets):
        has[own] = True
        size, length = int(sizes[i]), len(own)
        stack = [(0, 0)]
        while stack:
            k, overlap = stack.pop()
            node = nodes[k]
            if node.last <= i + 1:
                continue
            below = component[node.first:node.last]
            if (below == component[i]).all():
                continue
            overlap += int(np.count_nonzero(has[node.items]))
            possible = overlap + min(node.rest, length - overlap)
            if possible * (100 + percent) < percent * (size + node.smallest):
                continue
            if node.children:
                stack += [(child, overlap) for child in node.children]
            else:
                component[component == component[node.first]] = component[i]
        has[own] = False
    result = np.empty(count, np.int64)
    result[order] = component
    return result
