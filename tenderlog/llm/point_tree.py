"""Trees over points with whole coordinates, and the nearest entries of all points by two trees at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FAR = np.iinfo(np.int64).max


@dataclass(frozen=True)
class PointTree:
    """A balanced tree: node j of a level holds the points from ``len * j >> level`` on.

    Nodes stand level by level, the root first. Each has the bounds and the sum
    of its points. ``order`` tells where each point came from.
    """

    points: np.ndarray
    order: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.low).bit_length() - 1

    def starts(self, level: int) -> np.ndarray:
        """First points of a level's nodes, and the end."""
        return len(self.points) * np.arange((1 << level) + 1) >> level


def build_tree(points: np.ndarray, leaf: int) -> PointTree:
    """Halve the points along the widest side of each node until at most ``leaf`` are left."""
    depth = max(0, (-(-len(points) // leaf) - 1).bit_length())
    order = np.arange(len(points))
    low, high, sums = [], [], []
    for level in range(depth + 1):
        starts = len(points) * np.arange((1 << level) + 1) >> level
        held = points[order]  # an empty node is given its neighbour's point; it is never visited
        low.append(np.minimum.reduceat(held, starts[:-1]))
        high.append(np.maximum.reduceat(held, starts[:-1]))
        sums.append(np.add.reduceat(held, starts[:-1]))
        if level < depth:
            node = np.repeat(np.arange(1 << level), np.diff(starts))
            widest = (high[-1] - low[-1]).argmax(axis=1)
            order = order[np.lexsort((held[np.arange(len(held)), widest[node]], node))]
    return PointTree(points[order], order, *map(np.concatenate, (low, high, sums)))


def _halve(nodes: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (2 * nodes[:, None] + (0, 1)).ravel(), np.repeat(others, 2)


@dataclass(frozen=True)
class Nearest:
    """Where points go: whole nodes with one nearest entry, and single points."""

    nodes: np.ndarray
    node_entries: np.ndarray
    places: np.ndarray
    place_entries: np.ndarray


def nearest_entries(tree: PointTree, entries: PointTree) -> Nearest:
    """The entry nearest to each point by squared distance; ties go to the lower number.

    Both trees are descended together. A pair of nodes is dropped if even its
    nearest corners lie farther apart than some other entries can be from any of
    the points. Points whose leaf keeps several entries are compared one by one.
    """
    point, entry = np.zeros(1, int), np.zeros(1, int)
    level = entry_level = 0
    nodes, node_entries = [], []
    while len(point):
        p, e = point + (1 << level) - 1, entry + (1 << entry_level) - 1
        before, after = tree.low[p] - entries.high[e], entries.low[e] - tree.high[p]
        near = (np.maximum(0, np.maximum(before, after)) ** 2).sum(axis=1)
        far = (np.minimum(before, after) ** 2).sum(axis=1)
        reach = np.full(1 << level, FAR)
        np.minimum.at(reach, point, far)
        kept = near <= reach[point]
        point, entry = point[kept], entry[kept]
        if entry_level == entries.depth:
            alone = np.bincount(point)[point] == 1
            nodes.append(point[alone] + (1 << level) - 1)
            node_entries.append(entry[alone])
            point, entry = point[~alone], entry[~alone]
            if level == tree.depth:
                break
        else:
            entry, point = _halve(entry, point)
            entry_level += 1
            held = np.diff(entries.starts(entry_level))[entry] > 0
            point, entry = point[held], entry[held]
        if level < tree.depth:
            point, entry = _halve(point, entry)
            level += 1
    starts = tree.starts(tree.depth)
    length = np.diff(starts)[point]
    place = np.arange(length.sum()) + np.repeat(starts[point] - np.cumsum(length) + length, length)
    single = entries.starts(entries.depth)
    other = np.repeat(single[entry], length)
    places, row = np.unique(place, return_inverse=True)
    found = np.full((len(places), len(entries.points)), FAR)
    found[row, entries.order[other]] = ((tree.points[place] - entries.points[other]) ** 2).sum(axis=1)
    whole = entries.order[single[np.concatenate(node_entries)]]
    return Nearest(np.concatenate(nodes), whole, places, found.argmin(axis=1))
