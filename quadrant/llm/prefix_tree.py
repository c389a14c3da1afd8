"""Similar sets from a tree of their common beginnings.

Sets are sorted alike and stored in a tree, where sets that begin with the same
members share a path. A search walks the tree once for all of them, counts the
overlap along each path only once, and leaves a subtree as soon as what remains
can't bring the overlap up to the wanted similarity.
"""

from __future__ import annotations

import numpy as np

LABEL = 128


class Node:
    __slots__ = ("label", "children", "sets", "below", "shortest", "longest")

    def __init__(self, label: np.ndarray, shortest: int, longest: int, below: int):
        self.label, self.shortest, self.longest = label, shortest, longest
        #: Masks of the sets that end here, and of those that pass or end here.
        self.sets, self.below = 0, below
        self.children: dict[int, Node] = {}


class PrefixTree:
    """Sets given as sorted arrays of distinct hashes, each with a number. Bit
    ``k`` of a mask stands for set ``k``. ``percent`` is the least Jaccard
    similarity."""

    def __init__(self, percent: int):
        self.percent = percent
        self.root = Node(np.zeros(0, np.uint64), 1 << 62, 0, 0)

    def insert(self, members: np.ndarray, number: int) -> None:
        node, at, size = self.root, 0, len(members)
        while True:
            node.shortest, node.longest = min(node.shortest, size), max(node.longest, size)
            node.below |= 1 << number
            if at == size:
                node.sets |= 1 << number
                return
            child = node.children.get(members[at])
            if child is None:
                child = node.children[members[at]] = Node(members[at:at + LABEL], size, size, 0)
            n = min(len(child.label), size - at)
            differ = np.flatnonzero(child.label[:n] != members[at:at + n])
            shared = int(differ[0]) if len(differ) else n
            if shared < len(child.label):
                rest = Node(child.label[shared:], child.shortest, child.longest, child.below)
                rest.children, rest.sets = child.children, child.sets
                child.label, child.children, child.sets = child.label[:shared], {rest.label[0]: rest}, 0
            node, at = child, at + shared

    def similar(self, members: np.ndarray, wanted: int) -> int | None:
        """The number of a stored set that is in the mask ``wanted`` and similar
        to ``members``, or None if there is none."""
        size = len(members)
        # Node, members passed, overlap and path length before the node.
        open_nodes = [(self.root, 0, 0, 0)] if wanted else []
        while open_nodes:
            node, at, overlap, depth = open_nodes.pop()
            if len(node.label):
                place = np.searchsorted(members, node.label)
                overlap += int((members[np.minimum(place, size - 1)] == node.label).sum())
                at = int(np.searchsorted(members, node.label[-1], "right"))
                depth += len(node.label)
            if node.sets & wanted and self._enough(overlap, size + depth):
                return (node.sets & wanted).bit_length() - 1
            if node.children and self._enough(overlap + min(size - at, node.longest - depth),
                                              size + max(depth + 1, node.shortest)):
                open_nodes += [(child, at, overlap, depth) for child in node.children.values()
                               if child.below & wanted]
        return None

    def _enough(self, overlap: int, sizes: int) -> bool:
        """Whether overlap / (sizes - overlap) reaches the similarity."""
        return (100 + self.percent) * overlap >= self.percent * sizes
