"""Similarity join of sets by a tree of signatures.

A signature is a bitmap in which every element of a set turns on one bit.  A
node of the tree holds the OR of the signatures below it, the range of their
set sizes, and by how many elements a set below it may exceed its bits.  Two
nodes are compared from the top: their common bits bound how many elements a
pair below them can share, and pairs of nodes that can't reach the similarity
are left out with everything below.  Two leaves are compared exactly by one matrix
product, so many sets that nearly link cost little more than sets that differ.
"""

from __future__ import annotations

import numpy as np

#: Sets in a leaf, at most the bits of its elements' holders.
LEAF = 32


class Groups:
    """Disjoint groups of numbered items."""

    def __init__(self, start: np.ndarray):
        self.parent = start.tolist()

    def root(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def merge(self, x: int, y: int) -> None:
        self.parent[self.root(x)] = self.root(y)


class SignatureTree:
    """The sets to join and the nodes above them."""

    def __init__(self, sets: list[np.ndarray], percent: int, groups: Groups):
        self.sets, self.percent, self.groups = sets, percent, groups
        sizes = np.array([len(s) for s in sets])
        bits = 1 << int(np.clip(8 * int(sizes.max()), 512, 1 << 16) - 1).bit_length()
        self.bitmaps = np.zeros((len(sets), bits // 64), np.uint64)
        for i, s in enumerate(sets):
            hit = np.unique(s % np.uint64(bits))
            np.bitwise_or.at(self.bitmaps[i], hit >> np.uint64(6), np.uint64(1) << (hit & np.uint64(63)))
        self.sizes = sizes
        self.excess = sizes - np.bitwise_count(self.bitmaps).sum(1, dtype=np.int64)
        #: Per node: first and last set, the children, OR of bitmaps, least and most size, excess.
        self.nodes: list[tuple] = []
        self.settled: list[bool] = []
        self.leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.top = self._build(0, len(sets))

    def _build(self, first: int, end: int) -> int:
        if end - first <= LEAF:
            part, children = slice(first, end), ()
            node = (self.bitmaps[part].__array__(), self.sizes[part], self.excess[part])
            node = (np.bitwise_or.reduce(node[0]), int(node[1].min()), int(node[1].max()), int(node[2].max()))
        else:
            middle = first + -(-(end - first) // LEAF) // 2 * LEAF
            children = (self._build(first, middle), self._build(middle, end))
            a, b = (self.nodes[c][3] for c in children)
            node = (a[0] | b[0], min(a[1], b[1]), max(a[2], b[2]), max(a[3], b[3]))
        self.nodes.append((first, end, children, node))
        self.settled.append(False)
        return len(self.nodes) - 1

    def _one_group(self, node: int) -> bool:
        """Whether all sets below the node are already in one group; that never changes back."""
        if not self.settled[node]:
            first, end, children, _ = self.nodes[node]
            if children:
                a, b = children
                self.settled[node] = (
                    self._one_group(a) and self._one_group(b)
                    and self.groups.root(self.nodes[a][0]) == self.groups.root(self.nodes[b][0])
                )
            else:
                self.settled[node] = len({self.groups.root(i) for i in range(first, end)}) == 1
        return self.settled[node]

    def _reachable(self, common, excess, larger):
        """Whether ``common`` bits and ``excess`` elements allow the overlap that the larger set needs."""
        return 100 * (common + excess) >= self.percent * larger

    def join(self, x: int | None = None, y: int | None = None) -> None:
        """Merge the groups of all linked sets below the nodes ``x`` and ``y``."""
        stack = [(self.top if x is None else x, self.top if y is None else y)]
        while stack:
            x, y = stack.pop()
            (fx, ex, cx, (bx, lox, hix, ox)), (fy, ey, cy, (by, loy, hiy, oy)) = self.nodes[x], self.nodes[y]
            if 100 * hix < self.percent * loy or 100 * hiy < self.percent * lox:
                continue
            if not self._reachable(int(np.bitwise_count(bx & by).sum()), min(ox, oy), max(lox, loy)):
                continue
            if self._one_group(x) and self._one_group(y) and self.groups.root(fx) == self.groups.root(fy):
                continue
            if not cx and not cy:
                self._join_leaves(fx, ex, fy, ey)
            elif x == y:
                a, b = cx
                stack += [(a, b), (b, b), (a, a)]
            elif cx and (not cy or ex - fx >= ey - fy):
                stack += [(c, y) for c in reversed(cx)]
            else:
                stack += [(x, c) for c in reversed(cy)]

    def _elements(self, first: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The distinct elements of a leaf's sets, and a bit for every set that holds one."""
        if first not in self.leaves:
            found, at = np.unique(np.concatenate(self.sets[first:end]), return_inverse=True)
            holders = np.zeros(len(found), np.uint32)
            for i, part in enumerate(np.split(at, np.cumsum(self.sizes[first : end - 1]))):
                holders[part] |= np.uint32(1 << i)
            self.leaves[first] = found, holders
        return self.leaves[first]

    def _join_leaves(self, fx: int, ex: int, fy: int, ey: int) -> None:
        """Count what every two sets of the leaves share, all at once, and merge the groups of linked ones."""
        (a, in_a), (b, in_b) = self._elements(fx, ex), self._elements(fy, ey)
        at = np.minimum(np.searchsorted(a, b), len(a) - 1)
        both = a[at] == b
        held = lambda bits: np.unpackbits(bits.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little").astype(np.float32)
        shared = (held(in_a[at[both]]).T @ held(in_b[both]))[: ex - fx, : ey - fy].astype(np.int64)
        either = self.sizes[fx:ex, None] + self.sizes[None, fy:ey] - shared
        for i, j in np.argwhere(100 * shared >= self.percent * either).tolist():
            if fx + i < fy + j and self.groups.root(fx + i) != self.groups.root(fy + j):
                self.groups.merge(fx + i, fy + j)
