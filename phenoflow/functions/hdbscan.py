"""HDBSCAN steps that run on one task's share of edges, in NumPy.

Spark computes distances, core distances and mutual reachability as tables,
and reduces the complete mutual-reachability graph to its minimum spanning
tree in filtering rounds (`spanning_forest` on disjoint edge subsets).  The
last steps work on the n - 1 tree edges of one run: build the single-linkage
hierarchy, condense it with `min_cluster_size`, pick clusters by excess of
mass and apply the selection epsilon.

Edges are strictly ordered by (weight, a, b), which makes the minimum tree
unique and every step deterministic.  lambda = 1 / distance, infinite at 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


class _DisjointSets:
    def __init__(self):
        self.parent: dict = {}

    def find(self, x):
        parent = self.parent
        root = x
        while parent.get(root, root) != root:
            root = parent[root]
        while parent.get(x, x) != root:
            parent[x], x = root, parent[x]
        return root

    def union(self, x, y) -> bool:
        rx, ry = self.find(x), self.find(y)
        if rx == ry:
            return False
        self.parent[rx] = ry
        return True


def edge_order(a, b, w) -> np.ndarray:
    """Indices sorting edges by (w, a, b)."""
    return np.lexsort((np.asarray(b), np.asarray(a), np.asarray(w)))


def spanning_forest(a, b, w) -> np.ndarray:
    """Indices of the minimum spanning forest of the given edges, under (w, a, b) order.

    An edge missing from the forest of a subset of edges is the heaviest on
    some cycle, so it is missing from the tree of the whole graph as well;
    dropping it in any round is exact.
    """
    a, b, w = np.asarray(a), np.asarray(b), np.asarray(w)
    sets = _DisjointSets()
    nodes = len(np.union1d(a, b)) if len(a) else 0
    keep = []
    for e in edge_order(a, b, w):
        if sets.union(int(a[e]), int(b[e])):
            keep.append(e)
            if len(keep) == nodes - 1:
                break
    return np.asarray(keep, dtype=np.int64)


def _lam(d: float) -> float:
    return np.inf if d <= 0 else 1.0 / d


@dataclass(frozen=True)
class Hierarchy:
    """Single-linkage hierarchy of n points: node n + k joins two earlier nodes at a distance."""

    n: int
    left: list[int]
    right: list[int]
    height: list[float]
    sizes: list[int]  # points under every node

    def leaves(self, node: int) -> list[int]:
        out, stack = [], [node]
        while stack:
            at = stack.pop()
            if at < self.n:
                out.append(at)
            else:
                stack.extend((self.left[at - self.n], self.right[at - self.n]))
        return out


def single_linkage(nodes: list[int], a, b, w) -> Hierarchy:
    """Join sorted `nodes` along the edges of their minimum spanning tree, shortest first."""
    n = len(nodes)
    index = {x: i for i, x in enumerate(nodes)}
    a, b, w = np.asarray(a), np.asarray(b), np.asarray(w, dtype=np.float64)
    sets = _DisjointSets()
    top = {i: i for i in range(n)}
    left, right, height, sizes = [], [], [], [1] * n
    for e in edge_order(a, b, w):
        ra, rb = sets.find(index[int(a[e])]), sets.find(index[int(b[e])])
        if ra == rb:
            continue
        ta, tb = top[ra], top[rb]
        left.append(ta)
        right.append(tb)
        height.append(float(w[e]))
        sizes.append(sizes[ta] + sizes[tb])
        sets.union(ra, rb)
        top[sets.find(ra)] = len(sizes) - 1
    if len(left) != n - 1:
        raise ValueError("the edges do not connect every node")
    return Hierarchy(n, left, right, height, sizes)


class CondensedTree:
    """The clusters of a hierarchy with at least `min_cluster_size` points, and which of them to keep.

    Cluster 0 is the root; parents have lower numbers than their children.  The
    clusters to keep are chosen by excess of mass; the root is never eligible.
    """

    def __init__(self, tree: Hierarchy, min_cluster_size: int):
        self.parent: dict[int, int] = {}
        self.birth = {0: 0.0}
        self.exit: dict[int, int] = {}  # the last cluster of each point
        children: dict[int, list[int]] = {0: []}
        rows: list[tuple[int, float, int]] = []  # (cluster, lambda, points that leave it)
        root = 2 * tree.n - 2
        stack = [(root, 0)]
        while stack:
            node, cid = stack.pop()
            if node < tree.n:
                self.exit[node] = cid
                continue
            below = tree.left[node - tree.n], tree.right[node - tree.n]
            lam = _lam(tree.height[node - tree.n])
            if min(tree.sizes[x] for x in below) >= min_cluster_size:
                for x in below:
                    new = len(self.birth)
                    self.parent[new], self.birth[new], children[new] = cid, lam, []
                    children[cid].append(new)
                    rows.append((cid, lam, tree.sizes[x]))
                    stack.append((x, new))
                continue
            for x in below:
                if tree.sizes[x] >= min_cluster_size:
                    stack.append((x, cid))
                    continue
                for point in tree.leaves(x):
                    self.exit[point] = cid
                    rows.append((cid, lam, 1))
        self.kept = self._excess_of_mass(children, rows)

    def _excess_of_mass(self, children, rows) -> set[int]:
        stability = dict.fromkeys(self.birth, 0.0)
        for cid, lam, points in rows:
            gain = lam - self.birth[cid]
            stability[cid] += 0.0 if np.isnan(gain) else gain * points  # born and left at infinite lambda
        kept = set()
        for cid in sorted(self.parent, reverse=True):
            below = sum(stability[c] for c in children[cid])
            if below > stability[cid]:
                stability[cid] = below
                continue
            kept.add(cid)
            stack = list(children[cid])
            while stack:
                c = stack.pop()
                kept.discard(c)
                stack.extend(children[c])
        return kept

    def widened(self, epsilon: float) -> set[int]:
        """The clusters kept, with those born closer than `epsilon` widened.

        Clusters are numbered from the root down, so one pass gives each its lowest
        ancestor born above epsilon, or else the root's child on its path.
        """
        wide: dict[int, int] = {}
        for cid, above in self.parent.items():
            wide[cid] = above if above and self.birth[above] * epsilon < 1 else wide.get(above, cid)
        return {wide[c] if self.birth[c] * epsilon > 1 else c for c in self.kept}

    def labels(self, chosen: set[int]) -> dict[int, int]:
        """The chosen cluster that each cluster lies in, itself included, or -1."""
        label = {0: -1}
        for cid, above in self.parent.items():
            label[cid] = cid if cid in chosen else label[above]
        return label


def cluster_labels(nodes, a, b, w, min_cluster_size: int, epsilon: float) -> dict:
    """Labels {node: cluster or -1} from the minimum spanning tree of one run.

    Clusters are numbered 0, 1, ... by their smallest node id.  With fewer than
    two nodes, or no split leaving `min_cluster_size` on both sides, every node
    is noise; the root cluster is never selected.
    """
    nodes = sorted(int(x) for x in nodes)
    if len(nodes) < 2:
        return {x: -1 for x in nodes}
    tree = CondensedTree(single_linkage(nodes, a, b, w), min_cluster_size)
    label = tree.labels(tree.widened(epsilon))
    first = {-1: -1}
    out = {}
    for i, x in enumerate(nodes):
        out[x] = first.setdefault(label[tree.exit[i]], len(first) - 1)
    return out


def sweep_counts(nodes, a, b, w, cluster_sizes, epsilons) -> list[tuple[int, float, int, int]]:
    """(min_cluster_size, epsilon, clusters, noise points) for every pair of settings, from one hierarchy.

    The tree is condensed once for each size.  Only a few epsilons change which
    clusters are widened; the others repeat the counts before them.
    """
    nodes = sorted(int(x) for x in nodes)
    hierarchy = single_linkage(nodes, a, b, w)
    out = []
    for size in cluster_sizes:
        tree = CondensedTree(hierarchy, size)
        last = np.bincount(list(tree.exit.values()), minlength=len(tree.birth))
        counts = {}
        for epsilon in epsilons:
            chosen = frozenset(tree.widened(epsilon))
            if chosen not in counts:
                held = np.array([label for _, label in sorted(tree.labels(chosen).items())])
                counts[chosen] = len(np.unique(held[(held >= 0) & (last > 0)])), int(last[held < 0].sum())
            out.append((size, epsilon, *counts[chosen]))
    return out
