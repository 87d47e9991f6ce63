"""Gradient-boosted regression trees, grown from histograms that tasks add up over their own rows.

Features are cut into quantile bins once.  Each level of a tree then takes one pass: every task sums
the gradients of its rows per node, feature and bin, and the best splits are chosen from the totals,
whose size depends on bins and nodes but not on the rows.  Rows that make up a single partition need no
totals from elsewhere, so their task grows all trees that are asked for in one pass.  Residuals stay with
the rows, so a fit can go on from where it stopped, and a fitted model can be cut back to its first trees.

The first tree predicts the label itself; each later one adds ``learning_rate`` times a tree fitted to the
gradient of the loss.  Missing values have a bin of their own and go to the side that suits them better.
"""

from __future__ import annotations

import gc
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pmcast.config import BoostingSettings
from pmcast.session import checkpoint_root, remove_own

OUTLINE = 2048  # values by which a task describes a feature
NODES_AT_ONCE = 256
PASSES_PER_CHECKPOINT = 25

#: Step that the next tree is fitted to, from the residual.
GRADIENTS = {"squared_error": lambda residual: 2 * residual, "absolute_error": np.sign}


@dataclass
class Tree:
    """Nodes in arrays; the right child follows the left one, and a leaf is its own left child."""

    feature: np.ndarray
    bin: np.ndarray
    cut: np.ndarray
    missing_left: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    def leaves(self, x: np.ndarray, limits: np.ndarray, missing: np.ndarray | None) -> np.ndarray:
        """The leaf of each column of ``x``, whose values go left up to the node's entry in ``limits``."""
        n = x.shape[1]
        node, rows, values = np.zeros(n, dtype=np.intp), np.arange(n), x.ravel()
        column = self.feature.astype(np.intp) * n
        for _ in range(self.depth):
            place = column.take(node) + rows
            right = ~(values.take(place) <= limits.take(node))
            if missing is not None:
                right &= ~(missing.ravel().take(place) & self.missing_left.take(node))
            node = self.left.take(node) + right
        return node


@dataclass
class BoostedTrees:
    """A fitted model: ordered features, the label, and trees whose values add up to the prediction."""

    features: list[str]
    label: str
    trees: list[Tree]

    def first(self, n: int) -> BoostedTrees:
        """The model made of the first ``n`` trees."""
        return BoostedTrees(self.features, self.label, self.trees[:n])

    def steps(self, x: np.ndarray) -> Iterator[np.ndarray]:
        """What each tree adds, for values with one row per feature."""
        missing = np.isnan(x)
        missing = missing if missing.any() else None
        for tree in self.trees:
            yield tree.value[tree.leaves(x, tree.cut, missing)]

    def prediction(self) -> Column:
        """The prediction as a column over the features, found by name."""

        def predict(*columns: pd.Series) -> pd.Series:
            x = np.stack([c.to_numpy(dtype=float, na_value=np.nan) for c in columns])
            total = np.zeros(x.shape[1])
            for step in self.steps(x):
                total += step
            return pd.Series(total)

        return F.pandas_udf(predict, "double")(*_doubles(self.features))

    def squared_errors(self, df: DataFrame) -> list[float]:
        """Mean squared error of the first 1, 2, ... trees over ``df``, in one pass."""

        def measure(batches):
            n, total = 0, np.zeros(len(self.trees))
            for batch in batches:
                *x, residual = _columns(batch)
                n += len(residual)
                for i, step in enumerate(self.steps(np.stack(x))):
                    residual = residual - step
                    total[i] += residual @ residual
            yield pa.RecordBatch.from_pydict({"n": [n], "total": [total.tolist()]})

        rows = df.select(*_doubles([*self.features, self.label])).mapInArrow(measure, "n long, total array<double>").collect()
        n = sum(r.n for r in rows)
        return (np.sum([r.total for r in rows], axis=0) / n).tolist() if n else [math.nan] * len(self.trees)


def _doubles(names: list[str]) -> list[Column]:
    return [F.col(f"`{c}`").cast("double").alias(c) for c in names]


def _columns(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [c.to_numpy(zero_copy_only=False).astype(float, copy=False) for c in batch.columns]


def _thin(weights: np.ndarray, most: int) -> np.ndarray:
    """Last positions of at most ``most`` runs of about equal weight."""
    if len(weights) <= most:
        return np.arange(len(weights))
    total = np.cumsum(weights)
    return np.unique(np.minimum(np.searchsorted(total, np.arange(1, most + 1) * (total[-1] / most)), len(weights) - 1))


def _outlines(batches):
    """Each feature's values in a partition with their counts, thinned to ``OUTLINE`` quantiles."""
    held = [_columns(b) for b in batches]
    for i, parts in enumerate(zip(*held, strict=True)):
        values = np.concatenate(parts)
        values, counts = np.unique(values[~np.isnan(values)], return_counts=True)
        ends = _thin(counts, OUTLINE)
        counts = np.diff(np.cumsum(counts)[ends], prepend=0)
        yield pa.RecordBatch.from_pydict({"feature": pa.array([i], pa.int32()), "x": [values[ends]], "n": [counts.astype(float)]})


def find_cuts(df: DataFrame, features: list[str], bins: int) -> np.ndarray:
    """Bounds between at most ``bins`` bins of about equal weight per feature, filled up with infinity."""
    cuts = np.full((len(features), bins), np.inf)
    parts: list[list] = [[] for _ in features]
    for r in df.select(*_doubles(features)).mapInArrow(_outlines, "feature int, x array<double>, n array<double>").collect():
        parts[r.feature].append((r.x, r.n))
    for i, found in enumerate(parts):
        if found:
            x, n = (np.concatenate(p) for p in zip(*found, strict=True))
            x, place = np.unique(x, return_inverse=True)
            ends = _thin(np.bincount(place, n), bins)
            ends = ends[ends < len(x) - 1]
            middle = x[ends] / 2 + x[ends + 1] / 2
            cuts[i, : len(ends)] = np.where(middle < x[ends + 1], middle, x[ends])
    return cuts


def best_splits(sums: np.ndarray, allowed: np.ndarray) -> list[tuple | None]:
    """For each node the split that lowers the squared error most: feature, bin, side of missing values, and the
    count and sum on either side.  None where no split helps.

    ``sums`` holds count and sum per node, feature and bin, missing values last.
    """
    whole = sums[:, :1].sum(axis=2, keepdims=True)
    tried = []
    for missing_left in (False, True):
        left = np.cumsum(sums[:, :, :-1], axis=2)
        if missing_left:
            left += sums[:, :, -1:]
        right = whole - left
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = left[..., 1] ** 2 / left[..., 0] + right[..., 1] ** 2 / right[..., 0]
        tried.append((np.where((left[..., 0] > 0) & (right[..., 0] > 0) & allowed[..., None], gain, -np.inf), left, right))
        if not sums[:, :, -1, 0].any():
            break
    found: list[tuple | None] = []
    for i, (n, total) in enumerate(whole[:, 0, 0]):
        side = max(range(len(tried)), key=lambda k: tried[k][0][i].max())
        gain, left, right = (part[i] for part in tried[side])
        feature, cut = np.unravel_index(gain.argmax(), gain.shape)
        before = total**2 / max(n, 1)
        helps = gain[feature, cut] - before > 1e-12 * (before + 1e-12)
        found.append((int(feature), int(cut), bool(side), left[feature, cut], right[feature, cut]) if helps else None)
    return found


class NodeRows:
    """The rows of a block that take part in a tree, dealt to its nodes as it grows."""

    def __init__(self, x: np.ndarray, missing: int | None, rows: np.ndarray):
        self.x, self.missing, self.held = x, missing, {0: rows}

    def deal(self, tree: Tree) -> dict[int, np.ndarray]:
        """The rows in each leaf of the tree, as it is by now."""
        for node, (left, cut) in enumerate(zip(tree.left.tolist(), tree.bin.tolist(), strict=True)):
            if left != node and node in self.held:
                rows = self.held.pop(node)
                values = self.x[tree.feature[node]].take(rows)
                right = values > cut
                if self.missing is not None and tree.missing_left[node]:
                    right &= values != self.missing
                self.held[left], self.held[left + 1] = rows[~right], rows[right]
        return self.held

    def sums(self, tree: Tree, nodes: list[int], steps: np.ndarray, width: int) -> np.ndarray:
        """Count and sum of ``steps`` per node, feature and bin."""
        held = self.deal(tree)
        found = np.empty((len(nodes), len(self.x), width, 2))
        for node, sums in zip(nodes, found, strict=True):
            rows = held[node]
            mine = steps.take(rows)
            for column, out in zip(self.x, sums, strict=True):
                place = column.take(rows).astype(np.intp)
                out[:, 0] = np.bincount(place, minlength=width)
                out[:, 1] = np.bincount(place, mine, width)
        return found


def grow_tree(sums_of: Callable[[Tree, list[int]], np.ndarray], cuts: np.ndarray, s: BoostingSettings, number: int) -> Tree:
    """The tree with this number; ``sums_of`` gives count and gradient sum per node, feature and bin."""
    rng = np.random.default_rng([abs(int(s.seed)), number])
    n_features, bins = cuts.shape
    n_tried = math.ceil(s.colsample * n_features)
    rate = s.learning_rate if number else 1.0
    nodes = [[0, bins, np.inf, True, 0, 0.0]]
    depth, frontier, sums = 0, [0], None

    def tree() -> Tree:
        return Tree(*(np.array(column) for column in zip(*nodes, strict=True)), depth)

    while frontier and depth < s.max_depth:
        halves, grown = [], tree()
        for start in range(0, len(frontier), NODES_AT_ONCE):
            part = frontier[start : start + NODES_AT_ONCE]
            held = sums_of(grown, part) if sums is None else sums
            if not depth:
                n, total = held[0, 0].sum(axis=0)
                nodes[0][-1] = rate * total / max(n, 1)
            allowed = rng.random((len(part), n_features)).argsort(axis=1) < n_tried
            for place, (node, split) in enumerate(zip(part, best_splits(held, allowed), strict=True)):
                if split:
                    feature, cut, missing_left, *sides = split
                    first = len(nodes)
                    nodes[node][:5] = feature, cut, cuts[feature, cut], missing_left, first
                    nodes += [[0, bins, np.inf, True, first + i, rate * total / n] for i, (n, total) in enumerate(sides)]
                    small = int(sides[1][0] < sides[0][0])
                    halves.append((first + small, first + 1 - small, place))
        depth += bool(halves)
        whole = len(frontier) <= NODES_AT_ONCE
        small, large, parents = (list(c) for c in zip(*halves, strict=True)) if halves else ([], [], [])
        frontier, sums = small + large, None
        if halves and depth < s.max_depth and whole and len(frontier) <= NODES_AT_ONCE:
            # The larger half is what the smaller one leaves of its parent.
            counted = sums_of(tree(), small)
            sums = np.concatenate([counted, held[parents] - counted])
    return tree()


def subtract(tree: Tree, x: np.ndarray, residual: np.ndarray, missing: int | None) -> None:
    """Take what the tree predicts off the residuals."""
    for leaf, rows in NodeRows(x, missing, np.arange(len(residual))).deal(tree).items():
        residual[rows] -= tree.value[leaf]


class Booster:
    """A fit that can go on: binned features and residuals, kept where the rows are, and the trees so far."""

    def __init__(self, train: DataFrame, features: list[str], label: str, settings: BoostingSettings):
        self.spark, self.settings = train.sparkSession, settings
        self.bins = width = int(settings.max_bins)
        checkpoint_root(self.spark)
        self.cuts = cuts = find_cuts(train, features, width)
        self.model = BoostedTrees(list(features), label, [])
        self._ahead: list[Tree] = []
        self._wanted = self._passes = 0
        self._before: RDD | None = None
        self._saved: str | None = None
        kind = np.min_scalar_type(width)

        def pack(batches):
            x, y = [], []
            for batch in batches:
                *columns, labels = _columns(batch)
                binned = [np.where(np.isnan(c), width, np.searchsorted(b[:-1], c)) for b, c in zip(cuts, columns, strict=True)]
                x.append(np.stack(binned).astype(kind))
                y.append(labels)
            if y:
                yield pa.RecordBatch.from_pydict({"x": [np.concatenate(x, axis=1).tobytes()], "y": [np.concatenate(y).tobytes()]})

        def unpack(row):
            x = np.frombuffer(bytes(row.x), dtype=kind).reshape(len(cuts), -1)
            gaps = bool((x == width).any())
            return x if gaps else x.astype(np.min_scalar_type(width - 1)), np.frombuffer(bytes(row.y)), gaps

        packed = train.select(*_doubles([*features, label])).mapInArrow(pack, "x binary, y binary")
        self._rows: RDD = packed.rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)

    def grow_to(self, rounds: int) -> BoostedTrees:
        """Add trees until there are ``rounds``."""
        self._wanted, trees, done = rounds, self.model.trees, len(self.model.trees)
        while len(trees) < rounds:
            trees.append(self._grow())
            if not self._ahead:
                self._subtract(trees[done:])
                done = len(trees)
        return self.model.first(rounds)

    def close(self) -> None:
        """Free what the fit has stored."""
        self._rows.unpersist()
        if self._before:
            self._before.unpersist()
        if self._saved:
            remove_own(self.spark, self._saved)

    def _subtract(self, trees: list[Tree]) -> None:
        """Take what ``trees`` predict off the residuals."""
        width = self.bins

        def less(block):
            x, residual, gaps = block
            residual = residual.copy()
            for tree in trees:
                subtract(tree, x, residual, width if gaps else None)
            return x, residual, gaps

        self._before, self._rows = self._rows, self._rows.map(less).persist(StorageLevel.MEMORY_AND_DISK)
        self._passes += 1
        if self._passes % PASSES_PER_CHECKPOINT == 0:
            self._rows.checkpoint()

    def _let_go(self) -> None:
        """Free the residuals of the tree before, once those that follow from them are stored."""
        self._before.unpersist()
        self._before = None
        if saved := self._rows.getCheckpointFile():
            if self._saved:
                remove_own(self.spark, self._saved)
            self._saved = saved

    def _grow(self) -> Tree:
        """The next tree."""
        if self._ahead:
            return self._ahead.pop(0)
        s, cuts, first, wanted = self.settings, self.cuts, len(self.model.trees), self._wanted
        bins, width, seed = self.bins, self.bins + 1, abs(int(self.settings.seed))

        def sampled(part: int, block: tuple, number: int) -> Callable[[Tree, list[int]], np.ndarray]:
            """What gives the sums over the rows of a block that are sampled for a tree."""
            x, residual, gaps = block
            rows = np.flatnonzero(np.random.default_rng([seed, number, part]).random(len(residual)) < s.subsample)
            dealt, steps = NodeRows(x, bins if gaps else None, rows), GRADIENTS[s.loss](residual) if number else residual
            return lambda tree, nodes: dealt.sums(tree, nodes, steps, width)

        def grow_alone(part: int, blocks: Iterator[tuple]) -> Iterator[Tree]:
            for x, residual, gaps in blocks:
                residual = residual.copy()
                for number in range(first, wanted):
                    tree = grow_tree(sampled(part, (x, residual, gaps), number), cuts, s, number)
                    subtract(tree, x, residual, bins if gaps else None)
                    yield tree

        def sums_of_all(tree: Tree, nodes: list[int]) -> np.ndarray:
            # Partitions are added in their order, so that the same rows always give the same trees.
            total = np.zeros((len(nodes), len(cuts), width, 2))
            for sums in self._pass(lambda part, blocks: (sampled(part, b, first)(tree, nodes) for b in blocks)):
                total += sums
            return total

        if self._rows.getNumPartitions() == 1 and (grown := self._pass(grow_alone)):
            self._ahead = grown[1:]
            return grown[0]
        return grow_tree(sums_of_all, cuts, s, first)

    def _pass(self, work: Callable[[int, Iterator[tuple]], Iterator]) -> list:
        """What ``work`` makes of each partition's number and rows."""

        def run(part: int, blocks: Iterator[tuple]) -> Iterator:
            # Workers collect garbage after every task; what they have imported stays, and needs no search each time.
            if not gc.get_freeze_count():
                gc.freeze()
            return work(part, blocks)

        found = self._rows.mapPartitionsWithIndex(run).collect()
        if self._before:
            self._let_go()
        return found
