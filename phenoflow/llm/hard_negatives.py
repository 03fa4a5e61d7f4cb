"""Mines hard negatives: rows of another label that score nearly as high as an anchor's positives.

Scores are inner products.  With one more coordinate that brings all rows to the
same distance from the origin, a higher score is a smaller distance, and a range
of scores is a ring around the anchor.

Rows are indexed in a multiway hyperplane tree.  A split has several split points,
and each row goes with the one nearest to it.  Every split point keeps the least
and greatest distance to the rows of each of its siblings.  A search passes over a
subtree if, for any split point, that range can't meet the anchor's ring.  Leaves
are searched exactly.  The first split deals the rows into cells, which Spark
shuffles; a task grows the tree of its cell further.  A search asks the anchor's
own cell first, which narrows the ring for all others.

Rows with a null label or vector, or with a component that is null or not finite,
take no part.  Shorter vectors are filled up with zeros.  Among equal scores the
smaller id comes first.  A repeated row counts as often as it occurs, but an anchor
is asked for once, and rows with its own id are never among its positives.  Scores
are exact below 2**53.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a cell that one task takes; a larger cell is cut into pieces.
CELL_ROWS = 16_384
#: Cells of the first split at most, so that its distance ranges stay small.
MOST_CELLS = 256
#: Anchors that a task searches for at once.
ANCHOR_ROWS = 32_768
#: Split points of the splits inside a cell, and rows of a leaf.
FANOUT, LEAF_ROWS = 8, 512
#: Anchors whose scores with a leaf's rows are held at once.
ASKED_AT_ONCE = 4096

_WINDOWS = "array<struct<low:double,high:double>>"


def spread_points(rows: np.ndarray, n: int) -> np.ndarray:
    """Up to `n` different rows that lie far from each other, as split points."""
    picked = [0]
    gap = _distances(rows, rows[:1])[:, 0]
    while len(picked) < n and gap.max() > 0:
        picked.append(int(gap.argmax()))
        gap = np.minimum(gap, _distances(rows, rows[picked[-1:]])[:, 0])
    return rows[picked]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between all rows of a and of b; those of nearly equal rows count as zero."""
    lengths = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)
    square = lengths - 2 * (a @ b.T)
    return np.sqrt(np.where(square > 1e-12 * lengths, square, 0))


@dataclass
class Split:
    """Split points and, from each (row) to each one's subtree (column), the range of distances."""

    points: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    @staticmethod
    def ranges(points: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, Split]:
        """Deal rows to their nearest split points: each row's subtree, and the split."""
        away = _distances(rows, points)
        child = away.argmin(axis=1)
        nearest, farthest = np.full((2, len(points), len(points)), np.inf)
        farthest = -farthest
        np.minimum.at(nearest.T, child, away)
        np.maximum.at(farthest.T, child, away)
        return child, Split(points, nearest, farthest)

    def meets(self, anchors: np.ndarray, inner: np.ndarray, outer: np.ndarray) -> np.ndarray:
        """Which anchors' rings, of any of their windows, may hold rows of which subtrees."""
        away = _distances(anchors, self.points)
        least = np.zeros((len(anchors), len(self.points)))
        most = np.full(least.shape, np.inf)
        for point in range(len(self.points)):
            d = away[:, point: point + 1]
            np.maximum(least, np.maximum(d - self.farthest[point], self.nearest[point] - d), out=least)
            np.minimum(most, d + self.farthest[point], out=most)
        slack = 1e-4 * np.abs(self.points).max(initial=1.0)  # far above any rounding of distances
        hit = np.zeros(least.shape, bool)
        for w in range(inner.shape[1]):
            hit |= (least <= outer[:, w: w + 1] + slack) & (most >= inner[:, w: w + 1] - slack)
        return hit


class Search:
    """The best rows found so far for every anchor and window, over the tree of one cell.

    Anchors and rows have the further coordinate last; an anchor's is zero.
    `radius` is the common distance of all rows from the origin.
    """

    def __init__(self, ids, labels, rows, anchor_ids, anchor_labels, anchors, low, high, best: int, same: bool, radius: float):
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels, self.rows = ids[order], labels[order], rows[order]
        self.anchor_ids, self.anchor_labels, self.anchors = anchor_ids, anchor_labels, anchors
        self.low, self.high, self.same = low.copy(), high, same
        self.base = (anchors * anchors).sum(axis=1)[:, None] + radius * radius
        self.scores = np.full((*low.shape, best), -np.inf)
        self.found = np.full((*low.shape, best), np.iinfo(np.int64).max)
        self._visit(np.arange(len(self.ids)), np.arange(len(anchors)))

    def _visit(self, rows: np.ndarray, asking: np.ndarray) -> None:
        points = spread_points(self.rows[rows], FANOUT) if len(rows) > LEAF_ROWS else self.rows[:0]
        if len(points) < 2:  # few rows, or all alike
            for at in range(0, len(rows), LEAF_ROWS):
                for who in range(0, len(asking), ASKED_AT_ONCE):
                    self._leaf(rows[at: at + LEAF_ROWS], asking[who: who + ASKED_AT_ONCE])
            return
        child, split = Split.ranges(points, self.rows[rows])
        for c in range(len(points)):
            inner, outer = rings(self.base[asking], self.low[asking], self.high[asking])
            self._visit(rows[child == c], asking[split.meets(self.anchors[asking], inner, outer)[:, c]])

    def _leaf(self, rows: np.ndarray, asking: np.ndarray) -> None:
        if not len(asking) or not len(rows):
            return
        scores = self.anchors[asking] @ self.rows[rows].T
        fits = (self.labels[rows] == self.anchor_labels[asking][:, None]) == self.same
        fits &= self.ids[rows] != self.anchor_ids[asking][:, None]
        for w in range(self.low.shape[1]):
            inside = fits & (scores >= self.low[asking, w][:, None]) & (scores <= self.high[asking, w][:, None])
            some = np.flatnonzero(inside.any(axis=1))
            left = np.where(inside[some], scores[some], -np.inf)
            who, line = asking[some], np.arange(len(some))
            best_scores, best_ids = [self.scores[who, w]], [self.found[who, w]]
            for _ in range(self.scores.shape[2]):
                top = left.argmax(axis=1)  # the first of equal scores, which has the smallest id
                score = left[line, top]
                best_scores.append(score[:, None])
                best_ids.append(np.where(np.isfinite(score), self.ids[rows[top]], np.iinfo(np.int64).max)[:, None])
                left[line, top] = -np.inf
            all_scores, all_ids = np.concatenate(best_scores, axis=1), np.concatenate(best_ids, axis=1)
            order = np.lexsort((all_ids, -all_scores), axis=1)[:, : self.scores.shape[2]]
            self.scores[who, w] = np.take_along_axis(all_scores, order, axis=1)
            self.found[who, w] = np.take_along_axis(all_ids, order, axis=1)
            self.low[who, w] = np.maximum(self.low[who, w], self.scores[who, w, -1])


def rings(base: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner and outer distance of rows that score from low to high."""
    return np.sqrt(np.maximum(base - 2 * high, 0)), np.sqrt(np.maximum(base - 2 * low, 0))


def _matrix(column) -> np.ndarray:
    """An Arrow column of equally long vectors as a matrix, with one more coordinate of zero."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))
    return np.column_stack([flat, np.zeros(len(flat))])


def _rows(column, radius: float) -> np.ndarray:
    rows = _matrix(column)
    rows[:, -1] = np.sqrt(np.maximum(radius * radius - (rows * rows).sum(axis=1), 0))
    return rows


def _windows(column) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest scores of each anchor's windows; missing windows are empty."""
    lists = column.to_pylist()
    shape = (len(lists), max(map(len, lists), default=0))
    low, high = np.full(shape, np.inf), np.full(shape, -np.inf)
    for i, windows in enumerate(lists):
        for w, window in enumerate(windows):
            low[i, w], high[i, w] = window["low"], window["high"]
    return low, high


class Index:
    """Rows (id, label, vector) dealt into the cells of the first split.

    The split points come from a bounded sample (four rows for each cell, by the
    hash of their ids); the distance ranges cover all rows.
    """

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        size = rows.agg(F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("square")).first()
        self.count, self.radius = size["n"], float(size["square"] or 0) ** 0.5
        cells = min(MOST_CELLS, 1 + self.count // CELL_ROWS)
        sample = rows.orderBy(F.xxhash64("id"), "id").select("vector").limit(4 * cells).toArrow()
        if not self.count:
            return
        points, radius = spread_points(_rows(sample["vector"], self.radius), cells), self.radius

        def deal(batches):
            for batch in batches:
                child = _distances(_rows(batch.column(2), radius), points).argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(child.astype(np.int32))], ["id", "label", "vector", "cell"])

        def measure(batches):
            split = None
            counts = np.zeros(len(points), np.int64)
            for batch in batches:
                child, part = Split.ranges(points, _rows(batch.column(0), radius))
                counts += np.bincount(child, minlength=len(points))
                split = part if split is None else Split(points, np.minimum(split.nearest, part.nearest), np.maximum(split.farthest, part.farthest))
            if split is not None:
                point, cell = np.nonzero(np.isfinite(split.nearest))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (point, cell, split.nearest[point, cell], split.farthest[point, cell], counts[cell])],
                    ["point", "cell", "nearest", "farthest", "n"])

        self.rows = rows.select("id", "label", "vector").mapInArrow(deal, "id long, label long, vector array<double>, cell int").checkpoint()
        ranges = self.rows.select("vector").mapInArrow(measure, "point long, cell long, nearest double, farthest double, n long").groupBy("point", "cell").agg(
            F.min("nearest").alias("nearest"), F.max("farthest").alias("farthest"), F.sum("n").alias("n")).toPandas()  # MOST_CELLS ** 2 rows at most
        nearest, farthest = np.full((len(points), len(points)), np.inf), np.full((len(points), len(points)), -np.inf)
        at = ranges["point"].to_numpy(), ranges["cell"].to_numpy()
        nearest[at], farthest[at] = ranges["nearest"], ranges["farthest"]
        self.pieces = np.ones(len(points), np.int64)
        self.pieces[at[1]] = -(-ranges["n"].to_numpy() // CELL_ROWS)
        self.split = Split(points, nearest, farthest)

    def _ask(self, anchors: DataFrame, best: int, same: bool, first: bool) -> DataFrame:
        """Each anchor's best rows in its own cell, or in all cells that its rings may meet."""
        split, pieces, radius = self.split, self.pieces, self.radius

        def route(batches):
            for batch in batches:
                points = _matrix(batch.column(2))
                if first:
                    visits = _distances(points, split.points).argmin(axis=1)[:, None] == np.arange(len(pieces))
                else:
                    base = (points * points).sum(axis=1)[:, None] + radius * radius
                    visits = split.meets(points, *rings(base, *_windows(batch.column(3))))
                anchor, cell = np.nonzero(visits)
                times = np.ones(len(cell), np.int64) if first else pieces[cell]
                piece = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                for at in range(0, len(piece), 10_000):
                    part = slice(at, at + 10_000)
                    yield pa.RecordBatch.from_arrays(
                        [*batch.take(pa.array(np.repeat(anchor, times)[part])).columns, pa.array(np.repeat(cell, times)[part].astype(np.int32)), pa.array(piece[part].astype(np.int32))],
                        ["id", "label", "vector", "windows", "cell", "piece"])

        def search(key, rows: pa.Table, asking: pa.Table) -> pa.Table:
            if not len(rows) or not len(asking):
                return pa.table({"id": pa.array([], pa.int64()), "window": pa.array([], pa.int32()), "other": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
            low, high = _windows(asking["windows"])
            done = Search(rows["id"].to_numpy(), rows["label"].to_numpy(), _rows(rows["vector"], radius), asking["id"].to_numpy(),
                          asking["label"].to_numpy(), _matrix(asking["vector"]), low, high, best, same, radius)
            anchor, window, rank = np.nonzero(np.isfinite(done.scores))
            return pa.table({"id": asking["id"].to_numpy()[anchor], "window": window.astype(np.int32),
                             "other": done.found[anchor, window, rank], "score": done.scores[anchor, window, rank].astype(np.int64)})

        blocks = 1 + anchors.count() // ANCHOR_ROWS
        asking = anchors.select("id", "label", "vector", "windows").mapInArrow(
            route, f"id long, label long, vector array<double>, windows {_WINDOWS}, cell int, piece int").withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
        piece = F.pmod(F.xxhash64("id"), F.element_at(F.array(*[F.lit(int(p)) for p in self.pieces]), F.col("cell") + 1)).cast("int")
        rows = self.rows.withColumn("piece", piece).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
        if first:
            rows = rows.filter("piece = 0")
        meeting = ["cell", "piece", "block"]
        found = rows.groupBy(*meeting).cogroup(asking.groupBy(*meeting)).applyInArrow(search, "id long, window int, other long, score long")
        order = Window.partitionBy("id", "window").orderBy(F.desc("score"), "other")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)

    def best(self, anchors: DataFrame, n: int, same: bool) -> DataFrame:
        """The n best rows of each anchor's windows, of the same label or of others: (id, window, rank, other, score).

        `anchors` has (id, label, vector, windows), where a window is a lowest and a highest score.
        """
        near = self._ask(anchors, n, same, first=True).filter(F.col("rank") == n).groupBy("id").agg(
            F.map_from_entries(F.collect_list(F.struct("window", F.col("score").cast("double")))).alias("reached"))
        low = lambda w, i: F.struct(F.greatest(w["low"], F.try_element_at("reached", i)).alias("low"), w["high"].alias("high"))
        narrowed = anchors.join(near, "id", "left").select("id", "label", "vector", F.transform("windows", low).alias("windows")).checkpoint()
        return self._ask(narrowed, n, same, first=False)


def comparable_rows(rows: DataFrame, key: str, label: str, vector: str, scale: int) -> DataFrame:
    """Rows that can take part, as (id, label, vector) with whole components: floor(scale * x)."""
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    fit = rows.filter(F.col(label).isNotNull() & F.col(vector).isNotNull()).filter(finite).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("vector"))
    longest = fit.agg(F.max(F.size("vector"))).first()[0] or 0
    return fit.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector"))))


def mine_negatives(rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256, key: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """Hard negatives of the rows that `anchor` picks, by key.

    An anchor's positives are the best-scoring other rows of its label.  For each
    of them come the best-scoring rows of other labels whose score is from `low`
    to `high` hundredths of the positive's: (anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score).
    """
    index = Index(comparable_rows(rows, key, label, vector, scale))
    if not index.count:
        return index.spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    chosen = rows.filter(anchor).select(F.col(key).cast("long").alias("id")).distinct()
    anchors = index.rows.join(chosen, "id", "left_semi").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    everything = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = index.best(anchors.withColumn("windows", everything), positives, same=True).select(
        "id", (F.col("rank") - 1).alias("window"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    window = F.struct("window", (F.col("positive_score") * low / 100).alias("low"), F.floor(F.col("positive_score") * high / 100).cast("double").alias("high"))
    windows = near.groupBy("id").agg(F.transform(F.array_sort(F.collect_list(window)), lambda w: F.struct(w["low"].alias("low"), w["high"].alias("high"))).alias("windows"))
    hard = index.best(anchors.join(windows, "id"), negatives, same=False)
    return near.join(hard, ["id", "window"]).select(
        F.col("id").alias("anchor_id"), "positive_id", F.col("rank").cast("int").alias("rank"), F.col("other").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
