"""Exact dynamic-time-warping distance for many pairs of equal-length series at once.

C[i][j] = (x_i - y_j)^2 + min(C[i-1][j], C[i][j-1], C[i-1][j-1]), with
C[0][0] = 0 and the rest of row 0 and column 0 infinite; the distance is
sqrt(C[T][T]).  No band, normalisation or path-length division.  The sweep
goes over anti-diagonals i + j = d, so each step is one vectorised NumPy
operation over every pair of the batch and every cell of the diagonal,
keeping only the last two diagonals.
"""

from __future__ import annotations

import numpy as np


# Pairs swept together: few enough for series and diagonals to stay in cache.
CHUNK = 96


def _sweep(x: np.ndarray, y: np.ndarray, n: np.ndarray | None = None, m: np.ndarray | None = None) -> np.ndarray:
    """Distances of the pairs' first n and m values; what follows those can't influence them.

    Arrays hold one row for each place in the series, so that a diagonal is one
    stretch of memory for all pairs.
    """
    pairs, t = x.shape
    n, m = (np.full(pairs, t) if k is None else k for k in (n, m))
    out, last = np.empty(pairs), n + m
    ends = set(last.tolist())
    inf = np.inf
    xt = np.ascontiguousarray(x.T)
    yr = np.ascontiguousarray(y[:, ::-1].T)   # y[j - 1] == yr[t - j], so each diagonal is a slice
    prev2, prev, cur = (np.full((t + 2, pairs), inf) for _ in range(3))
    cost = np.empty((t, pairs))
    prev2[0] = 0.0                          # diagonal 0: C[0][0]
    for d in range(2, int(last.max()) + 1):
        lo, hi = max(1, d - t), min(t, d - 1)
        step, best = cost[: hi - lo + 1], cur[lo:hi + 1]
        np.subtract(xt[lo - 1:hi], yr[t - d + lo:t - d + hi + 1], out=step)
        np.multiply(step, step, out=step)
        np.minimum(prev[lo - 1:hi], prev[lo:hi + 1], out=best)
        np.minimum(best, prev2[lo - 1:hi], out=best)
        np.add(step, best, out=best)
        cur[lo - 1] = inf                   # cells just outside the diagonal stay infinite
        cur[hi + 1] = inf
        if d in ends:
            ended = np.flatnonzero(last == d)
            out[ended] = cur[n[ended], ended]
        prev2, prev, cur = prev, cur, prev2
    return np.sqrt(out)


def dtw_many(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Distances of pairs (x[p], y[p]); x and y are (P, T) arrays, accumulated in float64."""
    x = np.asarray(x, dtype=np.float64)
    y = np.asarray(y, dtype=np.float64)
    pairs, t = x.shape
    if pairs == 0:
        return np.empty(0)
    if t == 0:
        return np.zeros(pairs)
    out = np.empty(pairs)
    for s in range(0, pairs, CHUNK):
        out[s:s + CHUNK] = _sweep(x[s:s + CHUNK], y[s:s + CHUNK])
    return out


def _padded(series: list[np.ndarray], t: int) -> tuple[np.ndarray, np.ndarray]:
    out = np.full((len(series), t), np.nan)
    for row, values in zip(out, series):
        row[: len(values)] = values
    return out, np.array([len(values) for values in series])


def _lower_bounds(x: np.ndarray, n: np.ndarray, y: np.ndarray) -> np.ndarray:
    """What the squared distance of each padded series to the curve y is at least.

    Every value is matched with some value of the other series, which lies in that
    one's range, and the first and last values are matched with each other.
    """
    low, high = np.nanmin(x, axis=1)[:, None], np.nanmax(x, axis=1)[:, None]
    own = np.nansum(np.maximum(np.maximum(x - y.max(), y.min() - x), 0) ** 2, axis=1)
    other = (np.maximum(np.maximum(y - high, low - y), 0) ** 2).sum(axis=1)
    first, last = (x[:, 0] - y[0]) ** 2, (x[np.arange(len(x)), n - 1] - y[-1]) ** 2
    ends = np.where((n > 1) | (len(y) > 1), first + last, first)
    return np.maximum(np.maximum(own, other), ends)


def nearest_curves(series: list[np.ndarray], curves: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
    """Each series' nearest curve, the first on ties, its distance, and how many distances were computed.

    Series and curves may have any lengths.  A series tries its curves by their
    lower bounds and stops when the next bound exceeds the best distance so far.
    """
    t = max(map(len, [*series, *curves]))
    x, n = _padded(series, t)
    y, m = _padded(curves, t)
    bounds = np.stack([_lower_bounds(x, n, np.asarray(curve)) for curve in curves], axis=1)
    order = np.argsort(bounds, axis=1, kind="stable")
    best, nearest, computed = np.full(len(series), np.inf), np.zeros(len(series), np.int64), 0
    x, y = np.nan_to_num(x), np.nan_to_num(y)
    for turn in range(len(curves)):
        curve = order[:, turn]
        open_ = np.flatnonzero(bounds[np.arange(len(series)), curve] <= best**2 * (1 + 1e-9))
        for at in range(0, len(open_), CHUNK):
            some = open_[at: at + CHUNK]
            c = curve[some]
            d = _sweep(x[some], y[c], n[some], m[c])
            closer = (d < best[some]) | ((d == best[some]) & (c < nearest[some]))
            best[some[closer]], nearest[some[closer]] = d[closer], c[closer]
        computed += len(open_)
    return nearest, best, computed


def dtw_pair(a, b) -> float:
    """Distance of two series of any lengths, by the plain recurrence (for checks)."""
    a = np.asarray(a, dtype=np.float64)
    b = np.asarray(b, dtype=np.float64)
    c = np.full((len(a) + 1, len(b) + 1), np.inf)
    c[0, 0] = 0.0
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            c[i, j] = (a[i - 1] - b[j - 1]) ** 2 + min(c[i - 1, j], c[i, j - 1], c[i - 1, j - 1])
    return float(np.sqrt(c[len(a), len(b)]))
