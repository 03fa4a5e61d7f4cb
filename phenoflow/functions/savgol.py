"""Savitzky-Golay smoothing of daily series, run in Arrow batches.

For window w = 2h + 1 and order p, the least-squares polynomial through w
consecutive samples is a linear map: its fitted values are H @ x with the
w x w projection matrix H = V pinv(V), V being the Vandermonde matrix of the
window positions.  Output i of a series of length m uses the window starting
at s = clamp(i - h, 0, m - w) and row i - s of H: the interior gets the
classic centred weights (one convolution) and the first and last h outputs
get the polynomial fitted to the first or last w samples.

Spark packs the readings of each series into one row, and `mapInArrow` fills the
days between them and filters a whole batch of rows with NumPy.
A native array expression gives the same numbers but evaluates an
interpreted lambda per weight and element, about a thousand times slower.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Series filled and smoothed together, to keep a task's arrays small.
SERIES_AT_ONCE = 1000


def check_parameters(window: int, order: int) -> None:
    """Reject windows and orders the filter cannot use, before any job runs."""
    if window < 1 or window % 2 == 0:
        raise ValueError(f"window must be a positive odd number, got {window}")
    if order < 0 or order >= window:
        raise ValueError(f"order must be at least 0 and below the window ({window}), got {order}")


_PROJECTIONS: dict[tuple[int, int], np.ndarray] = {}


def projection(window: int, order: int) -> np.ndarray:
    """H: H[r][k] is the weight of sample k in the fitted value at position r."""
    cached = _PROJECTIONS.get((window, order))
    if cached is not None:
        return cached
    check_parameters(window, order)
    half = window // 2
    pos = (np.arange(window, dtype=np.float64) - half) / max(half, 1)
    vander = np.vander(pos, order + 1, increasing=True)
    hat = vander @ np.linalg.pinv(vander)
    hat.setflags(write=False)
    _PROJECTIONS[(window, order)] = hat
    return hat


def smooth_values(x: np.ndarray, window: int, order: int) -> np.ndarray:
    """Filter one daily series (NaN = missing) into float32, NaN where undefined.

    Days before the first value stay missing; fewer than `window` values from
    there on are returned unsmoothed.
    """
    out = np.full(len(x), np.nan, dtype=np.float32)
    present = ~np.isnan(x)
    if not present.any():
        return out
    f = int(np.argmax(present))
    y = x[f:]
    m = len(y)
    if m < window:
        out[f:] = y.astype(np.float32)
        return out
    hat = projection(window, order)
    h = window // 2
    res = np.empty(m)
    res[h:m - h] = np.convolve(y, hat[h][::-1], mode="valid")
    res[:h] = hat[:h] @ y[:window]
    res[m - h:] = hat[h + 1:] @ y[m - window:]
    out[f:] = res.astype(np.float32)
    return out


def smooth_window(x: np.ndarray, window: int, order: int) -> np.ndarray:
    """Direct per-position version of the filter, for checks in tests."""
    hat = projection(window, order)
    m, h = len(x), window // 2
    out = np.empty(m)
    for i in range(m):
        s = min(max(i - h, 0), m - window)
        out[i] = hat[i - s] @ x[s:s + window]
    return out


def fill_days(days: np.ndarray, values: np.ndarray, present: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One value for each calendar day of many series, from the first to the last row of each.

    Series i has rows `begins[i]` to `begins[i + 1]` in date order; `present` tells
    which of them hold a reading.  Days between two readings lie on the line
    through them, later ones repeat the last reading.  Returns the values, which of
    them are missing (those before a series' first reading), and where each series begins.
    """
    first = days[begins[:-1]].astype(np.int64)
    lengths = days[begins[1:] - 1] - first + 1
    starts = np.concatenate([[0], np.cumsum(lengths)])
    at = (days + np.repeat(starts[:-1] - first, np.diff(begins)))[present]
    if not len(at):
        return np.full(starts[-1], np.nan), np.ones(starts[-1], bool), starts
    known = values[present]
    before = np.cumsum(np.bincount(at, minlength=starts[-1])) - 1
    after = np.minimum(before + 1, len(at) - 1)
    missing = (before < 0) | (at[before] < np.repeat(starts[:-1], lengths))
    since = np.arange(starts[-1]) - at[before]
    between = np.flatnonzero(~missing & (since > 0) & (after > before) & (at[after] < np.repeat(starts[1:], lengths)))
    filled = np.where(missing, np.nan, known[before])
    low, high = before[between], after[between]
    filled[between] = known[low] + (known[high] - known[low]) * since[between] / (at[high] - at[low])
    return filled, missing, starts


def _smooth_batches(batches, window, order):
    for whole in batches:
        for begin in range(0, whole.num_rows, SERIES_AT_ONCE):
            batch = whole.slice(begin, SERIES_AT_ONCE)
            days, readings = batch.column("days"), batch.column("readings")
            begins = np.concatenate([[0], np.cumsum(days.value_lengths().to_numpy())])
            flat = readings.flatten()
            filled, missing, starts = fill_days(
                days.flatten().cast(pa.int32()).to_numpy(), flat.to_numpy(zero_copy_only=False).astype(np.float64),
                flat.is_valid().to_numpy(zero_copy_only=False), begins)
            parameters = [batch.column(p).to_pylist() if isinstance(p, str) else [p] * len(days) for p in (window, order)]
            smooth = np.concatenate([smooth_values(filled[a:b], w, p) for a, b, w, p in zip(starts, starts[1:], *parameters)])
            offsets = pa.array(starts, pa.int32())
            first = days.flatten().take(pa.array(begins[:-1]))
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns(["days", "readings"]).columns, first,
                 pa.ListArray.from_arrays(offsets, pa.array(filled, mask=missing)),
                 pa.ListArray.from_arrays(offsets, pa.array(smooth, pa.float32(), from_pandas=True))],
                [*(n for n in batch.schema.names if n not in ("days", "readings")), "first_date", "values", "smooth"])


def smooth_readings(packed: DataFrame, window, order) -> DataFrame:
    """Fill and smooth each row's series, given as arrays `days` and `readings` in date order.

    Both are replaced by `first_date` and, with one element for each calendar day
    from then on, `values` (array<double>) and `smooth` (array<float>).  `window` and
    `order` are ints, or names of int columns for per-row parameters; parameters are
    checked before any job runs when given as ints.
    """
    if isinstance(window, int) and isinstance(order, int):
        check_parameters(window, order)
    schema = T.StructType([f for f in packed.schema.fields if f.name not in ("days", "readings")] + [
        T.StructField("first_date", T.DateType()), T.StructField("values", T.ArrayType(T.DoubleType())),
        T.StructField("smooth", T.ArrayType(T.FloatType()))])
    return packed.mapInArrow(lambda it: _smooth_batches(it, window, order), schema)
