"""Daily series per location: resample, interpolate, smooth, and per-curve summaries.

A location's season is one series.  Its readings are packed into one row, then
filled and smoothed there; rows for single days are made last, where a job asks
for them.  A series holds at most one value per calendar day, so these rows stay
small however much data there is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phenoflow.functions import savgol

SERIES_KEYS = ["season", "location_no"]
LOCATION_COLUMNS = ["location_id", "lat", "lon", "grid_row", "grid_col"]


def _anchor(date: Column, value: Column) -> Column:
    return F.when(value.isNotNull(), F.struct(date.alias("d"), value.alias("v")))


def daily_rows(observations: DataFrame, keys: list[str] = SERIES_KEYS,
               carry: list[str] | None = None) -> DataFrame:
    """One row per calendar day of each series, with `reading` and interpolated `value`.

    Each observation row expands to the days up to the next observation.  The
    previous anchor (last non-null reading up to this row) and next anchor
    (first non-null reading after it) come from running windows in both
    directions, so no frame is recomputed per row.
    """
    carry = carry or []
    asc = Window.partitionBy(*keys).orderBy("obs_date")
    desc = Window.partitionBy(*keys).orderBy(F.col("obs_date").desc())
    anchor = _anchor(F.col("obs_date"), F.col("value"))
    staged = observations.select(
        *keys, *carry, "obs_date", "value",
        F.lead("obs_date").over(asc).alias("_next_date"),
        F.last(anchor, ignorenulls=True).over(asc.rowsBetween(Window.unboundedPreceding, 0)).alias("_pa"),
        F.last(anchor, ignorenulls=True).over(
            desc.rowsBetween(Window.unboundedPreceding, -1)).alias("_na"),
    )
    last_day = F.coalesce(F.date_sub(F.col("_next_date"), 1), F.col("obs_date"))
    day = F.col("_day")
    pa, na = F.col("_pa"), F.col("_na")
    span = F.datediff(na["d"], pa["d"])
    interpolated = pa["v"] + (na["v"] - pa["v"]) * F.datediff(day, pa["d"]).cast("double") / span.cast("double")
    value = (
        F.when((day == F.col("obs_date")) & F.col("value").isNotNull(), F.col("value"))
        .when(pa.isNull(), F.lit(None).cast("double"))
        .when(na.isNull(), pa["v"])
        .otherwise(interpolated)
    )
    return (
        staged.withColumn("_day", F.explode(F.sequence(F.col("obs_date"), last_day)))
        .select(
            *keys, *carry,
            day.alias("obs_date"),
            F.when(day == F.col("obs_date"), F.col("value")).alias("reading"),
            value.alias("value"),
        )
    )


def resample_daily(observations: DataFrame) -> DataFrame:
    """One row per calendar day from each location's first to last date in its season."""
    carry = ["location_id", "grid_row", "grid_col"]
    return daily_rows(observations, carry=carry).select(
        "season", "location_no", *carry, "obs_date", "reading")


def interpolate_linear(observations: DataFrame) -> DataFrame:
    """Daily values filled linearly between readings; leading gaps stay null."""
    return daily_rows(observations).select("season", "location_no", "obs_date", "value")


def packed_series(observations: DataFrame, keys: list[str] = SERIES_KEYS, carry: list[str] | None = None) -> DataFrame:
    """The readings of every series as one row: its keys, `days` and `readings`, in date order.

    Only readings are shuffled, once; days between them are filled in later.
    `carry` columns follow from the keys.
    """
    return observations.groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in carry or []],
        F.sort_array(F.collect_list(F.struct("obs_date", "value"))).alias("_pts"),
    ).select(*keys, *(carry or []), F.col("_pts")["obs_date"].alias("days"), F.col("_pts")["value"].alias("readings"))


def smoothed_series(observations: DataFrame, window, order,
                    keys: list[str] = SERIES_KEYS, carry: list[str] | None = None) -> DataFrame:
    """Resample, interpolate and Savitzky-Golay smooth every series of `observations`, one row each.

    A row has `first_date` and, for each day from then on, an element of `values`
    and `smooth`, so it stays a few kilobytes whatever the data size.  `window` and
    `order` are ints, or column names when each row carries its own parameters (then
    they must be among `keys`).
    """
    return savgol.smooth_readings(packed_series(observations, keys, carry), window, order)


def season_series(observations: DataFrame, settings: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The series of `smoothed_series` for each of a few `settings` (season, window_size, poly_order).

    Readings are packed once for all settings of their season.
    """
    chosen = F.broadcast(settings.select("season", "window_size", "poly_order").distinct())
    packed = packed_series(observations.join(F.broadcast(settings.select("season").distinct()), "season", "left_semi"), carry=carry)
    return savgol.smooth_readings(packed.join(chosen, "season"), "window_size", "poly_order")


def unpack_smoothed(arrays: DataFrame, keys: list[str], carry: list[str] | None = None) -> DataFrame:
    """Back to one row per day: obs_date, value and value_smooth."""
    carry = carry or []
    zipped = F.arrays_zip(F.col("values").alias("value"), F.col("smooth").alias("value_smooth"))
    return arrays.select(*keys, *carry, "first_date", F.posexplode(zipped).alias("_i", "_z")).select(
        *keys, *carry,
        F.date_add(F.col("first_date"), F.col("_i")).alias("obs_date"),
        F.col("_z")["value"].alias("value"),
        F.col("_z")["value_smooth"].alias("value_smooth"),
    )


def smooth_observations(observations: DataFrame, window, order,
                        keys: list[str] = SERIES_KEYS, carry: list[str] | None = None) -> DataFrame:
    """The series of `smoothed_series`, one row per day."""
    return unpack_smoothed(smoothed_series(observations, window, order, keys, carry), keys, carry)


def savgol_smooth(observations: DataFrame, window: int = 31, order: int = 2) -> DataFrame:
    """Smoothed daily series: season, location_no, obs_date, value, value_smooth."""
    savgol.check_parameters(window, order)
    return smooth_observations(observations, window, order).select(
        "season", "location_no", "obs_date", "value", "value_smooth")


SMOOTHED_COLUMNS = [
    "season", "location_no", "location_id", "lat", "lon", "grid_row", "grid_col",
    "obs_date", "value", "value_smooth",
]


def season_curves(observations: DataFrame, season: str, window: int = 31, order: int = 2) -> DataFrame:
    """The season's daily, gap-filled, smoothed series with location attributes, one row each."""
    savgol.check_parameters(window, order)
    season_obs = observations.where(F.col("season") == F.lit(season))
    return smoothed_series(season_obs, window, order, carry=LOCATION_COLUMNS)


def smooth_season(observations: DataFrame, season: str, window: int = 31, order: int = 2) -> DataFrame:
    """The series of `season_curves`, one row per day."""
    return unpack_smoothed(season_curves(observations, season, window, order), SERIES_KEYS, LOCATION_COLUMNS).select(*SMOOTHED_COLUMNS)


def smoothed_summary(curves: DataFrame, season: str) -> DataFrame:
    """One row: locations, distinct days, rows, smoothed rows and date range of a season's `season_curves`.

    Series with the same first day and length are counted together before they are
    unfolded into days; each counts as a location on its first day.
    """
    alike = curves.groupBy("first_date", F.size("smooth").alias("_days")).agg(
        F.count(F.lit(1)).alias("_series"), F.sum(F.size(F.array_compact("smooth"))).alias("_smoothed"))
    starts = F.col("_day") == F.col("first_date")
    days = alike.withColumn("_day", F.explode(F.sequence("first_date", F.date_add("first_date", F.col("_days") - 1)))).groupBy("_day").agg(
        F.sum("_series").alias("_rows"), F.sum(F.when(starts, F.col("_series"))).alias("_locations"),
        F.sum(F.when(starts, F.col("_smoothed"))).alias("_smoothed"))
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("long")
    return days.agg(
        total("_locations").alias("n_locations"), F.count(F.lit(1)).alias("n_days"), total("_rows").alias("n_rows"),
        total("_smoothed").alias("n_smoothed"), F.min("_day").alias("first_date"), F.max("_day").alias("last_date"),
    ).select(F.lit(season).alias("season"), "*")


def series_lookup(smoothed: DataFrame, location_id: str) -> DataFrame:
    """One location's daily and smoothed curve, in date order."""
    return smoothed.where(F.col("location_id") == F.lit(location_id)).orderBy("obs_date")


def location_peaks(curves: DataFrame) -> DataFrame:
    """Per location of `season_curves`: peak value and its earliest date, minimum, amplitude, daily rows."""
    peak, low = F.array_max("smooth"), F.array_min("smooth").cast("double")
    at = F.array_position("smooth", F.col("_peak")) - 1
    return curves.withColumn("_peak", peak).where(F.col("_peak").isNotNull()).select(
        "season", "location_no", "location_id",
        F.col("_peak").cast("double").alias("peak_value"),
        F.date_add("first_date", at.cast("int")).alias("peak_date"),
        low.alias("min_value"),
        (F.col("_peak").cast("double") - low).alias("amplitude"),
        F.size("smooth").cast("long").alias("n_days"),
    )


def season_shift(peaks_1: DataFrame, peaks_2: DataFrame) -> DataFrame:
    """Peak date and height change per location between two seasons."""
    a = peaks_1.select("location_no", "location_id", F.col("peak_date").alias("peak_date_1"),
                       F.col("peak_value").alias("peak_value_1"))
    b = peaks_2.select("location_no", F.col("peak_date").alias("peak_date_2"),
                       F.col("peak_value").alias("peak_value_2"))
    return a.join(b, "location_no").select(
        "location_no", "location_id", "peak_date_1", "peak_date_2",
        (F.dayofyear("peak_date_2") - F.dayofyear("peak_date_1")).cast("int").alias("shift_days"),
        "peak_value_1", "peak_value_2",
        (F.col("peak_value_2") - F.col("peak_value_1")).alias("peak_change"),
    )
