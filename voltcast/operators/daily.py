"""Daily series: calendars, gap filling, seasonal-naive benchmark, summaries and upserts.

A daily series holds at most one row per calendar day, so windows partitioned by the
series keys are bounded by the length of the history (a few thousand rows), whatever
the number of series. Every window here is partitioned by the keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def date_slice(df: DataFrame, start=None, end=None, col: str = "ds") -> DataFrame:
    """Inclusive date range; either end may be open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end))
    return df.where(cond)


def restrict_to(df: DataFrame, days: DataFrame, keys=("series_id",)) -> DataFrame:
    """Rows whose (keys, ds) appear in ``days`` (a semi join)."""
    on = _keys(keys) + ["ds"]
    return df.join(days.select(*on).distinct(), on, "left_semi")


def rescale(df: DataFrame, cols: Sequence[str], factor: float) -> DataFrame:
    """Multiply columns by a factor (MW to GW is 1e-3)."""
    return df.withColumns({c: F.col(c) * factor for c in cols})


def fill_calendar(df: DataFrame, keys=("series_id",), col: str = "ds") -> DataFrame:
    """Add a row with null measures for every missing day between each key's first and last day.

    ``is_added`` marks the new rows.
    """
    keys = _keys(keys)
    span = (df.groupBy(*keys).agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
            .select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(col)))
    present = df.withColumn("_present", F.lit(True))
    return (span.join(present, keys + [col], "left")
            .withColumn("is_added", F.col("_present").isNull()).drop("_present"))


def interpolate(df: DataFrame, cols: Sequence[str], keys=("series_id",), order: str = "ds",
                suffix: str = "") -> DataFrame:
    """Linear interpolation by row position between the nearest non-null rows.

    Leading nulls stay null; trailing nulls take the last non-null value. The next
    non-null row is found with a running ``last`` over a descending window, so no
    frame ends at ``unboundedFollowing``.
    """
    keys = _keys(keys)
    asc = Window.partitionBy(*keys).orderBy(F.col(order))
    run_asc = asc.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_desc = (Window.partitionBy(*keys).orderBy(F.col(order).desc())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = df.withColumn("_rn", F.row_number().over(asc))
    for c in cols:
        known = F.col(c).isNotNull()
        out = out.withColumns({
            f"_pp_{c}": F.last(F.when(known, F.col("_rn")), True).over(run_asc),
            f"_pv_{c}": F.last(F.col(c), True).over(run_asc),
            f"_np_{c}": F.last(F.when(known, F.col("_rn")), True).over(run_desc),
            f"_nv_{c}": F.last(F.col(c), True).over(run_desc),
        })
    fills = {}
    for c in cols:
        pp, pv, np_, nv = (F.col(f"_{p}_{c}") for p in ("pp", "pv", "np", "nv"))
        between = pv + (nv - pv) * (F.col("_rn") - pp) / (np_ - pp)
        fills[c + suffix] = F.coalesce(
            F.col(c), F.when(pp.isNotNull() & np_.isNotNull(), between),
            F.when(np_.isNull(), pv))
    out = out.withColumns(fills)
    return out.drop("_rn", *[f"_{p}_{c}" for c in cols for p in ("pp", "pv", "np", "nv")])


def forward_fill(df: DataFrame, cols: Sequence[str], keys=("series_id",),
                 order: str = "ds") -> DataFrame:
    """Carry the last non-null value forward, per column and key."""
    w = (Window.partitionBy(*_keys(keys)).orderBy(order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumns({c: F.last(F.col(c), True).over(w) for c in cols})


def fill_daily_gaps(daily: DataFrame, keys=("series_id",)) -> DataFrame:
    """Every day from first to last per series, with y and total_gwh interpolated."""
    full = fill_calendar(daily.select(*_keys(keys), "ds", "y", "total_gwh"), keys)
    filled = interpolate(full.withColumn("_was_null", F.col("y").isNull()),
                         ["y", "total_gwh"], keys)
    return filled.select(*_keys(keys), "ds", "y", "total_gwh",
                         (F.col("is_added") | F.col("_was_null")).alias("filled"))


def seasonal_naive(daily: DataFrame, horizon: int = 30, lag: int = 364,
                   keys=("series_id",)) -> DataFrame:
    """Seasonal-naive predictions of each series' last ``horizon`` rows.

    Rows are numbered in ds order, null targets included; ``y_naive`` of a test row
    is ``y`` of the row ``lag`` rows earlier. Series with fewer than horizon + lag rows
    give no rows (see ``seasonal_naive_status``).
    """
    keys = _keys(keys)
    w = Window.partitionBy(*keys).orderBy("ds")
    whole = Window.partitionBy(*keys)
    return (daily.withColumns({"_rn": F.row_number().over(w), "_n": F.count(F.lit(1)).over(whole),
                               "y_naive": F.lag("y", lag).over(w)})
            .where((F.col("_n") >= horizon + lag) & (F.col("_rn") > F.col("_n") - horizon))
            .select(*keys, "ds", "y", "y_naive"))


def seasonal_naive_status(daily: DataFrame, horizon: int = 30, lag: int = 364,
                          keys=("series_id",)) -> DataFrame:
    """Per series: 'ok', or 'too_short' when history is shorter than horizon + lag rows."""
    keys = _keys(keys)
    return (daily.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))
            .withColumn("status", F.when(F.col("n_rows") >= horizon + lag, "ok")
                        .otherwise("too_short")))


def tail_split(df: DataFrame, n: int, keys=("series_id",), order: str = "ds") -> DataFrame:
    """Mark the last ``n`` rows of each key as the test set (``is_test``)."""
    w = Window.partitionBy(*_keys(keys)).orderBy(F.col(order).desc())
    return df.withColumn("is_test", F.row_number().over(w) <= n)


def series_summary(daily: DataFrame, keys=("series_id",)) -> DataFrame:
    """Span, level, extremes and holes of each daily series."""
    keys = _keys(keys)
    return (daily.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_days"), F.min("ds").alias("first_day"),
                 F.max("ds").alias("last_day"), F.avg("y").alias("mean_y"),
                 F.min("y").alias("min_y"), F.max("y").alias("max_y"),
                 F.count_if(F.col("y").isNull()).alias("n_null_y"),
                 F.count_distinct("ds").alias("_n_distinct"))
            .withColumn("n_missing_days",
                        (F.datediff("last_day", "first_day") + 1 - F.col("_n_distinct")).cast("long"))
            .drop("_n_distinct"))


def upsert(base: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge by key: every update row, plus every base row whose key has no update.

    ``origin`` is 'update' or 'stored'. Applying the same updates again gives the same
    table, so a retried write is harmless.
    """
    keys = list(keys)
    kept = base.join(updates.select(*keys).distinct(), keys, "left_anti")
    return (updates.withColumn("origin", F.lit("update"))
            .unionByName(kept.withColumn("origin", F.lit("stored")), allowMissingColumns=True))
