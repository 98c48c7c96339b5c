"""15-minute readings: de-duplication, union of sources and daily aggregation.

Readings are the largest input (series x 96 per day). Every operator here is an
aggregation keyed at least by ``series_id`` and the interval or day, never a window
over a whole series, so a task holds at most one day of one series per key and
Spark can combine partial aggregates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltcast.functions.columns import null_if_nan

# Length of one reading interval in hours; energy = sum(MW) * STEP_HOURS / 1000 GWh.
STEP_HOURS = 0.25
# Readings needed for a day to count as complete.
MIN_READINGS = 90


def _current_readings(readings: DataFrame) -> DataFrame:
    """The current reading of every (series_id, ds), with its local ``day`` kept.

    Rows are shuffled once by (series_id, day) and ranked within each interval by
    arrival, then value presence, then value (then area, for a total order). A day of
    one series holds about a hundred rows, so no partition can be skewed by a hot
    series or area, and the daily aggregation that follows reuses this partitioning
    without a second shuffle. Ranking needs one sort; a max over a struct would be
    a sort-based aggregation that sorts the whole feed before and after the shuffle,
    to save only the few duplicate rows.
    """
    rows = readings.select("series_id", "ds", "area", null_if_nan("y").alias("y"), "received_at",
                           F.to_date("ds").alias("day"))
    return _newest_versions(rows.repartition("series_id", "day"))


def _newest_versions(rows: DataFrame) -> DataFrame:
    """The current one of each interval's readings; ``rows`` are dealt out by series and ``day``."""
    interval = ["series_id", "day", "ds"]
    rank = Window.partitionBy(*interval).orderBy(
        F.col("received_at").desc(), F.col("y").isNotNull().desc(), F.col("y").desc(),
        F.col("area").desc())
    return (rows.withColumn("_rank", F.row_number().over(rank))
            .withColumn("n_versions", F.count(F.lit(1)).over(Window.partitionBy(*interval)))
            .where(F.col("_rank") == 1).drop("_rank"))


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """One current reading per (series_id, ds).

    The kept row is the one received last; on equal arrival the larger ``y`` wins and
    a null ``y`` loses to any number. A correction therefore replaces the earlier
    value even when the correction itself is null. ``n_versions`` counts input rows.
    """
    return _current_readings(readings).select("series_id", "ds", "area", "y", "received_at",
                                              "n_versions")


def _measures(step_hours: float) -> list[Column]:
    return [F.avg("y").alias("y"), (F.sum("y") * step_hours / 1000.0).alias("total_gwh"), F.count("y").alias("n_readings")]


def resample_daily(readings: DataFrame, keys=("series_id",), min_count: int = MIN_READINGS,
                   step_hours: float = STEP_HOURS, day: str | None = None) -> DataFrame:
    """Aggregate non-null readings to local days and keep complete days.

    ``y`` is the mean MW, ``total_gwh`` the energy sum * step / 1000 (not scaled up for
    missing readings), ``n_readings`` the count; days with fewer than ``min_count``
    readings are dropped (clock-change days with 92 or 100 readings pass). ``day``
    names an existing day column to group by (so an existing partitioning by it is
    reused); by default the day is taken from ``ds``.
    """
    keys = list(keys)
    day_col = F.col(day).alias("ds") if day else F.to_date("ds").alias("ds")
    return (readings.where(F.col("y").isNotNull() & ~F.isnan("y"))
            .groupBy(*keys, day_col)
            .agg(*_measures(step_hours))
            .where(F.col("n_readings") >= min_count))


def daily_load_from_readings(readings: DataFrame, min_count: int = MIN_READINGS) -> DataFrame:
    """The meter feed as complete daily load: dedupe, then aggregate to local days."""
    return resample_daily(_current_readings(readings), min_count=min_count, day="day").select(
        "series_id", "ds", "y", "total_gwh", "n_readings")


def days_of(readings: DataFrame, keys: DataFrame, min_count: int = MIN_READINGS) -> DataFrame:
    """Daily load of the days in ``keys`` (series_id, day), from all ``readings`` of them.

    A day with fewer than ``min_count`` readings has null measures. ``newest`` is the day's latest
    received reading. The join deals the readings out by series and day, once for the ranking and
    the aggregation too, however many days there are.
    """
    rows = readings.select("series_id", "ds", "area", null_if_nan("y").alias("y"), "received_at",
                           F.to_date("ds").alias("day"))
    wanted = rows.join(keys.select("series_id", "day").hint("shuffle_hash"), ["series_id", "day"], "left_semi")
    return _days(_newest_versions(wanted), min_count)


def all_days(readings: DataFrame, min_count: int = MIN_READINGS) -> DataFrame:
    """Every day of the feed in the form of ``days_of``."""
    return _days(_current_readings(readings), min_count)


def _days(current: DataFrame, min_count: int) -> DataFrame:
    newest = F.max(F.struct("received_at", F.col("ds").alias("at"), "area")).alias("newest")
    measures = ["y", "total_gwh", "n_readings"]
    complete = F.col("n_readings") >= min_count
    return (current.groupBy("series_id", "day").agg(*_measures(STEP_HOURS), newest)
            .select("series_id", F.col("day").alias("ds"), *[F.when(complete, F.col(c)).alias(c) for c in measures],
                    "newest"))


def series_areas(readings: DataFrame) -> DataFrame:
    """Area of each series in the feed: that of its latest received row."""
    return (readings.groupBy("series_id")
            .agg(F.max_by("area", F.struct("received_at", "ds")).alias("area")))


def combine_readings(*sources: DataFrame) -> DataFrame:
    """Union of (series_id, ds, y, source) readings; null readings dropped, duplicates kept."""
    out = None
    for s in sources:
        s = s.select("series_id", "ds", "y", "source")
        out = s if out is None else out.unionByName(s)
    return out.where(F.col("y").isNotNull() & ~F.isnan("y"))


def _skipped_hours(years: Column) -> Column:
    """Starts of the hours that the clock change skips: 02:00 on the last Sunday of March."""
    def start(year: Column) -> Column:
        last_day = F.make_date(year, F.lit(3), F.lit(31))
        sunday = F.date_sub(last_day, F.dayofweek(last_day) - 1)
        return sunday.cast("timestamp_ntz") + F.expr("INTERVAL 2 HOURS")
    return F.transform(years, start)


def outages(readings: DataFrame, daily: DataFrame) -> DataFrame:
    """Longest unbroken stretches of unfilled quarter hours per series.

    ``readings`` holds one row per series and interval, ``daily`` the complete days. Gaps are found
    between neighbouring readings, so the quarter hours themselves are never listed. ``ongoing``
    marks an outage that lasts to the feed's end, ``days_lost`` counts its days without a daily row.
    """
    quarter = F.expr("INTERVAL 15 MINUTES")
    slot = F.col("ds") - F.make_dt_interval(mins=F.minute("ds") % 15, secs=F.extract(F.lit("SECOND"), "ds"))
    filled = readings.where(F.col("y").isNotNull()).select("series_id", slot.alias("slot"))
    hour = F.expr("INTERVAL 1 HOUR")
    own_year = _skipped_hours(F.array(F.year("slot")))[0]
    filled = filled.where(~((F.col("slot") >= own_year) & (F.col("slot") < own_year + hour))).distinct()
    end = filled.select(F.max("slot") + quarter).scalar()
    after = F.lead("slot").over(Window.partitionBy("series_id").orderBy("slot"))
    gaps = (filled.withColumn("next", after)
            .select("series_id", (F.col("slot") + quarter).alias("first"), F.coalesce("next", end).alias("next"),
                    F.col("next").isNull().alias("ongoing"))
            .where("first < next"))
    skipped = F.filter(_skipped_hours(F.sequence(F.year("first"), F.year("next"))),
                       lambda s: (s >= F.col("first")) & (s < F.col("next")))
    # An outage neither starts nor ends in a skipped hour.
    first = F.when(F.exists("skipped", lambda s: s == F.col("first")), F.col("first") + hour).otherwise(F.col("first"))
    last = F.when(F.exists("skipped", lambda s: s + hour == F.col("next")), F.col("next") - hour).otherwise(F.col("next"))
    slots = F.timestamp_diff("MINUTE", F.col("first"), F.col("next")) / 15 - 4 * F.size("skipped")
    found = (gaps.withColumn("skipped", skipped).where(slots > 0)
             .select("series_id", first.alias("first_slot"), (last - quarter).alias("last_slot"),
                     slots.cast("long").alias("n_slots"), "ongoing"))
    days = found.select("series_id", "first_slot", F.explode(F.sequence(
        F.to_date("first_slot"), F.to_date("last_slot"))).alias("ds"))
    lost = (days.join(daily.select("series_id", "ds"), ["series_id", "ds"], "left_anti")
            .groupBy("series_id", "first_slot").agg(F.count(F.lit(1)).alias("days_lost")))
    return (found.join(lost, ["series_id", "first_slot"], "left")
            .withColumn("days_lost", F.coalesce("days_lost", F.lit(0)).cast("long")))
