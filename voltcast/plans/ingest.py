"""Load ingestion jobs: raw reports and payloads, the meter feed, and the daily store."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcast.functions.columns import as_date, instant_on, null_if_nan, utc_offset
from voltcast.operators.daily import fill_daily_gaps, upsert
from voltcast.operators.readings import (all_days, combine_readings, daily_load_from_readings,
                                         dedupe_readings, outages, resample_daily)
from voltcast.plans.common import REFRESH_HOUR, tables
from voltcast.session import cut_lineage, new_run_path, spread
from voltcast.sources import payloads as pl
from voltcast.sources import reports
from voltcast.sources.store import write_snapshot
from voltcast.sources.versions import START, VersionedTables

# Sources in order of preference, for intervals that arrive more than once.
SOURCES = ("api", "feed", "report")
# Last stored days go to every task up to this many series (some 40 MB), else they are joined.
MAX_BROADCAST_SERIES = 1_000_000


def parse_load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """15-minute readings parsed from the monthly report files."""
    return reports.parse_load_reports(tables(spark, data_dir).load_reports)


def parse_load_payloads(spark: SparkSession, data_dir: str,
                        report_root: str | None = None) -> DataFrame:
    """Realised 15-minute readings flattened from the landed load API payloads.

    Failed fetches (invalid JSON or no short_term) are listed in a snapshot below
    ``report_root``, by default a fresh folder of the run.
    """
    payloads = tables(spark, data_dir).load_payloads
    write_snapshot(pl.load_payload_failures(payloads),
                   report_root or new_run_path(spark, "load_payload_failures"))
    return pl.parse_load_payloads(payloads)


def parse_weather_payloads(spark: SparkSession, data_dir: str,
                           report_root: str | None = None) -> DataFrame:
    """One row per station, run and day from the landed weather forecast payloads.

    Each (station, run_date) whose payload has no daily object is listed in a snapshot
    below ``report_root``, by default a fresh folder of the run.
    """
    payloads = tables(spark, data_dir).weather_payloads
    write_snapshot(pl.weather_payload_failures(payloads),
                   report_root or new_run_path(spark, "weather_payload_failures"))
    return pl.parse_weather_payloads(payloads)


def dedupe_readings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current reading per series and interval of the meter feed."""
    return dedupe_readings(tables(spark, data_dir).load_readings)


def _landed_readings(t) -> dict[str, DataFrame]:
    """Readings of the sources other than the feed."""
    return {"report": reports.parse_load_reports(spread(t.load_reports)),
            "api": pl.parse_load_payloads(spread(t.load_payloads))}


def combine_load_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed, report and API readings in one 15-minute table; duplicates kept."""
    t = tables(spark, data_dir)
    sources = {"feed": dedupe_readings(t.load_readings), **_landed_readings(t)}
    return combine_readings(*[rows.select("series_id", "ds", "y", F.lit(name).alias("source"))
                              for name, rows in sources.items()])


def daily_load_from_readings_job(spark: SparkSession, data_dir: str,
                                 min_count: int = 90) -> DataFrame:
    """Complete local days of the meter feed: mean MW, energy in GWh, reading count."""
    return daily_load_from_readings(tables(spark, data_dir).load_readings, min_count)


def merged_daily_store(t) -> DataFrame:
    """The stored history with the complete days of the feed; the feed is read and ranked once."""
    days = cut_lineage(all_days(t.load_readings))
    updates = days.where("n_readings IS NOT NULL")
    stored = t.daily_load.select("series_id", "area", "ds", "y", "total_gwh")
    merged = upsert(stored, updates.select("series_id", "ds", "y", "total_gwh"),
                    ["series_id", "ds"])
    stored_area = stored.groupBy("series_id").agg(F.max("area").alias("_stored_area"))
    feed_area = days.groupBy("series_id").agg(F.max("newest")["area"].alias("_feed_area"))
    return (merged.drop("area").join(stored_area, "series_id", "left")
            .join(feed_area, "series_id", "left")
            .select("series_id", F.coalesce("_stored_area", "_feed_area").alias("area"),
                    "ds", "y", "total_gwh", "origin"))


def upsert_daily_load(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge the feed's daily aggregates into the stored history; incoming rows win.

    The merged table is written as a new snapshot (under ``store_root``, by default a
    fresh folder below the session's checkpoint folder) and read back from it.
    """
    merged = merged_daily_store(tables(spark, data_dir))
    root = store_root or new_run_path(spark, "daily_store")
    return spark.read.parquet(write_snapshot(merged, root))


def new_readings(t, wanted: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """All sources, one reading per (series_id, ds): api over feed over report, then larger y.

    ``wanted`` picks rows by series and ``ds`` before the shuffle. Of the feed's versions of an
    interval the one received last counts, as in its dedupe; if that is null, so is the feed's reading.

    All rows are shuffled once by (series_id, local day) and sorted once; the local ``day`` is kept
    so the daily aggregation reuses the partitioning. Each row is compared with the one before it in
    its day: a window per interval would hold one or two rows and cost more than the sort.
    """
    sources = {"feed": t.load_readings, **_landed_readings(t)}
    rows = reduce(DataFrame.unionByName, [
        wanted(rows).select("series_id", "ds", null_if_nan("y").alias("y"), F.to_date("ds").alias("day"),
                            (F.col("received_at") if name == "feed" else F.lit(None).cast("timestamp")).alias("_received"),
                            F.lit(SOURCES.index(name)).alias("_source"))
        for name, rows in sources.items()])
    by_day = Window.partitionBy("day", "series_id").orderBy(
        "ds", "_source", F.col("_received").desc(), F.col("y").desc())
    same_interval = F.lag("ds").over(by_day).eqNullSafe(F.col("ds"))
    same_source = F.lag("_source").over(by_day).eqNullSafe(F.col("_source"))
    return (rows.repartition("series_id", "day")
            .withColumn("_older", same_interval & same_source).where(~F.col("_older") & F.col("y").isNotNull())
            .withColumn("_lesser", same_interval).where(~F.col("_lesser"))
            .select("series_id", "ds", "y", "day"))


def last_days(stored: DataFrame) -> DataFrame:
    """Last stored day of each series, as ``_last``."""
    return cut_lineage(stored.groupBy("series_id").agg(F.max("ds").alias("_last")))


def _due(rows: DataFrame, marks: DataFrame, as_of) -> DataFrame:
    """Rows from each series' last stored day on, up to the day before ``as_of``; none of a series stored up to then."""
    yesterday = F.lit(as_date(as_of) - dt.timedelta(days=1))
    day, mark = F.to_date("ds"), F.col("_last")
    behind = mark.isNull() | ((mark < yesterday) & (day >= mark))
    return rows.where(day <= yesterday).join(marks, "series_id", "left").where(behind).drop("_last")


def arrived_days(t, last: DataFrame, as_of) -> DataFrame:
    """Complete days of all sources that a store reaching to ``last`` lacks before ``as_of``.

    They serve every run up to ``as_of`` that keeps this store current, so the readings are parsed
    and aggregated once for all of them.
    """
    marks = F.broadcast(last) if last.count() <= MAX_BROADCAST_SERIES else last
    readings = new_readings(t, lambda rows: _due(rows, marks, as_of))
    return cut_lineage(resample_daily(readings, day="day").select("series_id", "ds", "y", "total_gwh"))


def new_days(arrived: DataFrame, last: DataFrame, as_of) -> DataFrame:
    """The ``arrived`` days that bring a store reaching to ``last`` up to the day before ``as_of``.

    ``status`` is 'stale' for days of a stored series: complete days from its last stored day on.
    A series absent from the store is 'bootstrapped': all its days, gaps filled.
    """
    daily = _due(arrived, last, as_of)
    boot = fill_daily_gaps(daily.join(last, "series_id", "left_anti")).select(
        *arrived.columns, F.lit("bootstrapped").alias("status"))
    known = daily.join(last, "series_id", "left_semi").withColumn("status", F.lit("stale"))
    return known.unionByName(boot)


def refreshed_store(t, as_of) -> DataFrame:
    yesterday = as_date(as_of) - dt.timedelta(days=1)
    stored = t.daily_load.select("series_id", "ds", "y", "total_gwh")
    last = last_days(stored)
    days = new_days(arrived_days(t, last, as_of), last, as_of)
    merged = upsert(stored.where(F.col("ds") <= yesterday), days.where("status = 'stale'").drop("status"),
                    ["series_id", "ds"]).drop("origin")
    status = F.when(F.col("_last") >= yesterday, "fresh").otherwise("stale")
    kept = merged.join(last, "series_id").select("series_id", "ds", "y", "total_gwh",
                                                 status.alias("status"))
    return kept.unionByName(days.where("status = 'bootstrapped'"))


def merge_months(store: VersionedTables, table: str, days: DataFrame) -> list[str]:
    """Upsert ``days`` by series and day into a table kept by month; other months stay as they are.

    ``days`` is read twice. Returns the months written. Writing the same days again gives the same table.
    """
    month = F.date_format("ds", "yyyy-MM")
    days = days.withColumn("month", month)
    touched = [r.month for r in days.select("month").distinct().collect()]
    if not touched:
        return []
    before = store.read(table, touched)
    if before is not None:
        days = upsert(before.withColumn("month", month), days, ["series_id", "ds"]).drop("origin")
    return store.write_by(table, days.repartition("month", "series_id"), "month")


def refresh_daily_store(spark: SparkSession, data_dir: str, as_of="2026-08-02",
                        store_root: str | None = None) -> DataFrame:
    """Bring every series' daily store up to the day before ``as_of``.

    Stored series reaching yesterday are 'fresh' and unchanged; others are 'stale' and
    take complete days from their last stored day on; series missing from the store
    are 'bootstrapped' from all their readings with gaps filled. The store is written
    as a new snapshot, so a rerun after a stop rebuilds the same table.
    """
    store = refreshed_store(tables(spark, data_dir), as_of)
    root = store_root or new_run_path(spark, "refreshed_store")
    return spark.read.parquet(write_snapshot(store, root))


def run_days(first: dt.date, last: dt.date) -> list[dt.date]:
    """Every Monday and Thursday in [first, last]."""
    days = (first + dt.timedelta(days=i) for i in range((last - first).days + 1))
    return [day for day in days if day.weekday() in (0, 3)]


def replay_store_refresh(spark: SparkSession, data_dir: str, last_run="2026-07-30",
                         root: str | None = None) -> DataFrame:
    """What the store's twice-weekly refresh has missed or left outdated.

    Every run writes the days from each series' last stored day through the day before, as far
    as their readings have arrived by then; only the months of these days are rewritten. A run
    that stopped half-way is repeated when the job is called again with the same ``root``.
    ``stored_on`` is the last run that wrote a day, and ``y_now`` what all readings say today.
    """
    t, last_run = tables(spark, data_dir), as_date(last_run)
    store = VersionedTables(spark, root or new_run_path(spark, "store_replay"))
    if store.name is None:
        days = t.daily_load.select("series_id", "ds", "y", F.lit(None).cast("date").alias("stored_on"),
                                   F.date_format("ds", "yyyy-MM").alias("month"))
        store.write_by("store", days.repartition("month"), "month")
        store.commit(START)
    span = t.load_readings.agg(F.min("ds")).first()[0]
    stored = store.read("store")
    marks = t.load_readings.groupBy("series_id").agg(F.min(F.to_date("ds")).alias("_first"))
    if stored is not None:
        marks = marks.join(stored.groupBy("series_id").agg(F.max("ds").alias("_last")), "series_id", "left")
    else:
        marks = marks.withColumn("_last", F.lit(None).cast("date"))
    marks = cut_lineage(marks)
    for run in run_days(span.date(), last_run) if span else []:
        if str(run) <= store.name:
            continue
        # Where all series wait for recent days, only those are read.
        start = marks.agg(F.min(F.coalesce("_last", "_first"))).first()[0]
        day = F.to_date("ds")
        known = (t.load_readings.where((F.col("ds") >= F.lit(start).cast("timestamp_ntz")) & (day < F.lit(run))
                                       & (F.col("received_at") < instant_on(F.lit(run), REFRESH_HOUR)))
                 .join(marks, "series_id").where(F.col("_last").isNull() | (day >= F.col("_last"))))
        days = cut_lineage(daily_load_from_readings(known).select("series_id", "ds", "y", F.lit(run).alias("stored_on")))
        merge_months(store, "store", days)
        newest = days.groupBy("series_id").agg(F.max("ds").alias("_new"))
        marks = cut_lineage(marks.join(newest, "series_id", "left").select(
            "series_id", "_first", F.greatest("_last", "_new").alias("_last")))
        store.commit(str(run))
    now = daily_load_from_readings(t.load_readings).select("series_id", "ds", F.col("y").alias("y_now"))
    written = (store.read("store") if store.parts.get("store") else t.daily_load.limit(0).withColumn(
        "stored_on", F.lit(None).cast("date"))).where("stored_on IS NOT NULL")
    return (written.select("series_id", "ds", "stored_on", F.col("y").alias("y_stored"))
            .join(now, ["series_id", "ds"], "full")
            .where(F.col("stored_on").isNotNull() | (F.col("ds") < F.lit(last_run)))
            .select("series_id", "ds", "stored_on", "y_stored", "y_now"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stretch of quarter hours without a reading, with the days that the daily store lost to it.

    A series is watched from its first reading to the feed's last.
    """
    feed = tables(spark, data_dir).load_readings
    return outages(dedupe_readings(feed), daily_load_from_readings(feed))


def backfill_ranges(spark: SparkSession, data_dir: str, end="2026-08-01", start="2023-01-01",
                    chunk_days: int = 180) -> DataFrame:
    """Date chunks each stored series must fetch after its high-water mark, with local bounds."""
    end = as_date(end)
    stored = tables(spark, data_dir).daily_load
    first = (stored.groupBy("series_id").agg(F.date_add(F.max("ds"), 1).alias("_first"))
             .where(F.col("_first") <= F.lit(end)))
    n_chunks = F.floor(F.datediff(F.lit(end), "_first") / chunk_days).cast("int")
    chunks = first.select("series_id", "_first",
                          F.explode(F.sequence(F.lit(0), n_chunks)).alias("_k"))
    cs = F.date_add("_first", F.col("_k") * chunk_days)
    ce = F.least(F.date_add("_first", (F.col("_k") + 1) * chunk_days - 1), F.lit(end))
    return (chunks.select("series_id", (F.col("_k") + 1).cast("int").alias("chunk_no"),
                          cs.alias("chunk_start"), ce.alias("chunk_end"))
            .withColumns({
                "chunk_start_local": F.concat(F.date_format("chunk_start", "yyyy-MM-dd"),
                                              F.lit("T00:00:00"), utc_offset("chunk_start")),
                "chunk_end_local": F.concat(F.date_format("chunk_end", "yyyy-MM-dd"),
                                            F.lit("T23:59:59"), utc_offset("chunk_end"))}))
