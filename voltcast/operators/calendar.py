"""Calendars: school holiday share, calendar coverage and public holidays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.functions.columns import as_date
from voltcast.functions.columns import round_half_even


def holiday_share_by_day(periods: DataFrame) -> DataFrame:
    """Sum of the weights of all periods containing each day, for days in some period.

    Both period ends are inclusive and overlapping periods add up. The sum is rounded
    to 4 decimals, half to even. A period spans at most a few weeks, so the exploded
    calendar stays small and is a broadcast candidate for the joins that use it.
    """
    days = periods.select(F.explode(F.sequence("period_start", "period_end")).alias("ds"),
                          "weight")
    return days.groupBy("ds").agg(round_half_even(F.sum("weight"), 4).alias("pct_vac"))


def date_range(spark: SparkSession, start, end, col: str = "ds") -> DataFrame:
    """One row per day of [start, end]."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(as_date(start)), F.lit(as_date(end)))).alias(col))


def school_holiday_share(spark: SparkSession, periods: DataFrame, start, end) -> DataFrame:
    """Share of pupils on holiday for every day of [start, end]; 0 outside all periods."""
    return (date_range(spark, start, end).join(holiday_share_by_day(periods), "ds", "left")
            .select("ds", F.coalesce("pct_vac", F.lit(0.0)).alias("pct_vac")))


def attach_holiday_share(df: DataFrame, periods: DataFrame, col: str = "pct_vac") -> DataFrame:
    """Add the holiday share of each row's ds (0 beyond the calendar)."""
    share = holiday_share_by_day(periods).withColumnRenamed("pct_vac", "_day_share")
    return (df.join(share, "ds", "left")
            .withColumn(col, F.coalesce("_day_share", F.lit(0.0))).drop("_day_share"))


def calendar_coverage(last_days: DataFrame, periods: DataFrame, horizon: int = 30) -> DataFrame:
    """Flag series whose horizon runs past the calendar's last day (a warning only).

    ``last_days`` holds one ``(series_id, last_day)`` row per series. The calendar end
    is one value for all series, attached as a scalar subquery.
    """
    end = periods.select(F.max("period_end")).scalar()
    return (last_days.select("series_id", "last_day",
                             F.date_add("last_day", horizon).alias("needed_until"),
                             end.alias("calendar_end"))
            .withColumn("overrun", F.col("needed_until") > F.col("calendar_end")))


def easter_sunday(year) -> F.Column:
    """Gregorian Easter Sunday of a year (anonymous Gregorian computus)."""
    y = F.col(year) if isinstance(year, str) else year
    a = y % 19
    b = F.floor(y / 100)
    c = y % 100
    d = F.floor(b / 4)
    e = b % 4
    f = F.floor((b + 8) / 25)
    g = F.floor((b - f + 1) / 3)
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4)
    k = c % 4
    l_ = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * l_) / 451)
    month = F.floor((h + l_ - 7 * m + 114) / 31)
    day = ((h + l_ - 7 * m + 114) % 31) + 1
    return F.make_date(y.cast("int"), month.cast("int"), day.cast("int"))


# French public holidays: fixed dates (month, day) and offsets from Easter Sunday in days
# (Easter Monday, Ascension Thursday and Whit Monday).
FIXED_HOLIDAYS = (
    ("new_year", 1, 1), ("labour_day", 5, 1), ("victory_1945", 5, 8),
    ("bastille_day", 7, 14), ("assumption", 8, 15), ("all_saints", 11, 1),
    ("armistice_1918", 11, 11), ("christmas", 12, 25))
EASTER_HOLIDAYS = (("easter_monday", 1), ("ascension", 39), ("whit_monday", 50))
HOLIDAY_NAMES = tuple(n for n, _, _ in FIXED_HOLIDAYS) + tuple(n for n, _ in EASTER_HOLIDAYS)


def public_holidays(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """(ds, holiday) for every French public holiday of the years; 11 rows per year."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    entries = [F.struct(F.lit(n).alias("holiday"),
                        F.make_date(F.col("year"), F.lit(m), F.lit(d)).alias("ds"))
               for n, m, d in FIXED_HOLIDAYS]
    entries += [F.struct(F.lit(n).alias("holiday"),
                         F.date_add(easter_sunday("year"), off).alias("ds"))
                for n, off in EASTER_HOLIDAYS]
    return years.select(F.inline(F.array(*entries))).select("ds", "holiday")
