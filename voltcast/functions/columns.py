"""Scalar column expressions: null handling, error measures, dates and zones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest denominator of a percentage error, as numpy's float64 machine epsilon.
EPSILON = 2.220446049250313e-16

# Time zone of the grid's wall clock.
LOCAL_TZ = "Europe/Paris"

# Months of the heating season (October to April) and of the cooling season.
WINTER_MONTHS = (10, 11, 12, 1, 2, 3, 4)
SUMMER_MONTHS = (5, 6, 7, 8, 9)


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(d) -> dt.date:
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def null_if_nan(c) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


def ape(y, yhat) -> Column:
    """Absolute percentage error in %, with the denominator floored at machine epsilon."""
    return 100.0 * F.abs(col(y) - col(yhat)) / F.greatest(F.abs(col(y)), F.lit(EPSILON))


def pct_error(y, yhat) -> Column:
    """100 * |yhat - y| / y; null when y is 0 (the signed denominator of the daily table)."""
    return F.try_divide(100.0 * F.abs(col(yhat) - col(y)), col(y))


def clip_positive(x: Column) -> Column:
    """Negative values become 0 and null stays null (``greatest`` would turn null into 0)."""
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def is_winter(ds) -> Column:
    return F.month(col(ds)).isin(*WINTER_MONTHS)


def is_summer(ds) -> Column:
    return F.month(col(ds)).isin(*SUMMER_MONTHS)


def local_wall_clock(ts, tz: str = LOCAL_TZ) -> Column:
    """An instant shown on a zone's wall clock, as TIMESTAMP_NTZ (any session zone)."""
    return F.convert_timezone(F.current_timezone(), F.lit(tz), col(ts).cast("timestamp_ntz"))


def local_day(ts, tz: str = LOCAL_TZ) -> Column:
    """Calendar day of an instant in a zone."""
    return F.to_date(local_wall_clock(ts, tz))


def utc_offset(day, tz: str = LOCAL_TZ) -> Column:
    """UTC offset of a zone at local midnight of a day, as text like ``+01:00``."""
    midnight = F.to_timestamp_ntz(col(day).cast("string"))
    as_utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), midnight)
    minutes = F.timestamp_diff("MINUTE", as_utc, midnight).cast("int")
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    a = F.abs(minutes)
    return F.format_string("%s%02d:%02d", sign, (a / 60).cast("int"), a % 60)


def instant_on(day, hour: int, tz: str = LOCAL_TZ) -> Column:
    """The instant of a full hour on a zone's wall clock."""
    return F.make_timestamp(F.year(col(day)), F.month(col(day)), F.dayofmonth(col(day)), F.lit(hour), F.lit(0), F.lit(0),
                            F.lit(tz))


def week_monday(ds) -> Column:
    """Monday of the ISO week containing a date."""
    return F.date_trunc("week", col(ds)).cast("date")


def rounded_mean(x, places: int) -> Column:
    """Mean of a double column, summed exactly in DECIMAL(18, 9) and rounded half to even.

    A floating-point sum depends on the order rows arrive in, so a mean rounded
    afterwards could flip at a tie from one run to the next. Nine decimals of each value
    are summed exactly and the decimal mean is rounded, ties to even, so the result does
    not depend on partitioning.
    """
    return F.bround(F.avg(col(x).cast("decimal(18,9)")), places).cast("double")


def _two_product(a: Column, b: float) -> tuple[Column, Column]:
    """a * b as an unevaluated sum hi + lo, exactly (Dekker's product, no fused multiply)."""
    split = 134217729.0
    hi = a * b
    ca = a * split
    a_hi = ca - (ca - a)
    a_lo = a - a_hi
    cb = b * split
    b_hi = cb - (cb - b)
    b_lo = b - b_hi
    lo = ((a_hi * b_hi - hi) + a_hi * b_lo + a_lo * b_hi) + a_lo * b_lo
    return hi, lo


def round_half_even(x, places: int) -> Column:
    """Round the exact binary value of a double to ``places`` decimals, ties to even.

    ``bround`` rounds the shortest decimal text of a double, so 2.675 (stored as
    2.67499999...) would become 2.68; this rounds the stored value as IEEE arithmetic
    defines it, giving 2.67. x * 10^places is formed exactly as hi + lo, and the
    fraction is compared with one half without rounding error.
    """
    x = col(x)
    scale = float(10 ** places)
    a = F.abs(x)
    hi, lo = _two_product(a, scale)
    fl = F.floor(hi).cast("double")
    frac = hi - fl
    up = (frac > 0.5) | ((frac == 0.5) & (lo > 0))
    tie = (frac == 0.5) & (lo == 0)
    odd = F.pmod(fl, F.lit(2.0)) == 1.0
    n = F.when(up | (tie & odd), fl + 1.0).otherwise(fl)
    mag = n / scale
    res = F.when(x < 0, -mag).otherwise(mag)
    return F.when(F.isnan(x) | F.abs(x).isin(float("inf")), x).otherwise(res)
