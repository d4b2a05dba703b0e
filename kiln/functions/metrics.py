"""Numeric and time expressions used by the KPI tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType



def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def round_metric(col: Column, places: int = 2) -> Column:
    """Round half away from zero to ``places`` and return a double.

    Pass an exact decimal (for example ``sum / count`` on decimals) so that
    the value is rounded once, from its exact form.
    """
    return F.round(col, places).cast("double")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, null when the denominator is 0 or null."""
    return F.try_divide(numerator, denominator)


def percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as :func:`rounded_ratio`, null when ``whole`` is 0."""
    return rounded_ratio(part.cast("decimal(18,0)") * F.lit(100).cast("decimal(3,0)"), whole)


def rounded_ratio(total: Column, count: Column) -> Column:
    """``total / count`` rounded half away from zero to 2 places, as a double.

    Whole-number division of the exact decimals rounds once, however large
    ``count`` is. It returns a 64-bit number, so ratios from 10^16 on, where a
    double holds no cents, are divided as decimals. Null for no values.
    """
    n = count.cast("decimal(18,0)")
    doubled = F.abs(total).cast("decimal(32,12)") * F.lit(200).cast("decimal(3,0)") + n
    cents = F.call_function("div", doubled, n * F.lit(2).cast("decimal(1,0)"))
    large = F.abs(total).cast("double") >= F.lit(1e16) * count
    return (
        F.when((count != 0) & large, F.round(total.cast("decimal(38,12)") / n, 2).cast("double"))
        .when(count != 0, F.signum(total.cast("double")) * cents / F.lit(100.0))
    )


def minutes_between(start: Column, end: Column) -> Column:
    """Signed count of minute boundaries from ``start`` to ``end``.

    Each time is truncated to its minute first, so 10:00:59 to 10:01:00 is
    one minute. Null if either side is null. Zoneless timestamps only.
    """

    def minute(time: Column) -> Column:
        micros = F.timestamp_diff("MICROSECOND", _epoch(), time)
        return F.call_function("div", micros - F.pmod(micros, F.lit(60_000_000)), F.lit(60_000_000))

    return minute(end) - minute(start)


def truncate_day(col: Column) -> Column:
    """Midnight of the same day, still without a time zone."""
    return col.cast("date").cast("timestamp_ntz")


def fractional_part(col: Column) -> Column:
    """``x mod 1`` with the sign of the divisor, so -2.5 gives 0.5."""
    return F.pmod(col, F.lit(1))


def no_nan(col: Column, data_type=None) -> Column:
    """Turn NaN into null for floating columns; other types pass through."""
    if data_type is None or isinstance(data_type, (DoubleType, FloatType)):
        return F.nanvl(col, F.lit(None).cast("double"))
    return col
