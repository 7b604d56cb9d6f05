"""Column expressions used by the reporting marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column, last: str | Column) -> Column:
    """First and last name joined by one space, skipping NULL parts."""
    return F.concat_ws(" ", _col(first), _col(last))


def money_sum(c: str | Column) -> Column:
    """Exact sum of a money column as decimal(18,2)."""
    return F.sum(_col(c)).cast("decimal(18,2)")


def unit_sum(c: str | Column) -> Column:
    """Exact sum of an integer column as bigint."""
    return F.sum(_col(c)).cast("bigint")


def money_avg(c: str | Column) -> Column:
    """Mean of a decimal money column: exact mean rounded half up to 6 places, then to 2.

    This is Spark's own decimal average (scale + 4) cast to two places.
    """
    return F.avg(_col(c)).cast("decimal(18,2)")


def exact_mean_2dp(total: Column, count: Column) -> Column:
    """Exact mean total/count of integers rounded half away from zero to 2 places.

    Integer arithmetic only: round(100 * total / count) = (200*|total| + count) div (2*count),
    with the sign restored, so no binary floating point is involved.
    """
    t = total.cast("decimal(38,0)")
    n = count.cast("decimal(38,0)")
    a = F.lit(200) * F.abs(t) + n
    b = F.lit(2) * n
    # (a - a mod b) / b divides exactly, so the decimal quotient carries no rounding.
    hundredths = ((a - (a % b)) / b).cast("decimal(38,0)")
    signed = F.when(t < 0, -hundredths).otherwise(hundredths)
    return F.when(n > 0, (signed.cast("decimal(38,0)") / F.lit(100)).cast("decimal(18,2)"))


def int_avg(c: str | Column) -> tuple[Column, Column]:
    """Aggregates whose ratio gives the exact integer mean (see exact_mean_2dp)."""
    return F.sum(_col(c).cast("bigint")), F.count(_col(c))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson correlation: population covariance over the product of population deviations.

    NULL, never NaN or an error, when there are no points or a deviation is zero.
    """
    xc, yc = _col(x).cast("double"), _col(y).cast("double")
    both = xc.isNotNull() & yc.isNotNull()
    xs, ys = F.when(both, xc), F.when(both, yc)
    return F.try_divide(F.covar_pop(xs, ys), F.stddev_pop(xs) * F.stddev_pop(ys))
