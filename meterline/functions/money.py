"""Exact sums and means of two-decimal amounts.

A floating-point ``round(avg(x), 2)`` is not repeatable at half-cent ties: the
answer depends on the order in which partitions are summed. Summing whole
cents as 64-bit integers is exact and order-free, so the rounded mean is the
same on one core or a thousand executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(value: str | Column, scale: int = 2) -> Column:
    """The amount as an integer count of its smallest unit (NULL for NULL,
    NaN or infinity)."""
    value = F.col(value) if isinstance(value, str) else value
    return F.round(value * F.lit(10**scale)).try_cast("bigint")


def sum_parts(value: str | Column, prefix: str, scale: int = 2) -> list[Column]:
    """Aggregate parts of an exact mean: the summed units and the number of
    non-NULL values. Both merge exactly in partial aggregation."""
    units = cents(value, scale)
    return [F.sum(units).alias(f"{prefix}__sum"), F.count(units).alias(f"{prefix}__n")]


def exact_sum(prefix: str, scale: int = 2) -> Column:
    """The summed units as a double with ``scale`` decimals."""
    return (F.col(f"{prefix}__sum") / F.lit(float(10**scale))).cast("double")


def exact_mean(prefix: str, scale: int = 2) -> Column:
    """The mean rounded half away from zero to ``scale`` decimals, from exact
    integer parts: sign(s) * floor((2|s| + n) / 2n) units. NULL when n is 0."""
    s = f"`{prefix}__sum`"
    n = f"`{prefix}__n`"
    units = F.expr(f"CAST(sign({s}) AS BIGINT) * ((2 * abs({s}) + {n}) div (2 * {n}))")
    return F.when(F.col(f"{prefix}__n") > 0, units / F.lit(float(10**scale))).cast("double")


def half_up_ratio(numerator: str, denominator: str, places: int) -> Column:
    """Ratio of two non-negative exact integer columns, rounded half up to
    ``places`` decimals with integer division on 38-digit decimals, so no
    intermediate rounding happens. NULL when the denominator is 0 or NULL."""
    num = f"CAST(`{numerator}` AS DECIMAL(38,0))"
    den = f"CAST(`{denominator}` AS DECIMAL(38,0))"
    units = F.expr(f"(2 * {num} * {10**places} + {den}) div (2 * {den})")
    return F.when(F.col(denominator) != 0, units / F.lit(float(10**places))).cast("double")
