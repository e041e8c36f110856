"""Aggregate expressions with explicit null rules.

Spark aggregates skip nulls. Several reports need *strict* aggregates instead: one missing input
makes the result missing, so that a partly forecast week never reports a silently low total.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_present(value: str | Column) -> Column:
    """True when no row of the group has a null value."""
    return F.count(_col(value)) == F.count(F.lit(1))


def strict(agg: Column, value: str | Column) -> Column:
    """``agg`` when every row of the group has a value, otherwise null."""
    return F.when(all_present(value), agg)


def strict_sum(value: str | Column) -> Column:
    return strict(F.sum(_col(value)), value)


def strict_avg(value: str | Column) -> Column:
    return strict(F.avg(_col(value)), value)


def strict_max(value: str | Column) -> Column:
    return strict(F.max(_col(value)), value)


def strict_min(value: str | Column) -> Column:
    return strict(F.min(_col(value)), value)


def mean_of_sums(total: str | Column, count: str | Column) -> Column:
    """Mean from partial sums and counts of non-null values; null when the count is 0."""
    return F.when(F.sum(_col(count)) > 0, F.sum(_col(total)) / F.sum(_col(count)))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; null when den is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
