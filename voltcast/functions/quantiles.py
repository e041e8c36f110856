"""Exact order statistics per group, for groups of any size.

Sorting a group to find its median would put the largest group in one task. Here values are first
counted in narrow ranges (combined before the shuffle), and only those in the one range that holds the
wanted position are then looked at. A range spans some 1/64 of its value, so even a group holding most
of the data leaves little to sort.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_E = 4096
# Ranges that are counted together at first.
RANGES_AT_ONCE = 64
# Shifts the ranges of positive doubles above 0; the logarithm of the smallest one is -745.
RANGE_OFFSET = 1 << 22


def value_range(value: Column) -> Column:
    """Number of the range that ``value`` lies in; larger values never have a smaller number."""
    # Infinity joins the range of the largest numbers.
    size = F.floor(F.least(F.log(F.abs(value)), F.lit(709.0)) * RANGES_PER_E) + RANGE_OFFSET
    return F.when(value == 0, F.lit(0).cast("long")).otherwise(F.signum(value).cast("long") * size)


def middle(n: Column) -> Column:
    """Position of the median, the lower one of two."""
    return F.ceil(n / 2)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, positions: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Per group, ``n`` (its non-null, non-NaN values) and for each name the value at a position.

    ``positions`` maps a name to a function of ``n`` that gives the position, counted from 1 in
    ascending order. Null keys form a group. Groups without a value don't appear.
    """
    keys = list(keys)
    v = F.col(value).cast("double")
    values = df.filter(v.isNotNull() & ~F.isnan(v)).select(
        *keys, F.floor(value_range(v) / RANGES_AT_ONCE).alias("_range"), v.alias("_value")
    )
    ranges = values.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*keys)
    placed = ranges.withColumn("_upto", F.sum("_n").over(group.orderBy("_range"))).withColumn("n", F.sum("_n").over(group))
    wanted = F.array(*[F.struct(F.lit(k).alias("_name"), p(F.col("n")).cast("long").alias("_at")) for k, p in positions.items()])
    holding = (
        placed.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_range").alias("_own"), "n", "_upto", "_n", F.inline(wanted))
        .filter(F.col("_at").between(F.col("_upto") - F.col("_n") + 1, F.col("_upto")))
        .select(*[f"_{k}" for k in keys], "_own", "n", "_name", "_at", (F.col("_upto") - F.col("_n")).alias("_before"))
    )
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], F.col("_range") == F.col("_own"))
    counts = values.join(holding, same).groupBy(*keys, "_name", "_value", "n", "_at", "_before").agg(F.count(F.lit(1)).alias("_n"))
    within = Window.partitionBy(*keys, "_name").orderBy("_value")
    reached = counts.withColumn("_reached", F.col("_before") + F.sum("_n").over(within))
    return reached.filter(F.col("_reached") >= F.col("_at")).groupBy(*keys).agg(
        F.max("n").alias("n"), *[F.min(F.when(F.col("_name") == k, F.col("_value"))).alias(k) for k in positions]
    )
