"""Equal-width histograms as a Spark aggregation.

Bins are right-closed like a plotting histogram: a value ``x`` falls in bin
``ceil((x - lo) / width)``, clamped to ``1..bins``; when every value is equal they all fall in
bin 1. Only the per-group ``(lo, hi)`` pair is computed separately; it has one row per group and
is broadcast, so the value rows are never shuffled to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equal_width_histogram(
    df: DataFrame,
    value: str,
    bins: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count non-null ``value`` rows per equal-width bin, per group.

    ``group_cols`` must be low-cardinality labels (such as a window type): the table of group
    bounds has one row per group and is broadcast to every task.

    Returns ``group_cols..., bin int, bin_lo double, bin_hi double, count bigint``, one row per
    bin holding at least one value.
    """
    if bins < 1:
        raise ValueError("bins must be at least 1")
    groups = list(group_cols)
    key = "_histogram_group"
    vals = df.filter(F.col(value).isNotNull()).select(*groups, F.col(value).cast("double").alias(value))
    if not groups:
        vals = vals.withColumn(key, F.lit(0))
        groups_join = [key]
    else:
        groups_join = groups
    bounds = vals.groupBy(*groups_join).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    raw_bin = F.ceil((F.col(value) - F.col("_lo")) / width).cast("int")
    bin_col = F.when(F.col("_hi") == F.col("_lo"), F.lit(1)).otherwise(
        F.least(F.greatest(raw_bin, F.lit(1)), F.lit(bins))
    )
    binned = vals.join(F.broadcast(bounds), groups_join, "inner").select(
        *groups_join, bin_col.alias("bin"), "_lo", "_hi"
    )
    out = binned.groupBy(*groups_join, "bin", "_lo", "_hi").agg(F.count(F.lit(1)).alias("count"))
    w = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    return out.select(
        *groups,
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * w).alias("bin_lo"),
        (F.col("_lo") + F.col("bin") * w).alias("bin_hi"),
        "count",
    )
