"""How far the features of new rows lie from those a model was trained on.

A tree model can't say anything about months, sites or temperatures that it never saw. The distance
per feature is the greatest difference between the shares of values up to any x: 0 for equal
distributions, 1 for ones that don't touch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltcast.functions.quantiles import value_range
from voltcast.models.features import FEATURES
from voltcast.sources.schemas import HISTORY, TRAIN

REQUEST = "request"


def value_counts(rows: DataFrame, sources: Sequence[str], features: Sequence[str] = FEATURES) -> DataFrame:
    """``feature, value`` and a column of row counts per source; NaN counts as null."""
    number = lambda name: F.nanvl(F.col(name).cast("double"), F.lit(None).cast("double"))
    stacked = rows.select("source", F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), number(f).alias("value")) for f in features])))
    return stacked.groupBy("feature", "value").agg(*[F.count_if(F.col("source") == s).alias(s) for s in sources])


def feature_drift(
    rows: DataFrame, base: str = TRAIN, others: Sequence[str] = (HISTORY, REQUEST), features: Sequence[str] = FEATURES
) -> DataFrame:
    """Per source in ``others`` and feature, the distance of its values from those of ``base``.

    ``rows`` holds ``source`` and the features. Shares and distances of a source without rows, or
    without values, are null.
    """
    sources = (base, *others)
    counts = value_counts(rows, sources, features)
    # Values are summed up within narrow ranges and the ranges among themselves, so that a feature
    # with very many values isn't sorted in one task.
    known = counts.filter(F.col("value").isNotNull()).withColumn("range", value_range(F.col("value")))
    ranges = known.groupBy("feature", "range").agg(*[F.sum(s).alias(s) for s in sources])
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    ranges = ranges.select(
        "feature", "range",
        *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in sources],
        *[F.sum(s).over(whole).alias(f"{s}_values") for s in sources],
    )
    within = Window.partitionBy("feature", "range").orderBy("value")
    reached = known.select("feature", "range", *[F.sum(s).over(within).alias(s) for s in sources]).join(ranges, ["feature", "range"])

    def upto(s: str) -> Column:
        return F.try_divide(F.col(s) + F.col(f"{s}_before"), F.col(f"{s}_values"))

    distances = reached.groupBy("feature").agg(*[F.max(F.abs(upto(s) - upto(base))).alias(f"{s}_distance") for s in others])
    nulls = [F.sum(F.when(F.col("value").isNull(), F.col(s)).otherwise(0)).alias(f"{s}_nulls") for s in sources]
    totals = counts.groupBy("feature").agg(*[F.sum(s).alias(s) for s in sources], *nulls)
    every = rows.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, features))).alias("feature"))
    joined = every.join(totals, "feature", "left").join(distances, "feature", "left")
    share = lambda s: F.try_divide(F.col(f"{s}_nulls"), F.col(s))
    each = [
        F.struct(
            F.lit(s).alias("source"), F.col("feature"), F.coalesce(s, F.lit(0)).alias("rows"), share(s).alias("null_share"),
            share(base).alias("train_null_share"), F.col(f"{s}_distance").alias("distance"),
        )
        for s in others
    ]
    return joined.select(F.inline(F.array(*each)))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB). ``{features}`` and ``{requests}`` are queries.


def feature_drift_sql(features: str, requests: str) -> str:
    columns = ", ".join(FEATURES)
    stacked = "\nUNION ALL\n".join(
        f"SELECT source, '{f}' AS feature, CASE WHEN NOT isnan(CAST({f} AS DOUBLE)) THEN CAST({f} AS DOUBLE) END AS value FROM every_row" for f in FEATURES
    )
    return f"""
SELECT * FROM (
  WITH every_row AS (
    SELECT source, {columns} FROM ({features}) a UNION ALL SELECT 'request', {columns} FROM ({requests}) b
  ), stacked AS ({stacked}),
  shares AS (
    SELECT source, feature, count(*) AS n, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) AS nulls FROM stacked GROUP BY ALL
  ), points AS (SELECT DISTINCT feature, value FROM stacked WHERE value IS NOT NULL),
  counted AS (SELECT source, feature, value, count(*) AS n FROM stacked WHERE value IS NOT NULL GROUP BY ALL),
  curves AS (
    SELECT s.source, p.feature, p.value,
      sum(coalesce(c.n, 0)) OVER (PARTITION BY s.source, p.feature ORDER BY p.value)
        / nullif(sum(coalesce(c.n, 0)) OVER (PARTITION BY s.source, p.feature), 0) AS upto
    FROM points p CROSS JOIN (VALUES ('train'), ('history'), ('request')) s(source)
    LEFT JOIN counted c ON c.source = s.source AND c.feature = p.feature AND c.value = p.value
  ), distances AS (
    SELECT o.source, o.feature, max(abs(o.upto - t.upto)) AS distance
    FROM curves o JOIN curves t ON t.source = 'train' AND o.feature = t.feature AND o.value = t.value GROUP BY ALL
  ), wanted AS (
    SELECT s.source, f.feature FROM (VALUES ('history'), ('request')) s(source), (SELECT unnest({list(FEATURES)}) AS feature) f
  )
  SELECT w.source, w.feature, coalesce(o.n, 0) AS rows, o.nulls AS null_share, t.nulls AS train_null_share, d.distance
  FROM wanted w LEFT JOIN shares o ON w.source = o.source AND w.feature = o.feature
  LEFT JOIN shares t ON t.source = 'train' AND w.feature = t.feature
  LEFT JOIN distances d ON w.source = d.source AND w.feature = d.feature
) drift
"""
