"""Mix the sources of a corpus to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the corpus over its present share.
A document's number of copies is drawn from the Poisson distribution with that mean, by inverting
the distribution at a uniform number hashed from the document and a seed. The draw needs no state,
so a rerun or a retried task makes the same copies. The copies are then shuffled over the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.common import read_documents, small_or_shuffled, stored

#: One draw has at most this mean; larger means are sums of several draws, which is also Poisson.
MAX_MEAN = 8.0
#: A draw with a mean of 8 exceeds this with a probability below 1e-30.
MAX_COUNT = 64


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None, epochs: float, power: float) -> DataFrame:
    """One row per source: ``_source``, its mean number of copies per document ``rate``.

    ``weights`` gives target shares of the text (any positive scale) by source; sources it doesn't
    name keep their size times ``epochs``. Without weights a source's share is its size to
    ``power``, which lifts small sources when below 1. The mixed corpus has ``epochs`` times the
    characters of the input on average.
    """
    size = F.sum(F.coalesce(F.char_length("text"), F.lit(0))).cast("double")
    sizes = stored(docs.groupBy(F.col("source").alias("_source")).agg(size.alias("size")), "source-sizes")
    if weights is None:
        sizes = sizes.withColumn("target", F.pow("size", F.lit(power)))
    else:
        pairs = [F.lit(x) for k, w in weights.items() for x in (k, float(w))]
        named = F.create_map(*pairs)[F.col("_source")] if pairs else F.lit(None).cast("double")
        sizes = sizes.withColumn("target", named)
    listed = F.col("target").isNotNull()
    targets, chars = sizes.agg(F.sum("target"), F.sum(F.when(listed, F.col("size")))).first()
    if not targets:
        return sizes.select("_source", F.lit(float(epochs)).alias("rate"))
    mean = F.col("target") / F.lit(targets) * F.lit(chars) / F.col("size") * epochs
    rate = F.when(listed & (F.col("size") > 0), mean).otherwise(F.lit(float(epochs)))
    return sizes.select("_source", rate.alias("rate"))


def _distribution(mean: Column) -> Column:
    """P(X <= k) for k from 0 to MAX_COUNT under a Poisson distribution."""
    log_factorials = F.array(*[F.lit(math.lgamma(k + 1)) for k in range(MAX_COUNT + 1)])
    mass = F.transform(log_factorials, lambda f, k: F.when(mean > 0, F.exp(k * F.log(mean) - mean - f)).otherwise((k == 0).cast("double")))
    return F.transform(F.sequence(F.lit(1), F.lit(MAX_COUNT + 1)), lambda k: F.aggregate(F.slice(mass, 1, k), F.lit(0.0), lambda a, x: a + x))


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, epochs: float = 1.0, power: float = 0.7, seed: int = 0
) -> DataFrame:
    """Repeat each row of ``docs`` by its Poisson count and return the copies in random order.

    The result has the columns of ``docs``; a document may appear several times or not at all.
    Equal rows get equal counts. Null sources form a source of their own, null texts count as
    empty, a source without any text keeps the rate ``epochs``. An empty table stays empty.
    """
    rates = repetition_rates(docs, weights, epochs, power)
    draws = F.greatest(F.ceil(F.col("rate") / MAX_MEAN), F.lit(1))
    rates = rates.select("_source", draws.cast("int").alias("_draws"), _distribution(F.col("rate") / draws).alias("_upto"))
    # The rows travel as one column, so that their names can't clash with those used here.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("_hash"))

    def count(draw: Column) -> Column:
        uniform = F.shiftrightunsigned(F.xxhash64("_hash", draw), 11) * F.lit(2.0**-53)
        return F.aggregate("_upto", F.lit(0), lambda n, p: n + (p <= uniform).cast("int"))

    total = F.aggregate(F.sequence(F.lit(1), F.col("_draws")), F.lit(0), lambda n, draw: n + count(draw))
    copies = (
        rows.join(small_or_shuffled(rates), F.col("doc.source").eqNullSafe(F.col("_source")))
        .withColumn("_copies", total)
        .where("_copies > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select("doc", F.xxhash64("_hash", "_copy").alias("_place"))
    )
    return copies.repartition("_place").sortWithinPartitions("_place").select("doc.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder, small sources lifted by the power 0.7, one epoch in total."""
    return mix_sources(read_documents(spark, folder))
