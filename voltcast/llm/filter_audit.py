"""How text filters overlap: what each removes first, again or alone, in every order of applying them.

Each document gets a mask of the filters that it fails. All counts for all orders follow from the
number of documents per mask, so the texts are read twice at most, whatever the number of orders.

Copies are found without moving the texts that have none. A counting Bloom filter over all texts,
built per task and merged by segment, clears every text that stands alone for certain; only texts
that may have a copy are grouped by their full wording to find the smallest doc_id of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.common import read_documents, small_or_shuffled, stored
from voltcast.llm.line_frequency import words

#: The filters, in the bit order of a mask: too short, repetitive, shouting, symbols, copy of a smaller doc_id.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
#: Counters per segment of the Bloom filter, and texts that a segment is meant for.
CELLS = 1 << 16
SEGMENT_TEXTS = CELLS // 16
#: Most segments, 8 KB each once merged. Beyond 33 million texts they only clear fewer texts.
SEGMENTS = 8192
#: Texts that a task counts before it sends its counters on.
COUNTED_ROWS = 1 << 20


def text_mask(text: Column) -> Column:
    """Filters A to D that a text fails, as bits."""
    sizes = lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct"))
    counted = F.transform(F.array(words(text)), sizes)[0]

    def fails(n: Column) -> Column:
        capitals = F.regexp_count(text, F.lit("[A-Z]"))
        failed = (
            n["all"] < 100,
            100 * n["distinct"] < 80 * n["all"],
            100 * capitals.cast("long") > 10 * F.char_length(text),
            text.rlike("[#$%&*|]"),
        )
        return sum((f.cast("int") * (1 << bit) for bit, f in enumerate(failed)), F.lit(0))

    return F.transform(F.array(counted), fails)[0]


def _count_cells(segments: int):
    """Per task and segment, the cells that its texts fall in; a cell hit more often is listed twice."""

    def flush(hashes: list[np.ndarray]) -> pa.RecordBatch:
        h = np.concatenate(hashes).view(np.uint64)
        start = (h >> np.uint64(32)) % np.uint64(segments) * np.uint64(CELLS)
        cells = np.concatenate([start + (h & np.uint64(CELLS - 1)), start + (h >> np.uint64(16) & np.uint64(CELLS - 1))])
        cells, hits = np.unique(cells, return_counts=True)
        cells = np.repeat(cells, np.minimum(hits, 2))
        segment, first = np.unique(cells // np.uint64(CELLS), return_index=True)
        parts = np.split((cells % np.uint64(CELLS)).astype(np.uint16), first[1:])
        return pa.RecordBatch.from_arrays([pa.array(segment.astype(np.int32)), pa.array([p.tobytes() for p in parts], pa.binary())], names=["segment", "cells"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch.column("hash").to_numpy(zero_copy_only=False))
            rows += batch.num_rows
            if rows >= COUNTED_ROWS:
                yield flush(waiting)
                waiting, rows = [], 0
        if rows:
            yield flush(waiting)

    return count


def _merge_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by segment: one row per segment with a bit for every cell hit twice or more."""

    def merged(segment: int, counts: np.ndarray) -> pa.RecordBatch:
        bits = np.packbits(counts > 1, bitorder="little").view("<i8")
        return pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([bits], pa.list_(pa.int64()))], names=["segment", "repeated"])

    current, counts = None, np.zeros(CELLS, np.uint8)
    for batch in batches:
        for segment, cells in zip(batch.column("segment").to_pylist(), batch.column("cells").to_pylist()):
            if segment != current:
                if current is not None:
                    yield merged(current, counts)
                current, counts = segment, np.zeros(CELLS, np.uint8)
            counts = np.minimum(counts + np.bincount(np.frombuffer(cells, np.uint16), minlength=CELLS), 2).astype(np.uint8)
    if current is not None:
        yield merged(current, counts)


def repeated_cells(hashes: DataFrame, segments: int) -> DataFrame:
    """The merged filter over the column ``hash`` (long): ``segment`` and the bits of its cells hit twice or more."""
    counted = hashes.select("hash").mapInArrow(_count_cells(segments), "segment int, cells binary")
    return counted.repartition("segment").sortWithinPartitions("segment").mapInArrow(_merge_cells, "segment int, repeated array<long>")


def maybe_repeated(rows: DataFrame, filled: DataFrame, segments: int) -> DataFrame:
    """The rows whose ``hash`` may occur twice; every row that repeats is among them."""
    hit = lambda cell: F.getbit(F.get("repeated", F.shiftright(cell, 6).cast("int")), cell.bitwiseAND(63).cast("int")) == 1
    low = lambda shift: F.shiftrightunsigned("hash", shift).bitwiseAND(CELLS - 1)
    segment = (F.shiftrightunsigned("hash", 32) % segments).cast("int")
    # At most SEGMENTS rows of 8 KB.
    return rows.withColumn("segment", segment).join(F.broadcast(filled), "segment").where(hit(low(0)) & hit(low(16))).drop("segment", "repeated")


def first_copies(docs: DataFrame, hashes: DataFrame) -> DataFrame:
    """``digest``, ``first_id``: each text that occurs more than once and its smallest doc_id."""
    segments = min(SEGMENTS, hashes.count() // SEGMENT_TEXTS + 1)
    filled = stored(repeated_cells(hashes, segments), "repeated-cells")
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("hash", F.xxhash64("text"))
    groups = maybe_repeated(text, filled, segments).groupBy("text").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("rows"))
    return stored(groups.where("rows > 1").select(_digest(F.col("text")).alias("digest"), "first_id"), "first-copies")


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def mask_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part`` (language), ``mask``, and the number of documents, good ones and toxic ones with that mask.

    Null text counts as empty and null language as the empty string. A null doc_id is neither
    smaller nor larger than others, so its row is no copy. Rows that repeat a doc_id count each,
    and one label row that says good or toxic is enough. Other columns play no part.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_mask(text).alias("mask"), F.xxhash64(text).alias("hash"), _digest(text).alias("digest")
    )
    rows = stored(rows, "text-masks")
    first = small_or_shuffled(first_copies(docs, rows))
    known = labels.groupBy("doc_id").agg(*[F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(c) for c in ("quality", "toxic")])
    is_copy = F.coalesce(F.col("doc_id") > F.col("first_id"), F.lit(False)).cast("int")
    marked = rows.join(first, "digest", "left").select("doc_id", "part", (F.col("mask") + is_copy * COPY).alias("mask"))
    return marked.join(small_or_shuffled(known), "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("docs"), *[F.coalesce(F.sum(c), F.lit(0)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))]
    )


def interactions(counts: DataFrame) -> DataFrame:
    """What every filter does at every place of every order, from :func:`mask_counts`."""
    bits = [1 << i for i in range(len(FILTERS))]
    places = [(sum(before), own) for own in bits for n in range(len(bits)) for before in combinations([b for b in bits if b != own], n)]
    place = F.explode(F.array(*[F.struct(F.lit(b).alias("before"), F.lit(o).alias("own")) for b, o in places]))
    steps = [
        ("".join(FILTERS[i] for i in order), at + 1, sum(bits[i] for i in order[:at]), bits[i])
        for order in permutations(range(len(bits))) for at, i in enumerate(order)
    ]
    orders = counts.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, own int")
    mask, fails = F.col("mask"), F.col("mask").bitwiseAND(F.col("own")) != 0
    gone = mask.bitwiseAND(F.col("before")) != 0
    total = lambda condition, value="docs": F.sum(F.when(condition, F.col(value)).otherwise(0)).cast("long")
    # Of all orders, a document's first failing filter is each of those it fails equally often.
    share = F.element_at(F.array(*[F.lit(len(steps) // len(bits) // n) for n in range(1, len(bits) + 1)]), F.greatest(F.bit_count("mask"), F.lit(1)))
    per_place = counts.select("*", place.alias("place")).select("part", "mask", "docs", "good", "toxic", "place.*").groupBy("part", "before", "own").agg(
        total(~gone & ~fails).alias("kept"),
        total(~gone & fails).alias("removed"),
        total(gone & fails).alias("redundant"),
        total(mask == F.col("own")).alias("unique_fails"),
        total(~gone & fails, "good").alias("good_lost"),
        total(~gone & fails, "toxic").alias("toxic_lost"),
        F.sum(F.when(fails, F.col("docs") * share).otherwise(0)).cast("long").alias("shapley"),
    )
    # The orders of five filters have 600 steps.
    return per_place.join(F.broadcast(orders), ["before", "own"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def document_filters(spark: SparkSession, folder: str) -> DataFrame:
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return interactions(stored(mask_counts(read_documents(spark, folder), labels), "mask-counts"))
