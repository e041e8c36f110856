"""Find exact copies with polynomial fingerprints that combine over the parts of a text.

A text is cut into parts that are hashed in parallel. A part's hash is its bytes read as a number
in base B modulo a prime; two neighbours combine as ``left * B**len(right) + right``, so the parts
of a huge document meet only as a few numbers. Rows with equal fingerprints are then compared with
one row of their group, a piece at a time, so a collision never merges different texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.common import read_documents, small_or_shuffled, stored

#: Primes below 2**31, so that products of two residues fit 63 bits, and a base for each.
FIELDS = ((2147483647, 911382323), (2147483629, 972663749))
PART_CHARS = 1_000_000
CHUNK = 1 << 16
#: Copies compared by one task at most; larger groups are split.
GROUP_ROWS = 1000

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; null becomes the empty text."""
    ascii_only = ~text.rlike(r"[^\x00-\x7F]")
    return F.coalesce(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower())), F.lit(""))


def _powers(prime: int, base: int) -> np.ndarray:
    out = np.ones(CHUNK, np.uint64)
    for i in range(1, CHUNK):
        out[i] = int(out[i - 1]) * base % prime
    return out[::-1].copy()


def polynomial_hash(data: bytes | memoryview, field: int, powers: np.ndarray) -> tuple[int, int]:
    """Hash of ``data`` and the factor by which it shifts a hash on its left."""
    prime, base = FIELDS[field]
    total, shift = 0, 1
    for i in range(0, len(data), CHUNK):
        chunk = np.frombuffer(data[i : i + CHUNK], np.uint8)
        # Bytes count from 1, so that leading zero bytes matter. 2**16 terms below 2**40 fit 64 bits.
        part = int(np.dot(chunk.astype(np.uint64) + np.uint64(1), powers[CHUNK - len(chunk) :])) % prime
        step = int(powers[CHUNK - len(chunk)]) * base % prime
        total, shift = (total * step + part) % prime, shift * step % prime
    return total, shift


def _hash_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    powers = [_powers(*f) for f in FIELDS]
    for batch in batches:
        texts = batch.column("part_text")
        rows = []
        for value in texts:
            data = value.as_buffer()
            view = memoryview(data) if data is not None else b""
            rows.append([x for i in range(len(FIELDS)) for x in polynomial_hash(view, i, powers[i])] + [len(view)])
        numbers = np.array(rows, np.int64).reshape(-1, 2 * len(FIELDS) + 1).T
        kept = [batch.column(c) for c in ("row", "doc_id", "text_hash", "text_sha256", "part")]
        yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, numbers)], names=[c.split()[0] for c in _PARTS.split(", ")])


_PARTS = "row long, doc_id long, text_hash long, text_sha256 string, part int, h0 long, s0 long, h1 long, s1 long, bytes long"


def fingerprints(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_hash, text_sha256 and ``print``, its fingerprint."""
    text = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"), normalised(F.col("text")).alias("norm"))
    starts = F.sequence(F.lit(0), F.greatest(F.ceil(F.char_length("norm") / PART_CHARS).cast("int") - 1, F.lit(0)))
    cut = F.when(F.char_length("norm") <= PART_CHARS, F.array("norm")).otherwise(
        F.transform(starts, lambda i: F.substring("norm", i * PART_CHARS + 1, F.lit(PART_CHARS)))
    )
    parts = text.select("row", "doc_id", "text_hash", F.sha2("norm", 256).alias("text_sha256"), F.posexplode(cut).alias("part", "part_text"))
    hashed = parts.mapInArrow(_hash_parts, _PARTS)

    def combined(i: int) -> Column:
        prime = FIELDS[i][0]
        return F.aggregate("parts", F.lit(0).cast("long"), lambda left, p: (left * p[f"s{i}"] + p[f"h{i}"]) % prime)

    whole = hashed.groupBy("row").agg(
        *[F.first(c).alias(c) for c in ("doc_id", "text_hash", "text_sha256")],
        F.sort_array(F.collect_list(F.struct("part", "h0", "s0", "h1", "s1"))).alias("parts"), F.sum("bytes").alias("bytes"),
    )
    return whole.select("doc_id", "text_hash", "text_sha256", F.struct("bytes", combined(0).alias("h0"), combined(1).alias("h1")).alias("print"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by print and salt, the anchor of each first: whether a row's text is the anchor's."""
    group, anchor = None, b""
    for batch in batches:
        same = []
        keys = zip(batch.column("print").to_pylist(), batch.column("salt").to_pylist())
        for key, value in zip(keys, batch.column("norm")):
            text = memoryview(value.as_buffer())
            if key != group:
                group, anchor = key, bytes(text)
            same.append(len(text) == len(anchor) and all(text[i : i + CHUNK] == anchor[i : i + CHUNK] for i in range(0, len(text), CHUNK)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(same, pa.bool_())], names=["doc_id", "text_hash", "same"])


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per document: keep_id, group_size, kept and text_sha256 of its normalised text.

    Texts are equal if they are identical after lower-casing A-Z; null counts as empty. The largest
    doc_id of a group stays. Rows that repeat a doc_id and a text count in ``group_size`` and share
    the verdict of their doc_id.
    """
    prints = stored(fingerprints(docs), "fingerprints")
    groups = prints.groupBy("print").agg(F.count(F.lit(1)).alias("rows"), F.max(F.struct("doc_id", "text_hash")).alias("anchor")).where("rows > 1")
    members = prints.join(groups, "print").select("print", "doc_id", "text_hash", "rows", (F.struct("doc_id", "text_hash") == F.col("anchor")).alias("first")).distinct()
    salts = F.ceil(F.col("rows") / GROUP_ROWS).cast("int")
    # The anchor joins every part of its group, so that each part is compared with the same text.
    salt = F.when(F.col("first"), F.sequence(F.lit(0), salts - 1)).otherwise(F.array(F.pmod(F.xxhash64("doc_id", "text_hash"), salts).cast("int")))
    members = members.withColumn("salt", F.explode(salt)).drop("rows")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), normalised(F.col("text")).alias("norm"))
    same_row = texts["doc_id"].eqNullSafe(members["doc_id"]) & (texts["text_hash"] == members["text_hash"])
    compared = (
        texts.join(small_or_shuffled(members), same_row)
        .select("print", "salt", "first", texts["doc_id"], texts["text_hash"], "norm")
        .repartition("print", "salt").sortWithinPartitions("print", "salt", F.desc("first"))
        .mapInArrow(_compare, "doc_id long, text_hash long, same boolean")
    )
    differ = stored(compared.where("not same").select("doc_id", "text_hash", F.lit(True).alias("differs")).distinct(), "collisions")
    marked = prints.join(small_or_shuffled(differ), prints["doc_id"].eqNullSafe(differ["doc_id"]) & (prints["text_hash"] == differ["text_hash"]), "left")
    marked = marked.select(prints["doc_id"], "text_sha256", "print", F.when(F.col("differs"), F.col("text_sha256")).otherwise("").alias("other"))
    kept = marked.groupBy("print", "other").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return marked.join(kept, ["print", "other"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    return exact_copies(read_documents(spark, folder))
