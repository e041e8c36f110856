"""Pack documents into training sequences whose mixture of sources follows target proportions.

Each source is a queue of documents, cut into pieces. In every round, one sequence long, a source
earns credit in proportion to its target share and sends the pieces that its credit covers; what is
left carries over to the next round (deficit round-robin). A piece that ends at token c of its queue
therefore leaves in round ceil(c / credit per round). That needs no simulation: rounds, and the
place of each piece in the stream of all rounds, come from running totals over partitioned rows, so
credit also carries over between partitions. The stream is cut into full sequences.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.common import read_documents, running_total, small_or_shuffled, stored
from voltcast.llm.tokens import encoder, read_vocabulary

SEQUENCE = 2048
#: Longest piece that leaves a queue at once; a source is off its target by less than this.
PIECE = 512


def encode_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """doc_id, source, ids and ``n``, their number, with ``row``, a number of its own for each row."""
    definition = read_vocabulary(tokenizers)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = encoder(definition).encode
        for batch in batches:
            ids = pa.array([of(text.as_py()) for text in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), ids], names=["doc_id", "source", "ids"])

    found = docs.select("doc_id", "source", "text").mapInArrow(encode, "doc_id long, source string, ids binary")
    return stored(found.withColumn("n", (F.octet_length("ids") / 4).cast("long")).withColumn("row", F.monotonically_increasing_id()), "encoded")


def pack(docs: DataFrame, weights: Mapping[str, float] | None = None, sequence: int = SEQUENCE, piece: int = PIECE, tokenizers: str | None = None) -> DataFrame:
    """One row per piece: doc_id, source, start, length, ids, doc_tokens, sequence_id and offset.

    ``weights``: target shares by source, as fractions of one; sources it doesn't name keep their
    share of the corpus, and the sum is scaled to one. Every id is packed once: when a queue
    runs out, the others go on with their shares. Only the last sequence may be short. Repeated rows
    are packed as documents of their own; a null text is one end id; null sources form one queue.
    """
    if not 0 < piece <= sequence:
        raise ValueError("a piece must fit into a sequence")
    if any(w <= 0 for w in (weights or {}).values()):
        raise ValueError("every weight must be positive, as every document is packed")
    encoded = encode_documents(docs, tokenizers)
    queued = running_total(encoded.select("row", F.coalesce("source", F.lit("")).alias("queue"), "n"), ["queue", "row"], "n", "before")
    queues = stored(queued.groupBy("queue").agg(F.min("before").alias("first"), F.sum("n").alias("size")), "queues")
    named = F.create_map(*[F.lit(x) for k, w in (weights or {}).items() for x in (k, float(w))])[F.col("queue")] if weights else F.lit(None).cast("double")
    total = queues.agg(F.sum("size")).first()[0] or 1
    queues = queues.withColumn("share", F.coalesce(named, F.col("size") / F.lit(total)))
    shares = queues.agg(F.sum("share")).first()[0] or 1.0
    queues = queues.select("queue", "first", (F.col("share") / F.lit(shares) * sequence).alias("credit"))
    pieces = queued.join(small_or_shuffled(queues), "queue").select(
        "row", "queue", "credit", (F.col("before") - F.col("first")).alias("at"), "n",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(piece).cast("long"))).alias("start"),
    )
    length = F.least(F.lit(piece).cast("long"), F.col("n") - F.col("start"))
    pieces = pieces.select("row", "queue", "start", length.alias("length"), F.ceil((F.col("at") + F.col("start") + length) / F.col("credit")).alias("round"))
    placed = running_total(pieces, ["round", "queue", "row", "start"], "length", "place")
    # A piece that crosses the end of a sequence is cut there.
    room = sequence - F.col("place") % sequence
    whole = F.struct("start", "length", "place")
    head = F.struct("start", room.alias("length"), "place")
    tail = F.struct((F.col("start") + room).alias("start"), (F.col("length") - room).alias("length"), (F.col("place") + room).alias("place"))
    cut = placed.select("row", F.explode(F.when(F.col("length") <= room, F.array(whole)).otherwise(F.array(head, tail))).alias("p"))
    plan = cut.groupBy("row").agg(F.collect_list("p").alias("pieces"))
    with_ids = F.transform("pieces", lambda p: F.struct(p.alias("p"), F.substring("ids", (p["start"] * 4 + 1).cast("int"), (p["length"] * 4).cast("int")).alias("ids")))
    return encoded.join(plan, "row").select("doc_id", "source", "n", F.explode(with_ids).alias("x")).select(
        "doc_id", "source", "x.p.start", "x.p.length", "x.ids", F.col("n").alias("doc_tokens"),
        F.floor(F.col("x.p.place") / sequence).alias("sequence_id"), (F.col("x.p.place") % sequence).alias("offset"),
    )


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed in the proportions of the corpus, ids given by their checksum."""
    packed = pack(read_documents(spark, folder), tokenizers=tokenizers)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")
