"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder), ``docs`` being what the stage before it kept, and returns
the documents it keeps; the last one returns the pieces of the packed sequences. All columns come
back as they were, whatever their names. Null texts count as empty, repeated rows stay or go together,
and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.common import read_documents, small_or_shuffled, stored, text_digest
from voltcast.llm.line_templates import drop_recurring_lines
from voltcast.llm.mixing import mix_sources
from voltcast.llm.near_copies import near_copies
from voltcast.llm.packing import pack
from voltcast.llm.toxicity import learn, read_labels, toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain doesn't call toxic."""
    chain = learn(read_documents(spark, folder), read_labels(spark, folder))
    # Only the text keeps its name, so that other columns can't be taken for scores.
    plain = docs.toDF(*[c if c == "text" else f"column{i}" for i, c in enumerate(docs.columns)])
    return toxicity(plain, chain).where(~F.col("toxic")).select(*plain.columns).toDF(*docs.columns)


def without_furniture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines whose template recurs across them."""
    return drop_recurring_lines(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near copies."""
    dropped = near_copies(docs).where(~F.col("kept")).select(F.col("doc_id").alias("id"), "digest").distinct()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), text_digest("text").alias("own"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.col("own") == F.col("digest"))
    return rows.join(small_or_shuffled(stored(dropped, "dropped-copies"), 1_000_000), same, "left_anti").select("doc.*")


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that small sources gain weight, in random order."""
    return mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of training sequences, their ids as little-endian unsigned 32-bit integers."""
    return pack(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_furniture),
    ("near-copy removal", without_near_copies),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each stage's result written before the next."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
