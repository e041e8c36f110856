"""Drop lines that recur across documents up to their variable fields.

Lines go down a tree of fixed depth: first by their number of tokens, then by their leading tokens,
where a token counts only up to its first digit. Within a leaf, a token that many documents have at
its position is constant and every other one is a variable field; the constants are the line's
template. Templates that many documents hold are page furniture, and their lines are dropped.
The lines of copies recur as well, but there they are the content: texts that consist almost wholly
of recurring lines count as one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.common import read_documents, small_or_shuffled, stored, text_digest

#: Leading tokens that choose the leaf.
DEPTH = 3
#: Lines with fewer tokens say too little to call them furniture.
LEAST_TOKENS = 5
#: Distinct texts that must hold a template, and a token at its position to make it constant.
DOCUMENTS = 8
#: Share of a template's tokens that must be constant.
CONSTANT = 0.6
#: A text with a larger share of recurring lines is a copy. Two texts that have 8/9 in common overlap by 0.8.
COPIED = 8 / 9
#: Ten letters in a row of a script that doesn't part words: such lines have hardly any tokens.
UNPARTED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]{10}"

ROWS = 1_000_000
"""Rows of up to some 50 bytes that are broadcast at most."""


def _masked(line: Column) -> Column:
    """A line with a wildcard for each token's part from its first digit on."""
    return F.regexp_replace(F.btrim(line), r"\d\S*", "<*>")


def _leaf(masked: Column) -> Column:
    """The leaf of a line, by its number of tokens and its leading ones; null if it says too little."""
    tokens = F.char_length(masked) - F.char_length(F.replace(masked, F.lit(" "), F.lit(""))) + 1
    return F.when((tokens >= LEAST_TOKENS) | masked.rlike(UNPARTED), F.xxhash64(tokens, F.substring_index(masked, " ", DEPTH)))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def recurring_lines(docs: DataFrame, documents: int = DOCUMENTS) -> DataFrame:
    """Per text, by ``digest``, the keys of its lines whose template recurs: ``dropped``."""
    # Lines are masked in the array, so that later steps read the result and don't repeat the work.
    each = F.array_distinct(F.transform(_lines(F.col("text")), _masked))
    # Digest and length have their own steps, else they would be worked out again for every line of the
    # text. No text is without lines; the outer form spares a filter that would make the array once more.
    texts = docs.select(text_digest("text").alias("digest"), each.alias("lines"))
    texts = texts.select("digest", F.char_length(F.array_join("lines", "")).alias("length"), "lines")
    lines = texts.select("digest", "length", F.explode_outer("lines").alias("line")).select("digest", "length", F.char_length("line").alias("size"), _leaf(F.col("line")).alias("leaf"), F.xxhash64("line").alias("key"))
    lines = stored(lines.where("leaf is not null").distinct(), "lines")
    counts = lines.groupBy("leaf", "key").agg(F.count(F.lit(1)).alias("texts"))
    leaves = counts.groupBy("leaf").agg(F.sum("texts").alias("all")).where(F.col("all") >= documents).select("leaf")
    counts = stored(counts.join(leaves, "leaf"), "leaf-lines")
    # The words of each distinct line of those leaves, one row per token.
    wanted = small_or_shuffled(counts.select(F.col("key").alias("wanted"), "leaf", "texts"), ROWS)
    masked = docs.select(F.explode_outer(each).alias("line")).withColumn("key", F.xxhash64("line"))
    words = masked.join(wanted, F.col("key") == F.col("wanted")).select("leaf", "key", "texts", "line").distinct()
    words = words.withColumn("tokens", F.transform(F.split("line", " "), lambda t: F.xxhash64(t)))
    placed = stored(words.select("leaf", "key", "texts", F.posexplode("tokens").alias("at", "token")), "line-tokens")
    constant = placed.groupBy("leaf", "at", "token").agg(F.sum("texts").alias("n")).where(F.col("n") >= documents).select("leaf", "at", "token", F.lit(True).alias("constant"))
    marked = placed.join(constant, ["leaf", "at", "token"], "left")
    templates = marked.groupBy("leaf", "key").agg(
        F.xxhash64("leaf", F.sort_array(F.collect_list(F.when(F.col("constant"), F.struct("at", "token"))))).alias("template"),
        (F.count("constant") / F.count(F.lit(1))).alias("share"),
    ).where(F.col("share") >= CONSTANT)
    held = lines.join(small_or_shuffled(stored(templates.select("leaf", "key", "template"), "templates"), ROWS), ["leaf", "key"])
    common = held.select("template", "digest").distinct().groupBy("template").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= documents)
    held = stored(held.join(small_or_shuffled(common.select("template")), "template"), "held-lines")
    copied = held.groupBy("digest").agg((F.sum("size") > COPIED * F.max("length")).cast("int").alias("copied"))
    holders = held.select("template", "digest").distinct().join(copied, "digest").groupBy("template")
    furniture = holders.agg((F.sum(1 - F.col("copied")) + F.max("copied")).alias("n")).where(F.col("n") >= documents).select("template")
    return held.join(small_or_shuffled(furniture), "template").groupBy("digest").agg(F.collect_set("key").alias("dropped"))


def drop_recurring_lines(docs: DataFrame, documents: int = DOCUMENTS) -> DataFrame:
    """``docs`` without the lines whose template ``documents`` distinct texts or more hold.

    All rows and columns stay, whatever their names; only ``text`` changes. Copies of a text count
    once, near ones too. Null texts stay null, and texts that consist of such lines alone become
    empty. An empty table stays empty.
    """
    dropped = stored(recurring_lines(docs, documents), "dropped-lines")
    # What is broadcast is bounded by the number of lines, not only of texts.
    keys = dropped.agg(F.sum(F.size("dropped") + 1)).first()[0] or 0
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(F.struct(*columns).alias("doc"), text_digest("text").alias("digest"))
    rows = rows.join(F.broadcast(dropped) if keys <= ROWS else dropped, "digest", "left")
    kept = F.array_join(F.filter(_lines(F.col("doc.text")), lambda line: ~F.array_contains("dropped", F.xxhash64(_masked(line)))), "\n")
    text = F.when(F.col("dropped").isNotNull(), kept).otherwise(F.col("doc.text"))
    return rows.select(*[text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])


def documents_without_furniture(spark: SparkSession, folder: str) -> DataFrame:
    return drop_recurring_lines(read_documents(spark, folder))
