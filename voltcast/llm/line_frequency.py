"""Quality rules on words and on lines that recur across the documents of a host.

Per document: counts of words, symbols, repeated lines and repeated word windows, with fixed
limits on the shortest and on the most repetitive texts. Across documents: a line that many
distinct documents of one host hold is page furniture, not content. Such lines are taken out, and
a document that keeps too little of its text is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.common import read_documents, text_digest

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
#: A line is furniture if at least this many distinct texts of its host hold it, however large the host.
LINE_DOCUMENTS = 20
#: A document is rejected if furniture makes up more than this share of its words' characters.
REMOVED_SHARE = 0.6


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE + "+"), lambda w: w != "")


def repeated_window_words(hashes: Column, n: Column) -> Column:
    """How many words lie in windows of WINDOW words that occur twice or more; ``hashes`` per word."""

    def covered(windows: Column) -> Column:
        # Sorted by hash, equal windows are neighbours; their starts, sorted again, give the union.
        def starts(s: Column) -> Column:
            same = lambda x, i: (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"])
            return F.sort_array(F.transform(F.filter(s, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["i"]))

        pairs = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        step = lambda acc, i: F.struct((acc["n"] + F.least(F.lit(WINDOW), i - acc["last"])).alias("n"), i.alias("last"))
        first = F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last"))
        # Each start adds the words since the start before it, at most WINDOW.
        return F.aggregate(_bind(pairs, starts), first, step, lambda acc: acc["n"])

    def of(h: Column) -> Column:
        window = lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)])
        windows = F.transform(F.sequence(F.lit(0), F.size(h) - WINDOW), window)
        some = lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)
        return _bind(windows, some)

    return F.when(n > WINDOW, _bind(hashes, of)).otherwise(0).cast("long")


def text_counts(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of ``text``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_window_words(F.transform(w, lambda x: F.xxhash64(x)), F.size(w)).alias("n_repeat_words"),
    )
    return docs.select(
        "*",
        _bind(words(text), counted).alias("_words"),
        F.size(F.regexp_extract_all(text, F.lit(SYMBOLS), F.lit(0))).cast("long").alias("n_symbols"),
        _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select("*", "_words.*").drop("_words")


def _lines(docs: DataFrame) -> DataFrame:
    """Per host and distinct text, each normalised line and its characters over all its occurrences.

    Normalised: lower case, digits as 0, white space dropped.
    """
    plain = F.translate(F.lower(F.coalesce(F.col("text"), F.lit(""))), "123456789 \t\r\x0b\x0c", "000000000")
    lines = F.transform(F.split(plain, "\n"), lambda x: F.struct(F.xxhash64(x).alias("line"), F.char_length(x).alias("chars")))
    return (
        docs.select(_host(), text_digest("text").alias("digest"), F.explode(lines).alias("l"))
        .where("l.chars > 0")
        .groupBy("host", "digest", F.col("l.line").alias("line"))
        .agg(F.sum("l.chars").alias("chars"))
    )


def _host() -> Column:
    return F.coalesce(F.col("source"), F.lit("")).alias("host")


def removed_shares(docs: DataFrame, documents: int = LINE_DOCUMENTS) -> DataFrame:
    """Host, text digest and ``removed``, the share of its characters that lies in furniture lines.

    Texts without such lines are left out. Copies of a text count once per host, so that copying a
    page doesn't turn its content into furniture.
    """
    lines = _lines(docs)
    frequent = (
        lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("held_by")).where(F.col("held_by") >= documents)
        .select("host", "line", F.lit(True).alias("furniture"))
    )
    return (
        lines.join(frequent, ["host", "line"], "left").groupBy("host", "digest")
        .agg((F.sum(F.when(F.col("furniture"), F.col("chars"))) / F.sum("chars")).alias("removed"))
        .where("removed > 0")
    )


def quality_verdicts(docs: DataFrame, removed_limit: float = REMOVED_SHARE) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``removed`` and ``kept``.

    ``base_failed``: fewer than 10 words, or over a fifth of the words in repeated windows. A null
    text counts as empty and so fails; a null source is the host with the empty name. Each row of
    an equal pair gets the same verdict. ``doc_id`` is passed on as it is.
    """
    counts = text_counts(docs.select("doc_id", "text", _host())).withColumn("digest", text_digest("text")).drop("text")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    removed = F.coalesce("removed", F.lit(0.0))
    return counts.join(removed_shares(docs), ["host", "digest"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (removed <= removed_limit)).alias("kept"), removed.alias("removed_share"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality_verdicts(read_documents(spark, folder))
