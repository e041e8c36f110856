"""Scan every historical version of every path for secrets, each distinct content only once.

A version's content is addressed by its hash, its blob id. A ledger holds which blobs were scanned
under which version of the rules and what was found. A run scans only the pairs it doesn't hold,
appends them, and joins the findings back to all paths and versions with that content. Renames,
reverts and copies therefore cost no scan, and new rules rescan each blob once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcast.llm.common import read_documents
from voltcast.streaming.upsert import read_if_exists, shared_dir

#: Raise this with every change to RULES, so that stored findings of older rules aren't used.
RULE_VERSION = 1
#: kind, pattern, group whose length counts, least length. Matches are found from left to right
#: without overlap, and those that are too short are dropped afterwards.
RULES = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    ("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 30),
    ("forge_token", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
)
BASE_KINDS = ("assign", "access", "hex")


MATCHES = "array<struct<rule:int,nth:int,gap:int,length:int,value:int>>"


def _matches(content: Column) -> Column:
    """For each rule and match: the characters before it since the last match, its own, the value's."""

    def of(rule: int) -> Column:
        _, pattern, group, _ = RULES[rule]
        parts = F.arrays_zip(
            F.split(content, pattern, -1).alias("gap"),  # one more than matches
            F.regexp_extract_all(content, F.lit(pattern), F.lit(0)).alias("whole"),
            F.regexp_extract_all(content, F.lit(pattern), F.lit(group)).alias("value"),
        )
        row = lambda z, i: F.struct(
            F.lit(rule).alias("rule"), i.alias("nth"), F.char_length(z["gap"]).alias("gap"),
            F.char_length(z["whole"]).alias("length"), F.char_length(z["value"]).alias("value"),
        )
        found = F.filter(F.transform(parts, row), lambda m: m["length"].isNotNull())
        return F.when(content.rlike(pattern), found.cast(MATCHES)).otherwise(F.expr(f"cast(array() as {MATCHES})"))

    return F.concat(*[of(i) for i in range(len(RULES))])


def scan_blobs(blobs: DataFrame) -> DataFrame:
    """``blob`` and ``content``, one row per blob, to ``blob`` and ``spans``: start, rule, end, kind.

    Positions are in characters, the end exclusive, ordered by start and then by rule.
    """
    upto = Window.partitionBy("blob", "m.rule").orderBy("m.nth").rowsBetween(Window.unboundedPreceding, 0)
    of_rule = lambda i: F.element_at(F.array(*[F.lit(r[i]) for r in RULES]), F.col("m.rule") + 1)
    end = F.sum(F.col("m.gap") + F.col("m.length")).over(upto).cast("long")
    span = F.struct((end - F.col("m.length")).alias("start"), F.col("m.rule").alias("rule"), end.alias("end"), of_rule(0).alias("kind"))
    found = blobs.select("blob", F.explode_outer(_matches(F.col("content"))).alias("m"))
    found = found.select("blob", F.when(F.col("m.value") >= of_rule(3), span).alias("span"))
    return found.groupBy("blob").agg(F.sort_array(F.collect_list("span")).alias("spans"))


def scan_history(versions: DataFrame, content: str, ledger: str) -> DataFrame:
    """Findings of every row of ``versions``, scanning only contents that ``ledger`` lacks.

    ``ledger`` is a folder that this function creates and appends to: blob, spans, rule_version.
    The result has the columns of ``versions`` but ``content``, and ``spans``, empty where nothing
    was found. Null content counts as empty. Repeated rows stay repeated.
    """
    spark = versions.sparkSession
    blob = F.unhex(F.sha2(F.coalesce(F.col(content), F.lit("")), 256))
    seen = read_if_exists(spark, ledger)
    blobs = versions.select(blob.alias("blob"), F.coalesce(F.col(content), F.lit("")).alias("content"))
    if seen is not None:
        blobs = blobs.join(seen.where(F.col("rule_version") == RULE_VERSION), "blob", "left_anti")
    found = scan_blobs(blobs.dropDuplicates(["blob"]))
    found.withColumn("rule_version", F.lit(RULE_VERSION)).write.mode("append").parquet(ledger)
    # Two runs at once may have stored the same blob twice.
    known = spark.read.parquet(ledger).where(F.col("rule_version") == RULE_VERSION).select("blob", "spans").dropDuplicates(["blob"])
    paths = versions.withColumn("blob", blob).drop(content)
    return paths.join(known, "blob").drop("blob")


def listed(spans: Column) -> Column:
    """Spans as text, kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of secrets per document, each document being a path with one version."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    found = scan_history(docs, "text", shared_dir(spark, "corpus", "secret-ledger"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
    )
