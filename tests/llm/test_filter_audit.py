"""The filter audit against a plain replay of all orders, and its copy search against exact counts."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltcast.llm.filter_audit import document_filters, interactions, mask_counts, maybe_repeated, repeated_cells


def plain_audit(docs, labels):
    """docs: (doc_id, text, lang); labels: doc_id to (quality, toxic)."""
    texts = defaultdict(list)
    for doc_id, text, _ in docs:
        texts[text or ""].append(doc_id)
    rows = []
    for doc_id, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = set()
        fails |= {"A"} if len(words) < 100 else set()
        fails |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
        fails |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text) else set()
        fails |= {"D"} if re.search("[#$%&*|]", text) else set()
        fails |= {"E"} if doc_id is not None and any(i is not None and i < doc_id for i in texts[text]) else set()
        rows.append((lang or "", frozenset(fails), labels.get(doc_id, (0, 0))))
    out, shapley = {}, Counter()
    for part in {r[0] for r in rows}:
        own = Counter((fails, good == 1, toxic == 1) for p, fails, (good, toxic) in rows if p == part)
        for order in permutations("ABCDE"):
            alive = dict(own)
            for step, f in enumerate(order, 1):
                removed = {k: n for k, n in alive.items() if f in k[0]}
                alive = {k: n for k, n in alive.items() if f not in k[0]}
                shapley[part, f] += sum(removed.values())
                out[part, "".join(order), step] = [
                    sum(alive.values()), sum(removed.values()), sum(n for k, n in own.items() if f in k[0] and k not in removed),
                    sum(n for k, n in own.items() if k[0] == {f}), sum(n for k, n in removed.items() if k[1]), sum(n for k, n in removed.items() if k[2]),
                ]
    return sorted((*key, *values, shapley[key[0], key[1][key[2] - 1]]) for key, values in out.items())


@pytest.mark.parametrize("folder", ("sf0.001", "odd", "sf0.01"))
def test_audit_of_documents(spark, root, folder):
    docs = spark.read.parquet(f"{root}/{folder}/documents.parquet").select("doc_id", "text", "lang").collect()
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{root}/{folder}/labels.parquet").collect()}
    assert sorted(map(tuple, document_filters(spark, f"{root}/{folder}").collect())) == plain_audit(docs, labels)


def test_audit_of_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(100))
    rows = [
        (3, None, None), (2, "", ""), (2, "", "en"), (None, "", "en"), (5, long, "en"), (5, long, "en"), (6, long, "xx"), (7, long.upper(), "xx"),
        (8, "a " * 200, "xx"), (9, "é" * 9 + "AB", "xx"), (10, "é" * 18 + "AB", "xx"), (11, " \x85\xa0|", None), (12, "x\x0by", "en"), (1, "x\x0by", "en"),
    ]
    frame = spark.createDataFrame([(i, t, p, 1, "m") for i, t, p in rows], "doc_id long, text string, lang string, mask int, digest string")
    labels = spark.createDataFrame([(5, 1, 0), (5, 0, 1), (6, None, 1), (None, 1, 1), (99, 1, 1)], "doc_id long, quality int, toxic int")
    want = plain_audit(rows, {5: (1, 1), 6: (0, 1)})
    assert sorted(map(tuple, interactions(mask_counts(frame, labels)).collect())) == want
    assert interactions(mask_counts(frame.limit(0), labels)).count() == 0


@pytest.mark.parametrize("segments", (1, 5))
def test_prepass_keeps_every_repeat_and_clears_the_rest(spark, segments):
    rng = np.random.default_rng(segments)
    once = rng.integers(-(1 << 63), 1 << 63, 4000)
    rows = spark.createDataFrame([(int(h),) for h in [*once, *once[:200], *[once[0]] * 500]], "hash long").repartition(7)
    left = maybe_repeated(rows, repeated_cells(rows, segments), segments).groupBy("hash").agg(F.count(F.lit(1)).alias("rows")).collect()
    assert {int(h) for h in once[:200]} <= {r.hash for r in left}
    assert {r.hash: r["rows"] for r in left}[int(once[0])] == 502
    assert len(left) < 200 + 0.05 * 4000
