"""Every stage of the corpus pipeline on a small table with planted cases and foreign columns."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline as pipeline
from tests.llm.test_corpus import prose

NAMES = ["_id", "_digest", "doc", "id", "own", "toxic", "p_toxic", "a.b"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up documents: 30 with insults, 30 with a footer, 10 copies with one word changed."""
    base = prose(1, 100)
    texts = [" ".join(["vilewordish", "nastyterm", *prose(i, 60)]) for i in range(30)]
    texts += ["This footer stands on every page of the site\n" + " ".join(prose(100 + i, 60)) for i in range(30)]
    texts += [" ".join([*base[:i], f"w{i}", *base[i + 1 :]]) for i in range(40, 50)] + [None, "", "", " ".join(prose(999, 60))]
    rows = [(i, t, "en", "ab"[i % 2], *[f"{n} {i}" for n in NAMES]) for i, t in enumerate(texts)]
    where = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *NAMES]).write.parquet(f"{where}/documents.parquet")
    spark.createDataFrame([(i, int(i >= 30), int(i < 30)) for i in range(74)], "doc_id long, quality int, toxic int").write.parquet(f"{where}/labels.parquet")
    return where


def test_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(pipeline.STAGES)
    original = {r.doc_id: r for r in docs.collect()}
    clean = stages["toxicity"](spark, docs, folder)
    assert clean.columns == docs.columns and {r.doc_id: r for r in clean.collect()} == {i: r for i, r in original.items() if i >= 30}
    bare = stages["line dedup"](spark, clean, folder)
    found = {r.doc_id: r for r in bare.collect()}
    assert bare.columns == docs.columns and found.keys() == {i for i in original if i >= 30}
    for i, r in found.items():
        want = original[i].text.split("\n")[1] if 30 <= i < 60 else original[i].text
        assert tuple(r) == (i, want, *original[i][2:])
    single = stages["near-copy removal"](spark, bare, folder)
    assert single.columns == docs.columns
    # One of the ten variants stays, and one of the three empty texts.
    assert sorted(map(tuple, single.collect()), key=lambda r: r[0]) == [tuple(found[i]) for i in (*range(30, 60), 60, 70, 73)]
    mixed = stages["source mixing"](spark, single, folder)
    assert mixed.columns == docs.columns and set(map(tuple, mixed.collect())) <= set(map(tuple, single.collect()))
    pieces = stages["packing"](spark, mixed, folder).collect()
    assert {p.doc_id for p in pieces} == {r.doc_id for r in mixed.collect()} and all(len(np.frombuffer(p.ids, np.uint32)) == p.length for p in pieces)


def test_run_of_all_stages_and_of_nothing(spark, folder, tmp_path):
    assert pipeline.run(spark, folder).count() > 0
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert pipeline.run(spark, str(tmp_path)).count() == 0
