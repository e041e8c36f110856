"""Operators whose results depend on the whole corpus, on small tables with planted cases."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from voltcast.llm.components import components
from voltcast.llm.language_spans import best_path, document_languages, language_spans, learn
from voltcast.llm.line_templates import drop_recurring_lines
from voltcast.llm.mixing import mix_sources
from voltcast.llm.near_copies import near_copies, shingles, signatures, word_hashes
from voltcast.llm.toxicity import document_toxicity, toxicity
from voltcast.llm.toxicity import learn as learn_chain

DOCS = "doc_id long, text string, source string, rate string"


def prose(seed, n=120):
    """Made-up words, different for each seed."""
    rng = np.random.default_rng(seed)
    return ["".join(rng.choice(list("abdegiklmnoprstu"), rng.integers(3, 9))) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "ab"[i % 2] if i else None, "x") for i, t in enumerate(texts)], DOCS)


def test_mixing_reaches_its_weights_and_repeats(spark):
    docs = spark.createDataFrame([(i, "ten letters", "big" if i % 10 else "small", "x") for i in range(20_000)], DOCS)
    mixed = mix_sources(docs, {"big": 0.25, "small": 0.75}, epochs=2.0)
    assert mixed.columns == docs.columns
    counts = Counter(r.source for r in mixed.select("source").collect())
    assert abs(counts["small"] - 30_000) < 1200 and abs(counts["big"] - 10_000) < 500
    copies = Counter(Counter(r.doc_id for r in mixed.where("source = 'big'").collect()).values())
    assert abs(copies[1] / 18_000 - 0.5556 * np.exp(-0.5556)) < 0.02
    assert sorted(mixed.collect()) == sorted(mix_sources(docs, {"big": 0.25, "small": 0.75}, epochs=2.0).collect())


def test_mixing_of_odd_rows(spark):
    docs = frame(spark, [None, "", "word", "word"])
    assert set(mix_sources(docs, epochs=20.0).select("doc_id").distinct().collect()) == set(docs.select("doc_id").collect())
    assert mix_sources(docs.limit(0)).count() == 0


def test_furniture_lines_go_and_content_stays(spark):
    furniture = "Page {} of the daily report was printed for you"
    texts = [None, ""] + [furniture.format(i) + "\n" + " ".join(prose(i)) for i in range(30)] + [" ".join(prose(99))] * 12
    rows = {r.doc_id: r for r in drop_recurring_lines(frame(spark, texts)).collect()}
    assert len(rows) == len(texts) and rows[0].text is None and rows[1].text == "" and rows[5].rate == "x"
    for i in range(2, 32):
        assert rows[i].text == " ".join(prose(i - 2))
    assert rows[40].text == texts[40]
    assert drop_recurring_lines(frame(spark, texts).limit(0)).count() == 0


def test_furniture_goes_from_short_pages_and_copies_stay_whole(spark):
    passage = " ".join(prose(500, 80))
    pages = [passage + "\n" + " ".join(prose(i, 40)) for i in range(20)]
    lines = [" ".join(prose(600 + k, 12)) for k in range(30)]
    copies = ["\n".join([*lines[:i], " ".join(prose(700 + i, 12)), *lines[i + 1 :]]) for i in range(20)]
    rows = {r.doc_id: r.text for r in drop_recurring_lines(frame(spark, pages + copies)).collect()}
    assert [rows[i] for i in range(20)] == [" ".join(prose(i, 40)) for i in range(20)]
    assert [rows[20 + i] for i in range(20)] == copies


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    same = []
    for trial in range(60):
        a, b = rng.integers(0, 6, 80), rng.integers(0, 6, 80)
        b[:50] = a[:50]
        keys = [np.repeat(np.arange(80) + 1000 * trial + 7, x).astype(np.uint64) | np.uint64(i << 48) for i, x in enumerate((a, b))]
        with np.errstate(over="ignore"):
            x, y = signatures(np.sort(np.concatenate(keys)), 2)
        same.append((x == y).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(same)) < 0.02


def test_shingles_of_short_texts():
    data = [b"one", b"", b"a b c d e f", b"A B  C\nD e f", b"two words"]
    with np.errstate(over="ignore"):
        keys = shingles(*word_hashes(np.frombuffer(b"".join(data), np.uint8), np.cumsum([len(x) for x in data])))
    owner = (keys >> np.uint64(48)).tolist()
    assert owner == [0, 2, 2, 3, 3, 4]
    assert (keys[1:3] & np.uint64(2**48 - 1)).tolist() == (keys[3:5] & np.uint64(2**48 - 1)).tolist()


def test_near_copies(spark):
    base = prose(1, 300)
    texts = [None, "", " ".join(base), " ".join(prose(2, 300)), "short one", "short one"]
    for i in range(40):
        changed = list(base)
        changed[i * 7] = "changed"
        texts.append(" ".join(changed))
    texts.append(" ".join(base[:150] + prose(5, 150)))
    rows = {r.doc_id: r for r in near_copies(frame(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert {rows[i].class_id for i in [2, *range(6, 46)]} == {2} and rows[2].class_size == 41
    assert [i for i in rows if rows[i].kept] == [i for i in rows if rows[i].class_id == i]
    assert {rows[i].class_id for i in (0, 1)} == {0} and {rows[i].class_id for i in (4, 5)} == {4} and rows[3].class_size == rows[46].class_size == 1
    assert near_copies(frame(spark, texts).limit(0)).count() == 0


def test_near_copies_among_pages_of_one_template(spark):
    template = prose(0, 200)
    # Pages are 0.78 alike; pages 2 i and 2 i + 1 share four more words, which makes it 0.81.
    pages = [" ".join(template + prose(1000 + i // 2, 4) + prose(2000 + i, 24)) for i in range(300)]
    rows = near_copies(frame(spark, pages)).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: i - i % 2 for i in range(300)}


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {found[i] for i in range(41)} == {0} and {found[i] for i in range(100, 160)} == {100} and found[200] == 200


def brute_path(scores, switch):
    best = {k: (s, [k]) for k, s in enumerate(scores[0])}
    for row in scores[1:]:
        best = {k: max((s - switch * (p[-1] != k) + row[k], [*p, k]) for s, p in best.values()) for k in range(len(row))}
    return max(best.values())[0]


def test_best_path_is_optimal():
    rng = np.random.default_rng(0)
    for _ in range(200):
        scores = rng.normal(0, 2, (rng.integers(1, 30), 3))
        path = best_path(scores, 3.0)
        total = scores[np.arange(len(path)), path].sum() - 3.0 * (np.diff(path) != 0).sum()
        assert total == pytest.approx(brute_path(scores, 3.0))


def test_languages_held_out_and_mixed(spark, root):
    rows = document_languages(spark, f"{root}/sf0.01").join(spark.read.parquet(f"{root}/sf0.01/documents.parquet").select("doc_id", "lang", "text"), "doc_id").collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == 1000 and np.mean([r.lang == r.lang_pred for r in held]) > 0.97
    model = learn(spark.read.parquet(f"{root}/sf0.01/documents.parquet"))
    texts = {lang: next(r.text for r in rows if r.lang == lang and 300 < len(r.text) < 3000 and r.score == 1) for lang in ("en", "fr")}
    mixed = frame(spark, [None, " 12 !", texts["en"] + "\n" + texts["fr"]])
    found = {r.doc_id: r for r in language_spans(mixed, model).collect()}
    assert [(found[i].lang_pred, found[i].score) for i in (0, 1)] == [("und", 0.0)] * 2
    assert [s.lang for s in found[2].spans] == ["en", "fr"] and abs(found[2].spans[1].start - len(texts["en"])) < 40


def test_toxicity_of_held_out_documents(spark, root):
    docs = spark.read.parquet(f"{root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{root}/sf0.1/labels.parquet")
    chain = learn_chain(docs, labels.where("doc_id % 3 > 0"))
    rows = toxicity(docs, chain).join(labels.where("doc_id % 3 = 0").withColumnRenamed("toxic", "label"), "doc_id").select("toxic", "label").collect()
    caught = np.mean([r.toxic for r in rows if r.label == 1])
    wrong = np.mean([r.toxic for r in rows if r.label == 0])
    assert caught > 0.8 and wrong < 0.01
    odd = toxicity(frame(spark, [None, "", "word"]).withColumnRenamed("rate", "toxic"), chain)
    assert odd.count() == 3 and not any(r.toxic for r in odd.collect())


def test_toxicity_of_odd_tables(spark, root):
    assert document_toxicity(spark, f"{root}/odd").count() == 1000


def test_foreign_columns_come_back_unchanged(spark):
    names = ["_id", "_hash", "_copies", "_source", "_place", "doc", "digest", "dropped", "toxic", "spans", "a.b"]
    line = "This footer stands on every page of the site"
    rows = [(i, f"{line}\n{' '.join(prose(i, 30))}", "ab"[i % 2], *[f"{n} {i}" for n in names]) for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    stripped = drop_recurring_lines(docs)
    assert stripped.columns == docs.columns
    assert sorted(map(tuple, stripped.collect())) == [(i, text.split("\n")[1], *rest) for i, text, *rest in rows]
    mixed = mix_sources(docs, epochs=3.0)
    assert mixed.columns == docs.columns and set(map(tuple, mixed.collect())) <= set(rows)


def test_footers_without_blanks_go_too(spark):
    footer = "本页面内容仅供参考请勿转载或用于商业目的"
    texts = [footer + "\n" + " ".join(prose(i)) for i in range(10)]
    assert [r.text for r in sorted(drop_recurring_lines(frame(spark, texts)).collect())] == [" ".join(prose(i)) for i in range(10)]
