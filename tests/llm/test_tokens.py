"""Token ids, the compressed store and packing against the tokenizer itself."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from voltcast.llm.grammar_store import LEAST, compress, document_ids, expand, expansions, read_ids, unfold, write_ids
from voltcast.llm.packing import pack, packed_documents
from voltcast.llm.tokens import VOCABULARY, encoder, read_vocabulary

ODD = [None, "", "\n \t", "a", "It's the cat's <|endoftext|> é É ß ﬁ 日本語 ①² \x1c x\x85y\xa0z", "Word. word, WORD word", "don't 's  'll", "x" * 5000, "é café naïve ÿ Ÿ µ º ª"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_words_encode_as_whole_texts(tokenizer):
    rng = random.Random(0)
    letters = "aeÀéßñº.,;'’ \n\t́Σςİ日1²<|>-"
    texts = ODD + ["".join(rng.choice(letters) for _ in range(80)) for _ in range(500)]
    encode = encoder(read_vocabulary())
    assert encode.direct
    for text in texts:
        assert np.frombuffer(encode.encode(text), np.uint32).tolist() == ids(tokenizer, text), text


def test_compression_is_lossless_and_pays():
    rng = np.random.default_rng(1)
    phrases = [rng.integers(2, 40_000, 6) for _ in range(50)]
    data = np.concatenate([np.append(np.concatenate([phrases[i] for i in rng.integers(0, 50, 40)]), 1) for _ in range(300)])
    for sample in (data, np.full(1001, 7), np.array([1]), np.array([5, 5, 5, 1] * 200), rng.integers(0, 9, 5000)):
        grammar = compress(sample.astype(np.uint32))
        assert expand(grammar.symbols, *expansions(grammar.base, grammar.rules)).tolist() == sample.tolist()
    grammar = compress(data.astype(np.uint32))
    assert len(grammar.symbols) < len(data) / 5
    # No pair is left that occurs often enough, and any part can be decoded by itself.
    left = [p for p in zip(grammar.symbols.tolist(), grammar.symbols.tolist()[1:]) if p[0] != 1]
    assert max(Counter(left).values()) < LEAST
    _, _, lengths = expansions(grammar.base, grammar.rules)
    at = lengths[grammar.symbols[:500]].sum()
    part = unfold(grammar.symbols[500:600], grammar.base, grammar.rules)
    assert part.tolist() == data[at : at + len(part)].tolist()


def rows(spark, root, name):
    if name is None:
        return spark.createDataFrame([*enumerate(ODD), (0, None), (None, "no id")], "doc_id long, text string").selectExpr("*", "if(doc_id % 2 = 0, 'a', null) source")
    return spark.read.parquet(f"{root}/{name}/documents.parquet")


@pytest.mark.parametrize("name", [None, "sf0.001"])
def test_store_round_trip(spark, root, tokenizer, tmp_path, name):
    docs = rows(spark, root, name)
    write_ids(docs, f"{tmp_path}/ids")
    found = sorted(read_ids(spark, f"{tmp_path}/ids").collect(), key=lambda r: r.start)
    at = 0
    for r, want in zip(found, sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or "")), strict=True):
        expected = ids(tokenizer, want.text)
        assert (r.doc_id, r.start) == (want.doc_id, at) and np.frombuffer(r.ids, np.uint32).tolist() == expected
        at += len(expected)


def test_chosen_documents_are_read_without_the_others(spark, root, tmp_path):
    docs = rows(spark, root, "sf0.001")
    write_ids(docs, f"{tmp_path}/ids")
    every = {r.doc_id: r for r in read_ids(spark, f"{tmp_path}/ids").collect()}
    some = [d for d in every if d % 7 == 3]
    wanted = spark.createDataFrame([(d,) for d in [*some, some[0], None, -5]], "doc_id long")
    found = read_ids(spark, f"{tmp_path}/ids", wanted).collect()
    assert sorted(found) == sorted(every[d] for d in some)
    assert read_ids(spark, f"{tmp_path}/ids", wanted.limit(0)).count() == 0


def test_empty_tables(spark, tmp_path):
    none = rows(spark, "", None).limit(0)
    write_ids(none, f"{tmp_path}/ids")
    assert read_ids(spark, f"{tmp_path}/ids").count() == 0
    assert pack(none).count() == 0


def test_store_query(spark, root, tokenizer):
    folder = f"{root}/sf0.001"
    found = {r.doc_id: r for r in document_ids(spark, folder).collect()}
    at = 0
    for want in sorted(rows(spark, root, "sf0.001").collect(), key=lambda r: r.doc_id):
        expected = np.array(ids(tokenizer, want.text), "<u4")
        r = found[want.doc_id]
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(expected), zlib.crc32(expected.tobytes()))
        at += len(expected)


def check_packing(tokenizer, texts, pieces):
    """``texts``: list of texts by doc_id; pieces must hold each id once and fill sequences without gaps."""
    whole, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        whole[p.doc_id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    assert set(whole) == set(texts)
    for doc_id, parts in whole.items():
        want = sorted(ids(tokenizer, t) for t in texts[doc_id])
        assert sum(p.length for p in parts) == sum(map(len, want))
        if len(want) == 1:
            at = 0
            for p in sorted(parts, key=lambda p: p.start):
                assert p.start == at and p.doc_tokens == len(want[0])
                at += p.length
                data = np.array(want[0][p.start : at], "<u4").tobytes()
                assert (p.ids == data) if "ids" in p else (p.ids_crc32 == zlib.crc32(data))
    for number, parts in sequences.items():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at == 2048 or at < 2048 and number == max(sequences)


def texts_by_id(docs):
    out = defaultdict(list)
    for r in docs.select("doc_id", "text").collect():
        out[r.doc_id].append(r.text)
    return out


def test_packing_of_odd_rows(spark, tokenizer):
    docs = rows(spark, "", None)
    check_packing(tokenizer, texts_by_id(docs), pack(docs).collect())


def test_packing_query_follows_source_shares(spark, root, tokenizer):
    folder = f"{root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = packed_documents(spark, folder).collect()
    check_packing(tokenizer, texts_by_id(docs), pieces)
    total = sum(p.length for p in pieces)
    sizes, half = defaultdict(int), defaultdict(int)
    for p in pieces:
        sizes[p.source] += p.length
        half[p.source] += p.length * (p.sequence_id * 2048 < total / 2)
    for source, size in sizes.items():
        assert abs(half[source] - size / 2) < 4096


def test_packing_to_given_weights(spark):
    docs = spark.createDataFrame([(i, "word " * 400, "ab"[i % 2]) for i in range(200)], "doc_id long, text string, source string")
    pieces = pack(docs, weights={"a": 0.75, "b": 0.25}).collect()
    early = [p for p in pieces if p.sequence_id < 20]
    share = sum(p.length for p in early if p.source == "a") / sum(p.length for p in early)
    assert abs(share - 0.75) < 0.02


def test_documents_that_begin_and_end_alike_stay_apart(spark, scratch):
    docs = spark.createDataFrame([(i, f"the house {i % 7} by the sea.") for i in range(2000)], "doc_id long, text string").coalesce(1)
    write_ids(docs, f"{scratch}/ids")
    encode = encoder(read_vocabulary()).encode
    start = 0
    for row in read_ids(spark, f"{scratch}/ids").orderBy("doc_id").collect():
        ids = encode(f"the house {row.doc_id % 7} by the sea.")
        assert (row.start, bytes(row.ids)) == (start, ids)
        start += len(ids) // 4
