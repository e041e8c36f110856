"""Byte-level tokens against the tiktoken library, and back to the text."""

from __future__ import annotations

import base64
import hashlib
import random
import re

import pyarrow as pa
import pytest
import regex
import tiktoken
from tokenizers import pre_tokenizers

from voltcast.llm.byte_tokens import PATTERN, UNSETTLED, byte_spelling, coder, decode, document_round_trips, encode, read_ranks

ODD = [None, "", " ", "\n\n  \t x", "It's the CAT'S 's 'll <|endoftext|>", "日本語 é É ß ﬁ 👩‍👩‍👧 ①²", "\x00\x1c\x85\xa0 　a", "a" * 3000, "=-=-" * 500, " " * 999 + "b"]


@pytest.fixture(scope="module")
def reference():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, read_ranks().splitlines())}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_bytes_are_spelt_as_the_library_does():
    level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    spelling = byte_spelling()
    assert len(set(spelling)) == 256
    for text in ("".join(map(chr, range(0x800))), "日本語￿\U0010ffff\U0001f600"):
        assert level.pre_tokenize_str(text)[0][0] == "".join(spelling[b] for b in text.encode())


def test_ids_equal_those_of_tiktoken(reference):
    code = coder(read_ranks())
    rng = random.Random(0)
    alphabets = ("aab", "=-_*", "etaoin shrdlu'TS.,\n", "éüß日本語 👩‍\t\r\x85\xa0", "0123456789 ", " \n")
    texts = [t or "" for t in ODD] + ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 60))) for _ in range(6000)]
    texts += ["".join(chr(rng.choice((rng.randrange(0x300), rng.randrange(0xD800), rng.randrange(0xE000, 0x110000)))) for _ in range(40)) for _ in range(2000)]
    for text in texts:
        ids = code.encode(text)
        assert ids.tolist() == reference.encode_ordinary(text), text
        assert code.decode(ids) == text.encode()


def test_settled_text_needs_no_slow_matcher():
    slow, fast = regex.compile(PATTERN), coder(read_ranks()).pattern
    assert isinstance(fast, re.Pattern)
    settled = [c for c in map(chr, range(0x10000)) if not UNSETTLED.match(c)]
    rng = random.Random(2)
    for text in ["".join(f" {c}a{c}{c}1{c}  {c}" for c in settled), *("".join(rng.choices(settled[:0x180] + [" ", "'", "s", "\x1c"] * 40, k=60)) for _ in range(3000))]:
        assert fast.findall(text) == slow.findall(text)


def test_lists_of_ids_are_decoded_at_once():
    code = coder(read_ranks())
    lists = pa.array([[64], None, code.encode("é 日本 cats").tolist(), [], [65, 66]], pa.list_(pa.int32()))
    want = [b"a", b"", "é 日本 cats".encode(), b"", b"bc"]
    assert code.decode_lists(lists).to_pylist() == want
    assert code.decode_lists(lists.slice(1, 3)).to_pylist() == want[1:4]
    assert code.decode_lists(lists.slice(0, 0)).to_pylist() == []


def test_long_texts_are_cut_between_pieces(reference, monkeypatch):
    monkeypatch.setattr("voltcast.llm.byte_tokens.SLICE", 5)
    rng = random.Random(1)
    for _ in range(2000):
        text = "".join(rng.choices("ab'1.  \n\x85\x1c", k=60))
        assert coder(read_ranks()).encode(text).tolist() == reference.encode_ordinary(text), text


def test_every_character_is_split_as_tiktoken_does(reference):
    code = coder(read_ranks())
    for start in range(0, 0x110000, 16):
        text = "".join(f"a{chr(c)}b 1{chr(c)}2 ;{chr(c)};" for c in range(start, start + 16) if not 0xD800 <= c < 0xE000)
        assert code.encode(text).tolist() == reference.encode_ordinary(text), hex(start)


def test_starts_point_at_characters(spark):
    docs = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    ranks = read_ranks()
    code = coder(ranks)
    for r in encode(docs, ranks).collect():
        text, data, at = ODD[r.doc_id] or "", b"", 0
        for token, start in zip(r.ids, r.starts, strict=True):
            # The characters before a token's own take up at most the bytes before it.
            assert len(text[:start].encode()) <= at < len(text[: start + 1].encode())
            at += len(code.decode([token]))
        assert at == len(text.encode())


def test_decoding_of_odd_rows(spark):
    ranks = read_ranks()
    rows = spark.createDataFrame([(1, None, "x"), (1, [], "y"), (None, [64, 65], "z")], "doc_id long, ids array<int>, data string")
    assert sorted(bytes(r.data) for r in decode(rows, ranks).collect()) == [b"", b"", b"ab"]
    assert decode(encode(spark.createDataFrame([], "doc_id long, text string"), ranks), ranks).count() == 0


@pytest.mark.parametrize("folder", ("sf0.001", "odd"))
def test_round_trip_of_documents(spark, root, reference, folder):
    docs = spark.read.parquet(f"{root}/{folder}/documents.parquet").select("doc_id", "text").collect()
    digest = lambda data: hashlib.sha256(data).hexdigest()
    want = []
    for doc_id, text in docs:
        ids = reference.encode_ordinary(text or "")
        want.append((doc_id, len(ids), digest(" ".join(map(str, ids)).encode()), digest((text or "").encode())))
    assert sorted(map(tuple, document_round_trips(spark, f"{root}/{folder}").collect())) == sorted(want)
