"""Byte-level BPE: texts to token ids with character offsets, and ids back to text.

The vocabulary is a file of ranks, one token of bytes a line. The tokenizers library works on
characters, so every byte is spelt as a printable character on the way in and turned back on the
way out. A character of several bytes may be split over tokens; bytes are joined before they are
read as text, so it comes back whole.

Texts are mostly known words. The library is asked once per distinct piece of text in a process.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, models, pre_tokenizers

from voltcast.llm.common import read_documents

RANKS = "byte_bpe_50k.tiktoken"
#: Pieces that are encoded on their own, as published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces kept per process, some 200 bytes each; when full the table starts anew.
PIECES = 400_000
#: Characters of a text that are cut into pieces at once.
SLICE = 1 << 20
#: Characters outside scripts whose letters have long been settled. Where Unicode still adds letters,
#: only the library's own splitter, which is slower, is sure to agree with the vocabulary's users.
UNSETTLED = re.compile("[^\x00-\u052F\u2010-\u205E\u3040-\u30FF\u4E00-\u9FA5\uAC00-\uD7A3]")
#: Ids sent on in one batch, so that long texts don't pile up.
BATCH_IDS = 1 << 20

_coders: dict[int, "ByteCoder"] = {}


def read_ranks(path: str | None = None) -> bytes:
    """A rank file, by default the one in the folder that TOKENIZER_DIR names; read once where the job is planned."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        return file.read()


def coder(ranks: bytes) -> "ByteCoder":
    """The coder of this process for a rank file."""
    key = hash(ranks)
    if key not in _coders:
        _coders[key] = ByteCoder(ranks)
    return _coders[key]


def byte_spelling() -> list[str]:
    """The character that byte-level models write for each byte: its own if that is printable, else the next one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = count(0x100)
    return [chr(b if b in plain else next(others)) for b in range(256)]


def settled_pattern() -> re.Pattern:
    """PATTERN for text of settled characters, in terms of Python's own matcher, which takes half the time.

    That matcher knows no kinds of characters, so their ranges are written out.
    """
    settled = "".join(c for c in map(chr, range(0x10000)) if not UNSETTLED.match(c))

    def ranges(kind: str) -> str:
        runs: list[list[int]] = []
        for code in map(ord, regex.findall(kind, settled)):
            if runs and runs[-1][1] == code - 1:
                runs[-1][1] = code
            else:
                runs.append([code, code])
        return "".join(f"\\u{a:04x}-\\u{b:04x}" for a, b in runs)

    letter, number, space = map(ranges, (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    )


def slices(text: str) -> Iterator[str]:
    """``text`` in parts of some SLICE characters, cut where a word is followed by a space, as pieces are."""
    start = 0
    while len(text) - start > SLICE:
        cut = text.find(" ", start + SLICE)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


class ByteCoder(dict):
    """Pieces of text to their ids (unsigned 32-bit integers), worked out when first asked for."""

    def __init__(self, ranks: bytes):
        pairs = [line.split() for line in ranks.splitlines() if line]
        known = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.spelling = byte_spelling()
        spell = lambda token: "".join(map(self.spelling.__getitem__, token))
        # Two neighbours merge if they make a known token, tokens of lower rank first.
        merges = [
            (spell(token[:i]), spell(token[i:]))
            for token in sorted(known, key=known.get) for i in range(1, len(token)) if token[:i] in known and token[i:] in known
        ]
        self.model = models.BPE({spell(t): r for t, r in known.items()}, merges, ignore_merges=True)
        self.unspelt = {c: b for b, c in enumerate(self.spelling)}
        self.pattern = settled_pattern()
        self.splitter = pre_tokenizers.Split(Regex(PATTERN), "isolated")
        self.tokens = [b""] * (max(known.values(), default=-1) + 1)
        for rank in known.values():
            self.tokens[rank] = bytes(map(self.unspelt.__getitem__, self.model.id_to_token(rank)))
        self.lengths = np.array([len(t) for t in self.tokens], np.int64)
        self.table = pa.array(self.tokens, pa.binary())

    def __missing__(self, piece: str) -> bytes:
        if len(self) > PIECES:
            self.clear()
        spelt = "".join(map(self.spelling.__getitem__, piece.encode()))
        ids = array("I", [token.id for token in self.model.tokenize(spelt)]).tobytes()
        if len(piece) < 64:
            self[piece] = ids
        return ids

    def pieces(self, text: str) -> Iterable[str]:
        return [p for p, _ in self.splitter.pre_tokenize_str(text)] if UNSETTLED.search(text) else self.pattern.findall(text)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join([b"".join(map(self.__getitem__, self.pieces(part))) for part in slices(text)]), np.uint32)

    def starts(self, text: str, ids: np.ndarray) -> np.ndarray:
        """The character at which each token starts, or that it continues."""
        sizes = self.lengths[ids]
        at = np.cumsum(sizes) - sizes
        if text.isascii():
            return at
        data = np.frombuffer(text.encode(), np.uint8)
        return (np.cumsum((data & 0xC0) != 0x80) - 1)[at]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode_lists(self, lists: pa.ListArray) -> pa.BinaryArray:
        """The bytes of each list of ids; null counts as empty."""
        ids = lists.flatten()
        ends = np.cumsum([0, *pc.list_value_length(lists).fill_null(0).to_numpy()])
        # Tokens taken from the table lie end to end, so a text is a stretch of their bytes.
        ends = np.concatenate([[0], np.cumsum(self.lengths[ids.to_numpy()])])[ends].astype(np.int32)
        return pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), self.table.take(ids).buffers()[2]])


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).astype(np.int32)))


def encode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and ``starts``, the character at which each token starts.

    Null text counts as empty and has no ids. Repeated rows stay, other columns don't.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coder(ranks)
        for batch in batches:
            first, size, ids, starts = 0, 0, [], []
            for row, value in enumerate(batch.column("text")):
                text = value.as_py() or ""
                ids.append(code.encode(text))
                starts.append(code.starts(text, ids[-1]))
                size += len(ids[-1])
                if size >= BATCH_IDS or row + 1 == batch.num_rows:
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(ids)), _lists(ids), _lists(starts)], names=["doc_id", "ids", "starts"])
                    first, size, ids, starts = row + 1, 0, [], []

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(encoded, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, starts array<int>")


def decode(tokens: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and ``data``, the bytes that the ids stand for; null ids count as none.

    Cast ``data`` to string for the text. Ids of a whole text always give valid UTF-8.
    """

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = coder(ranks)
        for batch in batches:
            sizes = pc.list_value_length(batch.column("ids")).fill_null(0).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // BATCH_IDS)) + 1), len(sizes)]
            for first, end in zip(cuts, cuts[1:]):
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), code.decode_lists(part.column("ids"))], names=["doc_id", "ids", "data"])

    rows = tokens.select("doc_id", "ids")
    return rows.mapInArrow(decoded, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, data binary")


def document_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of its ids and digests of the ids and of the text that they give back."""
    ranks = read_ranks()
    back = decode(encode(read_documents(spark, folder), ranks), ranks)
    return back.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"),
    )
