"""Token ids of a corpus in compressed blocks that can be read from any document on.

Documents lie in ascending doc_id order. Within a block, frequent pairs of neighbouring ids are
replaced by new symbols, over and over (Re-Pair). A block holds its rules, the length to which each
symbol expands, and where each document starts, so one document is decoded without the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltcast.llm.common import read_documents, small_or_shuffled
from voltcast.llm.tokens import END_ID, encoder, read_vocabulary
from voltcast.streaming.upsert import shared_dir

#: Ids after which a block is closed; a longer document fills a block of its own.
BLOCK_IDS = 1_500_000
#: A pair of neighbouring symbols gets a symbol of its own while it occurs this often in a block.
LEAST = 32
#: Slots in which pairs are counted before they are told apart.
SLOT_BITS = 20


@dataclass
class Grammar:
    """``rules`` [n, 2]: symbol ``base + i`` stands for the two symbols of row i, both smaller."""

    base: int
    rules: np.ndarray
    symbols: np.ndarray


def compress(ids: np.ndarray, end_id: int = END_ID) -> Grammar:
    """Replace pairs by new symbols until none occurs LEAST times; no symbol reaches past an ``end_id``.

    Each pass replaces many pairs at once: a pair gives way where it overlaps with a more frequent one.
    """
    seq = ids.astype(np.int64)
    base = top = int(seq.max(initial=0)) + 1
    rules = [np.zeros((0, 2), np.int64)]
    # Whether a symbol ends with ``end_id``; then nothing may follow in a symbol with it.
    closed = np.arange(base) == end_id
    # Pairs only get rarer, so after a pass only frequent ones and those with a new symbol are counted.
    live = np.ones(len(seq), bool)
    while True:
        at = np.flatnonzero(live[:-1] & ~closed[seq[:-1]])
        pair = seq[at] * top + seq[at + 1]
        # Most pairs are rare, and those in a slot of few needn't be sorted.
        slot = ((pair.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        some = np.bincount(slot, minlength=1 << SLOT_BITS)[slot] >= LEAST
        at, pair = at[some], pair[some]
        kinds, kind, times = np.unique(pair, return_inverse=True, return_counts=True)
        frequent = times[kind] >= LEAST
        at, kind = at[frequent], kind[frequent]
        if not len(at):
            return Grammar(base, np.concatenate(rules).astype(np.int32), seq.astype(np.int32))
        live[:] = False
        live[at] = True
        count = np.zeros(len(seq) + 1, np.int64)
        count[at + 1] = times[kind]
        peak = (count[at + 1] >= count[at]) & (count[at + 1] >= count[at + 2])
        at, kind = at[peak], kind[peak]
        # In a run of equally frequent, overlapping pairs every other one is replaced, from its start.
        opens = np.diff(at, prepend=-2) > 1
        run = np.maximum.accumulate(np.where(opens, np.arange(len(at)), 0))
        free = (np.arange(len(at)) - run) % 2 == 0
        at, kind = at[free], kind[free]
        # The most frequent pairs keep half of their places at least, so every pass makes a symbol.
        new = np.flatnonzero(np.bincount(kind, minlength=len(kinds)) >= LEAST // 2)
        symbol = np.zeros(len(kinds), np.int64)
        symbol[new] = np.arange(top, top + len(new))
        made = symbol[kind] > 0
        seq[at[made]] = symbol[kind[made]]
        stay = np.ones(len(seq), bool)
        stay[at[made] + 1] = False
        seq, live = seq[stay], live[stay]
        fresh = seq >= top
        live |= fresh
        live[:-1] |= fresh[1:]
        rules.append(np.stack([kinds[new] // top, kinds[new] % top], 1))
        closed = np.append(closed, closed[kinds[new] % top])
        top += len(new)


def expansions(base: int, rules: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All symbols' expansions end to end, and where each begins and how long it is."""
    pieces: list[bytes] = []
    one = np.arange(base, dtype=np.uint32)
    text = lambda s: one[s : s + 1].tobytes() if s < base else pieces[s - base]
    for a, b in rules.tolist():
        pieces.append(text(a) + text(b))
    lengths = np.concatenate([np.ones(base, np.int64), np.array([len(p) // 4 for p in pieces], np.int64)])
    return np.concatenate([one, np.frombuffer(b"".join(pieces), np.uint32)]), np.cumsum(lengths) - lengths, lengths


def expand(symbols: np.ndarray, flat: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    size = lengths[symbols]
    place = np.cumsum(size) - size
    return flat[np.repeat(begins[symbols] - place, size) + np.arange(size.sum())]


def unfold(symbols: np.ndarray, base: int, rules: np.ndarray) -> np.ndarray:
    """Ids of some symbols, from the rules that these need and no others."""
    symbols = symbols.astype(np.int64)
    while len(made := np.flatnonzero(symbols >= base)):
        left, right = rules[symbols[made] - base].T
        symbols[made] = left
        symbols = np.insert(symbols, made + 1, right)
    return symbols


_BLOCK = "doc_ids array<long>, doc_symbols array<long>, base int, rules binary, lengths binary, symbols binary, n_ids long"


def _block(doc_ids: list, parts: list[bytes]) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(parts), np.uint32)
    grammar = compress(ids)
    _, _, lengths = expansions(grammar.base, grammar.rules)
    position = np.cumsum(lengths[grammar.symbols])
    starts = np.cumsum([0, *(len(p) // 4 for p in parts)])[:-1]
    first = np.searchsorted(position, starts, side="right")
    row = {
        "doc_ids": [doc_ids], "doc_symbols": [first.tolist()], "base": [grammar.base], "rules": [grammar.rules.tobytes()],
        "lengths": [lengths[grammar.base :].astype(np.uint32).tobytes()], "symbols": [grammar.symbols.astype(np.uint32).tobytes()], "n_ids": [len(ids)],
    }
    kinds = (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(row.values(), kinds)], names=list(row))


def write_ids(docs: DataFrame, path: str, tokenizers: str | None = None) -> None:
    """Encode every text of ``docs``, END_ID last, and write the blocks to ``path``.

    Null texts count as empty. Null doc_ids come first; rows with equal doc_ids are ordered by text.
    """
    definition = read_vocabulary(tokenizers)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        names, parts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py())
                names.append(doc_id)
                parts.append(ids)
                size += len(ids) // 4
                if size >= BLOCK_IDS:
                    yield _block(names, parts)
                    names, parts, size = [], [], 0
        if names:
            yield _block(names, parts)

    spark = docs.sparkSession
    order = [F.asc_nulls_first("doc_id"), F.asc_nulls_first("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), order[0]).sortWithinPartitions(*order)
    made = ordered.mapInArrow(blocks, _BLOCK).select(F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("block"), "*")
    made.write.option("compression", "zstd").parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            get = lambda name, kind: np.frombuffer(batch.column(name)[i].as_buffer(), kind)
            base, rules, symbols = batch.column("base")[i].as_py(), get("rules", np.int32).reshape(-1, 2), get("symbols", np.uint32)
            cuts = np.append(batch.column("doc_symbols")[i].values.to_numpy(), len(symbols))
            chosen = batch.column("chosen")[i].values
            if chosen is None:
                chosen = np.arange(len(cuts) - 1)
                flat = expansions(base, rules)
                ids = [expand(symbols[a:b], *flat) for a, b in zip(cuts, cuts[1:])]
            else:
                chosen = np.sort(chosen.to_numpy())
                ids = [unfold(symbols[cuts[d] : cuts[d + 1]], base, rules) for d in chosen]
            lengths = np.concatenate([np.ones(base, np.int64), get("lengths", np.uint32)])
            before = np.concatenate([[0], np.cumsum(lengths[symbols])])[cuts[chosen]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_ids")[i].values.take(pa.array(chosen)), pa.array(before + batch.column("first")[i].as_py()),
                 pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary())],
                names=["doc_id", "start", "ids"],
            )


def read_ids(spark: SparkSession, path: str, wanted: DataFrame | None = None) -> DataFrame:
    """doc_id, ``start`` (ids of all documents before it) and ``ids`` of each document in ``path``.

    With ``wanted``, a table with a column doc_id, only of these documents; the others of their blocks
    are not decoded. Null and unknown doc_ids find nothing, and repeated ones count once.
    """
    blocks = spark.read.parquet(path)
    sizes = blocks.select("part", "block", "n_ids")
    # One row per file part, then per block of a part.
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("block", "part", F.coalesce(F.sum("n_ids").over(within), F.lit(0)).alias("inside")).join(parts, "part")
    starts = starts.select("block", (F.col("before") + F.col("inside")).alias("first"))
    chosen = F.lit(None).cast("array<int>")
    if wanted is not None:
        places = blocks.select("block", F.posexplode("doc_ids").alias("place", "doc_id")).join(wanted.select("doc_id"), "doc_id", "left_semi")
        blocks, chosen = blocks.join(places.groupBy("block").agg(F.collect_list("place").alias("places")), "block"), F.col("places")
    # The blocks are joined before they are decoded, while they are small.
    blocks = blocks.join(small_or_shuffled(starts), "block")
    return blocks.select("first", "doc_ids", "doc_symbols", "base", "rules", "lengths", "symbols", chosen.alias("chosen")).mapInArrow(_documents, "doc_id long, start long, ids binary")


def document_ids(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of all documents, read them back, and give each document's place and checksum."""
    path = shared_dir(spark, "corpus", "token-ids")
    write_ids(read_documents(spark, folder), path, tokenizers)
    return read_ids(spark, path).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
