"""Near-duplicate documents by weighted min-wise hashing of their word shingles.

A document is the multiset of its runs of five words. Each shingle owns Poisson processes on a time
axis, one per octave of its count: (0, 1], (1, 2], (2, 4], ... with the width as rate. A point falls
on a random register and on a random place within its octave, and counts only if that place is
within the shingle's count. The first point on each register is the signature; two documents agree
on a register with a probability equal to their weighted Jaccard similarity. Points are drawn in
order of time and only as far as needed to fill the registers, so the cost per shingle is small.

Documents that agree on a whole band of registers are candidates. Within such a bucket members are
compared with a leader, not with each other, by the true overlap of their multisets. That settles
copies, however many there are. Buckets that still hold several classes have texts that share much and
yet mostly too little, such as pages of one template; their pairs are found exactly, by the rarest
shingles of each text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.llm.common import read_documents, small_or_shuffled, stored, text_digest
from voltcast.llm.components import components

WORDS = 5
SIMILARITY = 0.8
#: 24 bands of 6 registers: a pair at similarity 0.8 shares no band with a probability of 0.0007.
BANDS, ROWS = 24, 6
REGISTERS = BANDS * ROWS
#: Orders in which buckets choose their leader in one round.
ORDERS = 8
#: Rounds in which the members of a bucket are compared with one of them.
LEADER_ROUNDS = 2
#: Size classes of texts per factor 1 / SIMILARITY, the most by which similar texts differ in size.
SIZES = 16
#: Elements that are broadcast at most.
ELEMENTS = 1_000_000
#: Bytes of text hashed at once.
SLICE = 500_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BITS48 = np.uint64((1 << 48) - 1)
_SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


with np.errstate(over="ignore"):
    _POWERS = np.cumprod(np.full(4096, 0x100000001B3, np.uint64))


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in texts laid end to end, and how many words each text has.

    ``ends``: where each text ends. Words are runs without white space; A-Z count as a-z.
    """
    space = _SPACES[data]
    first = ~space
    first[1:] &= space[:-1]
    begins = np.concatenate([[0], ends[:-1]])
    begins = begins[begins < len(data)]
    first[begins] = ~space[begins]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    place = np.arange(len(data)) - starts[np.maximum(np.cumsum(first) - 1, 0)]
    value = (_LOWER[data].astype(np.uint64) + np.uint64(1)) * _POWERS[place & 4095]
    value[space] = 0
    hashes = _mix(np.add.reduceat(value, starts))
    return hashes, np.diff(np.searchsorted(starts, ends), prepend=0)


def shingles(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sorted keys, text number << 48 | 48-bit hash, of all runs of WORDS words.

    A text of fewer words has one shingle of them all, an empty text none.
    """
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    ends = np.repeat(np.cumsum(counts), counts)
    index = np.arange(len(words))
    short = np.repeat(counts < WORDS, counts)
    start = np.where(short, np.diff(owner.astype(np.int64), prepend=-1) > 0, index + WORDS <= ends)
    at = np.flatnonzero(start)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k in range(WORDS):
        total = total * _ODD + np.where(at + k < ends[at], padded[at + k], np.uint64(0))
    return np.sort((owner[at] << np.uint64(48)) | (_mix(total) & _BITS48))


def signatures(keys: np.ndarray, texts: int) -> np.ndarray:
    """Registers of each text, from its sorted shingle keys; texts without shingles keep the largest value."""
    out = np.full(texts * REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    if not len(keys):
        return out.reshape(texts, REGISTERS)
    fresh = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    count = np.diff(fresh, append=len(keys))
    owner, element = (keys[fresh] >> np.uint64(48)).astype(np.int64), keys[fresh] & _BITS48
    weight = np.bincount(owner, count, minlength=texts)
    # One process per shingle and octave that begins below its count.
    octaves = 1 + np.ceil(np.log2(count)).astype(np.int64)
    cell = np.repeat(np.arange(len(count)), octaves)
    octave = np.arange(len(cell)) - np.repeat(np.cumsum(octaves) - octaves, octaves)
    low = np.where(octave > 0, 2.0 ** (octave - 1), 0.0)
    width = np.where(octave > 0, low, 1.0)
    state = _mix(element[cell] * _ODD + octave.astype(np.uint64))
    # By this time a register is still empty once in some thousand; then the horizon is doubled.
    horizon = REGISTERS * (math.log(REGISTERS) + 3) / np.maximum(weight, 1)
    todo = np.ones(texts, bool)
    while True:
        live = np.flatnonzero(todo[owner[cell]])
        h, text, rate, floor = state[live], owner[cell[live]], width[live], low[live]
        limit, most, time = horizon[text], count[cell[live]], np.zeros(len(live))
        while len(h):
            h = _mix(h + _ODD)
            time = time - np.log(((h >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / rate
            on = time <= limit
            h, text, rate, floor, limit, most, time = (x[on] for x in (h, text, rate, floor, limit, most, time))
            other = _mix(h ^ _ODD)
            place = floor + np.floor((other >> np.uint64(40)).astype(np.float64) * 2.0**-24 * rate) + 1
            inside = place <= most
            register = text[inside] * REGISTERS + ((other[inside] & np.uint64(0xFFFFFF)) % np.uint64(REGISTERS)).astype(np.int64)
            point = (time[inside].astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)) | (h[inside] >> np.uint64(32))
            np.minimum.at(out, register, point)
        table = out.reshape(texts, REGISTERS)
        todo = (table == np.iinfo(np.uint64).max).any(axis=1) & (weight > 0)
        if not todo.any():
            return table
        horizon = horizon * 2


def bands(table: np.ndarray) -> np.ndarray:
    total = np.repeat(np.arange(BANDS, dtype=np.uint64)[None], len(table), 0)
    for k in range(ROWS):
        total = _mix(total * _ODD + table[:, k::ROWS])
    return total


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch.column("bytes").to_numpy()
        slices = np.cumsum(sizes) // SLICE
        cuts = [0, *(np.flatnonzero(np.diff(slices)) + 1), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            part = batch.slice(a, b - a)
            data = np.frombuffer(b"".join(part.column("text").cast(pa.binary()).to_pylist()), np.uint8)
            with np.errstate(over="ignore"):
                keys = shingles(*word_hashes(data, np.cumsum(sizes[a:b])))
                table = signatures(keys, b - a)
                found = bands(table).view(np.int64)
                # The nth occurrence of a shingle is an element of its own: multisets become sets.
                begins = np.maximum.accumulate(np.where(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)], np.arange(len(keys)), 0))
                nth = (np.arange(len(keys)) - begins).astype(np.uint64)
                items = (_mix((keys & _BITS48) + nth * _ODD) >> np.uint64(32)).astype(np.uint32)
            edges = np.searchsorted(keys >> np.uint64(48), np.arange(b - a + 1))
            sets = [np.sort(items[i:j]).tobytes() for i, j in zip(edges, edges[1:])]
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, (b - a + 1) * BANDS, BANDS), pa.int32()), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("digest"), lists, pa.array(sets, pa.binary())], names=["doc_id", "digest", "bands", "shingles"]
            )


def _flat(sets: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """All elements of binary shingle sets end to end, and how many each set has."""
    edges = np.frombuffer(sets.buffers()[1], np.int32)[sets.offset : sets.offset + len(sets) + 1]
    return np.frombuffer(sets.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]].view(np.uint32), np.diff(edges) // 4


def _overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.add(*(pc.binary_length(batch.column(c)).to_numpy() for c in ("set_a", "set_b")))
        cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE)) + 1), len(sizes)]
        for i, j in zip(cuts, cuts[1:]):
            part = batch.slice(i, j - i)
            (x, in_x), (y, in_y) = _flat(part.column("set_a")), _flat(part.column("set_b"))
            pair = np.arange(j - i, dtype=np.uint64) << np.uint64(32)
            # Each set has an element once, so neighbours that are equal lie in both sets of a pair.
            both = np.sort(np.concatenate([np.repeat(pair, in_x) | x, np.repeat(pair, in_y) | y]))
            common = np.bincount((both[1:][both[1:] == both[:-1]] >> np.uint64(32)).astype(np.int64), minlength=j - i)
            similar = pa.array(common >= SIMILARITY * (in_x + in_y - common))
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), similar], names=["a", "b", "similar"])


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingle multisets (``node``, ``shingles``) overlap enough."""
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = stored(sets.join(small_or_shuffled(nodes), "node", "left_semi"), "shingles")
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("set_a")), "a").join(
        sets.select(F.col("node").alias("b"), F.col("shingles").alias("set_b")), "b"
    )
    return both.mapInArrow(_overlap, "a long, b long, similar boolean").where("similar").select("a", "b")


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cuts = [0, *(np.flatnonzero(np.diff(np.cumsum(pc.binary_length(batch.column("shingles")).to_numpy(), dtype=np.int64) // SLICE)) + 1), len(batch)]
        for i, j in zip(cuts, cuts[1:]):
            part = batch.slice(i, j - i)
            items, sizes = _flat(part.column("shingles"))
            columns = [np.repeat(part.column(c).to_numpy(), sizes) for c in ("node", "component")]
            columns += [np.repeat(sizes, sizes).astype(np.int64), items.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "component", "size", "element"])


def pairs_by_rare_shingles(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of ``members`` (``node``, ``component``), among them all similar ones of different components.

    All sets are put in one order, rare elements first. Similar sets of n and m elements share at
    least k = SIMILARITY / (1 + SIMILARITY) * (n + m), so the first one they share has k - 1 or more
    behind it in both. Only such elements are joined, for each class of sizes that the other set may
    have. What a template gives to very many texts comes last and is joined only if it is enough.
    """
    share, step = SIMILARITY / (1 + SIMILARITY), -math.log(SIMILARITY) / SIZES
    elements = stored(sets.join(members, "node").select("node", "component", "shingles").mapInArrow(_elements, "node long, component long, size long, element long"), "elements")
    # An element of one text alone comes before all others and joins nothing.
    several = stored(elements.groupBy("element").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1"), "shared-elements")
    ordered = elements.join(small_or_shuffled(several, ELEMENTS), "element").groupBy("node", "component", "size").agg(
        F.sort_array(F.collect_list(F.struct("texts", "element"))).alias("shared")
    )
    size_class = lambda size: F.floor(F.log(size) / step)
    # The margins only guard against rounding.
    others = F.sequence(size_class(F.col("size") * SIMILARITY * 0.999), size_class(F.col("size") / SIMILARITY * 1.001))
    reach = ordered.withColumn("own", size_class(F.col("size"))).withColumn("other", F.explode(others))
    least = share * (F.col("size") + F.exp(F.col("other") * step)) - 0.001
    first = F.greatest(F.floor(F.size("shared") - least) + 1, F.lit(0)).cast("int")
    reach = reach.select("node", "component", "size", "own", "other", F.size("shared").alias("n"), F.posexplode(F.slice("shared", F.lit(1), first)).alias("at", "item"))
    key = ["element", "low", "high"]
    reach = stored(reach.select(
        "node", "component", "size", "own", "other", F.col("item.element").alias("element"), (F.col("n") - F.col("at")).alias("rest"),
        F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
    ), "rare-elements")
    # Of any two members in different classes, one is outside the largest class.
    parts = reach.groupBy(*key, "component").agg(F.count(F.lit(1)).alias("n"))
    mixed = parts.groupBy(*key).agg(F.max(F.struct("n", "component"))["component"].alias("main"), F.count(F.lit(1)).alias("parts")).where("parts > 1")
    reach = stored(reach.join(mixed.drop("parts"), key), "mixed-elements")
    outside = reach.where("component <> main").select(
        "element", F.col("own").alias("other"), F.col("other").alias("own"), F.struct("node", "component", "size", "rest").alias("mate")
    )
    enough = F.least("rest", "mate.rest") >= share * (F.col("size") + F.col("mate.size")) - 0.001
    return reach.join(outside, ["element", "own", "other"]).where((F.col("component") != F.col("mate.component")) & enough).select(
        F.least("node", "mate.node").alias("a"), F.greatest("node", "mate.node").alias("b")
    ).distinct()


def _joined(classes: DataFrame, found: DataFrame) -> DataFrame:
    """``classes`` (``node``, ``component``) after the links ``a``, ``b``."""
    # Only classes are joined, so later rounds have small graphs.
    ends = found.join(classes.select(F.col("node").alias("a"), F.col("component").alias("x")), "a").join(
        classes.select(F.col("node").alias("b"), F.col("component").alias("y")), "b"
    )
    joined = components(ends.select(F.col("x").alias("a"), F.col("y").alias("b"))).select(F.col("node").alias("component"), F.col("component").alias("up"))
    return stored(classes.join(joined, "component", "left").select("node", F.coalesce("up", "component").alias("component")), "classes")


def _mixed(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """The members of ``buckets`` with their ``component``, without buckets that lie in one class."""
    within = buckets.join(classes, "node")
    mixed = within.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    return stored(within.join(mixed.select("bucket"), "bucket"), "mixed-buckets")


def near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``class_id``, ``class_size`` and ``kept``.

    Documents are in one class if a chain of pairs with a similarity of at least 0.8 joins them.
    ``class_id`` is the least doc_id of the class, and that document stays. Equal texts are always
    in one class, also null and empty ones, which count as equal. Rows that repeat a doc_id and a
    text stay or go together.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), text_digest("text").alias("digest"))
    texts = texts.withColumn("bytes", F.octet_length("text"))
    rows = texts.mapInArrow(_sketch, "doc_id long, digest binary, bands array<long>, shingles binary")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "sketches")
    # Equal texts share one node, the row that stands for them all.
    members = stored(rows.select("doc_id", "digest").join(rows.groupBy("digest").agg(F.min("row").alias("node")), "digest"), "members")
    nodes = members.select("node").distinct()
    sets = rows.select(F.col("row").alias("node"), "shingles")
    filled = rows.where(F.octet_length("shingles") > 0).select(F.col("row").alias("node"), F.octet_length("shingles").alias("size"), F.explode("bands").alias("bucket"))
    filled = filled.join(nodes, "node", "left_semi")
    shared = filled.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    buckets = stored(filled.join(shared, "bucket"), "buckets")
    classes = buckets.select("node", F.col("node").alias("component")).distinct()
    tested = None
    for turn in range(LEADER_ROUNDS):
        buckets = _mixed(buckets, classes)
        order = F.xxhash64("node", F.pmod("bucket", F.lit(ORDERS)), F.lit(turn))
        leaders = buckets.groupBy("bucket").agg(F.min(F.struct(order.alias("o"), "node", "component", "size")).alias("leader"))
        # Texts whose lengths differ too much can't be similar.
        alike = F.least("size", "leader.size") >= SIMILARITY * F.greatest("size", "leader.size")
        pairs = buckets.join(leaders, "bucket").where((F.col("component") != F.col("leader.component")) & alike).select(
            F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b")
        ).distinct()
        pairs = stored(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"), "pairs")
        tested = pairs if tested is None else tested.union(pairs)
        classes = _joined(classes, stored(similar_pairs(pairs, sets), "similar"))
        buckets = buckets.select("node", "size", "bucket")
    left = stored(_mixed(buckets, classes).select("node", "component").distinct(), "open-members")
    if not left.isEmpty():
        pairs = stored(pairs_by_rare_shingles(left, sets).join(tested, ["a", "b"], "left_anti"), "pairs")
        classes = _joined(classes, stored(similar_pairs(pairs, sets), "similar"))
    classed = members.join(classes.where("node <> component"), "node", "left").select("doc_id", "digest", F.coalesce("component", "node").alias("component"))
    kept = classed.groupBy("component").agg(F.min(F.struct("doc_id", "digest")).alias("first"), F.count(F.lit(1)).alias("class_size"))
    return classed.join(kept, "component").select(
        "doc_id", "digest", F.col("first.doc_id").alias("class_id"), "class_size", (F.struct("doc_id", "digest") == F.col("first")).alias("kept")
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    return near_copies(read_documents(spark, folder)).drop("digest")
