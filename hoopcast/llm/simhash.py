"""Near-duplicate documents by SimHash.

A document's fingerprint takes the majority, bit by bit, of the hashes of its
word shingles. Documents whose fingerprints differ in a few bits are linked,
and linked documents form groups.

The links come from a self-join of binary tries. Fingerprints that differ in
at most k bits agree in at least one of k + 1 slices, so each fingerprint is
filed once by each slice, turned so that the slice leads. What shares a slice
is one trie; pairs of its nodes are walked down together, adding up the bits
in which they differ, and are given up as soon as these exceed k. A slice
value that very many fingerprints share is split further by the next bits
into pairs of nodes, each a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hoopcast.llm.common import free_name, read_table, stored, with_columns_of, written
from hoopcast.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Fingerprints of one slice value beyond which it is split by further bits.
SPLIT_ROWS = 20_000
#: Pairs of fingerprints compared at once.
PAIRS = 1 << 21


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text: a bit is 1 if it is set in over half of
    the shingles' hashes. Texts of fewer words are one shingle; texts without
    words have fingerprint 0."""
    import xxhash

    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII white space count
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words else [b" ".join(tokens)]
    n = max(1, len(tokens) - words + 1)
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.fromiter((simhash(t.as_py(), words) for t in batch.column(1)), np.uint64, batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["_id", "_print"])


def fingerprints(docs: DataFrame, id_: Column, text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """(_id, _print) for every row of ``docs``."""
    source = docs.select(id_.alias("_id"), F.col(f"`{text_col}`").alias("_text"))
    schema = StructType([source.schema["_id"], StructField("_print", LongType())])
    return source.mapInArrow(partial(_fingerprint_batches, words=words), schema)


def _pairs(a0: np.ndarray, a1: np.ndarray, b0: np.ndarray, b1: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (i, j) with i in a0..a1, j in b0..b1 and i < j, for arrays of ranges."""
    wide = b1 - b0
    count = (a1 - a0) * wide
    at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    wide = np.repeat(wide, count)
    i, j = np.repeat(a0, count) + at // wide, np.repeat(b0, count) + at % wide
    return i[i < j], j[i < j]


def _merge(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of i and j; a group's label is its smallest row."""
    while len(i):
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, label[i], low)
        np.minimum.at(label, label[j], low)
        while (label != label[label]).any():
            label[:] = label[label]
        apart = label[i] != label[j]
        i, j = i[apart], j[apart]


def trie_join(tries: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """Group rows by links: for each row the smallest row of its group.

    ``prints`` are fingerprints sorted within runs of equal ``tries``. A node
    is a range of rows that agree in their leading bits. Node pairs go down
    bit by bit and carry the number of bits in which they differ so far.
    """
    label = np.arange(len(prints))
    starts = np.flatnonzero(np.r_[True, tries[1:] != tries[:-1]]) if len(prints) else np.zeros(0, int)
    ends = np.r_[starts[1:], len(prints)].astype(int)
    todo = [(0, starts, ends, starts, ends, np.zeros(len(starts), int))]
    while todo:
        bit, a0, a1, b0, b1, differ = todo.pop()
        sizes = (a1 - a0) * (b1 - b0)
        if len(a0) > 1 and (len(a0) > PAIRS // 8 or sizes[sizes <= 256].sum() > PAIRS):
            half = len(a0) // 2
            todo += [(bit, *(x[part] for x in (a0, a1, b0, b1, differ))) for part in (slice(half), slice(half, None))]
            continue
        small = (sizes <= 256) | (bit == 64)
        i, j = _pairs(a0[small], a1[small], b0[small], b1[small])
        near = np.bitwise_count(prints[i] ^ prints[j]) <= max_bits
        _merge(label, i[near], j[near])
        a0, a1, b0, b1, differ = (x[~small] for x in (a0, a1, b0, b1, differ))
        if not len(a0):
            continue
        ones = np.r_[0, np.cumsum((prints >> np.uint64(63 - bit)) & np.uint64(1), dtype=np.int64)]
        a, b = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])  # where the bit turns to 1
        same = (a0 == b0) & (a1 == b1)
        steps = [(a0, a, b0, b, differ), (a, a1, b, b1, differ), (a0, a, b, b1, differ + 1)]
        steps.append(tuple(x[~same] for x in (a, a1, b0, b, differ + 1)))
        down = [np.concatenate(x) for x in zip(*steps)]
        alive = (down[0] < down[1]) & (down[2] < down[3]) & (down[4] <= max_bits)
        alive &= ~((down[0] == down[2]) & (down[1] - down[0] == 1))  # a single row has no pair with itself
        todo.append((bit + 1, *(x[alive] for x in down)))
    return label


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links (a, b) of each trie from rows (_trie, _print, _first) sorted by the
    first two; at most one link for each row. Tries are joined as soon as they
    are complete."""
    kept = [np.zeros(0, np.int64)] * 3

    def joined(rows: list[np.ndarray]) -> pa.RecordBatch:
        label = trie_join(rows[0], rows[1].view(np.uint64), max_bits)
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.RecordBatch.from_arrays([pa.array(rows[2][linked]), pa.array(rows[2][label[linked]])], ["a", "b"])

    for batch in batches:
        if batch.num_rows:
            rows = [np.r_[old, batch.column(i).to_numpy(zero_copy_only=False)] for i, old in enumerate(kept)]
            whole = np.searchsorted(rows[0] == rows[0][-1], True)  # the last trie may go on
            kept = [x[whole:] for x in rows]
            if whole:
                yield joined([x[:whole] for x in rows])
    if len(kept[0]):
        yield joined(kept)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between the ids of ``prints`` (_print, _first), distinct
    fingerprints with an id each, that connect all fingerprints within
    ``max_bits`` bits of each other, directly or through others."""
    width = 64 // (max_bits + 1)
    turned = [F.expr(f"struct({k} as k, shiftleft(_print, {k * width}) | shiftrightunsigned(_print, {64 - k * width}) as turned)" if k else "struct(0 as k, _print as turned)") for k in range(max_bits + 1)]
    filed = prints.select("_first", F.explode(F.array(*turned)).alias("t")).select("_first", "t.k", "t.turned")
    filed = filed.withColumn("slice", F.expr(f"shiftrightunsigned(turned, {64 - width})"))
    # The few slice values that very many fingerprints share, with the further bits that split them.
    crowded = stored(filed.groupBy("k", "slice").count().where(f"count > {SPLIT_ROWS}").select(
        "k", "slice", F.least(F.lit(10), F.ceil(F.log2(F.col("count") / SPLIT_ROWS))).cast("int").alias("more")))
    if crowded.isEmpty():
        nodes = filed.select("_first", "turned", F.xxhash64("k", "slice").alias("_trie"))
    else:
        node = F.expr(f"shiftrightunsigned(shiftleft(turned, {width}), 64 - more)")
        split = filed.join(crowded, ["k", "slice"], "left").withColumn("more", F.coalesce("more", F.lit(0)))
        split = split.withColumn("node", F.when(F.col("more") == 0, F.lit(0).cast("long")).otherwise(node))
        # Every pair of nodes that differ in few enough bits is a group; a node also meets itself.
        masks = F.expr(f"filter(sequence(0L, shiftleft(1L, more) - 1), m -> bit_count(m) <= {max_bits})")
        nodes = split.withColumn("mask", F.explode(masks)).select(
            "_first", "turned", F.xxhash64("k", "slice", F.expr("least(node, node ^ mask)"), "mask").alias("_trie"))
    by_trie = nodes.select("_trie", F.col("turned").alias("_print"), "_first").repartition("_trie").sortWithinPartitions("_trie", F.expr("_print < 0"), "_print")
    return by_trie.mapInArrow(partial(_links, max_bits=max_bits), "a long, b long")


def smallest_ids(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(_print, component_id) for every fingerprint of ``prints`` (_id, _print):
    the smallest id that can be reached through links."""
    # Equal fingerprints are one node, under their smallest id; a node without one stands under no id that occurs.
    distinct = stored(prints.groupBy("_print").agg(F.min("_id").alias("_first")))
    nodes = distinct.select("_print", F.col("_print").alias("_first"))
    group = components(near_links(nodes, max_bits))
    grouped = distinct.join(group, distinct["_print"] == group["node"], "left")
    grouped = grouped.select("_print", "_first", F.coalesce("component", "_print").alias("_group"))
    smallest = grouped.groupBy("_group").agg(F.min("_first").alias("component_id"))
    return stored(grouped.join(smallest, "_group").select("_print", "component_id"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that can be reached through links, for every row of ``docs``.

    Null texts and texts without words have fingerprint 0 and are linked like
    any other. Rows that repeat an id appear as often as they do in ``docs``.
    A row without an id has no component of its own; it gets that of the rows
    with ids which it is linked to, or null. Other columns are not read.
    """
    prints = stored(fingerprints(docs, F.col(f"`{id_col}`").cast("long"), text_col, words))
    return prints.join(smallest_ids(prints, max_bits), "_print").select(
        F.col("_id").alias(id_col), F.lower(F.lpad(F.hex("_print"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_near_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near-duplicates it belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of each group of near-duplicates, with the smallest id of the
    group or, if no row has an id, without one; same columns."""
    # Ids can be missing or repeat, so rows are told apart by a number, written with them so that it stays the same.
    row = free_name(docs, "_row")
    rows = written(docs.withColumn(row, F.monotonically_increasing_id()))
    id_ = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").cast("long").alias("id"), F.col(row).alias("row"))
    leaders = smallest_ids(stored(fingerprints(rows, id_))).select(F.col("component_id.row").alias("_leader")).distinct()
    return with_columns_of(rows.join(leaders, F.col(row) == F.col("_leader"), "left_semi"), docs)
