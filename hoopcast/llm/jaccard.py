"""Joining documents whose word shingles overlap, by PartEnum signatures.

Two texts are linked if their sets of word shingles have a Jaccard similarity
of at least ``percent``. Sets that similar differ in few shingles for their
size. The shingles of all texts are dealt into partitions, more than half as
many as differences are allowed, so in at least one partition a linked pair
differs in one shingle at most. Each partition has three parts, of which at
least two are then equal. So a set's signatures are the hashes of every two
parts of every partition, and a linked pair shares one of them. How many
differences are allowed depends on the size, so sizes fall into bands and a
signature holds for one band.

Sets that share a signature are compared by sketches first: parity bits, of
which no more differ than shingles do. The texts of what is left decide. Where
nearly all sets of a group are alike, as in a large group of edited copies,
they are compared once as a crowd rather than for each signature.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.llm.common import read_table, stored, written
from hoopcast.llm.components import components

SHINGLE_WORDS = 5
PERCENT = 80
#: Shingles in which linked sets may differ within a partition.
SPARE = 1
#: Sketch bits for each difference that a band allows.
SKETCH_BITS = 3
#: Sets, and shingles in them, beyond which a group is compared in blocks of this size.
BLOCK, BLOCK_SHINGLES = 3_000, 4_000_000
#: Sketch words compared at once, and signatures sent on at once.
AT_ONCE = 1 << 20
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)
FOUND = "key long, node long, band int, doc_id long, n_shingles long, own binary, next binary"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _words(text: str | None) -> list[bytes]:
    """Lower-cased words; as bytes, so that only A-Z and ASCII white space count."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> set[tuple[bytes, ...]]:
    """The distinct runs of ``words`` words; a shorter text is one run, one without words none."""
    found = _words(text)
    return set(zip(*(found[i:] for i in range(words)))) if len(found) >= words else {tuple(found)} if found else set()


class _Hashes(dict):
    """64-bit hashes of words, remembered for as many as fit."""

    def __missing__(self, word: bytes) -> int:
        import xxhash

        if len(self) >= 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


def _hashed_shingles(text: str | None, words: int, hashes: _Hashes) -> np.ndarray:
    """A hash of each distinct shingle."""
    found = _words(text)
    if not found:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    n, total = max(1, len(ids) - words + 1), np.zeros(max(1, len(ids) - words + 1), np.uint64)
    for i in range(min(words, len(ids))):
        total = _mixed(total * ODD[0] + ids[i : i + n])
    return np.unique(total)


class Bands:
    """Ranges of set sizes. Linked sets lie in the same band or in neighbouring
    ones, and are found by the signatures for the larger one's band."""

    def __init__(self, percent: int):
        self.percent, edges = percent, [1]
        while edges[-1] < 1 << 40:
            edges.append(edges[-1] * 100 // percent + 1)
        self.edges = np.array(edges)

    def of(self, size: int) -> int:
        return int(np.searchsorted(self.edges, size, "right")) - 1

    def differences(self, sizes: np.ndarray | int) -> np.ndarray | int:
        """Shingles in which linked sets of that many shingles together can differ."""
        return sizes * (100 - self.percent) // (100 + self.percent)

    def most(self, band: int) -> int:
        return int(self.differences(2 * (int(self.edges[band + 1]) - 1)))

    def signatures(self, shingled: np.ndarray, band: int) -> np.ndarray:
        """For each partition, a hash of every choice of its parts that leaves out as many as may differ."""
        most = self.most(band)
        spare = min(SPARE, most)
        parts, inner = -(-(most + 1) // (spare + 1)), spare + 2 if spare else 1
        sums = np.zeros(parts * inner, np.uint64)
        np.add.at(sums, (shingled % np.uint64(parts * inner)).astype(np.int64), _mixed(shingled + ODD[1]))
        place = _mixed(np.arange(parts, dtype=np.uint64) * ODD[2] + np.uint64(band))
        cells = [sums.reshape(parts, inner)[:, list(chosen)] for chosen in combinations(range(inner), inner - spare)]
        return np.concatenate([_mixed(_mixed(c * ODD[: c.shape[1]]).sum(axis=1) + place + np.uint64(i)) for i, c in enumerate(cells)])

    def sketch(self, shingled: np.ndarray, band: int) -> bytes:
        """For each of the band's bits, whether an odd number of shingles falls on it."""
        bits = -(-(SKETCH_BITS * self.most(band) + 32) // 64) * 64
        at = (_mixed(shingled + ODD[3]) % np.uint64(bits)).astype(np.int64)
        return np.packbits(np.bincount(at, minlength=bits) & 1).tobytes()


def _signed(batches: Iterator[pa.RecordBatch], percent: int, words: int) -> Iterator[pa.RecordBatch]:
    """From (doc_id, node, text): a row for each document, and for each text a
    task meets for the first time its sketches there and rows of signatures."""
    hashes, bands, seen, held, count = _Hashes(), Bands(percent), {}, [], 0
    names = [part.split()[0] for part in FOUND.split(", ")]

    def signature_rows() -> pa.RecordBatch:
        key = pa.array(np.concatenate([x for *_, x in held]).view(np.int64))
        lengths = [len(x) for *_, x in held]
        node, band = (np.repeat(np.array([h[i] for h in held], kind), lengths) for i, kind in ((0, np.int64), (1, np.int32)))
        return pa.RecordBatch.from_arrays([key, pa.array(node), pa.array(band), *(pa.nulls(len(key), t) for t in (pa.int64(), pa.int64(), pa.binary(), pa.binary()))], names)

    for batch in batches:
        rows = []
        for doc_id, node, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            own = after = None
            if node not in seen:
                shingled = _hashed_shingles(text.as_py(), words, hashes)
                seen[node] = len(shingled)
                if len(shingled):
                    band = bands.of(len(shingled))
                    own, after = bands.sketch(shingled, band), bands.sketch(shingled, band + 1)
                    for b in (band, band + 1):
                        held.append((node, b, bands.signatures(shingled, b)))
                        count += len(held[-1][2])
                    if count >= AT_ONCE:
                        yield signature_rows()
                        held, count = [], 0
            rows.append((node, node, None, doc_id, seen[node], own, after))
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds], names)
    if held:
        yield signature_rows()


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and node, those of documents and the signatures that several texts have."""
    last, known = None, False  # the last signature so far, and whether a text before it has it too
    for batch in batches:
        yield batch.filter(batch.column("band").is_null())
        rows = batch.filter(batch.column("band").is_valid())
        if not rows.num_rows:
            continue
        rows = pa.Table.from_batches([rows] if last is None else [last, rows]).combine_chunks()
        key, node = (rows.column(c).to_numpy() for c in ("key", "node"))
        fresh = np.r_[True, (key[1:] != key[:-1]) | (node[1:] != node[:-1])]
        rows, key = rows.filter(pa.array(fresh)), key[fresh]
        same = key[1:] == key[:-1]
        before = np.r_[known, same]
        yield from rows.slice(0, len(key) - 1).filter(pa.array(before[:-1] | same)).to_batches()
        last, known = rows.slice(len(key) - 1).to_batches()[0], bool(before[-1])
    if known:
        yield last


def _by_group(batches: Iterator[pa.RecordBatch], function) -> Iterator[pa.RecordBatch]:
    """``function`` of each group's rows, from rows sorted by ``group``."""
    kept = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch]) if kept is None else pa.concat_tables([kept, pa.Table.from_batches([batch])])
        rows = rows.combine_chunks()
        group = rows.column("group").to_numpy()
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        for start, end in zip(starts[:-1], starts[1:]):
            yield function(rows.slice(start, end - start))
        kept = rows.slice(starts[-1])
    if kept is not None:
        yield function(kept)


def _to_compare(side: np.ndarray) -> np.ndarray:
    """Rows of two blocks are compared across, those of one block (side 2) with each other."""
    return (side[:, None] != side) | ((side == 2)[:, None] & ~np.eye(len(side), dtype=bool))


def _near(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) that may be linked, from groups (group, side, node, n_shingles,
    sketch). Where they are many for the group's size, each node that has one is
    paired with the first such node instead, marked as ``crowd``."""
    bands = Bands(percent)

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        side, node, size = (rows.column(c).to_numpy() for c in ("side", "node", "n_shingles"))
        sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(len(node), -1)
        near, step = _to_compare(side), max(1, AT_ONCE // sketch.size)
        for start in range(0, len(node), step):
            i = slice(start, start + step)
            allowed = bands.differences(size[i, None] + size[None])
            near[i] &= (np.bitwise_count(sketch[i, None] ^ sketch[None]).sum(axis=2, dtype=np.int64) <= allowed) & (abs(size[i, None] - size[None]) <= allowed)
        crowd = np.count_nonzero(near) > 8 * len(node)
        if crowd:
            b = np.flatnonzero(near.any(axis=1))
            a = np.full(len(b), b[0])
        else:
            a, b = np.nonzero(np.triu(near))
        return pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b]), pa.array(np.full(len(a), crowd))], ["a", "b", "crowd"])

    return _by_group(batches, pairs)


def _in_common(sets: list[np.ndarray]) -> np.ndarray:
    """The number of elements that each two sets share."""
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(element, kind="stable")
    owner, starts = owner[order], np.cumsum(times) - times
    common = np.zeros((len(sets), len(sets)), np.float32)
    # Pairs are counted one by one for elements of few sets, by matrix products for the others.
    for n in range(2, 33):
        owners = owner[starts[times == n][:, None] + np.arange(n)]
        for i, j in combinations(range(n), 2):
            np.add.at(common, (owners[:, i], owners[:, j]), 1)
    common += common.T
    many = np.flatnonzero(times > 32)
    for at in range(0, len(many), 1024):
        has = np.zeros((len(sets), len(many[at : at + 1024])), np.float32)
        for column, e in enumerate(many[at : at + 1024]):
            has[owner[starts[e] : starts[e] + times[e]], column] = 1
        common += has @ has.T
    return common


def _joined(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) that connect what is linked in each group (group, side, node, shingled)."""

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        side, node = rows.column("side").to_numpy(), rows.column("node").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in rows.column("shingled")]
        size, common = np.array([len(x) for x in sets]), _in_common(sets)
        linked = _to_compare(side) & (100 * common >= percent * (size[:, None] + size - common))
        first, todo = np.arange(len(node)), np.ones(len(node), bool)
        for start in range(len(node)):
            reached = np.array([start]) if todo[start] else []
            while len(reached):
                todo[reached], first[reached] = False, start
                reached = np.flatnonzero(linked[reached].any(axis=0) & todo)
        b = np.flatnonzero(first != np.arange(len(node)))
        return pa.RecordBatch.from_arrays([pa.array(node[first[b]]), pa.array(node[b])], ["a", "b"])

    return _by_group(batches, pairs)


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    hashes = _Hashes()
    for batch in batches:
        found = [_hashed_shingles(text.as_py(), words, hashes).tobytes() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.binary())], ["node", "shingled"])


def _linked(batches: Iterator[pa.RecordBatch], percent: int, words: int) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) whose texts are similar enough."""
    for batch in batches:
        keep = []
        for one, other in zip(batch.column("text_a"), batch.column("text_b")):
            one, other = shingles(one.as_py(), words), shingles(other.as_py(), words)
            both = len(one & other)
            keep.append(100 * both >= percent * (len(one) + len(other) - both))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _in_blocks(rows: DataFrame, blocks: Column) -> DataFrame:
    """``rows`` (sig, node) with ``group`` and ``side``: each two blocks of a sig's rows form a group."""
    dealt = rows.withColumn("_of", F.ceil(blocks)).withColumn("_mine", F.pmod(F.xxhash64("node"), F.col("_of")))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_of") - 1)))
    side = F.when(F.col("_mine") == F.col("_other"), 2).when(F.col("_mine") < F.col("_other"), 0).otherwise(1)
    return dealt.withColumn("group", F.xxhash64("sig", F.least("_mine", "_other"), F.greatest("_mine", "_other"))).withColumn("side", side)


def _grouped(rows: DataFrame) -> DataFrame:
    return rows.repartition("group").sortWithinPartitions("group", "node")


def _texts_of(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """One row of ``texts`` (node, text) for each of ``nodes``."""
    return texts.join(nodes.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.first("text").alias("text"))


def _crowd_links(together: DataFrame, nodes: DataFrame, texts: DataFrame, percent: int, words: int) -> DataFrame:
    """Links between texts that very many pairs of similar texts connect: each
    such crowd, joined by ``together`` (a, b), is compared as a whole and exactly."""
    crowds = components(together)
    crowds = stored(crowds.unionByName(crowds.select(F.col("component").alias("node"), "component").distinct()).withColumnRenamed("component", "sig"))
    sizes = crowds.join(nodes.select("node", "n_shingles"), "node").groupBy("sig").agg(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    sets = _texts_of(crowds, texts).mapInArrow(partial(_sets, words=words), "node long, shingled binary")
    rows = _in_blocks(crowds.join(sizes, "sig").join(sets, "node"), F.col("blocks")).select("group", "side", "node", "shingled")
    return _grouped(rows).mapInArrow(partial(_joined, percent=percent), "a long, b long")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int, words: int) -> DataFrame:
    """Those of ``pairs`` (a, b) that are linked, by their ``texts`` (node, text)."""
    pairs = stored(pairs.select("a", "b").distinct())
    found = written(_texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), texts))
    one, other = (found.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab")
    return stored(pairs.join(one, "a").join(other, "b").mapInArrow(partial(_linked, percent=percent, words=words), "a long, b long"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col``, ``n_shingles`` (size of the set) and ``component_id``, the
    smallest id that can be reached through links, for every row of ``docs``.

    Words are runs without ASCII white space, with A-Z lower-cased. A text of
    fewer than ``words`` words is one shingle; texts without words, and null
    texts, are linked with nothing, not even each other. Equal texts are always
    linked otherwise. Rows that repeat an id are documents of their own and
    appear as often. A row without an id gets the component of the rows that it
    is linked to, or null. Other columns are not read.
    """
    text = F.col(f"`{text_col}`")
    source = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), F.xxhash64(text).alias("node"), text.alias("text"))
    signed = source.mapInArrow(partial(_signed, percent=percent, words=words), FOUND)
    found = written(signed.repartition("key").sortWithinPartitions("key", "node").mapInArrow(_shared, FOUND))
    rows = found.where("band is null").select("doc_id", "node", "n_shingles", "own", "next")
    signatures = found.where("band is not null").select(F.col("key").alias("sig"), "node", "band")

    # Many signatures are shared by the very same texts; one of them is enough.
    groups = signatures.groupBy("sig").agg(F.count(F.lit(1)).alias("n"), *[F.bit_xor(F.xxhash64(F.lit(i), "node")).alias(f"texts_{i}") for i in range(2)])
    groups = groups.groupBy("n", "texts_0", "texts_1").agg(F.min("sig").alias("sig")).select("sig", "n")
    groups = stored(signatures.join(groups, "sig"))
    edges = F.array(*[F.lit(int(x)) for x in Bands(percent).edges])
    nodes = rows.where("own is not null").dropDuplicates(["node"]).withColumn("own_band", F.size(F.filter(edges, lambda x: x <= F.col("n_shingles"))) - 1)

    texts = source.select("node", "text")
    sketch = F.when(F.col("band") == F.col("own_band"), F.col("own")).otherwise(F.col("next")).alias("sketch")
    asked = _in_blocks(groups, F.col("n") / BLOCK).join(nodes, "node").select("group", "side", "node", "n_shingles", sketch)
    near = stored(_grouped(asked).mapInArrow(partial(_near, percent=percent), "a long, b long, crowd boolean"))
    links = _crowd_links(near.where("crowd").select("a", "b"), nodes, texts, percent, words)
    near = near.where("not crowd").select("a", "b").distinct()

    # First one pair for each text, which joins most of what belongs together; then all others between different parts.
    links = stored(links).unionByName(_confirmed(near.groupBy("b").agg(F.min("a").alias("a")), texts, percent, words))
    parts = components(links)
    sides = [parts.select(F.col("node").alias(c), F.col("component").alias(f"part_{c}")) for c in "ab"]
    rest = near.join(sides[0], "a", "left").join(sides[1], "b", "left").where("coalesce(part_a, a) != coalesce(part_b, b)")
    parts = components(links.unionByName(_confirmed(rest, texts, percent, words)))

    joined = rows.select("doc_id", "node", "n_shingles").join(parts, "node", "left").withColumn("part", F.coalesce("component", "node"))
    smallest = joined.where("n_shingles > 0").groupBy("part").agg(F.min("doc_id").alias("component_id"))
    out = joined.join(smallest, "part", "left")
    return out.select(F.col("doc_id").alias(id_col), "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def shingle_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of shingles and the group of similar documents it belongs to."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
