"""A quality filter from a language model of trusted text.

An interpolated trigram model with modified Kneser-Ney smoothing is trained on
all documents labelled as good that do not set the thresholds. The log
probability of a word is a sum of weights of the n-grams around it, each
independent of the others, so a text is scored by looking up its n-grams in one
table. The table is dealt into shards by n-gram; documents send each shard
their n-grams, packed, and add up what comes back. They do so in blocks, which
bounds the disk that the packed n-grams take. A document is rejected if its
perplexity exceeds what all but a small share of the trusted documents of its
language have.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from operator import eq

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.llm.common import Scratch, delete_folder, free_exchanges, free_name, read_table, with_columns_of, written
from hoopcast.session import fresh_path

#: Share of the trusted documents of a language with a lower perplexity than its threshold.
TRUSTED_SHARE = 0.99
#: Words at the average of trusted text that a document's mean is computed with, as short texts vary more.
PRIOR_WORDS = 20
#: Trusted documents a language needs for a threshold; without one, its documents are kept.
MIN_TRUSTED = 50
#: The most frequent n-grams, which every task looks up by itself, so that no shard is asked for them over and over.
FREQUENT = 100_000
#: Characters of training text for each shard, and shards at least.
SHARD_CHARS, MIN_SHARDS = 6_000_000, 25
#: Parts in which n-grams meet the shorter ones they fall back on, which bounds the disk that their exchanges take.
PARTS = 4
#: Blocks of documents at most, and documents that are worth one.
BLOCKS, BLOCK_DOCS = 16, 12_500
#: Words whose n-grams are packed at once.
PACKED_WORDS = 500_000
START, UNKNOWN = 1, 2
WEIGHTS = tuple[np.ndarray, np.ndarray, np.ndarray]
PACKED = "shard int, row long, doc_id long, lang string, n_words long, surprise double, rows binary, places binary, grams binary"
WEIGHT_ROWS = "shard int, gram long, n long, own float, next float, p float"
SCORED = "row long, doc_id long, lang string, n_words long, surprise double"


class _Ids(dict):
    """Words as 32 bits of their hash, remembered for as many as fit. Of a million
    different words, about 100 share their number with another."""

    def __missing__(self, word: str) -> int:
        import xxhash

        if len(self) >= 500_000:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass")) & 0xFFFFFFFF
        return value


def _numbered(words: list[str], ids: _Ids) -> np.ndarray:
    """Words as numbers, behind two start marks."""
    return np.fromiter((START, START, *map(ids.__getitem__, words)), np.uint64, len(words) + 2)


def _pairs(words: np.ndarray) -> np.ndarray:
    """Each word and the next in 64 bits."""
    return (words[:-1] << np.uint64(32)) | words[1:]


def _triples(pairs: np.ndarray, last: np.ndarray) -> np.ndarray:
    """A hash of each pair and the word behind it."""
    mixed = (pairs * np.uint64(0x9E3779B97F4A7C15)) ^ (last.astype(np.uint64) + np.uint64(0x632BE59BD9B4E019))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _shard(grams: np.ndarray, shards: int) -> np.ndarray:
    """The shard of a word or pair; ``SHARD`` is the same in SQL. A triple is where
    its last two words are. An odd number of shards spreads the pairs of any one word."""
    return ((grams >> np.uint64(1)) % np.uint64(shards)).astype(np.uint16 if shards < 1 << 16 else np.int64)


SHARD = "cast(pmod(shiftrightunsigned(gram, 1), {}) as int)"


def _dealt(shard: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """A row for each shard, with its part of every column packed into bytes."""
    order, ends = np.argsort(shard, kind="stable"), np.cumsum(np.bincount(shard))
    some = np.flatnonzero(np.diff(ends, prepend=0))
    starts = np.r_[0, ends][some]
    packed = [pa.array([c[a:b].tobytes() for a, b in zip(starts, ends[some])], pa.binary()) for c in (x[order] for x in columns)]
    return pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), *packed], ["shard", *"abcd"[: len(columns)]])


def _by_shard(batches: Iterator[pa.RecordBatch], *kinds: type) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Each shard's whole columns, from packed rows in the order of shards."""
    shard, parts = None, []
    for batch in batches:
        for k, *packed in zip(*batch.columns):
            if k.as_py() != shard:
                if parts:
                    yield shard, [np.concatenate(x) for x in zip(*parts)]
                shard, parts = k.as_py(), []
            parts.append([np.frombuffer(x.as_buffer(), kind) for x, kind in zip(packed, kinds)])
    if parts:
        yield shard, [np.concatenate(x) for x in zip(*parts)]


def _shard_table(path: str, shard: int, columns: list[str]) -> pa.Table | None:
    system, folder = fs.FileSystem.from_uri(path)
    folder = f"{folder}/shard={shard}"
    if system.get_file_info(folder).type != fs.FileType.Directory:
        return None
    return ds.dataset(folder, filesystem=system, format="parquet").to_table(columns)


def _counted(contexts: np.ndarray, last: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different trigrams in order, with the sums of their counts."""
    order = np.lexsort((last, contexts))
    contexts, last = contexts[order], last[order]
    starts = np.flatnonzero(np.r_[True, (contexts[1:] != contexts[:-1]) | (last[1:] != last[:-1])])
    return contexts[starts], last[starts], np.add.reduceat(n[order], starts)


def _trigrams(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Trigrams counted within some texts at a time, dealt out by their first two words."""
    ids, held, n = _Ids(), [], 0

    def counted() -> pa.RecordBatch:
        contexts = np.concatenate([_pairs(words)[:-1] for words in held])
        last = np.concatenate([words[2:] for words in held]).astype(np.uint32)
        contexts, last, counts = _counted(contexts, last, np.ones(len(last), np.int64))
        return _dealt(_shard(contexts, shards), contexts, last, counts)

    for batch in batches:
        for text in batch.column(0):
            words = (text.as_py() or "").split()
            if words:
                held.append(_numbered(words, ids))
                n += len(words)
            if n >= PACKED_WORDS:
                yield counted()
                held, n = [], 0
    if held:
        yield counted()


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, columns in _by_shard(batches, np.uint64, np.uint32, np.int64):
        contexts, last, n = _counted(*columns)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(n), shard, np.int32)), pa.array(contexts.view(np.int64)), pa.array(last.astype(np.int64)), pa.array(n)], ["shard", "context", "last", "n"])


def _contexts(batches: Iterator[pa.RecordBatch], path: str, discounts: list[float]) -> Iterator[tuple]:
    """Each whole shard of counted trigrams: (shard, contexts, last words, counts, what
    is taken off each, where a context starts, what is taken off it in all)."""
    for batch in batches:
        for shard in batch.column(0).to_pylist():
            table = _shard_table(path, shard, ["context", "last", "n"])
            if table is not None and len(table):
                contexts, last, n = (table.column(c).to_numpy() for c in ("context", "last", "n"))
                order = np.argsort(contexts, kind="stable")
                contexts, last, n = contexts[order].view(np.uint64), last[order].astype(np.uint64), n[order]
                off = np.array(discounts)[np.minimum(n, 3) - 1]
                starts = np.flatnonzero(np.r_[True, contexts[1:] != contexts[:-1]])
                yield shard, contexts, last, n, off, starts, np.add.reduceat(off, starts)


def _weights(shard: int, grams: np.ndarray, n: np.ndarray, own: np.ndarray, after: np.ndarray) -> pa.RecordBatch:
    """Rows of the model's table; only pairs have a probability there."""
    columns = (np.full(len(n), shard, np.int32), grams.view(np.int64), n, own.astype(np.float32), after.astype(np.float32), np.zeros(len(n), np.float32))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["shard", "gram", "n", "own", "next", "p"])


def _shares_left(batches: Iterator[pa.RecordBatch], path: str, discounts: list[float]) -> Iterator[pa.RecordBatch]:
    """Weights of trigrams' contexts: the logarithm of the share left to shorter n-grams."""
    for shard, contexts, _, n, _, starts, left in _contexts(batches, path, discounts):
        none = np.zeros(len(starts), np.int64)
        yield _weights(shard, contexts[starts], none, none, np.log(left / np.add.reduceat(n, starts)))


def _ratios(batches: Iterator[pa.RecordBatch], path: str, shards: int, part: int, discounts: list[float]) -> Iterator[pa.RecordBatch]:
    """Trigrams of one part, dealt out by their last two words, with their own share of
    the context's probability for one of the share left to shorter n-grams."""
    for _, contexts, last, n, off, starts, left in _contexts(batches, path, discounts):
        ratio = (n - off) / np.repeat(left, np.diff(np.r_[starts, len(n)]))
        rest = (contexts << np.uint64(32)) | last
        shard = _shard(rest, shards)
        columns = (shard, (contexts >> np.uint64(32)).astype(np.uint32), rest, ratio.astype(np.float32), n)
        yield _dealt(*(c[shard % PARTS == part] for c in columns))


def _weighted(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Weights of trigrams, by the probabilities of pairs in the same shard."""
    for shard, (first, rest, ratio, n) in _by_shard(batches, np.uint32, np.uint64, np.float32, np.int64):
        table = _shard_table(path, shard, ["gram", "p"])
        pairs, p = table.column("gram").to_numpy().view(np.uint64), table.column("p").to_numpy()
        pairs, p = pairs[p > 0], p[p > 0]
        order = np.argsort(pairs)
        below = p[order][np.searchsorted(pairs, rest, sorter=order)]
        grams = _triples((first.astype(np.uint64) << np.uint64(32)) | (rest >> np.uint64(32)), rest & np.uint64(0xFFFFFFFF))
        yield _weights(shard, grams, n, np.log1p(ratio / below), np.zeros(len(n)))


def _discounts(counts: DataFrame) -> list[float]:
    """What is taken off counts of 1, 2 and more."""
    seen = dict(counts.where("n <= 4").groupBy("n").count().collect())
    n1, n2, n3, n4 = (max(seen.get(i, 0), 1) for i in range(1, 5))
    y = n1 / (n1 + 2 * n2)
    # Kept between 0 and the count itself where few counts are seen.
    return [min(max(i - (i + 1) * y * b / a, 0.1), i - 0.1) for i, (a, b) in enumerate([(n1, n2), (n2, n3), (n3, n4)], 1)]


def _off(discounts: list[float]) -> Column:
    return F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])


@dataclass
class KneserNey:
    """Weights of n-grams: as the last words of a context's continuation (``own``)
    and as the context of the next word (``next``). ``unknown`` is the log
    probability of an unknown word, to which the weights are added."""

    path: str
    shards: int
    frequent: WEIGHTS
    unknown: float


def _merged(table: pa.Table) -> WEIGHTS:
    """Sorted n-grams and the sums of their weights."""
    grams = table.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(grams)
    grams = grams[order]
    starts = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]]) if len(grams) else np.zeros(0, int)
    sums = (np.add.reduceat(table.column(c).to_numpy()[order], starts) if len(grams) else np.zeros(0, np.float32) for c in ("own", "next"))
    return grams[starts], *sums


def _look_up(table: WEIGHTS, grams: np.ndarray, final: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which n-grams the table has, and their weights; those that end a text are no context."""
    if not len(table[0]):
        return np.zeros(len(grams), bool), np.zeros(0)
    at = np.minimum(np.searchsorted(table[0], grams), len(table[0]) - 1)
    found = table[0][at] == grams
    at = at[found]
    return found, table[1][at] + np.where(final[found], 0, table[2][at])


def train(texts: DataFrame) -> KneserNey:
    """The model of all ``texts`` (one column).

    Trigrams are counted in shards of their first two words, where the sums of
    their contexts need no exchange. Shorter n-grams follow from them, as they
    count in how many different contexts they occur. Then each trigram goes to the
    shard of its last two words, where it meets the probability it falls back on.
    """
    spark = texts.sparkSession
    scratch, path = Scratch(spark), fresh_path(spark, "ngrams")
    # Kept first, as choosing them may have sent the texts through an exchange.
    texts = scratch.write(texts)
    free_exchanges(spark)
    chars = texts.agg(F.sum(F.length(texts.columns[0]).cast("long"))).first()[0] or 0
    shards = max(MIN_SHARDS, math.ceil(chars / SHARD_CHARS)) | 1

    def sharded(packed: DataFrame) -> DataFrame:
        return packed.repartition(shards, "shard").sortWithinPartitions("shard")

    def deal(rows: DataFrame) -> None:
        rows.write.mode("append").option("compression", "zstd").partitionBy("shard").parquet(path)
        free_exchanges(spark)

    packed = texts.mapInArrow(partial(_trigrams, shards=shards), "shard int, a binary, b binary, c binary")
    three = scratch.write(sharded(packed).mapInArrow(_summed, "shard int, context long, last long, n long"), "shard")
    scratch.clear(but=three)
    one_more = F.count(F.lit(1)).alias("n")
    two = scratch.write(three.groupBy(F.expr("shiftleft(context, 32) | last").alias("gram")).agg(one_more))
    free_exchanges(spark)
    two = two.select("gram", "n", F.expr("shiftrightunsigned(gram, 32)").alias("context"), F.expr("gram & 4294967295L").alias("last"))
    one = scratch.write(two.groupBy(F.col("last").alias("gram")).agg(one_more))

    off = _off(_discounts(one))
    words, total, back = one.agg(one_more, F.coalesce(F.sum("n"), F.lit(1)), F.coalesce(F.sum(off) / F.sum("n"), F.lit(1.0))).first()
    unknown = back / (words + 1)
    p1 = one.select("gram", "n", ((F.col("n") - off) / total + unknown).alias("p"))
    off = _off(_discounts(two))
    contexts = scratch.write(two.groupBy("context").agg(F.sum("n").alias("total"), (F.sum(off) / F.sum("n")).alias("back")))
    pairs = two.join(contexts, "context").join(p1.select(F.col("gram").alias("last"), F.col("p").alias("below")), "last")
    pairs = pairs.select("gram", "n", ((F.col("n") - off) / F.col("total")).alias("own"), (F.col("back") * F.col("below")).alias("rest"))
    rows = pairs.selectExpr("gram", "n", "log1p(own / rest) as own", "0D as next", "own + rest as p")
    rows = rows.unionByName(p1.selectExpr("gram", "n", f"ln(p / {unknown!r}D) as own", "0D as next", "0D as p"))
    rows = rows.unionByName(contexts.selectExpr("context as gram", "0L as n", "0D as own", "ln(back) as next", "0D as p"))
    rows = rows.select("gram", "n", *(F.col(c).cast("float").alias(c) for c in ("own", "next", "p")), F.expr(SHARD.format(shards)).alias("shard"))
    for part in range(PARTS):
        deal(rows.where(F.col("shard") % PARTS == part).repartition(shards, "shard"))
    del two, one, p1, contexts, pairs, rows
    scratch.clear(but=three)
    each, known = spark.range(0, shards, 1, shards), {"path": scratch.path(three), "discounts": _discounts(three)}
    deal(each.mapInArrow(partial(_shares_left, **known), WEIGHT_ROWS))
    for part in range(PARTS):
        packed = each.mapInArrow(partial(_ratios, shards=shards, part=part, **known), "shard int, a binary, b binary, c binary, d binary")
        deal(sharded(packed).mapInArrow(partial(_weighted, path=path), WEIGHT_ROWS))
    scratch.clear()

    table = spark.read.schema("gram long, n long, own float, next float, shard int").parquet(path)
    most = table.orderBy(F.desc("n"), "gram").limit(FREQUENT).select("gram").distinct()
    return KneserNey(path, shards, _merged(table.join(F.broadcast(most), "gram").select("gram", "own", "next").toArrow()), math.log(unknown))


def _packed(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    """A row for each document, with the weights of frequent n-grams, and rows of
    the other n-grams for each shard: ``places`` has twice the document's place in
    ``rows``, plus one for n-grams that end it."""
    known, schema, held, words_held = _Ids(), pa.schema([
        ("shard", pa.int32()), ("row", pa.int64()), ("doc_id", pa.int64()), ("lang", pa.string()), ("n_words", pa.int64()), ("surprise", pa.float64()),
        ("rows", pa.binary()), ("places", pa.binary()), ("grams", pa.binary())]), [], 0
    frequent, shards, unknown = model.value.frequent, model.value.shards, model.value.unknown

    def packed() -> pa.RecordBatch:
        grams = np.concatenate([x for *_, parts in held for x in parts])
        # A trigram is asked for where its last two words are.
        shard = _shard(np.concatenate([x for *_, (words, pairs, _) in held for x in (words, pairs, pairs[1:])]), shards)
        sizes = np.array([[len(x) for x in parts] for *_, parts in held])
        places = np.repeat(np.repeat(np.arange(len(held), dtype=np.uint32) * 2, 3), sizes.ravel())
        places[np.cumsum(sizes.ravel())[sizes.ravel() > 0] - 1] += 1
        found, weight = _look_up(frequent, grams, places % 2 == 1)
        sums = np.bincount(places[found] // 2, weight, len(held))
        rows = [{"shard": row % shards, "row": row, "doc_id": id_, "lang": lang, "n_words": n, "surprise": -n * unknown - sums[i]} for i, (row, id_, lang, n, _) in enumerate(held)]
        grams, places, shard = grams[~found], places[~found], shard[~found]
        order = np.argsort(shard, kind="stable")
        grams, places, ends = grams[order], places[order], np.cumsum(np.bincount(shard, minlength=shards))
        numbers = np.array([row for row, *_ in held], np.int64).tobytes()
        for k, (start, end) in enumerate(zip(np.r_[0, ends[:-1]], ends)):
            if start < end:
                rows.append({"shard": k, "rows": numbers, "places": places[start:end].tobytes(), "grams": grams[start:end].tobytes()})
        return pa.RecordBatch.from_pylist(rows, schema)

    for batch in batches:
        for row, id_, lang, text in zip(*(batch.column(i) for i in range(4))):
            words = (text.as_py() or "").split()
            ids = _numbered(words, known)
            # A word that repeats the one before counts as unknown, or loops of frequent words would pass for fluent text.
            ids[3:][np.fromiter(map(eq, words[1:], words), bool, max(len(words) - 1, 0))] = UNKNOWN
            pairs = _pairs(ids)
            held.append((row.as_py(), id_.as_py(), lang.as_py(), len(words), (ids[1:], pairs, _triples(pairs[:-1], ids[2:])) if words else (ids[:0],) * 3))
            words_held += len(words)
            if words_held >= PACKED_WORDS:
                yield packed()
                held, words_held = [], 0
    if held:
        yield packed()


def _answered(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Sums of weights by document, from packed rows in the order of shards."""
    loaded, table = None, None
    for batch in batches:
        whole = batch.filter(batch.column("grams").is_null())
        yield pa.RecordBatch.from_arrays([whole.column(i) for i in range(1, 6)], ["row", "doc_id", "lang", "n_words", "surprise"])
        asked = batch.filter(batch.column("grams").is_valid())
        for shard, rows, places, grams in zip(*(asked.column(c) for c in ("shard", "rows", "places", "grams"))):
            if shard.as_py() != loaded:
                loaded = shard.as_py()
                table = _shard_table(path, loaded, ["gram", "own", "next"])
                table = (np.zeros(0),) * 3 if table is None else _merged(table)
            places = np.frombuffer(places.as_buffer(), np.uint32)
            found, weight = _look_up(table, np.frombuffer(grams.as_buffer(), np.uint64), places % 2 == 1)
            rows = np.frombuffer(rows.as_buffer(), np.int64)
            sums = np.bincount(places[found] // 2, weight, len(rows))
            some = np.flatnonzero(sums)
            none = [pa.nulls(len(some), kind) for kind in (pa.int64(), pa.string(), pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(rows[some]), *none, pa.array(-sums[some], pa.float64())], ["row", "doc_id", "lang", "n_words", "surprise"])


def surprises(docs: DataFrame, model: KneserNey) -> DataFrame:
    """(doc_id, lang, n_words, surprise): the sum of -log p over each whole text."""
    spark = docs.sparkSession
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("text"))
    shared, done = spark.sparkContext.broadcast(model), []
    blocks = min(BLOCKS, max(1, math.ceil(docs.count() / BLOCK_DOCS)))
    for k in range(blocks):
        block = source.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)) == k).select(F.monotonically_increasing_id().alias("row"), "doc_id", "lang", "text")
        asked = block.mapInArrow(partial(_packed, model=shared), PACKED).repartition(model.shards, "shard").sortWithinPartitions("shard")
        sums = asked.mapInArrow(partial(_answered, path=model.path), SCORED).groupBy("row").agg(
            F.max("doc_id").alias("doc_id"), F.max("lang").alias("lang"), F.max("n_words").alias("n_words"), F.round(F.sum("surprise"), 4).alias("surprise"))
        done.append(written(sums.drop("row")))
        del block, asked, sums
        free_exchanges(spark)
    return reduce(DataFrame.unionByName, done)


def judge(docs: DataFrame, labels: DataFrame, trusted_share: float = TRUSTED_SHARE) -> DataFrame:
    """doc_id, lang, n_words, perplexity, threshold and ``kept`` for every row of
    ``docs`` (doc_id, text, lang).

    Trusted are documents that ``labels`` (doc_id, quality, toxic) calls good and
    not toxic. One half of them trains the model; the other half gives the threshold of each language: the perplexity that
    ``trusted_share`` of them stay below. Languages with few trusted documents,
    and a null language, have no threshold, as other languages say nothing about
    theirs: all their documents are kept. So are texts without words, which have
    the average perplexity of trusted text. Ids may repeat; rows that do are
    judged one by one.
    """
    trusted = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select(F.col("doc_id").alias("_trusted")).distinct()
    half = F.pmod(F.xxhash64("_trusted"), F.lit(2))
    model = train(docs.join(trusted.where(half == 0), F.col("doc_id") == F.col("_trusted"), "left_semi").select("text"))
    scored = surprises(docs, model)
    delete_folder(model.path)
    held_out = written(scored.join(trusted.where(half == 1), F.col("doc_id") == F.col("_trusted"), "left_semi"))

    overall = held_out.agg(F.sum("surprise") / F.greatest(F.sum("n_words"), F.lit(1))).first()[0] or 0.0
    usual = held_out.groupBy("lang").agg((F.sum("surprise") / F.greatest(F.sum("n_words"), F.lit(1))).alias("usual"), F.count(F.lit(1)).alias("n"))
    usual = written(usual.where((F.col("n") >= MIN_TRUSTED) & F.col("lang").isNotNull()).select("lang", "usual"))
    mean = (F.col("surprise") + PRIOR_WORDS * F.coalesce("usual", F.lit(overall))) / (F.col("n_words") + PRIOR_WORDS)
    limits = held_out.join(usual, "lang").groupBy("lang").agg(F.percentile_approx(mean, trusted_share, 10_000).alias("limit"))
    # Written first, so that Spark knows its size and need not deal all documents by language.
    judged = scored.join(written(usual.join(limits, "lang")), "lang", "left").select("doc_id", "lang", "n_words", mean.alias("mean"), "limit")
    return judged.select(
        "doc_id", "lang", "n_words", F.exp("mean").alias("perplexity"), F.exp("limit").alias("threshold"),
        F.coalesce((F.col("mean") <= F.col("limit")) | (F.col("n_words") == 0), F.lit(True)).alias("kept"))


def quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's perplexity and whether the quality filter keeps it."""
    return judge(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the quality filter keeps; same columns. Rows that repeat
    an id, or have none, are judged one by one."""
    # Rows are told apart by a number, written with them so that it stays the same.
    row = free_name(docs, "_row")
    rows = written(docs.withColumn(row, F.monotonically_increasing_id()))
    numbered = rows.select(F.col(row).alias("doc_id"), "lang", "text")
    of_rows = rows.select(F.col(row).alias("_row"), F.col("doc_id").alias("_id")).join(labels, F.col("_id") == labels["doc_id"])
    rejected = judge(numbered, of_rows.select(F.col("_row").alias("doc_id"), "quality", "toxic")).where("not kept").select(F.col("doc_id").alias("_rejected"))
    return with_columns_of(rows.join(rejected, F.col(row) == F.col("_rejected"), "left_anti"), docs)
