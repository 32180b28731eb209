"""Token ids in files of independently compressed documents.

A file holds one zstandard frame for each document with its ids as
little-endian unsigned 32-bit integers, then the documents' ids in a skippable
frame, then a seek table with each frame's sizes and checksum (the lower half
of the XXH64 of the uncompressed bytes), laid out as in zstandard's seekable
format. Any zstandard program can unpack the whole file; a reader that wants
some documents finds their frames in the table and unpacks only those.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoopcast.llm.bpe import REMEMBERED, byte_letters, is_latin, tokenizer_spec
from hoopcast.llm.common import read_table, stored
from hoopcast.llm.files import new_folder, open_input, open_output

WORD_BPE = "word_bpe_49k.json"
END = 1
#: Magic numbers of skippable frames and of the seekable format.
IDS_FRAME, TABLE_FRAME, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
MANIFEST = "file int, path string, n_docs long, n_tokens long"


class WordEncoder(dict):
    """Encodes texts with the tokenizers library, each different word once. The
    tokenizer must drop white space and treat words on their own."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merged = self.tokenizer.model.tokenize
        self.letters = {b: c for c, b in byte_letters().items()}

    def _library(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        core = word.rstrip(punctuation)
        if not (core.isalpha() and is_latin(core)):
            ids = self._library(word)
        elif core != word:  # letters end where punctuation starts
            ids = self[core] + self[word[len(core):]]
        else:  # lower-casing is all that happens to such a word before the merges
            core = core.lower()
            letters = core if core.isascii() else "".join(map(self.letters.__getitem__, core.encode()))
            ids = b"".join(t.id.to_bytes(4, "little") for t in self.merged(letters))
        if len(word) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to Python, but not to the tokenizer
            return self._library(text)
        if is_latin(text) and "<|" not in text:
            text = text.lower()  # fewer different words
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(1)
def word_encoder(spec: str) -> WordEncoder:
    return WordEncoder(spec)


def write_token_file(stream, documents: Iterable[tuple[int | None, int, int, bytes]]) -> tuple[int, int]:
    """Write (id, uncompressed bytes, checksum, frame) rows and the closing
    tables; a null id is written as the smallest integer. Returns the numbers
    of documents and of token ids."""
    names, table, total = [], bytearray(), 0
    for name, size, checksum, frame in documents:
        stream.write(frame)
        names.append(np.iinfo("<i8").min if name is None else name)
        table += struct.pack("<III", len(frame), size, checksum)
        total += size // 4
    ids = np.array(names, "<i8").tobytes()
    stream.write(struct.pack("<II", IDS_FRAME, len(ids)) + ids)
    table += struct.pack("<III", 8 + len(ids), 0, 0) + struct.pack("<IBI", len(names) + 1, CHECKSUMS, SEEKABLE)
    stream.write(struct.pack("<II", TABLE_FRAME, len(table)) + table)
    return len(names), total


class TokenFile:
    """Reads documents of a token file by position; ``ids`` has their ids,
    ``n_tokens`` and ``starts`` their lengths and places within the file."""

    def __init__(self, file):
        self.file = file
        n, flags, magic = struct.unpack("<IBI", self._at(file.size() - 9, 9))
        if (flags, magic) != (CHECKSUMS, SEEKABLE):
            raise ValueError("not a token file")
        self.table = np.frombuffer(self._at(file.size() - 9 - 12 * n, 12 * n), "<u4").reshape(-1, 3)
        self.offsets = np.r_[0, np.cumsum(self.table[:, 0], dtype=np.int64)]
        self.ids = np.frombuffer(self._at(int(self.offsets[-2]) + 8, 8 * (n - 1)), "<i8")
        self.n_tokens = self.table[:-1, 1].astype(np.int64) // 4
        self.starts = np.cumsum(self.n_tokens) - self.n_tokens

    def _at(self, offset: int, size: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(size)

    def read(self, position: int) -> bytes:
        """One document's ids, unpacked from its own frame and checked."""
        import xxhash
        import zstandard

        packed, size, checksum = map(int, self.table[position])
        data = zstandard.ZstdDecompressor().decompress(self._at(int(self.offsets[position]), packed), max_output_size=max(size, 1))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"checksum of document {self.ids[position]} does not match")
        return data


def _frames(batches: Iterator[pa.RecordBatch], spec: Broadcast, cuts: list[int]) -> Iterator[pa.RecordBatch]:
    import xxhash
    import zstandard

    words, pack = word_encoder(spec.value), zstandard.ZstdCompressor(level=1)
    for batch in batches:
        sizes, sums, frames = [], [], []
        for text in batch.column(1):
            data = words.encode(text.as_py() or "") + struct.pack("<I", END)
            sizes.append(len(data))
            sums.append(xxhash.xxh64_intdigest(data) & 0xFFFFFFFF)
            frames.append(pack.compress(data))
        ids = batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy()
        file = np.searchsorted(np.array(cuts, np.int64), ids).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(file), batch.column(0), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.array(frames, pa.binary())],
            ["file", "id", "size", "checksum", "frame"])


def _written(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    """One file of each task's rows, which have one file number."""
    first = next((b for b in batches if b.num_rows), None)
    if first is None:
        return
    number = first.column(0)[0].as_py()

    def rows() -> Iterator[tuple]:
        for batch in chain([first], batches):
            yield from zip(*(batch.column(i).to_pylist() for i in range(1, 5)))

    path, stream = open_output(folder, f"tokens-{number:06d}", ".zst")
    with stream:
        n_docs, n_tokens = write_token_file(stream, rows())
    yield pa.RecordBatch.from_pylist([{"file": number, "path": path, "n_docs": n_docs, "n_tokens": n_tokens}],
                                     pa.schema([("file", pa.int32()), ("path", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))


def write_tokens(docs: DataFrame, folder: str, spec: Broadcast, id_col: str = "doc_id", text_col: str = "text", files: int | None = None) -> DataFrame:
    """Encode every whole text, end it with id 1, and write all in ascending id
    order; returns the manifest: file number, path, documents, token ids.

    Each file takes a range of ids, about as many rows as the others; there are
    as many files as ``docs`` has partitions, or ``files``. A null text is
    empty: its document is the end id alone. Rows that repeat an id all
    appear, next to each other; rows without an id come first. Other columns
    are not read. An empty table gives an empty manifest.
    """
    source = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    files = files or max(1, source.rdd.getNumPartitions())
    cuts = source.agg(F.percentile_approx("id", [i / files for i in range(1, files)] or [0.5], 10 * files)).first()[0] or []
    cuts = sorted(set(cuts)) if files > 1 else []
    frames = source.mapInArrow(partial(_frames, spec=spec, cuts=cuts), "file int, id long, size long, checksum long, frame binary")
    placed = frames.repartitionById(len(cuts) + 1, "file").sortWithinPartitions("id")
    return stored(placed.mapInArrow(partial(_written, folder=folder), MANIFEST))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            with open_input(path) as file:
                tokens, at = TokenFile(file), 0
                while at < len(tokens.ids):
                    # Documents of some MB together, or one larger one.
                    end = max(at + 1, int(np.searchsorted(tokens.starts, tokens.starts[at] + 2_000_000)))
                    ids = pa.array(tokens.ids[at:end], mask=tokens.ids[at:end] == np.iinfo(np.int64).min)
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array(tokens.starts[at:end] + first), pa.array(tokens.n_tokens[at:end]), pa.array([tokens.read(i) for i in range(at, end)], pa.binary())],
                        ["id", "start", "n_tokens", "ids"])
                    at = end


def read_tokens(manifest: DataFrame) -> DataFrame:
    """(id, start, n_tokens, ids) of all documents in the manifest's files:
    ``start`` counts the ids of all documents before, ``ids`` are bytes."""
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    files = manifest.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("first"))
    return files.repartition(max(1, manifest.count())).mapInArrow(_read, "id long, start long, n_tokens long, ids binary")


def token_output(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's place, length and checksum in the token files written from all texts."""
    spec = tokenizer_spec(spark, tokenizer_dir, WORD_BPE)
    manifest = write_tokens(read_table(spark, tables_dir, "documents"), new_folder(spark, "tokens"), spec)
    return read_tokens(manifest).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
