"""Byte-pair encoding without replaying merges.

Byte-pair encoding has one last token for every prefix of a word. So a word
is encoded from left to right: an automaton over the whole vocabulary gives
the tokens that end at each place, and the one that fits behind the last
token of the prefix before it is the last token of the longer prefix. Going
back from the end along these tokens gives the ids. Two tokens fit if no merge
across their border would have come before the merges that built them.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.llm.common import read_table

BYTE_BPE = "byte_bpe_50k.json"
#: Words whose ids a Python worker remembers; more than these start it anew.
REMEMBERED = 500_000
#: White space as Unicode defines it, which is what splits words.
BLANKS = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
#: Ids that are returned at once, so that batches of long texts stay small.
BATCH_IDS = 4_000_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary:
    printable bytes stand for themselves, the others follow from code point 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def is_latin(text: str) -> bool:
    """Whether a text has only Latin-1 characters, which have no combining marks
    and one lower-case letter each."""
    try:
        return text.isascii() or bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


class Encoder:
    """Encodes and decodes with a tokenizer file of byte-level BPE that has no
    normalizer. Special tokens in a text get their own ids."""

    def __init__(self, spec: str):
        import ahocorasick
        from tokenizers import Tokenizer

        parts = json.loads(spec)
        vocab, merges = parts["model"]["vocab"], parts["model"]["merges"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.split = Tokenizer.from_str(spec).pre_tokenizer.pre_tokenize_str
        self.halves: dict[int, tuple[int, int]] = {}
        self.rank: dict[tuple[int, int], int] = {}
        self.made = dict.fromkeys(vocab.values(), -1)  # the rank of the merge that makes a token; -1: a single byte
        self.matches = ahocorasick.Automaton()
        for letter in byte_letters():
            self.matches.add_word(letter, (1, vocab[letter]))
        for rank, (left, right) in enumerate(merges):
            pair, token = (vocab[left], vocab[right]), vocab[left + right]
            self.rank.setdefault(pair, rank)
            # A merge whose parts never meet makes a token that no text gets.
            if token not in self.halves and all(self.made[x] >= 0 or len(s) == 1 for x, s in zip(pair, (left, right))) and self._apart(*pair, rank):
                self.halves[token], self.made[token] = pair, rank
                self.matches.add_word(left + right, (len(left + right), token))
        self.matches.make_automaton()
        self.fits: dict[tuple[int, int], bool] = {}
        letters = byte_letters()
        self.letters = {b: c for c, b in letters.items()}
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.bytes = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for text, token in vocab.items():
            self.bytes[token] = bytes(letters[c] for c in text)
        for text, token in self.special.items():
            self.bytes[token] = text.encode()
        self.specials = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.first, self.after = Remembered(self, ""), Remembered(self, " ")

    def _apart(self, left: int, right: int, limit: float) -> bool:
        """Whether no merge of a lower rank than ``limit`` joins the two tokens'
        inner ends while they are built. Takes them apart again, last merge first."""
        while True:
            if self.rank.get((left, right), limit) < limit:
                return False
            if self.made[left] > self.made[right]:
                limit = self.made[left]
                left = self.halves[left][1]
            elif self.made[right] >= 0:
                limit = self.made[right] + 1  # of equal merges the left one comes first
                right = self.halves[right][0]
            else:
                return True

    def piece(self, letters: str) -> list[int]:
        """The ids of one piece that no merge crosses, given in byte letters."""
        last: list[tuple[int, int] | None] = [None] * len(letters)
        for end, (size, token) in self.matches.iter(letters):
            if last[end] is None:
                start = end - size
                if start >= 0:
                    before = last[start]
                    if before is None:
                        continue
                    pair = (before[1], token)
                    fits = self.fits.get(pair)
                    if fits is None:
                        if len(self.fits) > 4 * REMEMBERED:
                            self.fits.clear()
                        fits = self.fits[pair] = self._apart(*pair, float("inf"))
                    if not fits:
                        continue
                last[end] = (start, token)
        ids, at = [], len(letters) - 1
        while at >= 0:
            at, token = last[at]
            ids.append(token)
        return ids[::-1]

    def word(self, text: str) -> bytes:
        """The ids of a part that starts at white space or at the text's start."""
        core = text.rstrip(punctuation)
        bare = core.removeprefix(" ")
        if not (bare.isalpha() and is_latin(bare)):
            pieces = [p for p, _ in self.split(text)]
        elif core != text:  # letters end where punctuation starts
            return (self.first if bare == core else self.after)[bare] + self.first[text[len(core):]]
        else:  # the usual word needs no splitting
            pieces = ["".join(map(self.letters.__getitem__, core.encode()))]
        return np.array([i for p in pieces if p for i in self.piece(p)], "<i4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        if self.specials and any(s in text for s in self.special):
            parts = self.specials.split(text)
            return b"".join(np.array([self.special[p]], "<i4").tobytes() if p in self.special else self._plain(p) for p in parts if p)
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if not text:
            return b""
        if any(b + " " in text for b in BLANKS):  # runs of white space are split as a whole
            return b"".join(map(self.first.__getitem__, PARTS.findall(text)))
        head, *rest = text.split(" ")
        return (self.first[head] if head else b"") + b"".join(map(self.after.__getitem__, rest))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


#: White space and what follows it up to the next white space.
PARTS = re.compile(f"[{BLANKS}]*[^{BLANKS}]+|[{BLANKS}]+")


class Remembered(dict):
    """Ids of parts that came before, each behind the same ``start``."""

    def __init__(self, encoder: Encoder, start: str):
        self.encoder, self.start = encoder, start

    def __missing__(self, part: str) -> bytes:
        ids = self.encoder.word(self.start + part)
        if len(part) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[part] = ids
        return ids


@lru_cache(1)
def encoder(spec: str) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(spec)


def tokenizer_spec(spark: SparkSession, tokenizer_dir: str | None, name: str) -> Broadcast:
    """The tokenizer file ``name`` of a folder (default: $TOKENIZER_DIR), read on the driver: a few MB."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _id_lists(ids: list[bytes]) -> pa.Array:
    ends = np.r_[0, np.cumsum([len(x) // 4 for x in ids])].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def _encoded(batches: Iterator[pa.RecordBatch], spec: Broadcast) -> Iterator[pa.RecordBatch]:
    bpe = encoder(spec.value)
    for batch in batches:
        ids, start, size = [], 0, 0
        for row, text in enumerate(batch.column(1)):
            ids.append(bpe.encode(text.as_py() or ""))
            size += len(ids[-1]) // 4
            if size > BATCH_IDS or row == batch.num_rows - 1:
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(ids)), _id_lists(ids)], ["id", "ids"])
                ids, start, size = [], row + 1, 0


def _decoded(batches: Iterator[pa.RecordBatch], spec: Broadcast) -> Iterator[pa.RecordBatch]:
    bpe = encoder(spec.value)
    for batch in batches:
        texts = [bpe.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["id", "ids", "decoded"])


def encode(docs: DataFrame, spec: Broadcast, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): the token ids of every row's whole text.

    Null and empty texts have no ids. Ids of rows may repeat or be null. Other
    columns are not read.
    """
    source = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return source.mapInArrow(partial(_encoded, spec=spec), "id long, ids array<int>")


def decode(encoded: DataFrame, spec: Broadcast) -> DataFrame:
    """``encoded`` (id, ids) with ``decoded``, the text of the ids, special
    tokens included. Null ids give a null text."""
    return encoded.select("id", "ids").mapInArrow(partial(_decoded, spec=spec), "id long, ids array<int>, decoded string")


def token_ids(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` of every row of ``docs``."""
    encoded = encode(docs, tokenizer_spec(docs.sparkSession, tokenizer_dir, BYTE_BPE))
    return encoded.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"), "ids")


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per row of ``docs``: doc_id, the number and hash of its ids, and the hash of the text decoded from them."""
    spec = tokenizer_spec(docs.sparkSession, tokenizer_dir, BYTE_BPE)
    both = decode(encode(docs, spec), spec)
    return both.select(
        F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def bpe_round_trip(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again, as digests."""
    return round_trip(read_table(spark, tables_dir, "documents"), tokenizer_dir)
