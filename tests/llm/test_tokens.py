"""Encoders against the tokenizers library, token counts against a greedy loop, token files by round trip."""

import io
import os
import random
import re
import struct
import zlib

import numpy as np
import pytest

from hoopcast.llm import bpe, tokenfiles, wordpieces

PARTS = ["a", "b", " ", "\n", "'s", "'ll", "é", "ẖ", "H̱", "İ", "Σ", "µ", "1", "23", ".", ",", "!", "***", "\t", "\xa0", "\x1c", "\x85", "the", "The", "ing", "<|endoftext|>", "日", "😀", " "]
TEXTS = [None, "", " ", "  a   b \n\n c  ", "x" * 3000, "ab" * 2000, " " * 500, "a <|endoftext|> b"]


def library(name):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def spec(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def random_texts(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 14))) for _ in range(n)]


@pytest.mark.parametrize("name,encoder", [(bpe.BYTE_BPE, bpe.encoder), (tokenfiles.WORD_BPE, tokenfiles.word_encoder)])
def test_encoders_equal_the_library(name, encoder):
    own, theirs = encoder(spec(name)), library(name)
    for text in [t or "" for t in TEXTS] + random_texts(4000, 1):
        ids = np.frombuffer(own.encode(text), "<u4").tolist()
        assert ids == theirs.encode(text, add_special_tokens=False).ids, repr(text)
        if name == bpe.BYTE_BPE:
            assert own.decode(ids) == theirs.decode(ids, skip_special_tokens=False) == text


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_round_trip_of_a_table(spark):
    shared = bpe.tokenizer_spec(spark, None, bpe.BYTE_BPE)
    rows = bpe.decode(bpe.encode(docs_of(spark, TEXTS), shared), shared).collect()
    assert {r["id"]: r["decoded"] for r in rows} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert bpe.round_trip(docs_of(spark, [])).count() == 0


def test_counts_equal_a_greedy_loop(spark):
    letters = bpe.byte_letters()
    vocabulary = {bytes(letters[c] for c in piece) for piece in library(bpe.BYTE_BPE).get_vocab() if piece != "<|endoftext|>"}
    longest = max(map(len, vocabulary))

    def greedy(word):
        n = 0
        while word:
            word, n = word[next(k for k in range(min(longest, len(word)), 0, -1) if word[:k] in vocabulary):], n + 1
        return n

    texts = TEXTS + random_texts(500, 2)
    got = {r["doc_id"]: (r["n_words"], r["n_tokens"]) for r in wordpieces.token_counts(docs_of(spark, texts), bpe.tokenizer_spec(spark, None, bpe.BYTE_BPE)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
        assert got[i] == (len(words), sum(greedy(b" " + w) for w in words)), repr(text)


def test_longest_match_goes_back():
    match = wordpieces.LongestMatch([bytes([b]) for b in range(256)] + [b"abcdef", b"ab", b"cd", b"bcde"])
    assert match.counts([b"abcdeg", b"abcdef", b"", b"abcdeabcde"]).tolist() == [4, 1, 0, 6]


@pytest.mark.parametrize("files", [1, 3])
def test_token_files_round_trip(spark, scratch, files):
    docs = docs_of(spark, TEXTS + random_texts(60, 3)).repartition(4)
    manifest = tokenfiles.write_tokens(docs, scratch, tokenfiles.tokenizer_spec(spark, None, tokenfiles.WORD_BPE), files=files)
    assert manifest.count() == files
    theirs, at = library(tokenfiles.WORD_BPE), 0
    got = {r["id"]: r for r in tokenfiles.read_tokens(manifest).collect()}
    for row in sorted(docs.collect()):
        ids = [*theirs.encode(row["text"] or "", add_special_tokens=False).ids, tokenfiles.END]
        read = got[row["doc_id"]]
        assert (read["start"], read["n_tokens"], bytes(read["ids"])) == (at, len(ids), np.array(ids, "<u4").tobytes())
        at += len(ids)


def test_empty_table_has_no_token_files(spark, scratch):
    manifest = tokenfiles.write_tokens(docs_of(spark, []), scratch, tokenfiles.tokenizer_spec(spark, None, tokenfiles.WORD_BPE))
    assert manifest.count() == 0 and tokenfiles.read_tokens(manifest).count() == 0


def test_token_file_reads_one_document_and_notices_damage():
    import xxhash
    import zstandard

    data = [struct.pack("<3I", i, i, 1) for i in range(5)]
    frames = [(i, 12, xxhash.xxh64_intdigest(d) & 0xFFFFFFFF, zstandard.compress(d)) for i, d in enumerate(data)]
    stream = io.BytesIO()
    tokenfiles.write_token_file(stream, frames)

    class File(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    assert tokenfiles.TokenFile(File(stream.getvalue())).read(3) == data[3]
    whole = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(stream.getvalue()), read_across_frames=True).read()
    assert zlib.crc32(whole) == zlib.crc32(b"".join(data))
    other = zstandard.compress(struct.pack("<3I", 9, 9, 9))
    stream = io.BytesIO()
    tokenfiles.write_token_file(stream, [(*frames[0][:3], other)])  # a frame that does not belong to its checksum
    with pytest.raises(ValueError, match="checksum"):
        tokenfiles.TokenFile(File(stream.getvalue())).read(0)
