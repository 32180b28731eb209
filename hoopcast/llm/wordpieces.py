"""Token counts by longest match, without building tokens.

A word is cut greedily into the longest vocabulary pieces from the left. The
automaton reads each byte once: its states are the nodes of the vocabulary's
trie; where a match cannot go on, a precomputed link leads to the node of what
remains, and a precomputed number says how many pieces were finished on the
way. All new words of a batch are read side by side, one byte at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopcast.llm.bpe import BYTE_BPE, REMEMBERED, byte_letters, tokenizer_spec
from hoopcast.llm.common import read_table


class LongestMatch:
    """Counts pieces of byte strings. ``pieces`` must hold every single byte, so
    that every string can be cut."""

    def __init__(self, pieces: list[bytes]):
        children: list[dict[int, int]] = [{}]
        levels: list[list[tuple[int, int, int]]] = []  # (node, parent, byte) by depth
        ends = set()
        for piece in pieces:
            node = 0
            for depth, byte in enumerate(piece):
                if depth == len(levels):
                    levels.append([])
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    levels[depth].append((len(children), node, byte))
                    children.append({})
                node = children[node][byte]
            ends.add(node)
        if len(children[0]) < 256:
            raise ValueError("the vocabulary lacks single bytes")
        n = len(children)
        whole = np.zeros(n, bool)
        whole[list(ends)] = True
        # Next state and pieces finished on the way, for every node and byte.
        self.go, self.done = np.zeros((n, 256), np.int32), np.zeros((n, 256), np.uint16)
        self.go[0] = [children[0][b] for b in range(256)]
        link, popped, self.rest = np.zeros(n, np.int32), np.zeros(n, np.int64), np.zeros(n, np.int64)
        for level in levels:
            node, parent, byte = np.array(level, np.int64).T
            # A piece that ends here is finished as soon as the match fails; else
            # the pieces of the parent are, and what they leave is matched anew.
            link[node] = np.where(whole[node], 0, self.go[link[parent], byte])
            popped[node] = np.where(whole[node], 1, popped[parent] + self.done[link[parent], byte])
            self.rest[node] = popped[node] + self.rest[link[node]]
            self.go[node], self.done[node] = self.go[link[node]], popped[node, None] + self.done[link[node]]
            inner = [(v, b, child) for v in node.tolist() for b, child in children[v].items()]
            if inner:
                v, b, child = np.array(inner, np.int64).T
                self.go[v, b], self.done[v, b] = child, 0

    def counts(self, words: list[bytes]) -> np.ndarray:
        """The number of pieces of each word."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-sizes, kind="stable")
        starts, text = (np.cumsum(sizes) - sizes)[order], np.frombuffer(b"".join(words), np.uint8)
        state, total = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        longer = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")  # words with a byte at each place
        for at, n in enumerate(longer):
            byte = text[starts[:n] + at]
            total[:n] += self.done[state[:n], byte]
            state[:n] = self.go[state[:n], byte]
        total += self.rest[state]
        out = np.empty_like(total)
        out[order] = total
        return out


@lru_cache(1)
def automaton(spec: str) -> LongestMatch:
    """The automaton of a byte-level tokenizer file's vocabulary, one for each Python worker."""
    letters = byte_letters()
    return LongestMatch([bytes(letters[c] for c in piece) for piece in json.loads(spec)["model"]["vocab"]])


def _counted(batches: Iterator[pa.RecordBatch], spec: Broadcast) -> Iterator[pa.RecordBatch]:
    match, known = automaton(spec.value), {}
    for batch in batches:
        n_words, n_tokens = [], []
        for start in range(0, batch.num_rows, 1000):
            texts = [(t.as_py() or "").encode().split() for t in batch.column(1).slice(start, 1000)]
            if len(known) > REMEMBERED:
                known = {}
            new = list(set().union(*texts).difference(known))
            known.update(zip(new, match.counts([b" " + w for w in new]).tolist()))
            n_words += map(len, texts)
            n_tokens += [sum(map(known.__getitem__, words)) for words in texts]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], ["id", "n_words", "n_tokens"])


def token_counts(docs: DataFrame, spec: Broadcast, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words`` and ``n_tokens`` of every row's whole text.

    Words stand between ASCII white space, and each is cut together with one
    space before it. Null and empty texts have none. Ids may repeat or be
    null. Other columns are not read.
    """
    source = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    counted = source.mapInArrow(partial(_counted, spec=spec), "id long, n_words long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and longest-match tokens of every document."""
    return token_counts(read_table(spark, tables_dir, "documents"), tokenizer_spec(spark, tokenizer_dir, BYTE_BPE))
