"""Repairing the structure of conversations.

A sound conversation may open with a system turn and then alternates between
user and assistant, ending with the assistant. Turns can be kept, given another
role or deleted, and empty ones inserted, each at a cost; the cheapest edits win.

They are found as a generalised LR parser repairs its input. All ways to read
the turns so far are kept as one graph-structured stack. The grammar is
regular, so its top, the role kept last, says all about how a way can go on:
ways with equal tops merge, and only the cheapest stays. Conversations are cut
into pieces that tasks read at the same time, from every top they may start
with; the stack then grows by whole pieces.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hoopcast.llm.common import stored, written

#: Roles that may follow the one kept last ("": none yet), and tops that a conversation may end with.
NEXT, LAST = {"": "su", "s": "u", "u": "a", "a": "u"}, ("", "a")
ROLES = {"u": "user", "a": "assistant"}
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns of a piece at most.
PIECE = 1_024
#: Characters that end a sentence, and white space.
ENDS, SPACE = ".!?", r"\x20\x09-\x0D"


def _merge(tops: dict, top: str, cost: int, audit: str) -> None:
    if top not in tops or (cost, audit) < tops[top]:
        tops[top] = cost, audit


def _with_inserts(tops: dict) -> dict:
    """``tops`` and those that inserted turns lead to."""
    tops = dict(tops)
    for _ in range(3):  # a further turn would lead back to a top that was there
        for top, (cost, audit) in list(tops.items()):
            for role in NEXT[top].replace("s", ""):
                _merge(tops, role, cost + INSERT, audit + "I")
    return tops


@lru_cache(100_000)
def readings(codes: str) -> list[tuple[str, str, int, str]]:
    """The cheapest edits of a piece, (top before, top after, cost, audit), for
    each two tops. A turn's code is its role's initial and its fault's, or "-"."""
    out = []
    for came in NEXT:
        tops = _with_inserts({came: (0, "")})
        for role, fault in zip(codes[::2], codes[1::2]):
            reached: dict = {}
            for top, (cost, audit) in tops.items():
                _merge(reached, top, cost + DELETE, audit + "D")
                if fault in "-t":
                    stays = cost + (TRUNCATED if fault == "t" else 0)
                    if role in NEXT[top]:
                        _merge(reached, role, stays, audit + "K")
                    for new in NEXT[top].replace("s", ""):
                        _merge(reached, new, stays + REROLE, audit + "R")
            tops = _with_inserts(reached)
        out += [(came, top, cost, audit) for top, (cost, audit) in tops.items()]
    return out


class Node(NamedTuple):
    """A way to read the pieces so far: its last piece's edits and the node before."""

    cost: int
    before: Node | None
    came: str
    audit: str


def _cheaper(one: Node, other: Node | None) -> Node:
    """The node of lower cost or, if equal, with the first audit in ASCII order."""
    if other is None or one.cost != other.cost:
        return one if other is None or one.cost < other.cost else other
    a, b, audits = one, other, []
    while a is not b:  # what they share does not tell them apart
        audits.append((a.audit, b.audit))
        a, b = a.before, b.before
    mine, others = ("".join(x) for x in zip(*reversed(audits))) if audits else ("", "")
    return one if mine <= others else other


def _illegal(initials: str) -> int:
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))


def _resolved(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The edits of each piece, from pieces in order with their ``readings``; the
    last one of a conversation also has its cost, audit and illegal pairs."""

    def pieces() -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    out = []
    for conv_id, parts in groupby(pieces(), lambda p: p["conv_id"]):
        stack, passed, illegal, last = {"": Node(0, None, "", "")}, [], 0, ""
        gaps = turns = 0
        low = high = None
        for part in parts:
            tops: dict = {}
            for r in part["readings"]:
                if r["came"] in stack:
                    before = stack[r["came"]]
                    tops[r["top"]] = _cheaper(Node(before.cost + r["cost"], before, r["came"], r["audit"]), tops.get(r["top"]))
            stack = tops
            illegal += _illegal(last + part["codes"][::2])
            last = part["codes"][-2]
            if part["low"] is not None:  # turns are in order, so only the one at the cut can be in both pieces
                turns += part["turns"] - (part["low"] == high)
                low, high = part["low"] if low is None else low, part["high"]
            passed.append((part["place"], part["codes"]))
        node = best = min((stack[top] for top in LAST if top in stack), key=lambda n: n.cost)
        for top in LAST:
            best = _cheaper(best, stack.get(top, best))
        node, rows = best, []
        for place, codes in reversed(passed):
            rows.append({"conv_id": conv_id, "place": place, "codes": codes, "came": node.came, "edits": node.audit})
            node = node.before
        gaps = high - low + 1 - turns if low is not None else 0
        rows[0] |= {"gaps": gaps, "illegal": illegal, "cost": best.cost, "audit": "".join(r["edits"] for r in reversed(rows))}
        out += rows
        if len(out) >= 10_000:
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
    if out:
        yield pa.RecordBatch.from_pylist(out, schema)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the ``readings`` of each piece."""
    kind = pa.list_(pa.struct([("came", pa.string()), ("top", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))
    for batch in batches:
        found = [[dict(zip(("came", "top", "cost", "audit"), r)) for r in readings(codes)] for codes in batch.column("codes").to_pylist()]
        yield batch.append_column("readings", pa.array(found, kind))


def _steps(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """A row for each edit: ``place`` is the turn's, or that of the next one for an
    inserted turn, and ``new_role`` is given to inserted and changed turns."""
    for batch in batches:
        rows = []
        for piece in batch.to_pylist():
            place, top, roles = piece["place"], piece["came"], iter(piece["codes"][::2])
            for step, edit in enumerate(piece["edits"]):
                role = None if edit == "I" else next(roles)
                if edit != "D":
                    top = role if edit == "K" else NEXT[top].replace("s", "")
                    rows.append({"conv_id": piece["conv_id"], "piece": piece["place"], "step": step, "edit": edit,
                                 "place": None if edit == "I" else place, "new_role": None if edit == "K" else ROLES[top]})
                place += edit != "I"
        yield pa.RecordBatch.from_pylist(rows, schema)


class Repair:
    """The repair of conversations in ``turns`` (conv_id, turn, role, text).

    Turns are read by number, those without one first, and by role and text
    where numbers repeat. A null role or text is a single space. A turn has one
    fault at most, the first of: blank, duplicate (an earlier turn has the same
    role and text) and truncated (it does not end a sentence). Blank and
    duplicate turns are deleted; truncated ones that stay add to the cost. Roles
    are told apart by their first letter, and a turn with any other role than
    system, user and assistant cannot stay as it is. Rows with a null conv_id
    are one conversation. Other columns are not read.
    """

    def __init__(self, turns: DataFrame):
        texts = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
        rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), *texts)
        # Ranges split a long conversation over tasks; equal turns are told apart by where they come from.
        order = ["conv_id", "turn", "role", "text"]
        n = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        ordered = rows.withColumn("_from", F.spark_partition_id()).repartitionByRange(n, *order, "_from").sortWithinPartitions(*order)
        self.turns = written(ordered.drop("_from").withColumn("place", F.monotonically_increasing_id()))
        self._id = self.turns.schema["conv_id"]
        self.pieces = self._edited()

    def faults(self) -> DataFrame:
        """(conv_id, turn, role, place, fault): every turn with its fault, or null."""
        same = ["conv_id", "role", F.xxhash64("text"), F.xxhash64(F.lit(1), "text")]
        first = self.turns.groupBy(*same).agg(F.min("place").alias("_first")).select("_first")
        bare = F.regexp_replace("text", f"[{SPACE}]+$", "")
        fault = F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(F.col("_first").isNull(), "duplicate").when(~F.right(bare, F.lit(1)).isin(*ENDS), "truncated")
        return self.turns.join(first, F.col("place") == F.col("_first"), "left").select("conv_id", "turn", "role", "place", fault.alias("fault"))

    def _edited(self) -> DataFrame:
        initial = F.left("role", F.lit(1))
        code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), F.coalesce(F.left("fault", F.lit(1)), F.lit("-")))
        turns = F.collect_list(F.struct("place", code.alias("code")))
        self.faulty = stored(self.faults())
        pieces = self.faulty.groupBy("conv_id", F.floor(F.col("place") / PIECE).alias("piece")).agg(
            F.min("place").alias("place"), F.array_join(F.transform(F.array_sort(turns), lambda t: t["code"]), "").alias("codes"),
            F.min("turn").alias("low"), F.max("turn").alias("high"), F.size(F.collect_set("turn")).alias("turns")).drop("piece")
        reading = "readings array<struct<came string, top string, cost long, audit string>>"
        read = pieces.mapInArrow(_read, StructType([*pieces.schema.fields, *_fields(reading)]))
        ordered = read.repartition("conv_id").sortWithinPartitions("conv_id", "place")
        return stored(_mapped(ordered, _resolved, StructType([self._id, *_fields("place long, codes string, came string, edits string, gaps long, illegal long, cost long, audit string")])))

    def report(self) -> DataFrame:
        """A row for each conversation: ``gaps`` (turn numbers that are missing), turns
        that are ``blank``, ``duplicate`` and ``truncated``, neighbours whose roles
        must not follow each other (``illegal``), the ``cost`` of the repair and its
        ``audit``, a letter for each Keep, Rerole, Delete and Insert."""
        count = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
        faults = self.faulty.groupBy(F.col("conv_id").alias("_conv")).agg(*count)
        totals = self.pieces.where("cost is not null")
        return totals.join(faults, F.col("conv_id").eqNullSafe(F.col("_conv"))).select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")

    def repaired(self) -> DataFrame:
        """The turns of all repaired conversations: conv_id, piece, step, role, text,
        edit. They are in order by piece and step."""
        steps = _mapped(self.pieces.select("conv_id", "place", "codes", "came", "edits"), _steps,
                        StructType([self._id, *_fields("piece long, step int, edit string, place long, new_role string")]))
        texts = self.turns.select(F.col("place").alias("_place"), "role", "text")
        return steps.join(texts, F.col("place") == F.col("_place"), "left").select(
            "conv_id", "piece", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "edit")


def _fields(ddl: str) -> list[StructField]:
    return StructType.fromDDL(ddl).fields


def _mapped(df: DataFrame, function, schema: StructType) -> DataFrame:
    """``df`` through a function that builds its rows by an Arrow schema."""
    from pyspark.sql.pandas.types import to_arrow_schema

    arrow = to_arrow_schema(schema)
    return df.mapInArrow(lambda batches: function(batches, arrow), schema)


def _digests(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def turns() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")))

    out = []
    for conv_id, rows in groupby(turns(), lambda t: t[0]):
        digest = hashlib.sha256()
        for i, (_, role, text) in enumerate(rows):
            digest.update(("\n" * (i > 0) + f"{role}:{text}").encode("utf-8", "surrogatepass"))
        out.append({"conv_id": conv_id, "sha256": digest.hexdigest()})
    yield pa.RecordBatch.from_pylist(out, schema)


def fingerprints(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines. Turns stream
    through the task that hashes them, however many a conversation has."""
    ordered = repaired.select("conv_id", "piece", "step", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "piece", "step")
    return _mapped(ordered, _digests, StructType([repaired.schema["conv_id"], *_fields("sha256 string")]))
