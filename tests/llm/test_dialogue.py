"""Conversation repair against a search of all edits. All chat turns are made up."""

import hashlib
import re

import pytest

from hoopcast.llm import dialogue

TURNS = "conv_id long, turn long, role string, text string, cost string"


def all_edits(turns):
    """The cheapest (cost, audit, repaired turns), found by trying every edit
    of every turn, with up to two inserted turns at each place."""
    best = None
    seen, faults = set(), []
    for role, text in turns:
        blank, last = not text.strip(" \t\n\x0b\f\r"), text.rstrip(" \t\n\x0b\f\r")[-1:]
        faults.append("blank" if blank else "duplicate" if (role, text) in seen else None if last in tuple(".!?") else "truncated")
        seen.add((role, text))

    def go(i, cost, audit, out):
        nonlocal best
        if best and cost > best[0]:
            return
        initials = "".join(r[0] if r else "?" for r, _ in out)
        if not re.fullmatch("s?(ua)*u?", initials):
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", initials) and (best is None or (cost, audit) < best[:2]):
            best = cost, audit, out
        if not audit.endswith("III"):
            for role in ("user", "assistant"):
                go(i, cost + 3, audit + "I", [*out, (role, "")])
        if i < len(turns):
            (role, text), extra = turns[i], 3 * (faults[i] == "truncated")
            go(i + 1, cost + 4, audit + "D", out)
            if faults[i] not in ("blank", "duplicate"):
                go(i + 1, cost + extra, audit + "K", [*out, (role, text)])
                for new in ("user", "assistant"):
                    go(i + 1, cost + extra + 3, audit + "R", [*out, (new, text)])

    go(0, 0, "", [])
    return best, faults


def conversations(seed, n):
    import random

    rng = random.Random(seed)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", " "], ["Yes.", "No!", "Why?  ", "cut off", "", " \t", "Ünd.\n", "ok."]
    return {c: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 6))] for c in range(n)}


@pytest.mark.parametrize("piece", [1024, 2])
def test_repair_matches_all_edits(spark, monkeypatch, piece):
    monkeypatch.setattr(dialogue, "PIECE", piece)
    made_up = conversations(piece, 120)
    rows = [(c, 2 * i, role, text, "x") for c, turns in made_up.items() for i, (role, text) in enumerate(turns)]
    repair = dialogue.Repair(spark.createDataFrame(rows, TURNS).repartition(4))
    report = {r["conv_id"]: r for r in repair.report().collect()}
    hashes = {r["conv_id"]: r["sha256"] for r in dialogue.fingerprints(repair.repaired()).collect()}
    for c, turns in made_up.items():
        (cost, audit, out), faults = all_edits(turns)
        assert (report[c]["cost"], report[c]["audit"]) == (cost, audit), turns
        assert [report[c][f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert report[c]["gaps"] == len(turns) - 1
        assert report[c]["illegal"] == sum((a[:1] + b[:1]) not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))
        text = "\n".join(f"{role}:{text}" for role, text in out)
        assert hashes.get(c, hashlib.sha256(b"").hexdigest()) == hashlib.sha256(text.encode()).hexdigest()


def test_long_conversations_and_odd_rows(spark):
    # A conversation over many pieces with one doubled user turn in its middle.
    long = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", "") for i in range(5000)] + [(1, 2500, "user", "Zzz.", "")]
    odd = [(None, None, None, None, ""), (None, 1, "user", "Hm.", ""), (2, None, "user", "Hi.", ""), (2, None, "assistant", "Hi.", ""), (3, 1, "user", "A.", ""), (3, 1, "user", "A.", "")]
    repair = dialogue.Repair(spark.createDataFrame(long + odd, TURNS))
    got = {r["conv_id"]: r for r in repair.report().collect()}
    assert (got[1]["audit"], got[1]["cost"], got[1]["gaps"], got[1]["illegal"]) == ("K" * 2501 + "I" + "K" * 2500, 3, 0, 1)
    assert (got[None]["blank"], got[None]["audit"], got[None]["gaps"]) == (1, "DKI", 0)
    # Turns without a number come first, by role.
    assert (got[2]["audit"], got[2]["cost"], got[2]["gaps"]) == ("IKKI", 6, 0)
    assert (got[3]["audit"], got[3]["cost"], got[3]["duplicate"]) == ("KDI", 7, 1)
    repaired = [r for r in repair.repaired().where("conv_id = 1").orderBy("piece", "step").collect()]
    assert [r["role"] for r in repaired] == ["user", "assistant"] * 2501 and sum(r["text"] == "" for r in repaired) == 1
    empty = dialogue.Repair(spark.createDataFrame([], TURNS))
    assert empty.report().count() == 0 and dialogue.fingerprints(empty.repaired()).count() == 0
