"""Cheapest repairs against a search over all edits; whole conversations against a plain version."""

import hashlib
import itertools
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tickbars.llm import conversation_repair as repair

LEGAL = re.compile(r"(s?(ua)+)?")


def every_repair(rows):
    """All edits that lead to a legal conversation with at most two rows inserted at each place: (cost, audit)."""
    found = set()

    def go(i, cost, edits, roles):
        if cost > 3 * len(rows):  # deleting all rows is cheaper
            return
        if LEGAL.fullmatch(roles):
            if i == len(rows):
                found.add((cost, edits))
        if not edits.endswith("II") and len(edits) < 2 * len(rows) + 3:
            for role in "ua":
                go(i, cost + 2, edits + "I", roles + role)
        if i < len(rows):
            initial, must_go, truncated = rows[i]
            go(i + 1, cost + 3, edits + "D", roles)
            if not must_go:
                go(i + 1, cost + truncated, edits + "K", roles + initial)
                for role in "ua":
                    go(i + 1, cost + 2 + truncated, edits + "R", roles + role)

    go(0, 0, "", "")
    return min(found)


@settings(deadline=None, max_examples=50)
@given(st.lists(st.tuples(st.sampled_from(["u", "a", "s", " "]), st.booleans(), st.booleans()), max_size=4))
def test_the_cheapest_and_first_edits_are_found(rows):
    assert repair.audit(iter(rows)) == every_repair(rows)


def test_equal_hashes_do_not_decide(monkeypatch):
    rows = [(r, False, False) for r in "uusaauasuuaa"]
    expected = repair.audit(iter(rows))
    monkeypatch.setattr(repair, "_HASH_PRIME", 1)  # all hashes collide
    assert repair.audit(iter(rows)) == expected


def plain_report(rows):
    """Made-up rows of one conversation: (turn, role, text) in order."""
    rows = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    white, seen, steps = " \t\n\x0b\x0c\r", set(), []
    out = {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        last = text.strip(white)[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None
        seen.add((role, text))
        if fault:
            out[fault] += 1
        steps.append((role[:1] or " ", fault in ("blank", "duplicate"), fault == "truncated"))
    turns = {turn for turn, _, _ in rows if turn is not None}
    out["gaps"] = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    out["illegal"] = sum((a[1][:1] or " ") + (b[1][:1] or " ") not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    out["cost"], out["audit"] = every_repair(steps)
    lines, left = [], iter(rows)
    for edit in out["audit"]:
        _, role, text = next(left) if edit != "I" else (None, None, "")
        if edit != "D":
            before = lines[-1][:1] if lines else ""
            lines.append(f"{role if edit == 'K' else 'assistant' if before == 'u' else 'user'}:{text}")
    out["repaired_sha256"] = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return out


@pytest.mark.parametrize("seed", [1])
def test_whole_conversations(spark, seed):
    rng = random.Random(seed)
    texts = ["Hello there.", "Why?", "cut off", "", " \n", None, "Done. \n", "x" * 50_000 + "!", "a. "]
    talks = {}
    for conv_id in [None, *range(25)]:
        turns = sorted(rng.sample(range(-3, 12), 4)) if conv_id != 3 else [None]
        talks[conv_id] = [(t, rng.choice(["user", "assistant", "system", None, ""]), rng.choice(texts)) for t in turns]
    talks[7] = [(1, "user", "Hello there.")] * 4
    rows = [(conv_id, *row, "extra") for conv_id, own in talks.items() for row in own]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, audit string").repartition(5)
    found = {r.conv_id: r.asDict() for r in repair.repair_report(df).collect()}
    assert {k: {name: row[name] for name in plain_report(talks[k])} for k, row in found.items()} == {k: plain_report(own) for k, own in talks.items()}


def test_an_empty_table_and_a_long_conversation(spark):
    schema = "conv_id int, turn int, role string, text string"
    assert repair.repair_report(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, i, "user" if i % 3 else "assistant", f"Turn {i}.") for i in range(5000)]
    row = repair.repair_report(spark.createDataFrame(rows, schema)).first()
    assert row.blank == row.gaps == 0 and len(row.audit.replace("I", "")) == 5000
