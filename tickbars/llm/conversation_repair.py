"""Repair conversations so that user and assistant take turns, with the cheapest edits, and say what was done.

A repaired conversation is empty or has an optional system row followed by one
or more pairs of a user and an assistant row.  Rows are kept (K), deleted (D) or
given another role (R), and empty rows are inserted (I); the edits' initials in order are
the conversation's audit.

``audit`` finds it by dynamic programming over the role that comes last.  The best
edits so far for each role are nodes of one growing tree: a node is an edit and
points to the edits before it, so that the prefix they share is stored once.
Every node also knows its ancestors 1, 2, 4, ... steps back and a hash of all edits up to it.
Of equally cheap edits the first in ASCII order win; where they part is found by
doubling steps over equal hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickbars.llm.text import staged

_HASH_PRIME = (1 << 61) - 1
_HASH_BASE = 1_000_003

KEEP, DELETE, REROLE, INSERT = "KDRI"
_COST = {KEEP: 0, DELETE: 3, REROLE: 2, INSERT: 2}
#: What a truncated row adds to the cost unless it is deleted.
_TRUNCATED_COST = 1
#: Roles that may follow each other; "" is the start. A conversation may end at the start or after an assistant.
_NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
_LAST = ("", "a")
ROLES = {"u": "user", "a": "assistant"}


class Edits:
    """A node of the tree: one edit after those of ``before``."""

    __slots__ = ("edit", "depth", "hash", "back")

    def __init__(self, edit: str, before: Edits | None):
        self.edit, self.depth, self.hash, self.back = edit, 0, 0, []
        if before is not None:
            self.depth = before.depth + 1
            self.hash = (before.hash * _HASH_BASE + ord(edit)) % _HASH_PRIME
            step = before
            while step is not None:  # ancestors 1, 2, 4, ... steps back
                self.back.append(step)
                level = len(self.back) - 1
                step = step.back[level] if level < len(step.back) else None

    def at(self, depth: int) -> Edits:
        """The node of this path at ``depth``."""
        node = self
        while node.depth > depth:
            node = node.back[(node.depth - depth).bit_length() - 1]
        return node

    def path(self) -> str:
        out, node = [], self
        while node.back:
            out.append(node.edit)
            node = node.back[0]
        return "".join(reversed(out))


def _same(a: Edits, b: Edits) -> bool:
    """Whether two paths of equal hash and length are equal, edit by edit until they meet."""
    while a is not b:
        if a.edit != b.edit:
            return False
        a, b = a.back[0], b.back[0]
    return True


def comes_first(a: Edits, b: Edits) -> bool:
    """Whether ``a``'s edits come before ``b``'s in ASCII order."""
    depth = min(a.depth, b.depth)
    x, y = a.at(depth), b.at(depth)
    if x.hash == y.hash and _same(x, y):
        return a.depth < b.depth
    for level in reversed(range(len(x.back))):
        if level < len(x.back) and x.back[level].hash != y.back[level].hash:
            x, y = x.back[level], y.back[level]
    if x.edit == y.edit or not _same(x.back[0], y.back[0]):  # two hashes were equal by chance
        return a.path() < b.path()
    return x.edit < y.edit


def audit(rows: Iterator[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a conversation, the least in ASCII order if there are several.

    Each row has its role's initial, whether it must be deleted and whether it is truncated.
    """

    def offer(best: dict, role: str, cost: int, edits: Edits) -> None:
        old = best.get(role)
        if old is None or cost < old[0] or cost == old[0] and comes_first(edits, old[1]):
            best[role] = (cost, edits)

    def insert(best: dict) -> dict:
        for role in ("", "s", "u", "a"):  # more rounds would only lead back to a role at a higher cost
            if role in best:
                cost, edits = best[role]
                offer(best, _NEXT[role], cost + _COST[INSERT], Edits(INSERT, edits))
        return best

    best = insert({"": (0, Edits("", None))})
    for initial, must_go, truncated in rows:
        after: dict[str, tuple[int, Edits]] = {}
        for role, (cost, edits) in best.items():
            offer(after, role, cost + _COST[DELETE], Edits(DELETE, edits))
            if must_go:
                continue
            cost += _TRUNCATED_COST * truncated
            if initial == _NEXT[role] or initial == "s" and role == "":
                offer(after, initial, cost, Edits(KEEP, edits))
            offer(after, _NEXT[role], cost + _COST[REROLE], Edits(REROLE, edits))
        best = insert(after)
    ends = {}
    for role in _LAST:
        if role in best:
            offer(ends, "end", *best[role])
    cost, edits = ends["end"]
    return cost, edits.path()


def row_faults(text: Column) -> tuple[Column, Column]:
    """Whether a text is blank, and whether its last character that isn't white space ends no sentence."""
    return ~text.rlike(r"[^\x20\x09-\x0D]"), ~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_AUDIT = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in COUNTS], ("audit", pa.string())])
_REPAIRED = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
#: Conversations or rows handed back to Spark together.
_BATCH = 1000


def _facts(rows: DataFrame) -> DataFrame:
    """Rows with nulls as one space, and a key by which rows of one turn and role are told apart and ordered."""
    role, text = (F.coalesce(F.col(name), F.lit(" ")).alias(name) for name in ("role", "text"))
    return rows.select(F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"), role, text).withColumn(
        "text_key", F.unhex(F.md5(F.col("text").cast("binary")))
    )


def _conversations(rows: DataFrame, read, *first: str, schema: pa.Schema) -> DataFrame:
    """Stream every conversation through ``read(conv_id, rows)``: by turn (nulls first), role and text key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        found = chain.from_iterable(read(conv_id, own) for conv_id, own in groupby(all_rows, lambda row: row["conv_id"]))
        while part := list(islice(found, _BATCH)):
            yield pa.RecordBatch.from_pylist(part, schema=schema)

    order = [F.col(name).asc_nulls_first() for name in ("conv_id", *first, "turn", "role", "text_key")]
    return rows.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(run, from_arrow_schema(schema))


def _audit_one(conv_id: int | None, rows: Iterator[dict]) -> Iterator[dict]:
    counts = dict.fromkeys(COUNTS, 0)
    turns: list[int] = []  # the least, the greatest
    seen: set[bytes] = set()
    before = ""

    def steps() -> Iterator[tuple[str, bool, bool]]:
        nonlocal before
        for i, row in enumerate(rows):
            if (turn := row["turn"]) is not None and turns[1:] != [turn]:
                counts["gaps"] += turn - turns[1] - 1 if turns else 0
                turns[:] = [turns[0] if turns else turn, turn]
            key = row["text_key"] + row["role"].encode()
            fault = "blank" if row["blank"] else "duplicate" if key in seen else "truncated" if row["truncated"] else ""
            seen.add(key)
            if fault:
                counts[fault] += 1
            initial = row["role"][:1] or " "
            counts["illegal"] += i > 0 and before + initial not in ("su", "ua", "au")
            before = initial
            yield initial, fault in ("blank", "duplicate"), fault == "truncated"

    cost, edits = audit(steps())
    yield {"conv_id": conv_id, **counts, "cost": cost, "audit": edits}


def audit_conversations(rows: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the ``cost`` and ``audit`` of the cheapest repair.

    Columns used: ``conv_id`` and ``turn`` (whole numbers), ``role`` and ``text``; a null role or text counts as one
    space, an empty role can't be kept, and rows without a ``conv_id`` make up one conversation. ``gaps`` are the turns missing between the least and the
    greatest. Each row's first fault counts: ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated``.
    ``illegal`` counts neighbours other than system-user, user-assistant and assistant-user. Rows that share a turn
    are taken by role and then by a hash of their text. An empty table gives no rows. Only hashes of the texts are
    shuffled, and a conversation is read as a stream, of which a task keeps some hundred bytes for each row.
    """
    blank, truncated = row_faults(F.col("text"))
    facts = _facts(rows).select("conv_id", "turn", "role", "text_key", blank.alias("blank"), truncated.alias("truncated"))
    return _conversations(facts, _audit_one, schema=_AUDIT)


def _repair_one(conv_id: int | None, rows: Iterator[dict]) -> Iterator[dict]:
    edits, last, place = iter(next(rows)["audit"]), "", 0
    for edit in edits:
        row = next(rows) if edit != INSERT else {"role": "", "text": ""}
        if edit == DELETE:
            continue
        role = row["role"] if edit == KEEP else ROLES[_NEXT[last]]
        last = role[:1]
        yield {"conv_id": conv_id, "place": place, "edit": edit, "role": role, "text": row["text"]}
        place += 1


def repair_conversations(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` (from 0), the row's ``edit``, ``role`` and ``text``.

    ``audits`` is ``audit_conversations`` of the same ``rows``. Each conversation's rows leave in order in one partition,
    read as a stream behind its audit, so that no task holds a conversation's texts.
    """
    both = _facts(rows).withColumns({"behind": F.lit(True), "audit": F.lit(None).cast("string")})
    both = both.unionByName(audits.select("conv_id", "audit", F.lit(False).alias("behind")), allowMissingColumns=True)
    return _conversations(both, _repair_one, "behind", schema=_REPAIRED)


def repair_report(rows: DataFrame) -> DataFrame:
    """``audit_conversations`` with ``repaired_sha256``, the hash of each repaired conversation's ``role:text`` lines."""
    audits = staged(audit_conversations(rows), "conversation-audits")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        found = []
        for conv_id, own in groupby(all_rows, lambda row: row["conv_id"]):
            sha = hashlib.sha256()
            for i, row in enumerate(own):
                sha.update(f"{chr(10) * (i > 0)}{row['role']}:{row['text']}".encode())
            found.append((conv_id, sha.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found) if found else ((), ()), (pa.int64(), pa.string()))], ["id", "sha"])

    hashed = repair_conversations(rows, audits).mapInArrow(digest, "id bigint, sha string")
    nothing = hashlib.sha256().hexdigest()
    both = audits.join(hashed, F.col("conv_id").eqNullSafe(F.col("id")), "left")
    return both.select(*audits.columns, F.coalesce("sha", F.lit(nothing)).alias("repaired_sha256"))
