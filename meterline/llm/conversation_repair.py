"""Repair of damaged conversations at the least cost.

A conversation should have an optional system turn, then user and assistant
turns in alternation, ending with the assistant; or no turn at all. Turns may be
blank, repeated, cut off in mid-sentence or have the wrong role. The repair is a
row of edits, written as letters in order:

    K  keep a turn               costs 0
    R  give it the role needed   costs 2
    D  delete it                 costs 3; blank and repeated turns must go
    I  insert an empty turn      costs 2

A truncated turn that stays costs 1 more. Of equally cheap repairs, that with
the ASCII-least letters is taken.

The edits are found by a depth-first branch-and-bound search with an explicit
stack. Prefixes are visited in ASCII order. One is given up if its cost and the
least cost of the turns after it, whatever role comes before them, exceed the
best repair known, or if an earlier prefix led to the same turn and role at no
greater cost. As that bound is off by the cost of two inserts at most, a turn is
visited a few times at most, and the search takes time in proportion to the turns.

Texts are not held in memory. The search sees one letter for each turn; a second
pass over the turns in order then writes the repaired conversation.

Defined results: a null role or text counts as empty. Turns are taken by number,
nulls first, then by role and text. Rows without conv_id form one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.shared import stored

WHITE = " \t\n\x0b\x0c\r"
#: What the last turn was.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role each state needs next, as the state it leads to.
NEXT = (USER, USER, ASSISTANT, USER)
ROLE = {USER: "user", ASSISTANT: "assistant"}
NEVER = 1 << 60
#: Turn letters: the role's initial (x for others), in upper case for truncated turns; - must go.
MUST_GO = ord("-")
PLAN = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
REPAIRED = ("conv_id", "place", "edit", "turn", "role", "text")


def kept_as(turn: int, state: int) -> int | None:
    """The state after keeping a turn, or None where its role does not fit."""
    role = turn | 0x20
    if role == ord("s") and state == START:
        return SYSTEM
    if role == ord("u") and state != USER:
        return USER
    return ASSISTANT if role == ord("a") and state == USER else None


def edits_of(turn: int, state: int) -> list[tuple[str, int, int]]:
    """Letter, cost and next state of each edit that uses up a turn, in ASCII order."""
    edits = [("D", 3, state)]
    if turn != MUST_GO:
        extra = int(turn < 0x60)  # upper case
        same = kept_as(turn, state)
        if same is not None:
            edits.append(("K", extra, same))
        edits.append(("R", 2 + extra, NEXT[state]))
    return edits


EDITS = {(turn, state): edits_of(turn, state) for turn in b"suaxSUAX-" for state in range(4)}


def suffix_bounds(turns: bytes) -> tuple[list[int], int]:
    """For each place, the least cost of all turns from there on over all states before it; and the least cost of all."""
    costs = [0, 4, 2, 0]  # after the last turn, only inserts are left
    bounds = [0] * (len(turns) + 1)
    for at in range(len(turns) - 1, -1, -1):
        costs = [min(cost + costs[after] for _, cost, after in EDITS[turns[at], state]) for state in range(4)]
        for state in (USER, ASSISTANT, USER, SYSTEM, START):
            costs[state] = min(costs[state], 2 + costs[NEXT[state]])
        bounds[at] = min(costs)
    return bounds, costs[START]


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and letters of the best repair."""
    bounds, best_cost = suffix_bounds(turns)
    best: bytes | None = None  # a repair of best_cost exists, but its letters are still unknown
    reached = [[NEVER] * 4 for _ in bounds]
    letters = bytearray()
    stack = [(0, 0, 0, START, "")]
    while stack:
        depth, cost, at, state, letter = stack.pop()
        if cost + bounds[at] > best_cost - (best is not None) or cost >= reached[at][state]:
            continue
        reached[at][state] = cost
        del letters[max(depth - 1, 0):]
        letters += letter.encode()
        if at == len(turns) and state in (START, ASSISTANT):
            best_cost, best = cost, bytes(letters)
            continue
        after = [(depth + 1, cost + 2, at, NEXT[state], "I")]
        if at < len(turns):
            delete, *others = [(depth + 1, cost + more, at + 1, then, name) for name, more, then in EDITS[turns[at], state]]
            after = [delete, *after, *others]
        stack.extend(reversed(after))
    return best_cost, best.decode()


def _facts(turns: DataFrame) -> DataFrame:
    """Turns without nulls in role and text, with a ``digest`` of both."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.withColumn("digest", F.unhex(F.sha2(F.concat_ws("\0", "role", "text").cast("binary"), 256)))


class Conversation:
    """What the turns read so far say about a conversation."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id = conv_id
        self.letters = bytearray()
        self.seen: set[bytes] = set()
        self.initial = ""
        self.first = self.last = None
        self.distinct = self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, initial: str, digest: bytes, end: str) -> None:
        """``end`` is the last visible character of the text."""
        self.illegal += bool(self.letters) and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1
        letter = initial if initial in ("s", "u", "a") else "x"
        if not end or digest in self.seen:
            letter = "-"
            self.blank += not end
            self.duplicate += bool(end)
        elif end not in ".!?":
            letter = letter.upper()
            self.truncated += 1
        self.seen.add(digest)
        self.letters += letter.encode()

    def plan(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *cheapest_edits(bytes(self.letters)))


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A plan for each conversation, from its turns in order."""
    now, kind = None, None
    for batch in chain(batches, [None]):
        done = []
        if batch is None:
            done += [now.plan()] if now else []
        else:
            kind = batch.schema.field(0).type
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
                if now is None or conv_id != now.conv_id:
                    done += [now.plan()] if now else []
                    now = Conversation(conv_id)
                now.add(*turn)
        if done:
            ids, *numbers, audits = zip(*done)
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), *(pa.array(n, pa.int64()) for n in numbers), pa.array(audits, pa.string())], ["conv_id", *PLAN])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """For each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``): missing turn
    numbers (``gaps``), ``blank``, ``duplicate`` and ``truncated`` turns, neighbours whose
    roles do not alternate (``illegal``), and ``cost`` and letters (``audit``) of the best repair."""
    end = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    facts = _facts(turns).select("conv_id", "turn", "role", F.left("role", F.lit(1)).alias("initial"), "digest", end.alias("end"))
    ordered = facts.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest").drop("role")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_plans, f"conv_id {kind}, {', '.join(f'{name} long' for name in PLAN[:-1])}, audit string")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns after the edits. Each conversation starts with a row that holds the letters in place of a text."""
    letters, at, state, place = "", 0, START, 0
    for batch in batches:
        out: list[tuple] = []
        for conv_id, is_turn, turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if is_turn:
                letter = letters[at]
                at += 1
                if letter != "D":
                    state = kept_as(ord(role[0]), state) if letter == "K" else NEXT[state]
                    out.append((conv_id, place, letter, turn, role if letter == "K" else ROLE[state], text))
                    place += 1
            else:
                letters, at, state, place = text, 0, START, 0
            while letters.startswith("I", at):
                state = NEXT[state]
                out.append((conv_id, place, "I", None, ROLE[state], ""))
                at, place = at + 1, place + 1
        if out:
            kinds = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), kinds)], REPAIRED)


def repair(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 0), edit, turn (null if inserted), role and text.
    Rows of a conversation come together and in order."""
    heads = plans.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(None).cast("binary").alias("digest"))
    rows = _facts(turns).withColumn("is_turn", F.lit(True)).unionByName(heads)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "digest")
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "is_turn", "turn", "role", "text").mapInArrow(_repaired, f"conv_id {kind}, place long, edit string, turn long, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv_id, digest, kind = None, None, None
    for batch in chain(batches, [None]):
        done = []
        rows = zip(*(column.to_pylist() for column in batch.columns)) if batch else []
        for own, place, role, text in rows:
            if place == 0:
                done += [(conv_id, digest.hexdigest())] if digest else []
                conv_id, digest = own, hashlib.sha256()
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        if batch is None and digest:
            done.append((conv_id, digest.hexdigest()))
        kind = batch.schema.field(0).type if batch else kind
        if done:
            ids, digests = zip(*done)
            yield pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(digests)], ["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 over the lines ``role:text`` of each conversation that has turns, from what ``repair`` returns."""
    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.select("conv_id", "place", "role", "text").mapInArrow(_digests, f"conv_id {kind}, sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The plan of each conversation with ``repaired_sha256``, the digest of its repaired lines.

    ``conversations`` may name more conversations (``conv_id``); those without
    turns get zeros, no letters and the digest of an empty text, as do repairs
    that delete everything."""
    plans = stored(plan_repairs(turns), "repair-plans")
    digests = conversation_digests(repair(turns, plans)).withColumnRenamed("conv_id", "repaired_id")
    named = plans if conversations is None else conversations.select("conv_id").distinct().withColumnRenamed("conv_id", "named_id").join(
        plans, F.col("named_id").eqNullSafe(F.col("conv_id")), "left").drop("conv_id").withColumnRenamed("named_id", "conv_id")
    joined = named.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id")), "left")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in PLAN[:-1]]
    return joined.select("conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
