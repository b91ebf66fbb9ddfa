"""Repair damaged conversations with the fewest edits, so that user and assistant take turns.

A repaired conversation is empty, or has an optional system message first and then pairs of a
user's and an assistant's message.  Messages can be kept (K), given the role that fits (R),
deleted (D, the only choice for blank and repeated ones), and missing ones inserted (I).  The
cheapest edits are chosen, and among equally cheap ones those whose letters come first.

Four states say what the conversation holds so far: nothing, a system message, a user's turn, a
finished pair.  Hirschberg's method finds the edits: costs per state run forward over the first
half and backward over the second and meet in the middle.  Of the states where their sum is least
the one with the first letters is the crossing, and both halves are solved alike, so only
vectors of four costs are in memory.

Long conversations are cut into stretches of ``STRETCH`` messages.  A stretch is summed up by
its costs from each state to each other; the crossings between stretches come from these sums,
and tasks then solve the stretches apart.  Texts are hashed in order as they stream past.

Defined cases: messages are taken in order of turn, those without one first, then by role and
a digest of the text.  A NULL role or text counts as one blank.  Roles other than system, user
and assistant can't be kept.  A conversation without messages is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from logsift.llm.tables import staged
from logsift.llm.text_functions import per_text

STRETCH_BITS = 12
STRETCH = 1 << STRETCH_BITS

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

#: (from, to, cost, letters): one way over a message, or over a stretch of them.
Move = tuple[int, int, int, object]

#: State after a message with this role; states are nothing, system, user's turn, finished pair.
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
EXPECTED = {0: "u", 1: "u", 2: "a", 3: "u"}
ROLES = {"u": "user", "a": "assistant"}
BLANKS = r"\x20\x09-\x0D"

#: What may be wrong with a message.
FINE, CUT, BLANK, REPEATED = range(4)


def letter(role: Column, fault: Column) -> Column:
    """A message as one letter: its role's initial and its fault."""
    place = F.when(role.startswith("s"), 1).when(role.startswith("u"), 2).when(role.startswith("a"), 3).otherwise(0)
    return F.char(97 + 4 * place + fault)


def read_letter(code: str) -> tuple[str, int]:
    role, fault = divmod(ord(code) - 97, 4)
    return "?sua"[role], fault


def _inserted(state: int, count: int) -> int:
    for _ in range(count):
        state = NEXT[state, EXPECTED[state]]
    return state


@lru_cache(None)
def moves(code: str) -> list[Move]:
    """The cheapest way from each state to each other over one message; ``.`` ends the conversation."""
    if code == ".":
        ends = [(s, count) for s in range(4) for count in range(3) if _inserted(s, count) in ((0, 3) if not count else (3,))]
        return [(s, 0, INSERT * count, "I" * count) for s, count in ends]
    role, fault = read_letter(code)
    found: dict[tuple[int, int], tuple[int, str]] = {}
    if fault in (FINE, CUT):
        extra = TRUNCATED if fault == CUT else 0
        for start in range(4):
            for count in range(3):
                before = _inserted(start, count)
                for edit, to, cost in (("K", role, 0), ("R", "u", REROLE), ("R", "a", REROLE)):
                    if (end := NEXT.get((before, to))) is not None:
                        way = INSERT * count + cost + extra, "I" * count + edit
                        found[start, end] = min(found.get((start, end), way), way)
    for state in range(4):
        found[state, state] = min(found.get((state, state), (DELETE, "D")), (DELETE, "D"))
    return [(*ends, *way) for ends, way in found.items()]


def forward(items: Sequence[list[Move]], start: int) -> dict[int, tuple[int, int]]:
    """Least cost to each state that can be reached, and the rank of its letters among them.

    No two states' letters continue each other, as both end with the last message, so the
    ranks stay right whatever follows.
    """
    reached = {start: (0, 0)}
    for ways in items:
        best: dict[int, tuple] = {}
        for s, t, cost, letters in ways:
            if s in reached:
                way = reached[s][0] + cost, reached[s][1], letters
                if t not in best or way < best[t]:
                    best[t] = way
        ranked = sorted(best, key=lambda t: best[t][1:])
        reached = {t: (best[t][0], rank) for rank, t in enumerate(ranked)}
    return reached


def backward(items: Sequence[list[Move]], end: int) -> dict[int, int]:
    """Least cost from each state to ``end``."""
    left = {end: 0}
    for ways in reversed(items):
        costs: dict[int, int] = {}
        for s, t, cost, _ in ways:
            if t in left:
                costs[s] = min(costs.get(s, cost + left[t]), cost + left[t])
        left = costs
    return left


def crossings(items: Sequence[list[Move]], start: int, end: int) -> list[int]:
    """The state after each item on the best way from ``start`` to ``end``."""
    ends, open_parts = [end] * len(items), [(0, len(items), start, end)]
    while open_parts:
        low, high, first, last = open_parts.pop()
        if high - low < 2:
            continue
        middle = (low + high) // 2
        before, after = forward(items[low:middle], first), backward(items[middle:high], last)
        meet = min((before[s][0] + after[s], before[s][1], s) for s in before if s in after)[2]
        ends[middle - 1] = meet
        open_parts += [(low, middle, first, meet), (middle, high, meet, last)]
    return ends


def edits(codes: str, start: int, end: int) -> str:
    """Letters of the best edits of a stretch between two states."""
    items = [moves(code) for code in codes]
    out, state = [], start
    for ways, after in zip(items, crossings(items, start, end)):
        out.append(min((cost, letters) for s, t, cost, letters in ways if (s, t) == (state, after))[1])
        state = after
    return "".join(out)


@lru_cache(1 << 14)
def summary(codes: str) -> list[Move]:
    """A stretch as one item."""
    items = [moves(code) for code in codes]
    return [(s, t, cost, rank) for s in range(4) for t, (cost, rank) in forward(items, s).items()]


def _between(stretches: list[dict]) -> list[dict]:
    """The states at both ends of every stretch of a conversation; the last one is its end."""
    items = [[tuple(move) for move in s["moves"]] for s in stretches] + [moves(".")]
    ends = crossings(items, 0, 0)
    return [{"stretch": s, "first": first, "last": last} for s, first, last in
            zip([*(s["stretch"] for s in stretches), 1 << 62], [0, *ends], ends)]


MOVES = ArrayType(ArrayType(IntegerType()))
ENDS = ArrayType(StructType([StructField("stretch", LongType()), StructField("first", IntegerType()), StructField("last", IntegerType())]))


def plan_repairs(messages: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Messages in order, each stretch of them after a row with its ``codes`` and ``edits``.

    Columns: conversation, stretch, row (NULL for the plan of a stretch), turn, role, text,
    codes and edits.  The last stretch of a conversation has only edits.
    """
    blank = F.lit(" ")
    read = messages.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), blank).alias("role"), F.coalesce(F.col(text), blank).alias("text"))
    order = [F.col(c).asc_nulls_first() for c in ("conversation", "turn", "role", "digest")]
    row = F.monotonically_increasing_id()
    rows = staged(
        read.withColumn("digest", F.unhex(F.sha2("text", 256))).repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("row", row).withColumn("stretch", F.shiftright("row", STRETCH_BITS)), "messages")
    end = F.regexp_extract("text", rf"([^{BLANKS}])[{BLANKS}]*\z", 1)
    fault = F.when(end == "", BLANK).when(~end.isin(".", "!", "?"), CUT).otherwise(FINE)
    faults = staged(rows.select("conversation", "stretch", "row", "role", "digest", fault.alias("fault")), "faults")
    # The first of equal messages; joined by row, so that a common one needs no task of its own.
    firsts = staged(faults.groupBy("conversation", "role", "digest").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("new")), "firsts")
    code = letter(F.col("role"), F.when((F.col("fault") != BLANK) & F.col("new").isNull(), REPEATED).otherwise(F.col("fault")))
    in_order = F.sort_array(F.collect_list(F.struct("row", code.alias("code"))))
    stretches = staged(faults.join(firsts, "row", "left").groupBy("conversation", "stretch").agg(in_order.alias("codes")).select(
        "conversation", "stretch", F.array_join("codes.code", "").alias("codes")), "stretches")
    moves_of = per_text(lambda: lambda codes: [list(move) for move in summary(codes)], MOVES)
    states = stretches.withColumn("moves", moves_of(F.col("codes"))).groupBy("conversation") \
        .agg(F.sort_array(F.collect_list(F.struct("stretch", F.col("moves")))).alias("stretches"))
    ends = states.select("conversation", F.explode(per_text(lambda: _between, ENDS)(F.col("stretches"))).alias("at")).select("conversation", "at.*")
    solve = per_text(lambda: lru_cache(1 << 14)(lambda task: edits(task[2:], int(task[0]), int(task[1]))), StringType())
    task = F.concat(F.col("first").cast("string"), F.col("last").cast("string"), F.coalesce("codes", F.lit(".")))
    plans = ends.join(stretches.withColumnRenamed("conversation", "of"), (F.col("conversation").eqNullSafe(F.col("of"))) & (ends["stretch"] == stretches["stretch"]), "left") \
        .select("conversation", ends["stretch"], "codes", solve(task).alias("edits"))
    return rows.drop("digest").unionByName(plans, allowMissingColumns=True)


def _streamed(plan: DataFrame) -> DataFrame:
    return plan.select("conversation", "stretch", "row", "turn", "role", "text", "codes", "edits") \
        .repartition("conversation").sortWithinPartitions("conversation", "stretch", F.col("row").asc_nulls_first())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(row, None) for each row as read, and (None, (role, text)) for each message that stays or is new."""
    of, state, letters = object(), 0, iter("")
    for row in rows:
        conversation, _, number, _, role, text, _, plan = row
        yield row, None
        if conversation != of:
            of, state = conversation, 0
        if number is None:
            letters = iter(plan)
            if row[6] is not None:
                continue
        for edit in letters:
            if edit == "D":
                break
            kept = role if edit == "K" else ROLES[EXPECTED[state]]
            state = NEXT[state, kept[0]]
            yield None, (kept, "" if edit == "I" else text)
            if edit != "I":
                break


def repaired_messages(plan: DataFrame) -> DataFrame:
    """The repaired conversations: conversation, place (from 0), role and text."""

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, place = object(), 0
        schema = pa.schema([("conversation", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
        for row, message in _repaired(_rows(batches)):
            if row and row[0] != of:
                of, place = row[0], 0
            if message:
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (of, place, *message)))], schema)
                place += 1

    return _streamed(plan.withColumn("conversation", F.col("conversation").cast("long"))).mapInArrow(
        repair, "conversation long, place long, role string, text string")


REPORT = "conversation long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class _Report:
    """What one conversation's rows add up to; one turn, one pair of roles and one hash are held."""

    def __init__(self, conversation: int | None):
        self.conversation, self.codes, self.audit = conversation, [], []
        self.low = self.high = None
        self.turns, self.hash, self.started = 0, hashlib.sha256(), False

    def read(self, turn: int | None, codes: str | None, plan: str | None) -> None:
        if plan is not None:
            self.codes.append(codes or "")
            self.audit.append(plan)
        if turn is not None and turn != self.high:
            self.low = turn if self.low is None else self.low
            self.high, self.turns = turn, self.turns + 1

    def say(self, role: str, text: str) -> None:
        self.hash.update(f"{chr(10) * self.started}{role}:{text}".encode())
        self.started = True

    def row(self) -> tuple:
        codes, audit = "".join(self.codes), "".join(self.audit)
        read = [read_letter(code) for code in codes]
        faults = [fault for _, fault in read]
        kept = sum(fault == CUT and edit != "D" for fault, edit in zip(faults, audit.replace("I", "")))
        pairs = [a[0] + b[0] for a, b in zip(read, read[1:])]
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.turns
        return (self.conversation, gaps, faults.count(BLANK), faults.count(REPEATED), faults.count(CUT),
                sum(pair not in ("su", "ua", "au") for pair in pairs),
                REROLE * audit.count("R") + DELETE * audit.count("D") + INSERT * audit.count("I") + TRUNCATED * kept,
                audit, self.hash.hexdigest())


def repair_report(plan: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation id of ``conversations``: faults, cost, edits and a digest of the repair."""

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in REPORT.split(", ")]
        types = [pa.string() if "string" in part else pa.int64() for part in REPORT.split(", ")]
        current, done = None, []
        for row, message in _repaired(_rows(batches)):
            if message:
                current.say(*message)
                continue
            if current is None or row[0] != current.conversation:
                done += [current.row()] if current else []
                current = _Report(row[0])
            current.read(row[3], row[6], row[7])
            if len(done) >= 1000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)
                done = []
        done += [current.row()] if current else []
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names=names)

    found = _streamed(plan.withColumn("conversation", F.col("conversation").cast("long"))).mapInArrow(report, REPORT)
    every = conversations.toDF("id").distinct()
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return every.join(found, F.col("id").eqNullSafe(F.col("conversation")), "left").select(
        F.col("id").alias("conversation"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
