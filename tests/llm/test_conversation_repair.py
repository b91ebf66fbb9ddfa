"""Repairs against a search through all edits.  All conversations are made up and damaged on purpose."""

import hashlib
import random
import re
from functools import cache

import pytest
from pyspark.sql import functions as F

import logsift.llm.conversation_repair as repair

NAMES = {"u": "user", "a": "assistant"}


def faults(messages):
    seen = set()
    for role, text in messages:
        ends = re.findall(r"[^ \t-\r]", text)
        yield "blank" if not ends else "duplicate" if (role, text) in seen else "truncated" if ends[-1] not in ".!?" else ""
        seen.add((role, text))


def best_edits(messages) -> tuple[int, str, list[tuple[str, str]]]:
    """The cheapest edits, and of those the first in ASCII order, by trying all of them."""
    kinds = list(faults(messages))

    @cache
    def rest(k: int, so_far: str, inserted: int):
        """so_far: nothing, s, u or a, the last message's initial."""
        found = []

        def then(letter, cost, role, text, step):
            if role[:1] in {"": "su", "s": "u", "u": "a", "a": "u"}[so_far]:
                more = rest(k + step, role[:1], 0 if step else inserted + 1)
                found.extend((cost + c, letter + a, [(role, text), *m]) for c, a, m in more)

        if k == len(messages) and so_far in ("", "a"):
            found.append((0, "", []))
        if inserted < 3:
            for role in NAMES.values():
                then("I", 3, role, "", 0)
        if k < len(messages):
            found.extend((4 + c, "D" + a, m) for c, a, m in rest(k + 1, so_far, 0))
            if kinds[k] in ("", "truncated"):
                extra = 3 if kinds[k] else 0
                role, text = messages[k]
                then("K", extra, role, text, 1)
                for name in NAMES.values():
                    then("R", 3 + extra, name, text, 1)
        return [min(found, key=lambda f: f[:2])] if found else []

    return rest(0, "", 0)[0]


def random_messages(rng, n):
    texts = ["Yes.", "No", " ", "", "Why?", "So it is!\n", "é."]
    return [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", " "]), rng.choice(texts)) for _ in range(n)]


def expected_row(number, rows):
    turns = {t for t, _, _ in rows if t is not None}
    messages = [(role, text) for _, role, text in rows]
    kinds, (cost, audit, after) = list(faults(messages)), best_edits(messages)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(messages, messages[1:]))
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in after).encode()).hexdigest()
    return (number, max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            *map(kinds.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


@pytest.fixture(params=[2, 12])
def stretch(request, monkeypatch):
    """Short stretches put the crossings between them to the test."""
    monkeypatch.setattr(repair, "STRETCH_BITS", request.param)


def test_report_equals_exhaustive_search(spark, stretch):
    rng = random.Random(5)
    talks = {k: [(2 * t if k % 3 else t, *m) for t, m in enumerate(random_messages(rng, rng.randint(1, 14)))] for k in range(60)}
    talks[60] = [(None, "user", "Hm.")]
    rows = [(k, *m) for k, talk in talks.items() for m in talk]
    rng.shuffle(rows)
    messages = spark.createDataFrame(rows, "id long, turn long, role string, text string").withColumn("codes", F.lit(1))
    plan = repair.plan_repairs(messages, "id", "turn", "role", "text")
    report = repair.repair_report(plan, messages.select("id").union(spark.createDataFrame([(99,)], "id long")))
    nothing = (99, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert sorted(map(tuple, report.collect())) == sorted([expected_row(k, talk) for k, talk in talks.items()] + [nothing])


def test_repaired_messages(spark):
    """A missing role, an empty question, and an answer that nobody asked for."""
    rows = [(1, 1, "system", "Be kind."), (1, 2, "user", ""), (1, 3, "assistant", "Gladly."), (2, 1, None, "Hello."), (2, None, "user", None)]
    messages = spark.createDataFrame(rows, "id long, turn long, role string, text string")
    repaired = repair.repaired_messages(repair.plan_repairs(messages, "id", "turn", "role", "text"))
    assert sorted(map(tuple, repaired.collect())) == [
        (1, 0, "system", "Be kind."), (1, 1, "user", ""), (1, 2, "assistant", "Gladly.")]


def test_long_conversation_and_empty_table(spark):
    n = 5000
    long = spark.range(n).select(F.lit(1).alias("id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                 F.concat(F.repeat(F.lit("word "), 20), F.col("id").cast("string"), F.lit(".")).alias("text"))
    plan = repair.plan_repairs(long, "id", "turn", "role", "text")
    row = repair.repair_report(plan, long.select("id")).first()
    assert (row["cost"], row["audit"]) == (0, "K" * n)
    assert repair.repair_report(repair.plan_repairs(long.limit(0), "id", "turn", "role", "text"), long.select("id").limit(0)).count() == 0
