"""All messages here are made up for the tests."""

import random
import re
import textwrap
from itertools import groupby

from logsift.llm.quotations import link_quotations

MESSAGES = [
    (1, 0, "Shall we order green tea?\nThe shop closes at six."),
    (1, 1, "> Shall we  ORDER green tea?\r\nYes, two tins.\n\n"),
    (1, 2, "Two is too many.\n> Yes, two tins.\n> > Shall we order green tea?\n>>The shop closes at six."),
    (1, 3, "> The shop closes at six.\nThen hurry."),
    (1, 4, "> Nobody wrote this.\n>\nHm."),
    (1, 4, "> Then hurry.\nSame turn."),
    (2, 0, "> Shall we order green tea?\nOther thread."),
    (2, 1, None), (None, 1, "> Other thread."), (2, None, "> Other thread."), (2, 2, ""), (2, 3, "> Me first\nMe first"),
]


def test_passages_find_their_authors(spark):
    rows = link_quotations(spark.createDataFrame(MESSAGES, "c long, t long, text string"), "c", "t", "text").collect()
    assert len(rows) == len(MESSAGES)
    got = {(r.conversation, r.turn, r.text): (r.n_passages, r.n_linked, r.depth, r.reply_to) for r in rows}
    assert got == {
        (1, 0, MESSAGES[0][2]): (0, 0, 0, None),
        (1, 1, "Yes, two tins."): (1, 1, 1, 0),
        (1, 2, "Two is too many."): (2, 2, 2, 1),
        (1, 3, "Then hurry."): (1, 1, 1, 0),
        (1, 4, "Hm."): (1, 0, 1, None),
        (1, 4, "Same turn."): (1, 1, 1, 3),
        (2, 0, "Other thread."): (1, 0, 1, None),
        (2, 1, ""): (0, 0, 0, None),
        (None, 1, ""): (0, 0, 0, None),
        (2, None, ""): (0, 0, 0, None),
        (2, 2, ""): (0, 0, 0, None),
        (2, 3, "Me first"): (1, 0, 1, None),
    }
    keys = [(r.conversation or 0, r.turn or 0) for r in rows]
    assert keys == sorted(keys)


def test_repeated_lines_link_to_the_latest_earlier_author(spark):
    far = 2500
    messages = [(1, 0, "Tea?"), (1, 1, "Thanks."), (1, 4, "Thanks."), (1, 5, "> Thanks.\nWelcome."), (1, 6, "Thanks."),
                (1, far, "> Thanks.\nThanks."), (1, far + 1, "> Thanks."), (2, 9, "> Thanks.")]
    rows = link_quotations(spark.createDataFrame(messages, "c long, t long, text string"), "c", "t", "text").collect()
    assert {(r.conversation, r.turn): r.reply_to for r in rows if r.n_passages} == {
        (1, 5): 4, (1, far): 6, (1, far + 1): far, (2, 9): None}


def plain_links(messages):
    """(row's text, passages, linked, depth, reply) of each message, by comparing all sentences."""

    def sentences(lines):
        text = re.sub(r"\s+", " ", " ".join(lines)).lower()
        return {part.strip() for part in re.split(r"(?<=[.!?])\s+", text)} - {""}

    read = []
    for c, t, text in messages:
        lines = []
        for line in (text or "").split("\n"):
            marks = re.match(r"\s*((?:>[ \t]*)+)", line)
            lines.append((marks[1].count(">"), line[marks.end():]) if marks else (0, line))
        blocks = [(key[0], sentences([content for _, content in own])) for key, own in groupby(lines, lambda l: (l[0], l[1].strip() == ""))]
        own = [content for k, (level, content) in enumerate(lines)
               if level == 0 and not (content.endswith("wrote:") and k + 1 < len(lines) and lines[k + 1][0])]
        read.append((c, t, "\n".join(own).strip(), [b for b in blocks if b[1]]))
    for c, t, text, blocks in read:
        quoted, links = [b for b in blocks if b[0]], []
        for level, own in quoted:
            authors = [t2 for c2, t2, _, b2 in read if c2 == c and t2 < t and any(level2 == 0 and own & own2 for level2, own2 in b2)]
            if authors:
                links.append((level, -max(authors)))
        yield c, t, text, len(quoted), len(links), max((level for level, _ in quoted), default=0), -min(links)[1] if links else None


def test_wrapped_and_partial_quotations_equal_plain_reading(spark):
    rng, messages = random.Random(6), []
    words = "tea pot green two tins order shop six".split()
    for conversation in range(12):
        thread = []
        for turn in range(12):
            own = " ".join(" ".join(rng.choices(words, k=rng.randint(2, 6))).capitalize() + rng.choice(".!?") for _ in range(rng.randint(1, 5)))
            parts = []
            if thread and rng.random() < 0.8:
                quoted = textwrap.wrap(rng.choice(thread[-3:]), rng.choice([15, 30, 300]))
                start = rng.choice([0, 0, len(quoted) // 2])
                parts = ["On Monday Jo wrote:"] * rng.randint(0, 1) + ["> " + line for line in quoted[start:]]
            text = "\n".join([*parts, *textwrap.wrap(own, 40)])
            thread.append(text)
            messages.append((conversation, turn, text))
    rows = link_quotations(spark.createDataFrame(messages, "c long, t long, text string"), "c", "t", "text").collect()
    got = [(r.conversation, r.turn, r.text, r.n_passages, r.n_linked, r.depth, r.reply_to) for r in rows]
    assert got == list(plain_links(messages))
    assert sum(r.n_linked > 0 for r in rows) > 60 and not any("wrote:" in r.text.split("\n")[0] for r in rows)


def test_empty_table(spark):
    assert link_quotations(spark.createDataFrame([], "c long, t long, text string"), "c", "t", "text").count() == 0
