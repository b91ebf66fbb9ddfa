import random
import re

from pyspark.sql import functions as F

from logsift.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_search(text, items):
    """Hit words and items, by comparing every window with every position."""
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        own = words(passage)
        size = min(10, len(own))
        for k in range(len(own) - size + 1 if size else 0):
            for at in range(len(doc) - size + 1):
                if doc[at:at + size] == own[k:k + size]:
                    hit |= set(range(at, at + size))
                    found |= {str(item)} if item is not None else set()
    return len(doc), len(hit), sorted(found)


def cases(odd_texts):
    rng = random.Random(3)
    letters = lambda n: " ".join(rng.choice("abc") for _ in range(n))
    items = [(k, letters(rng.randrange(1, 40))) for k in range(12, 30)] + [
        (1, "The Cup, of tea!"), (2, None), (3, ""), (4, "--"), (None, "no id here at all"), (5, "été"), (5, "blue red")]
    texts = [*odd_texts, *(letters(n) for n in (0, 5, 9, 10, 11, 60, 200)), "a cup of tea; the CUP of-tea. no id here at all"]
    return items, texts


def test_search_equals_comparing_all_windows(spark, odd_texts):
    items, texts = cases(odd_texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "k long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (decontamination.BLOCK_BYTES, 120):
        rows = decontamination.find_contamination(docs, benchmark, block_bytes=block_bytes).collect()
        assert len(rows) == len(texts)
        for row in rows:
            got = row.contamination
            assert (got.n_words, got.n_hit, got["items"]) == plain_search(texts[row.k], items)
            assert got.contaminated == (got.n_hit > 0)


def test_long_words_that_differ_in_the_middle():
    near, passage = ("a" * 9 + middle + "b" * 9 for middle in "xy")
    matchers = decontamination.build_matchers([f"{passage} {passage}", None, f"{passage} {passage}"], 2)
    find = lambda text: decontamination.search(matchers, ["first", "none", "copy"], text)
    assert find(f"{near} {passage} {near}")["items"] == []
    assert find(f"{near} {passage} {passage}") == {"n_words": 3, "starts": [1], "ends": [3], "items": ["copy", "first"]}


def test_odd_tables(spark, odd_docs):
    empty = spark.createDataFrame([], "item_id long, text string")
    found = decontamination.find_contamination(odd_docs, empty, into="found")
    assert found.filter("found.contaminated").count() == 0
    assert found.count() == odd_docs.count() and set(odd_docs.columns) < set(found.columns)
    assert decontamination.find_contamination(odd_docs.limit(0), empty, into="found").count() == 0
