r"""Benchmark decontamination: find benchmark passages in documents by Wu-Manber search.

Texts are compared as words: ASCII letters in lower case, ASCII digits and all non-ASCII
characters; other ASCII characters separate words.  Each benchmark item contributes all
its windows of ``WINDOW`` consecutive words, or itself if it is shorter.

The search reads a document through the last two words of the current window position.
A shift table says how far the window can move when these two words end no benchmark
window.  At shift zero, a bucket for the ending pair, sorted by a hash of the whole window,
selects the few passages that are then compared byte by byte.

The tables are numpy arrays.  The driver builds them once for at most ``BLOCK_BYTES`` of
benchmark, and Spark broadcasts them.

Defined cases: NULL texts and texts without words are never contaminated, and such items
match nothing.  Items sharing an id count once; an item without an id still marks words
but is not listed.  The result is a struct column, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from logsift.llm.tables import staged
from logsift.llm.text_functions import per_text

WINDOW = 10

#: Bytes of benchmark text whose tables a Python worker holds at once.
BLOCK_BYTES = 64 << 20

#: Odd factors that spread the bits of a hash.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
HIGH, HALF = np.uint64(0xFFFFFFFF00000000), np.uint64(32)

#: Maps separators to a space and capitals to lower case, byte by byte.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256)
)

HITS = StructType([
    StructField("n_words", LongType()),
    StructField("starts", ArrayType(LongType())),
    StructField("ends", ArrayType(LongType())),
    StructField("items", ArrayType(StringType())),
])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class Words:
    """The words of a text with one space between them, and a hash of each."""

    def __init__(self, *texts: str | None):
        self.text = b" ".join(filter(None, (b" ".join(words_of(text)) for text in texts)))
        spaces = np.flatnonzero(np.frombuffer(self.text, np.uint8) == 0x20)
        some = [0] if self.text else []
        self.starts = np.concatenate([some, spaces + 1]).astype(np.int64)
        self.ends = np.concatenate([spaces, [len(self.text)] * len(some)]).astype(np.int64)
        # First and last eight bytes of each word; words equal in both and in length are told apart when compared.
        around = bytes(8) + self.text + bytes(8)
        eight = np.ndarray(len(around) - 7, "<u8", around, strides=(1,))
        size = self.ends - self.starts
        spare = (8 * (8 - np.minimum(size, 8))).astype(np.uint64)
        codes = (eight[self.starts + 8] << spare) * MIX[0] ^ (eight[self.ends] >> spare) * MIX[1]
        self.codes = _mixed(codes + size.astype(np.uint64))

    def __len__(self) -> int:
        return len(self.codes)


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ codes >> HALF) * MIX[2]
    return codes ^ codes >> HALF


class WuManber:
    """Search for all windows of one length, in words, of some items."""

    def __init__(self, length: int, items: list[int], texts: list[str]):
        self.length, self.block = length, min(2, length)
        words = Words(*texts)
        self.text = words.text
        item = np.repeat(np.array(items, np.int64), [len(words_of(text)) for text in texts])
        windows = np.arange(len(words) - length + 1)
        windows = windows[item[windows] == item[windows + length - 1]]
        pairs = self._pairs(words)
        self.spare = np.uint64(64 - min(26, len(words).bit_length() + 3))
        self.shift = np.full(1 << 64 - int(self.spare), min(255, length - self.block + 1), np.uint8)
        for left in range(length - self.block, -1, -1):
            self.shift[pairs[windows + length - self.block - left] >> self.spare] = min(255, left)
        keys = self._keys(words, pairs, windows)
        order = np.argsort(keys, kind="stable")
        keys, windows = keys[order], windows[order]
        low, high = words.starts[windows], words.ends[windows + length - 1]
        new = np.ones(len(keys), bool)
        for k in np.flatnonzero(keys[1:] == keys[:-1]) + 1:
            new[k] = self.text[low[k]:high[k]] != self.text[low[k - 1]:high[k - 1]]
        # Each different passage once, with the items that hold it.
        self.keys, self.low, self.high = keys[new], low[new].astype(np.uint32), high[new].astype(np.uint32)
        owned = np.unique((np.cumsum(new) - 1) << 32 | item[windows])
        self.owners = (owned & 0xFFFFFFFF).astype(np.uint32)
        self.first = np.searchsorted(owned >> 32, np.arange(len(self.keys) + 1)).astype(np.uint32)

    def _pairs(self, words: Words) -> np.ndarray:
        codes = words.codes
        return codes if self.block == 1 else _mixed(codes[:-1] * MIX[0] + codes[1:])

    def _keys(self, words: Words, pairs: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Hash of the last two words, then one of the whole window."""
        whole = np.zeros(len(starts), np.uint64)
        for k in range(self.length):
            whole = whole * MIX[1] + words.codes[starts + k]
        return pairs[starts + self.length - self.block] & HIGH | _mixed(whole) >> HALF

    def find(self, words: Words) -> tuple[list[int], set[int]]:
        """Where windows occur, in order, and the items they belong to."""
        if len(words) < self.length:
            return [], set()
        pairs, before = self._pairs(words), self.length - self.block
        shifts = self.shift[pairs >> self.spare].tobytes()
        at, last, stops = before, len(shifts), []
        while at < last:
            if step := shifts[at]:
                at += step
            else:
                stops.append(at - before)
                at += 1
        starts = np.array(stops, np.int64)
        keys = self._keys(words, pairs, starts)
        nearest = np.searchsorted(self.keys, keys)
        found, passages = [], set()
        for k in np.flatnonzero(self.keys[np.minimum(nearest, len(self.keys) - 1)] == keys):
            start, other = int(starts[k]), int(nearest[k])
            passage = words.text[words.starts[start]:words.ends[start + self.length - 1]]
            while other < len(self.keys) and self.keys[other] == keys[k]:
                if self.text[self.low[other]:self.high[other]] == passage:
                    found.append(start)
                    passages.add(other)
                    break
                other += 1
        return found, {int(item) for p in passages for item in self.owners[self.first[p]:self.first[p + 1]]}


def build_matchers(texts: list[str | None], window: int) -> list[WuManber]:
    """One matcher for full windows and one for each length of a shorter item."""
    by_length: dict[int, list[int]] = {}
    for item, text in enumerate(texts):
        by_length.setdefault(min(window, len(words_of(text))), []).append(item)
    return [WuManber(length, items, [texts[k] for k in items]) for length, items in by_length.items() if length]


def search(matchers: list[WuManber], names: list[str | None], text: str | None) -> dict:
    """Merged word spans inside any occurrence, and the items that occur."""
    words = Words(text)
    found: list[tuple[int, int]] = []
    items: set[int] = set()
    for matcher in matchers:
        places, own = matcher.find(words)
        for start in places:
            if found and found[-1][0] <= start <= found[-1][1]:
                found[-1] = (found[-1][0], max(found[-1][1], start + matcher.length))
            else:
                found.append((start, start + matcher.length))
        items |= own
    starts, ends = [], []
    for start, end in sorted(found):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return {"n_words": len(words), "starts": starts, "ends": ends, "items": sorted({names[k] for k in items} - {None})}


def _searcher(items: list[tuple[str | None, str | None]], window: int) -> Callable[[Column], Column]:
    names, matchers = [item for item, _ in items], build_matchers([text for _, text in items], window)
    return per_text(lambda: lambda text: search(matchers, names, text), HITS)


def _blocks(benchmark: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterable[list[tuple]]:
    """The benchmark in parts of about ``block_bytes``, one at a time on the driver."""
    rows = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-size // block_bytes) or 1
    for k in range(n):
        part = rows if n == 1 else rows.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k)
        yield [tuple(row) for row in part.collect()]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
    item_text: str = "text", into: str = "contamination", window: int = WINDOW, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs`` with a struct column ``into``: n_words, n_hit, spans, items, contaminated.

    ``spans`` are merged [start, end) word positions.  A benchmark larger than
    ``block_bytes`` is searched for in several passes, staged in between, so a worker's
    memory does not grow with it.
    """
    for k, items in enumerate(_blocks(benchmark, item_id, item_text, block_bytes)):
        hits = _searcher(items, window)(F.col(text))
        if k:
            both = staged(docs, "decontamination").withColumn(into, F.struct(F.col(into).alias("known"), hits.alias("more")))
            known, more = F.col(into)["known"], F.col(into)["more"]
            docs = both.withColumn(into, F.struct(
                known["n_words"].alias("n_words"), *(F.concat(known[c], more[c]).alias(c) for c in ("starts", "ends", "items"))))
        else:
            docs = docs.withColumn(into, hits)
    return docs.withColumn(into, _summary(F.col(into)))


def _summary(hits: Column) -> Column:
    """Spans of all passes merged, and the counts over them."""
    spans = F.array_sort(F.arrays_zip(hits["starts"].alias("start"), hits["ends"].alias("end")))
    # Each span counts from where all earlier ones have ended.
    covered = F.aggregate(
        spans,
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["end"]), F.lit(0).cast("long"))).alias("n"),
            F.greatest(a["end"], s["end"]).alias("end")),
        lambda a: a["n"])
    return F.struct(
        hits["n_words"].alias("n_words"), covered.alias("n_hit"), spans.alias("spans"),
        F.array_sort(F.array_distinct(hits["items"])).alias("items"), (F.size(spans) > 0).alias("contaminated"))
