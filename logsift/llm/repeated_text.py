"""Remove text that repeats: every byte inside a string of ``LENGTH`` bytes that also starts
elsewhere, in the same document or another.

1. Texts are stored in shards.  Any ``LENGTH`` bytes hold an anchor: the place whose next
   ``PREFIX`` bytes hash lowest.  Equal strings have their anchor at the same place, so only
   suffixes at anchors (about one place in eighty-five) are sorted, one run per shard.
2. Runs are exchanged front-coded: each suffix as the length of the prefix it shares with the
   one before it, and the rest.  A loser tree merges them and compares two suffixes only
   beyond the prefix both are known to share.  Neighbours that share ``PREFIX`` bytes repeat.
3. Repeated anchors are merged once more in the same way, now with their whole context: all
   bytes of all strings that have their anchor there.  Equal contexts repeat as a whole.  The
   rest is compared string by string, and an anchor's repeated strings always form one interval.
4. The intervals are cut from the shards.

A passage that a shard holds many times leaves it once.  Contexts of anchors with more than
``COMMON`` occurrences are not merged in one task but spread over all, string by string.

Defined cases: a NULL text is empty.  Texts shorter than ``LENGTH`` stay as they are.
Repeated rows lose their text in each copy, as each also starts elsewhere.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsift.llm import shard_files
from logsift.llm.tables import staged
from logsift.session import run_dir

LENGTH = 200
PREFIX = 32
#: How far before its anchor a string can start, and how much context that makes.
BEFORE = LENGTH - PREFIX
AROUND = BEFORE + LENGTH
#: A context as it is merged: what follows the anchor, what precedes it (backwards), both lengths.
CONTEXT = -(-(AROUND + 2) // 8) * 8

#: Bytes of text in a shard (a longer text has its own), hashed together, and per merge.
SHARD, CHUNK, MERGE = 16 << 20, 1 << 20, 64 << 20
#: Places in a shard, as stored.
PLACE = np.dtype("<u4")
#: Occurrences of an anchor that are compared in one task.
COMMON = 1 << 17

_A, _B, _C = (np.uint64(c) for c in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _C
    return x ^ (x >> np.uint64(29))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the ``PREFIX`` bytes from each place, built by doubling."""
    h, size = _mixed(np.lib.stride_tricks.sliding_window_view(data, 8).copy().view("<u8").ravel() * _A), 8
    while size < PREFIX:
        h, size = _mixed(h[:-size] * _A + h[size:] * _B), 2 * size
    return h


def anchors(hashes: np.ndarray) -> np.ndarray:
    """For each start of a ``LENGTH``-byte string, the place of its anchor."""
    low, at, span = hashes, np.arange(len(hashes)), 1
    while span < BEFORE + 1:
        step = min(span, BEFORE + 1 - span)
        later = low[step:] < low[:-step]
        at, low = np.where(later, at[step:], at[:-step]), np.where(later, low[step:], low[:-step])
        span += step
    return at


def anchors_of(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All anchors in texts that stand one after another and end at ``ends``."""
    found = [np.empty(0, np.int64)]
    for low in range(0, len(data) - LENGTH + 1, CHUNK):
        at = anchors(prefix_hashes(data[low:low + CHUNK + LENGTH - 1]))
        starts = np.arange(low, low + len(at))
        inside = starts + LENGTH <= ends[np.searchsorted(ends, starts, "right")]
        found.append(np.unique(at[inside]) + low)
    return np.unique(np.concatenate(found))


def sorted_run(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the strings (rows of bytes), and the prefix each shares with the one before."""
    order = np.lexsort(np.ascontiguousarray(strings).view(">u8").T[::-1])
    return order, shared_prefixes(strings[order])


def shared_prefixes(ranked: np.ndarray) -> np.ndarray:
    differ = ranked[1:] != ranked[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), ranked.shape[1])
    return np.concatenate([np.zeros(min(len(ranked), 1), np.int64), shared]).astype(np.uint16)


def front_coded(ranked: np.ndarray) -> tuple[bytes, bytes]:
    shared = shared_prefixes(ranked)
    return shared.tobytes(), ranked[np.arange(ranked.shape[1]) >= shared[:, None]].tobytes()


def front_decoded(shared: bytes, rests: bytes, width: int, owners: Iterator) -> Iterator[list]:
    """[shared, string, owner] of each string in a front-coded run."""
    string, at = b"", 0
    for same, owner in zip(np.frombuffer(shared, np.uint16).tolist(), owners):
        end = at + width - same
        string = string[:same] + rests[at:end]
        at = end
        yield [same, string, owner]


class LoserTree:
    """Merges sorted runs without comparing prefixes that are known to be equal.

    Every entry knows the prefix it shares with the last string that came out.  The longer
    one comes first; only entries that share equally much are compared, from there on.
    """

    def __init__(self, runs: list[Iterator[list]], width: int):
        self.runs, self.size, self.width = runs, len(runs), width
        self.losers: list[tuple | None] = [None] * self.size
        self.winner = self._play(1)

    def _next(self, run: int) -> tuple | None:
        entry = next(self.runs[run], None)
        return None if entry is None else (entry, run)

    def _play(self, node: int) -> tuple | None:
        if node >= self.size:
            return self._next(node - self.size)
        winner, self.losers[node] = self._match(self._play(2 * node), self._play(2 * node + 1))
        return winner

    def _match(self, a: tuple | None, b: tuple | None) -> tuple[tuple | None, tuple | None]:
        """(first, second); the second then knows what it shares with the first."""
        if a is None or b is None:
            return (b, a) if a is None else (a, b)
        (same, left, _), (other, right, _) = a[0], b[0]
        if same != other:
            return (a, b) if same > other else (b, a)
        if left == right:
            b[0][0] = self.width
            return a, b
        gap = int.from_bytes(left[same:]) ^ int.from_bytes(right[same:])
        shared = self.width - (gap.bit_length() + 7) // 8
        first, second = (a, b) if left[shared] < right[shared] else (b, a)
        second[0][0] = shared
        return first, second

    def __iter__(self) -> Iterator[list]:
        while self.winner is not None:
            entry, run = self.winner
            yield entry
            current, node = self._next(run), (run + self.size) // 2
            while node:
                current, self.losers[node] = self._match(current, self.losers[node])
                node //= 2
            self.winner = current


def _table(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


RUNS = pa.schema([("bucket", pa.int64()), ("shard", pa.int64()), ("shared", pa.binary()), ("rests", pa.binary()), ("places", pa.binary())])
RUNS_SQL = "bucket long, shard long, shared binary, rests binary, places binary"
SHARDS = pa.schema([("path", pa.string()), ("ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64()))])
SHARDS_SQL = "path string, ids array<long>, sizes array<long>"
PLACES = pa.schema([("shard", pa.int64()), ("place", pa.int64()), ("key", pa.int64())])
INTERVALS = pa.schema([("shard", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def _key(strings: np.ndarray) -> np.ndarray:
    """Hash of the first ``PREFIX`` bytes of each string."""
    return prefix_hashes(np.ascontiguousarray(strings[:, :PREFIX]).ravel())[::PREFIX] if len(strings) else np.empty(0, np.uint64)


def _bucketed(shard: int, ranked: np.ndarray, places: np.ndarray, buckets: int) -> Iterator[dict]:
    """A sorted run, front-coded bucket by bucket; strings with the same prefix share one."""
    bucket = _key(ranked) % np.uint64(buckets)
    for k in np.unique(bucket):
        own = bucket == k
        shared, rests = front_coded(ranked[own])
        yield {"bucket": int(k), "shard": shard, "shared": shared, "rests": rests, "places": places[own].astype(PLACE).tobytes()}


def _store(folder: str, buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts to shard files, one row each, with the runs of their suffixes at anchors."""
    schema = pa.schema([*RUNS, *SHARDS])

    def stored(ids: list, texts: list[bytes]) -> pa.RecordBatch:
        path, file = shard_files.create(folder, ".zst")
        whole, sizes = b"".join(texts), [len(t) for t in texts]
        with file:
            file.write(zstandard.compress(whole, 3))
        shard, data = uuid.uuid4().int >> 65, np.frombuffer(whole, np.uint8)
        places = anchors_of(data, np.cumsum(sizes))
        rows = [{"bucket": -2, "shard": shard, "path": path, "ids": ids, "sizes": sizes}]
        if len(places):
            suffixes = np.lib.stride_tricks.sliding_window_view(data, PREFIX)[places]
            order, shared = sorted_run(suffixes)
            ranked, places, again = suffixes[order], places[order], shared == PREFIX
            # What repeats within the shard is known already, and leaves it once.
            rows.append({"bucket": -1, "shard": shard, "places": places[again | np.append(again[1:], False)].astype(PLACE).tobytes()})
            rows += _bucketed(shard, ranked[~again], places[~again], buckets)
        return _table(rows, schema)

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for doc_id, text in (pair for batch in batches for pair in zip(*(c.to_pylist() for c in batch.columns))):
            if texts and size + len(text) > SHARD:
                yield stored(ids, texts)
                ids, texts, size = [], [], 0
            ids.append(doc_id)
            texts.append(text)
            size += len(text)
        if texts:
            yield stored(ids, texts)

    return store


def _merged(table: pa.Table, width: int) -> Iterator[list]:
    """[shared, string, (shard, place)] of all strings in a bucket's runs, in order."""
    def owners(run: dict) -> Iterator[tuple[int, int]]:
        return ((run["shard"], place) for place in np.frombuffer(run["places"], PLACE).tolist())

    return iter(LoserTree([front_decoded(r["shared"], r["rests"], width, owners(r)) for r in table.to_pylist()], width))


def repeated_anchors(table: pa.Table) -> pa.Table:
    """Anchors whose suffix occurs in more than one run of a bucket."""
    found, before = {}, None
    for shared, suffix, owner in _merged(table, PREFIX):
        if shared == PREFIX and before is not None:
            found[before] = found[owner] = suffix
        before = owner
    keys = _key(np.frombuffer(b"".join(found.values()), np.uint8).reshape(-1, PREFIX)).view(np.int64)
    shards, places = zip(*found) if found else ((), ())
    return pa.table([pa.array(shards, pa.int64()), pa.array(places, pa.int64()), pa.array(keys)], schema=PLACES)


def load(path: str) -> np.ndarray:
    with shard_files.open_file(path) as file:
        return np.frombuffer(zstandard.decompress(file.read()), np.uint8)


def _anchors_within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors that repeat within a shard, with the hash of their suffix."""
    for row in _rows(batches):
        places, data = np.frombuffer(row["places"], PLACE).astype(np.int64), load(row["path"])
        if len(places):
            keys = _key(np.lib.stride_tricks.sliding_window_view(data, PREFIX)[places]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), row["shard"])), pa.array(places), pa.array(keys)], schema=PLACES)


def contexts(data: np.ndarray, ends: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The context of each anchor, cut off and filled with zeros where its text begins or ends."""
    padded = np.concatenate([np.zeros(BEFORE, np.uint8), data, np.zeros(LENGTH, np.uint8)])
    around = np.lib.stride_tricks.sliding_window_view(padded, AROUND)[places]
    text = np.searchsorted(ends, places, "right")
    before = np.minimum(BEFORE, places - np.where(text > 0, ends[text - 1], 0))
    after = np.minimum(LENGTH, ends[text] - places)
    column = np.arange(AROUND) - BEFORE
    around = np.where((column >= -before[:, None]) & (column < after[:, None]), around, 0).astype(np.uint8)
    out = np.zeros((len(places), CONTEXT), np.uint8)
    out[:, :LENGTH], out[:, LENGTH:AROUND] = around[:, BEFORE:], around[:, :BEFORE][:, ::-1]
    out[:, AROUND], out[:, AROUND + 1] = before, after
    return out


def _whole(shards: np.ndarray, places: np.ndarray, strings: np.ndarray) -> pa.RecordBatch:
    """All strings of these contexts as intervals."""
    before, after = strings[:, AROUND].astype(np.int64), strings[:, AROUND + 1].astype(np.int64)
    some = before + after >= LENGTH
    return pa.RecordBatch.from_arrays(
        [pa.array(shards[some]), pa.array((places - before)[some]), pa.array((places + after)[some])], schema=INTERVALS)


def repeated_strings(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contexts with strings that others have too: (which, first start, last end) relative to the anchor.

    For every distance from the anchor, strings are brought together by a rolling hash, and
    neighbours count only if their bytes are equal.
    """
    around = np.concatenate([strings[:, LENGTH:AROUND][:, ::-1], strings[:, :LENGTH]], axis=1)
    before, after = strings[:, AROUND].astype(np.int64), strings[:, AROUND + 1].astype(np.int64)
    powers = np.cumprod(np.full(AROUND, _A))
    rolling = (around[:, BEFORE:] * powers[BEFORE:]).sum(axis=1, dtype=np.uint64)
    group = _key(strings)
    nearest, furthest = np.full(len(strings), LENGTH), np.full(len(strings), -1)
    for back in range(BEFORE + 1):
        low = BEFORE - back
        if back:
            rolling += around[:, low] * powers[low] - around[:, low + LENGTH] * powers[low + LENGTH]
        own = np.flatnonzero((before >= back) & (after >= LENGTH - back))
        hashes = _mixed(rolling[own]) ^ group[own]
        own = own[order := np.argsort(hashes)]
        pairs = np.flatnonzero(np.diff(hashes[order]) == 0)
        one, two = own[pairs], own[pairs + 1]
        equal = (around[one, low:low + LENGTH] == around[two, low:low + LENGTH]).all(axis=1)
        for side in (one[equal], two[equal]):
            nearest[side] = np.minimum(nearest[side], back)
            furthest[side] = back
    which = np.flatnonzero(furthest >= 0)
    return which, -furthest[which], LENGTH - nearest[which]


def _context_runs(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Contexts of repeated anchors as front-coded runs, and intervals that repeat within the shard."""
    schema = pa.schema([*RUNS, ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            places = np.sort(np.array(row["anchors"], np.int64))
            strings = contexts(load(row["path"]), np.cumsum(row["sizes"]), places)
            order, shared = sorted_run(strings)
            strings, places, again = strings[order], places[order], shared == CONTEXT
            twice = again | np.append(again[1:], False)
            known = _whole(np.full(int(twice.sum()), row["shard"]), places[twice], strings[twice]).to_pylist()
            yield _table([*({"bucket": -1, **interval} for interval in known), *_bucketed(row["shard"], strings[~again], places[~again], buckets)], schema)

    return run


def compared(table: pa.Table) -> pa.Table:
    """Intervals of the strings that repeat across a bucket's contexts."""
    distinct, owners, whole = [], [], []
    for shared, string, owner in _merged(table, CONTEXT):
        if shared == CONTEXT and distinct:
            whole += [(*owner, string), (*owners[-1], string)]
        else:
            distinct.append(string)
            owners.append(owner)
    strings = np.frombuffer(b"".join(distinct), np.uint8).reshape(-1, CONTEXT)
    which, start, end = repeated_strings(strings)
    shards, places = np.array(owners, np.int64).reshape(-1, 2)[which].T
    parts = [pa.RecordBatch.from_arrays([pa.array(shards), pa.array(places + start), pa.array(places + end)], schema=INTERVALS)]
    if whole:
        shards, places, same = zip(*whole)
        parts.append(_whole(np.array(shards), np.array(places), np.frombuffer(b"".join(same), np.uint8).reshape(-1, CONTEXT)))
    return pa.Table.from_batches(parts)


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string around common anchors, with its place."""
    schema = pa.schema([("shard", pa.int64()), ("start", pa.int64()), ("string", pa.binary())])
    for row in _rows(batches):
        data, ends = load(row["path"]), np.cumsum(row["sizes"])
        for place in row["anchors"]:
            text = int(np.searchsorted(ends, place, "right"))
            low = max(place - BEFORE, int(ends[text - 1]) if text else 0)
            starts = range(low, min(place, int(ends[text]) - LENGTH) + 1)
            yield _table([{"shard": row["shard"], "start": s, "string": data[s:s + LENGTH].tobytes()} for s in starts], schema)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts of each shard without the intervals."""
    schema = pa.schema([*((c, pa.int64()) for c in ("doc_id", "n_bytes", "n_removed", "n_spans")), ("kept", pa.binary())])
    for row in _rows(batches):
        data, ends = load(row["path"]), np.cumsum([0, *row["sizes"]])
        spans = np.array([(s["start"], s["end"]) for s in row["intervals"] or []], np.int64).reshape(-1, 2)
        spans = spans[np.argsort(spans[:, 0])]
        # A gap after each text keeps spans of neighbours apart.
        text = np.searchsorted(ends[1:], spans[:, 0], "right")
        low, high = spans[:, 0] + text, np.maximum.accumulate(spans[:, 1] + text)
        first = np.flatnonzero(np.append(True, low[1:] > high[:-1])) if len(low) else np.empty(0, np.int64)
        low, high, text = low[first] - text[first], high[np.append(first[1:] - 1, len(high) - 1)] - text[first] if len(low) else high, text[first]
        bounds, out, size = np.searchsorted(text, np.arange(len(ends))), [], 0
        for k, doc_id in enumerate(row["ids"]):
            lows, highs = low[bounds[k]:bounds[k + 1]], high[bounds[k]:bounds[k + 1]]
            kept = b"".join(data[a:b].tobytes() for a, b in zip([ends[k], *highs], [*lows, ends[k + 1]]))
            n = int(ends[k + 1] - ends[k])
            out.append({"doc_id": doc_id, "n_bytes": n, "n_removed": n - len(kept), "n_spans": len(lows), "kept": kept})
            size += len(kept)
            if size > CHUNK:
                yield _table(out, schema)
                out, size = [], 0
        yield _table(out, schema)


def remove_repeats(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the bytes ``kept`` of every document."""
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8").alias("text"))
    buckets = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // MERGE + 1
    stored = staged(texts.mapInArrow(_store(run_dir(docs.sparkSession, "shards"), buckets), f"{RUNS_SQL}, {SHARDS_SQL}"), "suffix-runs")
    shards = stored.where("bucket = -2").select("shard", *SHARDS.names)

    across = stored.where("bucket >= 0").select(*RUNS.names).groupBy("bucket").applyInArrow(repeated_anchors, "shard long, place long, key long")
    within = stored.where("bucket = -1").select("shard", "places").join(shards, "shard").select("shard", "path", "places") \
        .mapInArrow(_anchors_within, "shard long, place long, key long")
    repeated = staged(across.unionByName(within).distinct(), "anchors")
    common = staged(repeated.groupBy("key").count().where(F.col("count") > COMMON).select("key"), "common")

    def of_shards(places: DataFrame) -> DataFrame:
        return shards.join(places.groupBy("shard").agg(F.collect_list("place").alias("anchors")), "shard")

    runs = staged(of_shards(repeated.join(common, "key", "left_anti")).mapInArrow(
        _context_runs(4 * buckets), f"{RUNS_SQL}, start long, end long"), "context-runs")
    intervals = runs.where("bucket = -1").select("shard", "start", "end").unionByName(
        runs.where("bucket >= 0").select(*RUNS.names).groupBy("bucket").applyInArrow(compared, "shard long, start long, end long"))
    if not common.isEmpty():
        strings = staged(of_shards(repeated.join(common, "key", "left_semi")).mapInArrow(
            _single_strings, "shard long, start long, string binary").distinct(), "strings")
        again = staged(strings.groupBy("string").count().where("count > 1").select("string"), "repeats")
        intervals = intervals.unionByName(strings.join(again, "string").select("shard", "start", (F.col("start") + LENGTH).alias("end")))
    found = intervals.groupBy("shard").agg(F.collect_list(F.struct("start", "end")).alias("intervals"))
    return shards.join(found, "shard", "left").mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
