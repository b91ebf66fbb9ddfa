"""Token ids in fixed-width bit-packed files.

Every id takes the least number of bits that holds the vocabulary.  A file has

    blocks    ``BLOCK`` ids each (the last may have fewer), every block from a byte boundary
    footer    int64 arrays: byte offset of each block, document ids, end of each document
              in ids, and one flag byte per document without an id
    trailer   ``<QQQBxxx4s``: footer offset, number of blocks, number of documents, bits, magic

so any range of ids is found from the block offsets and unpacked by numpy without a loop
over ids.  Files hold documents in ascending id order, and ``write_tokens`` returns a table
of the files with the number of ids before each.

Defined cases: a NULL text encodes like an empty one.  Documents without an id come first,
and rows that share an id stay next to each other.  Other columns are left out.
"""

from __future__ import annotations

import functools
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logsift.llm import shard_files
from logsift.llm.part_encoder import PartEncoder
from logsift.llm.tables import staged
from logsift.session import run_dir

BLOCK = 1 << 16
TRAILER = struct.Struct("<QQQBxxx4s")
MAGIC = b"BTK1"
SUFFIX = ".tokens"

#: Ids read and returned at a time, so that long documents and large files need little memory.
BATCH_IDS = 1 << 20


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` at ``bits`` bits each, most significant bit first."""
    if bits == 16:
        return ids.astype(">u2").tobytes()
    spread = np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32)
    return np.packbits(spread[:, 32 - bits:]).tobytes()


def unpack(data: bytes, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of a block."""
    if bits == 16:
        return np.frombuffer(data, ">u2", n).astype("<u4")
    spread = np.zeros((n, 32), np.uint8)
    spread[:, 32 - bits:] = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits).reshape(n, bits)
    return np.packbits(spread).view(">u4").astype("<u4")


class Writer:
    """Appends documents to one file."""

    def __init__(self, file: pa.NativeFile, bits: int):
        self.file, self.bits = file, bits
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0
        self.blocks: list[int] = []
        self.doc_ids: list[int | None] = []
        self.ends: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        self.doc_ids.append(doc_id)
        self.ends.append(self.n_ids)
        if self.n_waiting >= BLOCK:
            self._flush(self.n_waiting - self.n_waiting % BLOCK)

    def _flush(self, n: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.empty(0, np.uint32)
        for at in range(0, n, BLOCK):
            self.blocks.append(self.file.tell())
            self.file.write(pack(ids[at:min(at + BLOCK, n)], self.bits))
        self.waiting, self.n_waiting = [ids[n:]], len(ids) - n

    def close(self) -> None:
        self._flush(self.n_waiting)
        footer = self.file.tell()
        for values in (self.blocks, [d or 0 for d in self.doc_ids], self.ends):
            self.file.write(np.array(values, "<i8").tobytes())
        self.file.write(bytes(d is None for d in self.doc_ids))
        self.file.write(TRAILER.pack(footer, len(self.blocks), len(self.ends), self.bits, MAGIC))
        self.file.close()


class Reader:
    """Random access to one file."""

    def __init__(self, file: pa.NativeFile):
        self.file, size = file, file.size()
        footer, n_blocks, n_docs, self.bits, magic = TRAILER.unpack(file.read_at(TRAILER.size, size - TRAILER.size))
        if magic != MAGIC:
            raise ValueError("not a packed token file")
        data = file.read_at(size - TRAILER.size - footer, footer)
        arrays = np.frombuffer(data, "<i8", n_blocks + 2 * n_docs)
        self.blocks = np.append(arrays[:n_blocks], footer)
        missing = data[-n_docs:] if n_docs else b""
        self.doc_ids = [None if m else int(d) for d, m in zip(arrays[n_blocks:n_blocks + n_docs], missing)]
        self.ends = arrays[n_blocks + n_docs:]
        self.n_ids = int(self.ends[-1]) if n_docs else 0

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids [start, end) of the file, reading only the blocks that hold them."""
        out = []
        for block in range(start // BLOCK, -(-end // BLOCK) if end > start else start // BLOCK):
            data = self.file.read_at(int(self.blocks[block + 1] - self.blocks[block]), int(self.blocks[block]))
            ids = unpack(data, self.bits, min(BLOCK, self.n_ids - block * BLOCK))
            out.append(ids[max(start - block * BLOCK, 0):end - block * BLOCK])
        return np.concatenate(out) if out else np.empty(0, "<u4")


def byte_characters() -> dict[int, str]:
    """The characters by which byte-level vocabularies write the 256 bytes.

    Printable Latin-1 characters stand for themselves, the others follow from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(0x100 + k) for k, b in enumerate(others)}


class WordEncoder:
    """Encodes single words, simple ones without the tokenizer's text cleaning.

    Most new words are Latin letters, perhaps with marks behind.
    Cleaning only lower-cases such a word, so its letters go to the tokenizer's
    model directly, which is several times faster.  Probe words tell whether that holds for
    the given tokenizer.
    """

    #: Marks that may follow a word; they never join its letters.
    MARKS = ".,;:!?#*$%&()"
    PROBES = ("the", "sequence", "naïveté", "größe", "a")
    #: Words without their marks whose ids are kept, as many come back with other marks.
    KEPT = 1 << 18

    def __init__(self, tokenizer: bytes):
        self._letters = functools.lru_cache(self.KEPT)(self._letters)
        self.backend = Tokenizer.from_buffer(tokenizer)
        self.model, self.characters = self.backend.model, byte_characters()
        self.marks: dict[str, tuple[int, ...]] = {"": ()}
        self.direct = all(self._letters(word) == self._cleaned([word])[0] for word in self.PROBES)

    def _cleaned(self, words: list[str]) -> list[tuple[int, ...]]:
        return [tuple(e.ids) for e in self.backend.encode_batch_fast(words, add_special_tokens=False)]

    def _letters(self, word: str) -> tuple[int, ...]:
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.characters)
        return tuple([t.id for t in self.model.tokenize(word)])

    def __call__(self, words: list[bytes]) -> list[tuple[int, ...]]:
        out: list[tuple[int, ...] | None] = []
        for word in map(bytes.decode, words):
            stem = word.rstrip(self.MARKS)
            mark = word[len(stem):]
            # Up to U+00FF every letter has one lower-case form, and none joins the one before it.
            if self.direct and len(mark) <= 4 and stem.isalpha() and (stem.isascii() or max(stem) <= "ÿ"):
                if mark not in self.marks:
                    self.marks[mark] = self._cleaned([mark])[0]
                out.append(self._letters(stem.lower()) + self.marks[mark])
            else:
                out.append(None)
        rest = iter(self._cleaned([word.decode() for word, ids in zip(words, out) if ids is None]))
        return [next(rest) if ids is None else ids for ids in out]


@functools.lru_cache(maxsize=1)
def word_encoder(tokenizer: bytes) -> tuple[PartEncoder, int]:
    """An encoder of texts given as words, and the vocabulary's size."""
    encoder = WordEncoder(tokenizer)
    return PartEncoder(encoder), encoder.backend.get_vocab_size(with_added_tokens=True)


def words(texts: pa.Array) -> pa.ListArray:
    """The parts of each text that the tokenizer treats on their own, some of them empty.

    It lower-cases text, so capitals need no entries of their own; only the names of
    special tokens are told apart by case.
    """
    texts = pc.fill_null(texts, "")
    return pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts)))


def encode_texts(encode: PartEncoder, texts: pa.Array) -> Iterator[np.ndarray]:
    """The ids of each text; every distinct word is looked up once."""
    parts = words(texts)
    found = parts.flatten().dictionary_encode()
    distinct = found.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    distinct = pa.array(encode.each(distinct), pa.large_binary())
    _, ends, data = distinct.take(found.indices).buffers()
    ids = np.frombuffer(data or b"", np.uint32)
    ends = np.frombuffer(ends, np.int64)[parts.offsets.to_numpy()] // 4
    return (ids[start:end] for start, end in zip(ends[:-1], ends[1:]))


def write_tokens(docs: DataFrame, tokenizer: bytes, end_id: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode ``docs`` into files; returns ``path``, ``n_docs``, ``n_tokens`` and ``start`` of each.

    ``tokenizer`` is the JSON of one that drops white space and lower-cases.  ``end_id`` goes
    after every document.
    """
    folder = run_dir(docs.sparkSession, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, size = word_encoder(tokenizer)
        writer = path = None
        for batch in batches:
            if writer is None:
                path, file = shard_files.create(folder, SUFFIX)
                writer = Writer(file, max(size - 1, end_id, 1).bit_length())
            for key, ids in zip(batch.column(0).to_pylist(), encode_texts(encode, batch.column(1))):
                writer.add(key, np.append(ids, np.uint32(end_id)))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist([{
                "shard": TaskContext.get().partitionId(), "path": path,
                "n_docs": len(writer.ends), "n_tokens": writer.n_ids}])

    # The row number parts documents that share an id, however many there are.
    ordered = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.monotonically_increasing_id().alias("n")) \
        .repartitionByRange("doc_id", "n").sortWithinPartitions("doc_id", "n").select("doc_id", "text")
    files = staged(ordered.mapInArrow(write, "shard long, path string, n_docs long, n_tokens long"), "token-files")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "n_docs", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))


def read_tokens(files: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` and ``ids`` of every document in ``files``.

    ``ids`` is binary, little-endian and 4 bytes each, as ``numpy.frombuffer`` reads them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with shard_files.open_file(row["path"]) as file:
                reader = Reader(file)
                starts = np.append(0, reader.ends[:-1])
                first = 0
                while first < len(starts):
                    # As many documents as fit a batch, or one long one.
                    last = max(first + 1, int(np.searchsorted(reader.ends, starts[first] + BATCH_IDS, "right")))
                    base = int(starts[first])
                    ids = reader.ids(base, int(reader.ends[last - 1])).tobytes()
                    spans = zip(starts[first:last] - base, reader.ends[first:last] - base)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(reader.doc_ids[first:last], pa.int64()),
                        pa.array(starts[first:last] + row["start"], pa.int64()),
                        pa.array([ids[4 * a:4 * b] for a, b in spans], pa.binary()),
                    ], names=["doc_id", "start", "ids"])
                    first = last

    # One file to a task; their names alone would look too small to spread.
    return files.select("path", "start").repartition(max(1, files.count())) \
        .mapInArrow(read, "doc_id long, start long, ids binary")
