"""SentencePiece encoding and decoding with the tokenizers library as the backend.

``rebuild`` reads the model's protobuf and makes the same tokenizer from it: normaliser,
metaspace marker for blanks, pieces (with their scores in unigram models, as merges in score
order in BPE models) and the fallback to bytes.

A text is cut before each run of blanks and around line breaks.  If no piece of the model
crosses such a cut, the pieces of a text are those of its parts, and each part is encoded
once per worker.  Other models encode whole texts.  New parts are encoded together on all
threads of the task, compared with what the sentencepiece library makes of them, and decoded
again: ``parity`` and ``round_trip`` say whether every part of a document agreed.  Models that
squeeze blanks or replace characters don't give every text back.  ``parity`` is false where a
text spells the name of a byte piece (``<0x41>``) in characters that a unigram model lacks.

Defined cases: a NULL text encodes like an empty one, to no ids, and NULL ids decode to NULL.
Results are columns, so the table's own columns may have any name.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2 as protobuf
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from logsift.llm.part_encoder import PartEncoder

BLANK = "▁"
PART = re.compile(r"\n| *[^ \n]+| +")

#: Piece types; those that stand for text are normal and user-defined ones.
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
TEXTUAL = (NORMAL, USER_DEFINED)
UNIGRAM = 1

ENCODED = StructType([
    StructField("ids", ArrayType(IntegerType())),
    StructField("parity", BooleanType()),
    StructField("round_trip", BooleanType()),
])


@dataclass(frozen=True)
class Rebuilt:
    """The tokenizer, whether a blank goes before each text, and whether parts stand alone."""

    tokenizer: Tokenizer
    prefix: bool
    by_parts: bool


def unigram_scores(pieces: Sequence[protobuf.ModelProto.SentencePiece]) -> list[tuple[str, float]]:
    """Pieces and scores such that only pieces that stand for text are found in texts.

    Names of control pieces get a blank, which no normalised text has.  Byte pieces keep their
    names for the fallback, with a score no path would take.  A user-defined piece beats any other
    way through its bytes.
    """
    best = max((p.score for p in pieces if p.type == NORMAL), default=0.0)
    found = []
    for p in pieces:
        if p.type == NORMAL:
            found.append((p.piece, p.score))
        elif p.type == USER_DEFINED:
            found.append((p.piece, len(p.piece.encode()) * best - 0.1))
        else:
            found.append((p.piece, -1e5) if p.type == BYTE else (f" {p.piece}", 0.0))
    return found


@functools.lru_cache(maxsize=2)
def rebuild(model: bytes) -> Rebuilt:
    """The tokenizer that a serialised SentencePiece model describes."""
    if TaskContext.get():
        os.environ.setdefault("RAYON_NUM_THREADS", str(TaskContext.get().cpus()))
    proto = protobuf.ModelProto.FromString(model)
    pieces, spec = proto.pieces, proto.normalizer_spec
    unk = proto.trainer_spec.unk_id
    texts = {p.piece for p in pieces if p.type in TEXTUAL}
    if proto.trainer_spec.model_type == UNIGRAM:
        backend = models.Unigram(unigram_scores(pieces), unk, proto.trainer_spec.byte_fallback)
    else:
        ids = {p.piece: k for k, p in enumerate(pieces)}
        ranked = sorted((p for p in pieces if p.type in TEXTUAL and len(p.piece) > 1), key=lambda p: -p.score)
        merges = [
            (p.piece[:cut], p.piece[cut:])
            for p in ranked for cut in range(1, len(p.piece)) if p.piece[:cut] in texts and p.piece[cut:] in texts
        ]
        backend = models.BPE(
            ids, merges, unk_token=pieces[unk].piece, fuse_unk=True, byte_fallback=proto.trainer_spec.byte_fallback)
    tokenizer = Tokenizer(backend)
    charsmap = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    squeeze = [normalizers.Replace(Regex(r"\A +| +\z"), ""), normalizers.Replace(Regex(" {2,}"), " ")] if spec.remove_extra_whitespaces else []
    crossing = any("\n" in t or BLANK in t.lstrip(BLANK) for t in texts)
    by_parts = not (charsmap or squeeze or crossing)
    # Whole texts get their leading marker last, as normalising may leave no text.  Parts have theirs already.
    marker = [normalizers.Prepend(BLANK)] if spec.add_dummy_prefix and not by_parts else []
    tokenizer.normalizer = normalizers.Sequence([*charsmap, *squeeze, normalizers.Replace(" ", BLANK), *marker])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(BLANK, " "), decoders.ByteFallback(), decoders.Fuse()])
    return Rebuilt(tokenizer, spec.add_dummy_prefix, by_parts)


class Encoder:
    """Encodes batches of texts and keeps the parts that failed a comparison."""

    def __init__(self, model: bytes):
        self.model = rebuild(model)
        self.reference = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.differs: set[str] = set()
        self.lossy: set[str] = set()
        self.encode = PartEncoder(self._encode_parts)

    def _encode_parts(self, parts: list[str]) -> list[list[int]]:
        backend = self.model.tokenizer
        encoded = [e.ids for e in backend.encode_batch_fast(parts, add_special_tokens=False)]
        # After a line break the library adds nothing to a part, which leaves two pieces to skip.
        lead = "\n" if self.model.by_parts else ""
        skip = len(self.reference.encode(lead)) if lead else 0
        expected = self.reference.encode([lead + part for part in parts], num_threads=1)
        self.differs.update(p for p, own, ref in zip(parts, encoded, expected) if own != ref[skip:])
        decoded = backend.decode_batch(encoded, skip_special_tokens=False)
        marker = self.model.prefix and not self.model.by_parts
        self.lossy.update(p for p, back in zip(parts, decoded) if p != back[marker:])
        return encoded

    def parts(self, text: str) -> list[str]:
        if not text:
            return []
        if not self.model.by_parts:
            return [text]
        return PART.findall(" " + text if self.model.prefix else text)

    def __call__(self, texts: list[str]) -> pa.Array:
        parts = [self.parts(text) for text in texts]
        ids = self.encode(parts)
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        values = np.concatenate(ids).astype(np.int32) if ids else np.empty(0, np.int32)
        agree = [[bad.isdisjoint(own) for own in parts] for bad in (self.differs, self.lossy)]
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)), *(pa.array(a, pa.bool_()) for a in agree)],
            names=ENCODED.names)


@functools.lru_cache(maxsize=1)
def encoder(model: bytes) -> Encoder:
    """One encoder per worker, so its known parts serve all its tasks."""
    return Encoder(model)


def encode_pieces(text: Column, model: bytes) -> Column:
    """``ids``, ``parity`` and ``round_trip`` of each text; ``model`` is the serialised model."""

    @arrow_udf(returnType=ENCODED)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = encoder(model)
        for texts in batches:
            yield work([text or "" for text in texts.to_pylist()])

    return encode(text)


def decode_pieces(ids: Column, model: bytes) -> Column:
    """The text of each list of ids."""

    @arrow_udf(returnType=StringType())
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rebuilt = rebuild(model)
        for lists in batches:
            values = lists.to_pylist()
            texts = rebuilt.tokenizer.decode_batch([v or [] for v in values], skip_special_tokens=False)
            cut = 1 if rebuilt.prefix else 0
            yield pa.array([None if v is None else t[cut:] for v, t in zip(values, texts)], pa.string())

    return decode(ids)
