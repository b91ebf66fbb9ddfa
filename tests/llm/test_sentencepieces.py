import math
import os
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as protobuf

from logsift.llm import sentencepieces
from logsift.llm.part_encoder import PartEncoder


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_ids_equal_the_library_and_decode_to_the_text(spark, odd_docs, odd_texts, model):
    more = [" a", "  b  c \n\n d ", "a\tb\r\n", "日本語 😀 <s> </s> <0x0A> <unk>", "aaaaaaa aaaaa\x00", "x" * 3000]
    texts = [*odd_texts, *more]
    df = spark.createDataFrame(list(enumerate(texts)), "k long, text string") \
        .withColumn("e", sentencepieces.encode_pieces(F.col("text"), model)) \
        .withColumn("back", sentencepieces.decode_pieces(F.col("e.ids"), model))
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.k] or ""
        assert row.e.ids == library.encode(text) and row.back == text
        assert row.e.parity and row.e.round_trip
    assert odd_docs.select(sentencepieces.encode_pieces(F.col("text"), model)).count() == odd_docs.count()


def made_up_model(texts, kind: str, fallback: bool = False, plain: bool = False) -> bytes:
    """A model with the library's default normaliser and pieces counted from ``texts``, with made-up scores."""
    normalizer = sentencepiece.SentencePieceNormalizer(rule_name="identity" if plain else "nmt_nfkc", add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=not plain)
    proto = protobuf.ModelProto()
    proto.ParseFromString(normalizer.serialized_model_proto())
    proto.trainer_spec.model_type = {"unigram": 1, "bpe": 2}[kind]
    proto.trainer_spec.byte_fallback = fallback
    counts = Counter()
    for text in texts:
        for word in normalizer.normalize(text or "").replace("▁", " ▁").split(" "):
            counts.update(word[a:b] for a in range(len(word)) for b in range(a + 1, min(a + 7, len(word) + 1)))
    chars = [c for c, _ in counts.most_common() if len(c) == 1]
    longer = [c for c, n in counts.most_common(900) if len(c) > 1]
    proto.pieces.add(piece="<unk>", score=0, type=2)
    proto.pieces.add(piece="<s>", score=0, type=3)
    for byte in range(256 if fallback else 0):
        proto.pieces.add(piece=f"<0x{byte:02X}>", score=0, type=6)
    # Rare characters are left out, so that some are unknown.
    known = longer + chars[:40]
    for rank, piece in enumerate(known):
        # Irregular scores, as in real models, so that no two ways through a word are equally good.
        score = -rank if kind == "bpe" else math.log(counts[piece] / sum(counts.values())) + len(piece) + math.sin(rank)
        proto.pieces.add(piece=piece, score=score, type=1)
    return proto.SerializeToString()


@pytest.mark.parametrize("plain", [False, True])
@pytest.mark.parametrize("fallback", [False, True])
@pytest.mark.parametrize("kind", ["unigram", "bpe"])
def test_models_with_default_normaliser(odd_texts, kind, fallback, plain):
    more = [" a", "the  tea-pot   red", "  ", "tea \n\n the\tof ", "ﬁne ½ Ａ é", "日本語 tea 😀", "<s> <unk> the", "▁the"]
    texts = [text or "" for text in [*odd_texts, *more]]
    model = made_up_model(texts[:20], kind, fallback, plain)
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), sentencepieces.Encoder(model)
    encoded = own(texts)
    assert encoded.field("ids").to_pylist() == [library.encode(text) for text in texts]
    assert all(encoded.field("parity").to_pylist())
    assert encoded.field("round_trip").to_pylist()[texts.index("one")]


def test_a_marker_in_the_text_is_reported(model):
    encode = sentencepieces.Encoder(model)
    assert encode(["a ▁x", "a x"]).field("round_trip").to_pylist() == [False, True]
    assert encode([]).to_pylist() == []


def test_known_parts_are_bounded():
    calls = []
    encode = PartEncoder(lambda parts: calls.append(len(parts)) or [[len(p)] for p in parts], limit=3)
    assert [list(ids) for ids in encode([["a", "bb", "a"], []])] == [[1, 2, 1], []]
    assert list(encode([["a", "c" * 60]])[0]) == [1, 60]
    assert "c" * 60 not in encode.known
    encode([["d", "e", "f"]])
    assert set(encode.known) == {"d", "e", "f"} and calls == [2, 1, 3]
