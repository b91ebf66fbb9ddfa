import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logsift.llm import packed_tokens, shard_files
from logsift.llm.part_encoder import PartEncoder


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_any_range_of_a_file_reads_back(bits, monkeypatch, tmp_path):
    monkeypatch.setattr(packed_tokens, "BLOCK", 100)
    rng = np.random.default_rng(bits)
    docs = [rng.integers(0, 1 << bits, n, dtype=np.uint32) for n in (1, 0, 99, 250, 3, 100)]
    path, sink = shard_files.create(str(tmp_path / "new"), ".tokens")
    writer = packed_tokens.Writer(sink, bits)
    for k, ids in enumerate(docs):
        writer.add(None if k == 1 else k, ids)
    size = writer.n_ids
    writer.close()
    reader = packed_tokens.Reader(shard_files.open_file(path))
    everything = np.concatenate(docs)
    assert reader.doc_ids == [0, None, 2, 3, 4, 5] and list(reader.ends) == list(np.cumsum([len(d) for d in docs]))
    for start, end in [(0, size), (0, 0), (99, 101), (100, 200), (150, size), (size, size), (7, 8)]:
        assert np.array_equal(reader.ids(start, end), everything[start:end])


def test_files_hold_what_the_tokenizer_gives(spark, odd_docs, odd_texts):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        model = file.read()
    library = Tokenizer.from_buffer(model)
    texts = [*odd_texts, "It's 12 CAFÉs, <|endoftext|> <|ENDOFTEXT|> İstanbul ΟΔΟΣ\x1c x!!.", "ı" * 4000]
    # Ids fall while rows go on, one id repeats and one is missing.
    keys = [None if k == 3 else 7 if k in (8, 9) else 1000 - k for k in range(len(texts))]
    docs = spark.createDataFrame(list(zip(keys, texts)), "doc_id long, text string").withColumn("start", F.lit(1))
    rows = packed_tokens.read_tokens(packed_tokens.write_tokens(docs, model, 2)).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted(keys, key=lambda k: (k is not None, k))
    want = {}
    for key, text in zip(keys, texts):
        want.setdefault(key, []).append([*library.encode(text or "", add_special_tokens=False).ids, 2])
    at = 0
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert row.start == at and ids in want[row.doc_id]
        want[row.doc_id].remove(ids)
        at += len(ids)
    assert packed_tokens.read_tokens(packed_tokens.write_tokens(docs.limit(0), model, 2)).count() == 0


def test_a_word_is_tokenized_once_whatever_marks_follow():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        model = file.read()
    encoder = packed_tokens.WordEncoder(model)
    before = encoder._letters.cache_info().misses
    texts = ["Tea  tea, tea.\x0b", None, "", "\u00a0tea;\ttea <|endoftext|> Tea"]
    found = packed_tokens.encode_texts(PartEncoder(encoder), pa.array(texts))
    library = Tokenizer.from_buffer(model)
    assert [ids.tolist() for ids in found] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert encoder._letters.cache_info().misses == before + 1
