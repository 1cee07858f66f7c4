"""Token ids against the tokenizers library, and round trips. All texts are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lavoura.llm import byte_pairs
from lavoura.llm.byte_pairs import BytePairs, Encoder, decoded_text, encode_texts, ids_sha256

PARTS = ["a", "b", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "é", "漢", "'s", "'S", "'ll", "'", "re", "1", "٣", "!", "<|endoftext|>", "<|endof", "\U0001f600", "́", "֋", "aaaa", "\0", "the ", "ing"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    mixed = ["".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(4000)]
    return ["", *mixed, "a" * 50_001, " " * 5000 + "x", "<|endoftext|>" * 20, "the same words again " * 20_000]


@pytest.mark.parametrize("at_once", [1 << 20, 7])
def test_ids_equal_those_of_the_library(path, texts, at_once, monkeypatch):
    monkeypatch.setattr(byte_pairs, "CHARACTERS_AT_ONCE", at_once)
    own = texts[: 1500 if at_once < 9 else None]
    want = [x.ids for x in Tokenizer.from_file(path).encode_batch(own, add_special_tokens=False)]
    encoder = Encoder(BytePairs.read(path))
    for _ in range(2):  # the second time from memory
        ids, ends = encoder.encode(own)
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == want


def test_tables_of_texts_decode_to_themselves(spark, path, texts):
    vocabulary, own = BytePairs.read(path), texts[:300]
    rows = [(i, t, "x", "y") for i, t in enumerate(own)] + [(900, None, "x", "y"), (900, None, "x", "y"), (None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded string")
    sent = spark.sparkContext.broadcast(vocabulary)
    got = encode_texts(docs, vocabulary).select("doc_id", "ids", decoded_text(F.col("ids"), sent).alias("decoded"), ids_sha256(F.col("ids")).alias("digest")).collect()
    assert sorted((r.doc_id or -1, r.decoded) for r in got) == sorted((i or -1, t or "") for i, t, _, _ in rows)
    assert all(r.digest == hashlib.sha256(np.array(r.ids, "<u4").tobytes()).hexdigest() for r in got)
    assert encode_texts(docs.limit(0), vocabulary).count() == 0
    odd = spark.createDataFrame([([50256, None, 99_999_999, 162],), (None,), ([],)], "ids array<int>")
    assert [r.decoded for r in odd.select(decoded_text(odd["ids"], sent).alias("decoded")).collect()] == ["<|endoftext|>�", "", ""]


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError):
        BytePairs.read(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
