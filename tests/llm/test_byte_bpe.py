"""Encoding and decoding against the reference tokenizer library."""

import os
import random
import sys

import numpy as np
import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe

from tickframe.llm.byte_bpe import SHORT_WORD_BYTES, SPLIT_PATTERN, Encoder, Vocabulary, decode_tokens, encode_texts, read_ranks

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(PATH)


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=load_tiktoken_bpe(PATH), special_tokens={})


def test_merges_of_hard_words(ranks, library):
    rng = random.Random(4)
    vocabulary = Vocabulary(ranks)
    words = [bytes(rng.choices(b"aab", k=rng.randint(1, 40))) for _ in range(3000)]
    words += [b"".join(rng.choices(vocabulary.tokens, k=rng.randint(1, 5))) for _ in range(20_000)]
    words += [bytes(rng.choices(range(256), k=9)) for _ in range(500)] + [b"ab" * 5000, b" " * 3000]
    got = list(vocabulary.encode(words))
    for word, ids in zip(words, got, strict=True):
        expected = library._encode_single_piece(word)
        assert [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)] == expected, word


def test_words_about_as_long_as_the_limit_for_short_ones(ranks, library):
    rng = random.Random(8)
    sizes = range(SHORT_WORD_BYTES - 6, SHORT_WORD_BYTES + 7)
    words = [bytes(rng.choices(b"etaonis", k=k)) for k in sizes for _ in range(100)] + [b"q", b""]
    expected = [library._encode_single_piece(w) if w else [] for w in words]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in Vocabulary(ranks).encode(words)] == expected


def test_new_words_are_encoded_together(ranks, library):
    """The steps grow with the length of the longest word, not with the number of words."""
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("etaonishr", k=rng.randint(4, 12))) for _ in range(2000)) for _ in range(3)]
    encoder, steps = Encoder(Vocabulary(ranks)), 0

    def count(frame, event, function):
        nonlocal steps
        steps += event == "c_call" and function.__name__ in ("get", "append", "reduceat", "findall")

    before = sys.getprofile()
    sys.setprofile(count)
    try:
        got = encoder(texts)
    finally:
        sys.setprofile(before)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [library.encode_ordinary(t) for t in texts]
    assert 0 < steps < 100


def test_texts_round_trip(spark, ranks, library, tables_dir):
    rng = random.Random(6)
    signs = "ab cdé \n\t\r\x0b\x0c\x1c\x1f\x85\xa0 　'sTll12٣½²中文😀́-_.,!<|endoftext|>"
    texts = ["", None, "<|endoftext|>", " ", "a" * 100_000, "it's  they'll\n\n x "]
    texts += ["".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(500)]
    texts += [r.text for r in spark.read.parquet(f"{tables_dir}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, tokens int")
    rows = decode_tokens(encode_texts(docs, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.tokens == library.encode_ordinary(texts[r.doc_id] or "")
        assert bytes(r.bytes).decode() == (texts[r.doc_id] or "")
    assert encode_texts(docs.limit(0), ranks).count() == 0
