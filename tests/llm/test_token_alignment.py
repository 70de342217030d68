"""Aligned tokens against both tokenizers run over whole texts."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickframe.llm.token_alignment import align_texts, byte_level_characters, piece_bytes


@pytest.fixture(scope="module")
def files():
    names = ("byte_bpe_50k.json", "piece_bpe_32k.model")
    return [open(os.path.join(os.environ["TOKENIZER_DIR"], n), "rb").read() for n in names]


def brute_force(texts, a_json, b_model):
    a_tokenizer = Tokenizer.from_str(a_json.decode())
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = SentencePieceProcessor(model_proto=b_model)
    byte = byte_level_characters()
    a_bytes = {i: bytes(byte[c] for c in t) for t, i in a_tokenizer.get_vocab(with_added_tokens=False).items()}
    rows, links = [], []
    for text in texts:
        a = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_tokenizer.encode(text) if text else []
        a_parts, b_parts = [a_bytes[i] for i in a], [piece_bytes(b_tokenizer.id_to_piece(i)) for i in b]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == f" {text}".encode():
            rows.append((0, 0, 0, ""))
            links.append([])
            continue
        ends = lambda parts: {end: i for i, end in enumerate(accumulate(map(len, parts)), 1)}
        a_ends, b_ends = ends(a_parts), ends(b_parts)
        groups, own, i, j = [], [], 0, 0
        for end in sorted(a_ends.keys() & b_ends.keys()):
            groups.append(",".join(map(str, a[i : a_ends[end]])) + "|" + ",".join(map(str, b[j : b_ends[end]])))
            i, j = a_ends[end], b_ends[end]
            own.append((a[i - 1], b[j - 1]))
        rows.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        links.append(own)
    counts = Counter(pair for own in links for pair in own)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(*r[:3], len(own), sum(counts[p] == most[p[1]] for p in own), sum(counts[p] for p in own), r[3]) for r, own in zip(rows, links, strict=True)]


def texts():
    rng = random.Random(6)
    parts = ["the", "word", "naïve", "日本語", "🙂", "x1234", "don't", "<|endoftext|>", "<s>", "</s>", "<0x41>", "end.", "\t", "\n", "\n\n", "  ", "   ", " ", "\xa0", "\x1c", " ", "É", "é", "-" * 9]
    out = [None, "", " ", "  ", "a ", " a", "a  b", "a \n b", "▁", "a▁b", "a ▁ b", "\0", "the " * 70_000, "word" * 500]
    out += ["".join(rng.choice(parts) + rng.choice(["", " ", " ", "  "]) for _ in range(rng.randrange(60))) for _ in range(300)]
    return out + out[20:40]


def test_alignment_equals_whole_texts(spark, files):
    rows = [(i, t, "x", 1) for i, t in enumerate(texts())] + [(None, "the word", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string, block int").repartition(3)
    want = brute_force([r[1] for r in rows], *files)
    got = align_texts(docs, *files).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted(((r[0], *w[:3], *w[3:]) for r, w in zip(rows, want, strict=True)), key=str)


def test_no_texts(spark, files):
    assert align_texts(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0
