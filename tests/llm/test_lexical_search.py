"""Ranked search against scores of all documents."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from tickframe.llm import lexical_search
from tickframe.llm.lexical_search import pack, search_texts, unpack

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute_force(docs, items, k):
    terms = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs if i is not None]
    n_docs, n_terms = sum(1 for _, c in terms if c), sum(sum(c.values()) for _, c in terms)
    df = Counter(t for _, c in terms for t in c)
    asked = defaultdict(set)
    for item, text in items:
        asked[item] |= set(TERM.findall((text or "").translate(LOWER)))
    out = []
    for item, own in asked.items():
        scores = []
        for doc, c in terms:
            damping = 8 * (10 + 90 * sum(c.values()) * n_docs // n_terms)
            total = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + damping)) for t in own if c[t]
            )
            if total > 0:
                scores.append((-total, doc))
        out += [(item, rank, doc, -total) for rank, (total, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def test_search_finds_the_best_documents(spark, monkeypatch):
    rng = random.Random(4)
    words = ["The", "of", "ÉTÉ", "été", "x9", "naïve", *(f"w{i}" for i in range(300))]
    weights = [200, 90, 40, 30, 20, 10] + [1 + 30 // (i + 1) for i in range(300)]
    prose = lambda n: rng.choice([" ", "-", "_", "\n"]).join(rng.choices(words, weights, k=n))
    docs = [(i * 3 - 50, prose(rng.choice([0, 3, 40, 60]))) for i in range(900)]
    docs += [(5000, None), (5001, "!? "), (5002, prose(30_000)), (5003, docs[7][1]), (5004, docs[7][1]), (5004, docs[7][1]), (None, "the of")]
    items = [(i, prose(12)) for i in range(40)] + [(41, None), (42, "unseen"), (43, "the"), (43, "w1 THE"), (None, "w2 of")]
    # Several parts of the query set, and several shards.
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 15)
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, term string").repartition(3)
    for k in (1, 10):
        got = search_texts(table, spark.createDataFrame(items, "item_id long, text string"), k).collect()
        assert sorted(map(tuple, got), key=str) == brute_force(docs, items, k)


def test_numbers_are_packed_without_loss():
    rng = np.random.default_rng(1)
    values = np.r_[0, 1, 127, 128, 16383, 16384, 2**31, 2**62, rng.integers(0, 1 << rng.integers(1, 62, 500))]
    data, ends = pack(values)
    assert (unpack(data) == values).all() and ends[-1] == len(data)
    assert len(unpack(pack(values[:0])[0])) == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_texts(docs.limit(0), items).count() == 0
    assert search_texts(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in search_texts(docs, items).collect()] == [(1, 1, 1)]
