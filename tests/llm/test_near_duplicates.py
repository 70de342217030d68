"""Near duplicates against a comparison of all pairs."""

import random
import re

from tickframe.llm import jaccard_join
from tickframe.llm.components import components
from tickframe.llm.jaccard_join import near_duplicates


def brute_force(rows, k, percent):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        grams = {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} or ({tuple(words)} if words else set())
        sets[doc_id] = grams
    root = {d: d for d in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (len(sets[d]), find(d)) for d in ids}


def sample_rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    line = " ".join(rng.choices(vocabulary, k=12))
    texts = [None, "", " \t\n", "One", "one", "two words", "Two\x0bwords", "é È", "É È"]
    for _ in range(25):
        words = rng.choices(vocabulary, k=rng.randint(3, 120))
        texts.append(" ".join(words))
        texts.append(f"{' '.join(words)} {line}")
        for _ in range(rng.randint(0, 6)):
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    texts += [texts[12]] * 5 + [" ".join(rng.choices(vocabulary, k=30_000))]
    rng.shuffle(texts)
    return [(i * 3, t) for i, t in enumerate(texts)]


def test_equals_all_pairs(spark):
    rows = sample_rows()
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, n string, token int")
    for k, percent in ((4, 85), (5, 80)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, k, percent).collect()}
        assert got == brute_force(rows, k, percent)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (2, "a b c d e f")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1), (1, 1), (2, 1)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(7, 7), (201, 7)]
    got = {r.id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(200, 260)}


def test_edited_copies_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)
    rng = random.Random(11)
    base = [f"w{rng.randrange(10**6)}" for _ in range(90)]
    rows = []
    for i in range(60):
        words = list(base)
        for place in rng.sample(range(90), rng.randint(1, 4)):
            words[place] = f"v{rng.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, 4, 85).collect()}
    assert got == brute_force(rows, 4, 85)
    assert len({group for _, group in got.values()}) > 3


def test_long_texts_that_share_passages_are_told_apart_by_their_maps(spark):
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    base = words(4000)
    texts = {1: base, 2: [*base[:2000], *words(2000)], 3: [*base[:3950], *words(50)]}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    sets = jaccard_join._compared_sets(docs, docs.select("doc_id"), 5)
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "a long, b long")
    assert [tuple(r) for r in jaccard_join._maps_alike(pairs, sets, 80).collect()] == [(1, 3)]
