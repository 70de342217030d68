"""Scores against the same models written out plainly, and against held-out texts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tickframe.llm.lm_scoring import DISCOUNT, document_scores, score_texts


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_model(texts):
    """Every n-gram that was seen twice has an arc."""
    count, grams = Counter(), Counter()
    for text in texts:
        tokens = ["", *words(text), ""]
        count.update(tokens[1:])
        for n in (2, 3):
            grams.update(tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1))
    grams = {g: c for g, c in grams.items() if c >= 2}
    total = count.total()

    def chance(context, word):
        if not context:
            return (count[word] - DISCOUNT if count[word] else DISCOUNT * len(count)) / total
        arcs = {g[-1]: (c - DISCOUNT) / (grams[context] if len(context) == 2 else count[context[0]]) for g, c in grams.items() if g[:-1] == context}
        if word in arcs:
            return arcs[word]
        left = (1 - sum(arcs.values())) / (1 - sum(chance(context[1:], w) for w in arcs)) if arcs else 1
        return left * chance(context[1:], word)

    def score(text):
        tokens = ["", *words(text), ""]
        return sum(math.log10(chance(tuple(tokens[max(0, i - 2) : i]), tokens[i])) for i in range(1, len(tokens)))

    return score


def test_equals_the_plain_models(spark):
    texts = ["The cat sat.", "the  cat\tran", None, "", " \n", "É the é", "a cat", "The cat sat.", "dog " * 700, "cat dog a the new", "the cat sat on a mat", "the cat"]
    learnt = [i % 3 != 2 for i in range(len(texts))]
    docs = spark.createDataFrame([(i, t, k) for i, (t, k) in enumerate(zip(texts, learnt, strict=True))], "doc_id long, text string, score boolean")
    got = {r.doc_id: r for r in score_texts(docs, F.col("score")).collect()}
    train = [t for t, k in zip(texts, learnt, strict=True) if k]
    count = Counter(w for t in train for w in [*words(t), "\n"])
    model = plain_model(train)
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        tokens = [*words(t), "\n"]
        base = sum(math.log10((count[w] + 1) / (count.total() + len(count) + 1)) for w in tokens)
        r = got[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(count[w] > 0 for w in tokens), count.total())
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
        assert math.isclose(r.score, model(t), rel_tol=1e-4), t


def test_rare_phrases_keep_their_arcs_in_a_large_corpus(spark):
    texts = ["so it is " * 100_000, "blue moon rises", "a blue moon rises", "blue moon sets", "one blue moon", "the blue moon rises so late"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = plain_model(texts[:-1])
    for block_bytes in (1 << 20, 50_000):
        got = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 5, block_bytes).collect()}
        for i in range(1, 6):
            assert math.isclose(got[i], model(texts[i]), rel_tol=1e-9), texts[i]


def test_held_out_texts_are_likelier_than_by_words_alone(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = document_scores(spark, tables).toPandas()
    texts = spark.read.parquet(f"{tables}/documents.parquet").toPandas().set_index("doc_id").text
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in got.doc_id]
    assert got.held_out.tolist() == held
    count = Counter(w for i, t in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in [*words(t), "\n"])
    total, distinct = count.total(), len(count)
    assert (got.train_tokens == total).all()
    for r in got.itertuples():
        tokens = [*words(texts[r.doc_id]), "\n"]
        base = sum(math.log10((count[w] + 1) / (total + distinct + 1)) for w in tokens)
        assert r.n_known == sum(count[w] > 0 for w in tokens)
        assert np.isclose(r.base_score, base, rtol=1e-9)
    assert got[got.held_out].score.sum() > got[got.held_out].base_score.sum()


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(empty, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert score_texts(one, F.lit(False)).first().n_known == 0
