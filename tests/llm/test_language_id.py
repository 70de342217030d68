"""Language models: proper probabilities, and held-out accuracy."""

import random

import numpy as np

from tickframe.llm.language_id import ORDER, Model, document_languages, identify, train, word_ngrams


def test_probabilities_sum_to_one():
    text = np.frombuffer(b"the cat and the other cat that sat there on the mat", np.uint8)
    key, _ = word_ngrams(text, np.array([0, len(text)]))
    model = Model.fit(*(x.astype(t) for x, t in zip(np.unique(key, return_counts=True), (np.uint64, float), strict=True)))
    for context in (b"", b" ", b" t", b"th", b"he", b"zz", b" that"):
        start = int.from_bytes(context, "big")
        keys = np.array([start << 8 | b for b in range(256)], np.uint64)
        assert abs(model.chances(keys, len(context) + 1).sum() - 1) < 1e-9
    assert len(b" that") == ORDER - 1


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.01"
    got = document_languages(spark, tables).join(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held = got.where("held_out and lang_pred <> 'und'").collect()
    assert len(held) > 200
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)


def test_new_texts_of_a_small_language_are_accepted(spark):
    rng = random.Random(4)
    text = lambda: " ".join("".join(rng.choices("aeioudlmnrst", k=rng.randint(3, 8))) for _ in range(60))
    known = train(spark.createDataFrame([(i, text(), "xx") for i in range(200)], "doc_id long, text string, lang string"))
    new = identify(spark.createDataFrame([(i, text()) for i in range(100)], "doc_id long, text string"), known)
    assert new.where("accepted").count() >= 85


def test_odd_texts(spark):
    docs = [(i, t, lang) for i, (t, lang) in enumerate([("the house and the tree", "en"), ("das Haus und der Baum", "de")] * 30)]
    known = train(spark.createDataFrame([*docs, (None, None, None), (99, "x", None), (98, "", "fr")], "doc_id long, text string, lang string"))
    assert known.languages == ["de", "en", "fr"]
    texts = [None, "", " 12 ?!", "é", "the tree", "der Baum", "und das Haus " * 30_000]
    rows = identify(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, language int"), known)
    got = {r.doc_id: r for r in rows.collect()}
    assert [got[i].language for i in (0, 1, 2, 4, 5, 6)] == ["und", "und", "und", "en", "de", "de"]
    assert got[3].language != "und" and not got[0].accepted
    assert all(0 <= r.confidence <= 1 for r in got.values())
    empty = train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert identify(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), empty).first().language == "und"
