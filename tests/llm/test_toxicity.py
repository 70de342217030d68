"""The toxicity model learns planted words and recognises their misspellings."""

import random
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from tickframe.llm.toxicity import _bags, document_toxicity, labelled_bags, score_texts, train


def test_learns_words_and_misspellings(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("aeioudlmnrst", k=rng.randint(3, 8))) for _ in range(500)]
    # Made-up insults stand for toxic language.
    bad = ["grumblewit", "snotferret", "bogtrotting"]

    def text(toxic):
        body = rng.choices(words, k=rng.randint(5, 80))
        for _ in range(max(1, len(body) // 15) * toxic):
            body.insert(rng.randrange(len(body)), rng.choice(bad))
        return " ".join(body)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (9999, 1), (5, None)], "doc_id long, toxic int")
    pull, offset = train(labelled_bags(docs, labels))
    new = [(i, text(i % 2), i % 2) for i in range(200)]
    odd = [(900, "you grumblewiit, you snottferret"), (901, None), (902, ""), (903, "lorem " * 50_000), (None, "x")]
    scored = score_texts(spark.createDataFrame([(i, t) for i, t, _ in new] + odd, "doc_id long, text string"), pull, offset)
    score = {r.doc_id: r.toxicity for r in scored.collect()}
    assert len(score) == len(new) + len(odd)
    right = sum((score[i] >= 0.5) == bool(y) for i, _, y in new)
    assert right >= 190
    assert score[900] > 0.5 > score[901] == score[902]
    assert all(0 <= s <= 1 for s in score.values())


def test_memory_does_not_grow_with_the_batch():
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("aeioudlmnrst", k=6)) for _ in range(300)) for _ in range(1000)]
    batch = pa.RecordBatch.from_arrays([pa.array([0] * len(texts), pa.int64()), pa.array(texts)], ["toxic", "text"])
    tracemalloc.start()
    try:
        rows = sum(len(bags) for bags in _bags(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == len(texts)
    assert peak < 100e6


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    pull, offset = train(labelled_bags(docs, spark.createDataFrame([], "doc_id long, toxic int")))
    assert score_texts(docs, pull, offset).first().toxicity < 0.5


def test_held_out_documents(spark, tables_dir, data_root):
    tables = f"{data_root}/sf0.01"
    got = document_toxicity(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rates = got.join(labels, "doc_id").where("held_out").groupBy("toxic").agg(F.avg("score").alias("s")).collect()
    mean = {r.toxic: r.s for r in rates}
    assert mean[1] > 2 * mean[0]
