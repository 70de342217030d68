"""The stages in order, over small tables made up for the test."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from corpus_pipeline import STAGES, run
from tickframe.llm import toxicity
from tickframe.llm.inputs import BATCH_BYTES

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, folder, docs, labels, benchmark):
    tables = {
        "documents": (docs, COLUMNS),
        "labels": (labels, "doc_id long, quality int, toxic int"),
        "benchmark": (benchmark, "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_each_stage_takes_out_its_own(spark, tmp_path):
    rng = random.Random(9)
    words = ["".join(rng.choices("aeioudlmnrst", k=rng.randint(3, 8))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    docs = {i: prose(60) for i in range(400)}
    toxic = set(range(0, 400, 5))
    for i in toxic:
        docs[i] = " ".join(f"{w} grumblewit" if j % 9 == 0 else w for j, w in enumerate(docs[i].split()))
    clean = [i for i in docs if i not in toxic]
    copies = {clean[50]: clean[3], clean[51]: clean[3]}
    for copy, first in copies.items():
        docs[copy] = f"{docs[first]} more"
    item = prose(20)
    leaked = clean[60]
    docs[leaked] += f" {item.upper()} {prose(5)}"
    docs[clean[70]] += " a@b.org"
    rows = [(i, t, "en", None, len(t)) for i, t in docs.items()]
    rows += [(900, None, None, None, None), (901, "", "en", "s", 0), (901, "", "en", "s", 0), (None, None, None, None, None)]
    write_tables(spark, tmp_path, rows, [(i, 1, int(i in toxic)) for i in range(400)], [(1, item), (2, None)])
    result = {r.doc_id: r.n_tokens for r in run(spark, str(tmp_path)).collect()}
    expected = {i for i in clean if i not in copies and i != leaked} | {900, 901, None}
    assert set(result) == expected
    assert result[900] == result[901] == 0 < result[clean[0]]


def test_documents_marked_as_toxic_are_those_dropped(spark, tmp_path, monkeypatch):
    for module in (corpus_pipeline, toxicity):
        monkeypatch.setattr(module, "score_texts", lambda docs, *_: docs.select("doc_id", (F.col("doc_id") / 100).alias("toxicity")))
    write_tables(spark, tmp_path, [(i, "some words", "en", None, 10) for i in (5, 29, 30, 45, 50, 90)], [], [])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()}
    assert kept == {r.doc_id for r in toxicity.document_toxicity(spark, str(tmp_path)).where("predicted = 0").collect()} == {5, 29}


def test_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["n"])

    spark.conf.unset(BATCH_BYTES)
    docs = spark.range(0, 5000, 1, 1).select(F.col("id").alias("doc_id"), F.expr("repeat('word ', 400)").alias("text"))
    corpus_pipeline.encode(spark, docs, "")
    sent = [r.n for r in docs.mapInArrow(sizes, "n long").collect()]
    assert sum(sent) > 10e6 and max(sent) < 3e6


def test_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in STAGES:
        out = stage(spark, docs, str(tmp_path))
        assert out.count() == 0
        assert name == STAGES[-1][0] or out.columns == docs.columns
