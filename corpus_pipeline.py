"""From raw documents to tokens for training: filter, deduplicate, decontaminate, redact, encode.

Each stage takes (spark, docs, tables_dir), where ``docs`` has the columns of
the table ``documents``, and returns a DataFrame. All but the last return
those columns again. Between stages the rows are written as Parquet, so a lost
executor costs no finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.byte_bpe import encode_texts, read_ranks
from tickframe.llm.decontamination import benchmark_passages
from tickframe.llm.inputs import corpus_table, send_small_batches, stored
from tickframe.llm.jaccard_join import near_duplicates
from tickframe.llm.personal_data import redact
from tickframe.llm.toxicity import TOXIC_FROM, labelled_bags, score_texts, train


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the toxicity model, fitted on the table ``labels``, does not reject.

    Rows without an id stay; texts that are null or empty are not toxic.
    """
    send_small_batches(spark)
    pull, offset = train(labelled_bags(docs, corpus_table(spark, tables_dir, "labels")))
    scored = score_texts(docs.where("text <> ''"), pull, offset)
    rejected = scored.where(F.col("toxicity") >= TOXIC_FROM).select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group whose five-word n-grams are at least 80 % alike.

    Of rows that repeat a ``doc_id`` one stays; rows without an id, and texts without words, are like nothing and stay.
    """
    send_small_batches(spark)
    later = near_duplicates(docs, words=5, percent=80).where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(later, "doc_id", "left_anti").select(docs.columns)
    return kept.where("doc_id is not null").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id is null"))


def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that hold no passage of the table ``benchmark``."""
    send_small_batches(spark)
    leaked = benchmark_passages(docs, corpus_table(spark, tables_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data in each text by its kind; ``n_chars`` follows the new text."""
    hidden = redact(docs)
    return hidden.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text, with their number."""
    send_small_batches(spark)
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encode_texts(docs, ranks).withColumn("n_tokens", F.size("tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaked),
    ("personal data", hide_personal_data),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns ``doc_id``, ``tokens`` and ``n_tokens``."""
    docs = corpus_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
