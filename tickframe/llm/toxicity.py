"""Toxicity: subword-bag embeddings averaged into a linear softmax.

Every word is a bag of character n-grams, each with a small embedding; a
text is the average of its bags and a linear softmax turns it into a
probability. Embeddings and softmax are trained together, so a misspelling
that was never seen still shares most of its n-grams with the word it hides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.inputs import corpus_table, fold
from tickframe.llm.text_arrays import SMALL_CHUNK_BYTES, arrow_bytes, spaced, text_chunks

BITS = 16
GRAM_BYTES = (3, 4, 5, 6)
DIMENSIONS = 8
#: Average bags are small numbers; this brings them to the scale of the weights.
GAIN = 50.0
#: How fast unused weights fade during training.
DECAY = 0.02
#: At most this many labelled texts of each class are fitted.
EXAMPLES_PER_CLASS = 4000
#: From this probability on a text counts as toxic.
TOXIC_FROM = 0.3


def subwords(data: np.ndarray, at: np.ndarray) -> tuple[Iterator[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Hashed character n-grams within words, their ends included.

    Yields the start and the bucket of each n-gram, one length after the other.
    """
    plain, at = spaced(data, at)

    def grams() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        wide = plain.astype(np.uint64)
        letter = plain != 32
        key, inner = wide.copy(), np.ones(len(plain), bool)
        for n in range(2, max(GRAM_BYTES) + 1):
            key = key[:-1] | (wide[n - 1 :] << np.uint64(8 * (n - 1)))
            inner = inner[:-1] if n == 2 else inner[:-1] & letter[n - 2 : -1]
            if n in GRAM_BYTES:
                start = np.flatnonzero(inner)
                yield start, ((key[start] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int64)

    return grams(), at


@dataclass
class Examples:
    """Bags of labelled texts, flat: the buckets of text i start at ``at[i]``."""

    bucket: np.ndarray
    share: np.ndarray
    at: np.ndarray
    toxic: np.ndarray
    weight: np.ndarray


def train(examples: Examples, epochs: int = 12, steps: int = 32, rate: float = 0.05) -> tuple[np.ndarray, float]:
    """Fit embeddings and softmax jointly; returns each bucket's pull towards toxic, and the offset.

    With two classes the softmax depends on the difference of their weight
    vectors only, and the average of a text's embeddings enters it linearly:
    one number per bucket is all that scoring needs. Each epoch takes ``steps`` steps.
    """
    rng = np.random.default_rng(7)
    embedding = rng.normal(0, 0.1, (1 << BITS, DIMENSIONS))
    direction = rng.normal(0, 0.5, DIMENSIONS)
    n = len(examples.toxic)
    if not n or examples.toxic.all() or not examples.toxic.any():
        return np.zeros(1 << BITS, np.float32), 3.0 if n and examples.toxic.all() else -3.0
    prior = np.average(examples.toxic, weights=examples.weight)
    offset = np.array([np.log(prior / (1 - prior))])
    state = [[np.zeros_like(p), np.zeros_like(p)] for p in (embedding, direction, offset)]
    size = np.diff(examples.at)
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(n)
        for chosen in np.array_split(order, min(n, steps)):
            lengths = size[chosen]
            entry = np.repeat(examples.at[chosen] - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
            bucket, share = examples.bucket[entry], examples.share[entry]
            row = np.repeat(np.arange(len(chosen)), lengths)
            pull = embedding @ direction
            logit = np.bincount(row, share * pull[bucket], len(chosen)) + offset
            error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - examples.toxic[chosen]) * examples.weight[chosen]
            error /= len(chosen)
            per_bucket = np.bincount(bucket, share * error[row], 1 << BITS)
            slopes = (per_bucket[:, None] * direction, embedding.T @ per_bucket, np.array([error.sum()]))
            step += 1
            for p, g, s in zip((embedding, direction, offset), slopes, state, strict=True):
                s[0] += 0.1 * (g - s[0])
                s[1] += 0.001 * (g * g - s[1])
                p *= 1 - rate * DECAY
                p -= rate * (1 - epoch / epochs) * s[0] / (1 - 0.9**step) / (np.sqrt(s[1] / (1 - 0.999**step)) + 1e-8)
    return (embedding @ direction).astype(np.float32), float(offset[0])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct buckets and their shares, as packed numbers."""
    for batch in batches:
        for rows, data, at in text_chunks(batch, limit=SMALL_CHUNK_BYTES):
            grams, ends = subwords(data, at)
            start, bucket = (np.concatenate(x) for x in zip(*grams, strict=True))
            text = np.searchsorted(ends, start + 1, "right") - 1
            cell, count = np.unique((np.clip(text, 0, None) << BITS) | bucket, return_counts=True)
            cuts = np.searchsorted(cell, np.arange(len(at)) << BITS)
            size = np.diff(cuts)
            all_of_text = np.diff(np.r_[0, np.cumsum(count)][cuts])
            share = (count / np.repeat(np.maximum(all_of_text, 1), size)).astype(np.float32)
            packed = lambda values: [values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic")[rows], pa.array(packed((cell & ((1 << BITS) - 1)).astype(np.uint16)), pa.binary()), pa.array(packed(share), pa.binary())],
                ["toxic", "bucket", "share"],
            )


def _together(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers packed in all rows of a column, copied once, and how many each row has."""
    parts = [arrow_bytes(chunk) for chunk in column.chunks]
    values = np.concatenate([np.zeros(0, np.uint8), *(data for data, _ in parts)]).view(kind)
    return values, np.concatenate([np.zeros(0, np.int64), *(np.diff(at) for _, at in parts)]) // values.itemsize


def labelled_bags(docs: DataFrame, labels: DataFrame, per_class: int = EXAMPLES_PER_CLASS) -> Examples:
    """Bags of a bounded sample: the first ``per_class`` texts of each class by a hash of their id."""
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = {r.toxic: r.n for r in labels.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    parts = [
        labels.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)
    ]
    chosen = F.broadcast(parts[0].unionByName(parts[1]))  # bounded by per_class
    rows = (
        docs.select("doc_id", "text").join(chosen, "doc_id").select("text", F.col("toxic").cast("long").alias("toxic"))
        .mapInArrow(_bags, "toxic long, bucket binary, share binary").toArrow()
    )
    toxic = rows.column("toxic").to_numpy().astype(float)
    bucket, size = _together(rows.column("bucket"), np.uint16)
    share, _ = _together(rows.column("share"), np.float32)
    del rows  # The sample is held once while the model is fitted.
    share *= np.float32(GAIN)
    return Examples(bucket=bucket, share=share, at=np.r_[0, np.cumsum(size)], toxic=toxic, weight=_weights(toxic, known))


def _weights(toxic: np.ndarray, known: dict[int, int]) -> np.ndarray:
    """Weights that give each class the part it has among all labelled texts."""
    weight = np.ones(len(toxic))
    for c, n in known.items():
        weight[toxic == c] = n / max(1, (toxic == c).sum())
    return weight / weight.mean() if len(weight) else weight


def score_texts(docs: DataFrame, pull: np.ndarray, offset: float) -> DataFrame:
    """Add ``toxicity``, the probability that the text is toxic, to each row's ``doc_id``.

    Every row is scored over its whole text; a text without words, or a null
    one, gets the probability that the offset alone gives.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, at in text_chunks(batch, limit=SMALL_CHUNK_BYTES):
                grams, ends = subwords(data, at)
                total, count = np.zeros(len(at) - 1), np.zeros(len(at) - 1)
                for start, bucket in grams:
                    cuts = np.searchsorted(start, ends - 1)
                    total += np.diff(np.r_[0, np.cumsum(pull[bucket], dtype=np.float64)][cuts])
                    count += np.diff(cuts)
                logit = GAIN * total / np.maximum(count, 1) + offset
                score = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], pa.array(score)], ["doc_id", "toxicity"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, toxicity double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; three of four labelled parts are learnt from, the fourth is held out."""
    docs = corpus_table(spark, tables_dir, "documents").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    labels = corpus_table(spark, tables_dir, "labels").where(fold("doc_id", 4) != 2)
    pull, offset = train(labelled_bags(docs, labels))
    return score_texts(docs, pull, offset).select(
        "doc_id",
        F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )
