"""Language identification with Kneser-Ney character models.

One interpolated Kneser-Ney model over UTF-8 bytes per language: the n-grams
end within a word or at its end and reach back at most to the space before
it. Models are sorted arrays of packed n-grams with their probabilities. The
language with the lowest cross-entropy per byte wins; a text that fits even
the best model worse than nearly all texts of that language did is marked as
not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.inputs import corpus_table, fold
from tickframe.llm.text_arrays import spaced, text_chunks

ORDER = 6
#: About so many texts of each language are learnt from, and a quarter as many set the limit of acceptance.
TEXTS_PER_LANGUAGE = 1500
#: The part of each language's texts to learn from; the limit comes from the others.
LEARNT_PART = 0.8
#: A language with fewer texts is learnt from all of them and has no limit.
LEAST_FOR_LIMIT = 20
#: The share of a language's own texts that the limit accepts.
ACCEPTED_SHARE = 0.999
UNKNOWN = "und"


def word_ngrams(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The longest n-gram that ends at each letter or word end, and the offsets of each text's n-grams.

    An n-gram is packed into a number, its last byte lowest. Digits count as spaces.
    """
    plain, at = spaced(data, at)
    plain[(plain >= 48) & (plain <= 57)] = 32
    letter = plain != 32
    spot = np.flatnonzero(letter[1:] | letter[:-1] & ~letter[1:]) + 1
    wide = np.r_[np.zeros(ORDER, np.uint64), plain.astype(np.uint64)]
    key, alive = wide[spot + ORDER].copy(), np.ones(len(spot), bool)
    for d in range(1, ORDER):
        before = wide[spot + ORDER - d]
        key |= np.where(alive, before << np.uint64(8 * d), np.uint64(0))
        alive &= before != 32
    return key, np.searchsorted(spot, at)


def _shorter(key: np.ndarray, n: int) -> np.ndarray:
    return key & np.uint64((1 << 8 * n) - 1)


def _lengths(key: np.ndarray) -> np.ndarray:
    return sum((key >= np.uint64(1 << 8 * n)).astype(np.int64) for n in range(ORDER))


@dataclass
class Model:
    """Per n-gram length: sorted n-grams with probabilities, sorted contexts with back-off weights."""

    grams: list[np.ndarray]
    chance: list[np.ndarray]
    contexts: list[np.ndarray]
    backoff: list[np.ndarray]

    @classmethod
    def fit(cls, key: np.ndarray, count: np.ndarray) -> Model:
        """From counts of the longest n-grams that end at each place."""
        model = cls([], [], [], [])
        length = _lengths(key)
        levels: list[tuple[np.ndarray, np.ndarray]] = []
        for n in range(ORDER, 0, -1):
            # Where the history is longer, the number of different bytes before the n-gram stands for its count.
            own = length == n
            keys, counts = [key[own]], [count[own]]
            if n < ORDER:
                longer, _ = levels[-1]
                keys.append(_shorter(longer, n))
                counts.append(np.ones(len(longer)))
            grams, where = np.unique(np.concatenate(keys), return_inverse=True)
            levels.append((grams, np.bincount(where, np.concatenate(counts), len(grams))))
        for n, (grams, counts) in enumerate(reversed(levels), 1):
            contexts, where = np.unique(grams >> np.uint64(8), return_inverse=True)
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            total = np.bincount(where, counts, len(contexts))
            backoff = discount * np.bincount(where, minlength=len(contexts)) / np.maximum(total, 1)
            lower = model.chances(_shorter(grams, n - 1), n - 1)
            model.grams.append(grams)
            model.chance.append((counts - discount) / total[where] + backoff[where] * lower)
            model.contexts.append(contexts)
            model.backoff.append(backoff)
        return model

    def chances(self, key: np.ndarray, n: int) -> np.ndarray:
        """Probability of the last byte of each n-gram after the bytes before it."""
        if n == 0:
            return np.full(len(key), 1 / 256)
        grams, contexts = self.grams[n - 1], self.contexts[n - 1]
        if not len(grams):
            return self.chances(_shorter(key, n - 1), n - 1)
        at = np.minimum(np.searchsorted(grams, key), len(grams) - 1)
        out = self.chance[n - 1][at]
        rest = np.flatnonzero(grams[at] != key)
        if len(rest):
            context = key[rest] >> np.uint64(8)
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            weight = np.where(contexts[at] == context, self.backoff[n - 1][at], 1.0)
            out[rest] = weight * self.chances(_shorter(key[rest], n - 1), n - 1)
        return out

    def bits(self, key: np.ndarray) -> np.ndarray:
        """Cross-entropy of each n-gram's last byte."""
        length, out = _lengths(key), np.zeros(len(key))
        for n in range(1, ORDER + 1):
            own = np.flatnonzero(length == n)
            out[own] = -np.log2(self.chances(key[own], n))
        return out


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-gram counts by language."""
    for batch in batches:
        languages = batch.column("lang")
        for lang in pc.unique(languages).to_pylist():
            for _, data, at in text_chunks(batch.filter(pc.equal(languages, lang))):
                key, count = np.unique(word_ngrams(data, at)[0], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(key), pa.string()), pa.array(key.view(np.int64)), pa.array(count)], ["lang", "key", "n"]
                )


def _entropies(models: list[Model], data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Bits a byte of each text under each model; 0 for texts without letters."""
    key, ends = word_ngrams(data, at)
    distinct, where = np.unique(key, return_inverse=True)
    size = np.maximum(np.diff(ends), 1)
    return np.stack([np.diff(np.r_[0, np.cumsum(m.bits(distinct)[where])][ends]) / size for m in models])


@dataclass
class Identifier:
    languages: list[str]
    models: list[Model]
    limits: np.ndarray


def _part(docs: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """Texts whose id hashes into the range of their language, from 0 to 1."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen: Column = F.lit(False)
    for lang, (low, high) in ranges.items():
        chosen = chosen | ((F.col("lang") == lang) & (place >= low) & (place < high))
    return docs.where(chosen)


def train(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> Identifier:
    """Learn the languages of ``docs`` (``doc_id``, ``text``, ``lang``) from about ``per_language`` texts each.

    Rows without a text, a language or an id teach nothing.
    """
    docs = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null and doc_id is not null")
    sizes = {r.lang: r.n for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    limited = {lang: n for lang, n in sizes.items() if n >= LEAST_FOR_LIMIT}
    learnt = {lang: (0.0, min(LEARNT_PART if lang in limited else 1.0, per_language / n)) for lang, n in sizes.items()}
    others = {lang: (LEARNT_PART, LEARNT_PART + min(1 - LEARNT_PART, per_language / 4 / n)) for lang, n in limited.items()}
    rows = (
        _part(docs, learnt).select("text", "lang").mapInArrow(_counts, "lang string, key long, n long")
        .groupBy("lang", "key").agg(F.sum("n").alias("n")).toArrow()
    )
    lang, key, count = rows.column("lang"), rows.column("key").to_numpy().view(np.uint64), rows.column("n").to_numpy()
    languages = sorted(sizes)
    own = [pc.equal(lang, name).to_numpy() for name in languages]
    models = [Model.fit(key[x], count[x].astype(float)) for x in own]
    found = Identifier(languages, models, np.full(len(languages), np.inf))
    if languages:
        later = identify(_part(docs, others), found)
        limit = later.groupBy("language").agg(F.percentile("bits", F.lit(ACCEPTED_SHARE)).alias("bits"))
        for r in limit.where("bits > 0").collect():
            if r.language in limited:
                found.limits[languages.index(r.language)] = r.bits
    return found


def identify(docs: DataFrame, known: Identifier) -> DataFrame:
    """The language of each ``text``, for every row.

    Returns ``doc_id``; ``language``, or ``und`` for a text that is null or has
    no letter; ``confidence`` from 0 to 1; ``bits``, the cross-entropy per byte;
    and ``accepted``, whether that is usual for the language.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lettered = pc.fill_null(pc.match_substring_regex(batch.column("text"), r"\pL"), False).to_numpy(zero_copy_only=False)
            for rows, data, at in text_chunks(batch):
                n, ok = len(at) - 1, lettered[rows]
                if known.models:
                    bits = _entropies(known.models, data, at)
                    best = bits.argmin(0)
                    low = bits[best, np.arange(n)]
                    # Ten independent bytes' worth of evidence: long texts do not all end at 1.
                    sure = 1 / np.exp2(10 * (low - bits)).sum(0)
                else:
                    best, low, sure, ok = np.zeros(n, int), np.zeros(n), np.zeros(n), np.zeros(n, bool)
                names = np.array([*known.languages, UNKNOWN], object)[np.where(ok, best, -1)]
                accepted = ok & (low <= np.r_[known.limits, 0][best])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[rows], pa.array(names, pa.string()), pa.array(np.where(ok, sure, 0.0)),
                        pa.array(low), pa.array(accepted),
                    ],
                    ["doc_id", "language", "confidence", "bits", "accepted"],
                )

    schema = "doc_id long, language string, confidence double, bits double, accepted boolean"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; three of four parts are learnt from, the fourth is held out."""
    docs = corpus_table(spark, tables_dir, "documents")
    known = train(docs.where(fold("doc_id", 4) != 2))
    return identify(docs, known).select(
        "doc_id",
        F.coalesce(fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "accepted",
    )
