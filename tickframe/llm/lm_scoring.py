"""Language-model scores of texts by a weighted back-off automaton.

The model is a smoothed trigram model over lower-cased words. Its contexts are
the states of an automaton: a state has arcs with probabilities for the words
that followed it at least twice, and a weighted failure arc to the next shorter
context for all others. The root has an arc for every word that was learnt, and
one for new words together. A text is read from left to right; the state after
each word is the longest context that its last words form.

The automaton grows with the corpus, so no task holds all of it. Texts are
dealt into blocks. A block asks once for each of its n-grams, and the counts
come back in the order of the questions; what the failure arcs weigh is
asked for in the same way. A common n-gram is thus one row per block, however
often it occurs. A plain word model with add-one smoothing is scored beside it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.inputs import corpus_table, fold, stored
from tickframe.llm.text_arrays import LOWER, mix, text_chunks, word_hashes, word_spans

#: N-grams of two and three words that were seen so often get an arc.
LEAST_COUNT = 2
#: What smoothing takes off each count.
DISCOUNT = 0.75
#: Bytes of text per block, and per part of the n-grams.
BLOCK_BYTES = 8 << 20
#: Stands for the end of a text, which is also what comes before its first word.
END_WORD = np.uint64(0)
_ODD = np.uint64(1)


#: What every question and answer holds: part, block, and how many n-grams.
ROW = "part int, block int, size int"
#: Bits of an n-gram's key that tell it from others of its part. Parts grow in number, not in size.
KEY_BITS = 44
_KEY = np.uint64((1 << KEY_BITS) - 1)
_ZSTD = pa.Codec("zstd")


def _packed(values: np.ndarray, at: np.ndarray) -> pa.Array:
    """Whole numbers from 0 on, row by row: compressed, with all first bytes before all second ones."""
    digits = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    rows = zip(at[:-1].tolist(), at[1:].tolist(), strict=True)
    return pa.array([_ZSTD.compress(digits[a:b].T.tobytes(), asbytes=True) for a, b in rows], pa.binary())


def _unpacked(table: pa.Table, name: str) -> list[np.ndarray]:
    rows = zip(table.column("size").to_pylist(), table.column(name).to_pylist(), strict=True)
    return [
        np.ascontiguousarray(np.frombuffer(_ZSTD.decompress(packed, 8 * size), np.uint8).reshape(8, size).T)
        .view("<u8").ravel().astype(np.int64, copy=False)
        for size, packed in rows
    ]


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return np.concatenate(_unpacked(table, name))


def _keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The keys of all rows of a part, and where each row begins."""
    keys = [np.cumsum(gaps.view(np.uint64), dtype=np.uint64) & _KEY for gaps in _unpacked(table, "key")]
    return np.concatenate(keys), np.r_[0, np.cumsum(table.column("size").to_numpy())]


def _words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every word, with one end after the words of each text."""
    start, end, word_at = word_spans(data, at)
    word = np.insert(word_hashes(LOWER[data], start, end) & ~_ODD, word_at[1:], END_WORD)
    return word, np.repeat(np.arange(len(at) - 1), np.diff(word_at) + 1)


def _longer(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Keys of n-grams by those of their contexts: odd, while those of words are even."""
    return mix(context * np.uint64(0x9E3779B97F4A7C15) + word) | _ODD


@dataclass
class Block:
    """The n-grams that end at each word of some texts.

    ``keys`` holds the distinct n-grams in order. Row n - 1 of ``own`` has the
    place in it of the n-gram of n words that ends at each word, and row n - 1
    of ``context`` that of the n words before; -1 where the text is too short.
    """

    text: np.ndarray
    keys: np.ndarray
    own: np.ndarray
    context: np.ndarray

    @classmethod
    def read(cls, table: pa.Table) -> Block:
        words, texts, rows = [], [], 0
        for batch in table.select(["text"]).to_batches():
            for _, data, at in text_chunks(batch):
                word, text = _words(data, at)
                words.append(word)
                texts.append(text + rows)
                rows += len(at) - 1
        word, text = np.concatenate(words), np.concatenate(texts)
        first = np.r_[True, text[1:] != text[:-1]]
        pair = _longer(np.where(first, END_WORD, np.roll(word, 1)), word)
        triple = np.where(first, pair, _longer(np.roll(pair, 1), word))
        keys, where = np.unique(np.concatenate([word, pair, triple]), return_inverse=True)
        own = where.reshape(3, -1)
        # The end has the smallest key, and every text has one.
        context = np.stack([np.where(first, 0, np.roll(own[0], 1)), np.where(first, -1, np.roll(own[1], 1))])
        own[2, first] = -1
        return cls(text, keys, own, context)

    def contexts(self, count: np.ndarray) -> np.ndarray:
        """The places of all contexts that may have arcs."""
        used = np.zeros(len(self.keys), bool)
        used[self.context[self.context >= 0]] = True
        return np.flatnonzero(used & (count >= LEAST_COUNT))


def _dealt(parts: int, block: int, keys: np.ndarray, **values: np.ndarray) -> pa.Table:
    """One row for each part with its share of the sorted keys; the order of parts is that of keys.

    Inside a part a key is its place there, cut to ``KEY_BITS``, and travels as the gap to the one before it.
    """
    part = ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    found, first = np.unique(part, return_index=True)
    at = np.r_[first, len(keys)]
    place = (keys * np.uint64(parts) >> np.uint64(65 - KEY_BITS)) << _ODD | keys & _ODD
    gap = np.diff(place, prepend=np.uint64(0))
    gap[first] = place[first]
    columns = {"key": gap & _KEY, **values}
    return pa.table(
        {
            "part": pa.array(found, pa.int32()), "block": pa.array(np.full(len(found), block), pa.int32()),
            "size": pa.array(np.diff(at), pa.int32()),
        }
        | {name: _packed(column, at) for name, column in columns.items()}
    )


def _answers(table: pa.Table, *names: str) -> list[np.ndarray]:
    """Answers to the questions of one block, in the order of its keys."""
    table = table.filter(table.column(names[0]).is_valid()).sort_by("part")
    return [_flat(table, name) if table.num_rows else np.zeros(0, np.int64) for name in names]


def _asked(parts: int):
    """The n-grams of one block, and how often they occur in texts to learn from."""

    def run(table: pa.Table) -> pa.Table:
        block = Block.read(table)
        learnt = table.column("learnt").to_numpy()[block.text]
        n = sum(np.bincount(own[learnt & (own >= 0)], minlength=len(block.keys)) for own in block.own)
        return _dealt(parts, table.column("block")[0].as_py(), block.keys, n=n)

    return run


def _counted(table: pa.Table) -> pa.Table:
    """Adds up the counts of one part's n-grams and answers each block with twice the count.

    Of the blocks that ask for an n-gram one gets one more than that: it passes
    the arc on to its context.
    """
    key, at = _keys(table)
    found, first, where = np.unique(key, return_index=True, return_inverse=True)
    total = np.bincount(where, _flat(table, "n"), len(found)).astype(np.int64)
    count = 2 * total[where]
    count[first] += 1
    words = total[found & _ODD == 0]
    rest = np.zeros(table.num_rows - 1, np.int64)
    return table.select(["part", "block", "size"]).append_column("count", _packed(count, at)).append_column(
        "tokens", pa.array(np.r_[words.sum(), rest])
    ).append_column("types", pa.array(np.r_[(words > 0).sum(), rest]))


def _contexts(parts: int):
    """The contexts of one block, with the arcs that it passes on to them.

    Of these arcs go their number, their counts together, and the counts
    together that the same words have in the next shorter context.
    """

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block, (marked,) = Block.read(texts), _answers(answers, "count")
        count = marked >> 1
        arcs, taken, lower = np.zeros((3, len(count)))
        for n in (1, 2):
            own, context = block.own[n], block.context[n - 1]
            arc, at = np.unique(own, return_index=True)
            at = at[(arc >= 0) & (marked[arc] & 1 == 1) & (count[arc] >= LEAST_COUNT)]
            into = context[at]
            arcs += np.bincount(into, minlength=len(count))
            taken += np.bincount(into, count[own[at]], len(count))
            lower += np.bincount(into, count[block.own[n - 1][at]], len(count))
        asked = block.contexts(count)
        sums = {"arcs": arcs[asked], "taken": taken[asked], "lower": lower[asked]}
        return _dealt(parts, texts.column("block")[0].as_py(), block.keys[asked], **sums)

    return run


def _gathered(table: pa.Table) -> pa.Table:
    """Adds up the arcs of one part's contexts for each block that asks."""
    key, at = _keys(table)
    found, where = np.unique(key, return_inverse=True)
    answers = table.select(["part", "block", "size"])
    for name in ("arcs", "taken", "lower"):
        total = np.bincount(where, _flat(table, name), len(found))
        answers = answers.append_column(name, _packed(total[where], at))
    return answers


def _failures(block: Block, count: np.ndarray, tokens: int, answers: pa.Table) -> np.ndarray:
    """The log10 weight of each context's failure arc: what its arcs leave, over what they leave in the shorter one."""
    arcs, taken, lower = _answers(answers, "arcs", "taken", "lower")
    asked, shorter = block.contexts(count), np.full(len(count), tokens)
    pair = block.context[1] >= 0
    shorter[block.context[1][pair]] = count[block.context[0][pair]]
    left = 1 - (taken - DISCOUNT * arcs) / count[asked]
    weight = np.zeros(len(count))
    weight[asked] = np.log10(left / (1 - (lower - DISCOUNT * arcs) / shorter[asked]))
    return weight


def _scored(tokens: int, types: int):
    """Follows the texts of one block through the automaton."""

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block, count = Block.read(texts), _answers(answers, "count")[0] >> 1
        failure = _failures(block, count, tokens, answers)
        word = count[block.own[0]]
        # New words share what smoothing took off the others.
        weight = np.log10(np.where(word > 0, word - DISCOUNT, DISCOUNT * types or 1) / max(tokens, 1))
        for own, context in zip(block.own[1:], block.context, strict=True):
            arc = (own >= 0) & (count[own] >= LEAST_COUNT)
            weight += np.where(context >= 0, failure[context], 0)
            weight[arc] = np.log10((count[own[arc]] - DISCOUNT) / count[context[arc]])
        rows = texts.num_rows
        return pa.table(
            {
                "doc_id": texts.column("doc_id"),
                "n_tokens": np.bincount(block.text, minlength=rows),
                "n_known": np.bincount(block.text[word > 0], minlength=rows),
                "log_counts": np.bincount(block.text, np.log10(word + 1.0), rows),
                "score": np.bincount(block.text, weight, rows),
            }
        )

    return run


def score_texts(docs: DataFrame, learnt: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every ``text`` by models learnt from the rows where ``learnt`` holds.

    A null text is an empty one: its end sign alone. Rows that share a
    ``doc_id`` are parts of one document; rows without one are left out.

    Returns per document: ``doc_id``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens that were learnt from), ``train_tokens`` (all that were),
    ``base_score`` (log10 probability under the add-one word model) and
    ``score`` (log10 probability under the automaton, where any new word is the same event).
    """
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learnt, F.lit(False)).alias("learnt")
    ).where("doc_id is not null")
    parts = int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes) + 1
    texts = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int"))
    asked = texts.groupBy("block").applyInArrow(_asked(parts), f"{ROW}, key binary, n binary")
    counts = stored(
        asked.groupBy("part").applyInArrow(_counted, f"{ROW}, count binary, tokens long, types long"),
        "ngram-counts",
    )
    tokens, types = (n or 0 for n in counts.agg(F.sum("tokens"), F.sum("types")).first())
    counts = counts.select("part", "block", "size", "count")
    arcs = (
        texts.groupBy("block").cogroup(counts.groupBy("block"))
        .applyInArrow(_contexts(parts), f"{ROW}, key binary, arcs binary, taken binary, lower binary")
        .groupBy("part").applyInArrow(_gathered, f"{ROW}, arcs binary, taken binary, lower binary")
    )
    answers = counts.unionByName(arcs, allowMissingColumns=True)
    totals = (
        texts.groupBy("block").cogroup(answers.groupBy("block"))
        .applyInArrow(_scored(tokens, types), "doc_id long, n_tokens long, n_known long, log_counts double, score double")
        .groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "log_counts", "score")))
    )
    return totals.select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * F.log10(F.lit(float(tokens + types + 1)))).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document; six of seven parts are learnt from, the seventh is held out."""
    docs = corpus_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_texts(docs, fold("doc_id", 7) != 2).select(
        "doc_id", (fold("doc_id", 7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
