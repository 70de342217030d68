"""Ranked lexical search: the best documents for each item of a query set.

Documents are indexed in shards. Within a shard the documents of a term are
kept in compressed blocks, each with the most often that it has the term and
its shortest document, which bound any score inside it. A search adds up the lists
whose terms can lift a document into the best ones by themselves. The remaining
lists only complete candidates, and a block is opened only if its bound lets a
candidate of it stay. Each shard returns its best; the best of those are the result.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.inputs import corpus_table, stored
from tickframe.llm.text_arrays import LOWER, text_chunks

#: ASCII letters (lower-cased), digits and all bytes of other characters are parts of terms, the rest is space.
TERM_BYTES = bytes(LOWER[b] if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
#: Documents of a term in one compressed block.
BLOCK = 128
#: A shard ends beyond this many bytes of text, or at 65,536 documents.
SHARD_BYTES = 24 << 20
SHARD_DOCUMENTS = 1 << 16
#: Items that a task searches a shard for at a time.
ITEMS_AT_ONCE = 1000
#: How much the length of a document counts, in hundredths.
LENGTH_WEIGHT = 90

BLOCK_HEAD = np.dtype([("last", "<u2"), ("most", "<u4"), ("shortest", "<u4"), ("end", "<u4")])


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of letters, digits and characters beyond ASCII."""
    return text.translate(TERM_BYTES).split()


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers as bytes, seven bits each, and where each number ends."""
    size = np.ones(len(values), np.int64)
    for bits in range(7, 64, 7):
        size += values >= 1 << bits if bits < 63 else 0
    ends = np.cumsum(size)
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for k in range(int(size.max(initial=0))):
        longer = size > k
        rest = values[longer] >> (7 * k)
        out[(ends - size)[longer] + k] = (rest & 127) | ((size[longer] > k + 1) << 7)
    return out, ends


def unpack(data: np.ndarray) -> np.ndarray:
    """The numbers that ``pack`` wrote."""
    ends = np.flatnonzero(data < 128) + 1
    starts = np.r_[0, ends][:-1]
    place = np.arange(len(data)) - np.repeat(starts, ends - starts)
    return np.add.reduceat((data & 127).astype(np.int64) << (7 * place), starts) if len(ends) else starts[:0]


def _shard(shard: int, ids: list[np.ndarray], words: list[np.ndarray], vocabulary: dict[bytes, int]) -> Iterator[pa.RecordBatch]:
    """The rows of one shard: one for its documents, with the empty term, and one for each term."""
    length = np.array([len(w) for w in words], np.int64)
    names = sorted(vocabulary)
    rank = np.zeros(len(names), np.int64)
    rank[[vocabulary[n] for n in names]] = np.arange(len(names))
    place = np.repeat(np.arange(len(words)), length)
    key, often = np.unique(rank[np.concatenate(words)] << 16 | place, return_counts=True)
    term, place = key >> 16, key & 0xFFFF
    first = np.searchsorted(term, np.arange(len(names) + 1))
    step = np.arange(len(term)) - first[term]
    opens = step % BLOCK == 0
    gap = np.where(opens, place, place - np.r_[0, place[:-1]])
    data, ends = pack(np.stack([gap, often], axis=1).ravel())
    ends = np.r_[0, ends[1::2]]
    block = np.flatnonzero(opens)
    after = np.r_[block[1:], len(term)]
    heads = np.zeros(len(block), BLOCK_HEAD)
    if len(block):
        heads["last"] = place[after - 1]
        heads["most"] = np.maximum.reduceat(often, block)
        heads["shortest"] = np.minimum.reduceat(length[place], block)
        heads["end"] = ends[after] - ends[first[term[block]]]
    head_at = np.searchsorted(block, first) * BLOCK_HEAD.itemsize
    binary = lambda at, raw: pa.BinaryArray.from_buffers(pa.binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int32).tobytes()), pa.py_buffer(raw)])
    total = np.add.reduceat(often, first[:-1]) if len(names) else first[:0]
    yield from pa.table(
        {
            "shard": np.full(1 + len(names), shard),
            "term": pa.array(["", *(n.decode() for n in names)]),
            "n_docs": np.r_[np.count_nonzero(length), np.diff(first)],
            "n_terms": np.r_[length.sum(), total],
            "blocks": pa.concat_arrays([pa.array([np.concatenate(ids).astype("<i8").tobytes()]), binary(head_at, heads.tobytes())]),
            "postings": pa.concat_arrays([pa.array([length.astype("<i8").tobytes()]), binary(ends[first], data.tobytes())]),
        }
    ).to_batches(max_chunksize=50_000)


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, size, ids, words = TaskContext.get().partitionId() << 32, 0, [], []
    vocabulary: defaultdict[bytes, int] = defaultdict()
    vocabulary.default_factory = vocabulary.__len__
    for batch in batches:
        own = batch.column("doc_id").to_numpy()
        for rows, data, at in text_chunks(batch):
            raw = data.tobytes()
            for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True), rows.start):
                if words and (size > SHARD_BYTES or len(words) == SHARD_DOCUMENTS):
                    yield from _shard(shard, ids, words, vocabulary)
                    shard, size, ids, words = shard + 1, 0, [], []
                    vocabulary.clear()
                terms = terms_of(raw[a:b])
                words.append(np.fromiter(map(vocabulary.__getitem__, terms), np.int32, len(terms)))
                ids.append(own[i : i + 1])
                size += b - a
    if words:
        yield from _shard(shard, ids, words, vocabulary)


def index_texts(docs: DataFrame) -> DataFrame:
    """Index every ``text`` by its terms, in shards.

    Returns ``shard``, ``term``, ``n_docs``, ``n_terms`` and the compressed ``postings`` with the heads
    of their ``blocks``. The row with the empty term lists the documents of a shard and their lengths.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    return rows.mapInArrow(_shards, "shard long, term string, n_docs long, n_terms long, blocks binary, postings binary")


@dataclass
class Corpus:
    """What scores depend on besides a document's own terms."""

    n_docs: int
    n_terms: int

    def weight(self, n_docs: int) -> int:
        """Rare terms count more."""
        return math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * n_docs + 1)))

    def damping(self, length: np.ndarray) -> np.ndarray:
        """Long documents need a term more often for the same score."""
        return 8 * (100 - LENGTH_WEIGHT + LENGTH_WEIGHT * length * self.n_docs // max(1, self.n_terms))


def score(weight: int, often: np.ndarray, damping: np.ndarray) -> np.ndarray:
    return weight * (1_000_000_000 * often // (1000 * often + damping))


class TermList:
    """The documents of a shard that have a term."""

    def __init__(self, weight: int, blocks: bytes, postings: bytes, damping: np.ndarray, corpus: Corpus):
        self.weight, self.damping = weight, damping
        self.heads = np.frombuffer(blocks, BLOCK_HEAD)
        self.data = np.frombuffer(postings, np.uint8)
        most, shortest = self.heads["most"].astype(np.int64), self.heads["shortest"].astype(np.int64)
        self.bounds = score(weight, most, corpus.damping(shortest))
        self.bound = int(self.bounds.max(initial=0))

    def opened(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the documents in some blocks."""
        ends = self.heads["end"].astype(np.int64)
        starts = np.r_[0, ends[:-1]]
        if len(blocks) == len(ends):
            numbers = unpack(self.data)
        else:
            numbers = unpack(np.concatenate([self.data[starts[b] : ends[b]] for b in blocks.tolist()]))
        gaps, often = numbers[::2], numbers[1::2]
        # All blocks are full but the last of the term.
        first = np.arange(len(blocks)) * BLOCK
        run = np.cumsum(gaps)
        before = np.r_[0, run[first[1:] - 1]]
        place = run - np.repeat(before, np.diff(np.r_[first, len(gaps)]))
        return place, score(self.weight, often, self.damping[place])

    @cached_property
    def every(self) -> tuple[np.ndarray, np.ndarray]:
        return self.opened(np.arange(len(self.heads)))


def best_documents(lists: list[TermList], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` documents with the highest sums over some lists, equal sums by id; sums of 0 don't count."""
    lists = sorted(lists, key=lambda x: -x.bound)
    # rest[i]: the most that the lists from i on can add.
    rest = np.r_[np.cumsum([x.bound for x in lists][::-1])[::-1], 0].tolist()
    total, least, done = np.zeros(len(ids), np.int64), 1, 0
    while done < len(lists) and rest[done] >= least:
        place, own = lists[done].every
        total[place] += own
        done += 1
        if len(total) > k:
            least = max(least, int(np.partition(total, -k)[-k]))
    candidates = np.flatnonzero((total > 0) & (total + rest[done] >= least))
    for i in range(done, len(lists)):
        heads = lists[i].heads
        block = np.searchsorted(heads["last"], candidates)
        inside = block < len(heads)
        most = total[candidates] + rest[i + 1]
        most[inside] += lists[i].bounds[block[inside]]
        stays = most >= least
        candidates, needed = candidates[stays], np.unique(block[stays & inside])
        if len(needed):
            place, own = lists[i].opened(needed)
            held = np.zeros(len(ids), bool)
            held[candidates] = True
            total[place[held[place]]] += own[held[place]]
        if len(candidates) > k:
            least = max(least, int(np.partition(total[candidates], -k)[-k]))
    best = candidates[np.lexsort((ids[candidates], -total[candidates]))][:k]
    return best, total[best]


def _search(corpus: Corpus, k: int):
    """Search one shard for the items of one part of the query set."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.to_pydict()
        head = rows["term"].index("")
        ids, length = (np.frombuffer(rows[c][head], "<i8") for c in ("blocks", "postings"))
        damping = corpus.damping(length)
        asked: dict[int | None, list[TermList]] = {}
        for term, df, items, blocks, postings in zip(*(rows[c] for c in ("term", "df", "items", "blocks", "postings")), strict=True):
            if term:
                own = TermList(corpus.weight(df), blocks, postings, damping, corpus)
                for item in items:
                    asked.setdefault(item["item_id"], []).append(own)
        items, docs, scores = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for item, lists in asked.items():
            best, total = best_documents(lists, ids, k)
            items += [item] * len(best)
            docs.append(ids[best])
            scores.append(total)
        return pa.table({"item_id": pa.array(items, pa.int64()), "doc_id": np.concatenate(docs), "score": np.concatenate(scores)})

    return run


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            terms = [t.decode() for t in set(terms_of((text or "").encode()))]
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(terms), pa.int64()), pa.array(terms, pa.string())], ["item_id", "term"])


def search(index: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Rank the documents of an index for each item by the terms they share.

    ``items`` has ``item_id`` and ``text``; rows with one id are one item. A
    document's score adds up, over the item's terms, the rarity of the term and
    how often the document has it for its length.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` of the ``k`` best; equal scores
    are ranked by ``doc_id``. Items without a term in the index have no rows.
    """
    documents = index.where("term = ''")
    sums = documents.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    corpus = Corpus(sums[0] or 0, sums[1] or 0)
    item_id = F.col("item_id").cast("long").alias("item_id")
    terms = items.select(item_id, "text").mapInArrow(_item_terms, "item_id long, term string").distinct()
    parts = 1 + items.select("item_id").distinct().count() // ITEMS_AT_ONCE
    part = F.pmod(F.xxhash64("item_id"), F.lit(parts)).cast("int").alias("part")
    asked = terms.groupBy(part, "term").agg(F.collect_list(F.struct("item_id")).alias("items"))
    found = index.join(terms.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("n_docs").alias("df"))
    lists = index.select("shard", "term", "blocks", "postings").join(asked.join(found, "term"), "term")
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    rows = lists.unionByName(documents.select("shard", "term", "blocks", "postings", every_part), allowMissingColumns=True)
    ranked = rows.groupBy("shard", "part").applyInArrow(_search(corpus, k), "item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return ranked.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def search_texts(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each item, as ``search`` ranks them.

    A null text has no terms; rows without a ``doc_id`` are left out, repeated
    ones are ranked one by one.
    """
    return search(stored(index_texts(docs), "lexical-index"), items, k)


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return search_texts(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"), k=10)
