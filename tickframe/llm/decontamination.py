"""Benchmark decontamination: find benchmark passages in documents, small edits included.

Q-gram lemma: a passage of m bytes that occurs with at most k edits still
shares m - q + 1 - k * q of its q-grams with the document, all near one
diagonal (position in the document less position in the passage). Shared
q-grams are counted in diagonal bands that overlap by half, so every such
occurrence falls wholly into one band; bands that reach the bound are
verified by an alignment within the band. The lemma holds for any choice of a
passage's q-grams: of n chosen ones, n - k * q remain. Phrases that very many
passages share are therefore left out of the count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.inputs import corpus_table
from tickframe.llm.text_arrays import PLAIN, arrow_bytes, mix, text_chunks

Q = 12
#: One edit is allowed for so many bytes of a passage.
BYTES_PER_EDIT = 20
#: Passages are searched in blocks of about so many bytes, each sent to every task.
BLOCK_BYTES = 8 << 20
_FILTER_BITS = 22
#: Q-grams that more passages of a block share than this don't vote, as long as so many votes can still be asked for.
COMMON = 16
LEAST_VOTES = 4
#: Passages that are aligned together have about so many bytes.
ALIGNED_BYTES = 1 << 20


def plain_texts(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts without case, punctuation and repeated spaces, each followed by a zero byte.

    Returns the bytes, where each was in ``data``, and the new offsets.
    """
    out = np.zeros(len(data) + len(at) - 1, np.uint8)
    source = np.zeros(len(out), np.int64)
    for i, (a, b) in enumerate(zip(at[:-1], at[1:], strict=True)):
        out[a + i : b + i] = PLAIN[data[a:b]]
        source[a + i : b + i + 1] = np.arange(a, b + 1)
    keep = out != 32
    keep[1:] |= out[:-1] != 32
    kept = np.flatnonzero(keep)
    return out[kept], source[kept], np.searchsorted(kept, at + np.arange(len(at)))


def qgrams(plain: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``Q`` bytes from each position on."""
    key = plain.astype(np.uint64)
    for n in (1, 2, 4):
        key = key[:-n] | (key[n:] << np.uint64(8 * n))
    return key[: -(Q - 8)] ^ (key[Q - 8 :] * np.uint64(0x9E3779B97F4A7C15)) if len(key) > Q - 8 else key[:0]


@dataclass
class Passages:
    """An index of the q-grams of a block of passages."""

    ids: np.ndarray
    texts: list[np.ndarray]
    edits: np.ndarray
    needed: np.ndarray
    key: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, data: np.ndarray, at: np.ndarray) -> Passages:
        plain, _, ends = plain_texts(data, at)
        texts = [np.frombuffer(plain[a : b - 1].tobytes().strip(), np.uint8) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        long = [i for i, t in enumerate(texts) if len(t) >= Q]
        texts = [texts[i] for i in long]
        size = np.array([len(t) for t in texts], np.int64)
        edits = np.minimum(size // BYTES_PER_EDIT, (size - Q) // Q)
        grams = [qgrams(t) for t in texts]
        key = np.concatenate([np.zeros(0, np.uint64), *grams])
        item = np.repeat(np.arange(len(texts)), [len(g) for g in grams]).astype(np.int64)
        place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(g)) for g in grams)])
        _, same, count = np.unique(key, return_inverse=True, return_counts=True)
        rarest = np.lexsort((place, count[same], item))
        nth = np.arange(len(key)) - np.repeat(np.cumsum(size - Q + 1) - (size - Q + 1), size - Q + 1)
        voting = rarest[(nth < (edits * Q + LEAST_VOTES)[item]) | (count[same][rarest] <= COMMON)]
        needed = np.bincount(item[voting], minlength=len(texts)) - edits * Q
        order = voting[np.argsort(key[voting], kind="stable")]
        return cls(ids[long], texts, edits, needed, key[order], item[order], place[order])

    def filter(self) -> np.ndarray:
        seen = np.zeros(1 << _FILTER_BITS, bool)
        seen[mix(self.key) >> np.uint64(64 - _FILTER_BITS)] = True
        return seen


def banded_distances(passages: list[np.ndarray], texts: list[np.ndarray], edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn each passage into a part of its text, and where that part ends.

    A text starts ``edits`` bytes before its band's first diagonal and ends
    ``edits`` bytes after its last one; paths stay between those diagonals. All
    texts are longer than their passages by the same length. Pairs that need
    more than ``edits`` are given up early and get ``edits`` + 1.
    """
    size = np.array([len(p) for p in passages])
    row = np.argsort(-size, kind="stable")
    width = len(texts[0]) - len(passages[0]) + 1
    passage = np.zeros((len(row), size.max()), np.uint8)
    text = np.zeros((len(row), size.max() + width - 1), np.uint8)
    for i, r in enumerate(row):
        passage[i, : size[r]] = passages[r]
        text[i, : len(texts[r])] = texts[r]
    step = np.arange(width)
    cost = np.zeros((len(row), width), np.int64)
    for i in range(size.max()):
        # The longest come first; those that have ended keep their costs.
        n = np.searchsorted(-size[row], -i)
        new = cost[:n] + (text[:n, i : i + width] != passage[:n, i : i + 1])
        new[:, :-1] = np.minimum(new[:, :-1], cost[:n, 1:] + 1)
        cost[:n] = np.minimum.accumulate(new - step, axis=1) + step
        if i % 8 == 7:
            near = cost.min(axis=1) <= edits
            if not near.all():
                row, passage, text, cost = row[near], passage[near], text[near], cost[near]
            if not len(row):
                break
    fewest, end = np.full(len(size), edits + 1), np.zeros(len(size), np.int64)
    if len(row):
        fewest[row], end[row] = np.minimum(cost.min(axis=1), edits + 1), cost.argmin(axis=1) + size[row]
    return fewest, end


def matches(passages: Passages, seen: np.ndarray, data: np.ndarray, at: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Best occurrence of each passage in each text: (text, passage, edits, start, end), in bytes of the text."""
    plain, source, ends = plain_texts(data, at)
    key = qgrams(plain)
    spot = np.flatnonzero(seen[(mix(key) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
    lo, hi = (np.searchsorted(passages.key, key[spot], side) for side in ("left", "right"))
    spot, lo, count = spot[hi > lo], lo[hi > lo], (hi - lo)[hi > lo]
    entry = np.repeat(lo - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
    item, diagonal = passages.item[entry], np.repeat(spot, count) - passages.place[entry]
    half = passages.edits[item] + 1
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    inexact: dict[int, list[tuple[int, int, int, int, int, int]]] = {}

    def keep(text: int, i: int, edits: int, a: int, end: int) -> None:
        found = (edits, max(a, end - len(passages.texts[i])), end)
        if edits <= passages.edits[i] and found < best.get((text, i), (edits + 1, 0, 0)):
            best[text, i] = found

    for shift in (0, 1):
        band = (diagonal + shift * half) // (2 * half)
        least = band.min(initial=0)
        bands = band.max(initial=0) - least + 1
        group, votes = np.unique(item * bands + band - least, return_counts=True)
        for i, b in (divmod(int(g), int(bands)) for g in group[votes >= passages.needed[group // bands]]):
            b += int(least)
            passage, k = passages.texts[i], int(passages.edits[i])
            first = b * 2 * (k + 1) - shift * (k + 1) - k
            # The text that holds the middle of the band; what lies outside it matches nothing.
            text = int(np.searchsorted(ends, min(max(first + k + len(passage) // 2, 0), len(plain) - 1), "right")) - 1
            last = first + 2 * k + 2 * (k + 1) + len(passage)
            a, z = max(first, int(ends[text])), min(last, int(ends[text + 1]) - 1)
            part = plain[a:z]
            exact = part.tobytes().find(passage.tobytes())
            if exact >= 0:
                keep(text, i, 0, a, a + exact + len(passage))
            else:
                inexact.setdefault(k, []).append((text, i, first, last, a, z))
    for k, pairs in inexact.items():
        at_once = max(1, ALIGNED_BYTES // max(len(passages.texts[i]) + 4 * k for _, i, *_ in pairs))
        for some in (pairs[n : n + at_once] for n in range(0, len(pairs), at_once)):
            around = [np.r_[np.zeros(a - first, np.uint8), plain[a:z], np.zeros(last - z, np.uint8)] for _, _, first, last, a, z in some]
            found = banded_distances([passages.texts[i] for _, i, *_ in some], around, k)
            for (text, i, first, _, a, z), edits, end in zip(some, *(x.tolist() for x in found), strict=True):
                keep(text, i, edits, a, min(end + first, z))
    for (text, i), (edits, start, end) in sorted(best.items()):
        yield text, i, edits, int(source[start] - at[text]), int(source[end - 1] + 1 - at[text])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages (``item_id``, ``text``) found in documents (``doc_id``, ``text``).

    Case, punctuation and the amount of white space do not count, and one edit
    is allowed for every 20 bytes of a passage. Passages shorter than 12 bytes
    are no evidence and are not looked for; null and empty texts hold nothing.

    Returns one row per document and passage in it: ``doc_id``, ``item_id``,
    ``edits``, and ``start`` and ``end`` of its best occurrence in bytes of the
    UTF-8 text (approximate by the number of edits). The passages are the
    queries: they are searched in blocks of bounded size.
    """
    benchmark = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), "text"
    )
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    found = [
        _search(docs, benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).distinct())
        for b in range(blocks)
    ]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _search(docs: DataFrame, block: DataFrame) -> DataFrame:
    rows = block.toArrow().combine_chunks()
    texts = rows.column("text").combine_chunks()
    passages = Passages.of(rows.column("item_id").to_numpy(), *arrow_bytes(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = passages.filter()
        for batch in batches:
            ids = batch.column("doc_id")
            for rows, data, at in text_chunks(batch):
                found = np.array(list(matches(passages, seen, data, at)), np.int64).reshape(-1, 5)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(found[:, 0] + rows.start)),
                        pa.array(passages.ids[found[:, 1]]),
                        *(pa.array(found[:, c]) for c in (2, 3, 4)),
                    ],
                    ["doc_id", "item_id", "edits", "start", "end"],
                )

    schema = "doc_id long, item_id long, edits long, start long, end long"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage that a document holds."""
    return benchmark_passages(
        corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark")
    )
