"""Byte-level BPE: encode texts by a published list of merge ranks, and decode them.

The distinct words of many texts are encoded together. Short words are merged
side by side: each step finds the first pair of lowest rank in every word and
merges it. For long words, every pair of neighbouring tokens is entered in an
index from merge rank to positions; merges are then replayed in rank order, and
each one touches only the neighbours of the places where it applies.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.inputs import corpus_table
from tickframe.llm.text_arrays import SMALL_CHUNK_BYTES, spaced_words, text_chunks

#: Splits a text into the parts that are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose tokens a task remembers; it starts afresh beyond that.
REMEMBERED_WORDS = 300_000
#: Up to this length, words are merged side by side; each step then handles one merge of every word.
SHORT_WORD_BYTES = 64
#: Stands for the place of a pair that does not merge; larger than the place of any other.
_NEVER = (2**31 - 1) << 32


def _cut(ids: np.ndarray, end: int) -> Iterator[bytes]:
    """The ids before each ``end``, as little-endian 32-bit numbers."""
    data, start = ids.astype("<u4").tobytes(), 0
    for stop in (4 * np.flatnonzero(ids == end)).tolist():
        yield data[start:stop]
        start = stop + 4


def _ends(items: list[str] | list[bytes]) -> np.ndarray:
    """Zero, and where each item ends when all are joined."""
    return np.cumsum([0, *map(len, items)])


class Vocabulary:
    """Tokens by rank, and the rank to which two neighbouring tokens merge."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        rank = {base64.b64decode(token): int(r) for token, r in pairs}
        self.tokens = [b""] * (max(rank.values()) + 1)
        for token, r in rank.items():
            self.tokens[r] = token
        self.whole = {token: r.to_bytes(4, "little") for token, r in rank.items()}
        self.byte = np.array([rank[bytes([b])] for b in range(256)])
        self.merged: dict[tuple[int, int], int] = {}
        for token, r in rank.items():
            for cut in range(1, len(token)):
                left, right = rank.get(token[:cut]), rank.get(token[cut:])
                if left is not None and right is not None:
                    self.merged[left, right] = r
        left, right = np.array(list(self.merged), np.int64).reshape(-1, 2).T
        order = np.argsort(left << 32 | right)
        # The last pair is larger than any other, so that every search ends at a pair.
        self.pairs = np.r_[(left << 32 | right)[order], _NEVER]
        self.pair_ranks = np.r_[np.fromiter(self.merged.values(), np.int64)[order], _NEVER >> 32]

    def encode(self, words: list[bytes]) -> Iterator[bytes]:
        """The token ids of each word, as little-endian 32-bit numbers; a word that is a token stays whole."""
        ids = list(map(self.whole.get, words))
        rest = [i for i, own in enumerate(ids) if own is None]
        size = np.fromiter(map(len, map(words.__getitem__, rest)), np.int64, len(rest))
        order = np.argsort(size, kind="stable")
        rest = np.array(rest, np.int64)[order].tolist()
        short = int(np.searchsorted(size[order], SHORT_WORD_BYTES, "right"))
        for group, merge in ((rest[:short], self._merge_short), (rest[short:], self._merge_long)):
            if group:
                for i, own in zip(group, merge([words[i] for i in group]), strict=True):
                    ids[i] = own
        return iter(ids)

    def _places(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank to which each pair merges, with its position in the lower 32 bits."""
        pair = left << 32 | right
        found = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[found] == pair, self.pair_ranks[found] << 32, _NEVER) | at

    def _merge_short(self, words: list[bytes]) -> Iterator[bytes]:
        """Merge the first pair of lowest rank of every word at once, until no word has any; words come by length."""
        data = np.frombuffer(b"\0%b\0" % b"\0".join(words), np.uint8)
        size = np.fromiter(map(len, words), np.int64, len(words))
        end = np.cumsum(size + 1)
        first = end - size
        # One list for all words; a number that is no token stands before and after each, and merges with nothing.
        ids = self.byte[data]
        ids[0] = ids[end] = len(self.tokens)
        position = np.arange(len(ids))
        after, before = position + 1, position - 1
        lowest = np.full(len(ids), _NEVER)
        lowest[:-1] = self._places(ids[:-1], ids[1:], position[:-1])
        for merges in range(1, int(size[-1])):
            # A word of n bytes has no more than n - 1 merges.
            word = np.searchsorted(size, merges, "right")
            best = np.minimum.reduceat(lowest[first[word] :], first[word:] - first[word])
            best = best[best < _NEVER]
            if not len(best):
                break
            rank, at = best >> 32, best & 0xFFFFFFFF
            right, left = after[at], before[at]
            follows = after[right]
            ids[at], ids[right], lowest[right] = rank, -1, _NEVER
            after[at], before[follows] = follows, at
            lowest[at] = self._places(rank, ids[follows], at)
            lowest[left] = self._places(ids[left], rank, left)
        return _cut(ids[1:][ids[1:] >= 0], len(self.tokens))

    def _merge_long(self, words: list[bytes]) -> Iterator[bytes]:
        """Replay the merges in rank order; the time does not grow with the square of a word's length."""
        merged = self.merged
        # One list for all words; -1 ends a word and merges with nothing.
        ids: list[int] = []
        for word in words:
            ids += self.byte[np.frombuffer(word, np.uint8)].tolist()
            ids.append(-1)
        after = list(range(1, len(ids) + 1))
        before = list(range(-1, len(ids) - 1))
        index: dict[int, list[int]] = {}
        for at, pair in enumerate(zip(ids, ids[1:])):
            if (r := merged.get(pair)) is not None:
                index.setdefault(r, []).append(at)
        queue = list(index)
        heapq.heapify(queue)
        while queue:
            rank = heapq.heappop(queue)
            places = index.pop(rank, None)
            if places is None:
                continue
            places.sort()
            # A merge can make a lower rank possible, which then comes first: the
            # rest of that word waits until this rank is due again.
            waits_until = -1
            for at in places:
                left = ids[at]
                if left < 0:
                    continue
                right = after[at]
                if merged.get((left, ids[right])) != rank:
                    continue
                if at < waits_until:
                    index.setdefault(rank, []).append(at)
                    continue
                ids[at], ids[right] = rank, -2
                end = after[at] = after[right]
                before[end] = at
                lower = False
                for a, pair in ((before[at], (ids[before[at]], rank)), (at, (rank, ids[end]))):
                    if a >= 0 and (r := merged.get(pair)) is not None:
                        if r not in index:
                            index[r] = []
                            heapq.heappush(queue, r)
                        index[r].append(a)
                        lower |= r < rank
                if lower:
                    waits_until = ids.index(-1, at)
            if rank in index:
                heapq.heappush(queue, rank)
        return _cut(np.array([i for i in ids if i != -2]), -1)


@lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


class Encoder:
    """Encodes texts; remembers the tokens of words, and of the parts into which the pattern splits them.

    The pattern always splits before a space that a character other than white
    space follows. Texts are cut at such spaces first, so only new words are
    matched with it, all in one string.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def learn(self, words: list[str], parts: list[str]) -> list[bytes]:
        """The tokens of some words, given the parts of all of them in order."""
        if len(self.parts) > REMEMBERED_WORDS:
            self.parts.clear()
        new = list(set(parts).difference(self.parts))
        self.parts.update(zip(new, self.vocabulary.encode([p.encode() for p in new]), strict=True))
        tokens = list(map(self.parts.__getitem__, parts))
        # A word's last part ends at the same character as the word.
        last = np.searchsorted(_ends(parts), _ends(words))
        ends = _ends(tokens)[last].tolist()
        data = b"".join(tokens)
        return [data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def __call__(self, texts: list[str]) -> list[bytes]:
        words, distinct = spaced_words(texts)
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        # No space comes before the first word of a text.
        first = [w[0] for w in words]
        heads = self.learn(first, [p for w in first for p in self.split(w)])
        new = [w for w in distinct.difference(self.words) if w and not w[0].isspace()]
        spaced = [f" {w}" for w in new]
        self.words.update(zip(new, self.learn(spaced, self.split("".join(spaced))), strict=True))
        return [b"".join([head, *map(self.words.__getitem__, w[1:])]) for head, w in zip(heads, words, strict=True)]


def read_ranks(path: str) -> bytes:
    """The merge ranks of a tokenizer: one base64 token and its rank a line."""
    with open(path, "rb") as f:
        return f.read()


def encode_texts(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Encode each ``text``; returns ``doc_id`` and ``tokens``, an array of ids, for every row.

    No special tokens are added or recognised. A null or empty text has no tokens.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(_vocabulary(ranks))
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            for rows, _, _ in text_chunks(batch, limit=SMALL_CHUNK_BYTES):
                ids = encoder(texts[rows].to_pylist())
                ends = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], tokens], ["doc_id", "tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, tokens array<int>")


def _token_lists(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    column = batch.column("tokens")
    ends = column.offsets.to_numpy()
    ids = column.values.to_numpy(zero_copy_only=False)
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        yield ids[a:b]


def decode_tokens(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Turn ``tokens`` back into bytes; returns ``doc_id``, ``tokens`` and ``bytes`` for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = np.array(_vocabulary(ranks).tokens, object)
        for batch in batches:
            data = [b"".join(tokens[ids].tolist()) for ids in _token_lists(batch)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], ["doc_id", "tokens", "bytes"])

    return encoded.select("doc_id", "tokens").mapInArrow(run, "doc_id long, tokens array<int>, bytes binary")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = [hashlib.sha256(t.astype("<u4").tobytes()).hexdigest() for t in _token_lists(batch)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids, pa.string())], ["doc_id", "n", "tokens", "bytes", "ids"])


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's tokens and of the text they decode to.

    ``tokenizer_dir`` holds the rank file; it defaults to the environment variable TOKENIZER_DIR.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = decode_tokens(encode_texts(corpus_table(spark, tables_dir, "documents"), ranks), ranks)
    sized = decoded.select("doc_id", F.size("tokens").cast("long").alias("n"), "tokens", F.sha2("bytes", 256).alias("bytes"))
    hashed = sized.mapInArrow(_digests, "doc_id long, n long, tokens array<int>, bytes string, ids string")
    return hashed.select(
        "doc_id", F.col("n").alias("n_tokens"), F.col("ids").alias("ids_sha256"), F.col("bytes").alias("decoded_sha256")
    )
