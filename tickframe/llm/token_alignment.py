"""Two tokenizers side by side: which of their tokens end together, and how often they do so in a corpus.

Neither tokenizer joins a word with the space after it, so each distinct word
is encoded and aligned once. Links are kept as an inverted index: for every
pair of tokens and block of documents a compressed bitmap of the documents that
link it, and further bitmaps with the binary digits of how often they do.
Counting the corpus is counting bits, and the same bitmaps carry the counts
back to the documents, whose texts are read once.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickframe.llm.byte_bpe import SPLIT_PATTERN
from tickframe.llm.inputs import corpus_table, stored
from tickframe.llm.text_arrays import spaced_words, text_chunks

#: Words whose alignment a task remembers; it starts afresh beyond that.
REMEMBERED_WORDS = 300_000
#: A block of documents ends beyond this many bytes of text, or at 65,536 documents.
BLOCK_BYTES = 16 << 20
BLOCK_DOCUMENTS = 1 << 16
#: Bits of a token id within the number of a pair.
ID_BITS = 24


def byte_level_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters stand for themselves; the other bytes follow in order from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def piece_bytes(piece: str) -> bytes:
    """The text of a sentence piece: U+2581 is a space, and <0xHH> a single byte."""
    if re.fullmatch("<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def byte_level_ranks(model: bytes) -> dict[bytes, int]:
    """Tokens and ids of a byte-level BPE (JSON) whose ids follow the order of its merges."""
    byte = byte_level_characters()
    fields = json.loads(model)["model"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in fields["merges"]]
    if [fields["vocab"]["".join(m)] for m in merges] != list(range(256, 256 + len(merges))):
        raise ValueError("the ids of this vocabulary do not follow its merges")
    special = {t["content"] for t in json.loads(model)["added_tokens"]}
    return {bytes(map(byte.__getitem__, t)): i for t, i in fields["vocab"].items() if t not in special}


class Aligner:
    """Encodes and aligns words, and remembers them by number.

    ``sizes`` holds the tokens of either kind and the groups of each word; its
    first value is -1 where the bytes of the tokens are not those of the word.
    """

    def __init__(self, a_json: bytes, b_model: bytes):
        ranks = byte_level_ranks(a_json)
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_proto=b_model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.a_size, self.b_size = (np.array(list(map(len, tokens)), np.int64) for tokens in (self.a_bytes, self.b_bytes))
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.zeros((0, 3), np.int64)
        self.pairs, self.first = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> None:
        """Align new words, all at once as one text, or each half by itself if that text is not what its tokens spell."""
        text = " ".join(words)
        a, b = self.a.encode_ordinary(f" {text}"), self.b.encode(text)
        spelled = [b"".join(map(tokens.__getitem__, ids)) for tokens, ids in ((self.a_bytes, a), (self.b_bytes, b))]
        a_ids, b_ids = np.array(a, np.int64), np.array(b, np.int64)
        a_ends, b_ends = np.cumsum(self.a_size[a_ids]), np.cumsum(self.b_size[b_ids])
        both = np.intersect1d(a_ends, b_ends, assume_unique=True)
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        good = spelled[0] == spelled[1] == f" {text}".encode() and np.isin(ends, both).all()
        if not good and len(words) > 1:
            half = len(words) // 2
            self.learn(words[:half])
            self.learn(words[half:])
            return
        self.known.update(zip(words, range(len(self.groups), len(self.groups) + len(words)), strict=True))
        sizes, pairs, groups = np.array([[-1, 0, 0]]), both[:0], [0, 0]
        if good:
            a_upto, b_upto = np.searchsorted(a_ends, both) + 1, np.searchsorted(b_ends, both) + 1
            pairs = a_ids[a_upto - 1] << ID_BITS | b_ids[b_upto - 1]
            groups = np.r_[0, np.searchsorted(both, ends) + 1]
            sizes = np.diff(np.stack([np.r_[0, a_upto][groups], np.r_[0, b_upto][groups], groups], axis=1), axis=0)
            i, j, names = 0, 0, []
            for m, n in zip(a_upto.tolist(), b_upto.tolist(), strict=True):
                a_names = a[i] if m == i + 1 else ",".join(map(str, a[i:m]))
                b_names = b[j] if n == j + 1 else ",".join(map(str, b[j:n]))
                names.append(f"{a_names}|{b_names}")
                i, j = m, n
            groups = groups.tolist()
            self.groups += [";".join(names[m:n]) for m, n in zip(groups[:-1], groups[1:], strict=True)]
        else:
            self.groups.append("")
        self.sizes = np.concatenate([self.sizes, sizes])
        self.first = np.concatenate([self.first, self.first[-1] + np.array(groups[1:])])
        self.pairs = np.concatenate([self.pairs, pairs])

    def numbers(self, texts: list[str | None]) -> list[np.ndarray]:
        """The words of each text by number."""
        words, distinct = spaced_words([t or "" for t in texts])
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        new = distinct.difference(self.known, [""])
        # White space at the end of a word must not meet the space before the next one.
        odd = {w for w in new if w[0].isspace() or w[-1].isspace()}
        for group in (list(new - odd), *([w] for w in odd)):
            if group:
                self.learn(group)
        return [np.fromiter(map(self.known.__getitem__, w), np.int64, len(w)) if t else np.zeros(0, np.int64) for t, w in zip(texts, words, strict=True)]

    def pairs_of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The linked pairs of some words, and how many each word has."""
        count = self.first[words + 1] - self.first[words]
        skipped = np.repeat(self.first[words] - np.cumsum(count) + count, count)
        return self.pairs[skipped + np.arange(len(skipped))], count


@lru_cache(maxsize=1)
def _aligner(a_json: bytes, b_model: bytes) -> Aligner:
    return Aligner(a_json, b_model)


INDEX = pa.schema(
    {
        "block": pa.int64(), "place": pa.int32(), "doc_id": pa.int64(), "n_a": pa.int64(), "n_b": pa.int64(),
        "n_groups": pa.int64(), "groups_sha256": pa.string(),
        "pair": pa.int64(), "plane": pa.int32(), "dense": pa.bool_(), "bits": pa.binary(),
    }
)
INDEX_COLUMNS = (
    "block long, place int, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, "
    "pair long, plane int, dense boolean, bits binary"
)


def _rows(size: int, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(size, f.type) for f in INDEX], schema=INDEX)


def _bitmaps(block: int, documents: int, key: np.ndarray, count: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The bitmaps of one block, from pairs with the place of a document in the lowest 16 bits.

    Plane 0 marks the documents of a pair; planes 1, 2, ... hold the binary
    digits of its further links there. While a list of places is shorter than
    the marks, it stands for them.
    """
    order = np.argsort(key)
    key, more = key[order], count[order] - 1
    for plane in range(1 + int(more.max(initial=0)).bit_length()):
        own = key[(more >> (plane - 1)) & 1 == 1] if plane else key
        pair, place = own >> 16, (own & 0xFFFF).astype("<u2")
        first = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]][: len(pair)])
        ends = np.r_[first, len(pair)][1:]
        dense = 2 * (ends - first) >= (documents + 7) // 8
        listed = place.tobytes()
        bits = [listed[2 * a : 2 * b] for a, b in zip(first.tolist(), ends.tolist(), strict=True)]
        for i in np.flatnonzero(dense).tolist():
            marks = np.zeros(documents, bool)
            marks[place[first[i] : ends[i]]] = True
            bits[i] = np.packbits(marks, bitorder="little").tobytes()
        n = len(first)
        yield _rows(n, block=np.full(n, block), pair=pair[first], plane=np.full(n, plane, np.int32), dense=dense, bits=bits)


def _index(a_json: bytes, b_model: bytes):
    """One row for each document, and the bitmaps of each block of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(a_json, b_model)
        block, place, size = TaskContext.get().partitionId() << 32, 0, 0
        keys, counts = [], []
        for batch in batches:
            for rows, data, at in text_chunks(batch):
                for part in range(rows.start, rows.stop, BLOCK_DOCUMENTS):
                    texts = batch.column("text")[part : min(part + BLOCK_DOCUMENTS, rows.stop)].to_pylist()
                    if place and (size > BLOCK_BYTES or place + len(texts) > BLOCK_DOCUMENTS):
                        yield from _bitmaps(block, place, np.concatenate(keys), np.concatenate(counts))
                        block, place, size, keys, counts = block + 1, 0, 0, [], []
                    words = aligner.numbers(texts)
                    sizes = np.zeros((len(texts), 3), np.int64)
                    digests = [""] * len(texts)
                    for i, own in enumerate(words):
                        tokens = aligner.sizes[own]
                        if len(own) and tokens[:, 0].min() >= 0:
                            sizes[i] = tokens.sum(axis=0)
                            digests[i] = hashlib.sha256(";".join(map(aligner.groups.__getitem__, own.tolist())).encode()).hexdigest()
                        else:
                            words[i] = own[:0]
                    pairs, per_word = aligner.pairs_of(np.concatenate(words))
                    text = np.repeat(np.arange(place, place + len(texts)), [len(w) for w in words])
                    key, count = np.unique(pairs << 16 | np.repeat(text, per_word), return_counts=True)
                    keys.append(key)
                    counts.append(count)
                    yield _rows(
                        len(texts), block=np.full(len(texts), block), place=np.arange(place, place + len(texts), dtype=np.int32),
                        doc_id=batch.column("doc_id")[part : part + len(texts)], n_a=sizes[:, 0], n_b=sizes[:, 1], n_groups=sizes[:, 2],
                        groups_sha256=digests,
                    )
                    place += len(texts)
                size += len(data)
        if place:
            yield from _bitmaps(block, place, np.concatenate(keys), np.concatenate(counts))

    return run


def _popcount() -> Column:
    return F.when(F.col("dense"), F.bitmap_count("bits")).otherwise((F.length("bits") / 2).cast("long"))


def pair_counts(index: DataFrame) -> DataFrame:
    """Every linked pair of the corpus: ``pair``, ``a``, ``b``, ``n_docs``, ``n_links`` and whether it is ``best`` for ``b``.

    Blocks hold different documents, so their bitmaps side by side are the
    bitmap of the corpus, and their counts add up.
    """
    marks = index.where("pair is not null").select("pair", "plane", _popcount().alias("n"))
    links = F.sum(F.when(F.col("plane") == 0, F.col("n")).otherwise(F.expr("shiftleft(n, plane - 1)")))
    counts = marks.groupBy("pair").agg(F.sum(F.when(F.col("plane") == 0, F.col("n")).otherwise(0)).alias("n_docs"), links.alias("n_links"))
    low = (1 << ID_BITS) - 1
    parts = counts.select("pair", F.shiftright("pair", ID_BITS).alias("a"), F.col("pair").bitwiseAND(low).alias("b"), "n_docs", "n_links")
    return parts.withColumn("best", F.col("n_links") == F.max("n_links").over(Window.partitionBy("b")))


def _scores(rows: pa.Table) -> pa.Table:
    """Per document of one block: the sum of the counts of its links, and how many of them are best."""
    columns = {c: rows.column(c).to_numpy() for c in ("plane", "dense", "n_links", "best")}
    weight = np.where(columns["plane"] > 0, 1 << np.maximum(columns["plane"].astype(np.int64) - 1, 0), 1)
    places, lengths = [], []
    for bits, dense in zip(rows.column("bits").to_pylist(), columns["dense"].tolist(), strict=True):
        if dense:
            places.append(np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little")))
        else:
            places.append(np.frombuffer(bits, "<u2"))
        lengths.append(len(places[-1]))
    place = np.concatenate(places).astype(np.int64)
    best, total = np.zeros((2, int(place.max()) + 1), np.int64)
    np.add.at(best, place, np.repeat(weight * columns["best"], lengths))
    np.add.at(total, place, np.repeat(weight * columns["n_links"], lengths))
    own = np.unique(place)
    return pa.table({"block": np.full(len(own), rows.column("block")[0].as_py()), "place": own.astype(np.int32), "n_best": best[own], "count_sum": total[own]})


def align_texts(docs: DataFrame, a_json: bytes, b_model: bytes) -> DataFrame:
    """Align the tokens of each ``text`` under two tokenizers, and weigh their links by the whole corpus.

    ``a_json`` is a byte-level BPE (JSON) and encodes a space and the text;
    ``b_model`` is a sentence-piece model, which adds that space itself. Special
    tokens in a text are plain text. Where tokens of both kinds end at one byte, a
    group ends, and its last two tokens are linked.

    Returns for each row ``doc_id``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best``
    (links whose pair is linked more often than any other of its second token, or as often),
    ``count_sum`` (links of the same pair in all texts, summed over the links)
    and ``groups_sha256``, the digest of ``a1,a2|b1;a3|b2,b3``. A text that is null,
    empty or not what its tokens spell has zeros and an empty digest. Repeated rows
    count as often as they occur.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    index = stored(docs.mapInArrow(_index(a_json, b_model), INDEX_COLUMNS), "token-links")
    counts = pair_counts(index).select("pair", "n_links", "best")
    links = index.where("pair is not null").select("block", "pair", "plane", "dense", "bits").join(counts, "pair")
    scores = links.groupBy("block").applyInArrow(_scores, "block long, place int, n_best long, count_sum long")
    texts = index.where("pair is null").select("block", "place", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256")
    return texts.join(scores, ["block", "place"], "left").select(
        "doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256",
    )


def document_alignments(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of every document line up under a byte-level and a sentence-piece vocabulary.

    ``tokenizer_dir`` holds both files; it defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    models = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(os.path.join(folder, name), "rb") as f:
            models.append(f.read())
    return align_texts(corpus_table(spark, tables_dir, "documents"), *models)
