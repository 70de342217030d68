"""Near-duplicate documents: an exact join on the Jaccard similarity of word n-grams.

Two documents whose n-gram sets are alike must share an n-gram among the first
few of each set, whatever global order of n-grams is used. The join therefore

1. sorts each set rare-first and pairs documents that share such a leading
   n-gram (frequent lines and passages come last and pair nobody),
2. keeps the pairs whose sets may be alike by small bit maps of their n-grams,
3. compares the whole sets of what is left.

Exact copies are folded into one representative beforehand. Near copies are
first compared with a few hubs for each leading n-gram. Documents that this
leaves in different groups are then compared block by block, first by small bit
maps of their sets, then, where the maps allow a link, by the whole sets. Pairs
are formed only inside a task, which returns no more links than it takes to join
its documents. So no link between groups is missed and no list of pairs written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.llm.components import components
from tickframe.llm.inputs import corpus_table, stored
from tickframe.llm.text_arrays import LOWER, SMALL_CHUNK_BYTES, SpanHasher, mix, text_chunks, word_hashes, word_spans

#: The share of hash values whose n-grams are counted over the corpus to order them rare-first.
COUNTED_SHARE = 0.2
#: Documents of each leading n-gram that all others are compared with first.
HUBS = 4
#: Documents in a block; longer lists are dealt over pairs of blocks.
BLOCK = 4096
#: Bits of the map of each set that travels with a pair. They tell sets of up to twice as many n-grams apart.
MAP_BITS = 4096


def leading(n: int, percent: int) -> int:
    """How many first n-grams of a set of ``n`` must meet those of any similar set."""
    return n - -(-percent * n // 100) + 1 if n else 0


def shingle_sets(data: np.ndarray, at: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text."""
    data = LOWER[data]
    start, end, word_at = word_spans(data, at)
    span = SpanHasher(word_hashes(data, start, end))
    every = np.arange(max(0, len(start) - words + 1))
    grams = span(every, every + words)
    for a, b in zip(word_at[:-1], word_at[1:], strict=True):
        if b - a >= words:
            yield np.unique(grams[a : b - words + 1])
        elif b > a:
            yield span(np.array([a]), np.array([b]))
        else:
            yield grams[:0]


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def _profiles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Size, signature and counted n-grams of each document's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cut = np.uint64(int(COUNTED_SHARE * 2**64))
        for batch in batches:
            for rows, data, at in text_chunks(batch, limit=SMALL_CHUNK_BYTES):
                sizes, first, second, counted = [], [], [], []
                for s in shingle_sets(data, at, words):
                    sizes.append(len(s))
                    first.append(s.sum(dtype=np.uint64))
                    second.append(mix(s ^ np.uint64(0xD6E8FEB8)).sum(dtype=np.uint64))
                    counted.append(s[: max(leading(len(s), percent), int(np.searchsorted(s, cut)))])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[rows],
                        pa.array(np.array(sizes, np.int64)),
                        pa.array(np.array(first, np.uint64).view(np.int64)),
                        pa.array(np.array(second, np.uint64).view(np.int64)),
                        _lists(counted),
                    ],
                    ["doc_id", "n_shingles", "sig_a", "sig_b", "counted"],
                )

    schema = "doc_id long, n_shingles long, sig_a long, sig_b long, counted array<long>"
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the n-grams of one partition, those that several documents have, with their count."""
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    table = pa.Table.from_batches(held)
    token = table.column("token").to_numpy()
    order = np.argsort(token, kind="stable")
    token = token[order]
    first = np.flatnonzero(np.r_[True, token[1:] != token[:-1]])
    count = np.diff(np.r_[first, len(token)])
    df = np.repeat(count, count)
    keep = df > 1
    out = table.take(pa.array(order[keep])).append_column("df", pa.array(df[keep]))
    yield from out.to_batches(max_chunksize=100_000)


def _leading_postings(unique: DataFrame, percent: int) -> DataFrame:
    """The rare-first leading n-grams of each set that another set has too."""
    tokens = unique.select("doc_id", "n", F.size("counted").cast("long").alias("m"), F.explode("counted").alias("token"))
    shared = tokens.repartition("token").mapInArrow(_shared, "doc_id long, n long, m long, token long, df long")
    doc = Window.partitionBy("doc_id")
    lead = F.expr(f"n - ceil({percent} * n / 100) + 1")
    # N-grams that no other set has come first, so only the places they leave are filled.
    return (
        shared.withColumn("place", F.row_number().over(doc.orderBy("df", "token")))
        .withColumn("shared", F.count("*").over(doc))
        .where(F.col("place") <= lead - F.col("m") + F.col("shared"))
        .select("token", "doc_id", "n")
    )


def _compared_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """Whole sets of the documents to compare, and a ``map`` with a bit for each range of hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, at in text_chunks(batch, limit=SMALL_CHUNK_BYTES):
                sets = list(shingle_sets(data, at, words))
                bits = np.zeros((len(sets), MAP_BITS), bool)
                bits[np.repeat(np.arange(len(sets)), list(map(len, sets))), (np.concatenate(sets) >> np.uint64(32)) * np.uint64(MAP_BITS) >> np.uint64(32)] = True
                maps = _lists(list(np.packbits(bits, axis=1).view(np.uint64)))
                columns = [batch.column("doc_id")[rows], pa.array(list(map(len, sets)), pa.int64()), _lists(sets), maps]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "grams", "map"])

    schema = "doc_id long, n long, grams array<long>, map array<long>"
    return docs.join(ids, "doc_id", "left_semi").select("doc_id", "text").mapInArrow(run, schema)


def _need(percent: int) -> Column:
    return F.expr(f"ceil({percent} * (a_n + b_n) / {100 + percent})")


def _maps_alike(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the candidate pairs (a, b), those that the maps of their sets do not rule out."""
    a, b = (sets.select(F.col("doc_id").alias(x), F.col("n").alias(f"{x}_n"), F.col("map").alias(f"{x}_map")) for x in "ab")
    met = pairs.join(a, "a").join(b, "b")
    for one, other in ("ab", "ba"):
        missing = F.zip_with(f"{one}_map", f"{other}_map", lambda x, y: F.bit_count(x.bitwiseAND(F.bitwise_not(y))))
        met = met.where(F.aggregate(missing, F.lit(0), lambda n, x: n + x) <= F.col(f"{one}_n") - _need(percent))
    return met.select("a", "b")


def _similar(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the candidate pairs (a, b), those that are similar.

    Whole sets are large, so only those of documents in a pair are sent.
    """
    a, b = (
        sets.join(pairs.select(F.col(x).alias("doc_id")).distinct(), "doc_id", "left_semi").select(
            F.col("doc_id").alias(x), F.col("n").alias(f"{x}_n"), F.col("grams").alias(f"{x}_grams")
        )
        for x in "ab"
    )
    both = F.size(F.array_intersect("a_grams", "b_grams"))
    return pairs.join(a, "a").join(b, "b").where(both >= _need(percent)).select("a", "b")


def _by_map(maps: list[np.ndarray], size: np.ndarray):
    """Whether the maps of a set and of those from ``first`` to ``last`` allow them to have ``need`` n-grams in common."""
    maps = np.stack(maps)
    bits = np.bitwise_count(maps).sum(axis=1, dtype=np.int64)

    def alike(i: int, first: int, last: int, need: np.ndarray) -> np.ndarray:
        both = np.bitwise_count(maps[first:last] & maps[i]).sum(axis=1, dtype=np.int64)
        return (bits[i] - both <= size[i] - need) & (bits[first:last] - both <= size[first:last] - need)

    return alike


def _by_set(sets: list[np.ndarray], size: np.ndarray):
    """Whether a set and those from ``first`` to ``last`` have ``need`` n-grams in common."""
    at = np.r_[0, np.cumsum(size)]
    grams, code = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(len(grams), np.int8)

    def alike(i: int, first: int, last: int, need: np.ndarray) -> np.ndarray:
        own = code[at[i] : at[i + 1]]
        mark[own] = 1
        both = np.add.reduceat(mark[code[at[first] : at[last]]], at[first:last] - at[first], dtype=np.int64)
        mark[own] = 0
        return both >= need

    return alike


def _joined(percent: int, test):
    """Links that join the groups ``c`` of the documents in each pair of blocks, by ``test``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        del held  # The table is a copy.
        key, lo, hi, own, doc, n, c = (table.column(x).to_numpy() for x in ("key", "lo", "hi", "own", "doc_id", "n", "c"))
        values = table.column("values").combine_chunks()
        at, flat = values.offsets.to_numpy(), values.values.to_numpy().view(np.uint64)
        order = np.lexsort((n, own, hi, lo, key))
        new = np.any([x[order][1:] != x[order][:-1] for x in (key, lo, hi)], axis=0)
        for rows in np.split(order, np.flatnonzero(new) + 1):
            group, size = c[rows], n[rows]
            if (group == group[0]).all():
                continue
            alike = test([flat[at[r] : at[r + 1]] for r in rows], size)
            left = int((own[rows] == lo[rows]).sum())
            start = left if lo[rows[0]] != hi[rows[0]] else 0
            # Each side is sorted by size; inside one block a set is compared with those after it.
            first = start + np.searchsorted(size[start:], -(-percent * size[:left] // 100))
            last = start + np.searchsorted(size[start:], 100 * size[:left] // percent, "right")
            if not start:
                first = np.arange(1, left + 1)
            links = []
            for i, (a, b) in enumerate(zip(first.tolist(), last.tolist(), strict=True)):
                apart = group[a:b] != group[i]
                if not apart.any():
                    continue
                need = -(-percent * (size[i] + size[a:b]) // (100 + percent))
                met = a + np.flatnonzero(apart & alike(i, a, b, need))
                if len(met):
                    joined, one = np.unique(group[met], return_index=True)
                    links += [(doc[rows[i]], doc[rows[j]]) for j in met[one]]
                    group[np.isin(group, joined)] = group[i]
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return run


def _links_between_groups(lists: DataFrame, values: DataFrame, percent: int, test, settled: int = 1) -> DataFrame:
    """Compare the documents of each list (``key``, ``doc_id``, ``c``) that are in different groups ``c``.

    ``values`` has what ``test`` compares. Lists of up to ``settled`` documents are left out; long
    ones are dealt over pairs of blocks.
    """
    mixed = (
        lists.groupBy("key")
        .agg(F.count("*").alias("size"), F.min("c").alias("first"), F.max("c").alias("last"))
        .where(F.expr("first < last") & (F.col("size") > settled))
        .select("key", F.ceil(F.col("size") / BLOCK).alias("blocks"))
    )
    dealt = (
        lists.join(mixed, "key")
        .withColumn("own", F.expr("pmod(xxhash64(doc_id), blocks)"))
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select("key", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"), "own", "doc_id", "c")
    )
    # Once the lists are stored their size is known: the values of documents on no list stay where they are.
    dealt = stored(dealt, "lists")
    listed = values.join(dealt.select("doc_id").distinct(), "doc_id", "left_semi")
    compared = dealt.join(listed, "doc_id").repartition("key", "lo", "hi")
    return stored(compared.mapInArrow(_joined(percent, test), "a long, b long"), "links")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word n-grams are at least ``percent`` % alike.

    Reads ``doc_id`` and ``text``; other columns are ignored. Words are split at
    white space, A-Z is lower-cased. A text with fewer words counts as one
    n-gram of all its words; a null text, or one without words, is like nothing.

    Returns one row per input row with an id: ``doc_id``, ``n_shingles`` (size
    of the set) and ``component_id``, the smallest ``doc_id`` reachable through
    similar documents (its own for a document that stands alone).
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    profiles = stored(_profiles(docs, words, percent), "profiles")
    signature = ["n_shingles", "sig_a", "sig_b"]
    unique = (
        profiles.where("n_shingles > 0")
        .groupBy(signature)
        .agg(F.min(F.struct("doc_id", "counted")).alias("first"))
        .select("first.doc_id", F.col("n_shingles").alias("n"), "first.counted")
    )
    postings = stored(_leading_postings(unique, percent), "postings")
    sets = stored(_compared_sets(docs, postings.select("doc_id").distinct(), words), "sets")

    order = Window.partitionBy("token").orderBy(F.xxhash64("doc_id"), "doc_id")
    hubs = postings.withColumn("place", F.row_number().over(order)).where(F.col("place") <= HUBS)
    a = hubs.select("token", F.col("doc_id").alias("a"), F.col("n").alias("a_n"))
    b = postings.select("token", F.col("doc_id").alias("b"), F.col("n").alias("b_n"))
    close = F.expr(f"a <> b and 100 * least(a_n, b_n) >= {percent} * greatest(a_n, b_n)")
    pairs = a.join(b, "token").where(close).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    # The maps are small and rule out nearly all other pairs, so few whole sets travel.
    pairs = stored(_maps_alike(pairs, sets, percent), "pairs")
    links = stored(_similar(pairs, sets, percent), "links")
    group = components(links, "a", "b")

    def with_group(lists: DataFrame) -> DataFrame:
        known = group.select(F.col("id").alias("doc_id"), F.col("component_id").alias("c"))
        return lists.join(known, "doc_id", "left").select("key", "doc_id", F.coalesce("c", "doc_id").alias("c"))

    # Hubs have met everyone, which settles short lists.
    lists = with_group(postings.select(F.col("token").alias("key"), "doc_id"))
    maps = sets.select("doc_id", "n", F.col("map").alias("values"))
    possible = _links_between_groups(lists, maps, percent, _by_map, settled=HUBS + 1)
    joined = components(links.unionByName(possible), "a", "b").select(F.col("component_id").alias("key"), F.col("id").alias("doc_id"))
    lists = with_group(joined.unionByName(joined.select("key", F.col("key").alias("doc_id")).distinct()))
    whole = sets.select("doc_id", "n", F.col("grams").alias("values"))
    links = links.unionByName(_links_between_groups(lists, whole, percent, _by_set))
    group = components(links, "a", "b")

    kept = unique.select("doc_id").join(group, F.col("doc_id") == F.col("id"), "left")
    first = profiles.where("n_shingles > 0").groupBy(signature).agg(F.min("doc_id").alias("first"))
    classes = first.join(kept, F.col("first") == F.col("doc_id")).select(
        *signature, F.coalesce("component_id", "first").alias("component_id")
    )
    return profiles.join(classes, signature, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word n-grams are at least 85 % alike."""
    return near_duplicates(corpus_table(spark, tables_dir, "documents"), words=4, percent=85)
