"""The groundwork of both substring deduplications: which suffixes are worth sorting.

Sorting every suffix of a corpus would move each text many times over. Only
windows of a fixed length matter here, so each window is represented by one
anchor in it: the start of the n-gram with the smallest hash. Equal windows
have equal anchors, neighbouring windows mostly share theirs, and an anchor
whose n-gram occurs once in the corpus rules out all its windows. What is left
travels as fragments: the stretch of text that all windows of one anchor cover.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.inputs import stored
from tickframe.llm.text_arrays import SpanHasher, mix, starts_within, text_chunks


@dataclass(frozen=True)
class Units:
    """What texts are sequences of. ``split`` gives the units of some texts and each text's offsets."""

    window: int
    gram: int
    split: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    symbols: Callable[[np.ndarray], np.ndarray]


def anchors(units: Units, symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and anchor of every window, and the hash of the n-gram at every place."""
    places = np.arange(max(0, len(symbols) - units.gram + 1))
    key = SpanHasher(symbols)(places, places + units.gram)
    low = np.uint64((1 << 32) - 1)
    least, size, width = (key & ~low) | places.astype(np.uint64), 1, units.window - units.gram + 1
    while size < width and len(least):
        step = min(size, width - size)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        size += step
    window = np.flatnonzero(starts_within(ends, units.window)[: len(least)])
    return window, (least[window] & low).astype(np.int64), key


def _proposed(units: Units):
    """Anchors by the hash of their n-gram. Of those that repeat at once, one asks for all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for rows, data, at in text_chunks(batch):
                parts, ends = units.split(data, at)
                _, anchor, key = anchors(units, units.symbols(parts), ends)
                anchor = np.unique(anchor)
                text = np.searchsorted(ends, anchor, "right") - 1
                key, doc = key[anchor], ids[rows][text]
                _, first, group, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
                known = count[group] > 1
                spare = np.ones(len(key), bool)
                spare[first] = False
                # Known to repeat and nobody's proof: spread evenly.
                key = np.where(spare, mix(key + doc.astype(np.uint64) + anchor.astype(np.uint64)), key)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(doc), pa.array((anchor - ends[text]).astype(np.int32)), pa.array(known)],
                    ["key", "doc_id", "place", "known"],
                )

    return run


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the anchors of one partition, those that occur more than once."""
    held = [b for b in batches if b.num_rows]
    if held:
        table = pa.Table.from_batches(held)
        _, group, count = np.unique(table.column("key").to_numpy(), return_inverse=True, return_counts=True)
        keep = (count[group] > 1) | table.column("known").to_numpy()
        yield from table.select(["doc_id", "place"]).filter(pa.array(keep)).to_batches(max_chunksize=100_000)


FRAGMENT = "prefix binary, lead int, doc_id long, start long, windows int, content binary"


def _cut(units: Units):
    """Fragments around the repeated anchors; of equal ones at hand only the first keeps its content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marked = batch.column("doc_id").to_numpy(), batch.column("places")
            for rows, data, at in text_chunks(batch):
                parts, ends = units.split(data, at)
                window, anchor, _ = anchors(units, units.symbols(parts), ends)
                own = marked[rows]
                size = np.diff(own.offsets.to_numpy())
                repeated = np.zeros(len(parts) + 1, bool)
                repeated[own.flatten().to_numpy() + np.repeat(ends[:-1], size)] = True
                window, anchor = window[repeated[anchor]], anchor[repeated[anchor]]
                new = np.r_[True, (anchor[1:] != anchor[:-1]) | (window[1:] != window[:-1] + 1)][: len(window)]
                first = np.flatnonzero(new)
                count = np.diff(np.r_[first, len(window)])
                begin, middle = window[first], anchor[first]
                text = np.searchsorted(ends, begin, "right") - 1
                doc, start = ids[rows][text], begin - ends[text]
                content = [parts[a : a + n + units.window - 1].tobytes() for a, n in zip(begin, count, strict=True)]
                prefix = [parts[a : a + units.gram].tobytes() for a in middle]
                lead = middle - begin
                best: dict[tuple[int, bytes], int] = {}
                for i in np.lexsort((start, doc)).tolist():
                    j = best.setdefault((int(lead[i]), content[i]), i)
                    if (doc[i], start[i]) != (doc[j], start[j]):
                        content[i], prefix[i] = None, i.to_bytes(4, "little")  # any partition will do
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(prefix, pa.binary()), pa.array(lead.astype(np.int32)), pa.array(doc), pa.array(start),
                        pa.array(count.astype(np.int32)), pa.array(content, pa.binary()),
                    ],
                    ["prefix", "lead", "doc_id", "start", "windows", "content"],
                )

    return run


def repeated_fragments(docs: DataFrame, units: Units) -> DataFrame:
    """Every stretch of text whose windows may occur elsewhere, with the n-gram at its anchor as ``prefix``.

    A fragment without content repeats an earlier one.
    """
    asked = docs.mapInArrow(_proposed(units), "key long, doc_id long, place int, known boolean")
    found = asked.repartition("key").mapInArrow(_repeated, "doc_id long, place int")
    places = found.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    return stored(docs.join(places, "doc_id").mapInArrow(_cut(units), FRAGMENT), "fragments")


def later_windows(units: Units, dtype: type, refine: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]):
    """For the fragments of one partition: which windows also start earlier.

    ``refine`` takes all units at hand, the start of each window in them and
    its group, and returns the windows that are equal to another one of their
    group, with their new groups.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held)
        lead, doc, start, windows = (table.column(c).to_numpy() for c in ("lead", "doc_id", "start", "windows"))
        prefix, content = table.column("prefix").to_pylist(), table.column("content").to_pylist()
        best: dict[tuple[int, bytes], int] = {}
        gone = []
        for i in np.lexsort((start, doc)).tolist():
            if content[i] is None:
                gone.append(i)
            else:
                j = best.setdefault((int(lead[i]), content[i]), i)
                if (doc[i], start[i]) != (doc[j], start[j]):
                    gone.append(i)
        out = [(doc[gone], start[gone], start[gone] + windows[gone])]
        # Different fragments around one n-gram may still share some of their windows.
        sharing: dict[bytes, list[int]] = {}
        for i in best.values():
            sharing.setdefault(prefix[i], []).append(i)
        several = [own for own in sharing.values() if len(own) > 1]
        if several:
            row = np.concatenate(several)
            group = np.repeat(np.arange(len(several)), [len(own) for own in several])
            parts = np.frombuffer(b"".join(content[i] for i in row), dtype)
            count = windows[row].astype(np.int64)
            base = np.r_[0, np.cumsum(count + units.window - 1)[:-1]]
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            at = np.repeat(base, count) + step
            # Equal windows have their anchor at the same place.
            kind = np.repeat(group * (units.window + 1) + lead[row], count) - step
            same, kind = refine(parts, at, kind)
            source = np.repeat(row, count)[same]
            place = start[source] + step[same]
            order = np.lexsort((place, doc[source], kind))
            kind, source, place = kind[order], source[order], place[order]
            first = np.flatnonzero(np.r_[True, kind[1:] != kind[:-1]][: len(kind)])
            lead_row = np.repeat(first, np.diff(np.r_[first, len(kind)]))
            later = (doc[source] != doc[source[lead_row]]) | (place != place[lead_row])
            out.append((doc[source[later]], place[later], place[later] + 1))
        ids, begin, end = (np.concatenate(c) for c in zip(*out, strict=True))
        order = np.lexsort((begin, ids))
        ids, begin, end = ids[order], begin[order], end[order]
        new = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (begin[1:] > end[:-1])][: len(ids)])
        if len(new):
            yield from pa.table(
                {"doc_id": ids[new], "begin": begin[new], "end": np.maximum.reduceat(end, new)}
            ).to_batches(max_chunksize=100_000)

    return run


LATER = "doc_id long, begin long, end long"
#: Of n-grams with more different fragments than this, each window is dealt out by itself.
CROWD = 10_000


def by_crowd(fragments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The fragments that one task can compare by n-gram, and those of n-grams that have more than ``CROWD``."""
    # A bounded list: one n-gram for so many fragments.
    many = F.broadcast(
        fragments.where("content is not null").groupBy(F.col("prefix").alias("crowded")).count().where(F.col("count") > CROWD).select("crowded")
    )
    own = (F.col("prefix") == F.col("crowded")) & F.col("content").isNotNull()
    return fragments.join(many, own, "left_anti"), fragments.join(many, own, "left_semi")


def _window_hashes(units: Units, dtype: type):
    """A 128-bit hash of every window; of equal ones at hand only the first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            doc, start, count = (batch.column(c).to_numpy().astype(np.int64) for c in ("doc_id", "start", "windows"))
            symbols = units.symbols(np.frombuffer(b"".join(batch.column("content").to_pylist()), dtype))
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            at = np.repeat(np.r_[0, np.cumsum(count + units.window - 1)[:-1]], count) + step
            high, low = (SpanHasher(x)(at, at + units.window) for x in (symbols, mix(~symbols)))
            ids, place = np.repeat(doc, count), np.repeat(start, count) + step
            order = np.lexsort((place, ids, low, high))
            high, low, ids, place = (x[order] for x in (high, low, ids, place))
            first = np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[first]) for x in (high.view(np.int64), low.view(np.int64), ids, place)], ["high", "low", "doc_id", "place"]
            )

    return run


def later_in_crowds(units: Units, dtype: type, fragments: DataFrame) -> DataFrame:
    """Which windows of crowded n-grams also start earlier: all of them, less the first of each kind.

    To take a window back, its range is given with the ends exchanged, so that
    it lowers what ``covered`` adds up. No task needs all windows of a kind.
    """
    every = fragments.select("doc_id", F.col("start").alias("begin"), (F.col("start") + F.col("windows")).alias("end")).distinct()
    hashes = fragments.select("doc_id", "start", "windows", "content").mapInArrow(
        _window_hashes(units, dtype), "high long, low long, doc_id long, place long"
    )
    first = hashes.groupBy("high", "low").agg(F.min(F.struct("doc_id", "place")).alias("first"))
    return every.unionByName(first.select("first.doc_id", (F.col("first.place") + 1).alias("begin"), F.col("first.place").alias("end")))


def with_later(docs: DataFrame, later: DataFrame) -> DataFrame:
    """Each document with the starts of its later windows, as ranges.

    The ranges are stored first, so that the shuffled fragments are gone from disk before the texts are shuffled.
    """
    ranges = stored(later, "later-windows").groupBy("doc_id").agg(F.collect_list("begin").alias("begins"), F.collect_list("end").alias("ends"))
    return docs.join(ranges, "doc_id", "left")


def covered(batch: pa.RecordBatch, rows: slice, ends: np.ndarray, window: int) -> np.ndarray:
    """Marks the units that a later window covers."""
    change = np.zeros(int(ends[-1]) + 1, np.int64)
    for name, sign in (("begins", 1), ("ends", -1)):
        own = batch.column(name)[rows].fill_null(pa.scalar([], pa.list_(pa.int64()))) if batch.column(name)[rows].null_count else batch.column(name)[rows]
        size = np.diff(own.offsets.to_numpy())
        np.add.at(change, own.flatten().to_numpy() + np.repeat(ends[:-1], size), sign)
    starts = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    change[:] = 0
    change[starts] += 1
    change[starts + window] -= 1
    return np.cumsum(change[:-1]) > 0


def split_groups(group: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split groups by a further key; returns the rows that are not alone, and their new groups."""
    order = np.lexsort((key, group))
    group, key = group[order], key[order]
    new = np.r_[True, (group[1:] != group[:-1]) | (key[1:] != key[:-1])][: len(group)]
    number = np.cumsum(new) - 1
    shared = np.bincount(number)[number] > 1 if len(number) else new
    return order[shared], number[shared]
