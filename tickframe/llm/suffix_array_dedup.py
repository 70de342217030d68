"""Byte-level substring deduplication with a distributed suffix array.

Suffixes are range-partitioned by their leading bytes at sampled splitters.
Each partition sorts its suffixes by multikey quicksort, eight bytes at a
time, and goes on only with those that are still equal to another. Splitters
fall between different leading bytes, so equal suffixes never lie on both
sides of a boundary. Where very many different suffixes share their leading
bytes, they are dealt out by a hash of the whole window instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.inputs import corpus_table
from tickframe.llm.repeats import (
    LATER,
    Units,
    by_crowd,
    covered,
    later_in_crowds,
    later_windows,
    repeated_fragments,
    split_groups,
    with_later,
)
from tickframe.llm.text_arrays import byte_symbols, text_chunks

LEADING_BYTES = 32


def byte_units(window: int) -> Units:
    return Units(window, min(LEADING_BYTES, window), lambda data, at: (data, at), byte_symbols)


def multikey_sort(window: int):
    """Sorts suffixes up to the length of the window; returns those that are equal to another."""

    def refine(data: np.ndarray, at: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        eight = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
        for n in (1, 2, 4):
            eight = (eight[:-n] << np.uint64(8 * n)) | eight[n:]
        suffix = np.arange(len(at))
        for depth in range(0, window, 8):
            key = eight[at[suffix] + depth]
            if window - depth < 8:
                key >>= np.uint64(8 * (8 - window + depth))
            equal, group = split_groups(group, key)
            suffix = suffix[equal]
        return suffix, group

    return refine


def drop_repeated_bytes(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove every byte that is part of a string of ``window`` bytes that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same
    one. Texts are UTF-8 bytes (null is empty), strings are judged on the input
    and never reach over the end of a text. Rows that repeat a ``doc_id`` must
    be copies of one document; rows without one are left out.

    Returns for each row ``doc_id``, ``kept`` (the bytes left, which need not be
    whole characters), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs).
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    units = byte_units(window)
    sorted_, crowded = by_crowd(repeated_fragments(docs, units))
    later = sorted_.repartitionByRange("prefix").mapInArrow(later_windows(units, np.uint8, multikey_sort(window)), LATER)
    later = later.unionByName(later_in_crowds(units, np.uint8, crowded))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, at in text_chunks(batch):
                gone = covered(batch, rows, at, window)
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                inner = at[:-1][at[:-1] < len(data)]
                begins[inner] = gone[inner]
                removed, spans = (np.diff(np.r_[0, np.cumsum(x)][at]) for x in (gone, begins))
                cuts = np.r_[0, np.cumsum(~gone)][at].astype(np.int32)
                kept = pa.BinaryArray.from_buffers(
                    pa.binary(), len(at) - 1, [None, pa.py_buffer(cuts.tobytes()), pa.py_buffer(data[~gone].tobytes())]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], kept, pa.array(np.diff(at)), pa.array(removed), pa.array(spans)],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
                )

    return with_later(docs, later).mapInArrow(run, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def document_bytes_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    kept = drop_repeated_bytes(corpus_table(spark, tables_dir, "documents"), window=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
