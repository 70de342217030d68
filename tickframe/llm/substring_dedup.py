"""Word-level substring deduplication with prefix-partitioned suffix trees.

Suffixes are dealt out by their leading words: one word where few suffixes
start with it, more words where one would make a group too large for a task.
Each group's suffix tree is built from the root down, word by word; inner
nodes as deep as the window are passages that occur more than once. Suffixes
that are too many even by their longest prefix are dealt out by a hash of the
whole window instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.inputs import corpus_table
from tickframe.llm.repeats import (
    FRAGMENT,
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
from tickframe.llm.text_arrays import text_chunks, word_hashes, word_spans

#: Leading words of a suffix that may decide its group, and how many suffixes a group may have before the next length is taken.
PREFIX_WORDS = (1, 2, 4, 8)
GROUP_SUFFIXES = 50_000


def _words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end, ends = word_spans(data, at)
    return word_hashes(data, start, end), ends


def word_units(window: int) -> Units:
    return Units(window, min(PREFIX_WORDS[-1], window), _words, lambda words: words)


def grow_tree(window: int):
    """Builds the levels of the suffix trees; what is left at the depth of the window repeats."""

    def refine(words: np.ndarray, at: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        suffix = np.arange(len(at))
        for depth in range(window):
            below, node = split_groups(node, words[at[suffix] + depth])
            suffix = suffix[below]
        return suffix, node

    return refine


def _dealt_by_prefix(fragments: DataFrame) -> DataFrame:
    """Partition by the shortest prefix that is rare enough."""
    group = F.col("prefix")
    for words in reversed(PREFIX_WORDS[:-1]):
        short = F.substring("prefix", 1, 8 * words)
        # A bounded list: there are at most as many as groups of that size fit into all suffixes.
        large = fragments.groupBy(short.alias(f"large_{words}")).count().where(F.col("count") > GROUP_SUFFIXES).drop("count")
        fragments = fragments.join(F.broadcast(large), short == F.col(f"large_{words}"), "left")
        group = F.when(F.col(f"large_{words}").isNull(), short).otherwise(group)
    columns = [c.split()[0] for c in FRAGMENT.split(", ")]
    return fragments.select(*columns, group.alias("group")).repartition("group").select(columns)


def drop_repeated_words(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word that is part of a passage of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before in the same
    one. Words are split at white space and compared as they are; passages are
    judged on the input. Rows that repeat a ``doc_id`` must be copies of one
    document; rows without one are left out.

    Returns for each row ``doc_id``, ``kept`` (the words left, joined by single
    spaces; empty for a null text), ``n_words`` and ``n_removed``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    units = word_units(window)
    grown, crowded = by_crowd(repeated_fragments(docs, units))
    later = _dealt_by_prefix(grown).mapInArrow(later_windows(units, np.uint64, grow_tree(window)), LATER)
    later = later.unionByName(later_in_crowds(units, np.uint64, crowded))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, at in text_chunks(batch):
                start, end, ends = word_spans(data, at)
                kept = ~covered(batch, rows, ends, window)
                change = np.zeros(len(data) + 1, np.int8)
                change[start[kept]] += 1
                change[end[kept]] -= 1
                stay = np.cumsum(change[:-1], dtype=np.int8) > 0
                text = np.repeat(np.arange(len(at) - 1), np.diff(ends))[kept]
                # The sign after a word becomes the space to the next one.
                gap = end[kept][:-1][text[1:] == text[:-1]]
                data = data.copy()
                data[gap] = 32
                stay[gap] = True
                cuts = np.r_[0, np.cumsum(stay)][at].astype(np.int32)
                texts = pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(cuts.tobytes()), pa.py_buffer(data[stay].tobytes()))
                n_kept = np.diff(np.r_[0, np.cumsum(kept)][ends])
                size = np.diff(ends)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], texts, pa.array(size), pa.array(size - n_kept)],
                    ["doc_id", "kept", "n_words", "n_removed"],
                )

    return with_later(docs, later).mapInArrow(run, "doc_id long, kept string, n_words long, n_removed long")


def document_words_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 20 words that occur earlier."""
    kept = drop_repeated_words(corpus_table(spark, tables_dir, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
