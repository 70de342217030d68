"""Near-duplicate embeddings by randomised-rotation binary codes.

Each vector is turned by a random rotation and kept as the signs of its
coordinates, with the inner product of vector and code as a correction
factor. From a code and its factor the cosine to any other vector can be
estimated without bias, with a bound that holds with high confidence. Only
pairs whose bound reaches the threshold are computed exactly.

Vectors meet in cells: groups of signs under further random directions. Alike
vectors share at least one of their cells with the chosen recall; the number
of signs in a cell follows the number of vectors, so the pairs to look at
grow little faster than the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.components import components
from tickframe.llm.inputs import corpus_table, stored

#: Cells hold about so many vectors of the largest label, if these were spread evenly.
CELL_VECTORS = 256
#: Larger cells are compared in pairs of blocks of about so many vectors.
BLOCK_VECTORS = 1000
#: The expected share of pairs right at the threshold that share a cell; closer pairs are surer.
RECALL = 0.999
#: Standard deviations of the estimate that the bound allows for.
CONFIDENCE = 4.0


@lru_cache(maxsize=4)
def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary codes of unit vectors and the inner product of each vector with its code."""
    turned = unit @ rotation(unit.shape[1])
    return turned >= 0, np.abs(turned).sum(1) / math.sqrt(unit.shape[1])


def upper_bounds(unit: np.ndarray, signs: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Highest plausible cosine of each vector with each coded one, from the codes alone."""
    size = unit.shape[1]
    estimate = (unit @ rotation(size)) @ np.where(signs, 1.0, -1.0).T / math.sqrt(size) / factor
    error = np.sqrt(np.maximum(1 - factor**2, 0)) / factor * CONFIDENCE / math.sqrt(max(size - 1, 1))
    return estimate + error


def cell_plan(vectors: int, threshold: float) -> tuple[int, int]:
    """Signs per cell and number of cells for so many vectors."""
    signs = min(24, max(1, math.ceil(math.log2(max(vectors, 1) / CELL_VECTORS + 1))))
    alike = (1 - math.acos(threshold) / math.pi) ** signs
    return signs, max(1, math.ceil(math.log(1 - RECALL) / math.log(1 - alike)))


def _coded(vectors: DataFrame, signs: int, cells: int) -> DataFrame:
    """Unit vectors with code, factor and cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            size = np.diff(column.offsets.to_numpy())
            for d in np.unique(size):
                rows = batch.filter(pa.array(size == d))
                x = rows.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, d)
                x = x / np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                code, factor = encode(x)
                sides = np.random.default_rng(d).normal(size=(d, signs * cells))
                bits = (x @ sides >= 0).reshape(len(x), cells, signs)
                cell = (bits @ (1 << np.arange(signs))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("label"), pa.array(np.full(len(x), d, np.int32)), rows.column("vec_id"), rows.column("copies"),
                        _fixed(x), pa.array([c.tobytes() for c in np.packbits(code, axis=1)], pa.binary()), pa.array(factor), _fixed(cell),
                    ],
                    ["label", "size", "vec_id", "copies", "unit", "code", "factor", "cells"],
                )

    schema = "label long, size int, vec_id long, copies long, unit array<double>, code binary, factor double, cells array<int>"
    return vectors.mapInArrow(run, schema)


def _fixed(values: np.ndarray) -> pa.ListArray:
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)


def _linker(threshold: float):
    """Compares the vectors of one cell, or of two of its blocks."""

    def run(table: pa.Table) -> pa.Table:
        unit, cells = _matrix(table, "unit"), _matrix(table, "cells")
        ids, copies, factor = (table.column(c).to_numpy() for c in ("vec_id", "copies", "factor"))
        block, lo, hi = table.column("block").to_numpy(), table.column("lo")[0].as_py(), table.column("hi")[0].as_py()
        band = table.column("band")[0].as_py()
        n = len(ids)
        codes = np.frombuffer(b"".join(table.column("code").to_pylist()), np.uint8).reshape(n, -1)
        signs = np.unpackbits(codes, axis=1, count=unit.shape[1]).astype(bool)
        left = np.flatnonzero(block == lo)
        right = np.flatnonzero(block == hi)
        links = np.zeros(n, np.int64)
        found: list[np.ndarray] = []
        for rows in np.array_split(left, -(-len(left) // 64)):
            near = upper_bounds(unit[rows], signs[right], factor[right]) >= threshold
            a, b = np.nonzero(near)
            a, b = rows[a], right[b]
            once = ids[a] != ids[b] if lo != hi else ids[a] < ids[b]
            a, b = a[once], b[once]
            exact = np.einsum("ij,ij->i", unit[a], unit[b]) >= threshold
            a, b = a[exact], b[exact]
            # A pair counts in the first cell that it shares.
            first = (cells[a] == cells[b]).argmax(1) == band
            a, b = a[first], b[first]
            links += np.bincount(a, copies[b], n).astype(np.int64) + np.bincount(b, copies[a], n).astype(np.int64)
            found.append(np.stack([a, b]))
        a, b = np.concatenate(found, axis=1)
        least, before = ids.copy(), None
        while before is None or (before != least).any():
            before = least.copy()
            np.minimum.at(least, a, before[b])
            np.minimum.at(least, b, before[a])
        linked = links > 0
        return pa.table({"vec_id": ids[linked], "links": links[linked], "least": least[linked]})

    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``threshold``.

    Reads ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    A vector that is null, empty, zero, or holds null or non-finite numbers, and
    one without a label, is linked with nothing; vectors of different length
    are never compared. Rows without an id are left out.

    Returns one row per vector: ``vec_id``, ``n_links`` (vectors linked with it
    directly), ``component_id`` (the smallest id reachable by links) and
    ``kept``, whether it is that one.
    """
    vectors = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
        F.col("label").cast("long").alias("label"),
    ).where("vec_id is not null")
    sound = F.expr(
        "label is not null and size(embedding) > 0 and exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    # Equal vectors are one, with a number of copies.
    classes = stored(
        vectors.where(sound).groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors"
    )
    largest = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    signs, cells = cell_plan(largest, threshold)
    coded = stored(_coded(classes, signs, cells), "codes")
    placed = coded.select("*", F.posexplode("cells").alias("band", "cell"))
    cell = ["label", "size", "band", "cell"]
    sizes = placed.groupBy(cell).count().where("count > 1")
    blocks = placed.join(sizes, cell).withColumn("blocks", F.ceil(F.col("count") / BLOCK_VECTORS))
    paired = (
        blocks.withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("lo", F.least("block", "other")).withColumn("hi", F.greatest("block", "other"))
        .select(*cell, "lo", "hi", "block", "vec_id", "copies", "unit", "code", "factor", "cells")
    )
    found = stored(
        paired.groupBy(*cell, "lo", "hi").applyInArrow(_linker(threshold), "vec_id long, links long, least long"), "links"
    )
    group = components(found, "vec_id", "least")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    linked = (
        classes.join(counts, "vec_id", "left").join(group, classes.vec_id == group.id, "left")
        .select(
            "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component_id", "vec_id").alias("component_id"),
        )
    )
    return vectors.join(linked, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors within each label."""
    return near_vectors(corpus_table(spark, tables_dir, "embeddings"))
