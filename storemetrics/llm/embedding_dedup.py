"""Near-duplicate embedding vectors by cosine.

Spherical k-means, fitted on a bounded sample, makes cells.  A vector is in the
cell of the closest centre and in every cell almost as close, so two vectors
near a border still meet.  Inside a cell, blocks of vectors are compared by
matrix products in double precision.  Equal vectors count as one until the end.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemetrics.llm.graph import connected_components, local_roots
from storemetrics.plans.jobs import shared_folder

#: Vectors that the cells are fitted on, at most.
FIT_VECTORS = 32_768
MOST_CELLS = 2_048
ROUNDS = 8
#: A vector is also in cells whose centre's cosine is less than the best by no more than this.
OVERLAP = 0.08
#: Vectors of a block; two blocks are compared in one task.
BLOCK = 4_096


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows of length 1 in double precision; a row that has no direction becomes zeros."""
    vectors = vectors.astype(np.float64)
    largest = np.abs(vectors).max(axis=1, initial=0, keepdims=True)
    vectors = np.divide(vectors, largest, out=np.zeros_like(vectors), where=largest > 0)
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, length, out=np.zeros_like(vectors), where=length > 0)


def spherical_kmeans(rows: np.ndarray, cells: int, seed: int = 0) -> np.ndarray:
    """Centres of length 1; a cell that loses its rows keeps its centre."""
    centres = rows[np.random.default_rng(seed).choice(len(rows), min(cells, len(rows)), replace=False)]
    for _ in range(ROUNDS):
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(rows, len(rows) // BLOCK + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        moved = unit_rows(sums)
        centres = np.where(moved.any(axis=1, keepdims=True), moved, centres)
    return centres


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(-1, width)


def link_near_vectors(vectors: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """Link rows of ``vectors`` (vec_id, embedding) with a cosine of at least ``least_cosine``.

    Returns for each row vec_id, n_links (other rows linked directly),
    component_id (the smallest vec_id reachable by links) and kept (whether
    that is its own).  A vector that is null, empty or zero, or holds a null or
    non-finite component, links with nothing, nor do vectors of different
    widths.  Rows with the same vec_id are rows of their own.
    """
    shared_folder(vectors.sparkSession)
    usable = F.expr(
        "coalesce(size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x <> 0), false)"
    )
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        # adding zero makes -0.0 and 0.0 the same
        F.when(usable, F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))).alias("embedding"),
    )
    rows = rows.withColumn("key", F.when(F.col("embedding").isNotNull(), F.sha2(F.col("embedding").cast("string"), 256)))
    distinct = (
        rows.where("key is not null")
        .groupBy("key")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), F.first("embedding").alias("embedding"))
        .select(F.xxhash64("key").alias("node"), "key", "copies", "first_id", "embedding", F.size("embedding").alias("width"))
        .checkpoint()
    )
    found = None
    for width, count in distinct.groupBy("width").count().collect():
        own = _near_pairs(distinct.where(F.col("width") == width), width, count, least_cosine)
        found = own if found is None else found.unionByName(own)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = found.checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.where("root <> node").select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = distinct.select("node", "key", "copies", "first_id").join(links, "node", "left").join(roots, "node", "left")
    known = known.withColumn("root", F.coalesce("root", "node"))
    firsts = known.groupBy("root").agg(F.min("first_id").alias("component_id"))
    known = known.join(firsts, "root").select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return rows.select("vec_id", "key").join(known, "key", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )


def _near_pairs(distinct: DataFrame, width: int, count: int, least_cosine: float) -> DataFrame:
    """(node, links, root): rows linked with the node and a node it is grouped with, by pair of blocks."""
    sample = distinct.select("embedding", "node").orderBy("node").limit(FIT_VECTORS).select("embedding").toArrow()
    centres = spherical_kmeans(unit_rows(_matrix(sample["embedding"], width)), min(MOST_CELLS, math.isqrt(count) // 2 + 1))

    @F.pandas_udf("array<int>")
    def cells(embedding: pd.Series) -> pd.Series:
        cosines = unit_rows(np.stack(embedding.to_numpy())) @ centres.T
        near = cosines >= cosines.max(axis=1, keepdims=True) - OVERLAP
        return pd.Series([np.flatnonzero(x).astype("int32") for x in near])

    placed = distinct.select("node", "copies", "embedding", cells("embedding").alias("cells")).checkpoint()
    sizes = placed.select(F.explode("cells").alias("cell")).groupBy("cell").count().collect()
    blocks = [1] * len(centres)
    for row in sizes:
        blocks[row["cell"]] = math.ceil(row["count"] / BLOCK)
    number = F.element_at(F.lit(blocks), F.col("cell") + 1)
    members = placed.select("*", F.explode("cells").alias("cell")).withColumn("block", F.pmod(F.xxhash64("node"), number).cast("int"))
    # every block meets itself and each other block of its cell once
    others = F.sequence(F.lit(0), number - 1)
    meetings = members.select(
        "node", "copies", "embedding", "cells", "cell", "block", F.explode(others).alias("other")
    ).select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).drop("other")

    def compare(group: pa.Table) -> pa.Table:
        cell, low, high = (group[x][0].as_py() for x in ("cell", "low", "high"))
        rows, block = unit_rows(_matrix(group["embedding"], width)), group["block"].to_numpy()
        copies, nodes = group["copies"].to_numpy(), group["node"].to_numpy()
        first = [x[0] for x in group["cells"].to_pylist()]
        shared = [frozenset(x) for x in group["cells"].to_pylist()]
        links = np.zeros(len(rows), np.int64)
        lefts, rights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        a_rows, b_rows = np.flatnonzero(block == low), np.flatnonzero(block == high)
        for part in np.array_split(a_rows, len(a_rows) // 512 + 1):
            i, j = np.nonzero(rows[part] @ rows[b_rows].T >= least_cosine)
            a, b = part[i], b_rows[j]
            once = a < b if low == high else np.ones(len(a), bool)
            a, b = a[once], b[once]
            # a pair that shares several cells counts in the first of them
            sure = np.array([first[x] == cell or first[y] == cell or min(shared[x] & shared[y]) == cell for x, y in zip(a.tolist(), b.tolist(), strict=True)], bool)
            a, b = a[sure], b[sure]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            lefts.append(a)
            rights.append(b)
        root = local_roots(len(rows), np.concatenate(lefts), np.concatenate(rights))
        linked = links > 0
        return pa.table({"node": nodes[linked], "links": links[linked], "root": nodes[root[linked]]})

    return meetings.groupBy("cell", "low", "high").applyInArrow(compare, "node long, links long, root long")
