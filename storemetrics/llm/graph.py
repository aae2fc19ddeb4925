"""Connected components, inside a task with numpy and across tasks with Spark."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storemetrics.plans.jobs import shared_folder

#: Links that one task contracts, on average.
BLOCK_LINKS = 1_000_000


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0..size-1 and links left[i]-right[i], the smallest node each one reaches."""
    root = np.arange(size)
    while True:
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            return root
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != (further := root[root])).any():
            root = further


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for every node of ``links`` (a, b), both long; one root per component.

    Links are dealt into blocks, and each block is replaced by links from its
    nodes to the least one they reach in it.  Then every node gets its least
    neighbour as parent and links are carried over to the parents, until none
    is left.  Least is by number, and in every other round by a hash, which
    keeps long chains between blocks short.  Joins and sums can be split, so
    a node with very many links needs no task of its own.  Each round is
    checkpointed.
    """
    shared_folder(links.sparkSession)  # makes sure that a checkpoint folder is set
    links = links.select("a", "b").where("a <> b").checkpoint()
    known, by_hash = None, False
    while (count := links.count()) or known is None:
        links = _contracted(links, count)
        ends = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
        parents = (
            links.select(F.explode(ends).alias("link"))
            .groupBy(F.col("link.a").alias("node"))
            .agg(F.min(_ranked("link.b", by_hash)).alias("least"))
            .select("node", F.least("least", _ranked("node", by_hash))["id"].alias("parent"))
            .checkpoint()
        )
        by_hash = not by_hash
        of_a = parents.select(F.col("node").alias("a"), F.col("parent").alias("new_a"))
        of_b = parents.select(F.col("node").alias("b"), F.col("parent").alias("new_b"))
        moved = links.join(of_a, "a").join(of_b, "b").where("new_a <> new_b")
        links = moved.select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).checkpoint()
        if known is None:
            known = parents.withColumnRenamed("parent", "root")
        else:
            step = parents.withColumnRenamed("node", "root")
            known = known.join(step, "root", "left").select("node", F.coalesce("parent", "root").alias("root"))
    return known


def _contracted(links: DataFrame, count: int) -> DataFrame:
    """Blocks of ``links``, each as links from its nodes to the least one they reach in the block."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = [np.stack([b["a"].to_numpy(), b["b"].to_numpy()]) for b in batches]
        nodes, at = np.unique(np.concatenate([np.zeros((2, 0), np.int64), *pairs], axis=1), return_inverse=True)
        at = at.reshape(2, -1)
        root = local_roots(len(nodes), at[0], at[1])
        moved = root != np.arange(len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[root[moved]])], names=["a", "b"])

    return links.repartition(count // BLOCK_LINKS + 1).mapInArrow(contract, "a long, b long").checkpoint()


def _ranked(name: str, by_hash: bool) -> Column:
    return F.struct((F.xxhash64(name) if by_hash else F.lit(0)).alias("rank"), F.col(name).alias("id"))
