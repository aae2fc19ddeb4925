"""Clusters of vectors around centroids, in whole numbers, so every run gives the same ones.

Vectors and centroids are compared by their Walsh-Hadamard coefficients, coarse
ones first.  Squared differences of coefficients only add up, so a centroid is
out as soon as its sum is above another one's whole distance.  All coefficients
of the others are added up.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storemetrics.plans.jobs import shared_folder

#: Coefficients compared before the first centroids are left out; their number then doubles.
COARSE = 8
#: Largest whole number a component may become, so that squared distances fit 64 bits.
LARGEST = 1 << 24
#: Pairs of vector and centroid compared at once.
BLOCK = 1 << 17


@functools.cache
def _signs(width: int) -> np.ndarray:
    """The Walsh-Hadamard matrix, rows with fewer changes of sign first."""
    if width < 1 or width & (width - 1):
        raise ValueError(f"the width must be a power of two, not {width}")
    places = np.arange(width)
    signs = np.where(np.bitwise_count(places[:, None] & places) % 2, -1, 1)
    return signs[np.argsort(np.count_nonzero(np.diff(signs), axis=1))]


def transform(rows: np.ndarray) -> np.ndarray:
    """The coefficients of rows of whole numbers; exact, as sums stay far below 2 ** 53."""
    return (rows.astype(float) @ _signs(rows.shape[1]).T).astype(np.int64)


def _squares(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)


def nearest(coefficients: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid, the first of equally near ones, and the squared distance of their coefficients."""
    count, width = coefficients.shape
    row, centroid = np.repeat(np.arange(count), len(centroids)), np.tile(np.arange(len(centroids)), count)
    so_far = np.zeros(len(row), np.int64)
    start, end = 0, min(COARSE, width)
    while start < width:
        so_far += _squares(coefficients[row, start:end] - centroids[centroid, start:end])
        if not start:
            leader = so_far.reshape(count, -1).argmin(1)
            reached = _squares(coefficients - centroids[leader])
        left = so_far <= reached[row]
        row, centroid, so_far = row[left], centroid[left], so_far[left]
        start, end = end, 2 * end
    order = np.lexsort((centroid, so_far, row))
    first = order[np.unique(row[order], return_index=True)[1]]
    return centroid[first], so_far[first]


def _assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of a batch with their coefficients, clusters and squared distances."""
    for at in range(0, len(batch), size := BLOCK // len(centroids) + 1):
        part = batch.slice(at, size)
        own = part["coefficients"].flatten().to_numpy().reshape(len(part), -1)
        cluster, squares = nearest(own, centroids)
        yield part, own, cluster, squares // own.shape[1]


def _moved(placed: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid as the mean of its vectors, rounded down; one without vectors stays."""
    known = transform(np.array(centroids))
    clusters, width = known.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((clusters, width + 1), np.int64)
        for batch in batches:
            for _, own, cluster, _ in _assigned(batch, known):
                for i in np.unique(cluster):
                    mine = own[cluster == i]
                    sums[i] += [*mine.sum(0), len(mine)]
        cluster, place = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cluster, place, sums[cluster, place])], names=["cluster", "place", "total"])

    totals = (
        placed.select("coefficients")
        .mapInArrow(add_up, "cluster long, place long, total long")
        .groupBy("cluster", "place")
        .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    )
    sums = [[0] * (width + 1) for _ in centroids]
    for row in totals.collect():
        sums[row["cluster"]][row["place"]] = int(row["total"])
    back = _signs(width).T.tolist()
    return [
        [sum(s * x for s, x in zip(signs, own, strict=True)) // (width * count) for signs in back] if count else old
        for old, (*own, count) in zip(centroids, sums, strict=True)
    ]


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3
) -> tuple[DataFrame, list[list[int]]]:
    """Cluster rows of ``vectors`` (vec_id, embedding), components times ``scale`` rounded down to whole numbers.

    Starts from the vectors with the least hashes of seed and vec_id and moves
    the centroids ``rounds`` times.  Returns (vec_id, cluster, distance
    squared) and the centroids.  Vectors that are null, of another width or
    with a null or non-finite component are left out; equal rows are rows of
    their own, and other columns are ignored.  Without a vector there is no
    centroid.  A component whose whole number is beyond 2 ** 24 is an error.
    """
    shared_folder(vectors.sparkSession)
    usable = F.expr(f"size(embedding) = {width} and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = np.floor(scale * batch["embedding"].flatten().to_numpy().reshape(-1, width))
            if np.abs(whole).max(initial=0) > LARGEST:
                raise ValueError(f"components beyond {LARGEST / scale} can't be compared in 64 bits")
            own = pa.ListArray.from_arrays(np.arange(len(whole) + 1, dtype=np.int32) * width, transform(whole).ravel())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], own], names=["vec_id", "coefficients"])

    rows = vectors.where(usable).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    placed = rows.mapInArrow(place, "vec_id long, coefficients array<long>").checkpoint()
    by_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = placed.orderBy(F.asc_nulls_last(by_hash), "coefficients").limit(clusters).collect()
    centroids = [(np.array(r["coefficients"]) @ _signs(width) // width).tolist() for r in first]
    for _ in range(rounds if centroids else 0):
        before, centroids = centroids, _moved(placed, centroids)
        if centroids == before:
            break  # further rounds would change nothing
    known = transform(np.array(centroids).reshape(-1, width))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, cluster, distance in _assigned(batch, known):
                yield pa.RecordBatch.from_arrays([part["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return placed.mapInArrow(assign, "vec_id long, cluster int, distance long"), centroids


def centroid_digest(centroid: list[int]) -> str:
    """The SHA-256 of a centroid's components, joined by commas."""
    return hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
