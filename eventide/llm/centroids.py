"""Centroid clustering of vectors with a vector-approximation file.

Beside each vector lies a short code: the number of the cell that each
component falls in.  Tables give, for every cell and centroid, the least and
the greatest that the component can add to the squared distance; their sums
are an interval around each centroid's distance.  A vector's components are
only looked at where the interval of the nearest centroid overlaps others.

Squared distances are measured against that of one common reference point.
This takes the vector's own length out of the intervals, which makes them
much narrower and changes no comparison.

Vectors are whole numbers and so are centroids, so all sums are exact and a
result does not depend on how the rows are divided among tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import map_batches, store
from eventide.sources.tables import read_table

CELL_BITS = 6
# Components are held to this size, so that squared distances fit in a long.
LARGEST = 1 << 26
# Vectors compared at once.
BLOCK_ROWS = 1024

DIMENSIONS, SCALE = 64, 256
CENTROIDS, ROUNDS = 40, 5


@dataclass(frozen=True)
class Cells:
    """The cells of each dimension; one has the values from its ``low`` to its ``high``."""
    low: np.ndarray   # dimensions, cells
    high: np.ndarray  # dimensions, cells

    @classmethod
    def fit(cls, mean: np.ndarray, spread: np.ndarray, least: np.ndarray, most: np.ndarray,
            bits: int = CELL_BITS) -> Cells:
        """Cells that hold about equally many values if these are spread normally."""
        shares = np.arange(1, 1 << bits) / (1 << bits)
        steps = np.array([NormalDist().inv_cdf(share) for share in shares])
        borders = np.floor(mean[:, None] + np.maximum(spread, 1)[:, None] * steps).astype(np.int64)
        borders = np.clip(borders, least[:, None], most[:, None])
        return cls(np.hstack([least[:, None], borders]), np.hstack([borders, most[:, None]]))

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Each component's cell: the first whose ``high`` is not below it."""
        out = np.empty(vectors.shape, np.uint8)
        for i, high in enumerate(self.high):
            out[:, i] = np.searchsorted(high, vectors[:, i])
        return out


class Nearest:
    """Finds the nearest of some centroids, by codes first."""

    def __init__(self, cells: Cells, centroids: np.ndarray):
        self.centroids = centroids
        reference = centroids.sum(axis=0) // len(centroids)
        # What value x of a dimension adds for a centroid c: c² - r² - 2x(c - r).
        fixed = (centroids ** 2 - reference ** 2).T[:, None, :]
        slope = -2 * (centroids - reference).T[:, None, :]
        ends = [fixed + slope * edge[:, :, None] for edge in (cells.low, cells.high)]
        # Dimensions, cells, and for all centroids the least, then the greatest.
        self.bounds = np.concatenate([np.minimum(*ends), np.maximum(*ends)], axis=2)

    def candidates(self, codes: np.ndarray) -> np.ndarray:
        """Which centroids may be the nearest of each code: rows, centroids."""
        total = np.zeros((len(codes), 2 * len(self.centroids)), np.int64)
        for own, table in zip(codes.T, self.bounds):
            total += table[own]
        low, high = np.hsplit(total, 2)
        return low <= high.min(axis=1, keepdims=True)

    def find(self, codes: np.ndarray, vectors: pa.ListArray) -> np.ndarray:
        """Each row's nearest centroid; the smaller number of equally near ones."""
        out = np.empty(len(codes), np.int32)
        for at in range(0, len(codes), BLOCK_ROWS):
            possible = self.candidates(codes[at:at + BLOCK_ROWS])
            found = possible.argmax(axis=1)
            unsettled = np.flatnonzero(possible.sum(axis=1) > 1)
            if len(unsettled):
                own = components(vectors.take(pa.array(at + unsettled)), codes.shape[1])
                row, centroid = np.nonzero(possible[unsettled])
                exact = np.full((len(unsettled), len(self.centroids)), np.iinfo(np.int64).max)
                exact[row, centroid] = squared(own[row], self.centroids[centroid])
                found[unsettled] = exact.argmin(axis=1)
            out[at:at + BLOCK_ROWS] = found
        return out


def components(vectors: pa.ListArray, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, size).astype(np.int64)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(axis=1)


def _measured(vectors: DataFrame, size: int, bits: int) -> Cells | None:
    """Cells fitted to all rows, or None without rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = components(batch.column(0), size)
                yield pa.RecordBatch.from_pydict({
                    "dimension": np.arange(size, dtype=np.int32), "n": np.full(size, len(own)),
                    "total": own.sum(axis=0, dtype=np.float64),
                    "squares": (own.astype(np.float64) ** 2).sum(axis=0),
                    "least": own.min(axis=0), "most": own.max(axis=0)})

    facts = map_batches(vectors.select("vector"), run, "dimension int, n bigint, total double, "
                        "squares double, least bigint, most bigint").groupBy("dimension").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"),
        F.min("least").alias("least"), F.max("most").alias("most")).toPandas()
    if facts.empty:
        return None
    facts = facts.sort_values("dimension")
    mean = (facts["total"] / facts["n"]).to_numpy()
    spread = np.sqrt(np.maximum((facts["squares"] / facts["n"]).to_numpy() - mean ** 2, 0))
    return Cells.fit(mean, spread, facts["least"].to_numpy(), facts["most"].to_numpy(), bits)


def _means(coded: DataFrame, cells: Cells, centroids: np.ndarray) -> np.ndarray:
    """The floored mean of the vectors nearest to each centroid; one without any stays."""
    count, size = centroids.shape
    shared = coded.sparkSession.sparkContext.broadcast((cells, centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest, sums = Nearest(*shared.value), np.zeros((count, size + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                codes = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8)
                cluster = nearest.find(codes.reshape(-1, size), batch.column(0))
                order = np.argsort(cluster, kind="stable")
                own = np.insert(components(batch.column(0), size), size, 1, axis=1)[order]
                used, firsts = np.unique(cluster[order], return_index=True)
                sums[used] += np.add.reduceat(own, firsts, axis=0)
        used = np.flatnonzero(sums[:, size])
        yield pa.RecordBatch.from_pydict({
            "cluster": np.repeat(used, size + 1), "place": np.tile(np.arange(size + 1), len(used)),
            "total": sums[used].ravel()})

    sums = np.zeros((count, size + 1), np.int64)
    for row in map_batches(coded.select("vector", "code"), run,
                           "cluster bigint, place bigint, total bigint").groupBy(
            "cluster", "place").agg(F.sum("total").alias("total")).collect():
        sums[row["cluster"], row["place"]] = row["total"]
    members = sums[:, size:]
    return np.where(members > 0, sums[:, :size] // np.maximum(members, 1), centroids)


def cluster_vectors(vectors: DataFrame, size: int, count: int, rounds: int, order: Column,
                    id_col: str = "vec_id", vector_col: str = "vector",
                    bits: int = CELL_BITS) -> tuple[DataFrame, np.ndarray]:
    """Cluster whole-number vectors of ``size`` components around ``count`` centroids.

    The rows first by ``order``, an expression over the input's columns, are
    the first centroids; rows where it is null are none.  Each of ``rounds``
    rounds moves every centroid to the floored mean of its nearest vectors.

    Returns one row per input row, ``vec_id, cluster, distance`` with the
    squared distance, and the centroids.  Components beyond ±2**26 count as
    that.  Repeated rows count each time; with fewer rows than ``count``, or
    equal ones, some clusters are missing or stay empty.  No row may be null
    or of another size, and no rows give no rows and no centroids.
    """
    held = F.transform(vector_col, lambda x: F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST))
                       .cast("int"))
    rows = vectors.select(F.col(id_col).alias("vec_id"), held.alias("vector"), order.alias("order"))
    kind = rows.schema["vec_id"].dataType.simpleString()
    cells = _measured(rows, size, bits)
    if cells is None:
        return rows.select("vec_id", F.lit(0).alias("cluster"),
                           F.lit(0).cast("bigint").alias("distance")), np.zeros((0, size), np.int64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = cells.codes(components(batch.column(1), size)) if batch.num_rows else ()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([code.tobytes() for code in codes], pa.binary())],
                ["vec_id", "vector", "order", "code"])

    order_kind = rows.schema["order"].dataType.simpleString()
    coded = store(map_batches(rows, encode, f"vec_id {kind}, vector array<int>, "
                              f"order {order_kind}, code binary"), "vectors")
    first = coded.where("order IS NOT NULL").orderBy("order", "vector").limit(count)
    centroids = np.array([row["vector"] for row in first.select("vector").collect()],
                         np.int64).reshape(-1, size)
    if not len(centroids):
        raise ValueError("no row can be a first centroid")
    for _ in range(rounds):
        centroids = _means(coded, cells, centroids)
    shared = vectors.sparkSession.sparkContext.broadcast((cells, centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = Nearest(*shared.value)
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8)
            cluster = nearest.find(codes.reshape(-1, size), batch.column(1))
            distance = squared(components(batch.column(1), size), nearest.centroids[cluster])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(cluster), pa.array(distance)],
                ["vec_id", "cluster", "distance"])

    return map_batches(coded.select("vec_id", "vector", "code"), assign,
                       f"vec_id {kind}, cluster int, distance bigint"), centroids


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` components, all of them finite numbers."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) == size) & ~broken, F.lit(False))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding's cluster, with the spread of its cluster and of all.

    Components are multiplied by 256 and floored.  The first centroids are the
    vectors whose id has the smallest salted digests, so they are the same in
    every run; each cluster's final centroid is given by its digest.
    """
    vectors = read_table(spark, data_dir, "embeddings").where(
        usable(F.col("embedding"), DIMENSIONS)).select("vec_id", F.transform(
            "embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector"))
    salted = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    found, centroids = cluster_vectors(vectors, DIMENSIONS, CENTROIDS, ROUNDS, salted)
    found = store(found, "clusters")
    spreads = {row["cluster"]: row["spread"] for row in
               found.groupBy("cluster").agg(F.sum("distance").alias("spread")).collect()}
    # One row per cluster.
    facts = spark.createDataFrame(
        [(cluster, spread, sum(spreads.values()),
          hashlib.sha256(",".join(map(str, centroids[cluster].tolist())).encode()).hexdigest())
         for cluster, spread in spreads.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
