"""Centroid clustering against plain rounds over whole-number vectors."""

import hashlib
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import centroids


def slow_clusters(vectors, starts, rounds):
    """Plain rounds with Python's whole numbers."""
    def nearest(vector):
        far = [sum((a - b) ** 2 for a, b in zip(vector, c)) for c in centres]
        return far.index(min(far)), min(far)

    centres = list(starts)
    for _ in range(rounds):
        found = [nearest(v)[0] for v in vectors]
        for k in range(len(centres)):
            own = [v for v, cluster in zip(vectors, found) if cluster == k]
            if own:
                centres[k] = [sum(column) // len(own) for column in zip(*own)]
    return [nearest(v) for v in vectors], centres


def check_embeddings(rows, got):
    kept = {i: [math.floor(256 * x) for x in v] for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    found, centres = slow_clusters(list(kept.values()), [kept[i] for i in order[:40]], 5)
    spread = {k: sum(d for cluster, d in found if cluster == k) for k, _ in found}
    expected = {i: (k, d, spread[k], sum(spread.values()),
                    hashlib.sha256(",".join(map(str, centres[k])).encode()).hexdigest())
                for i, (k, d) in zip(kept, found)}
    assert len(got) == len(expected)
    assert {r[0]: tuple(r[1:]) for r in got} == expected


def test_shared_embeddings(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).select(
        "vec_id", "embedding").collect()
    check_embeddings([tuple(r) for r in rows], centroids.embedding_clusters(spark, sf001).collect())


def test_odd_embeddings(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = [(i, (rng.standard_normal(64) + i % 3).tolist()) for i in range(70)]
    rows += [(100, None), (101, []), (102, [1.0] * 63), (103, [math.nan] + [1.0] * 63),
             (104, [math.inf] + [1.0] * 63), (105, [None] + [1.0] * 63), (106, [0.0] * 64)]
    rows += [(200 + i, rows[0][1]) for i in range(5)]
    df = spark.createDataFrame([(*r, 7) for r in rows],
                               "vec_id bigint, embedding array<double>, cluster int")
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    check_embeddings(rows, centroids.embedding_clusters(spark, str(tmp_path)).collect())
    df.limit(0).write.parquet(str(tmp_path / "none/embeddings.parquet"))
    assert centroids.embedding_clusters(spark, str(tmp_path / "none")).collect() == []


@pytest.mark.parametrize("bits", [1, 4, 8])
def test_codes_change_no_result(spark, bits):
    rng = np.random.default_rng(bits)
    values = np.concatenate([rng.integers(-9, 10, (150, 3)), rng.integers(-2**26, 2**26, (20, 3)),
                             np.full((5, 3), 4)])
    rows = [(i, v) for i, v in enumerate(values.tolist())]
    df = spark.createDataFrame(rows, "vec_id int, vector array<bigint>").repartition(3)
    found, centres = centroids.cluster_vectors(df, 3, 12, 3, F.col("vec_id"), bits=bits)
    expected, final = slow_clusters(values.tolist(), values[:12].tolist(), 3)
    assert centres.tolist() == final
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == dict(enumerate(expected))


def test_most_clear_cases_are_settled_by_codes():
    rng = np.random.default_rng(1)
    centres = rng.integers(-500, 500, (10, 16))
    vectors = np.repeat(centres, 50, axis=0) + rng.integers(-20, 21, (500, 16))
    cells = centroids.Cells.fit(vectors.mean(0), vectors.std(0), vectors.min(0), vectors.max(0))
    possible = centroids.Nearest(cells, centres).candidates(cells.codes(vectors))
    assert possible[np.arange(500), np.repeat(np.arange(10), 50)].all()
    assert (possible.sum(axis=1) == 1).mean() > 0.99
