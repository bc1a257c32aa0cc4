"""Near duplicates among embeddings with a forest of random-projection trees.

Each tree splits the vectors again and again by their projection on a random
direction.  Vectors near a split go to both sides, so that close pairs are
seldom parted, and several trees together leave few pairs unseen.  Vectors
are compared in full only within the leaves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import apart, connected_components, map_batches, store
from eventide.sources.tables import read_table

MIN_COSINE = 0.9
TREES, LEAF_ROWS = 12, 256
# Vectors that the split points are fitted on at most, chosen by a hash.
FIT_ROWS = 20_000
# Half the width of the band around a split that goes to both sides, as a
# share of the usual projected distance of two vectors that just count as close.
SPILL = 0.3
# Rows of a leaf compared at once; larger leaves are compared block by block.
BLOCK_ROWS = 2048


@dataclass(frozen=True)
class Forest:
    """Directions per tree and level, and split points per tree and node.

    Nodes are numbered as in a heap, from 1.  Nodes below the fitted ones
    split where the level's projections have their median.
    """
    directions: np.ndarray  # trees, levels, dimensions
    splits: np.ndarray      # trees, fitted nodes
    medians: np.ndarray     # trees, levels
    margin: float

    def leaves(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaf ids, a pair for every leaf that a row is in."""
        rows_out, leaves_out = [], []
        for tree, (ways, splits, medians) in enumerate(
                zip(self.directions, self.splits, self.medians)):
            along = units @ ways.T
            rows, nodes = np.arange(len(units)), np.ones(len(units), np.int64)
            for level in range(len(ways)):
                fitted = nodes < len(splits)
                at = along[rows, level] - np.where(
                    fitted, splits[np.where(fitted, nodes, 0)], medians[level])
                left, right = at <= self.margin, at > -self.margin
                rows = np.concatenate([rows[left], rows[right]])
                nodes = np.concatenate([nodes[left] * 2, nodes[right] * 2 + 1])
            rows_out.append(rows)
            leaves_out.append(nodes + (np.int64(tree) << 48))
        return np.concatenate(rows_out), np.concatenate(leaves_out)


def fit_forest(sample: np.ndarray, count: int, min_cosine: float = MIN_COSINE,
               trees: int = TREES, leaf_rows: int = LEAF_ROWS, seed: int = 11) -> Forest:
    """Fit trees for ``count`` vectors to a sample of unit vectors."""
    size = sample.shape[1]
    levels = max(0, math.ceil(math.log2(max(count, 1) / leaf_rows)))
    rng = np.random.default_rng((seed, size))
    ways = rng.standard_normal((trees, levels, size))
    ways /= np.linalg.norm(ways, axis=2, keepdims=True)
    fitted = min(levels, max(0, int(math.log2(max(len(sample), 1) / 16)))) if levels else 0
    splits, medians = np.zeros((trees, 1 << fitted)), np.zeros((trees, levels))
    for tree in range(trees):
        along = sample @ ways[tree].T
        medians[tree] = np.median(along, axis=0) if len(sample) else 0
        nodes = np.ones(len(sample), np.int64)
        for level in range(fitted):
            for node in range(1 << level, 2 << level):
                here = along[nodes == node, level]
                # A random rank near the middle makes the trees differ more.
                splits[tree, node] = (np.quantile(here, rng.uniform(0.4, 0.6)) if len(here)
                                      else medians[tree, level])
            nodes = nodes * 2 + (along[:, level] > splits[tree, nodes])
    margin = SPILL * math.sqrt(2 - 2 * min_cosine) / math.sqrt(size)
    return Forest(ways, splits, medians, margin)


def _units(vectors: list) -> np.ndarray:
    matrix = np.array(vectors, np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compare(ids: np.ndarray, copies: np.ndarray, blocks: np.ndarray, units: np.ndarray,
            leaves: list[np.ndarray], leaf: int, min_cosine: float) -> pd.DataFrame:
    """Count links within a leaf and join linked rows to the smallest id they reach.

    Rows of two blocks are compared across the blocks only.  A pair that also
    shares an earlier leaf was counted there, so each pair counts once.
    """
    close = units @ units.T >= min_cosine
    np.fill_diagonal(close, False)
    if blocks.min() != blocks.max():
        close &= blocks[:, None] != blocks[None, :]
    some = np.flatnonzero(close.any(axis=1))
    close = close[np.ix_(some, some)]
    earlier = [own[own < leaf] for own in (leaves[i] for i in some)]
    known, numbers = np.unique(np.concatenate([*earlier, np.zeros(0, np.int64)]),
                               return_inverse=True)
    member = np.zeros((len(some), len(known)), np.float32)
    member[np.repeat(np.arange(len(some)), list(map(len, earlier))), numbers] = 1
    counted = close & (member @ member.T == 0)
    links = counted @ copies[some]
    label = ids[some]
    while len(label):
        least = np.minimum(label, np.where(close, label[None, :], np.iinfo(np.int64).max).min(1))
        if (least == label).all():
            break
        label = least
    return pd.DataFrame({"rep": ids[some], "links": links, "root": label})


def linked_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, trees: int = TREES,
                   leaf_rows: int = LEAF_ROWS, id_col: str = "vec_id",
                   vector_col: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least ``min_cosine``, in double precision.

    Returns ``vec_id, n_links, component_id, kept`` per input row.  Every link
    reported is exact; the forest finds nearly all pairs, not provably all.
    Vectors that are null, empty or zero, or hold a null or non-finite number,
    link with nothing; nor do vectors of different lengths.

    Equal vectors are merged first and count as links of each other.  Leaves
    give out counts and one row per linked vector, never pairs.
    """
    value = F.col("embedding")
    sound = (F.coalesce(F.size(value) > 0, F.lit(False))
             & ~F.coalesce(F.exists(value, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)),
                           F.lit(True))
             & F.coalesce(F.exists(value, lambda x: x != 0), F.lit(False)))
    rows = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"),
                          F.col(vector_col).alias("embedding")).withColumn("sound", sound)
    merged = store(rows.where("sound").groupBy("embedding").agg(
        F.min("vec_id").alias("rep"), F.count(F.lit(1)).alias("copies")).where("rep IS NOT NULL"),
        "vectors")
    sizes = merged.groupBy(F.size("embedding").alias("size")).agg(
        F.count(F.lit(1)).alias("n")).collect()
    forests = {}
    for size, count in sizes:
        own = merged.where(F.size("embedding") == size)
        share = min(1.0, FIT_ROWS / count)
        sample = own.where(F.pmod(F.xxhash64("rep"), F.lit(1_000_000)) < int(1_000_000 * share))
        table = sample.select("embedding").toArrow().column(0).to_pylist()
        forests[size] = fit_forest(_units(table) if table else np.zeros((0, size)), count,
                                   min_cosine, trees, leaf_rows)
    shared = vectors.sparkSession.sparkContext.broadcast(forests)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column(0)])
            for size in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == size))
                row, leaf = shared.value[size].leaves(_units(part.column(0).to_pylist()))
                leaf += np.int64(size) << 54 if size < 512 else 0
                order = np.lexsort((leaf, row))
                row, leaf = row[order], leaf[order]
                ends = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(ends, leaf)],
                    ["embedding", "rep", "copies", "leaves"])

    kind = merged.schema["embedding"].dataType.simpleString()
    routed = store(map_batches(merged.select("embedding", "rep", "copies"), spread,
                               f"embedding {kind}, rep bigint, copies bigint, leaves array<bigint>"),
                   "leaves")
    crowds = routed.select(F.explode("leaves").alias("leaf")).groupBy("leaf").agg(
        F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "leaf", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    members = routed.select("*", F.explode("leaves").alias("leaf")).join(
        apart(crowds), "leaf").withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")))
    paired = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def within(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, part in group.groupby(group["embedding"].map(len)):
            found.append(compare(part["rep"].to_numpy(), part["copies"].to_numpy(),
                                 part["block"].to_numpy(), _units(list(part["embedding"])),
                                 list(part["leaves"]), key[0], min_cosine))
        return pd.concat(found)

    links = store(paired.groupBy("leaf", F.least("block", "other").alias("low"),
                                 F.greatest("block", "other").alias("high")).applyInPandas(
        within, "rep bigint, links bigint, root bigint"), "links")
    counts = links.groupBy("rep").agg(F.sum("links").alias("links"))
    found = connected_components(links, "rep", "root")
    facts = merged.join(counts, "rep", "left").join(
        found.withColumnRenamed("node", "rep"), "rep", "left").select(
        "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"))
    linked = rows.where("sound").join(apart(facts), "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
    alone = rows.where("NOT sound").select("vec_id", F.lit(0).cast("bigint").alias("n_links"),
                                           F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector with its number of links at cosine 0.9 and its group."""
    return linked_vectors(read_table(spark, data_dir, "embeddings"))
