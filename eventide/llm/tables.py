"""Helpers shared by the operators: stored intermediates, even joins, components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.session import checkpoint_location, ship_package


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` for functions of this package, which it makes known to the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage without tying rows to an executor: a lost executor
    costs only its running tasks.  The folder stays until the shared folder
    is cleaned, since the returned DataFrame reads it lazily.
    """
    path = checkpoint_location(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def apart(df: DataFrame) -> DataFrame:
    """Deal an aggregate's rows out anew before a join on its grouping keys.

    The aggregate is already partitioned by those keys, so the join would
    reuse its exchange, and adaptive execution can only split a hot key when
    both sides of the join have an exchange of their own.
    """
    return df.hint("rebalance")


def text_mark(text: Column) -> Column:
    """A hash that tells rows with the same id apart; null counts as empty."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def packed_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Whole rows as ``row``, with ``row_id`` and ``row_mark``, so that no names clash."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(id_col).alias("row_id"), text_mark(F.col(text_col)).alias("row_mark"))


def same_row(found: DataFrame) -> Column:
    """Joins packed rows to a table of their ``doc_id`` and ``mark``."""
    return F.col("row_id").eqNullSafe(found["doc_id"]) & (F.col("row_mark") == found["mark"])


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label every node of an undirected graph with the smallest node it reaches.

    ``links`` has a pair of bigint nodes per row, in any direction and
    repeated or not; pairs with a null or of a node with itself are ignored.
    Returns ``node, component`` for the nodes that have a link.

    Alternating large-star and small-star steps turn each component into a
    star around its smallest node in a number of rounds that grows with the
    logarithm of the graph.  Every round is a partial aggregation and a join,
    and is stored, so no component is ever gathered in one place.
    """
    a, b = F.col(left), F.col(right)
    edges = store(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                  .distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")),
                          F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select(F.col("v"), F.col("v")).distinct())
        seen = state
        edges = store(_small_star(_large_star(edges)), "stars")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select("v", "u"))
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(apart(least), "u").select(
        F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(apart(least), "u").where("v != m").select(
        F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v"))).distinct()
