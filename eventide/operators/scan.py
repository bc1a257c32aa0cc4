"""Keyed prefix scans that stay parallel when one key holds most rows.

A running count or sum per key needs each key's rows in order.  Ordering a
whole key in one window partition puts a hot key (a third of all rows, say)
in one task.  ``keyed_scan`` cuts such keys into chunks that follow the order,
scans each chunk in its own task, and adds to every row the totals of the
key's earlier chunks:

1. ``chunk_bounds``: a fixed share of the rows, chosen by a hash of their key
   and position, is gathered per key and sorted; every few of them are the
   key's bounds.  Chunks so hold about ``chunk_rows`` rows however the rows
   lie in time or over files.  A key of fewer rows has no bounds and stays
   whole.  All keys together have about ``rows / chunk_rows`` bounds, which
   are broadcast.
2. One shuffle on ``(key, chunk)`` feeds a window that computes the running
   values inside each chunk.
3. ``carry``: per chunk of a split key, the totals of the key's earlier
   chunks, from a partial aggregation.  It has one row per bound and one per
   split key, and is broadcast into the window's stage, so the scanned rows
   are not shuffled again.

With ``materialize`` the input is written once to the checkpoint folder
first, so an expensive input (decoding raw messages, say) is computed once
rather than once per branch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import checkpoint_root

# Rows aimed at per chunk of a key.
CHUNK_ROWS = 1 << 21
# Rows gathered per chunk to place its bound: more of them even out the chunks.
SAMPLES = 8
# Steps of the search for a row's chunk, for up to two billion bounds a key.
_STEPS = [1 << i for i in range(30, -1, -1)]

_AGGS = {"count", "sum", "max", "min"}


def chunk_bounds(df: DataFrame, keys: list[str], order: list[str],
                 chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The positions that cut each large key into chunks: ``keys, _bounds``.

    ``_bounds`` is a sorted array of structs of the order columns.  Keys of
    fewer than about ``chunk_rows`` rows are left out.
    """
    share = max(1, chunk_rows // SAMPLES)
    every = chunk_rows // share
    picked = df.where(F.pmod(F.xxhash64(*keys, *order), F.lit(share)) == 0)
    found = picked.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*order))).alias("_found"))
    bounds = F.filter("_found", lambda _, i: (i + 1) % every == 0)
    return found.select(*keys, bounds.alias("_bounds")).where(F.size("_bounds") > 0)


def with_chunks(df: DataFrame, keys: list[str], order: list[str],
                chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Add ``_chunk``, which rises with the order within a key.

    It is the number of the key's bounds up to the row, and null for keys
    that stay whole.
    """
    bounds = chunk_bounds(df, keys, order, chunk_rows)
    bounds = F.broadcast(bounds.select(
        *[F.col(k).alias(f"_bk{i}") for i, k in enumerate(keys)], "_bounds"))
    # Without keys there is one sequence, and its bounds are a single row.
    same_key = [df[k].eqNullSafe(bounds[f"_bk{i}"]) for i, k in enumerate(keys)] or F.lit(True)
    here = F.struct(*order)
    # A binary search: take each step that does not pass the row.
    passed = F.aggregate(
        F.array(*[F.lit(s) for s in _STEPS]), F.lit(0),
        lambda at, step: F.when(F.get("_bounds", at + (step - 1)) <= here, at + step)
        .otherwise(at))
    return df.join(bounds, on=same_key, how="left").select(
        *df.columns, F.when(F.col("_bounds").isNotNull(), passed).alias("_chunk"))


def keyed_scan(df: DataFrame, keys: list[str], order: list[str],
               aggs: dict[str, tuple[str, Column | str | None]],
               chunk_rows: int = CHUNK_ROWS, inclusive: bool = True,
               materialize: bool = False) -> DataFrame:
    """Add running aggregates per key in ``order``.

    ``aggs`` maps an output name to ``(kind, column)`` with kind one of
    count, sum, max, min (count ignores the column).  With ``inclusive`` the
    row itself counts; otherwise only earlier rows do, and an empty prefix
    gives 0 for count and null for the others.  ``order`` must be unique
    within a key for the result to be deterministic.
    """
    for kind, _ in aggs.values():
        if kind not in _AGGS:
            raise ValueError(f"unsupported running aggregate {kind!r}")
    if materialize:
        checkpoint_root(df.sparkSession)
        df = df.checkpoint(eager=True)
    cols = df.columns
    vals = {name: (kind, F.lit(1) if kind == "count" else
                   (F.col(c) if isinstance(c, str) else c))
            for name, (kind, c) in aggs.items()}
    data = with_chunks(df, keys, order, chunk_rows)

    # Running values inside each (key, chunk).
    part = keys + ["_chunk"]
    end = Window.currentRow if inclusive else -1
    frame = Window.partitionBy(*part).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, end)
    local = data.select(*cols, "_chunk", *[
        _window_agg(kind, v, frame).alias(f"_l_{name}") for name, (kind, v) in vals.items()])

    # Totals of earlier chunks of the same key.
    totals = (data.where(F.col("_chunk").isNotNull()).groupBy(*part)
              .agg(*[_group_agg(kind, v).alias(f"_t_{name}") for name, (kind, v) in vals.items()]))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    carry = totals.select(
        *[F.col(k).alias(f"_ck{i}") for i, k in enumerate(part)],
        *[_carry_agg(kind, F.col(f"_t_{name}"), before).alias(f"_c_{name}")
          for name, (kind, _) in vals.items()])
    # The first chunk of a key has nothing before it.
    carry = carry.where(reduce(lambda a, b: a | b,
                               [F.col(f"_c_{n}").isNotNull() for n in vals]))
    carry = F.broadcast(carry)
    jcond = [local[k].eqNullSafe(carry[f"_ck{i}"]) for i, k in enumerate(part)]
    joined = local.join(carry, on=jcond, how="left")
    return joined.select(*cols, *[
        _combine(kind, F.col(f"_c_{name}"), F.col(f"_l_{name}")).alias(name)
        for name, (kind, _) in vals.items()])


def _window_agg(kind: str, v: Column, frame) -> Column:
    if kind == "count":
        return F.count(v).over(frame)
    return getattr(F, kind)(v).over(frame)


def _group_agg(kind: str, v: Column) -> Column:
    return F.count(v) if kind == "count" else getattr(F, kind)(v)


def _carry_agg(kind: str, t: Column, before) -> Column:
    # Earlier chunks' counts and sums add up; maxima and minima combine.
    return (F.sum(t) if kind in ("count", "sum") else getattr(F, kind)(t)).over(before)


def _combine(kind: str, carried: Column, local: Column) -> Column:
    if kind == "count":
        return (F.coalesce(carried, F.lit(0)) + local).cast("bigint")
    if kind == "sum":
        return F.when(carried.isNull(), local).when(local.isNull(), carried).otherwise(
            carried + local)
    pick = F.greatest if kind == "max" else F.least
    return pick(carried, local)
