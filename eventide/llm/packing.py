"""Packing documents into training sequences with little padding.

Document lengths are whole numbers up to the sequence length, so the packing
problem is fully described by how many pieces have each length: a histogram
of bounded size, whatever the corpus.  The driver packs the histogram;
executors then look up each piece's place from its length and its number
among the pieces of that length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.bpe import encoding, read_vocabulary
from eventide.llm.tables import map_batches, store
from eventide.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0


def token_pieces(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text",
                 with_ids: bool = False) -> DataFrame:
    """Tokenize whole texts, end each with id 0 and cut those longer than ``size``.

    All pieces of a cut document but the first are full.  Returns ``doc_id,
    piece, start, length, ids_crc32`` (and the token ``ids`` if asked for),
    with ``task`` and ``nth``: the piece's number among the task's pieces of
    the same length.  Null texts count as empty: one piece with the end id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(shared.value)
        task, seen = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows, places = defaultdict(list), []
            for place, text in enumerate(batch.column(1)):
                ids = np.append(tokenizer.encode(text.as_py() or ""), END_OF_TEXT).astype("<u4")
                first = (len(ids) - 1) % size + 1
                for piece, stop in enumerate(range(first, len(ids) + 1, size)):
                    start = max(0, stop - size) if piece else 0
                    part = ids[start:stop]
                    places.append(place)
                    rows["piece"].append(piece)
                    rows["start"].append(start)
                    rows["length"].append(len(part))
                    rows["ids_crc32"].append(zlib.crc32(part.tobytes()))
                    rows["nth"].append(seen[len(part)])
                    seen[len(part)] += 1
                    if with_ids:
                        rows["ids"].append(part.astype(np.int32))
            kinds = {"piece": pa.int32(), "ids": pa.list_(pa.int32())}
            columns = {"doc_id": batch.column(0).take(pa.array(places, pa.int64())),
                       "task": pa.array([task] * len(places), pa.int32())}
            columns |= {name: pa.array(rows[name], kinds.get(name, pa.int64()))
                        for name in ("piece", "start", "length", "ids_crc32", "nth",
                                     *(["ids"] if with_ids else []))}
            yield pa.RecordBatch.from_pydict(columns)

    return map_batches(
        docs.select(F.col(id_col), F.col(text_col).cast("string")), run,
        f"doc_id {id_type}, task int, piece int, start bigint, length bigint, "
        "ids_crc32 bigint, nth bigint" + (", ids array<int>" if with_ids else ""))


class _Plan:
    """Places for counted lengths: runs of pieces of one length in runs of sequences."""

    def __init__(self, counts: dict[int, int], size: int):
        self.left = {n: c for n, c in counts.items() if c}
        self.size, self.sequences = size, 0
        self.used = Counter()
        self.runs: list[tuple[int, int, int, int, int]] = []

    def put(self, length: int, count: int, sequence: int, offset: int) -> None:
        """Place the next ``count`` pieces of a length in as many consecutive sequences."""
        self.runs.append((length, self.used[length], count, sequence, offset))
        self.used[length] += count
        self.left[length] -= count
        if not self.left[length]:
            del self.left[length]

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count


def _best_pair(lengths: list[int], counts: dict[int, int], room: int) -> int:
    """The largest total of two pieces that fit in ``room`` together, or 0."""
    best, low, high = 0, 0, bisect_left(lengths, room + 1) - 1
    while low <= high:
        total = lengths[low] + lengths[high]
        if total > room or (low == high and counts[lengths[low]] < 2):
            high -= 1
        else:
            best = max(best, total)
            low += 1
    return best


def _reduce(plan: _Plan) -> None:
    """Fix sequences that some best packing has: Martello and Toth's dominance rule.

    For a piece, let k be the largest other piece that still fits.  The pair
    beats every other way to fill the sequence if it fills it exactly, if no
    two others fit, or if no three others fit and no two that fit exceed k:
    whatever a best packing puts there can be exchanged for k.  Passes repeat
    until nothing more is fixed, since each fixed pair shrinks the rest.
    """
    changed = True
    while changed:
        changed = False
        for length in sorted(plan.left, reverse=True):
            while plan.left.get(length):
                rest = dict(plan.left)
                rest[length] -= 1
                lengths = sorted(n for n, c in rest.items() if c)
                room = plan.size - length
                fits = bisect_left(lengths, room + 1)
                if not fits:
                    count = plan.left[length]
                    plan.put(length, count, plan.open(count), 0)
                    changed = True
                    break
                other = lengths[fits - 1]
                least = [n for n in lengths[:3] for _ in range(min(3, rest[n]))][:3]
                if not (other == room or sum(least[:2]) > room or len(least) < 2
                        or ((len(least) < 3 or sum(least) > room)
                            and _best_pair(lengths, rest, room) <= other)):
                    break
                count = (plan.left[length] // 2 if other == length
                         else min(plan.left[length], plan.left[other]))
                first = plan.open(count)
                plan.put(length, count, first, 0)
                plan.put(other, count, first, length)
                changed = True


def _best_fit(plan: _Plan) -> None:
    """Put what is left, longest first, where the least room remains."""
    rooms: list[int] = []
    bins: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def add(room: int, first: int, count: int) -> None:
        if not bins[room]:
            insort(rooms, room)
        bins[room].append((first, count))

    for length in sorted(plan.left, reverse=True):
        while left := plan.left.get(length, 0):
            at = bisect_left(rooms, length)
            if at == len(rooms):
                count = -(-left // (plan.size // length))
                first = plan.open(count)
                plan.put(length, count, first, 0)
                add(plan.size - length, first, count)
                continue
            room = rooms[at]
            first, there = bins[room].pop()
            if not bins[room]:
                rooms.pop(at)
            count = min(there, left)
            if there > count:
                add(room, first + count, there - count)
            plan.put(length, count, first, plan.size - room)
            add(room - length, first, count)


def plan_lengths(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Pack ``counts[length]`` pieces of each length into sequences of ``size``.

    Returns runs: pieces number ``lo`` onward of a ``length`` lie at
    ``offset`` of consecutive sequences from ``sequence``.
    """
    if any(not 0 < n <= size for n in counts):
        raise ValueError(f"lengths must lie between 1 and {size}")
    plan = _Plan(counts, size)
    _reduce(plan)
    _best_fit(plan)
    return pd.DataFrame([(n, lo, s, o) for n, lo, _, s, o in plan.runs],
                        columns=["length", "lo", "sequence", "offset"]).sort_values(
                            ["length", "lo"], ignore_index=True)


def pack(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS,
         id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Pack whole documents into as few sequences of ``size`` tokens as best-fit finds.

    Returns the pieces of :func:`token_pieces` with ``sequence_id`` and the
    ``offset`` in that sequence; sequences have no gaps.  Repeated rows are
    packed as often as they occur, and no rows give no rows.
    """
    spark = docs.sparkSession
    pieces = store(token_pieces(docs, vocabulary, size, id_col, text_col, with_ids), "pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    # One row per possible length: at most ``size`` rows.
    counts = {r["length"]: r["n"] for r in
              by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_lengths(counts, size)
    # Runs sort by length, then by number; one key orders both.
    top = max(counts.values(), default=0) + 1
    shared = spark.sparkContext.broadcast(
        ((plan["length"] * top + plan["lo"]).to_numpy(np.int64),
         *(plan[c].to_numpy(np.int64) for c in ("lo", "sequence", "offset"))))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        keys, lo, sequence, offset = shared.value
        run = np.searchsorted(keys, length.to_numpy() * top + number.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": sequence[run] + number.to_numpy() - lo[run],
                             "offset": offset[run]})

    before = Window.partitionBy("length").orderBy("task").rowsBetween(
        Window.unboundedPreceding, -1)
    firsts = by_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0))
                            .alias("earlier"))
    placed = pieces.join(firsts, ["task", "length"]).withColumn(
        "place", place("length", F.col("nth") + F.col("earlier")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         "place.sequence_id", "place.offset", *(["ids"] if with_ids else []))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2048 tokens."""
    return pack(read_table(spark, data_dir, "documents"), read_vocabulary())
