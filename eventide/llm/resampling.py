"""Importance resampling: draw documents that are distributed like a target set.

Words and runs of words are hashed into buckets.  A bucket's gain compares how
often the target texts and all documents have it, a document's weight is the
mean gain of its features, and weights with random noise added are ranked, so
the documents drawn follow the target without being its nearest copies alone.

The texts of a batch are searched together: they are joined with a separator
that no word contains, one pass of a regular expression finds all words, and
the texts' offsets tell which runs would reach from one text into the next.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import map_batches, store
from eventide.session import ship_package
from eventide.sources.tables import read_table

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SEPARATOR = b"\x00"
BUCKETS, RUN_WORDS = 10_000, 1
MIN_WORDS, DRAWN_PERCENT = 20, 10
# Bytes of text that are joined and searched at once; a longer text is searched alone.
BATCH_BYTES = 1 << 22


def hashed_runs(texts: list[bytes], longest: int = RUN_WORDS, buckets: int = BUCKETS
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all runs of 1 to ``longest`` words of some texts.

    Returns the buckets, text by text, the number of features of each text and
    its number of words.  A-Z count as lower case; a run is hashed with single
    spaces between its words.
    """
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    joined = SEPARATOR.join(texts).lower()
    words, starts = [], []
    for found in WORD.finditer(joined):
        words.append(found[0])
        starts.append(found.start())
    owner = np.searchsorted(offsets, np.array(starts, np.int64), "right") - 1
    known: dict[bytes, int] = {}
    hashed, owners = [], []
    for length in range(1, longest + 1):
        count = max(0, len(words) - length + 1)
        whole = owner[:count] == owner[length - 1:]
        runs = words if length == 1 else [
            b" ".join(words[at:at + length]) if own else b"" for at, own in enumerate(whole.tolist())]
        own = np.empty(count, np.int64)
        for at, run in enumerate(runs):
            bucket = known.get(run)
            if bucket is None:
                bucket = known[run] = zlib.crc32(run) % buckets
            own[at] = bucket
        hashed.append(own[whole])
        owners.append(owner[:count][whole])
    text = np.concatenate(owners)
    order = np.argsort(text, kind="stable")
    return (np.concatenate(hashed)[order], np.bincount(text, minlength=len(texts)),
            np.bincount(owner, minlength=len(texts)))


def features(docs: DataFrame, longest: int = RUN_WORDS, buckets: int = BUCKETS,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features`` and each row's ``buckets``, packed as 32-bit numbers.

    Null texts have no words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).cast(pa.binary())
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
            part = np.cumsum(sizes, dtype=np.int64) // BATCH_BYTES
            borders = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
            for first, end in zip(borders, borders[1:]):
                if first == end:
                    continue
                own = [text or b"" for text in texts.slice(first, end - first).to_pylist()]
                found, counts, words = hashed_runs(own, longest, buckets)
                ends = np.cumsum(counts)
                data = found.astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, end - first), pa.array(words), pa.array(counts),
                     pa.array([data[a:b].tobytes() for a, b in zip(ends - counts, ends)])],
                    ["doc_id", "n_words", "n_features", "buckets"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(F.col(id_col), F.col(text_col).cast("string")), run,
                       f"doc_id {kind}, n_words bigint, n_features bigint, buckets binary")


def bucket_counts(found: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all rows fall in each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            own = np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4")
            total += np.bincount(own, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    out = np.zeros(buckets, np.int64)
    # One row per bucket.
    for row in map_batches(found.select("buckets"), run, "bucket bigint, n bigint").groupBy(
            "bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of how much likelier each bucket is in the target."""
    size = len(source)
    ratio = ((target + 1.0) * (source.sum() + float(size))
             / ((source + 1.0) * (target.sum() + float(size))))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def noise(id_col: Column, salt: str) -> Column:
    """Gumbel noise, in thousandths, from a digest of the id; a null id's is that of ''."""
    named = F.concat(F.lit(f"{salt}:"), F.coalesce(id_col.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """Number all rows from 1 in an order, as ``place``, without one task seeing them all.

    Rows are range-partitioned and sorted; the parts' row counts give each
    part's first number.
    """
    place = F.monotonically_increasing_id()
    spread = store(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.shiftright(place, 33).cast("int").alias("part"),
        place.bitwiseAND((1 << 33) - 1).alias("nth")), "ranked")
    # One row per part.
    counts = sorted(spread.groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect())
    first = np.cumsum([1, *(row["n"] for row in counts)]).tolist()
    offsets = spread.sparkSession.createDataFrame(
        [(row["part"], at) for row, at in zip(counts, first)], "part int, first bigint")
    return spread.join(F.broadcast(offsets), "part").withColumn(
        "place", F.col("first") + F.col("nth")).drop("part", "nth", "first")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT,
             min_words: int = MIN_WORDS, longest: int = RUN_WORDS, buckets: int = BUCKETS,
             salt: str = "2024", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents of at least ``min_words`` words to resemble ``target``.

    Returns one row per input row: ``doc_id, n_features, weight, score`` and
    the ``rank`` among the drawn ones, best first; it is null for the others.
    Equal scores rank by the smaller id.  Rows that repeat an id are ranked one
    by one.  A text without features has weight 0.  No target texts make rare
    words count for more; no documents give no rows.
    """
    ship_package(docs.sparkSession)
    found = store(features(docs, longest, buckets, id_col, text_col), "features")
    aims = features(target.withColumn("_none", F.lit(None).cast("int")), longest, buckets,
                    "_none", text_col)
    gain = docs.sparkSession.sparkContext.broadcast(
        gains(bucket_counts(found, buckets), bucket_counts(aims, buckets)))

    @F.pandas_udf("bigint")
    def weight(packed: pd.Series) -> pd.Series:
        return pd.Series([int(gain.value[np.frombuffer(own, "<u4")].sum()) // (len(own) // 4)
                          if own else 0 for own in packed], dtype="int64")

    scored = found.select("doc_id", "n_features", (F.col("n_words") >= min_words).alias("long"),
                          weight("buckets").alias("weight")).withColumn(
        "score", F.col("weight") + noise(F.col("doc_id"), salt))
    placed = ranked(scored, F.desc("long"), F.desc("score"), F.asc_nulls_last("doc_id"))
    drawn = found.where(F.col("n_words") >= min_words).count() * percent // 100
    return placed.select("doc_id", "n_features", "weight", "score", F.when(
        F.col("long") & (F.col("place") <= drawn), F.col("place")).alias("rank"))


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a tenth of the documents to resemble the benchmark's texts."""
    return resample(read_table(spark, data_dir, "documents"),
                    read_table(spark, data_dir, "benchmark"))
