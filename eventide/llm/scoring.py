"""Scoring whole texts with a language model learned from the same corpus.

Tokens are words, and the end of a text.  One pass over the texts lists the
distinct tokens and byte grams of each block of documents, so that they are
sent and counted once per block, however often they occur there.  A list is cut
into parts by a hash of its items, and each part travels as one packed row.
The mixing model of :mod:`eventide.llm.mixing` keeps a count for every context
of the corpus; distinct grams are dealt out by context and scored where their
contexts are, and the scores go back to the blocks that list the grams.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.mixing import GATES, PREDICTORS, START, Follows, Mixer, grams
from eventide.llm.tables import map_batches, store
from eventide.session import ship_package
from eventide.sources.tables import read_table

# Bytes of text that are scored at once, and for which tokens are listed together.
BLOCK_BYTES, LISTED_BYTES = 1 << 21, 1 << 24
# Texts sent to Python at once; Spark's own 10,000 can take a task's whole memory.
SENT_TEXTS = 500
# Listed tokens or grams, of all blocks together, aimed at per part of the lists.
PART_ITEMS = 1 << 20
# Distinct grams aimed at per part of the model, and those learned or scored at once.
PART_GRAMS, BATCH_GRAMS = 1 << 17, 10_000
# Contexts up to this length have at most 2**24 grams in any corpus.
SHORT = 2
# Weight that a text's own earlier words get in the end, and after how many
# words it has half of that.
OWN_WORDS, OWN_AFTER = 0.2, 100


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _spelled(words: list[bytes]) -> bytes:
    """A text's tokens in bytes: each word ends with a space, the text with a zero."""
    return START * PREDICTORS + b" ".join([*words, b"\0"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """Rows whose last column is a text, in lists of about BLOCK_BYTES."""
    rows, size = [], 0
    for batch in batches:
        for row in zip(*batch.columns):
            rows.append(tuple(value.as_py() for value in row))
            size += 32 + len(rows[-1][-1] or "")
            if size >= BLOCK_BYTES:
                yield rows
                rows, size = [], 0
    if rows:
        yield rows


def _distinct(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A text's distinct grams and how often each occurs."""
    found = grams(text)
    found.sort()
    starts = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])
    counts = np.diff(np.append(starts, len(found)))
    distinct = found[starts]
    real = (distinct & np.uint64(255)) != START[0]
    return distinct[real], counts[real]


def _summed(found: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of several lists, in order, with the sums of their counts."""
    distinct, codes = np.unique(np.concatenate(found), return_inverse=True)
    return distinct, np.bincount(codes, np.concatenate(counts), len(distinct)).astype(np.int64)


def _pack(values: np.ndarray) -> bytes:
    """Numbers in few bytes: those of equal rank stand together, as they are alike."""
    ranks = values.view(np.uint8).reshape(-1, values.itemsize).T
    return zlib.compress(np.ascontiguousarray(ranks), 1)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    ranks = np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(ranks.T).view(kind).ravel()


def _pack_keys(keys: list[bytes] | np.ndarray) -> bytes:
    """Some words, or grams in ascending order."""
    if isinstance(keys, list):
        return zlib.compress(b" ".join(keys), 1)
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(data: bytes, named: bool) -> list[bytes] | np.ndarray:
    if named:
        return zlib.decompress(data).split(b" ")
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _part_of(keys: list[bytes] | np.ndarray, parts: int) -> np.ndarray:
    """The part that each word or gram belongs to."""
    if isinstance(keys, list):
        return np.array([zlib.crc32(word) for word in keys], np.int64) % parts
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % parts


def _listed(docs: DataFrame) -> DataFrame:
    """Documents as numbers of their block's distinct tokens, and what their block has.

    A row is either a document (``tokens`` holds packed 32-bit numbers) or a
    list of all ``size`` distinct words (``named``) or grams of a block, as
    packed ``keys``.  ``counts`` has how often the block's training documents
    have each.  A document's numbers are places in the list of words.
    """
    schema = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), ("trains", pa.bool_()),
                        ("tokens", pa.binary()), ("named", pa.bool_()), ("size", pa.int64()),
                        ("keys", pa.binary()), ("counts", pa.binary())])

    def table(block: int, rows: int, **columns) -> pa.RecordBatch:
        columns["block"] = np.full(rows, block)
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type)
             for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        size, numbers, counts, found, often = 0, {b"": 0}, np.zeros(1, np.int64), [], []

        def lists() -> pa.RecordBatch:
            distinct, sums = _summed(found, often)
            return table(block, 2, named=[True, False], size=[len(numbers), len(distinct)],
                         keys=[_pack_keys(list(numbers)), _pack_keys(distinct)],
                         counts=[_pack(counts), _pack(sums)])

        for rows in _blocks(batches):
            rows.sort(key=lambda row: not row[1])
            texts = [_words(text) for *_, text in rows]
            own = [np.array([numbers.setdefault(w, len(numbers)) for w in words] + [0], np.uint32)
                   for words in texts]
            yield table(block, len(rows), doc_id=[row[0] for row in rows],
                        trains=[row[1] for row in rows],
                        tokens=[zlib.compress(tokens, 1) for tokens in own])
            training = sum(bool(row[1]) for row in rows)
            counts = np.append(counts, np.zeros(len(numbers) - len(counts), np.int64))
            if training:
                counts += np.bincount(np.concatenate(own[:training]), minlength=len(counts))
            size += sum(len(text or "") for *_, text in rows)
            del rows, own
            spelled = [_spelled(words) for words in texts]
            del texts
            for weight, part in ((1, spelled[:training]), (0, spelled[training:])):
                distinct, sums = _distinct(b"".join(part))
                found.append(distinct)
                often.append(sums * weight)
            del spelled, part
            if size >= LISTED_BYTES:
                yield lists()
                block += 1
                size, numbers, counts, found, often = 0, {b"": 0}, np.zeros(1, np.int64), [], []
        if found:
            yield lists()

    return map_batches(docs, run, "block bigint, doc_id bigint, trains boolean, tokens binary, "
                                  "named boolean, size bigint, keys binary, counts binary")


def _in_parts(lists: DataFrame, named: bool) -> tuple[DataFrame, int]:
    """The blocks' lists of words or grams, cut into parts, and the number of parts.

    ``places`` tells where in the block's list the items of a part stand.
    Every part has about PART_ITEMS items of all blocks together.
    """
    lists = lists.where(F.col("named") == named)
    parts = math.ceil((lists.agg(F.sum("size")).first()[0] or 0) / PART_ITEMS) or 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = _unpack_keys(row["keys"], named)
                counts = _unpack(row["counts"], np.int64)
                part = _part_of(keys, parts)
                order = np.argsort(part, kind="stable")
                cuts = np.flatnonzero(np.diff(part[order])) + 1
                out = [(int(part[places[0]]), row["block"], _pack(places.astype(np.uint32)),
                        _pack_keys([keys[i] for i in places] if named else keys[places]),
                        _pack(counts[places])) for places in np.split(order, cuts) if len(places)]
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(column) for column in zip(*out)],
                        names=["part", "block", "places", "keys", "counts"])

    return map_batches(lists.select("block", "keys", "counts"), run,
                       "part bigint, block bigint, places binary, keys binary, "
                       "counts binary"), parts


def _count_words(rows: pa.Table) -> pa.Table:
    """For each block's words of one part: how often all training documents have them.

    The first row has no block, but the part's ``total`` of training tokens
    and how many are ``distinct``.
    """
    lists = [_unpack_keys(data.as_py(), True) for data in rows.column("keys")]
    counts = np.concatenate([_unpack(data.as_py(), np.int64) for data in rows.column("counts")])
    ends = np.cumsum([len(words) for words in lists])
    codes, words = pd.factorize(np.array([w for words in lists for w in words], object))
    sums = np.bincount(codes, counts, len(words)).astype(np.int64)
    values = [_pack(sums[own]) for own in np.split(codes, ends[:-1])]
    return pa.table({
        "own_block": pa.array([None, *rows.column("block").to_pylist()], pa.int64()),
        "named": [True] * (len(values) + 1),
        "places": pa.array([None, *rows.column("places").to_pylist()], pa.binary()),
        "values": pa.array([None, *values], pa.binary()),
        "total": pa.array([int(sums.sum())] + [None] * len(values), pa.int64()),
        "distinct": pa.array([int((sums > 0).sum())] + [None] * len(values), pa.int64())})


def _count_grams(rows: pa.Table) -> pa.Table:
    """The distinct grams of one part with their counts in all training documents."""
    found, counts = _summed([_unpack_keys(data.as_py(), False) for data in rows.column("keys")],
                            [_unpack(data.as_py(), np.int64) for data in rows.column("counts")])
    return pa.table({"gram": found.view(np.int64), "count": counts})


def _send_scores(rows: pa.Table, scores: pa.Table) -> pa.Table:
    """For each block's grams of one part: their scores."""
    known, logs = scores.column("gram").to_numpy(), scores.column("value").to_numpy()
    order = np.argsort(known)
    known, logs = known[order].view(np.uint64), logs[order].astype(np.float32)
    values = [_pack(logs[np.searchsorted(known, _unpack_keys(data.as_py(), False))])
              for data in rows.column("keys")]
    return pa.table({"own_block": rows.column("block"), "named": [False] * len(values),
                     "places": rows.column("places"), "values": pa.array(values, pa.binary())})


def score_grams(counted: DataFrame) -> DataFrame:
    """The mixing model's log10 of each gram's probability: ``gram, value``.

    ``counted`` has distinct grams with their ``count`` in the training texts.
    Grams are dealt out by the last three bytes of their context, so a part
    has all that followed its longer contexts, and there are more parts the
    more grams there are.  Only counts after the last one or two bytes go to
    every task.  Every part learns weights online, and they are averaged.
    """
    spark = counted.sparkSession
    ship_package(spark)
    few = counted.where("count > 0").groupBy(
        F.col("gram").bitwiseAND((1 << 8 * (SHORT + 1)) - 1).alias("gram")).agg(
        F.sum("count").alias("count")).toPandas()
    short = spark.sparkContext.broadcast([
        Follows(few["gram"].to_numpy(np.uint64), few["count"].to_numpy(np.int64), length)
        for length in range(1, SHORT + 1)])
    parts = math.ceil(counted.count() / PART_GRAMS) or 1
    near = F.shiftright("gram", 8).bitwiseAND((1 << 8 * (SHORT + 1)) - 1)
    dealt = counted.withColumn("part", F.pmod(F.xxhash64(near), F.lit(parts))).groupBy("part")

    def slices(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
        found = rows.column("gram").to_numpy().view(np.uint64)
        counts = rows.column("count").to_numpy()
        # Online learning needs frequent and rare grams mixed, and always in the same order.
        order = np.argsort(found * np.uint64(0x9E3779B97F4A7C15))
        found, counts = found[order], counts[order]
        follows = short.value + [Follows(found, counts, length)
                                 for length in range(SHORT + 1, PREDICTORS + 1)]
        for at in range(0, len(found), BATCH_GRAMS):
            some = found[at:at + BATCH_GRAMS]
            yield some, counts[at:at + BATCH_GRAMS], [each.along(some) for each in follows]

    def learn(rows: pa.Table) -> pa.Table:
        mixer, total = Mixer.start(), 0
        for found, counts, seen in slices(rows):
            known = counts > 0
            mixer.learn(found[known], counts[known], [along[:, known] for along in seen])
            total += int(counts.sum())
        numbers = np.concatenate([mixer.weights.ravel() * total, mixer.corrected.ravel(), [total]])
        return pa.table({"place": np.arange(len(numbers)), "value": numbers * (total > 0)})

    sums = dealt.applyInArrow(learn, "place bigint, value double").groupBy("place").agg(
        F.sum("value").alias("value")).toPandas()
    mixer = Mixer.start()
    values = sums.sort_values("place")["value"].to_numpy()
    if len(values) and values[-1]:
        weights = GATES * PREDICTORS
        mixer.weights = values[:weights].reshape(GATES, PREDICTORS) / values[-1]
        mixer.corrected = values[weights:-1].reshape(mixer.corrected.shape)

    def score(rows: pa.Table) -> pa.Table:
        scored = [(found, mixer.log10(found, seen)) for found, _, seen in slices(rows)]
        found, values = map(np.concatenate, zip(*scored))
        return pa.table({"gram": found.view(np.int64), "value": values})

    return dealt.applyInArrow(score, "gram bigint, value double")


def score_block(known: np.ndarray, logs: np.ndarray, texts: list[bytes],
                tokens: list[np.ndarray], sizes: list[np.ndarray]) -> np.ndarray:
    """log10 of each spelled text's probability, from the scores of all ``known`` grams.

    ``sizes`` are the bytes that each token takes in its spelled text.  The
    model's probability of a token is refined by how often the text has had it
    so far.
    """
    data = b"".join(texts)
    codes, found = pd.factorize(grams(data))
    real = (found & np.uint64(255)) != START[0]
    values = np.zeros(len(found))
    values[real] = logs[np.searchsorted(known, found[real])]
    model = np.add.reduceat(values[codes], np.append(0, np.cumsum(np.concatenate(sizes))[:-1]))
    del codes
    lengths = np.array([len(own) for own in tokens])
    tokens = np.concatenate(tokens)
    firsts = np.cumsum(lengths) - lengths
    text = np.repeat(np.arange(len(texts)), lengths)
    before = np.arange(len(tokens)) - firsts[text]
    order = np.lexsort((tokens, text))
    new = np.ones(len(order), bool)
    new[1:] = (tokens[order][1:] != tokens[order][:-1]) | (text[order][1:] != text[order][:-1])
    places = np.arange(len(order))
    seen = np.empty(len(order), np.int64)
    seen[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    own = OWN_WORDS * before / (before + OWN_AFTER)
    refined = np.log10(1 - own) + model
    again = seen > 0
    refined[again] = np.log10(10 ** refined[again] + (own * seen)[again] / before[again])
    return np.add.reduceat(refined, firsts)


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text of ``doc_id, trains, text``, learning from rows that train.

    Returns per row ``doc_id, trains, n_tokens, n_known, train_tokens``, the
    ``base_score`` of a smoothed word model, the mixed model's ``score`` (both
    log10 of the text's probability) and its ``bits_per_byte``.  Null texts
    count as empty: they hold the end of a text alone.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "trains", F.col("text").cast("string"))
    conf, batch_rows = docs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(batch_rows)
    conf.set(batch_rows, SENT_TEXTS)
    try:
        rows = store(_listed(docs), "tokens")
    finally:
        conf.set(batch_rows, before)
    answer = "own_block bigint, named boolean, places binary, values binary"
    words, _ = _in_parts(rows, True)
    words = store(words.groupBy("part").applyInArrow(
        _count_words, f"{answer}, total bigint, distinct bigint"), "vocabulary")
    total, distinct = words.agg(F.coalesce(F.sum("total"), F.lit(0)),
                                F.coalesce(F.sum("distinct"), F.lit(0))).first()
    lists, parts = _in_parts(rows, False)
    counted = store(lists.groupBy("part").applyInArrow(_count_grams, "gram bigint, count bigint"),
                    "grams")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = batch.column("gram").to_numpy().view(np.uint64)
            yield batch.append_column("part", pa.array(_part_of(grams, parts)))

    scored = map_batches(score_grams(counted), place, "gram bigint, value double, part bigint")
    sent = lists.groupBy("part").cogroup(scored.groupBy("part")).applyInArrow(_send_scores, answer)

    def placed(facts: pd.DataFrame, size: int, kind: type) -> np.ndarray:
        out = np.empty(size, kind)
        for places, values in zip(facts["places"], facts["values"]):
            out[_unpack(places, np.uint32)] = _unpack(values, kind)
        return out

    def add_up(rows: pd.DataFrame, facts: pd.DataFrame) -> pd.DataFrame:
        texts = rows[rows["tokens"].notna()]
        keys = {bool(row.named): _unpack_keys(row.keys, row.named)
                for row in rows[rows["tokens"].isna()][["named", "keys"]].itertuples(index=False)}
        named = facts["named"].astype(bool)
        words, known = np.array(keys[True], object), keys[False]
        count = placed(facts[named], len(words), np.int64)
        logs = placed(facts[~named], len(known), np.float32).astype(np.float64)
        del rows, facts, keys
        size = np.array([len(word) for word in words])
        base = np.log10((count + 0.5) / (total + 0.5 * (distinct + 1)))
        out, scores, spelled, tokens, sizes, held = [], [], [], [], [], 0
        for data in texts["tokens"]:
            own = np.frombuffer(zlib.decompress(data), np.uint32)
            length = int(size[own].sum()) + len(own)
            out.append((len(own), int((count[own] > 0).sum()), total, base[own].sum(), length))
            spelled.append(_spelled(words[own[:-1]]))
            tokens.append(own)
            # A space or the end follows each word; what stands before a text adds to its first.
            sizes.append(size[own] + 1)
            sizes[-1][0] += len(START) * PREDICTORS
            held += length
            if held >= BLOCK_BYTES or len(out) == len(texts):
                scores.append(score_block(known, logs, spelled, tokens, sizes))
                spelled, tokens, sizes, held = [], [], [], 0
        sums = pd.DataFrame(out, columns=["n_tokens", "n_known", "train_tokens", "base_score",
                                          "length"])
        sums["score"] = np.concatenate(scores)
        sums["bits_per_byte"] = -sums["score"] * math.log2(10) / sums.pop("length")
        return pd.concat([texts[["doc_id", "trains"]].reset_index(drop=True), sums], axis=1)

    facts = words.where("own_block IS NOT NULL").select("own_block", "named", "places", "values")
    return rows.select("block", "doc_id", "trains", "tokens", "named", "keys").groupBy(
        "block").cogroup(facts.unionByName(sent).groupBy("own_block")).applyInPandas(
        add_up, "doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, "
                "train_tokens bigint, base_score double, score double, bits_per_byte double")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents; the fifth whose id has checksum remainder 1 is held out."""
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")),
                                 F.lit(5)) == 1, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (~held_out).alias("trains"), "text")
    return score_texts(docs).select(
        "doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score", "bits_per_byte")
