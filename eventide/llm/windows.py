"""Packing documents in their order into training sequences.

Documents are laid end to end and cut into windows of at most the sequence
length.  A window shorter than that costs its padding, and a cut costs more
the more it tears apart: nothing at the end of a document, little at the end
of a sentence and most within one.  Dynamic programming finds the cheapest
cuts.  The best start of a window is the least of the costs that lie within
reach of its end, which a monotone queue gives in constant time.

Each task packs its rows in blocks, so that memory is bounded and nothing
has to be sent between tasks.
"""

from __future__ import annotations

import zlib
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import map_batches
from eventide.llm.words import read_word_vocabulary, words
from eventide.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
# What cuts cost, in tokens of padding.
SENTENCE_CUT, INNER_CUT = 8, 32
# What a window costs that is short but, at a power of two, needs no padding.
SHORT_WINDOW = 8
# A longer sentence can also be cut after every so many of its tokens.
INNER_STEP = 64
# Tokens packed at once; the last document may exceed it.
BLOCK_TOKENS = 1 << 21


def possible_cuts(ends: np.ndarray, sentences: np.ndarray, size: int = SEQUENCE_TOKENS
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Where a block may be cut, and what a cut there costs.

    ``ends`` are the ends of documents and ``sentences`` those of sentences,
    in tokens from the start of the block.  The last tokens can be cut
    anywhere, so that the block's end needs no padding.
    """
    total = int(ends[-1])
    step = min(INNER_STEP, max(1, size // 4))
    cost = np.full(total + 1, -1, np.int8)
    cost[sentences] = SENTENCE_CUT
    cost[ends] = 0
    natural = np.append(0, np.flatnonzero(cost >= 0))
    for sentence in np.flatnonzero(np.diff(natural) > step):
        cost[natural[sentence] + step:natural[sentence + 1]:step] = INNER_CUT
    tail = cost[max(1, total - size):]
    tail[tail < 0] = INNER_CUT
    places = np.flatnonzero(cost >= 0)
    return places, cost[places]


def choose_cuts(places: np.ndarray, costs: np.ndarray, size: int = SEQUENCE_TOKENS
                ) -> tuple[np.ndarray, int]:
    """The cheapest of the ``places`` to cut at, up to the last one, and their total cost.

    Neighbouring places must not be more than ``size`` apart.
    """
    at = [0, *places.tolist()]
    cut = [0, *costs.tolist()]
    # Starts from which a short window needs no padding, by the window's end.
    exact: dict[int, list[int]] = defaultdict(list)
    every = np.array(at)
    length = 1
    while length < size:
        starts = np.searchsorted(every, every - length)
        for end in np.flatnonzero(every[starts] == every - length).tolist():
            exact[end].append(int(starts[end]))
        length *= 2
    best, back = [0] * len(at), [0] * len(at)
    # Starts within reach, with falling places in the race: the first has the least
    # cost plus position, which is what differs between the starts of one window.
    queue, level = deque([0]), [0] * len(at)
    for end in range(1, len(at)):
        place = at[end]
        while at[queue[0]] < place - size:
            queue.popleft()
        start = queue[0]
        least = level[start] + size - place
        for short in exact.get(end, ()):
            if best[short] + SHORT_WINDOW < least:
                start, least = short, best[short] + SHORT_WINDOW
        back[end], best[end] = start, least + cut[end]
        level[end] = own = best[end] + place
        while queue and level[queue[-1]] >= own:
            queue.pop()
        queue.append(end)
    chosen, end = [], len(at) - 1
    while end:
        chosen.append(at[end])
        end = back[end]
    return np.array(chosen[::-1], np.int64), best[-1]


def pack_in_order(docs: DataFrame, vocabulary: str, size: int = SEQUENCE_TOKENS,
                  id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False,
                  block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Pack whole documents, each ended by id 1, into sequences of ``size`` tokens.

    Returns a row per piece: ``doc_id``, its ``start`` in the document,
    ``length, ids_crc32``, the document's ``doc_tokens``, ``sequence_id`` and
    the ``offset`` there, and the token ``ids`` if asked for.  Pieces of a
    sequence follow one another as the rows of the input do.  Null texts
    count as empty: one piece with the end id.  Repeated rows are packed as
    often as they occur, and no rows give no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = words(shared.value)
        first_sequence = TaskContext.get().partitionId() << 32
        doc_ids, held, tokens = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal first_sequence
            ids = np.concatenate(held)
            ends = np.cumsum([len(own) for own in held])
            sentences = np.flatnonzero(tokenizer.ends_sentence[ids]) + 1
            cuts, _ = choose_cuts(*possible_cuts(ends, sentences, size), size)
            stops = np.union1d(ends, cuts)
            starts = np.append(0, stops[:-1])
            doc, sequence = (np.searchsorted(borders, starts, "right") for borders in (ends, cuts))
            columns = {
                "doc_id": pa.array(doc_ids, docs_type).take(pa.array(doc)),
                "start": starts - np.append(0, ends)[doc], "length": stops - starts,
                "ids_crc32": [zlib.crc32(ids[a:b]) for a, b in zip(starts, stops)],
                "doc_tokens": np.diff(ends, prepend=0)[doc],
                "sequence_id": first_sequence + sequence,
                "offset": starts - np.append(0, cuts)[sequence]}
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    np.append(starts, stops[-1]).astype(np.int32), ids.astype(np.int32))
            first_sequence += len(cuts)
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            docs_type = batch.schema.types[0]
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                doc_ids.append(name)
                held.append(np.append(tokenizer.encode(text.as_py() or b""),
                                      np.array([END_OF_TEXT], "<u4")))
                tokens += len(held[-1])
                if tokens >= block_tokens:
                    yield packed()
                    doc_ids, held, tokens = [], [], 0
        if held:
            yield packed()

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(
        docs.select(F.col(id_col), F.col(text_col).cast("string")), run,
        f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint" + (", ids array<int>" if with_ids else ""))


def windowed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens that keep the documents' order."""
    return pack_in_order(read_table(spark, data_dir, "documents"), read_word_vocabulary())
