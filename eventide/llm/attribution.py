"""Token counts per section of a text, from one encoding of the whole text.

Encoding sections one by one would cut tokens at their borders and count too
many.  Here a whole document is encoded once, and the character span of each
token is joined to the spans of the sections.  A token that crosses a border
belongs to the section with most of its characters, or to the earlier one if
they have equally many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.bpe import encoding, read_vocabulary
from eventide.llm.tables import map_batches
from eventide.sources.tables import read_table


def line_starts(text: str) -> np.ndarray:
    """Sections that are lines: each starts after a line break, which ends the one before."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.flatnonzero(points[:-1] == 10) + 1
    return np.concatenate([[0], starts]).astype(np.int64)


def token_spans(text: str, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character of each token, and the one after its last.

    ``sizes`` has each id's bytes.  A character that several tokens share
    counts for the token with its first byte; the others may span nothing.
    """
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    edges = characters[np.concatenate([[0], np.cumsum(sizes[ids])])]
    return edges[:-1], edges[1:]


def attribute(starts: np.ndarray, first: np.ndarray, last: np.ndarray, length: int) -> np.ndarray:
    """Tokens per section, by the rule of this module."""
    ends = np.append(starts[1:], length)
    low = np.searchsorted(starts, first, "right") - 1
    high = np.maximum(np.searchsorted(starts, last, "left") - 1, low)
    owner = low.copy()
    for token in np.flatnonzero(high > low):
        own = np.arange(low[token], high[token] + 1)
        shares = np.minimum(ends[own], last[token]) - np.maximum(starts[own], first[token])
        owner[token] = own[np.argmax(shares)]
    return np.bincount(owner, minlength=len(starts))


def section_tokens(docs: DataFrame, vocabulary: str, sections=line_starts, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Tokens of each section: ``doc_id, section, start, length, n_tokens``.

    ``sections`` gives a text's section starts in characters, from 0 on.  The
    counts of a document add up to the tokens of its whole text.  An empty or
    null text has one empty section without tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(shared.value)
        for batch in batches:
            places, columns = [], [[], [], [], []]
            for place, value in enumerate(batch.column(1)):
                text = value.as_py() or ""
                starts = sections(text)
                spans = token_spans(text, tokenizer.encode(text), tokenizer.sizes)
                counts = attribute(starts, *spans, len(text))
                places.append(np.full(len(starts), place))
                for column, values in zip(columns, (np.arange(len(starts)), starts, np.diff(
                        starts, append=len(text)), counts)):
                    column.append(values)
            if places:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(places))),
                     *[pa.array(np.concatenate(c).astype(np.int64)) for c in columns]],
                    ["doc_id", "section", "start", "length", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(F.col(id_col), F.col(text_col).cast("string")), run,
                       f"doc_id {kind}, section bigint, start bigint, length bigint, "
                       "n_tokens bigint")


def document_line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(read_table(spark, data_dir, "documents"), read_vocabulary())
