"""SentencePiece encoding and decoding with a streaming Viterbi search.

The search finds the pieces with the best total score.  It only remembers
paths into the last few characters, as many as the longest piece has, and
gives out pieces as soon as all remembered paths lead back to one boundary:
what lies before it can no longer change.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import map_batches
from eventide.sources.tables import read_table

SPACE = "▁"
# A character without a piece costs this much more than the worst piece.
BYTE_PENALTY = 10.0
# Words whose pieces a task remembers.
REMEMBERED = 500_000
# Before the first of some spaces.
_WORD_START = re.compile(f"(?<=[^{SPACE}])(?={SPACE})")


def read_model(path: str | None = None) -> bytes:
    """A SentencePiece model file from the driver's disk, for broadcasting.

    The default is ``piece_bpe_32k.model`` in the folder named by the
    environment variable TOKENIZER_DIR.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"),
              "rb") as file:
        return file.read()


class Pieces:
    """Encoder and decoder for the pieces and scores of one model with byte pieces."""

    def __init__(self, model: bytes):
        own = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.text = [own.id_to_piece(i) for i in range(own.get_piece_size())]
        self.byte = {int(self.text[i][3:5], 16): i for i in range(len(self.text)) if own.is_byte(i)}
        if len(self.byte) < 256:
            raise ValueError("the model has no pieces for single bytes")
        usual = [i for i in range(len(self.text))
                 if not (own.is_byte(i) or own.is_control(i) or own.is_unknown(i))]
        self.id = {self.text[i]: i for i in usual}
        self.score = {self.text[i]: own.get_score(i) for i in usual}
        # Every ending of a piece: its score if it is a piece itself, else None.
        self.tails = {piece[at:]: None for piece in self.score for at in range(len(piece))}
        self.tails |= {piece: score or -1e-9 for piece, score in self.score.items()}
        self.longest = max(map(len, self.score))
        self.least = min(self.score.values()) - BYTE_PENALTY
        self.raw = {i: bytes([b]) for b, i in self.byte.items()}
        self.raw |= {i: self.text[i].replace(SPACE, " ").encode() for i in usual}
        # No piece has a space after another character, so every path has a
        # boundary before such a space and words can be searched one by one.
        self.by_word = not any(SPACE in p.lstrip(SPACE) for p in self.score)
        self.known: dict[str, tuple[int, ...]] = {}

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Ids of the best pieces, given out while characters still arrive."""
        tails, worst, longest, given = self.tails, self.least, self.longest, 0
        held = ""                     # characters since the last common boundary
        best, back = [0.0], [-1]      # score and last boundary of the best path to each end
        for end, character in enumerate(characters, 1):
            end -= given
            held += character
            top, origin = best[-1] + worst, end - 1
            for start in range(end - 1, -1, -1):
                score = tails.get(held[start:end], 0)
                if score == 0:        # no piece ends like this
                    break
                if score is not None and best[start] + score > top:
                    top, origin = best[start] + score, start
            best.append(top)
            back.append(origin)
            if end >= 2 * longest:
                common = self._common(back, end)
                if common:
                    yield from self._path(held, back, common)
                    held, given = held[common:], given + common
                    base = best[common]
                    best = [score - base for score in best[common:]]
                    back = [-1] + [place - common for place in back[common + 1:]]
        yield from self._path(held, back, len(held))

    def search(self, word: str) -> list[int]:
        """Ids of the best pieces of a word that fits in the window.

        The same search as :meth:`stream`, which could give out none of them earlier.
        """
        tails, worst, best, back = self.tails.get, self.least, [0.0], [-1]
        for end in range(1, len(word) + 1):
            top, origin = best[-1] + worst, end - 1
            for start in range(end - 1, -1, -1):
                score = tails(word[start:end], 0)
                if score is None:
                    continue
                if not score:         # no piece ends like this
                    break
                score += best[start]
                if score > top:
                    top, origin = score, start
            best.append(top)
            back.append(origin)
        return self._path(word, back, len(word))

    def _common(self, back: list[int], end: int) -> int:
        """The last boundary that all paths to the ends still in reach go through, or 0."""
        live = set(range(end - self.longest + 1, end + 1))
        while len(live) > 1:
            last = max(live)
            live.remove(last)
            live.add(back[last])
        return live.pop()

    def _path(self, held: str, back: list[int], end: int) -> list[int]:
        out: list[int] = []
        while end > 0:
            start = back[end]
            piece = self.id.get(held[start:end])
            if piece is None:
                out += [self.byte[b] for b in reversed(held[start:end].encode(
                    "utf-8", "surrogatepass"))]
            else:
                out.append(piece)
            end = start
        return out[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text.  Spaces become the space character of the pieces;
        where the text itself has that character, it is kept as bytes."""
        out: list[int] = []
        for number, literal in enumerate(text.split(SPACE)):
            if number:
                out += [self.byte[b] for b in SPACE.encode()]
            literal = literal.replace(" ", SPACE)
            for word in _WORD_START.split(literal) if self.by_word else [literal]:
                ids = self.known.get(word)
                if ids is None:
                    ids = tuple(self.search(word) if len(word) < 2 * self.longest
                                else self.stream(word))
                    if len(self.known) < REMEMBERED and len(word) < 40:
                        self.known[word] = ids
                out += ids
        return out

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "surrogatepass")


@lru_cache(maxsize=2)
def pieces(model: bytes) -> Pieces:
    return Pieces(model)


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id``, the ``ids`` of each whole text and whether decoding them gives it back.

    Null texts count as empty and have no ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pieces(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                found = [np.array(own.encode(text), np.int32) for text in texts]
                same = [own.decode(ids.tolist()) == text for ids, text in zip(found, texts)]
                ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(ends, np.concatenate(found)),
                     pa.array(same)], ["doc_id", "ids", "round_trip"])

    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(docs.select(F.col(id_col), F.col(text_col).cast("string")), run,
                       f"doc_id {kind}, ids array<int>, round_trip boolean")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, and check each against its decoded ids."""
    return encode_texts(read_table(spark, data_dir, "documents"), read_model())
