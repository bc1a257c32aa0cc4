"""Packing in order: exact ids, gapless sequences, and cuts as cheap as any."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventide.llm import windows
from eventide.llm.words import read_word_vocabulary, words
from tests.llm.rows import SCHEMA, documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def whole_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(st.text(st.one_of(st.sampled_from(" \t\n\x0b\x0c\x1c\x85  ́Aa.'sΣİ1你"),
                         st.characters(codec="utf-8"))))
def test_ids_of_words_are_those_of_the_text(text):
    own = words(read_word_vocabulary())
    assert own.encode(text.encode()).tolist() == whole_ids(own.tokenizer, text)


def check(pieces, rows, tokenizer, size):
    """All ids lie in exactly one piece.  Returns the padding, in tokens, and all tokens."""
    ids = {r[0]: [*whole_ids(tokenizer, r[1]), 1] for r in rows}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    assert by_doc.keys() == ids.keys()
    for doc, parts in by_doc.items():
        at = 0
        for p in sorted(parts, key=lambda p: p["start"]):
            part = np.array(ids[doc][at:at + p["length"]], "<u4")
            assert (p["start"], p["doc_tokens"]) == (at, len(ids[doc]))
            assert p["length"] > 0 and p["ids_crc32"] == zlib.crc32(part.tobytes())
            at += p["length"]
        assert at == len(ids[doc])
    padding = 0
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= size
        padding += 0 if at & (at - 1) == 0 else size - at
    return padding, sum(map(len, ids.values()))


@pytest.mark.parametrize("size,block", [(64, 5000), (2048, 1 << 21)])
def test_small_and_odd_documents(spark, tokenizer, size, block):
    rows = [*documents(), (5000, "Σ <|endoftext|> İ\x00 b.\x1c", None, None, None)]
    df = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", length int").coalesce(2)
    got = windows.pack_in_order(df, read_word_vocabulary(), size, block_tokens=block,
                                with_ids=True).collect()
    padding, total = check(got, rows, tokenizer, size)
    assert padding < 0.05 * total
    assert all(zlib.crc32(np.array(p["ids"], "<u4").tobytes()) == p["ids_crc32"] for p in got)
    assert windows.pack_in_order(df.limit(0), read_word_vocabulary()).count() == 0


def test_shared_documents_need_little_padding(spark, tokenizer, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select(
        "doc_id", "text").collect()
    got = windows.windowed_documents(spark, sf001).collect()
    padding, total = check(got, rows, tokenizer, 2048)
    assert padding < 0.01 * total
    order = {r["doc_id"]: n for n, r in enumerate(rows)}
    for one, two in zip(got, got[1:]):
        if one["sequence_id"] == two["sequence_id"]:
            assert order[one["doc_id"]] < order[two["doc_id"]]


def slow_cost(places, costs, size):
    """The least cost by trying every start of every window."""
    at, best = [0, *places], [0]
    for end in range(1, len(at)):
        options = []
        for start in range(end):
            length = at[end] - at[start]
            if length <= size:
                options.append(best[start] + size - length)
            if length < size and length & (length - 1) == 0:
                options.append(best[start] + windows.SHORT_WINDOW)
        best.append(min(options) + costs[end - 1])
    return best[-1]


def test_cuts_are_as_cheap_as_any():
    rng = np.random.default_rng(6)
    for trial in range(200):
        size = int(rng.integers(4, 100))
        ends = np.cumsum(rng.integers(1, 3 * size, rng.integers(1, 20)))
        sentences = np.flatnonzero(rng.random(ends[-1]) < 0.1) + 1
        places, costs = windows.possible_cuts(ends, sentences, size)
        cuts, cost = windows.choose_cuts(places, costs, size)
        assert cost == slow_cost(places.tolist(), costs.tolist(), size)
        assert cuts[-1] == ends[-1] and np.diff(cuts, prepend=0).max() <= size
