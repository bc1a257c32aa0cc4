"""Packing: whole documents, gapless sequences, close to the lower bound."""

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm import packing
from eventide.llm.bpe import encoding, read_vocabulary
from tests.llm.rows import SCHEMA, documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_those_of_the_tokenizer_file(tokenizer):
    fast = encoding(read_vocabulary())
    odd = ["a <|endoftext|> b<|endoftext|>", " " * 1_000_000 + "a", "a" + "\n " * 500_000]
    for text in [*odd, *(row[1] for row in documents())]:
        assert fast.encode(text or "").tolist() == tokenizer.encode(
            text or "", add_special_tokens=False).ids


def check(pieces, rows, tokenizer, size):
    ids = {r[0]: [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows}
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    assert by_doc.keys() == ids.keys()
    for doc, parts in by_doc.items():
        parts.sort(key=lambda p: p["piece"])
        assert [p["piece"] for p in parts] == list(range(len(parts)))
        assert len(parts) == 1 or len(ids[doc]) > size
        assert all(p["length"] == size for p in parts[1:])
        at = 0
        for p in parts:
            part = ids[doc][at:at + p["length"]]
            assert p["start"] == at
            assert p["ids_crc32"] == zlib.crc32(np.array(part, "<u4").tobytes())
            at += p["length"]
        assert at == len(ids[doc])
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= size
    return len(by_sequence), sum(map(len, ids.values()))


@pytest.mark.parametrize("size", [64, 2048])
def test_small_and_odd_documents(spark, tokenizer, size):
    rows = documents()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    check(packing.pack(df, read_vocabulary(), size).collect(), rows, tokenizer, size)
    assert packing.pack(df.limit(0), read_vocabulary()).count() == 0
    twice = packing.pack(df.where("doc_id = 0").union(df.where("doc_id = 0")), read_vocabulary())
    assert sorted((r["sequence_id"], r["offset"], r["length"]) for r in twice.collect()) == [
        (0, 0, 1), (0, 1, 1)]


def test_shared_documents_fill_their_sequences(spark, tokenizer, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select(
        "doc_id", "text").collect()
    used, total = check(packing.packed_documents(spark, sf001).collect(), rows, tokenizer, 2048)
    assert used <= -(-total // 2048) + 2


def fewest(lengths, size):
    """The fewest sequences by trying every assignment."""
    best = len(lengths)

    def place(at, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if at == len(lengths):
            best = len(bins)
            return
        for i in range(len(bins)):
            if bins[i] + lengths[at] <= size:
                place(at + 1, bins[:i] + [bins[i] + lengths[at]] + bins[i + 1:])
        place(at + 1, [*bins, lengths[at]])

    place(0, [])
    return best


def test_plans_are_valid_and_the_reduction_keeps_a_best_packing():
    rng = np.random.default_rng(3)
    for trial in range(150):
        size = int(rng.integers(8, 20))
        lengths = sorted(rng.integers(1, size + 1, rng.integers(1, 9)).tolist(), reverse=True)
        plan = packing._Plan(Counter(lengths), size)
        packing._reduce(plan)
        left = [n for n, c in plan.left.items() for _ in range(c)]
        assert plan.sequences + (fewest(left, size) if left else 0) == fewest(lengths, size)
        runs = packing.plan_lengths(Counter(lengths), size)
        assert set(runs["length"]) == set(lengths)
