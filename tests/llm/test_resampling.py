"""Importance resampling against plain counting."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from eventide.llm import resampling
from tests.llm.rows import SCHEMA, documents


def slow_features(text, longest=1):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1)
            for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]


def slow_resample(rows, targets, longest=1):
    found = [(doc, *slow_features(text, longest)) for doc, text in rows]
    source, target = Counter(), Counter()
    for *_, buckets in found:
        source.update(buckets)
    for text in targets:
        target.update(slow_features(text, longest)[1])
    s_all, t_all = source.total(), target.total()
    gain = {b: math.floor(1000 * math.log((target[b] + 1) * (s_all + 10000)
                                          / ((source[b] + 1) * (t_all + 10000)))) for b in source}
    out = {}
    for doc, words, buckets in found:
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"2024:{doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc] = [len(buckets), weight, score, words >= 20]
    drawn = sorted((doc for doc in out if out[doc][3]), key=lambda doc: (-out[doc][2], doc))
    ranks = {doc: n for n, doc in enumerate(drawn[:10 * len(drawn) // 100], 1)}
    return {doc: (*facts[:3], ranks.get(doc)) for doc, facts in out.items()}


def test_shared_documents(spark, sf001):
    rows, targets = (spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).select(
        *columns).collect() for name, columns in (("documents", ("doc_id", "text")),
                                                  ("benchmark", ("text",))))
    got = {r[0]: tuple(r[1:]) for r in resampling.resampled_documents(spark, sf001).collect()}
    assert got == slow_resample([tuple(r) for r in rows], [r[0] for r in targets])


@pytest.mark.parametrize("longest", [1, 3])
def test_odd_documents(spark, longest):
    rows, targets = documents(), [None, "", "A-b a", "你好 tab"]
    df = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", weight int").repartition(4)
    aims = spark.createDataFrame([(t,) for t in targets], "text string")
    got = resampling.resample(df, aims, longest=longest).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == slow_resample(
        [r[:2] for r in rows], targets, longest)
    assert resampling.resample(df.limit(0), aims).collect() == []
    assert resampling.resample(df, aims.limit(0)).count() == len(rows)


def test_repeated_rows_and_null_ids_are_ranked_one_by_one(spark):
    text = "word " * 30
    df = spark.createDataFrame([(1, text)] * 3 + [(None, text)] * 2, "doc_id bigint, text string")
    got = resampling.resample(df, df.select("text"), percent=100).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4, 5]


def test_runs_do_not_reach_into_the_next_text():
    texts = [b"a b", b"", b"C", b"d e\x00f"]
    found, counts, words = resampling.hashed_runs(texts, longest=2, buckets=1 << 32)
    assert words.tolist() == [2, 0, 1, 3] and counts.tolist() == [3, 0, 1, 5]
    assert found.tolist() == [zlib.crc32(run) for run in
                              (b"a", b"b", b"a b", b"c", b"d", b"e", b"f", b"d e", b"e f")]


def test_documents_like_the_target_weigh_more(spark):
    rng = np.random.default_rng(2)
    letters = ["alpha beta gamma delta".split(), "one two three four".split()]
    rows = [(i, " ".join(rng.choice(letters[i % 2], 40))) for i in range(200)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = resampling.resample(df, df.where("doc_id = 1"), percent=50).collect()
    weights = {r["doc_id"]: r["weight"] for r in got}
    assert min(weights[i] for i in range(1, 200, 2)) > max(weights[i] for i in range(0, 200, 2))
    assert sum(r["doc_id"] % 2 for r in got if r["rank"]) > 75
