"""Exact and near duplicate groups against brute force over small tables."""

import hashlib
import os
import re

import numpy as np
import pytest
import xxhash

from eventide.llm import exact, simhash
from eventide.llm.tables import connected_components, store
from tests.llm.rows import SCHEMA, documents, words


def bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def expected_exact(rows):
    groups = {}
    for row in rows:
        groups.setdefault(bare(row[1]), []).append(row)
    out = {}
    for text, group in groups.items():
        keep = min(group, key=lambda r: (-len(r[1] or ""), r[0]))[0]
        for row in group:
            out[row[0]] = (keep, len(group), row[0] == keep,
                           hashlib.sha256(text.encode()).hexdigest())
    return out


def test_exact_groups_match_brute_force(spark, tmp_path):
    rows = documents()
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    got = exact.exact_duplicates(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    assert {r[0]: tuple(r[1:]) for r in got} == expected_exact(rows)


def test_exact_groups_of_odd_tables(spark):
    same = [(1, "a b", 5), (1, "a b", 5), (None, "ab", 6), (None, None, 7)]
    df = spark.createDataFrame(same, "doc_id bigint, text string, keep_id int")
    got = sorted(exact.exact_groups(df).collect(), key=str)
    assert [tuple(r) for r in got] == [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False),
                                       (None, None, 1, True)]
    assert exact.exact_groups(df.limit(0)).count() == 0


def slow_print(text, width=4):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i:i + width]) for i in range(max(1, len(tokens) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(prints, distance):
    """Smallest id reachable over all pairs within the distance."""
    label = {i: i for i in prints}
    ids = sorted(prints)
    values = np.array([prints[i] for i in ids], np.uint64)
    changed = True
    near = {i: [ids[j] for j in np.flatnonzero(np.bitwise_count(values ^ np.uint64(prints[i]))
                                              <= distance)] for i in ids}
    while changed:
        changed = False
        for i in ids:
            least = min(label[j] for j in near[i])
            if least < label[i]:
                label[i], changed = least, True
    return label


@pytest.mark.parametrize("crowded", [1000, 1])
def test_near_duplicates_match_brute_force(spark, crowded):
    rows = [r for r in documents() if len(r[1] or "") < 9000]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["doc_id"]: r for r in simhash.near_duplicates(df, crowded=crowded).collect()}
    prints = {r[0]: slow_print(r[1]) for r in rows}
    assert {i: r["print"] % 2**64 for i, r in got.items()} == prints
    expected = slow_components(prints, 4)
    assert len(set(expected.values())) < len(expected)
    assert {i: r["component_id"] for i, r in got.items()} == expected


@pytest.mark.parametrize("distance", [3, 4])
@pytest.mark.parametrize("crowded", [1000, 1])
def test_no_close_print_is_missed(spark, distance, crowded):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    values = set(base.tolist())
    for value in base.tolist():
        for flips in range(1, 6):
            bits = rng.choice(64, flips, replace=False)
            values.add(value ^ sum(1 << int(b) for b in bits))
    prints = dict(enumerate(sorted(values)))
    df = spark.createDataFrame([(i, p - 2**64 if p >= 2**63 else p) for i, p in prints.items()],
                               "owner bigint, print bigint")
    links = simhash.close_prints(df, distance, crowded=crowded)
    found = {r[0]: r[1] for r in connected_components(links, "a", "b").collect()}
    assert {i: found.get(i, i) for i in prints} == slow_components(prints, distance)


def test_near_duplicates_of_odd_tables(spark):
    df = spark.createDataFrame([(None, words(1, 50), 1), (3, words(1, 50), 2), (None, None, 3)],
                               "doc_id bigint, text string, print int")
    got = {(r["doc_id"], r["print"] != 0, r["component_id"])
           for r in simhash.near_duplicates(df).collect()}
    assert got == {(None, True, 3), (3, True, 3), (None, False, None)}
    assert simhash.near_duplicates(df.limit(0)).count() == 0


def test_meeting_tables_are_never_broadcast(spark):
    """Thousands of near copies make tables far larger than what was stored of them."""
    rng = np.random.default_rng(8)
    prints = {0} | {sum(1 << int(b) for b in rng.choice(62, 4, replace=False)) for _ in range(3000)}
    df = store(spark.createDataFrame(list(enumerate(sorted(prints))), "owner bigint, print bigint"),
               "prints")
    groups = [list(range(32)), list(range(32, 64))]
    links = simhash.close_prints(df, 4, crowded=100)
    for plan in (simhash._shared_signatures(df, groups, [2, 1]), simhash._hubs(df, 4), links):
        assert "Broadcast" not in plan._jdf.queryExecution().executedPlan().toString()
    found = connected_components(links, "a", "b").select("component").distinct().collect()
    assert [tuple(r) for r in found] == [(0,)]


def test_rows_that_stay_keep_columns_of_any_name(spark):
    rows = [(1, "a  b"), (2, "a b"), (3, "ab c"), (-2**63, "abc"), (5, None), (6, ""), (6, ""),
            (None, "z"), (7, words(9, 300)), (8, words(9, 300) + " more")]
    df = spark.createDataFrame([(*r, n, n, n, n) for n, r in enumerate(rows)], "doc_id bigint, "
                               "text string, mark int, _mark int, _id int, row int")
    kept = exact.first_copies(df)
    assert kept.columns == df.columns
    got = sorted(kept.collect(), key=lambda r: r["mark"])
    assert [r["doc_id"] for r in got] == [1, 3, 5, None, 7, 8]
    assert all(r["mark"] == r["_mark"] == r["_id"] == r["row"] for r in got)
    near = simhash.one_of_each_group(df)
    assert near.columns == df.columns
    prints = {n: slow_print(r[1]) for n, r in enumerate(rows)}
    label = slow_components(prints, 4)
    least = {c: min((rows[n][0] for n in prints if label[n] == c and rows[n][0] is not None),
                    default=None) for c in set(label.values())}
    assert sorted(r["mark"] for r in near.collect()) == [
        n for n, r in enumerate(rows) if r[0] is None or r[0] == least[label[n]]]


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, n) for n in range(101, 140)] + [
        (7, 7), (None, 3)]
    df = spark.createDataFrame(chain, "x bigint, y bigint")
    got = {r[0]: r[1] for r in connected_components(df, "x", "y").collect()}
    assert got == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 140)}


def test_groups_of_the_shared_tables(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select(
        "doc_id", "text").collect()
    got = exact.exact_duplicates(spark, sf001).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected_exact(rows)
    near = {r["doc_id"]: (r["fingerprint"], r["component_id"])
            for r in simhash.simhash_groups(spark, sf001).collect()}
    prints = {r[0]: slow_print(r[1]) for r in rows}
    label = slow_components(prints, 4)
    assert near == {i: (f"{p:016x}", label[i]) for i, p in prints.items()}
