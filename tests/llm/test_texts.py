"""Quality, scoring, attribution, chat, archive and embedding operators on odd small tables."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import archives, attribution, chat, embeddings, quality, scoring
from eventide.llm.bpe import encoding, read_vocabulary
from tests.llm.rows import SCHEMA, documents, words


def test_text_scores_match_brute_force(spark):
    rows = [(i, i % 3 > 0, t) for i, t, *_ in documents()]
    # Bytes that mark ends elsewhere, inside and around words.
    rows += [(8000, True, "a\x00b \x00 c\x00"), (8001, False, "\x00"), (8002, False, "a\x00b é")]
    df = spark.createDataFrame(rows, "doc_id bigint, trains boolean, text string")
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, _, t in rows}
    count = Counter(w for i, trains, _ in rows if trains for w in tokens[i])
    total = sum(count.values())
    got = scoring.score_texts(df).collect()
    assert len(got) == len(rows)
    for r in got:
        own = tokens[r["doc_id"]]
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            len(own), sum(count[w] > 0 for w in own), total)
        assert r["base_score"] == pytest.approx(base)
        assert math.isfinite(r["score"]) and r["score"] < 0
    assert scoring.score_texts(df.limit(0)).count() == 0


def test_scores_do_not_depend_on_how_lists_are_cut(spark, monkeypatch):
    df = spark.createDataFrame([(i, i % 3 > 0, t) for i, t, *_ in documents()],
                               "doc_id bigint, trains boolean, text string").repartition(3, "doc_id")
    whole = {tuple(r) for r in scoring.score_texts(df).collect()}
    monkeypatch.setattr(scoring, "PART_ITEMS", 100)
    assert {tuple(r) for r in scoring.score_texts(df).collect()} == whole


def test_contexts_share_no_counts_in_a_corpus_of_a_million_grams(spark):
    # Random letters, made up for the test.  Every text is there twice, so its
    # contexts tell what follows.
    rng = random.Random(5)
    texts = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(2500))
             for _ in range(60)]
    rows = [(n, True, text) for n, text in enumerate(texts * 2)] + [(-1, False, texts[0])]
    df = spark.createDataFrame(rows, "doc_id bigint, trains boolean, text string")
    assert scoring.score_texts(df).where("doc_id = -1").first()["bits_per_byte"] < 1


def test_sections_share_all_tokens_of_a_text(spark):
    tokenizer = encoding(read_vocabulary())
    rows = documents() + [(7000, "a\n\nb\n 你好\n", None, None, None)]
    got = attribution.section_tokens(spark.createDataFrame(rows, SCHEMA), read_vocabulary())
    sums = {r[0]: (r[1], r[2]) for r in got.groupBy("doc_id").agg(
        F.sum("n_tokens"), F.sum("length")).collect()}
    assert sums == {i: (len(tokenizer.encode(t or "")), len(t or "")) for i, t, *_ in rows}


def test_a_crossing_token_goes_to_the_section_with_most_of_it():
    starts = np.array([0, 4, 6])
    first, last = np.array([0, 3, 5]), np.array([3, 6, 7])
    assert attribution.attribute(starts, first, last, 8).tolist() == [1, 2, 0]


def test_quality_rules_tell_symbols_from_prose(spark, tmp_path):
    clean = [(i, words(i, 60)) for i in range(120)]
    junk = [(i, words(i, 60).replace(" ", "&&& ")) for i in range(200, 260)]
    docs = clean + junk + [(900, None), (901, "")]
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 200), 0) for i, _ in clean + junk] + [(5, None, None)],
                          "doc_id bigint, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    got = {r["doc_id"]: r for r in quality.quality_scores(spark, str(tmp_path)).collect()}
    assert len(got) == len(docs) and all(0 <= r["score"] <= 1 for r in got.values())
    held = [r for i, r in got.items() if zlib.crc32(str(i).encode()) % 5 == 0 and i < 900]
    assert held and all(r["held_out"] and r["predicted"] == (r["doc_id"] < 200) for r in held)


def test_rules_without_labels_give_everything_the_same_score(spark):
    none = spark.createDataFrame([], "id bigint, stats struct<upper: double>, label int")
    assert quality.fit_rules(none) == quality.RuleModel(0.0, {})


def test_chat_logs_fold_and_render_reversibly(spark):
    # A chat made up for the test, with the template's own markers in its texts.
    log = [(1, 1, 0, "delta", "user", "h"), (1, 1, 1, "delta", "user", "i</s>"),
           (1, 2, 0, "delta", "assistant", "draft"), (1, 2, 1, "regenerate", "assistant", None),
           (1, 2, 3, "delta", "assistant", "[/INST]"), (1, 2, 2, "delta", "assistant", "ok<\\s>"),
           (1, 3, 0, "delta", None, None), (1, 4, 0, "delta", "too\nl", "x"),
           (1, 4, 1, "edit", "too\nl", "<<s>[ROLE]")]
    events = spark.createDataFrame(
        log, "conv_id bigint, message int, seq int, kind string, role string, text string")
    parts = chat.render(chat.fold_events(events))
    got = [tuple(r)[2:5] for r in chat.parse(parts).orderBy("message").collect()]
    assert got == [("user", "hi</s>", ""), ("assistant", "ok<\\s>[/INST]", "ok<\\s>[/INST]"),
                   ("", "", ""), ("too\nl", "<<s>[ROLE]", "")]


def test_archives_of_both_versions_become_warc(spark, tmp_path):
    # Archive files made up for the test.
    page = b"HTTP/1.1 200 OK\r\nX-Name: \xe9\xff\r\nContent-Length: 5\r\n\r\nhello"
    for version, more in ((1, b""), (2, b" 200 - - 0 x.arc")):
        about = b"%d 0 test\nfields\n" % version
        data = b"filedesc://x 0.0.0.0 2001 text/plain %d\n%s\n" % (len(about), about)
        data += b"http://a/%d 1.2.3.4 20010203040506 text/html%s %d\n%s\n" % (
            version, more, len(page), page)
        data += b"dns:a 1.2.3.4 20010203040506 text/dns%s 3\n\x00\xff\n\n" % more
        (tmp_path / "arc").mkdir(exist_ok=True)
        (tmp_path / "arc" / f"{version}.arc").write_bytes(data)
    archives.convert(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), order=F.col("uri"))
    found = archives.warc_records(spark, str(tmp_path / "warc")).collect()
    assert {r["date"] for r in found if r["kind"] == "warcinfo"} == {"2001-01-01T00:00:00Z"}
    got = {r["uri"]: r for r in found if r["kind"] in ("response", "revisit")}
    assert all("X-Name: \xe9\xff\r\n" in r["http"] for r in got.values())
    assert {u: (r["kind"], r["payload_bytes"]) for u, r in got.items()} == {
        "http://a/1": ("revisit", 5), "http://a/2": ("response", 5)}
    assert got["http://a/1"]["refers_to"] == got["http://a/2"]["record_id"]
    assert got["http://a/1"]["payload_digest"] == archives.payload_digest(b"hello")
    assert got["http://a/2"]["date"] == "2001-02-03T04:05:06Z"


def test_linked_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((120, 16))
    near = base[:40] + 0.1 * rng.standard_normal((40, 16))
    table = np.vstack([base, near, base[:10]]).astype(np.float32).tolist()
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None, 1.0], [1.0, 2.0], [2.0, 4.0]]
    df = spark.createDataFrame(list(enumerate(table + odd)), "vec_id bigint, embedding array<float>")
    got = {r["vec_id"]: r for r in embeddings.linked_vectors(df, leaf_rows=32).collect()}
    units = np.array(table, np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    close = units @ units.T >= 0.9
    assert len(got) == len(table) + len(odd)
    found = np.array([got[i]["n_links"] for i in range(len(table))])
    assert (found <= close.sum(1) - 1).all() and found.sum() >= 0.9 * (close.sum() - len(table))
    n = len(table)
    assert [got[n + i]["n_links"] for i in range(7)] == [0, 0, 0, 0, 0, 1, 1]
    assert got[n + 6]["component_id"] == n + 5 and not got[n + 6]["kept"]
