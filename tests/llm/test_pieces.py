"""The streaming search against one that sees the whole text, and round trips."""

import pytest

from eventide.llm.pieces import SPACE, Pieces, encode_texts, read_model
from tests.llm.rows import SCHEMA, documents, words


@pytest.fixture(scope="module")
def own():
    return Pieces(read_model())


def best_score(own, text):
    """The best total over the whole text at once."""
    best = [0.0]
    for end in range(1, len(text) + 1):
        best.append(max([best[end - 1] + own.least] + [
            best[start] + own.score[text[start:end]]
            for start in range(max(0, end - own.longest), end) if text[start:end] in own.score]))
    return best[-1]


def total(own, ids, text):
    data, at, score = text.encode(), 0, 0.0
    while ids:
        if ids[0] in own.byte.values():
            size = len(text[len(data[:at].decode()):][0].encode())
            score, at, ids = score + own.least, at + size, ids[size:]
        else:
            piece = own.text[ids[0]]
            score, at, ids = score + own.score[piece], at + len(piece.encode()), ids[1:]
    return score


@pytest.mark.parametrize("text", ["hello" + SPACE + "world", "zzqqxxjj" * 40, words(4, 80),
                                  SPACE * 70 + "a", "naïve 你好 text", "a" * 500])
def test_streamed_paths_are_best_paths(own, text):
    text = text.replace(" ", SPACE)
    assert total(own, list(own.stream(text)), text) == pytest.approx(best_score(own, text))


def test_ids_are_given_out_before_the_text_ends(own):
    taken = []

    def characters():
        for character in words(5, 300).replace(" ", SPACE):
            taken.append(character)
            yield character

    stream = own.stream(characters())
    next(stream)
    assert len(taken) <= 4 * own.longest


def test_texts_come_back_whole(spark, own):
    rows = documents() + [(5000, f"a {SPACE}{SPACE} b   c {SPACE}", None, None, None),
                          (5001, "\x00\n\t  x", None, None, None)]
    got = encode_texts(spark.createDataFrame(rows, SCHEMA), read_model()).collect()
    texts = {r[0]: r[1] or "" for r in rows}
    assert len(got) == len(rows)
    assert all(r["round_trip"] and own.decode(r["ids"]) == texts[r["doc_id"]] for r in got)
