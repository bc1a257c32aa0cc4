"""Small documents made up for the tests: odd rows, copies and near copies."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(1, 7))) for _ in range(count))


def documents(extra: int = 30) -> list[tuple]:
    """Null, blank, repeated, very long and ordinary texts, with ids out of order."""
    long = words(1, 60)
    texts = [None, "", " \t\r\n", "a", "A b", "ab", "a b", "x" * 64, "x" * 63 + " x", "x" * 65,
             "x" * 64, long, long.upper(), long + " ", long[:200] + "!" + long[200:],
             words(2, 30_000), words(2, 30_000) + "  ", words(2, 30_000) + "z", "你好 'll 123"]
    near = words(3, 400).split()
    for at in range(8):
        texts.append(" ".join(near[:at * 40] + ["changed"] + near[at * 40:]))
    texts += [words(100 + n, 5 + n * 7) for n in range(extra)]
    return [((n * 37) % 1009, t, None if n % 3 else "en", f"s{n % 2}", None)
            for n, t in enumerate(texts)]
