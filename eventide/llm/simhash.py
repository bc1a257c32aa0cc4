"""Near duplicates by SimHash fingerprints and a generalised pigeonhole search.

Two 64-bit fingerprints that differ in at most D bits must be close in at
least one part of any division of the bits: if part i may differ in t_i bits
and the (t_i + 1) add up to D + 1, some part keeps to its t_i.  The parts
group bits that vary together, and the t_i are chosen by dynamic programming
on the number of candidates that each part would bring.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import (
    apart, connected_components, map_batches, packed_rows, same_row, store, text_mark)
from eventide.sources.tables import read_table

BITS = 64
SHINGLE_WORDS, MAX_DISTANCE = 4, 4
HASH_SEED = 42
# Shingles counted at once, which bounds memory for very long texts.
BLOCK = 1 << 16
# A signature shared by more fingerprints is searched without forming pairs.
CROWDED = 1000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, each as often as it occurs.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer
    words is one shingle; a text without words has fingerprint 0.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    starts = np.zeros(len(tokens) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1, out=starts[1:])
    width = min(words, len(tokens))
    count = len(tokens) - width + 1
    ones = np.zeros(BITS, np.int64)
    for at in range(0, count, BLOCK):
        spans = zip(starts[at:min(at + BLOCK, count)].tolist(),
                    (starts[at + width:min(at + BLOCK, count) + width] - 1).tolist())
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans),
                             np.uint64)
        ones += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(
            axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id`` and the ``print`` of each row, the 64 bits as a signed bigint.

    ``mark`` is another hash of the text, by which rows that repeat an id can
    be told apart.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(prints.view(np.int64)), batch.column(2)],
                ["doc_id", "print", "mark"])

    kind = docs.schema[id_col].dataType.simpleString()
    text = F.col(text_col).cast("string")
    return map_batches(docs.select(F.col(id_col), text, text_mark(text)), run,
                       f"doc_id {kind}, print bigint, mark bigint")


def _bit_counts(prints: DataFrame) -> np.ndarray:
    """How often each pair of bits is set together, over all prints (64 by 64).

    The last row and column, number 64, are those of a bit that is always set.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1), np.int64)
        for batch in batches:
            values = batch.column(0).to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1)[:, ::-1].astype(np.float32)
            bits = np.hstack([bits, np.ones((len(bits), 1), np.float32)])
            total += (bits.T @ bits).astype(np.int64)
        first, second = np.nonzero(total)
        yield pa.RecordBatch.from_pydict(
            {"i": pa.array(first, pa.int32()), "j": pa.array(second, pa.int32()),
             "n": pa.array(total[first, second])})

    together = np.zeros((BITS + 1, BITS + 1))
    sums = map_batches(prints.select("print"), run, "i int, j int, n bigint").groupBy("i", "j").agg(
        F.sum("n").alias("n"))
    for row in sums.collect():
        together[row["i"], row["j"]] = row["n"]
    return together


def group_bits(together: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the bits into equal parts of bits that are correlated with one another."""
    total = max(together[BITS, BITS], 1)
    mean = together[BITS, :BITS] / total
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-12))
    alike = np.abs((together[:BITS, :BITS] / total - np.outer(mean, mean))
                   / np.outer(spread, spread))
    np.fill_diagonal(alike, 0)
    free, groups = set(range(BITS)), []
    for part in range(parts):
        size = len(free) // (parts - part)
        group = [max(free, key=lambda b: (alike[b, list(free)].sum(), -b))]
        free.discard(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: (alike[b, group].sum(), -b)))
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


def allocate(together: np.ndarray, groups: list[list[int]], distance: int) -> list[int]:
    """Thresholds per part (-1: not searched) with the least estimated work.

    A part's candidates are estimated as the pairs of prints within its
    threshold, from how often each bit differs between two prints.  To them
    comes the number of signatures that the search has to make.
    """
    total = max(together[BITS, BITS], 1)
    mean = together[BITS, :BITS] / total
    costs = []
    for group in groups:
        near = np.zeros(distance + 1)
        near[0] = 1.0
        for bit in group:
            differs = 2 * mean[bit] * (1 - mean[bit])
            near[1:] = near[1:] * (1 - differs) + near[:-1] * differs
            near[0] *= 1 - differs
        pairs = total * total / 2 * np.cumsum(near)
        costs.append([0.0] + [pairs[t] + total * len(_flips(group, (t + 1) // 2))
                              for t in range(distance + 1)])
    # best[s]: least cost, and the thresholds, of the parts so far whose (t + 1) add up to s.
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (so_far, chosen) in best.items():
            for more in range(distance + 2 - spent):
                option = (so_far + cost[more], [*chosen, more - 1])
                step[spent + more] = min(step.get(spent + more, option), option)
        best = step
    return best[distance + 1][1]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _flips(bits: list[int], radius: int) -> list[int]:
    """Masks, as signed 64-bit numbers, that flip at most ``radius`` of the bits."""
    some = chain.from_iterable(combinations(bits, r) for r in range(radius + 1))
    return [_signed(sum(1 << b for b in chosen)) for chosen in some]


def _around(value: Column, masks: list[int]) -> Column:
    """A row for each number that the masks make of ``value``."""
    return F.explode(F.transform(F.lit(np.array(masks, np.int64)), lambda m: value.bitwiseXOR(m)))


def _shared_signatures(prints: DataFrame, groups: list[list[int]], thresholds: list[int]
                       ) -> DataFrame:
    """Every print's signatures that others have too, with the number ``n`` of those that do."""
    signs = None
    for part, (group, near) in enumerate(zip(groups, thresholds)):
        if near >= 0:
            kept = F.col("print").bitwiseAND(F.lit(_signed(sum(1 << b for b in group))))
            own = prints.select("owner", "print", F.lit(part).alias("part"),
                                _around(kept, _flips(group, (near + 1) // 2)).alias("sign"))
            signs = own if signs is None else signs.union(own)
    shared = signs.groupBy("part", "sign").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return _meeting(signs, apart(shared), ["part", "sign"])


def _meeting(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join two tables that Spark must not broadcast.

    It estimates them by what was stored, before each print was multiplied by
    its signatures, and so takes them for small whatever their size.
    """
    return left.hint("merge").join(right.hint("merge"), keys)


def close_prints(prints: DataFrame, distance: int = MAX_DISTANCE, parts: int = 2,
                 crowded: int = CROWDED) -> DataFrame:
    """Links ``a, b`` that join all distinct prints within ``distance`` bits.

    ``prints`` has distinct ``print`` with an ``owner`` id each; links are
    between owners.  Two prints within t bits in a part share a signature:
    the part's bits with up to half of t flipped.  Prints that share one are
    compared in full.  A signature of more than ``crowded`` prints forms no
    pairs.  Its prints meet instead at all numbers within half the distance
    of them: two prints share such a number just when they are close enough,
    so linking each print with the number's smallest owner joins the same
    prints with work in proportion to their count.
    """
    together = _bit_counts(prints)
    groups = group_bits(together, parts)
    signs = store(_shared_signatures(prints, groups, allocate(together, groups, distance)),
                  "signatures")

    few = signs.where(F.col("n") <= crowded)
    # A pair shares several signatures; it is formed at the one halfway between its prints.
    mask = F.element_at(F.lit(np.array([_signed(sum(1 << b for b in g)) for g in groups], np.int64)),
                        F.col("part") + 1)
    differs = F.col("p").bitwiseXOR(F.col("q")).bitwiseAND(mask)
    halfway, rest = F.col("p").bitwiseAND(mask), differs
    for flipped in range((distance + 1) // 2):
        # The smallest number has no opposite; it is its own lowest bit.
        lowest = rest.bitwiseAND(F.coalesce(F.try_subtract(F.lit(0).cast("bigint"), rest), rest))
        halfway = F.when(F.bit_count(differs) > 2 * flipped,
                         halfway.bitwiseXOR(lowest)).otherwise(halfway)
        rest = rest.bitwiseXOR(lowest)
    left, right = (few.select("part", "sign", F.col("owner").alias(o), F.col("print").alias(p))
                   for o, p in (("a", "p"), ("b", "q")))
    pairs = _meeting(left, right, ["part", "sign"]).where(
        (F.col("a") < F.col("b")) & (F.col("sign") == halfway)
        & (F.bit_count(F.col("p").bitwiseXOR(F.col("q"))) <= distance))
    many = signs.where(F.col("n") > crowded).select("owner", "print").distinct()
    return pairs.select("a", "b").union(_hubs(many, distance)).distinct()


def _hubs(prints: DataFrame, distance: int) -> DataFrame:
    """Links that join prints within ``distance``, without forming pairs.

    Prints meet at the numbers within half the distance of them.  For an odd
    distance one of two prints has to be nearer to the number than the other.
    """
    met = prints.select("owner", "print", _around(
        F.col("print"), _flips(list(range(BITS)), (distance + 1) // 2)).alias("number"))
    near = F.bit_count(F.col("print").bitwiseXOR(F.col("number"))) <= distance // 2
    least = met.groupBy("number").agg(F.min(F.when(near, F.col("owner"))).alias("a"),
                                      F.count(F.lit(1)).alias("n"))
    least = least.where("n > 1 AND a IS NOT NULL")
    return _meeting(met, apart(least), ["number"]).where("a != owner").select(
        "a", F.col("owner").alias("b"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                    id_col: str = "doc_id", text_col: str = "text",
                    crowded: int = CROWDED) -> DataFrame:
    """Group documents whose fingerprints are linked within ``distance`` bits.

    Returns one row per input row: ``doc_id``, ``print`` (signed), ``mark`` and
    ``component_id``, the smallest id that links reach.  Equal texts have
    equal prints and meet before the search, once per distinct print.  Null
    and blank texts share print 0.  Rows with a null id are grouped like any
    other but name a group only if no row of their print has an id.
    """
    prints = store(fingerprints(docs, words, id_col, text_col), "fingerprints")
    distinct = store(prints.groupBy("print").agg(F.min("doc_id").alias("owner")), "prints")
    links = close_prints(distinct.where("owner IS NOT NULL"), distance, crowded=crowded)
    found = connected_components(links, "a", "b")
    named = distinct.join(found, distinct["owner"] == found["node"], "left").select(
        "print", F.coalesce("component", "owner").alias("component_id"))
    return prints.join(apart(named), "print").select(
        "doc_id", "print", "mark", "component_id")


def one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose id names their group.

    Rows without an id stay, as nothing tells which of them to keep, and so do
    rows that repeat an id that stays.  Other columns may have any names.
    """
    dropped = apart(near_duplicates(docs, words, distance, id_col, text_col).where(
        "doc_id != component_id").select("doc_id", "mark").distinct())
    return packed_rows(docs, id_col, text_col).join(
        dropped, same_row(dropped), "left_anti").select("row.*")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash over four-word shingles and its group within four bits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        "component_id")
