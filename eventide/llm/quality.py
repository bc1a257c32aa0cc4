"""A text quality classifier made of sparse rules over text statistics.

Shallow trees propose conditions on the statistics; every path in them is a
rule.  A lasso logistic regression gives most rules the weight zero, and the
others become one Spark column expression that scores any number of texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from functools import reduce
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import store
from eventide.session import ship_package
from eventide.sources.tables import read_table

STATISTICS = ("log_words", "word_length", "upper", "digits", "symbols", "marks", "spaces",
              "repeats", "distinct", "top_word", "wordless", "line_repeats", "worst_symbols",
              "worst_repeats", "worst_upper")
# Words per window of the "worst" statistics, which find junk inside a clean text.
WINDOW = 60
# Labelled rows that the rules are fitted on at most, chosen by a hash of their id.
TRAINING_ROWS = 100_000
ACCEPTED = 0.3

_UPPER = np.zeros(256, np.int64)
_UPPER[65:91] = 1
_DIGIT = np.zeros(256, np.int64)
_DIGIT[48:58] = 1
_MARK = np.zeros(256, np.int64)
_MARK[list(b".,;:'\"?!()-")] = 1
_SYMBOL = np.array([chr(b).isprintable() and b < 127 and not chr(b).isalnum() and b != 32
                    for b in range(256)], np.int64) - _MARK


def _shares(data: bytes) -> tuple[float, float, float, float]:
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    total = max(len(data), 1)
    return tuple(float(counts @ kind) / total for kind in (_UPPER, _DIGIT, _SYMBOL, _MARK))


def statistics(text: str | None) -> tuple[float, ...]:
    """The numbers in STATISTICS for a whole text; all are 0 for an empty one."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    count, letters = len(words), sum(map(len, words))
    upper, digits, symbols, marks = _shares(data)
    lines = [line for line in data.split(b"\n") if line.strip()]
    same = list(map(eq, words, words[1:]))
    worst = [0.0, 0.0, 0.0]
    for at in range(0, count, WINDOW):
        part = words[at:at + WINDOW]
        if len(part) * 2 >= min(WINDOW, count):
            shares = _shares(b"".join(part))
            found = (shares[2] + shares[3], sum(same[at:at + WINDOW]) / len(part), shares[0])
            worst = list(map(max, worst, found))
    return (math.log1p(count), letters / count, upper, digits, symbols, marks,
            1 - letters / len(data), sum(same) / count, len(set(words)) / count,
            Counter(words).most_common(1)[0][1] / count,
            sum(not w.isalnum() and len(w) == 1 for w in words) / count,
            1 - len(set(lines)) / len(lines), *worst)


def text_statistics(spark: SparkSession, text: Column) -> Column:
    """The statistics of a text column as a struct."""
    ship_package(spark)

    @F.pandas_udf(", ".join(f"{name} double" for name in STATISTICS))
    def measure(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([statistics(t) for t in texts], columns=list(STATISTICS), dtype=float)

    return measure(text.cast("string"))


# A rule is a set of conditions (statistic, "<=" or ">", bound) that must all hold.
Rule = frozenset[tuple[str, str, float]]


def holds(rule: Rule, values: Column) -> Column:
    return reduce(Column.__and__, [
        values[name] <= bound if side == "<=" else values[name] > bound
        for name, side, bound in sorted(rule)])


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; the score is the logistic function of their sum."""
    intercept: float
    weights: dict[Rule, float]

    def score(self, values: Column) -> Column:
        """Score between 0 and 1 from a struct of statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total = total + F.when(holds(rule, values), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str) -> set[Rule]:
    """All paths of a forest, from its printed form, as rules."""
    rules, path = set(), []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if found:
            depth = len(found[1])
            path = [(d, c) for d, c in path if d < depth]
            path.append((depth, (STATISTICS[int(found[2])], found[3], float(found[4]))))
            rules.add(frozenset(c for _, c in path))
    return rules


def fit_rules(labelled: DataFrame, trees: int = 12, depth: int = 3, penalty: float = 0.001,
              training_rows: int = TRAINING_ROWS) -> RuleModel:
    """Fit rules to rows of ``id``, ``stats`` and ``label`` (0 or 1).

    At most about ``training_rows`` rows are used.  Without rows of both
    labels there is nothing to tell apart: every text then scores the share
    of label 1, or one half without any label.
    """
    labelled = labelled.where("label IS NOT NULL")
    count, mean = labelled.agg(F.count("label"), F.avg("label")).first()
    if not count or mean in (0.0, 1.0):
        share = min(max(mean if count else 0.5, 0.001), 0.999)
        return RuleModel(math.log(share / (1 - share)), {})
    if count > training_rows:
        labelled = labelled.where(
            F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1_000_000 * training_rows / count))
    rows = store(labelled.select("stats", F.col("label").cast("double").alias("label")), "labelled")
    vectors = rows.select("label", array_to_vector(F.array(
        *[F.col("stats")[name] for name in STATISTICS])).alias("features"))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString), key=sorted)
    if not rules:
        return RuleModel(math.log(mean / (1 - mean)), {})
    matched = rows.select("label", array_to_vector(F.array(
        *[holds(r, F.col("stats")).cast("double") for r in rules])).alias("features"))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(matched)
    return RuleModel(float(lasso.intercept), {
        rule: float(w) for rule, w in zip(rules, lasso.coefficients.toArray()) if w})


def _may_train(id_col: Column) -> Column:
    """Four fifths of all ids, by checksum; the others are held out for tests."""
    return F.pmod(F.crc32(id_col.cast("string").cast("binary")), F.lit(5)) != 0


def _fit_to_labels(measured: DataFrame, labels: DataFrame) -> RuleModel:
    marks = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(
        F.max("quality").alias("label"))
    return fit_rules(measured.where(_may_train(F.col("doc_id"))).join(marks, "doc_id").select(
        F.col("doc_id").alias("id"), "stats", "label"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; labels of held-out documents are not learned from.

    Empty and null texts are scored like any other, from statistics of 0.
    """
    docs = read_table(spark, data_dir, "documents")
    measured = store(docs.select("doc_id", text_statistics(spark, F.col("text")).alias("stats")),
                     "statistics")
    model = _fit_to_labels(measured, read_table(spark, data_dir, "labels"))
    return measured.select(
        "doc_id", (~F.coalesce(_may_train(F.col("doc_id")), F.lit(True))).alias("held_out"),
        model.score(F.col("stats")).alias("score")).withColumn(
            "predicted", (F.col("score") >= ACCEPTED).cast("int"))


def accepted_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the classifier accepts.

    A row is judged by its text alone, so repeated rows stay or go together;
    null texts are judged as empty ones.
    """
    labels = read_table(spark, data_dir, "labels")
    measured = docs.join(labels.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "doc_id", text_statistics(spark, F.col("text")).alias("stats"))
    model = _fit_to_labels(measured, labels)
    scored = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                         text_statistics(spark, F.col("text")).alias("stats"))
    return scored.where(model.score(F.col("stats")) >= ACCEPTED).select("row.*")
