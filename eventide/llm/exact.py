"""Exact duplicates by distributed radix partitioning.

Documents are split by their leading bytes, and groups that still hold
several documents are split again by the bytes that follow, until a group
has one member or its texts have ended.  Texts that end together in one
group are equal byte for byte, so no digest decides anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.tables import apart, packed_rows, same_row, store, text_mark
from eventide.sources.tables import read_table

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# Bytes that the first level looks at; each level looks eight times as far.
FIRST_BYTES, WIDENING = 64, 8


def without_white_space(text: Column) -> Column:
    """The text that is compared: no ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 carry: dict[str, Column] | None = None) -> DataFrame:
    """Find each document's group of equal texts and the one that stays.

    The document with the most code points in its original text stays, then
    the one with the smallest id (null ids last).  Returns one row per input
    row: the id as ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the
    columns named in ``carry``.  Rows that repeat an id and its text are all
    marked alike.

    Each level counts its groups with partial aggregation, so a text that a
    third of all rows share arrives as one row per task.  The counts are
    joined back by a join whose hot groups adaptive execution can split.
    Texts travel on only while their group is undecided.
    """
    carry = carry or {}
    active = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"),
                         *[c.alias(name) for name, c in carry.items()])
    reach, done = FIRST_BYTES, []
    while True:
        level = active.withColumn(
            "_lead", F.substring(without_white_space(F.col("_text")).cast("binary"), 1, reach))
        first = F.struct((-F.char_length(F.coalesce("_text", F.lit("")))).alias("size"),
                         F.col("doc_id").isNull().alias("unnamed"), "doc_id")
        groups = (level.groupBy("_lead")
                  .agg(F.count(F.lit(1)).alias("group_size"), F.min(first).alias("first"))
                  .where("group_size > 1")
                  .select("_lead", "group_size", F.col("first.doc_id").alias("keep_id")))
        open_ = F.col("group_size").isNotNull() & (F.octet_length("_lead") == reach)
        split = level.join(apart(groups), "_lead", "left").withColumn("_open", open_)
        alone = F.col("group_size").isNull()
        split = store(split.select(
            "doc_id", *carry, "_open", F.when(F.col("_open"), F.col("_text")).alias("_text"),
            F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size")), "radix")
        done.append(split.where(~F.col("_open")))
        active = split.where("_open").select("doc_id", "_text", *carry)
        if active.isEmpty():
            break
        reach *= WIDENING
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    return result.select("doc_id", "keep_id", "group_size",
                         F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), *carry)


def first_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, less all copies but the one that stays.

    Rows are told apart by their id and a hash of their text, so an id that
    occurs with several texts does no harm.  Rows that repeat both stay once,
    whichever of them.  Null texts count as empty, and so as copies of one
    another; other columns are kept as they are, whatever their names.
    """
    groups = exact_groups(docs, id_col, text_col, carry={"mark": text_mark(F.col(text_col))})
    copies = groups.where("group_size > 1").groupBy("doc_id", "mark", "kept").agg(
        F.count(F.lit(1)).alias("n"))
    dropped, repeated = (apart(copies.where(c).select("doc_id", "mark"))
                         for c in ("NOT kept OR n > 1", "kept AND n > 1"))
    rows = packed_rows(docs, id_col, text_col)
    single = rows.join(dropped, same_row(dropped), "left_anti")
    once = rows.join(repeated, same_row(repeated), "left_semi").dropDuplicates(
        ["row_id", "row_mark"])
    return single.union(once).select("row.*")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of equal texts and the normalised text's digest."""
    digest = F.sha2(without_white_space(F.col("text")), 256)
    return exact_groups(read_table(spark, data_dir, "documents"), carry={"text_sha256": digest})
