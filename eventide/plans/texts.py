"""Jobs on text files, given by the path of a file or folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.records import evaluate_once
from eventide.operators.scan import CHUNK_ROWS, keyed_scan
from eventide.sinks.keyed import UpsertLog
from eventide.sources import number_lines, read_text_files, stream_text_files

# Words are what stands between these.
GAP_PATTERN = r"[\x00-\x20]+"


def word_index(spark: SparkSession, path: str) -> DataFrame:
    """Every distinct word of the files under ``path``: how often it occurs and where first.

    A word is kept exactly as written.  Returns ``word, occurrences, lines,
    files, first_file, first_line``; files are ordered by name.  A line's
    words are sorted before they are spread out, so that its repeats of a
    word can be told from the first without another shuffle.
    """
    words = F.array_sort(F.filter(F.split("value", GAP_PATTERN), lambda w: w != ""))
    lines = evaluate_once(read_text_files(spark, path), words.alias("words")).drop("value")
    marked = F.transform("words", lambda word, at: F.struct(
        word.alias("word"), ((at == 0) | (F.get("words", at - 1) != word)).alias("new")))
    by_file = lines.select("path", "file_name", "line_no", F.inline(marked)).groupBy(
        "word", "path", "file_name").agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_if("new").alias("lines"),
        F.min("line_no").alias("line_no"))
    first = F.min(F.struct("file_name", "line_no"))
    return by_file.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("files"), first["file_name"].alias("first_file"),
        first["line_no"].alias("first_line"))


def name_keys(path: str) -> UpsertLog:
    """The table of names and their numbers under ``path``."""
    return UpsertLog(path, ["name"], ["name_id", "first_file", "first_line"])


def add_names(lines: DataFrame, batch_id: int, table: UpsertLog,
              chunk_rows: int = CHUNK_ROWS) -> None:
    """Give the names that newly arrived lines bring the next free numbers.

    Numbers follow the names' first lines, by file name and line number.  A
    batch that is run again after a failure adds nothing twice.
    """
    spark = lines.sparkSession
    known = table.read(spark)
    first = F.min(F.struct("file_name", "line_no"))
    found = number_lines(lines).groupBy(F.col("value").alias("name")).agg(
        first["file_name"].alias("first_file"), first["line_no"].alias("first_line"))
    new = keyed_scan(found.join(known, "name", "left_anti"), [], ["first_file", "first_line"],
                     {"place": ("count", None)}, chunk_rows, materialize=True)
    used = known.agg(F.coalesce(F.max("name_id"), F.lit(0))).first()[0]
    table.write_batch(new.withColumn("name_id", F.col("place") + F.lit(used)), batch_id)


def watch_names(spark: SparkSession, path: str, output: str, checkpoint: str,
                max_files_per_trigger: int | None = None,
                trigger: dict | None = None) -> StreamingQuery:
    """Number the names, each a whole line, of the text files that arrive under ``path``.

    A name keeps its number for good, so later jobs can join on numbers.  Each
    file is read once, also over restarts from ``checkpoint``.  The default
    trigger takes what has arrived and ends; read the names by
    :func:`name_keys`.
    """
    table = name_keys(output)
    table.write_base(spark.createDataFrame(
        [], "name string, name_id bigint, first_file string, first_line bigint"))
    return (stream_text_files(spark, path, max_files_per_trigger).writeStream
            .option("checkpointLocation", checkpoint)
            .foreachBatch(lambda lines, batch_id: add_names(lines, batch_id, table))
            .trigger(**(trigger or {"availableNow": True})).start())
