"""Printing whole tables, quoted fields with stray quotes, and long epoch times."""

import os
import subprocess
import sys

from pyspark.sql import functions as F

from eventide.functions.time import parse_instant_or_epoch
from eventide.sources.csv import csv_fields


PRINTING = """
from eventide.session import build_session
from eventide.sinks.files import print_lines
spark = build_session("local[2]")
print_lines(spark.range(500).selectExpr("concat('row ', id) AS value"), "value")
"""


def test_every_row_is_printed():
    """In a process of its own, since tasks print to the streams that Spark started with."""
    run = subprocess.run([sys.executable, "-c", PRINTING], capture_output=True, text=True,
                         env=os.environ | {"PYTHONPATH": os.pathsep.join(p for p in sys.path if p)})
    printed = set((run.stdout + run.stderr).splitlines())
    assert {f"row {n}" for n in range(500)} <= printed


def test_fields_with_stray_and_many_quotes(spark):
    lines = {'1,5" Elm St,x': ["1", '5" Elm St', "x"], 'a"b,c"d,': ['a"b', 'c"d', ""],
             '"a,b","say ""hi""",': ["a,b", 'say "hi"', ""], "": [""], ",": ["", ""],
             '"open,b': ['"open', "b"], '"two\nlines",z': ["two\nlines", "z"],
             "a," + '"' + '""' * 50_000 + '"': ["a", '"' * 50_000]}
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = {r[0]: r[1] for r in df.select("line", csv_fields(F.col("line"))).collect()}
    assert got == lines


def test_epoch_seconds_of_any_length_that_fits(spark):
    texts = ["0001706176974", "1706176974", "1706176974000", "9" * 30, "-1", "12x"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(F.unix_seconds(parse_instant_or_epoch(F.col("t")))).collect()]
    assert got == [1706176974, 1706176974, 1706176974000, None, -1, None]
