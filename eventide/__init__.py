"""eventide: keyed event analytics on Spark DataFrames and Structured Streaming.

The package turns raw message topics and line files into typed records and
runs keyed counting, count and time windows, stateful milestones, user and
purchase matching and keyed upserts on top of them.  Every operator is a
``DataFrame -> DataFrame`` function, so jobs compose with ``df.transform``.

Layout:

* ``functions``  column expressions (strict number parsing, Java-style split
  and trim, instant parsing and formatting, UTF-8 repair)
* ``sources``    readers for table folders, message topics, line files and CSV
* ``operators``  record codecs, tokenising, keyed scans, windows and joins
* ``sinks``      text, JSON, topic and keyed-table writers
* ``streaming``  stateful processors and restartable streaming queries
* ``plans``      named jobs that compose the operators over a table folder
"""

__version__ = "0.1.0"
