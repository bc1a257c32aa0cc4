"""Message topics.

A topic is read either from a Kafka broker or from a table with the broker's
columns (``key, value, topic, partition, offset, timestamp``).  Both give the
same DataFrame, so every decoder works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.schemas import TOPIC_COLUMNS
from eventide.sources.tables import read_table, stream_table


def read_topic_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A topic stored as a table, with the broker's columns only."""
    return read_table(spark, data_dir, name).select(*TOPIC_COLUMNS)


def stream_topic_table(spark: SparkSession, data_dir: str, name: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A topic stored as a table, read as a stream of appended files."""
    return stream_table(spark, data_dir, name, max_files_per_trigger).select(*TOPIC_COLUMNS)


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
               stream: bool = True, starting_offsets: str = "earliest",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read a Kafka topic from ``starting_offsets`` (the earliest by default).

    Needs the Spark Kafka connector on the classpath.  The key is kept but
    producers leave it null; ``partition`` and ``offset`` are kept because
    they order a topic's messages.
    """
    reader = spark.readStream if stream else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(*TOPIC_COLUMNS)


def with_arrival_order(df: DataFrame) -> DataFrame:
    """Add ``arrival``, the struct that orders messages across partitions.

    Across partitions only the broker time orders messages; partition and
    offset break ties, so the order is total.
    """
    return df.withColumn("arrival", F.struct("timestamp", "partition", "offset"))
