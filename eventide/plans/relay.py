"""Relaying a text topic with a prefix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions import utf8_text
from eventide.operators.tokens import prefix
from eventide.sources import read_topic_table

RELAY = "relay_topic"


def relay_messages(topic: DataFrame, head: str = "processed:") -> DataFrame:
    """Each non-null message as ``head`` + its text (malformed UTF-8 replaced)."""
    return topic.where(F.col("value").isNotNull()).select(
        "partition", "offset", prefix(utf8_text(F.col("value")), head).alias("value"))


def topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The relay topic from its earliest offset, every message prefixed."""
    return relay_messages(read_topic_table(spark, data_dir, RELAY))
