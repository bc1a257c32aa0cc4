"""Publishing messages to a topic.

With ``bootstrap_servers`` the rows go to a Kafka topic (the Spark Kafka
connector must be on the classpath).  Without, they are appended to a topic
table folder with the broker's ``key, value, topic`` columns, which the
topic readers accept.  Delivery is at least once either way; a file sink in
a streaming query is exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_messages(df: DataFrame, value: str, topic: str) -> DataFrame:
    """Rows as keyless messages: null key, UTF-8 value, topic name."""
    return df.select(F.lit(None).cast("binary").alias("key"),
                     F.encode(F.col(value), "UTF-8").alias("value"),
                     F.lit(topic).alias("topic"))


def publish(df: DataFrame, value: str, topic: str, bootstrap_servers: str | None = None,
            path: str | None = None) -> None:
    """Publish a batch DataFrame's ``value`` column as messages to ``topic``."""
    msgs = as_messages(df, value, topic)
    if bootstrap_servers:
        (msgs.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
    elif path:
        msgs.write.mode("append").parquet(path)
    else:
        raise ValueError("give bootstrap_servers or a topic table path")


def publish_stream(df: DataFrame, value: str, topic: str, checkpoint: str,
                   bootstrap_servers: str | None = None, path: str | None = None,
                   trigger: dict | None = None):
    """Start a streaming query publishing ``value`` to ``topic``; returns the query."""
    msgs = as_messages(df, value, topic)
    writer = msgs.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if bootstrap_servers:
        return (writer.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                .option("topic", topic).start())
    if not path:
        raise ValueError("give bootstrap_servers or a topic table path")
    return writer.format("parquet").option("path", path).start()
