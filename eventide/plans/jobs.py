"""Runnable jobs: each computes a named result and writes it where it belongs.

The functions in the other plan modules return DataFrames; these wrap them
with their outputs: text files, per-hour or per-label folders, reject
tables, topics and JSON audit folders.  When a job prints instead of
writing, the tasks print every row.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from eventide.operators.records import encode_orders, recover_purchases
from eventide.operators.routing import write_routes
from eventide.plans import courses, loaders, matching, messages, names, numbers, relay, texts
from eventide.sinks.files import (
    print_lines, write_bucketed_lines, write_json_partitioned, write_lines, write_or_print)
from eventide.sinks.topics import publish


def run_copy_text_lines(spark: SparkSession, data_dir: str, output: str | None = None) -> None:
    """Copy every name line unchanged to UTF-8 text files, or print them."""
    write_or_print(names.copy_text_lines(spark, data_dir), "value", output)


def run_name_lines_hourly_folders(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write name lines as text into one folder per UTC hour of arrival."""
    write_bucketed_lines(names.name_lines_hourly_folders(spark, data_dir), "bucket", "value",
                         output)


def run_running_name_count(spark: SparkSession, data_dir: str, output: str | None = None) -> None:
    """Write ``key`` followed by its running count, one line per input line."""
    write_or_print(names.running_name_count(spark, data_dir), "text", output)


def run_name_milestones(spark: SparkSession, data_dir: str, output: str | None = None) -> None:
    write_or_print(names.name_milestones(spark, data_dir), "text", output)


def run_windowed_name_count(spark: SparkSession, data_dir: str, output: str | None = None) -> None:
    write_or_print(names.windowed_name_count(spark, data_dir), "text", output)


def run_course_token_filter(spark: SparkSession, data_dir: str, output: str | None = None) -> None:
    """Write the surviving course words, one per line."""
    write_or_print(courses.course_token_filter(spark, data_dir), "token", output)


def run_parity_split(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write each label's numbers to ``output/<label>`` and bad lines to ``output/rejects``."""
    labelled = numbers.parity_split_numbers(spark, data_dir)
    for label in ("even", "odd"):
        write_lines(labelled.where(F.col("label") == label), "n", os.path.join(output, label))
    numbers.parity_rejects(spark, data_dir).write.parquet(
        os.path.join(output, "rejects"))


def run_topic_relay(spark: SparkSession, data_dir: str, output: str | None = None,
                    bootstrap_servers: str | None = None, topic: str = "test-out",
                    show: bool = True) -> None:
    """Publish every relay message, prefixed, to ``topic`` and print them."""
    relayed = relay.topic_relay(spark, data_dir)
    publish(relayed, "value", topic, bootstrap_servers,
            os.path.join(output, topic) if output else None)
    if show:
        print_lines(relayed, "value")


def run_load_users(spark: SparkSession, data_dir: str, output: str,
                   bootstrap_servers: str | None = None, show: bool = True) -> None:
    """Publish valid users to the ``users`` topic; set bad lines aside."""
    publish(loaders.load_users_to_topic(spark, data_dir), "value", "users", bootstrap_servers,
            os.path.join(output, "users"))
    loaders.load_users_rejects(spark, data_dir).write.parquet(
        os.path.join(output, "rejects"))
    if show:
        users = loaders.read_user_csv(spark, data_dir)
        print_lines(users.select(F.to_json(F.struct("*")).alias("value")), "value")


def run_load_changed_users(spark: SparkSession, data_dir: str, output: str,
                           bootstrap_servers: str | None = None) -> None:
    """Publish only new and changed users to the ``users`` topic; set bad lines aside."""
    publish(loaders.load_changed_users(spark, data_dir), "value", "users", bootstrap_servers,
            os.path.join(output, "users"))
    loaders.load_users_rejects(spark, data_dir).write.parquet(os.path.join(output, "rejects"))


def run_load_purchases(spark: SparkSession, data_dir: str, output: str,
                       bootstrap_servers: str | None = None) -> None:
    """Publish valid purchases to the ``purchases`` topic; set bad lines aside."""
    publish(loaders.load_purchases_to_topic(spark, data_dir), "value", "purchases",
            bootstrap_servers, os.path.join(output, "purchases"))
    loaders.load_purchases_rejects(spark, data_dir).write.parquet(
        os.path.join(output, "rejects"))


def run_order_audit_records(spark: SparkSession, data_dir: str, output: str,
                            tags: dict[str, object] | None = None) -> None:
    """Write one JSON audit record per transport order, by year, month and day."""
    write_json_partitioned(matching.order_audit_records(spark, data_dir, tags), output)


def _write_order_rejects(spark: SparkSession, data_dir: str, output: str) -> None:
    """Set the user and purchase messages aside that do not decode, by topic."""
    bad = [find(spark, data_dir).withColumn("topic", F.lit(topic)) for topic, find in (
        ("users", messages.user_message_rejects), ("purchases", messages.purchase_message_rejects))]
    write_routes(bad[0].union(bad[1]), "topic", os.path.join(output, "rejects"))


def run_address_at_purchase_orders(spark: SparkSession, data_dir: str, output: str,
                                   bootstrap_servers: str | None = None,
                                   topic: str = "transportOrders") -> None:
    """Publish one order per purchase, to the address at that time; set bad messages aside."""
    orders = matching.address_at_purchase_orders(spark, data_dir)
    publish(orders.select(encode_orders().alias("value")), "value", topic, bootstrap_servers,
            os.path.join(output, topic))
    _write_order_rejects(spark, data_dir, output)


def run_route_purchase_messages(spark: SparkSession, data_dir: str, output: str,
                                rule: Column | None = None) -> None:
    """Write each label's purchase messages, as received, to their own output."""
    routed = matching.routed_purchases(spark, data_dir, rule)
    write_routes(routed.select("partition", "offset", "timestamp", "value", "label"), "label",
                 output)


def run_recover_rejected_purchases(spark: SparkSession, data_dir: str, output: str) -> None:
    """Write the rejected purchases that can be read after all, and those that cannot."""
    found = recover_purchases(messages.purchase_message_rejects(spark, data_dir))
    found.where("recovered").select(*messages.RECOVERED_COLUMNS).write.parquet(
        os.path.join(output, "recovered"))
    found.where("NOT recovered").select("partition", "offset", "value", "reason").write.parquet(
        os.path.join(output, "unreadable"))


def run_word_index(spark: SparkSession, path: str, output: str) -> None:
    """Index the words of the text files under ``path``."""
    texts.word_index(spark, path).write.parquet(output)


def run_socket_copy(spark: SparkSession, host: str, port: int, checkpoint: str,
                    output: str | None = None):
    """Copy lines from a socket to text files, or to the console; returns the query.

    A development input: a socket cannot replay, so nothing is exactly once.
    """
    from eventide.sources import socket_lines
    lines = socket_lines(spark, host, port)
    writer = lines.writeStream.option("checkpointLocation", checkpoint)
    if output:
        return writer.format("text").option("path", output).start()
    return writer.format("console").option("truncate", "false").start()


def run_topic_relay_stream(spark: SparkSession, bootstrap_servers: str, checkpoint: str,
                           source: str = "test", target: str = "test-out",
                           show: bool = True):
    """Relay a Kafka topic from its earliest offset to another, prefixing each message.

    Each micro-batch is written to ``target`` without a key (at least once)
    and, with ``show``, printed to the console.  Returns the running query.
    """
    from eventide.sources import read_kafka
    relayed = relay.relay_messages(read_kafka(spark, bootstrap_servers, source))

    def fan_out(batch, batch_id):
        batch.persist()
        publish(batch, "value", target, bootstrap_servers)
        if show:
            print_lines(batch, "value")
        batch.unpersist()
    return (relayed.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(fan_out).start())
