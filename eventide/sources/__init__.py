"""Readers for table folders, message topics, line files, CSV lines and sockets."""

from eventide.sources.csv import csv_fields, is_blank
from eventide.sources.lines import (
    number_lines, read_line_table, read_text_files, socket_lines, stream_line_table,
    stream_text_files)
from eventide.sources.tables import read_table, stream_table, table_path
from eventide.sources.topics import (
    read_kafka, read_topic_table, stream_topic_table, with_arrival_order)

__all__ = [
    "csv_fields", "is_blank", "number_lines", "read_kafka", "read_line_table", "read_table",
    "read_text_files", "read_topic_table", "socket_lines", "stream_line_table",
    "stream_table", "stream_text_files", "stream_topic_table", "table_path",
    "with_arrival_order",
]
