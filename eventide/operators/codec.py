"""Decoding comma-joined messages by a declared schema.

Each field of the schema is read from the place it has there.  Besides its
typed value, every field has a state, so that callers can count, route or
repair messages field by field:

* ``missing``  the message has fewer fields
* ``empty``    the field has no characters
* ``invalid``  its text is not of the field's type
* ``valid``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions import (
    parse_decimal_text, parse_instant, parse_int, split_fields, utf8_text)
from eventide.operators.records import evaluate_once

STATES = ["missing", "empty", "invalid", "valid"]

# How each type is read from text; what cannot be read gives null.
READERS = {
    T.StringType: lambda text: text,
    T.IntegerType: parse_int,
    T.LongType: lambda text: parse_int(text, bits=64),
    T.DoubleType: parse_decimal_text,
    T.TimestampType: parse_instant,
}


def read_field(text: Column, kind: T.DataType) -> Column:
    """A text as a value of a schema's type, or null."""
    if type(kind) not in READERS:
        raise ValueError(f"fields of type {kind.simpleString()} cannot be decoded")
    return READERS[type(kind)](text)


def decode_messages(topic: DataFrame, schema: T.StructType) -> DataFrame:
    """Every message that is not null, as ``fields`` and their ``states``.

    ``fields`` is a struct of the schema's type and ``states`` an array with
    a state for each of them; the topic's other columns are kept.  Trailing
    empty fields count as missing and fields beyond the schema are ignored.
    """
    texts = evaluate_once(topic.where(F.col("value").isNotNull()),
                          split_fields(utf8_text(F.col("value"))).alias("_texts")).drop("value")
    values = F.struct(*[read_field(F.get("_texts", i), field.dataType).alias(field.name)
                        for i, field in enumerate(schema)])
    typed = evaluate_once(texts, values.alias("fields"))
    states = [F.when(F.size("_texts") <= i, "missing").when(F.get("_texts", i) == "", "empty")
              .when(F.col("fields")[field.name].isNull(), "invalid").otherwise("valid")
              for i, field in enumerate(schema)]
    return typed.withColumn("states", F.array(*states)).drop("_texts")


def field_profile(topic: DataFrame, schema: T.StructType) -> DataFrame:
    """How many messages have each field of the schema in each state.

    One row per field, ``pos`` (from 1), ``field`` and a count per state,
    also for a topic without messages.
    """
    states = evaluate_once(decode_messages(topic.select("value"), schema), F.col("states").alias("_states"))
    counts = states.agg(*[F.count_if(F.get("_states", i) == state).alias(f"{state}_{i}")
                          for i in range(len(schema)) for state in STATES])
    rows = [F.struct(F.lit(i + 1).alias("pos"), F.lit(field.name).alias("field"),
                     *[F.col(f"{state}_{i}").alias(state) for state in STATES])
            for i, field in enumerate(schema)]
    return counts.select(F.inline(F.array(*rows)))
