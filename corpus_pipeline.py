"""A corpus from raw documents to packed training sequences.

Each stage takes all that the one before it kept, stored as Parquet:

1. reject documents of low quality,
2. keep one of each group of equal texts,
3. keep one of each group of near duplicates,
4. pack what is left into sequences of 2048 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.bpe import read_vocabulary
from eventide.llm.exact import first_copies
from eventide.llm.packing import pack
from eventide.llm.quality import accepted_documents
from eventide.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, one_of_each_group
from eventide.llm.tables import store
from eventide.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, with all their columns."""
    return accepted_documents(spark, docs, sf_dir)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space."""
    return first_copies(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, with all its columns."""
    return one_of_each_group(docs, SHINGLE_WORDS, MAX_DISTANCE)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return pack(docs, read_vocabulary())


STAGES = [("quality", good_documents), ("exact duplicates", distinct_documents),
          ("near duplicates", dissimilar_documents), ("packing", training_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, storing what each one keeps."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
