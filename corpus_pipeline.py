"""From raw documents to token ids: five stages, each working on all that the one before kept.

Every stage takes ``(spark, docs, root)``, where ``root`` is the folder of the tables that it
needs besides ``docs``. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from meterlens.llm import bpe, decontamination, line_dedup, quality, simhash
from meterlens.llm.corpus import read_table, staged


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality.keep_good(docs, read_table(spark, root, "labels"))


def drop_widespread_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return line_dedup.remove_widespread_lines(docs).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return simhash.keep_one_per_group(docs).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return decontamination.remove_leaks(docs, read_table(spark, root, "benchmark")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every text, with the text that they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY)
    coded = bpe.encode(docs, vocabulary, decoded=True)
    return coded.withColumn("decoded", coded["decoded"].cast("string"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_widespread_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the ``documents`` table; each result is written and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), f"pipeline/{name.replace(' ', '-')}")
    return docs
