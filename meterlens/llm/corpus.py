"""Reading the corpus tables, and writing intermediate tables where all executors see them."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from meterlens.session import checkpoint_root, cut_lineage


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def texts(docs: DataFrame, *columns: str) -> DataFrame:
    """``doc_id``, ``text`` (null becomes empty) and the named columns; all others go, so
    their names can't clash with what a job adds."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *columns)


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared checkpoint folder and read again: later steps
    start from files that outlive any executor."""
    return cut_lineage(df, name)


def checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def map_texts(docs: DataFrame, function: Callable[[str], Any], kind: str, name: str) -> DataFrame:
    """``(doc_id, name)``, with ``function`` applied to each text inside Arrow batches."""
    schema = f"doc_id long, {name} {kind}"
    arrow = to_arrow_type(DataType.fromDDL(kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([function(t) for t in batch["text"].to_pylist()], arrow)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], values], ["doc_id", name])

    return texts(docs).mapInArrow(run, schema)


def blocks(batch: pa.RecordBatch, column: str, limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with about ``limit`` bytes in ``column``, one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + limit, "right")))
        yield batch.slice(at, end - at)
        at = end


def sha256(column: str | Column) -> Column:
    return F.sha2(F.col(column) if isinstance(column, str) else column, 256)
