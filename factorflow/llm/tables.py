"""Reading the corpus tables and storing intermediate ones where every executor can read them."""

from __future__ import annotations

import gc
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.session import fresh_path


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the session's shared checkpoint folder.

    Later steps read the files instead of computing the rows again, also after
    an executor is lost.
    """
    path = fresh_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """A column name that the table does not use yet."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_or_empty(column: str = "text"):
    return F.coalesce(F.col(column), F.lit(""))


def text_blocks(batches: Iterator[pa.RecordBatch], max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose ``text`` column holds about ``max_bytes``, to bound the memory of array work.

    A longer text forms a slice of its own.
    """
    for batch in batches:
        texts = batch.column("text")
        begin = size = 0
        for i, n in enumerate(pa.compute.binary_length(texts).to_pylist()):
            if i > begin and size + (n or 0) > max_bytes:
                yield batch.slice(begin, i - begin)
                begin, size = i, 0
            size += n or 0
        if begin < batch.num_rows:
            yield batch.slice(begin)


def release(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps, which it does once their plans are garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()
