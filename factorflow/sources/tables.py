"""Read the logs as DataFrames with their declared schemas.

A log is stored as Parquet under ``<folder>/<name>.parquet`` (a file or a folder
of files). Batch reads let Catalyst push filters and column pruning into the
scan; streaming reads take a landing folder that new files are added to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow import schemas


def table_path(folder: str, name: str) -> str:
    """Location of a named log under a folder of tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A named log as the source of a stream. It is a pattern, as a stream takes no path of a single file."""
    return f"{table_path(folder, name)[:-1]}[t]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of a named log with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def read_factor_changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "factor_changes")


def read_signal_frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "signal_frames")


def read_factor_frames(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "factor_frames")


def read_writer_schemas(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "writer_schemas")


def read_signals(spark: SparkSession, source: str, streaming: bool = False) -> DataFrame:
    """Keyed readings from the start of a log folder, as a batch or a stream."""
    return _read(spark, source, schemas.READINGS, streaming)


def read_changelog(spark: SparkSession, source: str, streaming: bool = False) -> DataFrame:
    """Factor changes from the start of a log folder, tombstones kept, null keys skipped."""
    df = _read(spark, source, schemas.FACTOR_CHANGES, streaming)
    return df.where(F.col("key").isNotNull())


def read_frames(spark: SparkSession, source: str, streaming: bool = False) -> DataFrame:
    """Raw framed records (binary key and value) from a log folder."""
    return _read(spark, source, schemas.FRAMES, streaming)


def _read(spark, source, schema, streaming):
    if not streaming:
        return spark.read.schema(schema).parquet(source)
    return spark.readStream.schema(schema).parquet(source)
