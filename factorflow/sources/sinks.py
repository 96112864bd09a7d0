"""Write keyed records and result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

#: Of tables that hold all records of a log.
COMPRESSION = "zstd"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the table read back."""
    writer = df.write.mode("overwrite").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_keyed(df: DataFrame, sink: str, checkpoint: str | None = None, query_name: str | None = None,
                available_now: bool = True) -> StreamingQuery | None:
    """Append keyed records to an output log folder.

    A batch DataFrame is appended directly. A streaming DataFrame starts an
    append-mode query into the file sink, which is exactly-once with the given
    checkpoint; the query is returned.
    """
    if not df.isStreaming:
        df.write.mode("append").option("compression", COMPRESSION).parquet(sink)
        return None
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)
