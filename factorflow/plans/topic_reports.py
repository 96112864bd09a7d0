"""Reports over raw topics: their records as readable text, and the difference between two output topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.functions.avro_body import read_bodies
from factorflow.functions.text import utf8_text
from factorflow.operators import frames as fr
from factorflow.operators.dedup import distinct_records
from factorflow.plans import frames as pf
from factorflow.session import ship_package
from factorflow.sources import tables

#: Raw logs and the registry of each.
LOGS = {"signal_frames": "writer_schemas", "factor_frames": "writer_schemas", "output_frames": "writer_schemas", "device_frames": "device_schemas"}
TOPICS = ("scaled_signals", "scaled_signals_scala")


def record_text(frames: DataFrame, schemas: dict[int, str]) -> DataFrame:
    """``seq``, ``key``, ``ts`` and ``record`` of each distinct record: its value in Avro's JSON encoding by its writer schema.

    A null value is the text null. ``record`` is null if the header, its schema or the body cannot be read.
    schemas: Avro schemas by id.
    """
    ship_package(frames.sparkSession)
    framed = (F.octet_length("value") >= 5) & (F.hex(F.substring("value", 1, 1)) == "00")
    header = F.when(framed, F.conv(F.hex(F.substring("value", 2, 4)), 16, 10).cast("bigint"))
    text = read_bodies(schemas, F.when(framed, F.col("value")), header, as_text=True)
    once = distinct_records(frames.select("seq", "key", "value", "ts"))
    return once.withColumn("text", text).select("seq", utf8_text(F.col("key")).alias("key"), "ts",
                                                F.when(F.col("value").isNull(), "null").otherwise(F.col("text")).alias("record"))


def print_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every raw log as readable text, to look into topics without a client of their own."""
    parts = []
    for log, registry in LOGS.items():
        found = fr.load_registry(tables.read_table(spark, tables_dir, registry))
        text = record_text(tables.read_table(spark, tables_dir, log), {i: w.schema_json for i, w in found.items() if w.schema_json})
        parts.append(text.select(F.lit(log).alias("log"), "*"))
    return reduce(DataFrame.unionByName, parts)


def compare_topics(frames: DataFrame, registry: dict[int, fr.WriterSchema], first: str, second: str) -> DataFrame:
    """Keys and times at which two topics do not hold the same readings equally often.

    ``outcome`` is ``missing`` if one topic has no record there, ``repeated`` if both hold the same different
    readings, else ``different``. Malformed frames are left out.
    """
    # The topic is no part of a decoded row, so each one is decoded by itself.
    sides = []
    for topic, sign in ((first, 1), (second, 0)):
        decoded = pf.decode_signals(frames.where(F.col("topic") == topic), registry).where(F.col("reason").isNull())
        sides.append(distinct_records(decoded.select("seq", F.col("key_bytes").alias("key"), "ts", "temp", "pressure")).withColumn("in_first", F.lit(sign)))
    counts = sides[0].unionByName(sides[1]).groupBy("key", "ts", "temp", "pressure").agg(
        F.sum("in_first").alias("a"), F.sum(1 - F.col("in_first")).alias("b"))
    compared = counts.groupBy("key", "ts").agg(F.sum("a").alias("a"), F.sum("b").alias("b"), F.bool_or(F.col("a") != F.col("b")).alias("differs"),
                                               F.bool_and((F.col("a") > 0) == (F.col("b") > 0)).alias("same_pairs"))
    outcome = F.when((F.col("a") == 0) | (F.col("b") == 0), "missing").when(F.col("same_pairs"), "repeated").otherwise("different")
    return compared.where("differs").select("key", "ts", F.col("a").alias("java_records"), F.col("b").alias("scala_records"), outcome.alias("outcome"))


def compare_output_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the output topics of two scaling applications differ, before consumers switch from one to the other."""
    return compare_topics(tables.read_table(spark, tables_dir, "output_frames"), pf.registry_of(spark, tables_dir), *TOPICS)


COMPARE_OUTPUT_TOPICS_SQL = """
WITH r AS (
  SELECT DISTINCT topic, seq, key, ts, substr(hex(value), 11) AS body FROM output_frames
  WHERE topic IN ('scaled_signals', 'scaled_signals_scala')
), c AS (
  SELECT key, ts, body, count(*) FILTER (topic = 'scaled_signals') AS a, count(*) FILTER (topic <> 'scaled_signals') AS b
  FROM r GROUP BY ALL
)
SELECT key, ts, CAST(sum(a) AS BIGINT) AS java_records, CAST(sum(b) AS BIGINT) AS scala_records,
  CASE WHEN sum(a) = 0 OR sum(b) = 0 THEN 'missing' WHEN bool_and((a > 0) = (b > 0)) THEN 'repeated' ELSE 'different' END AS outcome
FROM c GROUP BY key, ts HAVING bool_or(a <> b)
"""
