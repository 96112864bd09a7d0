"""Sensor activity: sessions separated by silences, per-key samples and sketches of key traffic."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.functions.timefn import bucket_index, utc_hour
from factorflow.operators.asof import asof_join, hot_key_width
from factorflow.operators.dedup import distinct_records
from factorflow.operators.neighbors import with_neighbor
from factorflow.session import checkpointed, ship_package
from factorflow.sources import tables

DEFAULT_SESSION_GAP = dt.timedelta(minutes=30)
DEFAULT_SAMPLE_FRACTION = 0.01
DEFAULT_SAMPLE_SEED = 42
DEFAULT_HEAVY_SHARE = 0.01
HLL_LG_K = 14


def sessions(readings: DataFrame, gap: dt.timedelta = DEFAULT_SESSION_GAP, bucket_micros: int | None = None) -> DataFrame:
    """Per-key activity sessions: a silence longer than ``gap`` starts a new session.

    The previous reading of each key comes from a neighbour lookup in time buckets,
    sized by the hottest key unless given, so no key is sorted in one task; repeated records have a gap of zero and start
    nothing. The session starts (far fewer than readings) are checkpointed, then
    every reading is attached to the start in force at its time with the
    bucketed as-of sweep, which also drops repeated records on its own
    partitioning; the counts are plain aggregations.
    """
    keyed = readings.where(F.col("key").isNotNull()).select("seq", "key", "ts")
    gap_us = int(gap.total_seconds() * 1_000_000)
    bucket_micros = bucket_micros or hot_key_width(keyed)
    with_prev = with_neighbor(keyed, key="key", order=["ts", "seq"], bucket=bucket_index("ts", bucket_micros),
                              fields=["ts"], direction="prev", alias="_prev")
    starts = with_prev.where(
        F.col("_prev").isNull() | ((F.unix_micros("ts") - F.unix_micros(F.col("_prev.ts"))) > F.lit(gap_us))
    ).select("key", "ts", "seq", F.lit(None).cast("int").alias("signalscalefactor"), F.lit(False).alias("deleted"))
    starts = checkpointed(starts.dropDuplicates(["key", "ts"]))
    attached = asof_join(keyed, starts, how="inner", strategy="sweep", bucket_micros=bucket_micros, distinct_on="seq",
                         right_columns={"valid_from": "session_start"})
    return attached.groupBy("key", "session_start").agg(F.max("ts").alias("session_end"), F.count("*").alias("readings"))


def sensor_sessions(spark: SparkSession, tables_dir: str, gap: dt.timedelta = DEFAULT_SESSION_GAP) -> DataFrame:
    """Split each sensor's readings into sessions separated by silences longer than ``gap``."""
    return sessions(tables.read_readings(spark, tables_dir), gap).select("key", "session_start", "session_end", "readings")


def sample_per_key(readings: DataFrame, fraction: float = DEFAULT_SAMPLE_FRACTION, seed: int = DEFAULT_SAMPLE_SEED) -> DataFrame:
    """Keep each distinct reading with probability ``fraction``, decided by a hash of (seed, seq) alone.

    The decision depends on nothing but the seed and the offset, so the sample is
    the same under any partitioning, and every key is sampled at the same rate.
    """
    d = distinct_records(readings.where(F.col("key").isNotNull()))
    u = (F.xxhash64(F.lit(seed).cast("bigint"), F.col("seq")).bitwiseAND(F.lit((1 << 53) - 1))) / F.lit(float(1 << 53))
    return d.where(u < F.lit(fraction))


def sample_readings_per_key(spark: SparkSession, tables_dir: str, fraction: float = DEFAULT_SAMPLE_FRACTION,
                            seed: int = DEFAULT_SAMPLE_SEED) -> DataFrame:
    """Reproducible per-key random sample of readings for inspection."""
    return sample_per_key(tables.read_readings(spark, tables_dir), fraction, seed).select(
        "seq", "key", "ts", "ingested_at", "temp", "pressure")


def distinct_keys_hourly(readings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct non-null keys per UTC hour from a mergeable HLL sketch per hour."""
    sketches = readings.where(F.col("key").isNotNull()).groupBy(utc_hour("ts").alias("hour")).agg(
        F.hll_sketch_agg("key", lg_k).alias("_sketch"))
    return sketches.select("hour", F.hll_sketch_estimate("_sketch").alias("approx_keys"))


def approx_distinct_keys_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of distinct active sensor keys per hour."""
    return distinct_keys_hourly(tables.read_readings(spark, tables_dir))


def _misra_gries(counters: int):
    """Per-partition Misra-Gries summary of key frequencies with at most ``counters`` keys.

    Each task counts its Arrow batches with pandas and keeps only the heaviest
    ``counters`` keys, decrementing the rest away; the partition's row count is
    emitted as an extra row. An estimate from the summary undercounts a key by
    at most rows/(counters + 1), and summaries merge by addition.
    """

    def run(batches):
        summary = pd.Series(dtype="int64")
        n = 0
        for batch in batches:
            n += len(batch)
            summary = summary.add(batch["key"].dropna().value_counts(), fill_value=0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        yield pd.DataFrame({"key": pd.Series(summary.index, dtype=object), "cnt": summary.to_numpy(dtype="int64"),
                            "total": False})
        yield pd.DataFrame({"key": pd.Series([None], dtype=object), "cnt": [n], "total": [True]})

    return run


def heavy_keys(readings: DataFrame, share: float = DEFAULT_HEAVY_SHARE, counters: int | None = None) -> DataFrame:
    """Keys sending at least ``share`` of all reading rows, with estimated counts, in one bounded pass.

    One pass over the readings builds a Misra-Gries summary per task (memory
    bounded by ``counters``, by default at least ``4 / share``), the summaries merge by key, and the merged table
    (at most ``counters`` rows per task) is checkpointed so the total and the
    candidates are read from it rather than from the readings again. Estimates
    undercount by at most N/(counters + 1); a key is reported when its estimate
    reaches ``share * N - N/(counters + 1)``, so every key at or above the share
    appears and none below half of it does.
    """
    counters = counters or max(4000, math.ceil(4 / share))
    schema = "key string, cnt long, total boolean"
    ship_package(readings.sparkSession)
    parts = readings.select("key").mapInPandas(_misra_gries(counters), schema)
    merged = checkpointed(parts.groupBy("key", "total").agg(F.sum("cnt").alias("cnt")))
    n = merged.where(F.col("total")).agg(F.sum("cnt").alias("n")).first()["n"] or 0
    threshold = share * n - n / (counters + 1)
    return merged.where(~F.col("total") & (F.col("cnt") >= F.lit(threshold))).select(
        "key", F.col("cnt").alias("est_readings"))


def approx_heavy_keys(spark: SparkSession, tables_dir: str, share: float = DEFAULT_HEAVY_SHARE) -> DataFrame:
    """Heavy-hitter keys: those sending at least ``share`` of the readings."""
    return heavy_keys(tables.read_readings(spark, tables_dir), share)


SENSOR_SESSIONS_SQL = """
WITH d AS (SELECT DISTINCT seq, key, ts FROM readings WHERE key IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
  FROM d WINDOW w AS (PARTITION BY key ORDER BY ts, seq)
), n AS (SELECT *, sum(s) OVER (PARTITION BY key ORDER BY ts, seq) AS sid FROM g)
SELECT key, min(ts) AS session_start, max(ts) AS session_end, count(*) AS readings FROM n GROUP BY key, sid
"""
