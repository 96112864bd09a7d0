"""How late factor changes and readings of each key land, to explain differences between live scaling and the replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorflow.functions.timefn import MICROS_PER_SECOND, bucket_index
from factorflow.operators.asof import hot_key_width
from factorflow.operators.changelog import usable_changes
from factorflow.operators.dedup import distinct_records
from factorflow.operators.scale import drop_unjoinable
from factorflow.sources import tables


def landing_lags(readings: DataFrame, changes: DataFrame, bucket_micros: int | None = None) -> DataFrame:
    """Per key of the changes: counts and landing lags of both logs, and readings that live scaling may treat otherwise.

    ``missed_change`` counts readings that landed before a change that was already in
    force at their record time; ``newer_change`` those that landed when a change of later
    record time was there already. Whether there is such a change follows from the
    latest landing among the changes up to a reading, and the earliest among those
    after it. Both run within time buckets of a key, starting from what its other
    buckets hold, so a hot key is spread over many tasks.
    """
    columns = ["seq", "key", "ts", "ingested_at"]
    used = drop_unjoinable(readings).select(*columns)
    width = bucket_micros or hot_key_width(used)
    rows = distinct_records(used).withColumn("is_change", F.lit(False)).unionByName(
        distinct_records(usable_changes(changes).select(*columns)).withColumn("is_change", F.lit(True)))
    rows = rows.select("key", "is_change", "ingested_at", F.unix_micros("ts").alias("at"), bucket_index("ts", width).alias("bucket"),
                       F.when(F.col("is_change"), F.col("ingested_at")).alias("change_landed"))

    buckets = Window.partitionBy("key").orderBy("bucket")
    others = rows.groupBy("key", "bucket").agg(F.max("change_landed").alias("hi"), F.min("change_landed").alias("lo")).select(
        "key", "bucket", F.max("hi").over(buckets.rowsBetween(Window.unboundedPreceding, -1)).alias("last_before"),
        F.min("lo").over(Window.partitionBy("key").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)).alias("first_after"))
    inside = Window.partitionBy("key", "bucket")
    up_to = F.max("change_landed").over(inside.orderBy("at").rangeBetween(Window.unboundedPreceding, 0))
    after = F.min("change_landed").over(inside.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, -1))
    seen = rows.withColumn("up_to", up_to).withColumn("after", after).join(others, ["key", "bucket"])

    lag = (F.unix_micros("ingested_at") - F.col("at"))
    of = lambda is_change, value: F.when(F.col("is_change") == is_change, value)
    seconds = lambda value: value / F.lit(float(MICROS_PER_SECOND))
    missed = F.greatest("up_to", "last_before") > F.col("ingested_at")
    newer = F.least("after", "first_after") <= F.col("ingested_at")
    return seen.groupBy("key").agg(
        F.count(of(True, F.lit(1))).alias("changes"), F.count(of(False, F.lit(1))).alias("readings"),
        seconds(F.avg(of(True, lag))).alias("change_lag_avg"), seconds(F.max(of(True, lag))).alias("change_lag_max"),
        seconds(F.avg(of(False, lag))).alias("reading_lag_avg"), seconds(F.max(of(False, lag))).alias("reading_lag_max"),
        F.count_if(~F.col("is_change") & missed).alias("missed_change"),
        F.count_if(~F.col("is_change") & newer).alias("newer_change")).where("changes > 0")


def factor_change_lag_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lags of every key's factor changes and readings."""
    return landing_lags(tables.read_readings(spark, tables_dir), tables.read_factor_changes(spark, tables_dir))


FACTOR_CHANGE_LAG_BY_KEY_SQL = """
WITH r AS (
  SELECT DISTINCT seq, key, ts, ingested_at FROM readings WHERE key IS NOT NULL AND (temp IS NOT NULL OR pressure IS NOT NULL)
), c AS (
  SELECT DISTINCT seq, key, ts, ingested_at FROM factor_changes WHERE key IS NOT NULL
), pairs AS (
  SELECT r.seq, r.key, bool_or(c.ts <= r.ts AND c.ingested_at > r.ingested_at) AS missed,
         bool_or(c.ts > r.ts AND c.ingested_at <= r.ingested_at) AS newer
  FROM r JOIN c ON r.key = c.key GROUP BY r.seq, r.key
), p AS (
  SELECT key, count(*) FILTER (missed) AS missed_change, count(*) FILTER (newer) AS newer_change FROM pairs GROUP BY key
), cl AS (
  SELECT key, count(*) AS changes, avg(epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS change_lag_avg,
         max(epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS change_lag_max FROM c GROUP BY key
), rl AS (
  SELECT key, count(*) AS readings, avg(epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS reading_lag_avg,
         max(epoch_us(ingested_at) - epoch_us(ts)) / 1e6 AS reading_lag_max FROM r GROUP BY key
)
SELECT cl.key, changes, coalesce(readings, 0) AS readings, change_lag_avg, change_lag_max, reading_lag_avg, reading_lag_max,
       coalesce(missed_change, 0) AS missed_change, coalesce(newer_change, 0) AS newer_change
FROM cl LEFT JOIN rl ON cl.key = rl.key LEFT JOIN p ON cl.key = p.key
"""
