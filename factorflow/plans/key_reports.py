"""Reports on sensor keys and raw reading values: volumes, hot keys, coverage gaps and near misses.

Keys compare exactly as stored throughout; a record landed twice counts once
(by ``seq``). Per-key counts deduplicate on ``seq`` first (a shuffle on a nearly
unique column) and then aggregate by key with partial aggregation, so a hot key
never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorflow.functions.text import normalize_key
from factorflow.operators.dedup import distinct_records
from factorflow.session import checkpointed, lookup, ship_package
from factorflow.sources import tables

DEFAULT_TOP_K = 20


def _readings(spark, tables_dir):
    return tables.read_readings(spark, tables_dir)


def _changes(spark, tables_dir):
    return tables.read_factor_changes(spark, tables_dir)


def reading_counts(readings: DataFrame) -> DataFrame:
    """Distinct reading offsets per non-null key."""
    return distinct_records(readings.select("seq", "key")).where(F.col("key").isNotNull()).groupBy("key").agg(
        F.count("*").alias("readings")
    )


def top_keys(readings: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` keys with most readings and their share of all distinct readings."""
    # One row per key (null included), checkpointed so the total and the top-k read it, not the readings.
    counts = checkpointed(distinct_records(readings.select("seq", "key")).groupBy("key").agg(F.count("*").alias("readings")))
    total = counts.agg(F.sum("readings")).first()[0] or 0
    # Top-k is taken per partition and merged, so only k rows reach the ranking step.
    top = counts.where(F.col("key").isNotNull()).orderBy(F.desc("readings"), F.asc("key")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("readings"), F.asc("key"))).cast("int"))
    share = (F.col("readings") / F.lit(total)) if total else F.lit(None).cast("double")
    return ranked.select("rank", "key", "readings", share.cast("double").alias("share"))


def top_reading_keys(spark: SparkSession, tables_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Rank the keys sending the most readings with their share, exposing hot keys."""
    return top_keys(_readings(spark, tables_dir), k)


def value_profile(readings: DataFrame) -> DataFrame:
    """Per-key counts, null readings and value ranges."""
    distinct = distinct_records(readings).where(F.col("key").isNotNull())
    return distinct.groupBy("key").agg(
        F.count("*").alias("readings"),
        F.count(F.when(F.col("temp").isNull() & F.col("pressure").isNull(), 1)).alias("null_values"),
        F.min("temp").alias("temp_min"), F.max("temp").alias("temp_max"),
        F.min("pressure").alias("pressure_min"), F.max("pressure").alias("pressure_max"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )


def reading_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw reading values per key, for validation before scaling."""
    return value_profile(_readings(spark, tables_dir))


def activity(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """One line per key across both logs: counts and first/last record times."""
    r = distinct_records(readings.select("seq", "key", "ts")).where(F.col("key").isNotNull()).groupBy("key").agg(
        F.count("*").alias("readings"), F.min("ts").alias("first_reading"), F.max("ts").alias("last_reading"))
    c = distinct_records(changes.select("seq", "key", "ts")).where(F.col("key").isNotNull()).groupBy("key").agg(
        F.count("*").alias("changes"), F.min("ts").alias("first_change"), F.max("ts").alias("last_change"))
    j = r.join(c, "key", "full_outer")
    return j.select("key", F.coalesce("readings", F.lit(0)).alias("readings"), F.coalesce("changes", F.lit(0)).alias("changes"),
                    "first_reading", "last_reading", "first_change", "last_change")


def key_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity line per key: readings and changes, and when each started and stopped."""
    return activity(_readings(spark, tables_dir), _changes(spark, tables_dir))


def keys_of(log: DataFrame) -> DataFrame:
    """The different non-null keys of a log, stored, so that later steps work on them instead of on raw rows."""
    return checkpointed(log.where(F.col("key").isNotNull()).select("key").distinct())


def reading_keys_without_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that send readings but never appear in the factor changelog."""
    readings = _readings(spark, tables_dir)
    orphans = lookup(keys_of(readings).join(keys_of(_changes(spark, tables_dir)), "key", "left_anti"))
    # Only readings of these keys are checked for copies, which takes memory for each of them.
    return reading_counts(readings.join(orphans, "key", "left_semi"))


def factor_keys_without_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with factor changes but no readings at all."""
    reading_keys = _readings(spark, tables_dir).where(F.col("key").isNotNull()).select("key").distinct()
    counts = distinct_records(_changes(spark, tables_dir).select("seq", "key")).where(F.col("key").isNotNull()).groupBy(
        "key").agg(F.count("*").alias("changes"))
    return counts.join(reading_keys, "key", "left_anti")


def near_misses(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """Reading keys with no exact factor key that match one after normalisation.

    Normalisation (NFKC, White_Space trimmed, full lower case) runs on distinct
    keys only, never on raw rows.
    """
    ship_package(readings.sparkSession)
    factor_keys = keys_of(changes)
    orphans = checkpointed(keys_of(readings).join(factor_keys, "key", "left_anti"))
    o = orphans.select(F.col("key").alias("reading_key"), normalize_key(F.col("key")).alias("_norm"))
    f = factor_keys.select(F.col("key").alias("factor_key"), normalize_key(F.col("key")).alias("_norm"))
    pairs = checkpointed(o.join(f, "_norm", "inner").select("reading_key", "factor_key"))
    counts = reading_counts(readings.join(lookup(pairs.select(F.col("reading_key").alias("key")).distinct()), "key", "left_semi"))
    return pairs.join(counts.withColumnRenamed("key", "reading_key"), "reading_key").select("reading_key", "factor_key", "readings")


def near_miss_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading keys that would match a factor key after normalising case, white space and compatibility forms."""
    return near_misses(_readings(spark, tables_dir), _changes(spark, tables_dir))


TOP_READING_KEYS_SQL = """
WITH d AS (SELECT DISTINCT seq, key FROM readings),
c AS (SELECT key, count(*) AS readings FROM d WHERE key IS NOT NULL GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY readings DESC, encode(key)) AS INTEGER) AS rank, key, readings,
       readings / (SELECT count(*) FROM d) AS share
FROM c ORDER BY readings DESC, encode(key) LIMIT 20
"""

READING_VALUE_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings WHERE key IS NOT NULL)
SELECT key, count(*) AS readings, count(*) FILTER (WHERE temp IS NULL AND pressure IS NULL) AS null_values,
       min(temp) AS temp_min, max(temp) AS temp_max, min(pressure) AS pressure_min, max(pressure) AS pressure_max,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM d GROUP BY key
"""

KEY_ACTIVITY_SQL = """
WITH r AS (SELECT key, count(DISTINCT seq) AS n, min(ts) AS a, max(ts) AS b FROM readings WHERE key IS NOT NULL GROUP BY key),
c AS (SELECT key, count(DISTINCT seq) AS n, min(ts) AS a, max(ts) AS b FROM factor_changes WHERE key IS NOT NULL GROUP BY key)
SELECT coalesce(r.key, c.key) AS key, coalesce(r.n, 0) AS readings, coalesce(c.n, 0) AS changes,
       r.a AS first_reading, r.b AS last_reading, c.a AS first_change, c.b AS last_change
FROM r FULL OUTER JOIN c ON r.key = c.key
"""

READING_KEYS_WITHOUT_FACTOR_SQL = """
SELECT key, count(DISTINCT seq) AS readings FROM readings
WHERE key IS NOT NULL AND key NOT IN (SELECT key FROM factor_changes WHERE key IS NOT NULL)
GROUP BY key
"""

FACTOR_KEYS_WITHOUT_READINGS_SQL = """
SELECT key, count(DISTINCT seq) AS changes FROM factor_changes
WHERE key IS NOT NULL AND key NOT IN (SELECT key FROM readings WHERE key IS NOT NULL)
GROUP BY key
"""
