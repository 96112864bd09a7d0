"""Data-quality jobs on the logs: rule checks, repeated records, landing lag and lateness."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorflow.functions.text import is_padded
from factorflow.functions.timefn import MICROS_PER_SECOND, bucket_index, seconds_between
from factorflow.operators.dedup import distinct_records
from factorflow.operators.neighbors import with_neighbor
from factorflow.session import work_path
from factorflow.sources import tables
from factorflow.sources.sinks import write_table

DEFAULT_LATENESS = dt.timedelta(minutes=10)
LOG_NAMES = ["readings", "factor_changes", "signal_frames", "factor_frames"]

# Landing-lag buckets: label and lower bound in seconds (upper bound is the next one's lower bound).
LAG_BUCKETS = [
    ("negative", None),
    ("0-1s", 0),
    ("1s-1m", 1),
    ("1m-10m", 60),
    ("10m-1h", 600),
    ("1h-1d", 3600),
    ("1d+", 86400),
]


def _copies(df: DataFrame) -> DataFrame:
    """One row per offset with the number of rows landed for it (copies are identical)."""
    others = [c for c in df.columns if c != "seq"]
    return df.groupBy("seq").agg(F.count("*").alias("_copies"), *[F.first(c).alias(c) for c in others])


def _flags(df: DataFrame, rules: list[tuple[str, F.Column]]) -> DataFrame:
    flagged = df.select("seq", F.explode(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])).alias("rule"))
    return flagged.where(F.col("rule").isNotNull())


def reading_rule_breaks(readings: DataFrame) -> DataFrame:
    """(seq, rule) for each reading breaking a basic rule of the readings log."""
    r = _copies(readings)
    rules = [
        ("null_key", F.col("key").isNull()),
        ("padded_key", F.coalesce(is_padded(F.col("key")), F.lit(False))),
        ("null_value", F.col("temp").isNull() & F.col("pressure").isNull()),
        ("repeated", F.col("_copies") > 1),
        ("future_ts", F.col("ts") > F.col("ingested_at")),
    ]
    return _flags(r, rules)


def validate_readings(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Flag readings that break the log's rules and write them to a quarantine table."""
    flagged = reading_rule_breaks(tables.read_readings(spark, tables_dir))
    return write_table(flagged, quarantine or work_path(spark, "quarantine", "readings_rules"))


def change_rule_breaks(changes: DataFrame, seq_bucket: int = 1 << 20) -> DataFrame:
    """(seq, rule) for each change breaking a rule of the changelog."""
    c = _copies(changes)
    keyed = c.where(F.col("key").isNotNull())
    with_prev = with_neighbor(keyed, key="key", order=["seq"], bucket=F.floor(F.col("seq") / F.lit(seq_bucket)),
                              fields=["ts"], direction="prev", alias="_prev")
    backwards = with_prev.where(F.col("ts") < F.col("_prev.ts")).select("seq", F.lit("ts_backwards").alias("rule"))
    rules = [
        ("null_key", F.col("key").isNull()),
        ("padded_key", F.coalesce(is_padded(F.col("key")), F.lit(False))),
        ("repeated", F.col("_copies") > 1),
        ("bad_tombstone", (F.col("deleted") & F.col("signalscalefactor").isNotNull())
         | (~F.col("deleted") & F.col("signalscalefactor").isNull())),
    ]
    return _flags(c, rules).unionByName(backwards)


def validate_factor_changes(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Flag changelog records that break its rules and write them to a quarantine table."""
    flagged = change_rule_breaks(tables.read_factor_changes(spark, tables_dir))
    return write_table(flagged, quarantine or work_path(spark, "quarantine", "factor_change_rules"))


def repeated_records(logs: dict[str, DataFrame]) -> DataFrame:
    """(log, seq) of offsets landed more than once, with the number of copies."""
    parts = []
    for name, df in logs.items():
        parts.append(df.groupBy("seq").agg(F.count("*").alias("copies"), F.first("ingested_at").alias("ingested_at"))
                     .where(F.col("copies") > 1).select(F.lit(name).alias("log"), "seq", "copies", "ingested_at"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repeated_records_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offsets landed more than once in each of the four logs."""
    return repeated_records({name: tables.read_table(spark, tables_dir, name) for name in LOG_NAMES})


def lag_profile(logs: dict[str, DataFrame]) -> DataFrame:
    """Records and greatest lag per (log, lag bucket), lag being landing time minus record time."""
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("ts")
    # Evaluate from the highest bound down so the first true bound wins.
    bucket = F.when(lag_us >= 86400 * MICROS_PER_SECOND, "1d+")
    for label, lower in reversed(LAG_BUCKETS[1:-1]):
        bucket = bucket.when(lag_us >= lower * MICROS_PER_SECOND, label)
    bucket = bucket.otherwise("negative")
    parts = []
    for name, df in logs.items():
        d = distinct_records(df.select("seq", "ts", "ingested_at"))
        parts.append(d.select(F.lit(name).alias("log"), bucket.alias("bucket"), lag_us.alias("_lag")))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("log", "bucket").agg(F.count("*").alias("records"),
                                          (F.max("_lag") / F.lit(float(MICROS_PER_SECOND))).alias("max_lag_seconds"))


def ingest_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long records take from record time to landing, in both logs."""
    return lag_profile({"readings": tables.read_readings(spark, tables_dir),
                        "factor_changes": tables.read_factor_changes(spark, tables_dir)})


def lateness(readings: DataFrame, allowance: dt.timedelta = DEFAULT_LATENESS, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Flag readings more than ``allowance`` behind the newest record time already seen.

    "Already seen" is every reading before it in arrival order ``(ingested_at,
    seq)``, over all keys. A single global running maximum would run in one
    task; instead arrival time is cut into buckets sized from the data (about
    ``rows_per_bucket`` rows each), the running maximum runs within each bucket
    and each bucket starts from the maximum of all earlier buckets, taken from a
    table with one row per bucket.
    """
    # Sizing reads the raw rows (a scan, no shuffle); copies only make the count an upper bound.
    stats = readings.agg(F.count("*").alias("n"), F.min(F.unix_micros("ingested_at")).alias("lo"),
                         F.max(F.unix_micros("ingested_at")).alias("hi")).first()
    d = distinct_records(readings)
    n = stats["n"] or 0
    buckets = max(1, -(-n // rows_per_bucket))
    width = max(1, ((stats["hi"] or 0) - (stats["lo"] or 0)) // buckets + 1)
    d = d.withColumn("_b", bucket_index("ingested_at", width))
    inner = Window.partitionBy("_b").orderBy("ingested_at", "seq").rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_inner_max", F.max("ts").over(inner))
    per_bucket = d.groupBy("_b").agg(F.max("ts").alias("_bmax"))
    carry = per_bucket.withColumn(
        "_carry", F.max("_bmax").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_b", "_carry")
    # One row per bucket: bounded by the bucket count chosen above.
    d = d.join(F.broadcast(carry), "_b", "left")
    high = F.greatest("_inner_max", "_carry")
    behind = seconds_between(high, F.col("ts"))
    allowance_s = allowance.total_seconds()
    return d.select("seq", "key", "ts", "ingested_at", behind.alias("behind_seconds"),
                    F.coalesce(behind > F.lit(allowance_s), F.lit(False)).alias("late"))


def late_reading_flags(spark: SparkSession, tables_dir: str, allowance: dt.timedelta = DEFAULT_LATENESS) -> DataFrame:
    """Mark readings that arrive later than the allowance behind the newest record time seen."""
    return lateness(tables.read_readings(spark, tables_dir), allowance)


REPEATED_RECORDS_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS log, seq, count(*) AS copies, any_value(ingested_at) AS ingested_at FROM {n} GROUP BY seq HAVING count(*) > 1"
    for n in LOG_NAMES
)

INGEST_LAG_PROFILE_SQL = """
WITH u AS (
  SELECT 'readings' AS log, epoch_us(ingested_at) - epoch_us(ts) AS lag FROM (SELECT DISTINCT seq, ts, ingested_at FROM readings)
  UNION ALL
  SELECT 'factor_changes', epoch_us(ingested_at) - epoch_us(ts) FROM (SELECT DISTINCT seq, ts, ingested_at FROM factor_changes)
)
SELECT log,
  CASE WHEN lag < 0 THEN 'negative' WHEN lag < 1000000 THEN '0-1s' WHEN lag < 60000000 THEN '1s-1m'
       WHEN lag < 600000000 THEN '1m-10m' WHEN lag < 3600000000 THEN '10m-1h' WHEN lag < 86400000000 THEN '1h-1d'
       ELSE '1d+' END AS bucket,
  count(*) AS records, max(lag) / 1000000.0 AS max_lag_seconds
FROM u GROUP BY ALL
"""

LATE_READING_FLAGS_SQL = """
WITH d AS (SELECT DISTINCT * FROM readings),
h AS (
  SELECT *, max(ts) OVER (ORDER BY ingested_at, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM d
)
SELECT seq, key, ts, ingested_at, (epoch_us(high) - epoch_us(ts)) / 1000000.0 AS behind_seconds,
       coalesce((epoch_us(high) - epoch_us(ts)) / 1000000.0 > 600, false) AS late
FROM h
"""

# Unicode White_Space as an RE2 class, for the reference SQL.
_WS = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

VALIDATE_READINGS_SQL = f"""
WITH g AS (
  SELECT seq, count(*) AS n, any_value(key) AS key, any_value(temp) AS temp, any_value(pressure) AS pressure,
         any_value(ts) AS ts, any_value(ingested_at) AS ia
  FROM readings GROUP BY seq
)
SELECT seq, 'null_key' AS rule FROM g WHERE key IS NULL
UNION ALL SELECT seq, 'padded_key' FROM g WHERE regexp_matches(key, '^{_WS}') OR regexp_matches(key, '{_WS}$')
UNION ALL SELECT seq, 'null_value' FROM g WHERE temp IS NULL AND pressure IS NULL
UNION ALL SELECT seq, 'repeated' FROM g WHERE n > 1
UNION ALL SELECT seq, 'future_ts' FROM g WHERE ts > ia
"""

VALIDATE_FACTOR_CHANGES_SQL = f"""
WITH g AS (
  SELECT seq, count(*) AS n, any_value(key) AS key, any_value(signalscalefactor) AS f, any_value(deleted) AS d,
         any_value(ts) AS ts
  FROM factor_changes GROUP BY seq
), o AS (
  SELECT seq, ts, lag(ts) OVER (PARTITION BY key ORDER BY seq) AS prev_ts FROM g WHERE key IS NOT NULL
)
SELECT seq, 'null_key' AS rule FROM g WHERE key IS NULL
UNION ALL SELECT seq, 'padded_key' FROM g WHERE regexp_matches(key, '^{_WS}') OR regexp_matches(key, '{_WS}$')
UNION ALL SELECT seq, 'repeated' FROM g WHERE n > 1
UNION ALL SELECT seq, 'bad_tombstone' FROM g WHERE (d AND f IS NOT NULL) OR (NOT d AND f IS NULL)
UNION ALL SELECT seq, 'ts_backwards' FROM o WHERE ts < prev_ts
"""
