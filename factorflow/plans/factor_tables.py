"""Jobs over the factor changelog: the current table, time travel, compaction and history views."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorflow.functions.timefn import utc_date
from factorflow.operators import changelog as cl
from factorflow.operators.dedup import distinct_records
from factorflow.session import work_path
from factorflow.sources import tables
from factorflow.sources.sinks import write_table

UTC = dt.timezone.utc
DEFAULT_SNAPSHOT_AT = dt.datetime(2026, 4, 9, 12, 0, tzinfo=UTC)
DEFAULT_DIFF_FROM = dt.datetime(2026, 4, 8, 0, 0, tzinfo=UTC)
DEFAULT_DIFF_TO = dt.datetime(2026, 4, 9, 0, 0, tzinfo=UTC)
DEFAULT_TOMBSTONE_RETENTION = dt.timedelta(hours=24)


def _changes(spark, tables_dir):
    return tables.read_factor_changes(spark, tables_dir)


def latest_factor_by_key(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The current factor of each live key, written as the lookup table the scaling join reads."""
    snapshot = cl.latest_by_key(_changes(spark, tables_dir))
    return write_table(snapshot, output or work_path(spark, "latest_factor_by_key"))


def factor_snapshot_at(spark: SparkSession, tables_dir: str, instant: dt.datetime = DEFAULT_SNAPSHOT_AT) -> DataFrame:
    """The factor table as it stood at ``instant``, from the changes landed by then."""
    return cl.snapshot_at(_changes(spark, tables_dir), instant)


def snapshot_diff(changes: DataFrame, before: dt.datetime, after: dt.datetime) -> DataFrame:
    """Keys whose factor state differs between two instants of the factor table."""
    a = cl.snapshot_at(changes, before).select("key", F.col("signalscalefactor").alias("factor_before"), F.lit(True).alias("_a"))
    b = cl.snapshot_at(changes, after).select("key", F.col("signalscalefactor").alias("factor_after"), F.lit(True).alias("_b"))
    j = a.join(b, "key", "full_outer")
    same = F.col("_a").isNotNull() & F.col("_b").isNotNull() & F.col("factor_before").eqNullSafe(F.col("factor_after"))
    return j.where(~same).select("key", "factor_before", "factor_after")


def factor_snapshot_diff(spark: SparkSession, tables_dir: str, before: dt.datetime = DEFAULT_DIFF_FROM,
                         after: dt.datetime = DEFAULT_DIFF_TO) -> DataFrame:
    """Which keys gained, lost or changed their factor between two instants."""
    return snapshot_diff(_changes(spark, tables_dir), before, after)


def compact_factor_log(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Compact the changelog to the last record of each key, tombstones included, replacing the previous table."""
    compacted = cl.compact(_changes(spark, tables_dir))
    return write_table(compacted, output or work_path(spark, "compact_factor_log"))


def purge_old_tombstones(spark: SparkSession, tables_dir: str,
                         retention: dt.timedelta = DEFAULT_TOMBSTONE_RETENTION) -> DataFrame:
    """Compacted log without tombstones landed before (latest landing - retention)."""
    changes = _changes(spark, tables_dir)
    latest = changes.agg(F.max("ingested_at").alias("m")).first()["m"]
    compacted = cl.compact(changes)
    if latest is None:
        return compacted
    horizon = F.lit(latest).cast("timestamp") - F.make_dt_interval(secs=F.lit(retention.total_seconds()))
    return cl.purge_tombstones(compacted, horizon)


def factor_validity_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-key validity intervals in record time of every non-tombstone change."""
    distinct = distinct_records(_changes(spark, tables_dir))
    return cl.validity_intervals(distinct).select("key", "signalscalefactor", "seq", "valid_from", "valid_to")


def factor_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each change annotated with the key's previous state and whether it changed anything."""
    return cl.transitions(_changes(spark, tables_dir))


def change_stats(changes: DataFrame) -> DataFrame:
    """Per-key summary of a changelog's history."""
    distinct = distinct_records(cl.usable_changes(changes))
    return distinct.groupBy("key").agg(
        F.count("*").alias("changes"),
        F.count(F.when(F.col("deleted"), 1)).alias("tombstones"),
        F.count_distinct("signalscalefactor").alias("distinct_factors"),
        F.min("ingested_at").alias("first_landed"),
        F.max("ingested_at").alias("last_landed"),
        F.max_by("deleted", "seq").alias("ends_deleted"),
    )


def factor_change_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each key changed, was deleted, how many factors it used, whether it ends deleted."""
    return change_stats(_changes(spark, tables_dir))


def daily_snapshots(changes: DataFrame) -> DataFrame:
    """The factor table at the end of every landing day, one row per (day, live key).

    Each day's changes merge into the table in day order: per key the change
    with the greatest ``seq`` so far decides, and a tombstone deletes the key.
    The per-key work is on one row per (key, day with changes), never on raw rows.
    """
    usable = cl.usable_changes(changes).withColumn("day", utc_date("ingested_at"))
    state = F.struct("seq", "signalscalefactor", "ts", "deleted")
    per_day = usable.groupBy("key", "day").agg(F.max(state).alias("_day_last"))
    # Changes that apply to no key count as landed too.
    days = changes.agg(F.min(utc_date("ingested_at")).alias("lo"), F.max(utc_date("ingested_at")).alias("hi")).first()
    if days["lo"] is None:
        return per_day.select("day", "key", F.lit(None).cast("int").alias("signalscalefactor"),
                              F.lit(None).cast("bigint").alias("seq"), F.lit(None).cast("timestamp").alias("ts")).limit(0)
    w = Window.partitionBy("key").orderBy("day")
    merged = per_day.withColumn("_state", F.max("_day_last").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    merged = merged.withColumn("_until", F.coalesce(F.date_sub(F.lead("day").over(w), 1), F.lit(days["hi"])))
    spread = merged.withColumn("day", F.explode(F.sequence("day", "_until")))
    live = spread.where(~F.col("_state.deleted"))
    return live.select("day", "key", F.col("_state.signalscalefactor").alias("signalscalefactor"),
                       F.col("_state.seq").alias("seq"), F.col("_state.ts").alias("ts"))


def daily_factor_snapshots(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """End-of-day versions of the factor table, written with one readable partition per day."""
    snapshots = daily_snapshots(_changes(spark, tables_dir))
    written = write_table(snapshots, output or work_path(spark, "daily_factor_snapshots"), partition_by=["day"])
    return written.select("day", "key", "signalscalefactor", "seq", "ts")


LATEST_FACTOR_BY_KEY_SQL = """
SELECT key, signalscalefactor, seq, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
  FROM factor_changes WHERE key IS NOT NULL
) WHERE rn = 1 AND NOT deleted
"""

COMPACT_FACTOR_LOG_SQL = """
SELECT DISTINCT c.seq, c.key, c.ts, c.ingested_at, c.signalscalefactor, c.deleted
FROM factor_changes c
JOIN (SELECT key, max(seq) AS seq FROM factor_changes WHERE key IS NOT NULL GROUP BY key) m
  ON c.key = m.key AND c.seq = m.seq
"""

FACTOR_VALIDITY_INTERVALS_SQL = """
WITH c AS (SELECT DISTINCT * FROM factor_changes WHERE key IS NOT NULL),
i AS (
  SELECT key, signalscalefactor, seq, deleted, ts AS valid_from,
         lead(ts) OVER (PARTITION BY key ORDER BY ts, seq) AS valid_to
  FROM c
)
SELECT key, signalscalefactor, seq, valid_from, valid_to FROM i WHERE NOT deleted
"""

FACTOR_TRANSITIONS_SQL = """
WITH c AS (SELECT DISTINCT * FROM factor_changes WHERE key IS NOT NULL),
p AS (
  SELECT *, lag(seq) OVER w AS prev_seq, lag(signalscalefactor) OVER w AS pf, lag(deleted) OVER w AS pd
  FROM c WINDOW w AS (PARTITION BY key ORDER BY seq)
)
SELECT key, seq, ts, signalscalefactor, deleted, prev_seq,
       CASE WHEN prev_seq IS NOT NULL AND NOT pd THEN pf END AS prev_factor,
       (CASE WHEN prev_seq IS NOT NULL AND NOT pd THEN pf END) IS DISTINCT FROM
       (CASE WHEN NOT deleted THEN signalscalefactor END) AS changed
FROM p
"""

FACTOR_CHANGE_STATS_SQL = """
WITH c AS (SELECT DISTINCT * FROM factor_changes WHERE key IS NOT NULL)
SELECT key, count(*) AS changes, count(*) FILTER (WHERE deleted) AS tombstones,
       count(DISTINCT signalscalefactor) AS distinct_factors,
       min(ingested_at) AS first_landed, max(ingested_at) AS last_landed,
       arg_max(deleted, seq) AS ends_deleted
FROM c GROUP BY key
"""

_SNAPSHOT_SQL = """
SELECT key, signalscalefactor, seq, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
  FROM factor_changes WHERE key IS NOT NULL AND ingested_at <= TIMESTAMPTZ '{instant}'
) WHERE rn = 1 AND NOT deleted
"""

FACTOR_SNAPSHOT_AT_SQL = _SNAPSHOT_SQL.format(instant="2026-04-09 12:00:00+00")

FACTOR_SNAPSHOT_DIFF_SQL = """
WITH a AS ({before}), b AS ({after})
SELECT coalesce(a.key, b.key) AS key, a.signalscalefactor AS factor_before, b.signalscalefactor AS factor_after
FROM a FULL OUTER JOIN b ON a.key = b.key
WHERE a.key IS NULL OR b.key IS NULL OR a.signalscalefactor IS DISTINCT FROM b.signalscalefactor
""".format(before=_SNAPSHOT_SQL.format(instant="2026-04-08 00:00:00+00"),
           after=_SNAPSHOT_SQL.format(instant="2026-04-09 00:00:00+00"))

PURGE_OLD_TOMBSTONES_SQL = """
WITH k AS (
  SELECT DISTINCT c.seq, c.key, c.ts, c.ingested_at, c.signalscalefactor, c.deleted
  FROM factor_changes c
  JOIN (SELECT key, max(seq) AS seq FROM factor_changes WHERE key IS NOT NULL GROUP BY key) m
    ON c.key = m.key AND c.seq = m.seq
)
SELECT * FROM k
WHERE NOT (deleted AND ingested_at < (SELECT max(ingested_at) FROM factor_changes) - INTERVAL 24 HOUR)
"""

DAILY_FACTOR_SNAPSHOTS_SQL = """
WITH c AS (
  SELECT DISTINCT *, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS landed FROM factor_changes
), days AS (
  SELECT CAST(unnest(generate_series(CAST(min(landed) AS TIMESTAMP), CAST(max(landed) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
  FROM c
), s AS (
  SELECT d.day, c.key, c.signalscalefactor, c.seq, c.ts, c.deleted,
         row_number() OVER (PARTITION BY d.day, c.key ORDER BY c.seq DESC) AS rn
  FROM days d JOIN c ON c.landed <= d.day AND c.key IS NOT NULL
)
SELECT day, key, signalscalefactor, seq, ts FROM s WHERE rn = 1 AND NOT deleted
"""
