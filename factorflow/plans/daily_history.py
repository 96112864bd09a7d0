"""Scaled history kept current by one run per landing day.

The table at a path of the caller's choice is a log of actions, one folder for each
landing day: inserts of new readings, and updates and deletes of earlier ones that late
factor changes affect. :func:`scaled_history` reads the history from it. A day's run
looks only at what landed by then and at the folders of earlier days, so running it
again leaves the table as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.functions.timefn import utc_date
from factorflow.operators.changelog import usable_changes
from factorflow.operators.scale import drop_unjoinable
from factorflow.plans.live import restate_actions
from factorflow.plans.replay import replay_scaled
from factorflow.session import fresh_path, lookup
from factorflow.sources import tables
from factorflow.sources.sinks import write_table

ACTIONS = "seq bigint, action string, key string, ts timestamp, temp int, pressure int, day date"
ACTION_COLUMNS = ["day", "seq", "action", "key", "ts", "temp", "pressure"]


def read_actions(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(ACTIONS).parquet(table)


def scaled_history(actions: DataFrame) -> DataFrame:
    """The scaled readings that the actions leave: the last one of each ``seq``, unless it is a delete."""
    last = actions.groupBy("seq").agg(F.max_by(F.struct("action", "key", "ts", "temp", "pressure"), "day").alias("last"))
    return last.select("seq", "last.*").where("action <> 'delete'").drop("action")


def advance_day(readings: DataFrame, changes: DataFrame, table: str, day: dt.date) -> None:
    """Bring the history at ``table`` from the end of the day before to the end of ``day``.

    Only readings that landed on the day, and earlier ones at or after a change of their key
    that landed on it, are scaled again and compared with the history.
    """
    spark = readings.sparkSession
    start = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
    landed_before = lambda instant: F.col("ingested_at") < F.lit(instant).cast("timestamp")
    known = changes.where(landed_before(start + dt.timedelta(days=1)))
    late = lookup(usable_changes(known).where(~landed_before(start)).groupBy("key").agg(F.min("ts").alias("changed_from")))
    landed = drop_unjoinable(readings).where(landed_before(start + dt.timedelta(days=1)))
    affected = write_table(
        landed.join(late, "key", "left").where(~landed_before(start) | (F.col("ts") >= F.col("changed_from"))).drop("changed_from"),
        fresh_path(spark, "affected_readings"))
    earlier = read_actions(spark, table).where(F.col("day") < F.lit(day))
    before = scaled_history(earlier.join(affected.select("seq"), "seq", "left_semi"))
    restate_actions(before, replay_scaled(affected, known)).write.mode("overwrite").parquet(f"{table}/day={day.isoformat()}")


def advance_scaled_history(spark: SparkSession, tables_dir: str, table: str | None = None, days: list[dt.date] | None = None) -> DataFrame:
    """Run the given landing days in order, or all days on which anything landed; return the table of actions."""
    readings, changes = tables.read_readings(spark, tables_dir), tables.read_factor_changes(spark, tables_dir)
    table = table or fresh_path(spark, "advance_scaled_history")
    spark.createDataFrame([], ACTIONS).write.mode("append").partitionBy("day").parquet(table)  # exists from the first run on
    if days is None:
        landing_day = utc_date("ingested_at").alias("day")
        days = [r["day"] for r in readings.select(landing_day).union(changes.select(landing_day)).distinct().collect()]
    for day in sorted(days):
        advance_day(readings, changes, table, day)
    return read_actions(spark, table).select(*ACTION_COLUMNS)


ADVANCE_SCALED_HISTORY_SQL = """
WITH r AS (
  SELECT DISTINCT *, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS landed FROM readings
  WHERE key IS NOT NULL AND (temp IS NOT NULL OR pressure IS NOT NULL)
), c AS (
  SELECT DISTINCT *, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS landed FROM factor_changes WHERE key IS NOT NULL
), days AS (
  SELECT day, lead(day) OVER (ORDER BY day) AS next_day FROM (SELECT landed AS day FROM r UNION SELECT landed FROM c)
), m AS (
  SELECT day, next_day, r.seq, r.key, r.ts, r.temp, r.pressure, c.signalscalefactor AS f, c.deleted,
         row_number() OVER (PARTITION BY day, r.seq ORDER BY c.ts DESC, c.seq DESC) AS rn
  FROM days JOIN r ON r.landed <= day JOIN c ON c.key = r.key AND c.ts <= r.ts AND c.landed <= day
), h AS (
  SELECT day, next_day, seq, key, ts,
    CAST(((CAST(temp AS BIGINT) * f + 2147483648) & 4294967295) - 2147483648 AS INTEGER) AS temp,
    CAST(((CAST(pressure AS BIGINT) * f + 2147483648) & 4294967295) - 2147483648 AS INTEGER) AS pressure
  FROM m WHERE rn = 1 AND NOT deleted
), o AS (SELECT * FROM h WHERE next_day IS NOT NULL)
SELECT coalesce(n.day, o.next_day) AS day, coalesce(n.seq, o.seq) AS seq,
  CASE WHEN o.seq IS NULL THEN 'insert' WHEN n.seq IS NULL THEN 'delete' ELSE 'update' END AS action,
  coalesce(n.key, o.key) AS key, coalesce(n.ts, o.ts) AS ts, n.temp, n.pressure
FROM o FULL OUTER JOIN h n ON n.day = o.next_day AND n.seq = o.seq
WHERE o.seq IS NULL OR n.seq IS NULL OR n.temp IS DISTINCT FROM o.temp OR n.pressure IS DISTINCT FROM o.pressure
"""
