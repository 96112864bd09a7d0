"""Record-time replay: scale each reading by the factor in force for its key at the reading's time.

This is the batch form of the live scaling query. Changes apply in record time
(``ts``, ties by ``seq``), so a late reading gets the factor that was in force
when it was recorded. Readings without a factor in force, or whose factor was
deleted by a tombstone, yield nothing. Products wrap to 32 bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.functions.arith import exact_product, mul_int32, overflows_int32
from factorflow.operators.asof import asof_join
from factorflow.operators.changelog import latest_by_key
from factorflow.operators.dedup import distinct_records
from factorflow.operators.scale import drop_unjoinable, scale_columns
from factorflow.session import lookup, work_path
from factorflow.sources import tables
from factorflow.sources.sinks import write_table

READING_COLUMNS = ["key", "ts", "seq", "temp", "pressure"]
ENRICHED_COLUMNS = READING_COLUMNS + ["signalscalefactor", "factor_seq", "factor_ts"]


def enrich_asof(readings: DataFrame, changes: DataFrame, strategy: str = "auto") -> DataFrame:
    """Each distinct usable reading with the live change in force at its ``ts``; unscaled."""
    usable = drop_unjoinable(readings).select(*READING_COLUMNS)
    matched = asof_join(usable, changes, how="inner", strategy=strategy, distinct_on="seq")
    return matched.where(~F.col("deleted")).select(*ENRICHED_COLUMNS)


def replay_scaled(readings: DataFrame, changes: DataFrame, strategy: str = "auto") -> DataFrame:
    """Scaled readings of the record-time replay: key, ts, seq, temp, pressure."""
    return scale_columns(enrich_asof(readings, changes, strategy).drop("factor_seq", "factor_ts"))


def scale_latest(readings: DataFrame, changes: DataFrame) -> DataFrame:
    """Scale every usable reading by its key's current factor, whatever the times."""
    # Copies are dropped first: with too many keys to broadcast, both sides then reach the join in shuffles of
    # their own, where Spark can split a hot key.
    current = lookup(latest_by_key(changes).select("key", "signalscalefactor"))
    usable = distinct_records(drop_unjoinable(readings).select(*READING_COLUMNS))
    return scale_columns(usable.join(current, "key")).select(*READING_COLUMNS)


def overflows(enriched: DataFrame) -> DataFrame:
    """Matched readings whose exact product leaves the 32-bit range, with exact and wrapped values."""
    t_exact = exact_product("temp", "signalscalefactor")
    p_exact = exact_product("pressure", "signalscalefactor")
    out = enriched.select(
        "seq", "key", "signalscalefactor", t_exact.alias("temp_exact"), p_exact.alias("pressure_exact"),
        mul_int32("temp", "signalscalefactor").alias("temp"), mul_int32("pressure", "signalscalefactor").alias("pressure"),
    )
    return out.where(overflows_int32(F.col("temp_exact")) | overflows_int32(F.col("pressure_exact")))


def _load(spark, tables_dir):
    return tables.read_readings(spark, tables_dir), tables.read_factor_changes(spark, tables_dir)


def replay_scaled_history(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Batch replay of history, written to an output table that replaces the previous run."""
    readings, changes = _load(spark, tables_dir)
    output = output or work_path(spark, "replay_scaled_history")
    return write_table(replay_scaled(readings, changes), output)


def enrich_readings_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with the factor in force at their record time, values left unscaled for audit."""
    readings, changes = _load(spark, tables_dir)
    return enrich_asof(readings, changes)


def scale_with_latest_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading scaled by its key's current factor, as when the table is loaded first."""
    readings, changes = _load(spark, tables_dir)
    return scale_latest(readings, changes)


def overflow_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replayed readings whose product overflowed 32 bits, with exact and wrapped values."""
    readings, changes = _load(spark, tables_dir)
    return overflows(enrich_asof(readings, changes))


# Reference SQL (DuckDB) for the record-time replay, used to check the Spark plans.
_ASOF_MATCH_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM readings
  WHERE key IS NOT NULL AND (temp IS NOT NULL OR pressure IS NOT NULL)
), c AS (
  SELECT DISTINCT * FROM factor_changes WHERE key IS NOT NULL
), m AS (
  SELECT r.key, r.ts, r.seq, r.temp, r.pressure, c.signalscalefactor, c.deleted,
         c.seq AS factor_seq, c.ts AS factor_ts,
         row_number() OVER (PARTITION BY r.seq ORDER BY c.ts DESC, c.seq DESC) AS rn
  FROM r JOIN c ON r.key = c.key AND c.ts <= r.ts
)
"""

ENRICH_READINGS_ASOF_SQL = _ASOF_MATCH_SQL + """
SELECT key, ts, seq, temp, pressure, signalscalefactor, factor_seq, factor_ts
FROM m WHERE rn = 1 AND NOT deleted
"""

REPLAY_SCALED_HISTORY_SQL = _ASOF_MATCH_SQL + """
SELECT key, ts, seq,
  CAST(((CAST(temp AS BIGINT) * signalscalefactor + 2147483648) & 4294967295) - 2147483648 AS INTEGER) AS temp,
  CAST(((CAST(pressure AS BIGINT) * signalscalefactor + 2147483648) & 4294967295) - 2147483648 AS INTEGER) AS pressure
FROM m WHERE rn = 1 AND NOT deleted
"""

OVERFLOW_AUDIT_SQL = _ASOF_MATCH_SQL + """
, e AS (
  SELECT seq, key, signalscalefactor,
         CAST(temp AS BIGINT) * signalscalefactor AS temp_exact,
         CAST(pressure AS BIGINT) * signalscalefactor AS pressure_exact
  FROM m WHERE rn = 1 AND NOT deleted
)
SELECT seq, key, signalscalefactor, temp_exact, pressure_exact,
  CAST(((temp_exact + 2147483648) & 4294967295) - 2147483648 AS INTEGER) AS temp,
  CAST(((pressure_exact + 2147483648) & 4294967295) - 2147483648 AS INTEGER) AS pressure
FROM e
WHERE temp_exact NOT BETWEEN -2147483648 AND 2147483647
   OR pressure_exact NOT BETWEEN -2147483648 AND 2147483647
"""

SCALE_WITH_LATEST_FACTOR_SQL = """
WITH c AS (
  SELECT key, signalscalefactor AS f, deleted AS d FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq DESC) AS rn
    FROM factor_changes WHERE key IS NOT NULL
  ) WHERE rn = 1
), r AS (
  SELECT DISTINCT key, ts, seq, temp, pressure FROM readings
  WHERE key IS NOT NULL AND (temp IS NOT NULL OR pressure IS NOT NULL)
)
SELECT r.key, r.ts, r.seq,
  CAST(((CAST(r.temp AS BIGINT) * c.f + 2147483648) & 4294967295) - 2147483648 AS INTEGER) AS temp,
  CAST(((CAST(r.pressure AS BIGINT) * c.f + 2147483648) & 4294967295) - 2147483648 AS INTEGER) AS pressure
FROM r JOIN c ON r.key = c.key WHERE NOT c.d
"""
