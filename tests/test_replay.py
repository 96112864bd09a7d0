"""Record-time replay: SQL agreement, strategy agreement, edge cases and 32-bit arithmetic."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from factorflow import schemas
from factorflow.functions.arith import mul_int32
from factorflow.operators.asof import asof_join
from factorflow.plans import replay
from tests.util import assert_same, rows_of

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_replay_scaled_history_matches_sql(spark, sf001):
    assert_same(replay.replay_scaled_history(spark, sf001), sf001, replay.REPLAY_SCALED_HISTORY_SQL)


def test_enrich_readings_asof_matches_sql(spark, sf001):
    assert_same(replay.enrich_readings_asof(spark, sf001), sf001, replay.ENRICH_READINGS_ASOF_SQL)


def test_scale_with_latest_factor_and_overflow_match_sql(spark, sf001):
    assert_same(replay.scale_with_latest_factor(spark, sf001), sf001, replay.SCALE_WITH_LATEST_FACTOR_SQL)
    assert_same(replay.overflow_audit(spark, sf001), sf001, replay.OVERFLOW_AUDIT_SQL)


def test_strategies_agree_on_dirty_tables(spark, data_root):
    odd = f"{data_root}/odd"
    from factorflow.sources import tables

    readings, changes = tables.read_readings(spark, odd), tables.read_factor_changes(spark, odd)
    window = rows_of(replay.enrich_asof(readings, changes, strategy="window"))
    for strategy in ("interval", "sweep", "auto"):
        assert rows_of(replay.enrich_asof(readings, changes, strategy=strategy)) == window, strategy
    assert_same(replay.enrich_asof(readings, changes), odd, replay.ENRICH_READINGS_ASOF_SQL)


def test_interval_strategy_without_broadcast(spark, sf001):
    from factorflow.sources import tables

    readings, changes = tables.read_readings(spark, sf001), tables.read_factor_changes(spark, sf001)
    usable = readings.where(F.col("key").isNotNull() & F.col("temp").isNotNull())
    shuffled = asof_join(usable, changes, strategy="interval", broadcast_rows=0, bucket_micros=10 * 60 * 1_000_000)
    broadcast = asof_join(usable, changes, strategy="interval")
    swept = asof_join(usable, changes, strategy="sweep", bucket_micros=5 * 60 * 1_000_000)
    assert rows_of(shuffled) == rows_of(broadcast) == rows_of(swept)


# Edge-case trace: ties, factor 0, tombstones, unknown and null keys, late readings.
CHANGES = [
    # seq, key, ts, ingested_at, factor, deleted
    (0, "a", at(2), at(2), 3, False),
    (1, "a", at(5), at(5), 0, False),
    (2, "b", at(6), at(6), 2, False),
    (3, "b", at(6), at(6), 4, False),
    (4, None, at(7), at(7), 9, False),
    (5, "b", at(10), at(10), None, True),
    (6, "a", at(12), at(12), 7, False),
    (6, "a", at(12), at(12), 7, False),
]
READINGS = [
    # seq, key, ts, ingested_at, temp, pressure -> expected (temp, pressure) or None
    ((0, "a", at(1), at(1), 1, 2), None),
    ((1, "a", at(3), at(3), 4, 5), (12, 15)),
    ((2, "a", at(5), at(5), 6, 7), (0, 0)),
    ((3, "b", at(7), at(7), 1, 1), (4, 4)),
    ((4, "b", at(7), at(7), 1, 1), (4, 4)),
    ((5, "c", at(7), at(7), 9, 9), None),
    ((6, None, at(8), at(8), 1, 1), None),
    ((7, "b", at(8), at(8), None, None), None),
    ((8, "b", at(9), at(9), 2, 3), (8, 12)),
    ((9, "b", at(11), at(11), 5, 5), None),
    ((10, "a", at(13), at(13), 2, 3), (14, 21)),
    ((11, "a", at(4), at(14), 1, 1), (3, 3)),
    ((11, "a", at(4), at(14), 1, 1), (3, 3)),
]


@pytest.mark.parametrize("strategy", ["interval", "sweep", "window"])
def test_edge_case_trace(spark, strategy):
    changes = spark.createDataFrame(CHANGES, schemas.FACTOR_CHANGES)
    readings = spark.createDataFrame([r for r, _ in READINGS], schemas.READINGS)
    got = {r["seq"]: (r["temp"], r["pressure"]) for r in replay.replay_scaled(readings, changes, strategy).collect()}
    expected = {r[0]: e for r, e in READINGS if e is not None}
    assert got == expected


ARITHMETIC = [
    (9, 9, 81), (7, 0, 0), (-4, 3, -12), (2147483647, 2, -2), (65536, 65536, 0),
    (46341, 46341, -2147479015), (-2147483648, -1, -2147483648), (-2147483648, -2147483648, 0), (None, 3, None),
]


def test_int32_wraparound(spark):
    df = spark.createDataFrame([(a, b) for a, b, _ in ARITHMETIC], "a int, b int")
    got = [r["p"] for r in df.select(mul_int32("a", "b").alias("p")).collect()]
    assert got == [p for _, _, p in ARITHMETIC]


def test_a_burst_of_one_key_is_spread_over_buckets(spark, monkeypatch):
    from factorflow.operators import asof

    monkeypatch.setattr(asof, "DEFAULT_ROWS_PER_BUCKET", 500)
    start = F.lit("2026-01-01 00:00:00").cast("timestamp")
    micros = lambda n: F.timestamp_micros(F.unix_micros(start) + n)
    # Forty thousand readings within four seconds, and one a minute around them.
    burst = spark.range(40_000).select(F.col("id").alias("seq"), F.lit("a").alias("key"), micros(3_600_000_000 + F.col("id") * 100).alias("ts"))
    steady = spark.range(200).select((100_000 + F.col("id")).alias("seq"), F.lit("a").alias("key"), micros(F.col("id") * 60_000_000).alias("ts"))
    readings = burst.unionByName(steady)
    changes = spark.range(300).select(F.col("id").alias("seq"), F.lit("a").alias("key"), micros(3_599_000_000 + F.col("id") * 20_000).alias("ts"),
                                      F.col("id").cast("int").alias("signalscalefactor"), (F.col("id") % 7 == 0).alias("deleted"))
    cuts = asof.burst_cuts(readings, "key", "ts", 3_600_000_000)
    dealt = asof._with_bucket(readings, "key", "ts", 3_600_000_000, cuts).groupBy("_b").count()
    assert dealt.agg(F.max("count")).first()[0] < 1000
    swept, plain = (asof_join(readings, changes, strategy=s, **more) for s, more in (("sweep", {"bucket_micros": 3_600_000_000, "distinct_on": "seq"}), ("window", {})))
    assert rows_of(swept.drop("factor_ts")) == rows_of(plain.drop("factor_ts"))
