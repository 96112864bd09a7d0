"""Reports: reference SQL where the result is exact, error bounds where it is approximate."""

import math
from collections import Counter

from pyspark.sql import functions as F

from factorflow.plans import activity, key_reports, quality
from factorflow.sources import tables
from tests.util import assert_same, duck


def test_key_reports_match_sql(spark, sf001):
    assert_same(key_reports.top_reading_keys(spark, sf001), sf001, key_reports.TOP_READING_KEYS_SQL)
    assert_same(key_reports.reading_value_profile(spark, sf001), sf001, key_reports.READING_VALUE_PROFILE_SQL)
    assert_same(key_reports.key_activity(spark, sf001), sf001, key_reports.KEY_ACTIVITY_SQL)
    assert_same(key_reports.reading_keys_without_factor(spark, sf001), sf001, key_reports.READING_KEYS_WITHOUT_FACTOR_SQL)
    assert_same(key_reports.factor_keys_without_readings(spark, sf001), sf001,
                key_reports.FACTOR_KEYS_WITHOUT_READINGS_SQL)


def test_quality_reports_match_sql(spark, sf001):
    assert_same(quality.repeated_records_report(spark, sf001), sf001, quality.REPEATED_RECORDS_REPORT_SQL)
    assert_same(quality.ingest_lag_profile(spark, sf001), sf001, quality.INGEST_LAG_PROFILE_SQL)
    assert_same(quality.late_reading_flags(spark, sf001), sf001, quality.LATE_READING_FLAGS_SQL)


def test_late_flags_across_many_buckets(spark, sf001):
    readings = tables.read_readings(spark, sf001)
    assert_same(quality.lateness(readings, rows_per_bucket=5_000), sf001, quality.LATE_READING_FLAGS_SQL)


def test_sessions_match_sql(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same(activity.sensor_sessions(spark, odd), odd, activity.SENSOR_SESSIONS_SQL)


def test_validations_flag_known_rules(spark, data_root):
    odd = f"{data_root}/odd"
    flagged = quality.validate_readings(spark, odd)
    rules = {r["rule"] for r in flagged.select("rule").distinct().collect()}
    assert {"null_key", "null_value", "repeated", "padded_key"} <= rules
    _, exp = duck(odd, "SELECT count(DISTINCT seq) FROM readings WHERE key IS NULL")
    assert flagged.where("rule = 'null_key'").count() == exp[0][0]
    changes = quality.validate_factor_changes(spark, odd)
    _, exp = duck(odd, """SELECT count(DISTINCT seq) FROM factor_changes
                          WHERE (deleted AND signalscalefactor IS NOT NULL) OR (NOT deleted AND signalscalefactor IS NULL)""")
    assert changes.where("rule = 'bad_tombstone'").count() == exp[0][0]


def test_distinct_keys_within_bound(spark, sf001):
    got = {r["hour"]: r["approx_keys"] for r in activity.approx_distinct_keys_hourly(spark, sf001).collect()}
    exact = {r["hour"]: r["n"] for r in tables.read_readings(spark, sf001).where(F.col("key").isNotNull()).groupBy(
        F.timestamp_micros(F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(3600000000))).alias("hour")).agg(
        F.count_distinct("key").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for h, n in exact.items():
        assert abs(got[h] - n) <= max(1, math.ceil(0.05 * n))


def test_heavy_keys_within_bound(spark, sf001):
    readings = tables.read_readings(spark, sf001)
    n = readings.count()
    exact = {r["key"]: r["count"] for r in readings.where(F.col("key").isNotNull()).groupBy("key").count().collect()}
    got = {r["key"]: r["est_readings"] for r in activity.heavy_keys(readings.repartition(7), 0.01, counters=400).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - exact[k]) <= 0.001 * n or abs(est - exact[k]) <= n / 401


def test_sample_is_reproducible_and_proportional(spark, sf001):
    readings = tables.read_readings(spark, sf001)
    a = {r["seq"] for r in activity.sample_per_key(readings, 0.1, 7).collect()}
    b = {r["seq"] for r in activity.sample_per_key(readings.repartition(5), 0.1, 7).collect()}
    assert a == b
    kept = Counter(r["key"] for r in activity.sample_per_key(readings, 0.1, 7).collect())
    for r in readings.where(F.col("key").isNotNull()).dropDuplicates(["seq"]).groupBy("key").count().collect():
        n = r["count"]
        assert abs(kept.get(r["key"], 0) - 0.1 * n) <= 4 * math.sqrt(n * 0.1 * 0.9) + 1


def test_near_miss_keys_match_brute_force(spark, data_root):
    from factorflow.functions.text import normalize_key_py

    odd = f"{data_root}/odd"
    _, readings = duck(odd, "SELECT key, count(DISTINCT seq) FROM readings WHERE key IS NOT NULL GROUP BY key")
    _, changes = duck(odd, "SELECT DISTINCT key FROM factor_changes WHERE key IS NOT NULL")
    factor_keys = {k for (k,) in changes}
    expected = {(rk, fk, n) for rk, n in readings if rk not in factor_keys
                for fk in factor_keys if normalize_key_py(rk) == normalize_key_py(fk)}
    got = {(r["reading_key"], r["factor_key"], r["readings"]) for r in key_reports.near_miss_keys(spark, odd).collect()}
    assert got == expected and got


def test_frame_key_problems_decode_like_python(spark, data_root):
    from factorflow.plans import frames

    sf01 = f"{data_root}/sf0.1"
    rows = frames.validate_frame_keys(spark, sf01).collect()
    invalid = [r for r in rows if r["problem"] == "invalid_utf8"]
    assert invalid
    for r in invalid:
        assert r["decoded"] == bytes.fromhex(r["key_hex"]).decode("utf-8", "replace")
    for r in rows:
        if r["problem"] == "null_key":
            assert r["decoded"] is None and r["key_hex"] is None
