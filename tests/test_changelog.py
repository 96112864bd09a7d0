"""Changelog views against reference SQL and brute-force replays."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from factorflow import schemas
from factorflow.functions.timefn import MICROS_PER_HOUR, bucket_index
from factorflow.operators import changelog as cl
from factorflow.operators.neighbors import with_neighbor
from factorflow.plans import factor_tables as ft
from factorflow.sources import tables
from tests.util import assert_same, rows_of


def test_changelog_views_match_sql(spark, sf001):
    assert_same(ft.latest_factor_by_key(spark, sf001), sf001, ft.LATEST_FACTOR_BY_KEY_SQL)
    assert_same(ft.compact_factor_log(spark, sf001), sf001, ft.COMPACT_FACTOR_LOG_SQL)
    assert_same(ft.factor_validity_intervals(spark, sf001), sf001, ft.FACTOR_VALIDITY_INTERVALS_SQL)
    assert_same(ft.factor_transitions(spark, sf001), sf001, ft.FACTOR_TRANSITIONS_SQL)
    assert_same(ft.factor_change_stats(spark, sf001), sf001, ft.FACTOR_CHANGE_STATS_SQL)


def test_views_on_dirty_tables(spark, data_root):
    odd = f"{data_root}/odd"
    assert_same(ft.factor_transitions(spark, odd), odd, ft.FACTOR_TRANSITIONS_SQL)
    assert_same(ft.factor_validity_intervals(spark, odd), odd, ft.FACTOR_VALIDITY_INTERVALS_SQL)


def _replay_snapshot(rows, instant):
    """Dictionary replay of the changelog up to ``instant``: greatest seq wins, tombstones delete."""
    if instant.tzinfo is not None:
        instant = instant.astimezone(dt.timezone.utc).replace(tzinfo=None)
    best = {}
    for r in rows:
        if r["key"] is None or r["ingested_at"] > instant:
            continue
        if r["key"] not in best or r["seq"] > best[r["key"]]["seq"]:
            best[r["key"]] = r
    return {k: (r["signalscalefactor"], r["seq"]) for k, r in best.items() if not r["deleted"]}


def test_snapshots_and_daily_versions_match_replay(spark, sf001):
    changes = tables.read_factor_changes(spark, sf001)
    rows = changes.collect()
    instant = dt.datetime(2026, 4, 9, 12, tzinfo=dt.timezone.utc)
    got = {r["key"]: (r["signalscalefactor"], r["seq"]) for r in cl.snapshot_at(changes, instant).collect()}
    assert got == _replay_snapshot(rows, instant)

    daily = ft.daily_snapshots(changes).collect()
    days = sorted({r["day"] for r in daily})
    for day in days:
        end = dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1, microseconds=-1)
        got = {r["key"]: (r["signalscalefactor"], r["seq"]) for r in daily if r["day"] == day}
        assert got == _replay_snapshot(rows, end), day

    diff = {r["key"]: (r["factor_before"], r["factor_after"]) for r in ft.snapshot_diff(
        changes, ft.DEFAULT_DIFF_FROM, ft.DEFAULT_DIFF_TO).collect()}
    before, after = _replay_snapshot(rows, ft.DEFAULT_DIFF_FROM), _replay_snapshot(rows, ft.DEFAULT_DIFF_TO)
    expected = {}
    for k in set(before) | set(after):
        b, a = before.get(k), after.get(k)
        if b is None or a is None or b[0] != a[0]:
            expected[k] = (b[0] if b else None, a[0] if a else None)
    assert diff == expected


def test_purge_keeps_recent_tombstones(spark, sf001):
    out = ft.purge_old_tombstones(spark, sf001).collect()
    changes = tables.read_factor_changes(spark, sf001)
    latest = changes.agg(F.max("ingested_at")).first()[0]
    horizon = latest - ft.DEFAULT_TOMBSTONE_RETENTION
    compacted = {r["key"]: r for r in cl.compact(changes).collect()}
    kept = {r["key"] for r in out}
    for k, r in compacted.items():
        assert (k in kept) == (not (r["deleted"] and r["ingested_at"] < horizon))


def test_bucketed_neighbor_equals_plain_window(spark, sf001):
    readings = tables.read_readings(spark, sf001).where(F.col("key").isNotNull()).dropDuplicates(["seq"])
    bucketed = with_neighbor(readings, key="key", order=["ts", "seq"], bucket=bucket_index("ts", MICROS_PER_HOUR),
                             fields=["seq"], direction="prev", alias="p").select("seq", F.col("p.seq").alias("prev"))
    plain = readings.select("seq", F.lag("seq").over(Window.partitionBy("key").orderBy("ts", "seq")).alias("prev"))
    assert rows_of(bucketed) == rows_of(plain)


def test_daily_snapshots_reach_days_with_unusable_changes_only(spark):
    day = lambda n: dt.datetime(2026, 1, n, tzinfo=dt.timezone.utc)
    changes = spark.createDataFrame([(0, None, day(1), day(1), 1, False), (1, "a", day(2), day(2), 5, False), (2, None, day(4), day(4), 1, False)], schemas.FACTOR_CHANGES)
    assert [(r["day"].day, r["key"]) for r in ft.daily_snapshots(changes).orderBy("day").collect()] == [(2, "a"), (3, "a"), (4, "a")]
