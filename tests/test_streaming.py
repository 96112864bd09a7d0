"""Streaming jobs: the live join against SQL, restarts, fan-out, maintained tables and the edge-case trace."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from factorflow import schemas
from factorflow.plans import live
from factorflow.plans.replay import REPLAY_SCALED_HISTORY_SQL
from factorflow.streaming import pipelines as pl
from tests.util import assert_same, rows_of

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_live_scaling_matches_sql(spark, sf001):
    assert_same(live.scale_readings_live(spark, sf001), sf001, live.SCALE_READINGS_LIVE_SQL)
    assert_same(live.enrich_readings_on_arrival(spark, sf001), sf001, live.ENRICH_READINGS_ON_ARRIVAL_SQL)


def test_restarts_give_the_uninterrupted_output(spark, sf001):
    assert_same(live.resume_scaled_stream(spark, sf001), sf001, live.SCALE_READINGS_LIVE_SQL)


def test_fan_out_sinks_are_independent_copies(spark, sf001):
    out = live.fan_out_scaled_sinks(spark, sf001, names=("first", "second"))
    first = out.where(F.col("query") == "first").drop("query")
    second = out.where(F.col("query") == "second").drop("query")
    assert rows_of(first) == rows_of(second)
    assert_same(first, sf001, live.SCALE_READINGS_LIVE_SQL)


def test_latest_scaled_by_key_is_last_arrival(spark, sf001):
    got = {r["key"]: r["seq"] for r in live.latest_scaled_by_key(spark, sf001).collect()}
    scaled = live.scale_readings_live(spark, sf001)
    from factorflow.sources import tables
    arrivals = tables.read_readings(spark, sf001).select("seq", "ingested_at").dropDuplicates(["seq"])
    expected = scaled.join(arrivals, "seq").groupBy("key").agg(F.max_by("seq", F.struct("ingested_at", "seq")).alias("s"))
    assert got == {r["key"]: r["s"] for r in expected.collect()}


# The same trace as the replay test, offered in three arrival rounds with a restart after each.
CHANGES = [
    (0, "a", at(2), at(2), 3, False), (1, "a", at(5), at(5), 0, False), (2, "b", at(6), at(6), 2, False),
    (3, "b", at(6), at(6), 4, False), (4, None, at(7), at(7), 9, False),
    (5, "b", at(10), at(100), None, True), (6, "a", at(12), at(100), 7, False),
]
READINGS = [
    ((0, "a", at(1), at(1), 1, 2), None),
    ((1, "a", at(3), at(3), 4, 5), (12, 15)),
    ((2, "a", at(5), at(5), 6, 7), (0, 0)),
    ((3, "b", at(7), at(7), 1, 1), (4, 4)),
    ((4, "b", at(7), at(7), 1, 1), (4, 4)),
    ((5, "c", at(7), at(7), 9, 9), None),
    ((6, None, at(8), at(8), 1, 1), None),
    ((7, "b", at(8), at(8), None, None), None),
    ((8, "b", at(9), at(99), 2, 3), (8, 12)),
    ((8, "b", at(9), at(99), 2, 3), (8, 12)),
    ((9, "b", at(11), at(102), 5, 5), None),
    ((10, "a", at(13), at(103), 2, 3), (14, 21)),
    ((11, "a", at(4), at(200), 1, 1), (7, 7)),
]


def test_edge_case_trace_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="live-trace-")
    changes = spark.createDataFrame(CHANGES, schemas.FACTOR_CHANGES)
    readings = spark.createDataFrame([r for r, _ in READINGS], schemas.READINGS)
    for lower, upper in pl.round_bounds([at(50), at(150)]):
        pl.stage_round(changes, f"{root}/changes", "ingested_at", lower, upper)
        pl.stage_round(readings, f"{root}/readings", "ingested_at", lower, upper)
        pl.await_all([pl.scale_pipeline(spark, f"{root}/readings", f"{root}/changes", f"{root}/out", f"{root}/ckpt")])
    pl.finish_all([pl.scale_pipeline(spark, f"{root}/readings", f"{root}/changes", f"{root}/out", f"{root}/ckpt")])
    got = {r["seq"]: (r["temp"], r["pressure"]) for r in spark.read.parquet(f"{root}/out").collect()}
    assert got == {r[0]: e for r, e in READINGS if e is not None}
    assert spark.read.parquet(f"{root}/out").count() == len(got)


def test_restating_leaves_the_stored_output_equal_to_the_replay(spark, sf0001):
    table = tempfile.mkdtemp(prefix="restated-") + "/table"
    assert_same(live.restate_scaled_history(spark, sf0001, table), sf0001, live.RESTATE_SCALED_HISTORY_SQL)
    assert_same(spark.read.parquet(table).select(*live.SCALED_COLUMNS), sf0001, REPLAY_SCALED_HISTORY_SQL)
