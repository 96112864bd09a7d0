"""Daily history, landing lags, both gateways in one history, and the upgraded readings log."""

import datetime as dt
import json

from pyspark.sql import functions as F

from factorflow import schemas
from factorflow.operators import frames as fr
from factorflow.plans import daily_history, frames, gateways, landing_lag, replay
from factorflow.session import fresh_path
from factorflow.sources import tables
from tests.util import assert_same, rows_of

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def hour(n):
    return T0 + dt.timedelta(hours=n)


def test_landing_lags(spark, sf001, data_root):
    assert_same(landing_lag.factor_change_lag_by_key(spark, sf001), sf001, landing_lag.FACTOR_CHANGE_LAG_BY_KEY_SQL)
    narrow = landing_lag.landing_lags(tables.read_readings(spark, f"{data_root}/sf0.001"), tables.read_factor_changes(spark, f"{data_root}/sf0.001"), 60_000_000)
    assert_same(narrow, f"{data_root}/sf0.001", landing_lag.FACTOR_CHANGE_LAG_BY_KEY_SQL)


def test_daily_runs_end_in_the_replay_and_can_be_repeated(spark, sf0001):
    table = fresh_path(spark, "test_daily_history")
    actions = daily_history.advance_scaled_history(spark, sf0001, table)
    assert_same(actions, sf0001, daily_history.ADVANCE_SCALED_HISTORY_SQL)
    before = rows_of(actions)
    history = daily_history.scaled_history(daily_history.read_actions(spark, table)).select("key", "ts", "seq", "temp", "pressure")
    assert_same(history, sf0001, replay.REPLAY_SCALED_HISTORY_SQL)
    days = sorted({r["day"] for r in actions.select("day").distinct().collect()})
    assert rows_of(daily_history.advance_scaled_history(spark, sf0001, table, days[1:2])) == before


def test_ties_between_change_logs_go_to_the_frames(spark):
    readings = {name: spark.createDataFrame(rows, schemas.READINGS) for name, rows in {
        "readings": [(1, "a", hour(5), hour(5), 2, None), (2, "a", hour(1), hour(1), 2, 3), (3, "b", hour(5), hour(5), 1, 1)] * 2,
        "signal_frames": [(1, "a", hour(9), hour(9), 2, 2), (4, None, hour(9), hour(9), 2, 2)]}.items()}
    changes = {name: spark.createDataFrame(rows, schemas.FACTOR_CHANGES) for name, rows in {
        "factor_changes": [(90, "a", hour(2), hour(2), 10, False), (91, "a", hour(7), hour(7), 20, False), (92, "b", hour(2), hour(2), 5, False)],
        "factor_frames": [(1, "a", hour(2), hour(2), 30, False), (2, "b", hour(2), hour(2), None, True)]}.items()}
    got = gateways.scale_both(readings, changes).select("source", "seq", "temp", "pressure", "factor_source")
    assert sorted(map(tuple, got.collect())) == [("readings", 1, 60, None, "factor_frames"), ("signal_frames", 1, 40, 40, "factor_changes")]


def test_both_gateways_contain_the_replay_of_each_reading(spark, sf0001):
    out = gateways.replay_both_gateways(spark, sf0001)
    assert out.columns == gateways.HISTORY_COLUMNS
    assert out.count() == out.select("source", "seq").distinct().count()
    sources = {r["source"] for r in out.select("source").distinct().collect()}
    assert sources == {"readings", "signal_frames"}


def frame(schema_id, body):
    return b"\x00" + schema_id.to_bytes(4, "big") + bytes(body)


def test_upgraded_frames_keep_extra_fields(spark, data_root):
    rows = [(1, b"k", frame(104, [8, 10, 12]), T0, T0), (2, b"k", frame(105, [10, 8, 4]) + b"hi", T0, T0), (3, b"k", frame(105, [10, 8, 0]), T0, T0),
            (4, b"k", frame(101, [8, 10]), T0, T0), (5, None, None, T0, T0), (6, b"k", frame(101, [8]), T0, T0)] * 2
    registry = fr.load_registry(tables.read_writer_schemas(spark, f"{data_root}/sf0.001"))
    upgraded = frames.upgrade_signals(spark.createDataFrame(rows, schemas.FRAMES), registry)
    got = {r["seq"]: r["value"] and bytes(r["value"]) for r in upgraded.collect()}
    assert got == {1: bytes.fromhex("000000006C080A020C00"), 2: bytes.fromhex("000000006C080A0002046869"),
                   3: bytes.fromhex("000000006C080A000200"), 4: bytes.fromhex("000000006C080A0000"), 5: None}
    newer = fr.load_registry(frames.upgraded_schema(tables.read_writer_schemas(spark, f"{data_root}/sf0.001")))
    again = fr.decode_frames(upgraded, newer, schemas.READER_SIGNALS_WITH_EXTRAS)
    assert {r["seq"]: (r["reason"], r["temp"], r["pressure"], r["humidity"], r["note"] and bytes(r["note"])) for r in again.collect()}[2] == (None, 4, 5, None, b"hi")


def test_a_union_branch_that_does_not_exist_is_a_bad_body(spark):
    schema = json.dumps({"type": "record", "name": "Signals", "fields": [
        {"name": "extra", "type": ["null", "string", "int"]}, {"name": "temp", "type": "int"}, {"name": "pressure", "type": "int"}]})
    registry = {7: fr.parse_writer_schema(7, "s", schema)}
    bodies = [[0, 8, 10], [2, 2, 65, 8, 10], [4, 9, 8, 10], [6, 8, 10], [1, 8, 10], [2, 2]]
    rows = [(i, b"k", frame(7, body), T0, T0) for i, body in enumerate(bodies)]
    got = fr.decode_frames(spark.createDataFrame(rows, schemas.FRAMES), registry, schemas.READER_SIGNALS).orderBy("seq").collect()
    assert [(r["reason"], r["temp"], r["pressure"]) for r in got] == [(None, 4, 5)] * 3 + [("bad_body", None, None)] * 3


def test_upgraded_log_reads_back(spark, sf0001):
    out = frames.upgrade_signal_frames(spark, sf0001)
    registry = frames.registry_of(spark, sf0001)
    old = frames.decode_signals(tables.read_signal_frames(spark, sf0001), registry).where(F.col("reason").isNull())
    assert rows_of(out.select("seq", "temp", "pressure")) == rows_of(old.select("seq", "temp", "pressure").distinct())
