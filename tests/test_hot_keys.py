"""Jobs over logs with few hot or many small keys: what they hold in one task, and copies in one micro-batch."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from factorflow import session
from factorflow.functions.timefn import MICROS_PER_HOUR
from factorflow.operators import asof
from factorflow.operators.asof import asof_join, hot_key_width
from factorflow.plans import frames, gateways, key_reports, live
from factorflow.session import fresh_path
from factorflow.sources import tables
from factorflow.sources.sinks import write_table
from factorflow.streaming import pipelines as pl
from factorflow.streaming.progress import SeenOffsets

T0 = dt.datetime(2026, 4, 6, tzinfo=dt.timezone.utc)
READING = "seq bigint, key string, ts timestamp, ingested_at timestamp, temp int, pressure int"
CHANGE = "seq bigint, key string, ts timestamp, ingested_at timestamp, signalscalefactor int, deleted boolean"


@pytest.fixture(scope="module")
def logs(spark):
    at = [T0 + dt.timedelta(hours=h) for h in range(12)]
    readings = [(i, f"k{i % 4}", at[i], at[i], i, None) for i in range(12)]
    changes = [(1, "k0", at[0], at[0], 2, False), (2, "k1", at[0], at[0], 3, False), (3, "K2", at[0], at[0], 5, False)]
    return spark.createDataFrame(readings * 2, READING), spark.createDataFrame(changes, CHANGE)


def test_small_keys_are_not_cut_into_hours(logs):
    assert hot_key_width(logs[0]) > MICROS_PER_HOUR


def test_copies_are_dropped_in_the_sorted_lookup(logs):
    readings, changes = logs
    found = asof_join(readings, changes, how="left", strategy="sweep", distinct_on="seq")
    assert sorted((r.seq, r.signalscalefactor) for r in found.collect()) == [(i, {0: 2, 1: 3}.get(i % 4)) for i in range(12)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Window") < plan.index("Aggregate")  # no rows are grouped after the lookup


def test_key_reports_do_not_sort_readings_by_key(spark, logs):
    folder = fresh_path(spark, "hot_keys")
    for name, log in zip(("readings", "factor_changes"), logs, strict=True):
        log.write.parquet(tables.table_path(folder, name))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        alone = key_reports.reading_keys_without_factor(spark, folder)
        near = key_reports.near_miss_keys(spark, folder)
        assert sorted(map(tuple, alone.collect())) == [("k2", 3), ("k3", 3)]
        assert [tuple(r) for r in near.collect()] == [("k2", "K2", 3)]
        for report in (alone, near):
            assert "BroadcastHashJoin [key" in report._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_copies_in_one_micro_batch_are_scaled_and_counted_once(spark, logs):
    root = fresh_path(spark, "copies")
    for name, log in zip(("readings", "factor_changes"), logs, strict=True):
        pl.stage_round(log, f"{root}/{name}", "ingested_at", None, None)
    pipelines = pl.run_pipelines(spark, f"{root}/readings", f"{root}/factor_changes", [pl.PipelineSpec("one", f"{root}/out", f"{root}/ckpt")])
    pl.finish_all(pipelines)
    scaled = spark.read.parquet(f"{root}/out")
    assert sorted(r.seq for r in scaled.collect()) == [0, 1, 4, 5, 8, 9]
    assert pipelines[0].counts() == {"scaled": 6, "no_factor": 6}
    assert scaled.where(F.col("temp").isNull()).count() == 0


def test_only_hot_keys_are_cut_over_time(spark, monkeypatch):
    monkeypatch.setattr(asof, "DEFAULT_ROWS_PER_BUCKET", 500)
    row, start = F.col("id"), F.unix_micros(F.lit(T0))
    # One key has half of the readings; the others have ten each, spread over the same time.
    key = F.when(row % 2 == 0, "hot").otherwise(F.concat(F.lit("k"), (row % 1000).cast("string")))
    readings = spark.range(10_000).select(row.alias("seq"), key.alias("key"), F.timestamp_micros(start + row * 10_000_000).alias("ts"))
    changes = spark.range(0, 10_000, 7).select(row.alias("seq"), key.alias("key"), F.timestamp_micros(start + row * 10_000_000).alias("ts"),
                                               row.cast("int").alias("signalscalefactor"), (row % 5 == 0).alias("deleted"))
    dealt = asof.TimeBuckets(readings, "key", "ts").deal(readings, "ts").groupBy("key").agg(F.count_distinct("_b").alias("n"))
    assert [r.key for r in dealt.where("n > 1").collect()] == ["hot"]
    swept, plain = (asof_join(readings, changes, how="left", strategy=s).drop("factor_ts") for s in ("sweep", "window"))
    assert sorted(map(tuple, swept.collect())) == sorted(map(tuple, plain.collect()))


def test_large_sorts_are_cut_into_parts_that_fit_in_memory(spark, monkeypatch):
    rows = spark.range(1000)
    assert session.spread(rows, 1000, "id").rdd.getNumPartitions() == rows.rdd.getNumPartitions()
    monkeypatch.setattr(session, "ROWS_PER_SORT", 50)
    assert session.spread(rows, 1000, "id").rdd.getNumPartitions() == 20


def test_restated_table_is_written_from_one_comparison(spark):
    columns = "seq bigint, key string, ts timestamp, temp int, pressure int"
    folder = fresh_path(spark, "restated")
    stored = spark.createDataFrame([(1, "a", T0, 1, 1), (2, "a", T0, 2, None), (3, "b", T0, 3, 3)], columns)
    write_table(stored.withColumn("batch", F.col("seq") % 2), folder, ["batch"])
    replay = spark.createDataFrame([(1, "a", T0, 1, 1), (2, "a", T0, 5, None), (4, "c", T0, 4, 4)], columns)
    compared = write_table(live.compare_histories(spark.read.parquet(folder), replay), fresh_path(spark, "compared"))
    live.merge_actions(folder, compared)
    assert sorted((r.seq, r.action) for r in compared.where("action IS NOT NULL").collect()) == [(2, "update"), (3, "delete"), (4, "insert")]
    assert sorted((r.seq, r.temp, r.batch) for r in spark.read.parquet(folder).collect()) == [(1, 1, 1), (2, 5, -1), (4, 4, -1)]


def test_copies_of_both_gateways_are_dropped_in_the_lookup(logs, monkeypatch):
    readings, changes = logs
    asked = []
    monkeypatch.setattr(gateways, "asof_join", lambda *a, **more: asked.append((a[0].count(), more.get("distinct_on"))) or asof_join(*a, **more))
    both = gateways.scale_both({"readings": readings, "signal_frames": readings}, {"factor_changes": changes, "factor_frames": changes})
    assert both.columns == gateways.HISTORY_COLUMNS
    assert sorted((r.source, r.seq) for r in both.collect()) == [(s, i) for s in ("readings", "signal_frames") for i in (0, 1, 4, 5, 8, 9)]
    assert asked == [(48, "record")]  # nothing was grouped before


def test_round_trip_replays_once(spark, sf0001, monkeypatch):
    compared = []
    monkeypatch.setattr(frames, "compare_round_trip", lambda decoded, scaled: compared.append(scaled) or decoded)
    frames.scaled_frames_round_trip(spark, sf0001)
    assert "Join" not in compared[0]._jdf.queryExecution().optimizedPlan().toString()


def test_a_micro_batch_of_new_records_is_not_cached(spark, monkeypatch):
    first, second = (spark.createDataFrame([(i, T0) for i in seqs], "seq bigint, ingested_at timestamp") for seqs in ((1, 2), (2, 3)))
    seen, persisted, persist = SeenOffsets(fresh_path(spark, "seen")), [], type(first).persist
    monkeypatch.setattr(type(first), "persist", lambda rows, *level: persisted.append(rows) or persist(rows, *level))
    assert sorted(r.seq for r in seen.new_records(first, 0, copies=True).collect()) == [1, 2]
    assert not persisted
    assert [r.seq for r in seen.new_records(second, 1, copies=True).collect()] == [3]
    assert len(persisted) == 1


def test_divergence_is_counted_in_the_comparison(spark, tmp_path, monkeypatch):
    at = [T0 + dt.timedelta(hours=h) for h in range(4)]
    # The second reading of "a" lands after a change that its own time precedes.
    readings = [(1, "a", at[1], at[1], 1, None), (2, "a", at[1], at[3], 1, None), (3, "b", at[1], at[1], 1, 1), (4, "a", at[1], at[1], None, None)]
    changes = [(1, "a", at[0], at[0], 2, False), (2, "a", at[2], at[2], 3, False), (3, "b", at[0], at[0], 2, False)]
    spark.createDataFrame(readings * 2, READING).write.parquet(f"{tmp_path}/readings.parquet")
    spark.createDataFrame(changes, CHANGE).write.parquet(f"{tmp_path}/factor_changes.parquet")
    monkeypatch.setattr(live.tables, "read_readings", lambda *_: pytest.fail("the readings are read again"))
    assert [tuple(r) for r in live.replay_divergence_by_key(spark, str(tmp_path)).collect()] == [("a", 2, 1, 0.5)]


@pytest.mark.parametrize("single_file", [True, False])
def test_a_job_of_one_round_streams_the_given_tables(spark, logs, tmp_path, monkeypatch, single_file):
    for name, log in zip(("readings", "factor_changes"), logs, strict=True):
        path = f"{tmp_path}/{name}.parquet"
        pq.write_table(log.toArrow(), path) if single_file else log.write.parquet(path)
    monkeypatch.setattr(pl, "stage_round", lambda *_: pytest.fail("the tables are copied"))
    found = live.enrich_readings_on_arrival(spark, str(tmp_path))
    assert sorted((r.seq, r.signalscalefactor) for r in found.collect()) == [(0, 2), (1, 3), (4, 2), (5, 3), (8, 2), (9, 3)]
