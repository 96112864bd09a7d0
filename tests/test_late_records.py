"""Records that land late or again, malformed lengths, emptied days, and the check of the output log."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from factorflow import schemas
from factorflow.operators import frames as fr
from factorflow.plans import frames as pf
from factorflow.sources.tables import read_changelog, read_signals
from factorflow.streaming import pipelines as pl
from factorflow.streaming.live_join import HELD, join_batch, tag_inputs

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def day(n):
    return T0 + dt.timedelta(days=n)


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_a_record_that_lands_days_late_comes_out_once(spark):
    root = tempfile.mkdtemp(prefix="late-")
    for seqs in ([(0, 10)], [(1, 7), (0, 10)], [(2, 11), (1, 7)]):
        land(spark, [(s, "a", day(d), day(d), 1, 1) for s, d in seqs], schemas.READINGS, f"{root}/in")
        pl.await_all([pl.store_new_records(read_signals(spark, f"{root}/in", streaming=True), pl.folder_writer(f"{root}/out"), f"{root}/ckpt")])
    assert sorted(r["seq"] for r in spark.read.parquet(f"{root}/out").collect()) == [0, 1, 2]


def test_a_copy_of_an_old_change_does_not_undo_a_tombstone(spark):
    root = tempfile.mkdtemp(prefix="tombstone-")
    old = (0, "a", day(0), day(0), 5, False)
    rounds = [([old], [(0, "a", day(1), day(1), 1, 1)]), ([(1, "a", day(2), day(2), None, True)], [(1, "a", day(3), day(3), 1, 1)]),
              ([old], [(2, "a", day(4), day(4), 1, 1)])]
    for changes, readings in rounds:
        land(spark, changes, schemas.FACTOR_CHANGES, f"{root}/changes")
        land(spark, readings, schemas.READINGS, f"{root}/readings")
        pl.finish_all([pl.scale_pipeline(spark, f"{root}/readings", f"{root}/changes", f"{root}/out", f"{root}/ckpt")])
    out = spark.read.parquet(f"{root}/out")
    assert [(r["seq"], r["temp"]) for r in out.collect()] == [(0, 5)]


def test_a_change_below_the_held_offset_is_ignored(spark):
    changes = [(5, "a", day(0), day(0), 5, False), (3, "a", day(0), day(1), 3, False), (4, "a", day(0), day(1), 4, True),
               (6, "a", day(0), day(3), 6, False), (2, "a", day(0), day(3), 2, False)]
    tagged = tag_inputs(spark.createDataFrame([(i, "a", day(0), day(i), 1, 1) for i in range(5)], schemas.READINGS),
                        spark.createDataFrame(changes, schemas.FACTOR_CHANGES))
    joined, held = join_batch(tagged, spark.createDataFrame([], HELD))
    assert {r["seq"]: r["factor_seq"] for r in joined.collect()} == {0: 5, 1: 5, 2: 5, 3: 6, 4: 6}
    assert [(r["signalscalefactor"], r["seq"]) for r in held.collect()] == [(6, 6)]


def test_opened_streams_into_a_function_that_stores_rows(spark):
    root, stored = tempfile.mkdtemp(prefix="opened-"), {}
    for n in range(2):  # stopped and started again in between
        land(spark, [(n, "a", day(n), day(n), n + 2, False)], schemas.FACTOR_CHANGES, f"{root}/changes")
        land(spark, [(n, "a", day(n), day(n), 1, None)], schemas.READINGS, f"{root}/readings")
        pl.finish_all([pl.join_pipeline(
            read_signals(spark, f"{root}/readings", streaming=True), read_changelog(spark, f"{root}/changes", streaming=True),
            lambda rows, batch_id: stored.update({batch_id: [(r["seq"], r["temp"]) for r in rows.collect()]}), f"{root}/ckpt")])
    # What waited for more changes comes out at the end of a run, under a negative number.
    assert stored == {0: [], -1: [(0, 2)], 1: [], -2: [(1, 3)]}


def test_a_change_listed_late_applies_to_later_readings(spark):
    root = tempfile.mkdtemp(prefix="listed-late-")
    minute = lambda n: T0 + dt.timedelta(minutes=n)
    land(spark, [(0, "a", minute(0), minute(0), 2, False)], schemas.FACTOR_CHANGES, f"{root}/changes")
    land(spark, [(i, "a", minute(i), minute(i), 1, None) for i in range(8)], schemas.READINGS, f"{root}/readings")
    run = lambda: pl.scale_pipeline(spark, f"{root}/readings", f"{root}/changes", f"{root}/out", f"{root}/ckpt")
    pl.await_all([run()])
    land(spark, [(1, "a", minute(3), minute(3), 5, False)], schemas.FACTOR_CHANGES, f"{root}/changes")
    pl.finish_all([run()])
    assert {r["seq"]: r["temp"] for r in spark.read.parquet(f"{root}/out").collect()} == {i: 2 if i < 3 else 5 for i in range(8)}


def test_a_silent_factor_log_holds_readings_back_for_the_idle_limit_only(spark):
    root = tempfile.mkdtemp(prefix="silent-")
    minute = lambda n: T0 + dt.timedelta(minutes=n)
    land(spark, [(0, "a", minute(0), minute(0), 2, False)], schemas.FACTOR_CHANGES, f"{root}/changes")
    for first in (0, 60):
        land(spark, [(i, "a", minute(i), minute(i), 1, None) for i in range(first, first + 60)], schemas.READINGS, f"{root}/readings")
        pl.await_all([pl.scale_pipeline(spark, f"{root}/readings", f"{root}/changes", f"{root}/out", f"{root}/ckpt")])
        assert {r["seq"] for r in spark.read.parquet(f"{root}/out").collect()} == set(range(first + 49))
    # A change behind the limit applies on arrival.
    land(spark, [(1, "a", minute(20), minute(20), 5, False)], schemas.FACTOR_CHANGES, f"{root}/changes")
    pl.finish_all([pl.scale_pipeline(spark, f"{root}/readings", f"{root}/changes", f"{root}/out", f"{root}/ckpt")])
    assert {r["seq"]: r["temp"] for r in spark.read.parquet(f"{root}/out").collect()} == {i: 2 if i < 109 else 5 for i in range(120)}


def test_streams_keep_offsets_outside_their_state(spark):
    root = tempfile.mkdtemp(prefix="state-")
    for n in range(13):  # more micro-batches than parts are kept apart
        land(spark, [(s, "a", day(0), day(0), 1, 1) for s in (n, n // 2)] + [(100 + n, "a", day(n), day(n), 1, 1)], schemas.READINGS, f"{root}/in")
        query = pl.store_new_records(read_signals(spark, f"{root}/in", streaming=True), pl.folder_writer(f"{root}/out"), f"{root}/ckpt")
        pl.await_all([query])
        assert all(not p["stateOperators"] for p in query.recentProgress)
    assert sorted(r["seq"] for r in spark.read.parquet(f"{root}/out").collect()) == [*range(13), *range(100, 113)]


REGISTRY = {105: fr.WriterSchema(105, "signals", schemas.READER_SIGNALS[0], [("note", "string"), ("temp", "int"), ("pressure", "int")])}
FRAMES = "seq bigint, key binary, value binary, ts timestamp, ingested_at timestamp"


def test_a_length_beyond_the_frame_is_a_bad_body_however_large(spark):
    header = b"\x00" + (105).to_bytes(4, "big")
    lengths = [b"\x7e", b"\xfe\xff\xff\xff\x7f", b"\xfe" + b"\xff" * 8 + b"\x01", b"\x01"]
    rows = [(i, b"k", header + n + b"ab\x02\x04", day(0), day(0)) for i, n in enumerate(lengths)] + [(9, b"k", header + b"\x04ab\x02\x04", day(0), day(0))]
    got = {r["seq"]: (r["reason"], r["temp"], r["pressure"]) for r in pf.decode_signals(spark.createDataFrame(rows, FRAMES), REGISTRY).collect()}
    assert got == {i: ("bad_body", None, None) for i in range(len(lengths))} | {9: (None, 1, 2)}


def test_strict_decoding_fails_whatever_is_read(spark):
    frames = spark.createDataFrame([(0, b"k", b"\x00", day(0), day(0))], FRAMES)
    strict = pf.decode_signal_frames_strict(frames, REGISTRY)
    for action in (strict.count, strict.select("ts").collect):
        with pytest.raises(Exception, match="malformed frame in signal_frames: seq=0 reason=short_header"):
            action()


def test_round_trip_outcomes(spark):
    columns = "seq bigint, key string, ts timestamp, temp int, pressure int"
    decoded = spark.createDataFrame([(1, "a", day(0), 1, 1), (2, "a", day(0), 1, 1), (2, "a", day(0), 1, 1), (3, "a", day(0), 1, 9), (4, "a", day(0), None, None)], columns)
    scaled = spark.createDataFrame([(0, "a", day(0), 1, 1), (2, "a", day(0), 1, 1), (3, "a", day(0), 1, 1), (4, "a", day(0), None, None)], columns)
    got = {r["seq"]: r["outcome"] for r in pf.compare_round_trip(decoded, scaled).collect()}
    assert got == {0: "missing", 1: "extra", 2: "repeated", 3: "different", 4: "equal"}


def test_published_log_is_sound(spark, sf0001):
    rows = pf.scaled_frames_round_trip(spark, sf0001)
    one_null = F.col("temp").isNull() & F.col("pressure").isNull()
    assert rows.count() > 0 and rows.where((F.col("outcome") != "equal") & ~one_null).count() == 0


def test_a_failed_pipeline_restarts_alone_and_counts_once(spark):
    root, failed = tempfile.mkdtemp(prefix="restart-"), []
    land(spark, [(0, "a", day(0), day(0), 2, False)], schemas.FACTOR_CHANGES, f"{root}/changes")
    land(spark, [(i, "ab"[i % 2], day(i), day(i), 1, None) for i in range(9)], schemas.READINGS, f"{root}/readings")

    def fails_once(rows, number):
        if not failed:
            failed.append(number)
            raise RuntimeError("made up for the test")
        pl.folder_writer(f"{root}/out/second")(rows, number)

    started = [pl.scale_pipeline(spark, f"{root}/readings", f"{root}/changes", sink, f"{root}/ckpt{i}", counted=True)
               for i, sink in enumerate((f"{root}/out/first", fails_once))]
    ended = pl.keep_running(started)
    pl.finish_all(ended)
    assert failed == [0] and sum(p in started for p in ended) == 1
    for name, pipeline in zip(("first", "second"), sorted(ended, key=lambda p: p.join.checkpoint)):
        assert sorted(r["seq"] for r in spark.read.parquet(f"{root}/out/{name}").collect()) == [0, 2, 4, 6, 8]
        assert pipeline.counts() == {"scaled": 5, "no_factor": 4}
