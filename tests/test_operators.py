"""Generators and schema conforming."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from factorflow import schemas
from factorflow.operators.conform import conform_schema
from factorflow.operators.generate import generate_factors, generate_signals
from factorflow.plans import replay
from tests.util import rows_of


def test_generators_are_seeded_and_partition_independent(spark):
    a = generate_signals(spark, 2000, seed=42, partitions=1)
    b = generate_signals(spark, 2000, seed=42, partitions=7)
    assert rows_of(a) == rows_of(b)
    assert [r["signalscalefactor"] for r in generate_factors(spark, 4, seed=42).orderBy("seq").collect()] == [5, 9, 1, 2]
    first = [(r["temp"], r["pressure"]) for r in generate_signals(spark, 3, seed=42).orderBy("seq").collect()]
    assert first == [(9, 6), (0, 7), (2, 8)]


@pytest.mark.parametrize("strategy", ["auto", "interval", "sweep", "window"])
def test_generated_workload_totals(spark, strategy):
    readings = generate_signals(spark, 15_999)
    changes = generate_factors(spark, 4)
    out = replay.replay_scaled(readings, changes, strategy)
    totals = out.agg(F.count("*"), F.sum("temp"), F.sum("pressure")).first()
    assert tuple(totals) == (15_001, 338_412, 333_542)


def test_conform_schema_defaults_and_drops(spark):
    df = spark.createDataFrame([("k", 3, "x"), ("k", None, "y")], "key string, signalscalefactor int, source string")
    reader = T.StructType([schemas.FACTOR_CHANGES[n] for n in ("key", "signalscalefactor", "deleted")])
    out = conform_schema(df, reader, {"deleted": False})
    assert out.columns == ["key", "signalscalefactor", "deleted"]
    assert [tuple(r) for r in out.collect()] == [("k", 3, False), ("k", None, False)]
    with pytest.raises(ValueError):
        conform_schema(df.drop("signalscalefactor"), reader)


def test_keyed_sink_round_trip_batch_and_stream(spark, tmp_path):
    from factorflow.sources.sinks import write_keyed
    from factorflow.sources.tables import read_changelog, read_signals
    import datetime as dt

    t = dt.datetime(2026, 4, 6, tzinfo=dt.timezone.utc)
    rows = [(1, "a", t, t, 1, 2), (2, None, t, t, None, None), (2, None, t, t, None, None)]
    changes = [(1, "a", t, t, 3, False), (2, "a", t, t, None, True), (3, None, t, t, 1, False)]
    src, log = str(tmp_path / "readings"), str(tmp_path / "changes")
    write_keyed(spark.createDataFrame(rows, schemas.READINGS), src)
    write_keyed(spark.createDataFrame(changes, schemas.FACTOR_CHANGES), log)
    naive = t.replace(tzinfo=None)
    expected = [(s, k, naive, naive, a, b) for s, k, _, _, a, b in rows]
    assert sorted(map(tuple, read_signals(spark, src).collect()), key=repr) == sorted(expected, key=repr)
    # Tombstones are kept, null keys skipped.
    assert sorted(r["seq"] for r in read_changelog(spark, log).collect()) == [1, 2]
    q = write_keyed(read_signals(spark, src, streaming=True), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    q.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
