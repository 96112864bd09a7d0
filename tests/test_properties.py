"""Property tests: random small logs against a plain dictionary replay."""

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from factorflow import schemas
from factorflow.operators.changelog import latest_by_key
from factorflow.plans import replay
from factorflow.streaming import pipelines as pl

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
KEYS = st.sampled_from(["a", "b", "B", " a", None])
FACTORS = st.one_of(st.none(), st.integers(-3, 3), st.sampled_from([2147483647, -2147483648, 65536]))
VALUES = st.one_of(st.none(), st.integers(-5, 5), st.sampled_from([2147483647, -2147483648, 46341]))


def at(s):
    return T0 + dt.timedelta(seconds=s)


@st.composite
def logs(draw):
    n_changes = draw(st.integers(0, 12))
    changes = []
    for seq in range(n_changes):
        deleted = draw(st.booleans())
        factor = None if deleted else draw(FACTORS)
        changes.append((seq, draw(KEYS), at(draw(st.integers(0, 20))), at(seq), factor, deleted))
    readings = []
    for seq in range(draw(st.integers(0, 25))):
        row = (1000 + seq, draw(KEYS), at(draw(st.integers(0, 25))), at(seq), draw(VALUES), draw(VALUES))
        readings.append(row)
        if draw(st.booleans()) and draw(st.booleans()):
            readings.append(row)
    return changes, readings


def wrap(x, f):
    if x is None or f is None:
        return None
    return ((x * f + 2**31) % 2**32) - 2**31


def dictionary_replay(changes, readings):
    out = {}
    for seq, key, ts, _, temp, pressure in readings:
        if key is None or (temp is None and pressure is None):
            continue
        live = [c for c in changes if c[1] == key and c[2] <= ts]
        if not live:
            continue
        c = max(live, key=lambda c: (c[2], c[0]))
        if c[5]:
            continue
        out[seq] = (wrap(temp, c[4]), wrap(pressure, c[4]))
    return out


def dictionary_latest(changes):
    best = {}
    for c in changes:
        if c[1] is not None and (c[1] not in best or c[0] > best[c[1]][0]):
            best[c[1]] = c
    return {k: (c[4], c[0]) for k, c in best.items() if not c[5]}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(logs())
def test_asof_plans_match_dictionary_replay(spark, data):
    changes, readings = data
    c = spark.createDataFrame(changes, schemas.FACTOR_CHANGES)
    r = spark.createDataFrame(readings, schemas.READINGS)
    expected = dictionary_replay(changes, readings)
    for strategy in ("auto", "sweep", "window"):
        got = {row["seq"]: (row["temp"], row["pressure"]) for row in replay.replay_scaled(r, c, strategy).collect()}
        assert got == expected, strategy
    latest = {row["key"]: (row["signalscalefactor"], row["seq"]) for row in latest_by_key(c).collect()}
    assert latest == dictionary_latest(changes)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(logs())
def test_live_join_equals_replay_on_time_ordered_logs(spark, data):
    changes, readings = data
    # Make arrival order equal record-time order: land every record at its own record time, and
    # number the changes in that order, as a log that is written in time order is.
    ordered = sorted(changes, key=lambda c: (c[2], c[0]))
    changes = [(i, k, ts, ts, f, d) for i, (_, k, ts, _, f, d) in enumerate(ordered)]
    readings = [(s, k, ts, ts, a, b) for s, k, ts, _, a, b in readings]
    root = tempfile.mkdtemp(prefix="live-prop-")
    c = spark.createDataFrame(changes, schemas.FACTOR_CHANGES)
    r = spark.createDataFrame(readings, schemas.READINGS)
    c.write.parquet(f"{root}/changes")
    r.write.parquet(f"{root}/readings")
    pl.finish_all([pl.scale_pipeline(spark, f"{root}/readings", f"{root}/changes", f"{root}/out", f"{root}/ckpt")])
    got = {row["seq"]: (row["temp"], row["pressure"]) for row in spark.read.parquet(f"{root}/out").collect()}
    expected = {row["seq"]: (row["temp"], row["pressure"]) for row in replay.replay_scaled(r, c).collect()}
    assert got == expected
