"""Framed Avro records: fixed bytes, a plain-Python reference decoder, and encode/decode round trips."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from factorflow import schemas
from factorflow.operators import frames as fr
from factorflow.plans import frames as pf
from factorflow.sources import tables

T0 = dt.datetime(2026, 4, 6, tzinfo=dt.timezone.utc)


def _varint(data, pos, max_bytes):
    value, shift, count = 0, 0, 0
    while True:
        if pos + count >= len(data) or count >= max_bytes:
            return None, pos
        b = data[pos + count]
        value |= (b & 0x7F) << shift
        shift += 7
        count += 1
        if b < 0x80:
            return value, pos + count


def reference_decode(value, registry, reader):
    """Plain-Python decoder used as the oracle: (reason, {reader field: value})."""
    reader_name, reader_fields = reader
    empty = {f: None for f in reader_fields}
    if value is None:
        return None, empty
    if len(value) < 5:
        return "short_header", empty
    if value[0] != 0:
        return "bad_magic", empty
    sid = int.from_bytes(value[1:5], "big")
    if sid not in registry:
        return "unknown_schema", empty
    w = registry[sid]
    if w.record != reader_name:
        return "bad_body", empty
    pos, got = 5, {}
    for name, t in w.fields:
        if t in ("int", "long"):
            u, pos2 = _varint(value, pos, 5 if t == "int" else 10)
            if u is None or (t == "int" and u >= 1 << 32):
                return "bad_body", empty
            got[name] = (t, (u >> 1) ^ -(u & 1))
            pos = pos2
        elif t in ("string", "bytes"):
            u, pos2 = _varint(value, pos, 10)
            if u is None:
                return "bad_body", empty
            length = (u >> 1) ^ -(u & 1)
            if length < 0 or pos2 + length > len(value):
                return "bad_body", empty
            pos = pos2 + length
        else:
            return "bad_body", empty
    out = {}
    for name, (rtype, default) in reader_fields.items():
        if name in got:
            if got[name][0] != rtype:
                return "bad_body", empty
            out[name] = got[name][1]
        elif default is not None:
            out[name] = default
        else:
            return "bad_body", empty
    return None, out


@pytest.mark.parametrize("log,reader", [("signal_frames", schemas.READER_SIGNALS),
                                        ("factor_frames", schemas.READER_METADATA)])
def test_decode_matches_reference_decoder(spark, data_root, log, reader):
    odd = f"{data_root}/odd"
    registry = pf.registry_of(spark, odd)
    frames = tables.read_table(spark, odd, log)
    decoded = fr.decode_frames(frames, registry, reader).collect()
    assert decoded
    for r in decoded:
        reason, values = reference_decode(None if r["value"] is None else bytes(r["value"]), registry, reader)
        assert r["reason"] == reason, (r["seq"], r["value"])
        if reason is None:
            for f, v in values.items():
                assert r[f] == v, (r["seq"], f)


def _frames(spark, rows):
    return spark.createDataFrame([(i, b"k", v, T0, T0) for i, v in enumerate(rows)], schemas.FRAMES)


def test_fixed_bytes(spark, sf001):
    registry = pf.registry_of(spark, sf001)
    cases = [
        ("0000000065080A", None, (4, 5)),
        ("00000000657E8001", None, (63, 64)),
        ("0000000065D80401", None, (300, -1)),
        ("0000000065FEFFFFFF0FFFFFFFFF0F", None, (2147483647, -2147483648)),
        # Made-up malformed frames for the test:
        ("0100000065080A", "bad_magic", (None, None)),
        ("000000006508", "bad_body", (None, None)),
        ("00000063", "short_header", (None, None)),
        ("", "short_header", (None, None)),
        ("0000000063080A", "unknown_schema", (None, None)),
        ("0000000065FFFFFFFF1F02", "bad_body", (None, None)),
        ("0000000065FFFFFFFFFF0102", "bad_body", (None, None)),
        ("00000000690A0C", "bad_body", (None, None)),
        ("0000000069080A02", "bad_body", (None, None)),
        ("0000000069080A04C3A9", None, (5, 4)),
        ("00000000660C", "bad_body", (None, None)),
    ]
    df = _frames(spark, [bytes.fromhex(h) for h, _, _ in cases])
    got = {r["seq"]: r for r in fr.decode_frames(df, registry, schemas.READER_SIGNALS).collect()}
    for i, (h, reason, (t, p)) in enumerate(cases):
        assert got[i]["reason"] == reason, h
        assert (got[i]["temp"], got[i]["pressure"]) == (t, p), h


def test_factor_defaults_and_tombstones(spark, sf001):
    registry = pf.registry_of(spark, sf001)
    values = [bytes.fromhex("000000006606"), bytes.fromhex("000000006600"), bytes.fromhex("0000000067"), None,
              bytes.fromhex("00000000" + "6A" + "0E" + "04" + "6162")]
    got = {r["seq"]: r for r in pf.decode_factors(_frames(spark, values), registry).collect()}
    assert [(got[i]["signalscalefactor"], got[i]["deleted"], got[i]["reason"]) for i in range(5)] == [
        (3, False, None), (0, False, None), (1, False, None), (None, True, None), (7, False, None)]


def test_encode_examples_and_round_trip(spark, sf001):
    rows = [(1, "k", T0, T0, 4, 5), (2, "k", T0, T0, 300, -1), (3, "k", T0, T0, 2147483647, -2147483648),
            (4, None, T0, T0, None, None), (5, "sensor-é", T0, T0, 0, -64)]
    readings = spark.createDataFrame(rows, schemas.READINGS)
    enc = {r["seq"]: r for r in fr.encode_readings(readings).collect()}
    assert bytes(enc[1]["value"]).hex().upper() == "0000000065080A"
    assert bytes(enc[2]["value"]).hex().upper() == "0000000065D80401"
    assert bytes(enc[3]["value"]).hex().upper() == "0000000065FEFFFFFF0FFFFFFFFF0F"
    assert enc[4]["value"] is None and enc[4]["key"] is None
    assert bytes(enc[5]["key"]) == "sensor-é".encode()
    frames = fr.encode_readings(readings).select("seq", "key", "value", "ts", "ingested_at")
    back = {r["seq"]: (r["key"], r["temp"], r["pressure"]) for r in
            pf.decode_signal_frames_strict(frames, pf.registry_of(spark, sf001)).collect()}
    assert back == {r[0]: (r[1], r[4], r[5]) for r in rows}


def test_strict_decode_names_the_bad_frame(spark, sf001):
    registry = pf.registry_of(spark, sf001)
    # Made-up truncated frame for the test.
    df = _frames(spark, [bytes.fromhex("0000000065080A"), bytes.fromhex("000000006508")])
    with pytest.raises(Exception, match="seq=1"):
        pf.decode_signal_frames_strict(df, registry).collect()


def test_reencode_keeps_schema_101_frames_byte_for_byte(spark, sf001):
    frames = tables.read_signal_frames(spark, sf001)
    original = {r["seq"]: bytes(r["value"]) for r in frames.where(F.substring(F.hex("value"), 1, 10) == "0000000065")
                .collect()}
    out = {r["seq"]: r["value"] for r in pf.reencode_signal_frames(spark, sf001).collect()}
    same = [s for s in original if s in out]
    assert same and all(bytes(out[s]) == original[s] for s in same)


def test_schema_compatibility(spark, sf001):
    from tests.util import assert_same

    assert_same(pf.check_schema_compatibility(spark, sf001), sf001, pf.CHECK_SCHEMA_COMPATIBILITY_SQL)
    rows = {r["schema_id"]: r for r in pf.check_schema_compatibility(spark, sf001).collect()}
    assert [k for k, r in rows.items() if not r["readable"]] == [107]
    assert rows[103]["defaulted"] == ["signalscalefactor"]
    assert rows[105]["skipped"] == ["note"]


def test_encoders_match_sql(spark, data_root):
    from tests.util import assert_same

    odd = f"{data_root}/odd"
    assert_same(pf.encode_reading_frames(spark, odd), odd, pf.ENCODE_READING_FRAMES_SQL)
    assert_same(pf.publish_scaled_frames(spark, odd), odd, pf.PUBLISH_SCALED_FRAMES_SQL)


def _py_int_varint(n):
    z = ((n << 1) ^ (n >> 31)) & 0xFFFFFFFF
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        out.append(b | (0x80 if z else 0))
        if not z:
            return bytes(out)


def test_usage_and_reencoding_match_reference_decoder(spark, data_root):
    from collections import Counter

    odd = f"{data_root}/odd"
    registry = pf.registry_of(spark, odd)
    usage = Counter()
    for log, reader in (("signal_frames", schemas.READER_SIGNALS), ("factor_frames", schemas.READER_METADATA)):
        seen = {}
        for r in tables.read_table(spark, odd, log).collect():
            seen[r["seq"]] = r
        for r in seen.values():
            value = None if r["value"] is None else bytes(r["value"])
            reason, _ = reference_decode(value, registry, reader)
            sid = int.from_bytes(value[1:5], "big") if value is not None and len(value) >= 5 and value[0] == 0 else None
            day = r["ingested_at"].date()
            usage[(log, day, sid)] += 1
            usage[(log, day, sid, "frames")] += 1
            usage[(log, day, sid, "null")] += value is None
            usage[(log, day, sid, "bad")] += reason is not None
    got = pf.frame_schema_usage(spark, odd).collect()
    assert len(got) == len([k for k in usage if len(k) == 3])
    for r in got:
        k = (r["log"], r["day"], r["schema_id"])
        assert (r["frames"], r["null_values"], r["malformed"]) == (
            usage[k + ("frames",)], usage[k + ("null",)], usage[k + ("bad",)]), k

    expected = {}
    for r in tables.read_signal_frames(spark, odd).collect():
        value = None if r["value"] is None else bytes(r["value"])
        reason, vals = reference_decode(value, registry, schemas.READER_SIGNALS)
        if reason is None:
            framed = None if value is None else (
                bytes.fromhex("0000000065") + _py_int_varint(vals["temp"]) + _py_int_varint(vals["pressure"]))
            expected[r["seq"]] = framed
    got = {r["seq"]: (None if r["value"] is None else bytes(r["value"])) for r in
           pf.reencode_signal_frames(spark, odd).collect()}
    assert got == expected
