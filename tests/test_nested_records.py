"""Avro bodies of any schema against an encoder of the test's own, and the jobs that read them."""

import datetime as dt
import json
import random
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F

from factorflow import schemas
from factorflow.functions.avro import encode_record
from factorflow.operators import frames as fr
from factorflow.plans import devices, live, topic_reports, topics, transitions
from factorflow.plans import frames as pf
from factorflow.plans.replay import REPLAY_SCALED_HISTORY_SQL
from factorflow.sources import tables
from tests.util import assert_same, duck, norm, rows_of

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
HEADER = b"\x00\x00\x00\x00\x07"


def number(n: int) -> bytes:
    n, out = (n << 1) ^ (n >> 63), b""
    while n > 127:
        out, n = out + bytes([n & 127 | 128]), n >> 7
    return out + bytes([n])


NODE = {"type": "record", "name": "Node", "fields": [{"name": "n", "type": "long"}, {"name": "next", "type": ["null", "Node"]}]}


def made(pick: random.Random, depth: int = 0):
    """A random type (named ones differ), a value's bytes and the text expected for it."""
    name = f"T{pick.randrange(1 << 60)}"
    kind = pick.choice(["null", "boolean", "int", "long", "double", "float", "string", "bytes", "enum", "fixed", "list"]
                       + ["record", "array", "map", "union"] * (depth < 3))
    if kind == "null":
        return "null", b"", "null"
    if kind == "boolean":
        return "boolean", b"\x01", "true"
    if kind in ("int", "long"):
        n = pick.choice([0, -1, 63, 64, -2 ** 31, 2 ** 31 - 1] + [-2 ** 63, 2 ** 63 - 1] * (kind == "long"))
        return kind, number(n), str(n)
    if kind in ("float", "double"):
        x = pick.randrange(-4000, 4000) / 4
        return kind, struct.pack("<f" if kind == "float" else "<d", x), repr(x)
    if kind == "string":
        text = pick.choice(["", "plain", 'quote " and \\', "é日\t\x01"])
        return "string", number(len(text.encode())) + text.encode(), json.dumps(text, ensure_ascii=False).replace("\\u0001", "\\u0001")
    if kind == "bytes":
        return "bytes", number(2) + b"a\xff", '"aÿ"'
    if kind == "enum":
        return {"type": "enum", "name": name, "symbols": ["A", "B"]}, number(1), '"B"'
    if kind == "fixed":
        return {"type": "fixed", "name": name, "size": 3}, b"xyz", '"xyz"'
    if kind == "list":
        n = pick.randrange(4)
        return NODE | {"name": name, "fields": [NODE["fields"][0], {"name": "next", "type": ["null", name]}]}, \
            b"".join(number(i) + number(1) for i in range(n)) + number(n) + number(0), \
            "".join(f'{{"n":{i},"next":{{"made.{name}":' for i in range(n)) + f'{{"n":{n},"next":null}}' + "}}" * n
    if kind == "record":
        parts = [made(pick, depth + 1) for _ in range(pick.randrange(4))]
        return ({"type": "record", "name": name, "fields": [{"name": f"f{i}", "type": t} for i, (t, _, _) in enumerate(parts)]},
                b"".join(b for _, b, _ in parts), "{" + ",".join(f'"f{i}":{x}' for i, (_, _, x) in enumerate(parts)) + "}")
    inside, body, text = made(pick, depth + 1)
    if kind == "union":
        while isinstance(inside, list) or inside == "null":
            inside, body, text = made(pick, depth + 1)
        label = inside if isinstance(inside, str) else inside["type"] if inside["type"] in ("array", "map") else f"made.{inside['name']}"
        return ["null", inside], number(1) + body, f'{{"{label}":{text}}}'
    count = pick.randrange(1, 4)
    if kind == "array":  # in two blocks, the second with its size
        return {"type": "array", "items": inside}, number(count) + body * count + number(-1) + number(len(body)) + body + number(0), f"[{','.join([text] * (count + 1))}]"
    entry = number(1) + b"k" + body
    return {"type": "map", "values": inside}, number(count) + entry * count + number(0), "{" + ",".join([f'"k":{text}'] * count) + "}"


def test_nested_frames_decode_like_flat_ones(spark):
    schema = json.dumps({"type": "record", "name": "Signals", "fields": [
        {"name": "tags", "type": {"type": "map", "values": "string"}}, {"name": "pressure", "type": ["null", "int"]}, {"name": "temp", "type": "int"}]})
    flat = json.dumps({"type": "record", "name": "Signals", "fields": [{"name": "temp", "type": ["null", "int"]}, {"name": "pressure", "type": "int"}]})
    registry = {7: fr.parse_writer_schema(7, "s", schema), 8: fr.parse_writer_schema(8, "s", flat)}
    bodies = [(7, "02026B0476760002080A"), (7, "00020A08"), (7, "000008"), (7, "02026B04"), (8, "02080A"), (8, "000A"), (8, "0208")]
    rows = [(i, b"k", bytes.fromhex(f"00{n:08X}{body}"), T0, T0) for i, (n, body) in enumerate(bodies)]
    got = fr.decode_frames(spark.createDataFrame(rows, schemas.FRAMES), registry, schemas.READER_SIGNALS).orderBy("seq").collect()
    bad = ("bad_body", None, None)
    assert [(r["reason"], r["temp"], r["pressure"]) for r in got] == [(None, 5, 4), (None, 4, 5), bad, bad, (None, 4, 5), bad, bad]
    assert not fr.resolve(registry[8], schemas.READER_SIGNALS).always and fr.resolve(registry[8], schemas.READER_SIGNALS).readable


def test_device_log_equals_plain_join(spark, sf0001):
    out = {r["seq"]: (r["key"], r["temp"], r["pressure"]) for r in devices.scale_device_log(spark, sf0001).collect()}
    registry = fr.load_registry(tables.read_table(spark, sf0001, "device_schemas"))
    readings = pf.decode_signals(tables.read_table(spark, sf0001, "device_frames"), registry).where("reason IS NULL").distinct().collect()
    changes = tables.read_table(spark, sf0001, "device_factors").distinct().collect()
    held, expected, wrap = {}, {}, lambda n: (n + 2 ** 31) % 2 ** 32 - 2 ** 31
    for r in sorted((r for r in (*readings, *changes) if r["key"] is not None), key=lambda r: (r["ingested_at"], "temp" in r, r["seq"])):
        if "temp" not in r:
            if r["key"] not in held or r["seq"] > held[r["key"]][0]:
                held[r["key"]] = (r["seq"], r["signalscalefactor"], r["deleted"])
        elif r["key"] in held and not held[r["key"]][2] and r["temp"] is not None:
            factor = held[r["key"]][1]
            expected[r["seq"]] = (r["key"], *(None if factor is None else wrap(r[c] * factor) for c in ("temp", "pressure")))
    assert out == expected and out


def test_printed_records_hold_what_the_decoder_reads(spark, sf0001):
    text = {(r["log"], r["seq"]): r["record"] for r in topic_reports.print_topic_records(spark, sf0001).collect()}
    logs = {"signal_frames": "writer_schemas", "device_frames": "device_schemas"}
    for log, names in logs.items():
        registry = fr.load_registry(tables.read_table(spark, sf0001, names))
        for r in pf.decode_signals(tables.read_table(spark, sf0001, log), registry).collect():
            record = text[log, r["seq"]]
            if r["value"] is None:
                assert record == "null"
            elif r["reason"] is None:
                found = json.loads(record)
                assert [v["int"] if isinstance(v, dict) else v for v in (found["temp"], found["pressure"])] == [r["temp"], r["pressure"]]
            elif r["reason"] != "bad_body":
                assert record is None
    assert sum(log == "output_frames" for log, _ in text) > 0


def test_topic_differences_match_sql(spark, sf001):
    _, expected = duck(sf001, topic_reports.COMPARE_OUTPUT_TOPICS_SQL)
    assert rows_of(topic_reports.compare_output_topics(spark, sf001)) == sorted((tuple(norm(v) for v in r) for r in expected), key=repr)


def test_next_schema_keeps_old_results(spark, sf0001):
    new = {r["seq"]: r for r in transitions.replay_with_next_schema(spark, sf0001).collect()}
    logs = [tables.read_signal_frames(spark, sf0001), tables.read_factor_frames(spark, sf0001)]
    registry, wrap = pf.registry_of(spark, sf0001), lambda n: (n + 2 ** 31) % 2 ** 32 - 2 ** 31
    good = [decode(log, registry).where("reason IS NULL") for decode, log in zip((pf.decode_signals, pf.decode_factors), logs)]
    from factorflow.plans.replay import replay_scaled
    old = {r["seq"]: (r["temp"], r["pressure"]) for r in replay_scaled(good[0].select(*pf.SIGNAL_COLUMNS), good[1].select(*pf.CHANGE_COLUMNS)).collect()}
    assert {s: (wrap(r["temperature"]), wrap(r["pressure"])) for s, r in new.items()} == old and old
    assert {r["note"] is None for r in new.values()} == {False} and any(r["humidity"] is not None for r in new.values())


def test_history_and_live_meet_at_the_cut_over(spark, sf0001):
    day = lambda n: dt.datetime(2026, n, 1, tzinfo=dt.timezone.utc)
    assert_same(transitions.backfill_then_live(spark, sf0001, cut_over=day(1)).drop("phase"), sf0001, live.SCALE_READINGS_LIVE_SQL)
    assert_same(transitions.backfill_then_live(spark, sf0001, cut_over=day(12)).drop("phase"), sf0001, REPLAY_SCALED_HISTORY_SQL)
    both = transitions.backfill_then_live(spark, sf0001).groupBy("phase").agg(F.count("seq"), F.count_distinct("seq")).collect()
    assert {r[0] for r in both} == {"history", "live"} and all(r[1] == r[2] for r in both)


def test_accounts_add_up(spark, sf0001):
    counts = Counter()
    for r in topics.account_live_records(spark, sf0001).collect():
        counts[r["topic"], r["outcome"]] += r["records"]
    out = topics.scale_topic_records(spark, sf0001).groupBy("topic").count().collect()
    assert {r[0]: r[1] for r in out} == {"scaled_signals": counts["signals", "scaled"], "dead_letters": counts["signals", "malformed"] + counts["metadata", "malformed"]}
    for topic, log in (("signals", "signal_frames"), ("metadata", "factor_frames")):
        assert sum(n for (t, _), n in counts.items() if t == topic) == tables.read_table(spark, sf0001, log).select("seq").distinct().count()
    assert counts["signals", "no_factor"] > 0
