"""Jobs over the raw framed logs: decode, quarantine, land, re-encode and publish.

The raw logs hold binary keys and framed Avro values written with registered
writer schemas. Decoding resolves each frame to the project's reader records:
``Signals {temp int, pressure int}`` for readings and ``Metadata
{signalscalefactor int, default 1}`` for factor changes. A null factor value
is a tombstone; the default of 1 applies only when a writer schema lacks the
field, never to a tombstone.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow import schemas
from factorflow.functions.text import is_valid_utf8, utf8_text
from factorflow.functions.timefn import utc_date
from factorflow.operators import frames as fr
from factorflow.operators.dedup import distinct_records
from factorflow.plans.replay import REPLAY_SCALED_HISTORY_SQL, replay_scaled
from factorflow.session import fresh_path, work_path
from factorflow.sources import tables
from factorflow.sources.sinks import write_table

READINGS_SCHEMA_ID = 101
UPGRADED_SCHEMA_ID = 108
FRAME_LOGS = {"signal_frames": schemas.READER_SIGNALS, "factor_frames": schemas.READER_METADATA}


def registry_of(spark: SparkSession, tables_dir: str) -> dict[int, fr.WriterSchema]:
    return fr.load_registry(tables.read_writer_schemas(spark, tables_dir))


def decode_signals(frames: DataFrame, registry: dict[int, fr.WriterSchema]) -> DataFrame:
    """Framed readings decoded with their writer schemas; ``reason`` marks malformed frames."""
    d = fr.decode_frames(frames, registry, schemas.READER_SIGNALS)
    return d.select("seq", F.col("key_text").alias("key"), "ts", "ingested_at", "temp", "pressure",
                    F.col("key").alias("key_bytes"), "value", "schema_id", "reason")


def decode_factors(frames: DataFrame, registry: dict[int, fr.WriterSchema]) -> DataFrame:
    """Framed factor changes decoded to a changelog; a null value is a tombstone."""
    d = fr.decode_frames(frames, registry, schemas.READER_METADATA)
    deleted = F.col("value").isNull()
    return d.select("seq", F.col("key_text").alias("key"), "ts", "ingested_at",
                    F.when(~deleted, F.col("signalscalefactor")).alias("signalscalefactor"), deleted.alias("deleted"),
                    F.col("key").alias("key_bytes"), "value", "schema_id", "reason")


SIGNAL_COLUMNS = ["seq", "key", "ts", "ingested_at", "temp", "pressure"]
CHANGE_COLUMNS = ["seq", "key", "ts", "ingested_at", "signalscalefactor", "deleted"]


def decode_signal_frames_strict(frames: DataFrame, registry: dict[int, fr.WriterSchema]) -> DataFrame:
    """Decode framed readings, failing the job on the first malformed frame."""
    checked = fr.fail_on_malformed(decode_signals(frames, registry), "signal_frames")
    return checked.select(*SIGNAL_COLUMNS)


def decode_factor_frames_strict(frames: DataFrame, registry: dict[int, fr.WriterSchema]) -> DataFrame:
    """Decode framed factor changes, failing the job on the first malformed frame."""
    checked = fr.fail_on_malformed(decode_factors(frames, registry), "factor_frames")
    return checked.select(*CHANGE_COLUMNS)


def decode_signal_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings from the raw readings log; any malformed frame fails the job."""
    return decode_signal_frames_strict(tables.read_signal_frames(spark, tables_dir), registry_of(spark, tables_dir))


def decode_factor_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed changelog from the raw factor log; any malformed frame fails the job."""
    return decode_factor_frames_strict(tables.read_factor_frames(spark, tables_dir), registry_of(spark, tables_dir))


def bad_frames(logs: dict[str, DataFrame], registry: dict[int, fr.WriterSchema]) -> DataFrame:
    """(log, seq, reason, schema_id) of every malformed frame, repeats once."""
    parts = []
    for name, df in logs.items():
        # Decoding is row by row, so it runs before deduplication, which then only sees the few malformed rows.
        d = fr.decode_frames(df, registry, FRAME_LOGS[name])
        bad = d.where(F.col("reason").isNotNull()).select(
            F.lit(name).alias("log"), "seq", "reason",
            F.when(~F.col("reason").isin("short_header", "bad_magic"), F.col("schema_id")).alias("schema_id"))
        parts.append(bad.dropDuplicates(["seq"]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_bad_frames(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Every malformed frame of both raw logs with its reason, written to a quarantine table."""
    logs = {name: tables.read_table(spark, tables_dir, name) for name in FRAME_LOGS}
    out = bad_frames(logs, registry_of(spark, tables_dir))
    return write_table(out, quarantine or work_path(spark, "quarantine", "frames"))


def schema_usage(logs: dict[str, DataFrame], registry: dict[int, fr.WriterSchema]) -> DataFrame:
    """Frames per (log, landing day, header schema id) with null and malformed counts."""
    parts = []
    for name, df in logs.items():
        # Decode row by row first; deduplicate the narrow per-record summary, not the raw values.
        d = fr.decode_frames(df, registry, FRAME_LOGS[name])
        summary = d.select("seq", F.lit(name).alias("log"), utc_date("ingested_at").alias("day"), "schema_id",
                           F.col("value").isNull().alias("_null"), F.col("reason").isNotNull().alias("_bad"))
        parts.append(summary.dropDuplicates(["seq"]).drop("seq"))
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    return u.groupBy("log", "day", "schema_id").agg(
        F.count("*").alias("frames"), F.count(F.when(F.col("_null"), 1)).alias("null_values"),
        F.count(F.when(F.col("_bad"), 1)).alias("malformed"))


def frame_schema_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw frames per log, landing day and writer schema id, with malformed counts."""
    logs = {name: tables.read_table(spark, tables_dir, name) for name in FRAME_LOGS}
    return schema_usage(logs, registry_of(spark, tables_dir))


def key_problems(logs: dict[str, DataFrame]) -> DataFrame:
    """Raw records whose key cannot serve as a sensor key: null, or not valid UTF-8."""
    parts = []
    for name, df in logs.items():
        d = distinct_records(df.select("seq", "key"))
        problem = F.when(F.col("key").isNull(), "null_key").when(~is_valid_utf8(F.col("key")), "invalid_utf8")
        parts.append(d.select(F.lit(name).alias("log"), "seq", problem.alias("problem"),
                              utf8_text(F.col("key")).alias("decoded"), F.hex("key").alias("key_hex"))
                     .where(F.col("problem").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_frame_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records with a null key or a key that is not valid UTF-8."""
    return key_problems({name: tables.read_table(spark, tables_dir, name) for name in FRAME_LOGS})


def encode_reading_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings as raw frames of schema 101, one per distinct offset."""
    readings = distinct_records(tables.read_readings(spark, tables_dir))
    return fr.encode_readings(readings, READINGS_SCHEMA_ID).select("seq", "key", "value", "ts")


def reencode(frames: DataFrame, registry: dict[int, fr.WriterSchema]) -> DataFrame:
    """Well-formed reading frames rewritten in schema 101; keys unchanged, null values stay null."""
    d = decode_signals(frames, registry).where(F.col("reason").isNull())
    value = fr.avro.encode_record(schemas.SIGNALS_AVRO, READINGS_SCHEMA_ID)
    # Re-encoded values are short; deduplicate after re-encoding rather than on the raw frames.
    return d.select("seq", F.col("key_bytes").alias("key"), value.alias("value"), "ts").dropDuplicates(["seq"])


def reencode_signal_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every well-formed raw reading frame rewritten in the oldest readings schema."""
    return reencode(tables.read_signal_frames(spark, tables_dir), registry_of(spark, tables_dir))


def upgrade_signals(frames: DataFrame, registry: dict[int, fr.WriterSchema], schema_id: int = UPGRADED_SCHEMA_ID) -> DataFrame:
    """Well-formed reading frames rewritten in the schema of :func:`upgraded_schema`, each once; null values stay null.

    ``humidity`` and ``note`` keep what was sent. They are null where the writer has no such field of type int or string.
    """
    d = fr.decode_frames(frames, registry, schemas.READER_SIGNALS_WITH_EXTRAS).where(F.col("reason").isNull())
    value = F.when(F.col("value").isNotNull(), fr.avro.encode_record(schemas.SIGNALS_WITH_EXTRAS_AVRO, schema_id))
    return distinct_records(d.select("seq", "key", value.alias("value"), "ts", "ingested_at"))


def upgraded_schema(writer_schemas: DataFrame, schema_id: int = UPGRADED_SCHEMA_ID) -> DataFrame:
    """The registry with one more schema of the readings log: temp, pressure and the optional fields humidity and note.

    It becomes the next version of the subject that the readings schema belongs to.
    """
    fields = schemas.SIGNALS_WITH_EXTRAS_AVRO["fields"]
    head = F.from_json("schema_json", "struct<name:string,namespace:string>")
    others = writer_schemas.where(F.col("schema_id") != schema_id)
    newest = others.where(F.element_at(F.split(head["name"], r"\."), -1) == "Signals").groupBy().agg(
        F.max_by("subject", "version").alias("subject"), F.max("version").alias("version"), F.max_by(head["namespace"], "version").alias("namespace"))
    record = F.to_json(F.struct(F.lit("record").alias("type"), F.lit("Signals").alias("name"), "namespace"))
    with_fields = F.concat(F.expr("substring(record, 1, length(record) - 1)"), F.lit(',"fields":' + json.dumps(fields, separators=(",", ":")) + "}"))
    added = newest.withColumn("record", record).select(
        F.lit(schema_id).cast("bigint").alias("schema_id"), "subject", (F.coalesce("version", F.lit(0)) + 1).cast("int").alias("version"),
        with_fields.alias("schema_json"), F.current_timestamp().alias("registered_at"))
    return others.unionByName(added)


def upgrade_signal_frames(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Move the raw readings log to one schema that keeps the writers' extra fields as optional ones.

    Writes the upgraded log and the registry with the new schema under ``output``,
    then reads the log back as any reader of readings does.
    """
    output = output or work_path(spark, "upgraded_signal_frames")
    registry = write_table(upgraded_schema(tables.read_writer_schemas(spark, tables_dir)), f"{output}/writer_schemas.parquet")
    log = write_table(upgrade_signals(tables.read_signal_frames(spark, tables_dir), registry_of(spark, tables_dir)), f"{output}/signal_frames.parquet")
    read = fr.fail_on_malformed(fr.decode_frames(log, fr.load_registry(registry), schemas.READER_SIGNALS), "the upgraded log")
    return read.select("seq", "key", "value", "ts", "temp", "pressure")


def publish_scaled(scaled: DataFrame) -> DataFrame:
    """Scaled readings as raw frames of schema 101: key bytes, ts, seq, value."""
    return fr.encode_readings(scaled, READINGS_SCHEMA_ID).select("key", "ts", "seq", "value")


def publish_scaled_frames(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Encode the replayed scaled readings as frames and append them to an output log table."""
    readings, changes = tables.read_readings(spark, tables_dir), tables.read_factor_changes(spark, tables_dir)
    framed = publish_scaled(replay_scaled(readings, changes))
    output = output or work_path(spark, "published_scaled_frames")
    batch = f"{output}/batch={uuid.uuid4().hex}"
    framed.write.mode("append").parquet(batch)
    return spark.read.parquet(batch).select("key", "ts", "seq", "value")


def compare_round_trip(decoded: DataFrame, scaled: DataFrame) -> DataFrame:
    """Per ``seq``, the record as decoded from an output log and how it compares with the scaled reading.

    ``outcome`` is ``missing`` (from the log), ``extra`` (only there), ``repeated``,
    ``different`` or ``equal``.
    """
    fields = ["key", "ts", "temp", "pressure"]
    log = decoded.groupBy("seq").agg(F.count(F.lit(1)).alias("copies"), *[F.min(c).alias(c) for c in fields])
    meant = scaled.select("seq", F.struct(*fields).alias("meant"))
    equal = F.struct(*fields).eqNullSafe(F.col("meant"))
    outcome = (F.when(F.col("copies").isNull(), "missing").when(F.col("meant").isNull(), "extra").when(F.col("copies") > 1, "repeated")
               .when(~equal, "different").otherwise("equal"))
    return log.join(meant, "seq", "full_outer").select("seq", *fields, outcome.alias("outcome"))


def scaled_frames_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check the output log end to end: publish the replay as frames, read and decode them again, compare every record."""
    # Published and compared: the replay runs once.
    scaled = write_table(replay_scaled(tables.read_readings(spark, tables_dir), tables.read_factor_changes(spark, tables_dir)),
                         fresh_path(spark, "scaled_frames_round_trip"))
    log = write_table(publish_scaled(scaled).withColumn("ingested_at", F.col("ts")), fresh_path(spark, "scaled_frames_round_trip"))
    return compare_round_trip(decode_signals(log, registry_of(spark, tables_dir)), scaled)


def replay_from_frames(signal_frames: DataFrame, factor_frames: DataFrame,
                       registry: dict[int, fr.WriterSchema]) -> DataFrame:
    """Decode both raw logs (failing on a malformed frame) and replay them in record time."""
    # The lookup reads both sides several times; frames are decoded once.
    spark = signal_frames.sparkSession
    readings = write_table(decode_signal_frames_strict(signal_frames, registry), fresh_path(spark, "decoded", "signals"))
    changes = write_table(decode_factor_frames_strict(factor_frames, registry), fresh_path(spark, "decoded", "factors"))
    return replay_scaled(readings, changes)


def replay_scaled_from_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch replay over the raw logs: decode, then scale by the factor in force at record time."""
    return replay_from_frames(tables.read_signal_frames(spark, tables_dir), tables.read_factor_frames(spark, tables_dir),
                              registry_of(spark, tables_dir))


def compatibility(registry: dict[int, fr.WriterSchema]) -> list[tuple]:
    """Each writer schema resolved as the decoder does; readable means that every record is."""
    readers = dict((schemas.READER_SIGNALS, schemas.READER_METADATA))
    rows = []
    for w in registry.values():
        reader = w.record if w.record in readers else None
        found = fr.resolve(w, (reader, readers.get(reader, {})))
        rows.append((w.schema_id, w.subject, reader, reader is not None and found.always, *((found.defaulted, found.skipped) if reader else (None, None))))
    return rows


def check_schema_compatibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each registered writer schema's records can be read, and which fields default or drop."""
    return spark.createDataFrame(compatibility(registry_of(spark, tables_dir)),
                                 "schema_id bigint, subject string, reader string, readable boolean, defaulted array<string>, skipped array<string>")


CHECK_SCHEMA_COMPATIBILITY_SQL = """
WITH w AS (
  SELECT schema_id, subject,
    regexp_extract(json_extract_string(schema_json, '$.name'), '([^.]*)$', 1) AS rec,
    coalesce(json_extract_string(schema_json, '$.fields[*].name'), []) AS names,
    coalesce(json_extract_string(schema_json, '$.fields[*].type'), []) AS types
  FROM writer_schemas
), r AS (
  SELECT *, CASE WHEN rec IN ('Signals', 'Metadata') THEN rec END AS reader,
    CASE rec WHEN 'Signals' THEN ['temp', 'pressure'] WHEN 'Metadata' THEN ['signalscalefactor'] END AS rnames
  FROM w
)
SELECT schema_id, subject, reader,
  CASE WHEN reader = 'Signals' THEN coalesce(list_contains(names, 'temp') AND types[list_position(names, 'temp')] = 'int'
                                    AND list_contains(names, 'pressure') AND types[list_position(names, 'pressure')] = 'int', false)
       WHEN reader = 'Metadata' THEN coalesce(NOT list_contains(names, 'signalscalefactor')
                                    OR types[list_position(names, 'signalscalefactor')] = 'int', false)
       ELSE false END AS readable,
  CASE WHEN reader IS NOT NULL THEN list_sort(list_filter(rnames, lambda x: NOT list_contains(names, x))) END AS defaulted,
  CASE WHEN reader IS NOT NULL THEN list_sort(list_filter(names, lambda x: NOT list_contains(rnames, x))) END AS skipped
FROM r
"""


def _avro_int_hex_sql(column: str) -> str:
    """DuckDB text of the hex of an Avro int (zigzag, then base-128 varint, low group first)."""
    z = f"(xor(CAST({column} AS BIGINT) * 2, CAST({column} AS BIGINT) >> 31) & 4294967295)"
    parts = []
    for j in range(5):
        byte = f"(({z} >> {7 * j}) & 127) | (CASE WHEN ({z} >> {7 * (j + 1)}) > 0 THEN 128 ELSE 0 END)"
        present = "true" if j == 0 else f"({z} >> {7 * j}) > 0"
        parts.append(f"CASE WHEN {present} THEN lpad(hex({byte}), 2, '0') ELSE '' END")
    return " || ".join(parts)


_FRAME_VALUE_SQL = (f"CASE WHEN temp IS NULL OR pressure IS NULL THEN NULL ELSE unhex('0000000065' || "
                    f"{_avro_int_hex_sql('temp')} || {_avro_int_hex_sql('pressure')}) END")

ENCODE_READING_FRAMES_SQL = f"""
SELECT seq, encode(key) AS key, {_FRAME_VALUE_SQL} AS value, ts
FROM (SELECT DISTINCT seq, key, ts, temp, pressure FROM readings)
"""

PUBLISH_SCALED_FRAMES_SQL = f"""
SELECT encode(key) AS key, ts, seq, {_FRAME_VALUE_SQL} AS value FROM ({REPLAY_SCALED_HISTORY_SQL})
"""
