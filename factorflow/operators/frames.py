"""Decode and encode raw framed records against a registry of writer schemas.

Frames carry ``0x00``, a 4-byte big-endian writer schema id and an Avro body.
Decoding resolves the writer's fields by name to a reader record, as an Avro
reader does: writer fields the reader lacks are skipped, field order may
differ, and a reader field the writer lacks takes its default (or the schema
cannot be read). A malformed frame gets a reason:

``short_header``
    fewer than 5 bytes (an empty value included)
``bad_magic``
    the first byte is not 0x00
``unknown_schema``
    the header id is not registered
``bad_body``
    the body ends early, an ``int`` varint runs past 5 bytes or 32 bits, or the
    writer record's name or a field type does not match the reader

The registry is small by nature (one row per registered schema version): its
resolved fields are joined to the frames by schema id, so the plan is the same
for any number of schemas. Frames of flat records and their unions decode inside the
JVM. Frames of schemas with arrays, maps, fixed fields or nested records go through
:mod:`factorflow.functions.avro_body`, which a registry without such schemas leaves out.

A reader record is ``(name, {field: (type, default)})``, or ``(type, default, aliases)``. Fields
resolve by Avro's rules: a reader takes its own type and those that widen to it, a union counts as the
branch that was sent, and an alias stands for the writer's field of that name.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow import schemas
from factorflow.functions import avro
from factorflow.functions.avro_body import SchemaReader, read_bodies
from factorflow.functions.text import utf8_text
from factorflow.session import ship_package

MAX_REGISTRY_SCHEMAS = 100_000
#: The default of a reader field that is null where the writer lacks it; no default at all is None.
NULL = object()
FLAT_TYPES = set(avro.VARINT_TYPES) | set(avro.LENGTH_PREFIXED) | set(avro.FIXED_WIDTH)


#: Writer types that can be read as each reader type.
READ_AS = {"int": {"int"}, "long": {"int", "long"}, "string": {"string", "bytes"}, "bytes": {"string", "bytes"}, "null": {"null"}}


@dataclass
class WriterSchema:
    """nested: whether the record holds more than the flat reader reads."""

    schema_id: int
    subject: str
    record: str | None
    fields: list[tuple[str, str]] = field(default_factory=list)
    supported: bool = True
    nested: bool = False
    schema_json: str | None = None


def parse_writer_schema(schema_id: int, subject: str, schema_json: str) -> WriterSchema:
    """Record name (namespace dropped) and (name, type) of each field of a record schema."""
    try:
        doc = json.loads(schema_json)
    except (TypeError, ValueError):
        return WriterSchema(schema_id, subject, None, [], False)
    if not isinstance(doc, dict) or doc.get("type") != "record":
        return WriterSchema(schema_id, subject, None, [], False)
    name = str(doc.get("name", "")).split(".")[-1]
    fields = [(f.get("name"), _type_name(f.get("type"))) for f in doc.get("fields", [])]
    flat = all(branch in FLAT_TYPES for _, t in fields for branch in t.split("|"))
    try:
        SchemaReader(schema_json)
    except (KeyError, TypeError, ValueError):
        return WriterSchema(schema_id, subject, name, fields, False)
    return WriterSchema(schema_id, subject, name, fields, nested=not flat, schema_json=schema_json)


def reader_record(schema_json: str) -> tuple[str, dict[str, tuple]]:
    """The reader record that an Avro record schema describes, with its defaults and aliases."""
    doc = json.loads(schema_json)
    fields = {f["name"]: (_type_name(f["type"]), NULL if f.get("default", 0) is None else f.get("default"), tuple(f.get("aliases", ())))
              for f in doc["fields"]}
    for name, (kind, *_) in fields.items():
        if not set(kind.split("|")) <= READ_AS.keys():
            raise ValueError(f"field {name!r} of type {kind} cannot be read; reader fields are {', '.join(READ_AS)} and unions of them")
    return doc["name"].split(".")[-1], fields


def _type_name(avro_type) -> str:
    """The name of a field's type; the branches of a union are joined by ``|``."""
    if isinstance(avro_type, list):
        return "|".join(_type_name(branch) for branch in avro_type)
    return str(avro_type.get("type") if isinstance(avro_type, dict) else avro_type)


def load_registry(writer_schemas: DataFrame) -> dict[int, WriterSchema]:
    """Parse the registry table into writer schemas keyed by id."""
    rows = writer_schemas.select("schema_id", "subject", "schema_json").limit(MAX_REGISTRY_SCHEMAS + 1).collect()
    if len(rows) > MAX_REGISTRY_SCHEMAS:
        raise ValueError(f"schema registry holds more than {MAX_REGISTRY_SCHEMAS} schemas")
    return {int(r["schema_id"]): parse_writer_schema(int(r["schema_id"]), r["subject"], r["schema_json"]) for r in rows}


@dataclass
class Resolution:
    """How one writer schema maps onto a reader record.

    readable: some records can be read; always: all can, whatever branches of unions they hold.
    sources: reader field -> its place in the writer's record and the branches of a union there
    that can be read (None if it is no union), or None where the default applies.
    """

    readable: bool
    always: bool
    sources: dict[str, tuple[int, list[int] | None] | None]
    defaulted: list[str]
    skipped: list[str]


def resolve(writer: WriterSchema, reader: tuple[str, dict[str, tuple]]) -> Resolution:
    """Resolve a writer schema against a reader record.

    A reader type ending in ``?`` is lenient: it takes the writer's field of exactly that
    type, nullable or not, and is null where the writer has none.
    """
    reader_name, reader_fields = reader
    if writer.record != reader_name:
        return Resolution(False, False, {}, [], [])
    written = {name: (i, t.split("|")) for i, (name, t) in enumerate(writer.fields)}
    sources, defaulted, taken, readable, always = {}, [], set(), writer.supported, writer.supported
    for name, (rtype, default, *aliases) in reader_fields.items():
        found = next((n for n in (name, *(aliases[0] if aliases else ())) if n in written), None)
        taken |= {name, found}
        sources[name] = None
        if rtype.endswith("?"):
            if found and set(written[found][1]) - {"null"} == {rtype[:-1]}:
                sources[name] = (written[found][0], None)
        elif found:
            place, types = written[found]
            takes = set().union(*(READ_AS[t] for t in rtype.split("|")))
            branches = [i for i, t in enumerate(types) if t in takes]
            sources[name] = (place, branches if len(types) > 1 else None)
            readable, always = readable and bool(branches), always and len(branches) == len(types)
        else:
            defaulted.append(name)
            if default is None:
                readable = always = False
    skipped = sorted(n for n, _ in writer.fields if n not in taken)
    return Resolution(readable, always, sources, sorted(defaulted), skipped)


def _header(value: Column):
    h = F.hex(value)
    n = F.octet_length(value)
    magic_ok = h.substr(1, 2) == F.lit("00")
    schema_id = F.conv(h.substr(3, 8), 16, 10).cast("bigint")
    return h, n, magic_ok, schema_id


# The Avro body reader, one step per entry of ``_av_steps``: a field's type, or for a
# union two steps, ``?`` with its branches and then ``=`` for the branch written.
# State: pos = byte offset of the next field, ok = no error so far, branch = type
# named by the last union, vals = per step the number read (for a string or bytes
# field its length, and ``at`` where it begins; null for other types). Each step finds
# the varint at ``pos`` with one regular expression over the value's hex text
# (``d``), reads it once into (c = byte count, z = signed value, fits = it fits 64
# bits, last = last byte) and advances past the field; a string or bytes field is
# skipped by its length in one step. Bytes after the last field are ignored.
_BODY_READ = """
aggregate(coalesce(_av_steps, CAST(array() AS ARRAY<STRING>)),
  named_struct('pos', CAST(5 AS BIGINT), 'ok', true, 'branch', CAST(NULL AS STRING),
               'vals', CAST(array() AS ARRAY<STRUCT<n: BIGINT, at: BIGINT>>)),
  (s, step) -> IF(NOT s.ok, s, element_at(transform(
    array(regexp_extract(substr(_av_hex, CAST(2 * s.pos + 1 AS INT), 20), '^((?:[89A-F][0-9A-F]){0,9}[0-7][0-9A-F])', 1)),
    d -> element_at(transform(transform(
      array(named_struct(
        't', IF(step = '=', s.branch, step),
        'c', CAST(length(d) div 2 AS INT),
        'u', aggregate(sequence(0, greatest(length(d) div 2 - 1, 0)), CAST(0 AS BIGINT),
                       (a, j) -> a | shiftleft(CAST(conv(substr(d, 2 * j + 1, 2), 16, 10) AS BIGINT) & 127, 7 * j)),
        'last', CAST(conv(substr(d, greatest(length(d) - 1, 1), 2), 16, 10) AS INT))),
      r -> named_struct('t', r.t, 'c', r.c, 'z', shiftrightunsigned(r.u, 1) ^ (-(r.u & 1)), 'last', r.last,
                        'fits', r.c > 0 AND (r.c < 10 OR r.last <= 1))),
      v -> CASE
        WHEN v.t IN ('null', 'boolean', 'float', 'double') THEN named_struct(
          'pos', s.pos + CASE v.t WHEN 'boolean' THEN 1 WHEN 'float' THEN 4 WHEN 'double' THEN 8 ELSE 0 END,
          'ok', s.pos + CASE v.t WHEN 'boolean' THEN 1 WHEN 'float' THEN 4 WHEN 'double' THEN 8 ELSE 0 END <= _av_n,
          'branch', s.branch,
          'vals', concat(s.vals, array(named_struct('n', CAST(NULL AS BIGINT), 'at', CAST(NULL AS BIGINT)))))
        WHEN v.t IN ('int', 'long', 'enum') THEN named_struct(
          'pos', s.pos + v.c,
          'ok', v.fits AND (v.t <> 'int' OR v.c < 5 OR (v.c = 5 AND v.last <= 15)),
          'branch', s.branch,
          'vals', concat(s.vals, array(named_struct('n', v.z, 'at', CAST(NULL AS BIGINT)))))
        WHEN startswith(v.t, '?') THEN named_struct(
          'pos', s.pos + v.c,
          'ok', v.fits AND v.z BETWEEN 0 AND size(split(v.t, '[|]')) - 1,
          'branch', get(split(substr(v.t, 2), '[|]'), CAST(least(greatest(v.z, -1), 1000000) AS INT)),
          'vals', concat(s.vals, array(named_struct('n', v.z, 'at', CAST(NULL AS BIGINT)))))
        ELSE named_struct(
          'pos', s.pos + v.c + IF(v.z BETWEEN 0 AND _av_n, v.z, 0),
          'ok', v.fits AND v.z >= 0 AND v.z <= _av_n - s.pos - v.c,
          'branch', s.branch,
          'vals', concat(s.vals, array(named_struct('n', v.z, 'at', s.pos + v.c))))
      END), 1)), 1)))
"""

_RESOLVED = "array<struct<id:bigint,steps:array<string>,nested:boolean,readable:boolean,at:array<int>,branches:array<array<bigint>>>>"


def _resolved_registry(spark: SparkSession, registry: dict[int, WriterSchema], reader) -> DataFrame:
    """Per writer schema: the steps that read its body and, for each reader field, the step that holds it and the branches it takes."""
    rows = []
    for w in registry.values():
        steps, value_step = [], []
        for _, t in w.fields:
            steps += [f"?{t}", "="] if "|" in t else [t]
            value_step.append(len(steps))
        found = resolve(w, reader)
        sources = [found.sources.get(name) for name in reader[1]]
        rows.append({"id": w.schema_id, "steps": None if w.nested else steps, "nested": w.nested, "readable": found.readable,
                     "at": [s and value_step[s[0]] for s in sources], "branches": [s and s[1] for s in sources]})
    resolved = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), _RESOLVED)))
    return resolved.select(F.col("id").alias("_av_id"), *[F.col(c).alias(f"_av_{c}") for c in ("steps", "nested", "readable", "at", "branches")])


def decode_frames(frames: DataFrame, registry: dict[int, WriterSchema],
                  reader: tuple[str, dict[str, tuple[str, object]]]) -> DataFrame:
    """Decode framed values to the reader's fields, with a ``reason`` for malformed frames.

    Adds ``key_text`` (key bytes as UTF-8, invalid sequences as U+FFFD),
    ``schema_id`` (header id, null for short or bad-magic values), ``reason``
    (null when well formed or when the value is null) and one column per reader
    field (null for null values and malformed frames; strings as their bytes).
    """
    h, n, magic_ok, header_id = _header(F.col("value"))
    df = frames.withColumn("_av_hex", h).withColumn("_av_n", n)
    df = df.withColumn("_av_sid", F.when((F.col("_av_n") >= 5) & magic_ok, header_id))
    # One row per registered schema, at most MAX_REGISTRY_SCHEMAS.
    resolved = F.broadcast(_resolved_registry(frames.sparkSession, registry, reader))
    df = df.join(resolved, F.col("_av_sid") == F.col("_av_id"), "left").withColumn("_av_flat", F.expr(_BODY_READ))
    ok, vals = F.col("_av_flat.ok"), F.col("_av_flat.vals")
    nested = {w.schema_id: w.schema_json for w in registry.values() if w.nested}
    if nested:
        ship_package(frames.sparkSession)
        df = df.withColumn("_av_walked", read_bodies(nested, F.when(F.col("_av_nested"), F.col("value")), F.col("_av_sid"), as_text=False))
        ok, vals = (F.when(F.col("_av_nested"), a).otherwise(b) for a, b in ((F.col("_av_walked").isNotNull(), ok), (F.col("_av_walked"), vals)))
    df = df.withColumn("_av_vals", vals)
    for i in range(len(reader[1])):
        allowed = F.get("_av_branches", F.lit(i))
        ok = ok & (allowed.isNull() | F.array_contains(allowed, F.get("_av_vals", F.get("_av_at", F.lit(i)) - 2)["n"]))

    reason = (F.when(F.col("value").isNull(), F.lit(None).cast("string"))
              .when(F.col("_av_n") < 5, "short_header")
              .when(~magic_ok, "bad_magic")
              .when(F.col("_av_id").isNull(), "unknown_schema")
              .when(~F.col("_av_readable") | ~F.coalesce(ok, F.lit(False)), "bad_body"))
    df = df.withColumn("reason", reason)

    values = {}
    for i, (fname, (ftype, default, *_)) in enumerate(reader[1].items()):
        step = F.get("_av_at", F.lit(i))
        read = F.get("_av_vals", step - 1)
        types = set(ftype.rstrip("?").split("|"))
        if types & set(avro.LENGTH_PREFIXED):
            kind = "binary"
            value = F.unhex(F.substring("_av_hex", (2 * read["at"] + 1).cast("int"), (2 * read["n"]).cast("int")))
        else:
            kind = "bigint" if "long" in types else "int"
            value = read["n"].cast(kind)
        absent = F.lit(None if default is NULL else default).cast(kind)
        values[fname] = F.when(F.col("value").isNotNull() & F.col("reason").isNull(), F.when(step.isNull(), absent).otherwise(value))
    out = df.withColumns(values).withColumn("key_text", utf8_text(F.col("key"))).withColumnRenamed("_av_sid", "schema_id")
    return out.drop(*[c for c in out.columns if c.startswith("_av_")])


def fail_on_malformed(decoded: DataFrame, log: str) -> DataFrame:
    """Stop the job at a malformed frame, with an error naming its offset and reason.

    The check is a filter on every row, so that counting or selecting any columns
    runs it too. The random number, which never fails the test, keeps Spark from moving
    the filter to rows that an earlier step removes.
    """
    message = F.concat(F.lit(f"malformed frame in {log}: seq="), F.col("seq").cast("string"),
                       F.lit(" reason="), F.col("reason"))
    return decoded.where(F.when(F.col("reason").isNotNull(), F.raise_error(message).cast("boolean")).otherwise(F.rand(0) + 1 > 0))


def encode_readings(readings: DataFrame, schema_id: int = 101) -> DataFrame:
    """Readings as framed records of the oldest readings schema (temp, then pressure).

    The key becomes its UTF-8 bytes; a null reading becomes a null value.
    """
    value = avro.encode_record(schemas.SIGNALS_AVRO, schema_id)
    return readings.withColumn("key", F.col("key").cast("binary")).withColumn("value", value)
