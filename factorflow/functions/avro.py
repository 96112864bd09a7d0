"""Avro binary encoding of records as Spark column expressions.

A framed value is byte 0x00, a 4-byte big-endian writer schema id, then the
Avro binary body: ``int`` and ``long`` as zigzag varints (low 7 bits first,
high bit set on every byte but the last), ``string`` and ``bytes`` as a long
length followed by the bytes, ``boolean`` one byte, ``float`` four, ``double``
eight, ``null`` nothing. These expressions build frames from hex text inside the
JVM, with no per-row Python and no Avro connector; the matching reader is the
single ``aggregate`` expression in :mod:`factorflow.operators.frames`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIXED_WIDTH = {"null": 0, "boolean": 1, "float": 4, "double": 8}
VARINT_TYPES = ("int", "long", "enum")
LENGTH_PREFIXED = ("string", "bytes")


#: Bytes of the longest number of each type.
NUMBER_BYTES = {"int": 5, "long": 10}


def number_hex(n: Column, max_bytes: int = 10) -> Column:
    """Upper-case hex of a whole number: zigzag, then base-128 with the low 7 bits first; null stays null."""
    n = n.cast("bigint")
    z = F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))
    parts = []
    for j in range(max_bytes):
        rest = F.shiftrightunsigned(z, 7 * j)
        byte = rest.bitwiseAND(F.lit(127))
        if j < max_bytes - 1:
            byte = byte.bitwiseOR(F.when(F.shiftrightunsigned(z, 7 * (j + 1)) != 0, F.lit(128)).otherwise(F.lit(0)))
        part = F.lpad(F.hex(byte), 2, "0")
        parts.append(F.when(rest != 0, part).otherwise(F.lit("")) if j else part)
    return F.concat(*parts)


def value_hex(schema, value: Column) -> Column:
    """Hex of a value of any Avro type but floating-point numbers; null where a value is missing that may not be.

    schema: the parsed schema. Records come as structs with fields of the same names, enums as
    their symbol, and a union of null and one other type as a column that may be null.
    """
    kind = schema["type"] if isinstance(schema, dict) else schema
    if isinstance(kind, dict):
        return value_hex(kind, value)
    if isinstance(kind, list):
        others = [i for i, branch in enumerate(kind) if branch != "null"]
        if len(others) != 1 or len(kind) > 2:
            raise ValueError(f"only unions of null and one other type can be encoded, not {kind}")
        branch = others[0]
        chosen = F.concat(F.lit(format(2 * branch, "02X")), value_hex(kind[branch], value))
        return chosen if len(kind) == 1 else F.when(value.isNull(), F.lit(format(2 * (1 - branch), "02X"))).otherwise(chosen)
    if kind == "null":
        return F.lit("")
    if kind in NUMBER_BYTES:
        return number_hex(value, NUMBER_BYTES[kind])
    if kind == "boolean":
        return F.when(value, "01").when(~value, "00")
    if kind in LENGTH_PREFIXED:
        return F.concat(number_hex(F.octet_length(value), NUMBER_BYTES["int"]), F.hex(value))
    if kind == "fixed":
        return F.when(F.octet_length(value) == schema["size"], F.hex(value))
    if kind == "enum":
        place = F.array_position(F.array(*[F.lit(s) for s in schema["symbols"]]), value) - 1
        return F.when(place >= 0, number_hex(place, NUMBER_BYTES["int"]))
    if kind == "record":
        return F.concat(F.lit(""), *[value_hex(f["type"], value[f["name"]]) for f in schema["fields"]])
    if kind in ("array", "map"):
        items = F.transform(value, lambda item: value_hex(schema["items"], item)) if kind == "array" else F.transform(
            F.map_entries(value), lambda e: F.concat(value_hex("string", e["key"]), value_hex(schema["values"], e["value"])))
        joined = F.concat(number_hex(F.size(value), NUMBER_BYTES["int"]), F.array_join(items, ""), F.lit("00"))
        return F.when(F.size(value) == 0, "00").when(~F.exists(items, lambda i: i.isNull()), joined)
    raise ValueError(f"Avro type {kind!r} cannot be encoded")


def frame_header_hex(schema_id: int) -> str:
    """Hex of the 5-byte frame header for a writer schema id."""
    return "00" + format(schema_id, "08X")


def encode_record(schema: dict, schema_id: int, fields: dict[str, Column] | None = None) -> Column:
    """Framed value of a record, from the columns named like its fields or the ones given.

    Null when a field is null that may not be: a frame without it would be truncated. A
    null reading (both fields null) is therefore a null value, as in the log itself.
    """
    fields = fields or {f["name"]: F.col(f["name"]) for f in schema["fields"]}
    return F.unhex(F.concat(F.lit(frame_header_hex(schema_id)), *[value_hex(f["type"], fields[f["name"]]) for f in schema["fields"]]))
