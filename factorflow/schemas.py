"""Declared schemas of the logs. Schemas are always declared, never inferred."""

from pyspark.sql import types as T

READINGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("temp", T.IntegerType()),
        T.StructField("pressure", T.IntegerType()),
    ]
)

FACTOR_CHANGES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("signalscalefactor", T.IntegerType()),
        T.StructField("deleted", T.BooleanType()),
    ]
)

FRAMES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

WRITER_SCHEMAS = T.StructType(
    [
        T.StructField("schema_id", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("schema_json", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

SCALED = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("temp", T.IntegerType()),
        T.StructField("pressure", T.IntegerType()),
    ]
)

TABLE_SCHEMAS = {
    "readings": READINGS,
    "factor_changes": FACTOR_CHANGES,
    "signal_frames": FRAMES,
    "factor_frames": FRAMES,
    "writer_schemas": WRITER_SCHEMAS,
    "device_frames": FRAMES,
    "device_factors": FACTOR_CHANGES,
    "device_schemas": WRITER_SCHEMAS,
    "output_frames": T.StructType([T.StructField("topic", T.StringType()), *FRAMES]),
}

# Writer schemas of the readings log: the oldest one, and one with the extra fields of all later ones as optional fields.
SIGNALS_AVRO = {"type": "record", "name": "Signals", "fields": [{"name": "temp", "type": "int"}, {"name": "pressure", "type": "int"}]}
SIGNALS_WITH_EXTRAS_AVRO = SIGNALS_AVRO | {"fields": SIGNALS_AVRO["fields"] + [
    {"name": "humidity", "type": ["null", "int"], "default": None}, {"name": "note", "type": ["null", "string"], "default": None}]}

# Reader records of the two logs: field name -> (Avro type, default or None).
READER_SIGNALS = ("Signals", {"temp": ("int", None), "pressure": ("int", None)})
READER_SIGNALS_WITH_EXTRAS = ("Signals", READER_SIGNALS[1] | {"humidity": ("int?", None), "note": ("string?", None)})
READER_METADATA = ("Metadata", {"signalscalefactor": ("int", 1)})
