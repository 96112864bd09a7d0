"""Conform a DataFrame to a reader schema, as Avro schema resolution does for records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform_schema(df: DataFrame, schema: T.StructType, defaults: Mapping[str, object] | None = None) -> DataFrame:
    """Select the reader's fields in order: present fields are cast, absent ones take their default.

    Fields the reader does not know are dropped. An absent field without a
    default is an error. Defaults fill only absent columns, never nulls in a
    present one (a tombstone keeps its null factor).
    """
    defaults = dict(defaults or {})
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in defaults:
            cols.append(F.lit(defaults[field.name]).cast(field.dataType).alias(field.name))
        else:
            raise ValueError(f"field {field.name!r} is absent and has no default")
    return df.select(*cols)
