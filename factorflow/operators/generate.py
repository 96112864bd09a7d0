"""Seeded, partitioning-independent generation of readings and factor changes.

Every value is derived from the row number alone: field ``f`` of row ``i`` is
the first eight hex digits of ``md5("<seed>:<f>:<i>")`` modulo 10, so the same
seed gives the same rows under any partitioning. The default schedule follows
the demo producer: readings 1 ms apart from 2 ms, factor changes 5 s apart from
1 s, all on one key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow import schemas


def seeded_digit(seed: int, field: str, i: Column) -> Column:
    """A value in 0-9 from md5 of ``"<seed>:<field>:<i>"``."""
    h = F.md5(F.concat(F.lit(f"{seed}:{field}:"), i.cast("string")))
    return (F.conv(F.substring(h, 1, 8), 16, 10).cast("bigint") % 10).cast("int")


def _key(keys: Sequence[str], i: Column) -> Column:
    if len(keys) == 1:
        return F.lit(keys[0])
    return F.element_at(F.array(*[F.lit(k) for k in keys]), (F.pmod(i, F.lit(len(keys))) + 1).cast("int"))


def generate_signals(spark: SparkSession, n: int, seed: int = 42, keys: Sequence[str] = ("key1",),
                     start_ms: int = 2, period_ms: int = 1, partitions: int | None = None) -> DataFrame:
    """``n`` readings with two seeded values in 0-9, ``period_ms`` apart from ``start_ms``."""
    i = F.col("id")
    ts = F.timestamp_millis(F.lit(start_ms) + i * F.lit(period_ms))
    df = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    return df.select(i.alias("seq"), _key(keys, i).alias("key"), ts.alias("ts"), ts.alias("ingested_at"),
                     seeded_digit(seed, "temp", i).alias("temp"), seeded_digit(seed, "pressure", i).alias("pressure")
                     ).select(*[f.name for f in schemas.READINGS])


def generate_factors(spark: SparkSession, n: int, seed: int = 42, keys: Sequence[str] = ("key1",),
                     start_ms: int = 1000, period_ms: int = 5000, partitions: int | None = None) -> DataFrame:
    """``n`` factor changes with a seeded factor in 0-9, ``period_ms`` apart from ``start_ms``."""
    i = F.col("id")
    ts = F.timestamp_millis(F.lit(start_ms) + i * F.lit(period_ms))
    df = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    return df.select(i.alias("seq"), _key(keys, i).alias("key"), ts.alias("ts"), ts.alias("ingested_at"),
                     seeded_digit(seed, "signalscalefactor", i).alias("signalscalefactor"),
                     F.lit(False).alias("deleted")).select(*[f.name for f in schemas.FACTOR_CHANGES])
