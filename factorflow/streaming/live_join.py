"""Live stream-table join: each arriving reading gets the factor its key holds at that moment.

Both logs are read as streams and tagged, and each micro-batch is joined as a
whole in arrival order ``(ingested_at, changes before readings, seq)``:

* a change applies unless its ``seq`` is below one that its key had before;
* a tombstone clears the key; its ``seq`` stays held, so that a copy of an older
  change cannot bring the factor back;
* a reading with a held factor yields one row; other readings yield nothing;
* later changes never revise rows already emitted.

The lookup is the bucketed as-of join over landing time, so a key with very many
readings is spread over many tasks. A micro-batch leaves behind the newest change of each
key that it changed; together with earlier ones they tell what every key holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorflow.functions.timefn import MICROS_PER_HOUR, bucket_index
from factorflow.operators.asof import asof_join
from factorflow.operators.scale import drop_unjoinable
from factorflow.session import checkpointed

HELD = "key string, signalscalefactor int, seq bigint, ingested_at timestamp, deleted boolean"
#: Layout of the rows of :func:`tag_inputs`.
TAGGED = ("key string, _side int, seq bigint, ts timestamp, ingested_at timestamp, temp int, pressure int, "
          "signalscalefactor int, deleted boolean, key_bytes binary")
HELD_COLUMNS = ["key", "signalscalefactor", "seq", "ingested_at", "deleted"]
_BEFORE_ANY_ARRIVAL = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def tag_inputs(signals: DataFrame, changes: DataFrame) -> DataFrame:
    """Union of readings (side 1) and changes (side 0) with a common layout.

    A reading's raw key bytes travel along when the readings carry a
    ``key_bytes`` column (decoded raw logs), so outputs can keep them. Rows that
    can never join are left out.
    """
    key_bytes = F.col("key_bytes") if "key_bytes" in signals.columns else F.lit(None).cast("binary")
    s = drop_unjoinable(signals).select(
        "key", F.lit(1).alias("_side"), "seq", "ts", "ingested_at", "temp", "pressure",
        F.lit(None).cast("int").alias("signalscalefactor"), F.lit(None).cast("boolean").alias("deleted"),
        key_bytes.alias("key_bytes"))
    c = changes.where(F.col("key").isNotNull()).select(
        "key", F.lit(0).alias("_side"), "seq", "ts", "ingested_at",
        F.lit(None).cast("int").alias("temp"), F.lit(None).cast("int").alias("pressure"),
        "signalscalefactor", "deleted", F.lit(None).cast("binary").alias("key_bytes"))
    return s.unionByName(c)


def applied_changes(changes: DataFrame, held: DataFrame) -> DataFrame:
    """The changes that take effect: none with a ``seq`` below that of an earlier arrival of its key.

    The highest earlier ``seq`` is found per key and hour of landing, and carried from hour to hour.
    """
    dealt = changes.withColumn("_hour", bucket_index("ingested_at", MICROS_PER_HOUR))
    earlier_hours = Window.partitionBy("key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = dealt.groupBy("key", "_hour").agg(F.max("seq").alias("_top")).select(
        "key", "_hour", F.max("_top").over(earlier_hours).alias("_carried"))
    earlier = Window.partitionBy("key", "_hour").orderBy("ingested_at", "seq").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (dealt.withColumn("_inside", F.max("seq").over(earlier)).join(carried, ["key", "_hour"])
              .join(held.select("key", F.col("seq").alias("_held")), "key", "left"))
    highest = F.greatest("_inside", "_carried", "_held")
    return ranked.where(highest.isNull() | (F.col("seq") >= highest)).select(*changes.columns)


def newest_by_key(held: DataFrame) -> DataFrame:
    """What each key holds, from the changes that several micro-batches left behind."""
    return held.groupBy("key").agg(F.max_by(F.struct(*HELD_COLUMNS[1:]), "seq").alias("_h")).select("key", "_h.*")


def join_batch(batch: DataFrame, held: DataFrame, strategy: str = "auto", distinct_on: str | None = None,
               how: str = "inner", ranges: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(readings of one micro-batch with their factor, the newest change of each key changed in it) from tagged rows.

    The readings gain ``signalscalefactor`` and ``factor_seq``. ``strategy``, ``distinct_on`` and ``ranges`` are those of the as-of join.
    With ``how="left"`` readings without a factor stay, with nulls; ``has_factor`` tells them apart.
    """
    readings = batch.where(F.col("_side") == 1).select("key", "ts", "seq", "ingested_at", "temp", "pressure", "key_bytes")
    changes = batch.where(F.col("_side") == 0).select(*HELD_COLUMNS)
    if strategy != "window":
        changes = checkpointed(changes)  # they are few, but lie among all readings, and are read several times
    carried = held.withColumn("ingested_at", F.lit(_BEFORE_ANY_ARRIVAL).cast("timestamp"))
    # The as-of join orders changes by ``ts``: here that is their landing time.
    arrivals = applied_changes(changes, held).unionByName(carried).withColumn("ts", F.col("ingested_at"))
    matched = asof_join(readings, arrivals, time="ingested_at", strategy=strategy, distinct_on=distinct_on, how=how, ranges=ranges, right_columns={
        "signalscalefactor": "signalscalefactor", "seq": "factor_seq", "deleted": "deleted"})
    if how == "left":
        live = F.coalesce(~F.col("deleted"), F.lit(False))
        joined = matched.withColumns({"has_factor": live} | {c: F.when(live, F.col(c)) for c in ("signalscalefactor", "factor_seq")})
    else:
        joined = matched.where(~F.col("deleted"))
    return joined.drop("deleted"), newest_by_key(changes)
