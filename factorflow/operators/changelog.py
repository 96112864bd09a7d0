"""Views of a keyed changelog: latest value per key, snapshots, compaction, intervals, transitions.

A changelog record replaces its key's factor; a tombstone (``deleted``)
removes the key. For each key the record with the greatest offset (``seq``)
wins, whatever its record time. Per-key reductions use ``max_by`` so that
Spark aggregates partially before the shuffle and a hot key costs no more
than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorflow.functions.timefn import MICROS_PER_DAY, bucket_index
from factorflow.operators.dedup import distinct_records
from factorflow.operators.neighbors import with_neighbor

CHANGE_COLUMNS = ["seq", "key", "ts", "ingested_at", "signalscalefactor", "deleted"]


def usable_changes(changes: DataFrame) -> DataFrame:
    """Changes that can apply to a key: null keys are skipped."""
    return changes.where(F.col("key").isNotNull())


def last_change_by_key(changes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The change with the greatest ``seq`` of each non-null key, tombstones included, columns unchanged."""
    columns = columns or [c for c in changes.columns]
    rest = [c for c in columns if c != "key"]
    latest = usable_changes(changes).groupBy("key").agg(
        F.max_by(F.struct(*[F.col(c) for c in rest]), "seq").alias("_last")
    )
    return latest.select("key", *[F.col(f"_last.{c}").alias(c) for c in rest]).select(*columns)


def latest_by_key(changes: DataFrame) -> DataFrame:
    """Current factor of each live key: its last change, unless that change is a tombstone."""
    last = last_change_by_key(changes, ["key", "signalscalefactor", "seq", "ts", "deleted"])
    return last.where(~F.col("deleted")).drop("deleted")


def snapshot_at(changes: DataFrame, instant) -> DataFrame:
    """The factor table as it stood at ``instant``: only changes landed by then count."""
    landed = changes.where(F.col("ingested_at") <= F.lit(instant).cast("timestamp"))
    return latest_by_key(landed)


def compact(changes: DataFrame) -> DataFrame:
    """What a compacted keyed log keeps: the last record of each key, tombstones included."""
    return last_change_by_key(changes, CHANGE_COLUMNS)


def purge_tombstones(compacted: DataFrame, horizon: Column) -> DataFrame:
    """Drop tombstones landed before ``horizon`` from a compacted log; keep everything else."""
    return compacted.where(~(F.col("deleted") & (F.col("ingested_at") < horizon)))


def validity_intervals(changes: DataFrame, bucket_micros: int = MICROS_PER_DAY, keep_tombstones: bool = False) -> DataFrame:
    """Per-key validity intervals in record time.

    Changes of a key are ordered by ``(ts, seq)``. Each change is valid from its
    ``ts`` until the ``ts`` of the next change of the key (tombstones included),
    open-ended when there is none. Tombstones close the previous interval and,
    unless ``keep_tombstones``, yield no row themselves. Ties give empty intervals.
    Columns: key, signalscalefactor, seq, valid_from, valid_to (and deleted when kept).
    """
    usable = usable_changes(changes)
    with_next = with_neighbor(
        usable, key="key", order=["ts", "seq"], bucket=bucket_index("ts", bucket_micros),
        fields=["ts"], direction="next", alias="_next",
    )
    out = with_next.select(
        "key", "signalscalefactor", "seq", "deleted",
        F.col("ts").alias("valid_from"), F.col("_next.ts").alias("valid_to"),
    )
    if keep_tombstones:
        return out
    return out.where(~F.col("deleted")).drop("deleted")


def transitions(changes: DataFrame, seq_bucket: int = 1 << 20) -> DataFrame:
    """Each distinct change with the key's previous change in ``seq`` order.

    Adds prev_seq, prev_factor (null when the previous change is a tombstone or
    absent) and changed (false when the key's state is the same before and after).
    """
    distinct = distinct_records(usable_changes(changes))
    with_prev = with_neighbor(
        distinct, key="key", order=["seq"], bucket=F.floor(F.col("seq") / F.lit(seq_bucket)),
        fields=["seq", "signalscalefactor", "deleted"], direction="prev", alias="_prev",
    )
    prev_live = F.col("_prev").isNotNull() & ~F.col("_prev.deleted")
    before = F.when(prev_live, F.col("_prev.signalscalefactor"))
    after = F.when(~F.col("deleted"), F.col("signalscalefactor"))
    prev_factor = before
    same = before.eqNullSafe(after)
    return with_prev.select(
        "key", "seq", "ts", "signalscalefactor", "deleted",
        F.col("_prev.seq").alias("prev_seq"), prev_factor.alias("prev_factor"), (~same).alias("changed"),
    )
