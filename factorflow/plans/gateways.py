"""One scaled history for a plant with two gateways: typed logs and raw framed logs together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.operators.asof import asof_join
from factorflow.operators.changelog import usable_changes
from factorflow.operators.dedup import distinct_records
from factorflow.operators.scale import drop_unjoinable, scale_columns
from factorflow.plans import frames as pf
from factorflow.session import fresh_path, work_path
from factorflow.sources import tables
from factorflow.sources.sinks import write_table

#: Of changes with equal record time, the one of the later log in this list is in force.
CHANGE_LOGS = ["factor_changes", "factor_frames"]
HISTORY_COLUMNS = ["source", "seq", "key", "ts", "temp", "pressure", "factor_source"]


def changes_in_force(logs: dict[str, DataFrame]) -> DataFrame:
    """Per key and record time, the one change that counts; ``seq`` is its log's place in ``CHANGE_LOGS``.

    With a single change for each time, the as-of lookup has no ties left to settle.
    """
    tagged = None
    for place, name in enumerate(CHANGE_LOGS):
        log = usable_changes(logs[name]).select("key", "ts", "signalscalefactor", "deleted", F.lit(place).cast("bigint").alias("place"), "seq")
        tagged = log if tagged is None else tagged.unionByName(log)
    last = F.max_by(F.struct("signalscalefactor", "deleted", F.col("place").alias("seq")), F.struct("place", "seq"))
    return tagged.groupBy("key", "ts").agg(last.alias("last")).select("key", "ts", "last.*")


def scale_both(readings: dict[str, DataFrame], changes: dict[str, DataFrame]) -> DataFrame:
    """Readings of every log scaled by the factor in force at their record time, from whichever change log has it."""
    tagged = None
    for name, log in readings.items():
        # Offsets of different logs are unrelated, so a record is known by its log and offset.
        log = drop_unjoinable(log).select(F.struct(F.lit(name).alias("source"), "seq").alias("record"), "key", "ts", "temp", "pressure")
        tagged = log if tagged is None else tagged.unionByName(log)
    matched = asof_join(tagged, changes_in_force(changes), distinct_on="record", right_columns={
        "signalscalefactor": "signalscalefactor", "seq": "place", "deleted": "deleted"})
    source = F.get(F.array(*[F.lit(name) for name in CHANGE_LOGS]), F.col("place").cast("int"))
    scaled = scale_columns(matched.where(~F.col("deleted")).withColumn("factor_source", source))
    return scaled.select("record.*", "key", "ts", "temp", "pressure", "factor_source").select(*HISTORY_COLUMNS)


def replay_both_gateways(spark: SparkSession, tables_dir: str, output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Replay the typed and the raw logs of both gateways into one scaled history, which replaces the previous run.

    Malformed frames go to a quarantine table with their reason and take no part.
    """
    registry = pf.registry_of(spark, tables_dir)
    # Frames are decoded once; the quarantine and the lookup read the decoded rows.
    signals = write_table(pf.decode_signals(tables.read_signal_frames(spark, tables_dir), registry), fresh_path(spark, "decoded", "signals"))
    factors = write_table(pf.decode_factors(tables.read_factor_frames(spark, tables_dir), registry), fresh_path(spark, "decoded", "factors"))
    malformed = F.col("reason").isNotNull()
    set_aside = [log.where(malformed).select(F.lit(name).alias("log"), "seq", "key_bytes", "value", "ts", "reason")
                 for name, log in (("signal_frames", signals), ("factor_frames", factors))]
    write_table(distinct_records(set_aside[0].unionByName(set_aside[1])), quarantine or work_path(spark, "quarantine", "both_gateways"))
    history = scale_both({"readings": tables.read_readings(spark, tables_dir), "signal_frames": signals.where(~malformed)},
                         {"factor_changes": tables.read_factor_changes(spark, tables_dir), "factor_frames": factors.where(~malformed)})
    return write_table(history, output or work_path(spark, "replay_both_gateways"))
