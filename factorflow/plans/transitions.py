"""Moving a running scaling job on: to a next reader schema, and from history to live operation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.functions.arith import mul_int64
from factorflow.functions.text import utf8_text
from factorflow.operators import frames as fr
from factorflow.operators.asof import asof_join
from factorflow.plans import frames as pf
from factorflow.plans.live import SCALED_COLUMNS, Staged
from factorflow.plans.replay import replay_scaled
from factorflow.session import fresh_path
from factorflow.sources import tables
from factorflow.sources.sinks import write_table
from factorflow.sources.tables import read_changelog, read_signals
from factorflow.streaming import pipelines as pl
from factorflow.streaming.progress import Steps

#: The next version of the readings schema.
NEXT_SIGNALS = """{"type": "record", "name": "Signals", "fields": [
  {"name": "temperature", "type": "long", "aliases": ["temp"]},
  {"name": "pressure", "type": "long"},
  {"name": "humidity", "type": ["null", "int"], "default": null},
  {"name": "note", "type": "string", "default": ""}]}"""
DEFAULT_CUT_OVER = dt.datetime(2026, 4, 9, tzinfo=dt.timezone.utc)


def replay_with_reader(signal_frames: DataFrame, factor_frames: DataFrame, registry: dict[int, fr.WriterSchema], reader_schema: str,
                       scaled: tuple[str, ...], quarantine: str) -> DataFrame:
    """Record-time replay of raw logs, with readings read by the caller's Avro schema.

    scaled: the fields to multiply by the factor, in 64-bit arithmetic; others come out as read.
    quarantine: a folder for frames that cannot be read, with their reason.
    """
    spark, reader = signal_frames.sparkSession, fr.reader_record(reader_schema)
    fields = [utf8_text(F.col(n)).alias(n) if set(t.split("|")) & {"string"} else F.col(n) for n, (t, *_) in reader[1].items()]
    decoded = write_table(fr.decode_frames(signal_frames, registry, reader).select(
        "seq", F.col("key_text").alias("key"), "ts", *fields, F.col("value").isNull().alias("no_value"), "schema_id", "reason"), fresh_path(spark, "next_schema"))
    write_table(decoded.where("reason IS NOT NULL").select("seq", "schema_id", "reason").distinct(), quarantine)
    changes = write_table(pf.decode_factors(factor_frames, registry).where("reason IS NULL").select(*pf.CHANGE_COLUMNS), fresh_path(spark, "next_schema"))
    usable = decoded.where("reason IS NULL AND NOT no_value AND key IS NOT NULL").drop("reason", "no_value", "schema_id")
    matched = asof_join(usable, changes, distinct_on="seq").where(~F.col("deleted"))
    return matched.select("key", "ts", "seq", *[mul_int64(n, "signalscalefactor").alias(n) if n in scaled else n for n in reader[1]])


def replay_with_next_schema(spark: SparkSession, tables_dir: str, reader_schema: str = NEXT_SIGNALS, quarantine: str | None = None) -> DataFrame:
    """The replay with the next readings schema: renamed, 64-bit and optional fields; products no longer wrap at 32 bits."""
    return replay_with_reader(tables.read_signal_frames(spark, tables_dir), tables.read_factor_frames(spark, tables_dir), pf.registry_of(spark, tables_dir),
                              reader_schema, ("temperature", "pressure"), quarantine or fresh_path(spark, "next_schema", "quarantine"))


def take_into_service(readings: DataFrame, changes: DataFrame, live_readings: DataFrame, live_changes: DataFrame, output: str,
                      checkpoint: str) -> pl.Pipeline:
    """Scale all history by record time, then start the live pipeline from the factors held at its end, into one table.

    readings, changes: what has landed before the cut-over. live_readings, live_changes: streams of what lands later.
    output: a table with the partition columns ``phase`` (``history`` or ``live``) and ``batch``.
    A later start with the same checkpoint goes on where the last one stopped, in either phase.
    """
    spark, phases = readings.sparkSession, Steps(f"{checkpoint}/phases")
    first = phases.read(spark, 0) is None
    if first:
        replay_scaled(readings, changes).write.mode("overwrite").parquet(f"{output}/phase=history/batch=0")
    pipeline = pl.join_pipeline(live_readings, live_changes, f"{output}/phase=live", f"{checkpoint}/live", output=lambda joined: pl.scaled_output(joined).drop("ingested_at"),
                                begin_with=changes.where(F.col("key").isNotNull()) if first else None)
    if first:
        phases.write(spark, 0, {"history": "stored"})
    return pipeline


def backfill_then_live(spark: SparkSession, tables_dir: str, cut_over: dt.datetime = DEFAULT_CUT_OVER, output: str | None = None) -> DataFrame:
    """History up to the cut-over scaled by record time, and all later readings as they land, in one table.

    output: folder of the job's tables and checkpoint, in which a later run resumes.
    """
    st = Staged(spark, tables_dir, "backfill_then_live", root=output)
    st.offer(cut_over, None)
    before = F.col("ingested_at") < F.lit(cut_over).cast("timestamp")
    pl.finish_all([take_into_service(
        tables.read_readings(spark, tables_dir).where(before), tables.read_factor_changes(spark, tables_dir).where(before),
        read_signals(spark, st.landing("readings"), streaming=True), read_changelog(spark, st.landing("factor_changes"), streaming=True),
        st.path("out"), st.path("ckpt"))])
    return spark.read.parquet(st.path("out")).select("phase", *SCALED_COLUMNS)
