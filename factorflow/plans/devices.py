"""Scaling a readings log whose devices each write a schema of their own."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.operators import frames as fr
from factorflow.plans import frames as pf
from factorflow.plans.live import SCALED_COLUMNS, Staged
from factorflow.sources import tables
from factorflow.streaming.aligned_join import IDLE_LIMIT, AlignedJoin
from factorflow.streaming.live_join import tag_inputs
from factorflow.streaming.pipelines import Pipeline, finish_all, folder_writer, scaled_output, store_new_records


def scale_devices(frames: DataFrame, changes: DataFrame, registry: dict[int, fr.WriterSchema], output: str, quarantine: str, checkpoint: str,
                  idle: dt.timedelta = IDLE_LIMIT, available_now: bool = True) -> Pipeline:
    """Start scaling framed readings of any Avro schemas by typed factor changes.

    frames, changes: opened streams of raw records and of factor changes.
    output, quarantine: folders for scaled readings, and for malformed frames with their reason.
    checkpoint: a later start with the same folder resumes there, with no row lost or repeated.
    idle: how long readings wait for a silent factor log.
    """
    join = AlignedJoin(f"{checkpoint}/join", folder_writer(output), scaled_output, idle)
    set_aside = folder_writer(quarantine)
    readings = pf.decode_signals(frames, registry).withColumn("_log", F.lit("readings"))
    both = readings.unionByName(changes.withColumn("_log", F.lit("changes")), allowMissingColumns=True)

    def process(batch: DataFrame, batch_id: int) -> None:
        set_aside(batch.where(F.col("reason").isNotNull()).select("seq", "key_bytes", "value", "ts", "ingested_at", "schema_id", "reason"), batch_id)
        good = batch.where(F.col("reason").isNull())
        join.take(tag_inputs(good.where("_log = 'readings'"), good.where("_log = 'changes'")), batch_id)

    return Pipeline(store_new_records(both, process, checkpoint, ("_log", "seq"), available_now=available_now), join)


def scale_device_log(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Readings of all devices scaled by the factor that each device's key holds, whatever schema the device writes.

    output: folder of the job's tables and checkpoint, in which a later run resumes.
    """
    st = Staged(spark, tables_dir, "scale_device_log", logs=("device_frames", "device_factors"), root=output)
    st.offer_all()
    registry = fr.load_registry(tables.read_table(spark, tables_dir, "device_schemas"))
    finish_all([scale_devices(tables.read_frames(spark, st.landing("device_frames"), streaming=True),
                              tables.read_changelog(spark, st.landing("device_factors"), streaming=True),
                              registry, st.path("out"), st.path("quarantine"), st.path("ckpt"))])
    return spark.read.parquet(st.path("out")).select(*SCALED_COLUMNS)
