"""Scaling broker topics continuously: opened streams in, any writer out, undecodable records set aside."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.functions.timefn import utc_hour
from factorflow.operators import frames as fr
from factorflow.plans import frames as pf
from factorflow.plans.landing import framed_output
from factorflow.plans.live import Staged
from factorflow.sources.tables import read_frames
from factorflow.streaming.aligned_join import AlignedJoin
from factorflow.streaming.live_join import tag_inputs
from factorflow.streaming.pipelines import Pipeline, finish_all, folder_writer, store_new_records

SIGNALS, METADATA = "signals", "metadata"
SCALED, DEAD_LETTERS = "scaled_signals", "dead_letters"
OUTPUT_COLUMNS = ["topic", "source", "key", "value", "ts", "seq"]


def _scaled_records(joined: DataFrame) -> DataFrame:
    return framed_output(joined).select(F.lit(SCALED).alias("topic"), F.lit(SIGNALS).alias("source"), "key", "value", "ts", "seq")


def topic_join(checkpoint: str, store: Callable[[DataFrame, int], None], idle: dt.timedelta | None = None) -> AlignedJoin:
    """The join behind :func:`scale_topics`."""
    return AlignedJoin(f"{checkpoint}/join", store, _scaled_records, idle)


def _counted(rows: DataFrame, topic, outcome) -> DataFrame:
    return rows.groupBy(topic.alias("topic"), utc_hour("ingested_at").alias("hour"), outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("records"))


def _count_settled(batch: DataFrame) -> DataFrame:
    """Records whose outcome shows before the join: all but readings with a key and a value."""
    metadata = F.when(F.col("value").isNull(), "deleted").otherwise("updated")
    outcome = (F.when(F.col("reason").isNotNull(), "malformed").when(F.col("key_bytes").isNull(), "null_key")
               .when(F.col("source") == METADATA, metadata).when(F.col("value").isNull(), "null_value"))
    return _counted(batch.where(outcome.isNotNull()), F.col("source"), outcome)


def _count_joined(taken: DataFrame, joined: DataFrame) -> DataFrame:
    """Readings with and without a factor; those without one are all readings less those with one."""
    readings, scaled, none = taken.where(F.col("_side") == 1), F.lit("scaled"), F.lit("no_factor")
    less = _counted(joined, F.lit(SIGNALS), none).withColumn("records", -F.col("records"))
    return _counted(joined, F.lit(SIGNALS), scaled).unionByName(_counted(readings, F.lit(SIGNALS), none)).unionByName(less)


def read_accounts(spark: SparkSession, accounts: str) -> DataFrame:
    """``topic``, ``hour``, ``outcome`` and number of ``records`` that a running or finished job has taken so far."""
    found = spark.read.parquet(accounts).groupBy("topic", "hour", "outcome").agg(F.sum("records").alias("records"))
    return found.where("records <> 0")


def scale_topics(signals: DataFrame, metadata: DataFrame, registry: dict[int, fr.WriterSchema], store: Callable[[DataFrame, int], None],
                 checkpoint: str, query_name: str | None = None, available_now: bool = True, idle: dt.timedelta | None = None,
                 accounts: str | None = None) -> Pipeline:
    """Start scaling framed readings by the framed factor changes that landed before them.

    signals, metadata: opened streams of any source with the columns seq, key, value, ts and ingested_at.
    store: writes a micro-batch of records with their ``topic``, for example to a broker; see :class:`AlignedJoin`.
    checkpoint: the query resumes from it, with no record lost or repeated.
    idle: how long readings wait for a silent factor topic; by default until its next record or ``finish``.
    accounts: a folder for what became of every record, which :func:`read_accounts` sums up at any time.

    A malformed frame goes to the topic ``dead_letters`` unchanged and stops nothing.
    """
    decoded = pf.decode_signals(signals, registry).select(
        F.lit(SIGNALS).alias("source"), *pf.SIGNAL_COLUMNS, F.lit(None).cast("int").alias("signalscalefactor"),
        F.lit(None).cast("boolean").alias("deleted"), "key_bytes", "value", "reason")
    decoded = decoded.unionByName(pf.decode_factors(metadata, registry).select(
        F.lit(METADATA).alias("source"), *pf.CHANGE_COLUMNS, F.lit(None).cast("int").alias("temp"), F.lit(None).cast("int").alias("pressure"),
        "key_bytes", "value", "reason"))
    join = topic_join(checkpoint, store, idle)
    if accounts:
        join.account = lambda taken, joined, number: _count_joined(taken, joined).write.mode("overwrite").parquet(f"{accounts}/step=joined{number}")

    def process(batch: DataFrame, batch_id: int) -> None:
        good = batch.where(F.col("reason").isNull())
        of = lambda source: good.where(F.col("source") == source)
        dead = batch.where(F.col("reason").isNotNull()).select(
            F.lit(DEAD_LETTERS).alias("topic"), "source", F.col("key_bytes").alias("key"), "value", "ts", "seq")
        if accounts:
            _count_settled(batch).write.mode("overwrite").parquet(f"{accounts}/step=read{batch_id}")
        join.take(tag_inputs(of(SIGNALS), of(METADATA)), batch_id, also=dead)

    return Pipeline(store_new_records(decoded, process, checkpoint, ("source", "seq"), query_name, available_now), join)


def _run_topics(spark: SparkSession, tables_dir: str, job: str, accounts: bool) -> Staged:
    st = Staged(spark, tables_dir, job, logs=("signal_frames", "factor_frames"))
    st.offer_all()
    finish_all([scale_topics(*[read_frames(spark, st.landing(log), streaming=True) for log in st.logs], pf.registry_of(spark, tables_dir),
                             folder_writer(st.path("out")), st.path("ckpt"), accounts=st.path("accounts") if accounts else None)])
    return st


def scale_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale the raw logs as topics until both are consumed; malformed frames come out as dead letters."""
    st = _run_topics(spark, tables_dir, "scale_topic_records", accounts=False)
    return spark.read.parquet(st.path("out")).select(*OUTPUT_COLUMNS)


def account_live_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every record of both topics, by hour of landing, so that losses and gaps in factors show.

    Every micro-batch adds its counts, so they can be read while the job runs.
    """
    return read_accounts(spark, _run_topics(spark, tables_dir, "account_live_records", accounts=True).path("accounts"))
