"""Continuous pipelines: read both logs as streams, join on arrival, scale, write; restartable.

A pipeline's progress and held factors belong to its checkpoint, so a stopped
pipeline restarts where it left off, and several pipelines can consume the same
inputs independently. Inputs are landing folders that new Parquet files are
appended to, or any opened streams with the same columns. The output is a folder
with one subfolder for each micro-batch, which a repeated micro-batch replaces, or
a function that stores a micro-batch anywhere else.

Records are joined in landing order, so the newest readings wait until the factor log has come
as far (see :mod:`factorflow.streaming.aligned_join`). :func:`finish_all` joins those that still wait
when both logs are consumed for good.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from factorflow.operators.scale import scale_columns
from factorflow.sources.sinks import COMPRESSION
from factorflow.sources.tables import read_changelog, read_signals
from factorflow.streaming.aligned_join import IDLE_LIMIT, AlignedJoin
from factorflow.streaming.live_join import tag_inputs
from factorflow.streaming.progress import SeenOffsets

SCALED_SINK_COLUMNS = ["key", "ts", "seq", "temp", "pressure", "ingested_at"]


@dataclass
class Pipeline:
    """A running query and its join; a streaming query's own attributes work on it too."""

    query: StreamingQuery
    join: AlignedJoin
    again: Callable[[], Pipeline] | None = None

    def counts(self) -> dict[str, int]:
        """Usable readings so far that got a factor (``scaled``) and that did not (``no_factor``), if the pipeline counts them."""
        spark = SparkSession.active()
        found = spark.read.schema("scaled bigint, taken bigint").parquet(f"{self.join.checkpoint}/counts")
        scaled, taken = found.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("scaled", "taken")]).first()
        return {"scaled": scaled, "no_factor": taken - scaled}

    def __getattr__(self, name: str):
        return getattr(self.__dict__["query"], name)

    def finish(self) -> None:
        """Store the readings that wait for more factor changes, once both logs are consumed."""
        self.join.finish(SparkSession.active())


def _count_into(folder: str) -> Callable[[DataFrame, DataFrame, int], None]:
    """Counts what a left join returns, which holds each reading once."""
    def count(taken: DataFrame, joined: DataFrame, number: int) -> None:
        joined.agg(F.count_if("has_factor").alias("scaled"), F.count(F.lit(1)).alias("taken")).write.mode("overwrite").parquet(f"{folder}/step={number}")

    return count


def folder_writer(folder: str) -> Callable[[DataFrame, int], None]:
    """Stores each micro-batch in a subfolder of its own, which a repeated micro-batch replaces."""
    return lambda rows, number: rows.write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{folder}/batch={number}")


def store_new_records(stream: DataFrame, store: Callable[[DataFrame, int], None], checkpoint: str, identity: tuple[str, ...] = ("seq",),
                      query_name: str | None = None, available_now: bool = True, copies: bool = False) -> StreamingQuery:
    """Start handing the records of a stream to ``store``, each once, however often and late it lands.

    copies: whether ``store`` itself drops the copies of a record that land in one micro-batch.
    After a failure ``store`` may get the same micro-batch again, with the same number.
    """
    seen = SeenOffsets(f"{checkpoint}/seen", identity)

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = seen.new_records(batch, batch_id, copies)
        try:
            store(fresh, batch_id)
        finally:
            fresh.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{checkpoint}/stream")
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def scaled_output(joined: DataFrame) -> DataFrame:
    """Readings scaled by their factor, with their landing time."""
    return scale_columns(joined).select(*SCALED_SINK_COLUMNS)


def join_pipeline(signals: DataFrame, changes: DataFrame, sink: str | Callable[[DataFrame, int], None], checkpoint: str,
                  output: Callable[[DataFrame], DataFrame] = scaled_output, query_name: str | None = None,
                  available_now: bool = True, idle: dt.timedelta | None = IDLE_LIMIT, begin_with: DataFrame | None = None,
                  counted: bool = False, how: str = "inner") -> Pipeline:
    """Start joining two opened streams in landing order and storing the joined readings.

    signals, changes: streams with the columns of readings and of factor changes.
    sink: an output folder, or a function of a micro-batch's rows and its number. After a
    failure it may get the same number again, with the same rows, and must not store them twice.
    output: makes the stored rows from readings with ``signalscalefactor`` and ``factor_seq``.
    idle: how long, in landing time, readings wait for a silent factor log.
    begin_with: factor changes that apply before the first record; a restarted pipeline ignores them.
    counted: whether :meth:`Pipeline.counts` can tell how many readings were scaled.
    how: ``"left"`` also stores readings without a factor; ``output`` then finds ``has_factor`` in each row.
    """
    join = AlignedJoin(f"{checkpoint}/join", sink if callable(sink) else folder_writer(sink), output, idle, distinct_on="seq", how=how)
    if counted:
        join.account = _count_into(f"{join.checkpoint}/counts")
        if how == "inner":
            join.how, join.output = "left", lambda joined: output(joined.where("has_factor").drop("has_factor"))
    if begin_with is not None:
        join.begin_with(begin_with)
    query = store_new_records(tag_inputs(signals, changes), join.take, checkpoint, ("_side", "seq"), query_name, available_now, copies=True)
    return Pipeline(query, join)


def scale_pipeline(spark: SparkSession, signals_source: str, changelog_source: str, sink: str | Callable[[DataFrame, int], None],
                   checkpoint: str, query_name: str | None = None, available_now: bool = True, idle: dt.timedelta | None = IDLE_LIMIT,
                   counted: bool = False) -> Pipeline:
    """Start read -> join in landing order -> scale -> store over two landing folders, continuously or until they are consumed."""
    def start() -> Pipeline:
        started = join_pipeline(read_signals(spark, signals_source, streaming=True), read_changelog(spark, changelog_source, streaming=True),
                                sink, checkpoint, query_name=query_name, available_now=available_now, idle=idle, counted=counted)
        started.again = start
        return started

    return start()


@dataclass
class PipelineSpec:
    """One independent scaling pipeline: its name, output and checkpoint."""

    name: str
    sink: str
    checkpoint: str


def run_pipelines(spark: SparkSession, signals_source: str, changelog_source: str, specs: Sequence[PipelineSpec],
                  available_now: bool = True) -> list[Pipeline]:
    """Start one pipeline per spec over the same inputs; each has its own progress, state, output and counts."""
    names = [s.name for s in specs]
    if len(set(names)) != len(names):
        raise ValueError("pipeline names must be distinct")
    return [scale_pipeline(spark, signals_source, changelog_source, s.sink, s.checkpoint, s.name, available_now, counted=True)
            for s in specs]


def keep_running(pipelines: Sequence[Pipeline], restarts: int = 3) -> list[Pipeline]:
    """Wait for all pipelines, starting one that fails again from its checkpoint while the others go on.

    Returns the pipelines that ended well. A pipeline that fails more often than ``restarts`` raises its error.
    """
    running, done, failures = list(pipelines), [], {}
    while running:
        pipeline = running.pop(0)
        try:
            ended = pipeline.awaitTermination(1)
        except StreamingQueryException:
            failures[pipeline.join.checkpoint] = failures.get(pipeline.join.checkpoint, 0) + 1
            if failures[pipeline.join.checkpoint] > restarts or not pipeline.again:
                raise
            pipeline, ended = pipeline.again(), False
        (done if ended else running).append(pipeline)
    return done


def await_all(queries: Sequence[StreamingQuery | Pipeline]) -> None:
    """Wait for every query to finish and re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def finish_all(pipelines: Sequence[Pipeline]) -> None:
    """Wait for every pipeline and store its waiting readings, when nothing more will land."""
    await_all(pipelines)
    for p in pipelines:
        p.finish()


def stage_round(df: DataFrame, landing: str, column: str, lower: dt.datetime | None, upper: dt.datetime | None) -> None:
    """Append the rows with ``lower <= column < upper`` to a landing folder as new files."""
    cond = F.lit(True)
    if lower is not None:
        cond = cond & (F.col(column) >= F.lit(lower).cast("timestamp"))
    if upper is not None:
        cond = cond & (F.col(column) < F.lit(upper).cast("timestamp"))
    part = df.where(cond)
    part.write.mode("append").option("compression", COMPRESSION).parquet(landing)


def round_bounds(cuts: Sequence[dt.datetime]) -> list[tuple[dt.datetime | None, dt.datetime | None]]:
    """Consecutive half-open ranges split at ``cuts``: (-inf, c1), [c1, c2), ..., [cn, +inf)."""
    edges = [None, *cuts, None]
    return list(zip(edges[:-1], edges[1:]))
