"""Live join of two logs in landing order, whatever micro-batches their records come in.

A micro-batch may hold readings that landed after changes of a later micro-batch. So
each log may run only as far as the other one has come: rows from the earlier of the
two logs' newest landing times on wait in a table, and join the next micro-batch. A log
that falls silent holds the other one back for the idle limit only; a change that lands
behind that limit applies on arrival. Once both logs are consumed,
:meth:`AlignedJoin.finish` joins the rows still waiting.

What a step leaves behind (changed factors, waiting rows) is complete before the step is
recorded as finished, so a step that fails is repeated from the same start.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.operators.asof import key_ranges
from factorflow.sources.sinks import COMPRESSION
from factorflow.streaming.live_join import HELD, HELD_COLUMNS, TAGGED, join_batch, newest_by_key
from factorflow.streaming.progress import MOST_PARTS, Steps

IDLE_LIMIT = dt.timedelta(minutes=10)
#: So many rows are joined in one pass, without the jobs that size time buckets for hot keys.
FEW_ROWS = 100_000


@dataclass
class AlignedJoin:
    """Joins the tagged rows of micro-batches in landing order and hands the output to ``store``.

    store: takes rows and their number. After a failure it may get the same number
    again, with the same rows, and must not store them twice. Rows that waited until the
    end of the input come under a negative number.
    output: makes the stored rows from readings with ``signalscalefactor`` and ``factor_seq``.
    idle: how far, in landing time, one log may run ahead of the other. With None it never does,
    and the output is the same however the logs are cut into micro-batches.
    account: takes the tagged rows that a step joins, the readings that got a factor, and the
    step's number, to count them; a repeated step gets the same number.
    distinct_on: a column that tells readings apart, if micro-batches may hold copies of them. They are dropped in the join.
    how: ``"left"`` keeps readings without a factor, see :func:`factorflow.streaming.live_join.join_batch`.
    """

    checkpoint: str
    store: Callable[[DataFrame, int], None]
    output: Callable[[DataFrame], DataFrame]
    idle: dt.timedelta | None = IDLE_LIMIT
    account: Callable[[DataFrame, DataFrame, int], None] | None = None
    distinct_on: str | None = None
    how: str = "inner"

    @property
    def _steps(self) -> Steps:
        return Steps(f"{self.checkpoint}/steps")

    def _read(self, spark: SparkSession, what: str, steps: list[float], schema: str) -> DataFrame:
        parts = [spark.read.schema(schema).parquet(f"{self.checkpoint}/{what}/step={s}") for s in steps]
        return reduce(DataFrame.unionByName, parts, spark.createDataFrame([], schema))

    def _run(self, rows: DataFrame, count: int, ready, start: dict, step: float, number: int, reached: dict, also: DataFrame | None = None,
             ranges: DataFrame | None = None) -> None:
        spark, parts = rows.sparkSession, start["held"]
        held = newest_by_key(self._read(spark, "held", parts, HELD))
        rows = rows.withColumn("_ready", ready)
        taken = rows.where("_ready").drop("_ready")
        joined, changed = join_batch(taken, held, "window" if count <= FEW_ROWS else "auto", self.distinct_on, self.how, ranges)
        if self.account:
            joined.persist()  # stored and counted
            self.account(taken, joined, number)
        out = self.output(joined)
        self.store(out if also is None else out.unionByName(also), number)
        joined.unpersist()
        # Only keys with changes are written; now and then all parts become one.
        merged = len(parts) >= MOST_PARTS
        (newest_by_key(held.unionByName(changed)) if merged else changed).write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{self.checkpoint}/held/step={step}")
        rows.where("NOT _ready").drop("_ready").write.mode("overwrite").option("compression", COMPRESSION).parquet(f"{self.checkpoint}/waiting/step={step}")
        self._steps.write(spark, step, {"held": [step] if merged else [*parts, step], "waiting": [step], "reached": reached})

    def begin_with(self, held: DataFrame) -> None:
        """Let the keys hold these changes (columns of the changelog) before the first micro-batch."""
        newest_by_key(held.select(*HELD_COLUMNS)).write.mode("overwrite").parquet(f"{self.checkpoint}/held/step=-1.0")
        self._steps.write(held.sparkSession, -1.0, {"held": [-1.0], "waiting": [], "reached": {}})

    def take(self, batch: DataFrame, batch_id: int, also: DataFrame | None = None) -> None:
        """Join what both logs have reached with this micro-batch, which is read several times; ``also`` is stored with the output as it is."""
        spark, step = batch.sparkSession, float(batch_id)
        # A run that ended with :meth:`finish` left half a step more.
        start = self._steps.read(spark, step - 0.5) or self._steps.read(spark, step - 1) or {"held": [], "waiting": [], "reached": {}}
        rows = batch.unionByName(self._read(spark, "waiting", start["waiting"], TAGGED))
        reached, count = dict(start["reached"]), 0
        # One pass tells how far the logs have come and how the readings are spread over keys.
        ranges = key_ranges(rows, "key", "ingested_at", "_side").persist()
        for side, at, n in ranges.groupBy("_side").agg(F.max("hi"), F.sum("n")).collect():
            reached[str(side)] = max(at, reached.get(str(side), at))
            count += n
        common = [min(reached.values())] if len(reached) == 2 else []
        if reached and self.idle is not None:
            common.append(max(reached.values()) - self.idle // dt.timedelta(microseconds=1))
        ready = F.unix_micros("ingested_at") < max(common) if common else F.lit(False)
        self._run(rows, count, ready, start, step, batch_id, reached, also, ranges.where("_side = 1"))
        ranges.unpersist()

    def finish(self, spark: SparkSession) -> None:
        """Join the rows still waiting, when both logs are consumed. Running it again changes nothing."""
        last = self._steps.last(spark)
        if last is not None and last == int(last):
            start = self._steps.read(spark, last)
            rows = self._read(spark, "waiting", start["waiting"], TAGGED)
            self._run(rows, rows.count(), F.lit(True), start, last + 0.5, -1 - int(last), start["reached"])
