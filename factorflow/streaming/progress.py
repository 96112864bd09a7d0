"""What a streaming job keeps next to its checkpoint: small records of finished steps, and the offsets it has seen.

Every step names the files that the next one starts from, so nothing has to be listed,
and a step that fails is repeated from the same start.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.operators.dedup import distinct_records
from factorflow.sources.sinks import COMPRESSION

#: Files of one kind are merged into one when there are so many.
MOST_PARTS = 10


class Steps:
    """One JSON record for each finished step of a job."""

    def __init__(self, folder: str):
        self.folder = folder

    def read(self, spark: SparkSession, step: float) -> dict | None:
        """The record of a step; None if it has not finished."""
        try:
            return json.loads(spark.read.schema("state string").parquet(f"{self.folder}/step={step}").first()[0])
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def write(self, spark: SparkSession, step: float, state: dict) -> None:
        spark.createDataFrame([(json.dumps(state),)], "state string").coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/step={step}")

    def last(self, spark: SparkSession) -> float | None:
        """The newest finished step. This lists all steps, so it is for the end of a run."""
        try:
            return spark.read.schema("state string, step double").parquet(self.folder).agg(F.max("step")).first()[0]
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None


class SeenOffsets:
    """Drops records that were taken before, however late they land again.

    A record that lands again keeps its landing time. So offsets are stored by landing
    hour, and a micro-batch is compared only with those of its own hours. Nothing is
    kept in the state of the stream.
    """

    def __init__(self, folder: str, identity: tuple[str, ...] = ("seq",)):
        """identity: the columns that tell records apart."""
        self.folder, self.identity, self.steps = folder, list(identity), Steps(f"{folder}/steps")

    def new_records(self, batch: DataFrame, batch_id: int, copies: bool = False) -> DataFrame:
        """The records of a micro-batch that no earlier one held, each once.

        With ``copies`` a record that the micro-batch itself holds twice stays so, which saves a shuffle of all rows.
        What had to be joined or grouped is persisted. A micro-batch that needs neither comes back as it is: reading
        its source again takes less time than building a cache of it, and leaves the memory to the sorts that follow.
        """
        spark = batch.sparkSession
        hour = F.coalesce(F.floor(F.unix_seconds("ingested_at") / 3600), F.lit(0)).alias("landing_hour")
        parts = self.steps.read(spark, batch_id - 1) or {}
        earlier, crowded = None, []
        if parts:
            hours = [str(h) for h, in batch.select(hour).distinct().collect()]
            paths = [f"{self.folder}/offsets/step={s}/landing_hour={h}" for h in hours for s in parts.get(h, [])]
            crowded = [h for h in hours if len(parts.get(h, [])) >= MOST_PARTS]
            if paths:
                earlier = spark.read.option("basePath", f"{self.folder}/offsets").parquet(*paths).select(
                    *self.identity, F.col("landing_hour").cast("bigint").alias("landing_hour"))
        fresh = batch if earlier is None else batch.join(earlier.select(*self.identity), self.identity, "left_anti")
        fresh = fresh if copies else distinct_records(fresh)
        if fresh is not batch:
            fresh.persist()
        offsets = fresh.select(*self.identity, hour)
        if crowded:
            offsets = offsets.unionByName(earlier.where(F.col("landing_hour").isin([int(h) for h in crowded])))
        here = f"{self.folder}/offsets/step={batch_id}"
        offsets.hint("rebalance", "landing_hour").write.mode("overwrite").option("compression", COMPRESSION).partitionBy("landing_hour").parquet(here)
        written = {str(h) for h, in spark.read.schema(offsets.schema).parquet(here).select("landing_hour").distinct().collect()}
        self.steps.write(spark, batch_id, parts | {h: [batch_id] if h in crowded else [*parts.get(h, []), batch_id] for h in written})
        return fresh
