"""Session helpers: shared work folders derived from the session's checkpoint folder.

Jobs that write tables, stage streams or keep checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir`` (shared storage on a
cluster). Only when the session has none, as in local runs and tests, a fresh
folder is created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

#: About 200 MB in each executor.
MOST_LOOKUP_ROWS = 2_000_000
#: About 100 MB in memory.
ROWS_PER_SORT = 500_000


def checkpoint_base(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    else:
        if not (sc.master == "local" or sc.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="factorflow-"))
    return sc.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the session's checkpoint folder."""
    checkpoint_base(df.sparkSession)
    return df.checkpoint()


def lookup(table: DataFrame) -> DataFrame:
    """A table with one short row for each key, stored and, while it has at most ``MOST_LOOKUP_ROWS``, broadcast in joins.

    The other side, with many rows for a key, is then neither shuffled nor sorted by key.
    """
    stored = checkpointed(table)
    return broadcast(stored) if stored.count() <= MOST_LOOKUP_ROWS else stored


def spread(rows: DataFrame, count: int, *columns: str) -> DataFrame:
    """About ``count`` rows, dealt by these columns to so many tasks that each sorts its part in memory.

    Adaptive execution merges parts by their compressed size, which may be a tenth of what a sort holds. While there
    are no more parts than cores, it makes them small enough itself.
    """
    parts = -(-count // ROWS_PER_SORT)
    return rows.repartition(parts, *columns) if parts > rows.sparkSession.sparkContext.defaultParallelism else rows


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable folder for a job's output tables under the checkpoint folder."""
    return "/".join([checkpoint_base(spark), "factorflow", *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder for one run (staging, per-run checkpoints)."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers that run its pandas functions.

    Installed deployments (or ``--py-files``) already provide it; otherwise the
    package is zipped once per Spark context and added with ``addPyFile``, which
    distributes it to every executor.
    """
    import os
    import shutil

    sc = spark.sparkContext
    if getattr(sc, "_factorflow_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="factorflow-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "factorflow"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir=os.path.basename(package_dir))
    sc.addPyFile(archive)
    sc._factorflow_shipped = True
