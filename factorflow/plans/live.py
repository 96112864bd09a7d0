"""Streaming jobs: the live scaling query and the tables and reports fed by it.

Each job runs its streaming queries until the given logs are consumed, and
returns what they wrote. Where restarts are part of the job, the logs are staged
into landing folders in rounds, in arrival order. Run against real landing
folders, the same queries run continuously.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.operators.asof import asof_join
from factorflow.operators.changelog import latest_by_key
from factorflow.operators.dedup import distinct_records
from factorflow.operators.scale import scale_columns
from factorflow.plans.replay import ENRICH_READINGS_ASOF_SQL, REPLAY_SCALED_HISTORY_SQL, replay_scaled
from factorflow.session import fresh_path, lookup, spread
from factorflow.sources import tables
from factorflow.sources.keyed_table import KeyedTable
from factorflow.sources.sinks import write_table
from factorflow.sources.tables import read_changelog, read_signals
from factorflow.streaming import pipelines as pl

UTC = dt.timezone.utc
DEFAULT_ROUND_CUTS = (dt.datetime(2026, 4, 8, tzinfo=UTC), dt.datetime(2026, 4, 10, tzinfo=UTC))
SCALED_COLUMNS = ["key", "ts", "seq", "temp", "pressure"]
WINDOW_LATENESS = "10 minutes"


class Staged:
    """Landing folders for one run of a streaming job, fed from the given tables in arrival rounds."""

    def __init__(self, spark: SparkSession, tables_dir: str, job: str, logs=("readings", "factor_changes"), root: str | None = None):
        """root: a folder that a later run may continue in; by default a new one."""
        self.spark = spark
        self.tables_dir = tables_dir
        self.root = root or fresh_path(spark, "streams", job)
        self.logs = logs

    def landing(self, log: str) -> str:
        return f"{self.root}/landing/{log}"

    def given(self, log: str) -> str:
        """The given table itself as a landing folder, for a job that takes all of it in one round: nothing is copied."""
        return tables.stream_path(self.tables_dir, log)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def offer(self, lower: dt.datetime | None, upper: dt.datetime | None) -> None:
        """Land every log's records with ``lower <= ingested_at < upper``."""
        for log in self.logs:
            pl.stage_round(tables.read_table(self.spark, self.tables_dir, log), self.landing(log), "ingested_at", lower, upper)

    def offer_all(self) -> None:
        self.offer(None, None)


def run_to_end(query) -> None:
    """Wait for a streaming query started on staged input to consume all of it, re-raising its failure."""
    if isinstance(query, pl.Pipeline):
        pl.finish_all([query])
    else:
        pl.await_all([query])


def scale_readings_live(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Scale each arriving reading by the factor its key holds at that moment, into an appended output."""
    st = Staged(spark, tables_dir, "scale_readings_live")
    output = output or st.path("out")
    run_to_end(pl.scale_pipeline(spark, st.given("readings"), st.given("factor_changes"), output, st.path("ckpt")))
    return spark.read.parquet(output).select(*SCALED_COLUMNS)


def enrich_readings_on_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream join attaching to each arriving reading its key's held factor, without scaling."""
    return enrich_live(spark, tables_dir, ["key", "ts", "seq", "temp", "pressure", "signalscalefactor", "factor_seq"])


def enrich_live(spark: SparkSession, tables_dir: str, columns: list[str], how: str = "inner") -> DataFrame:
    """Columns of the live join's output; with ``how="left"`` also of readings without a factor, told apart by ``has_factor``."""
    st = Staged(spark, tables_dir, "enrich_readings_on_arrival")
    signals = read_signals(spark, st.given("readings"), streaming=True)
    changes = read_changelog(spark, st.given("factor_changes"), streaming=True)
    run_to_end(pl.join_pipeline(signals, changes, st.path("out"), st.path("ckpt"), output=lambda joined: joined.select(*columns), how=how))
    return spark.read.parquet(st.path("out")).select(*columns)


def live_against_replay(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """These columns of every usable reading, once, with its factor in the record-time replay (``factor_asof``) and in the live
    arrival-order join (``factor_live``), and whether they differ (``differs``). The columns must hold ``key`` and ``ts``."""
    # The live join keeps every usable reading once, so the replay's lookup goes on from its output.
    live = enrich_live(spark, tables_dir, [*columns, "signalscalefactor", "has_factor"], how="left")
    both = asof_join(live.withColumnRenamed("signalscalefactor", "factor_live"), tables.read_factor_changes(spark, tables_dir), how="left",
                     right_columns={"signalscalefactor": "factor_asof", "deleted": "deleted"})
    in_asof = F.coalesce(~F.col("deleted"), F.lit(False))
    both = both.withColumn("factor_asof", F.when(in_asof, F.col("factor_asof")))
    same = (in_asof == F.col("has_factor")) & F.col("factor_asof").eqNullSafe(F.col("factor_live"))
    return both.select(*columns, "factor_asof", "factor_live", (~same).alias("differs"))


def asof_vs_arrival_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings whose factor differs between the live arrival-order join and the record-time replay."""
    return live_against_replay(spark, tables_dir, ["seq", "key", "ts", "ingested_at"]).where("differs").drop("differs")


def resume_scaled_stream(spark: SparkSession, tables_dir: str, cuts=DEFAULT_ROUND_CUTS) -> DataFrame:
    """Stop and restart the scaling stream between input rounds; the output equals an uninterrupted run."""
    st = Staged(spark, tables_dir, "resume_scaled_stream")
    for lower, upper in pl.round_bounds(list(cuts)):
        st.offer(lower, upper)
        pl.await_all([pl.scale_pipeline(spark, st.landing("readings"), st.landing("factor_changes"), st.path("out"), st.path("ckpt"))])
    # A final start with no new input must add nothing but the readings that waited for more changes.
    run_to_end(pl.scale_pipeline(spark, st.landing("readings"), st.landing("factor_changes"), st.path("out"), st.path("ckpt")))
    return spark.read.parquet(st.path("out")).select(*SCALED_COLUMNS)


def fan_out_scaled_sinks(spark: SparkSession, tables_dir: str, names=("scaled_signals", "scaled_signals_second")) -> DataFrame:
    """Two independent scaling queries over the same inputs, each with its own name, state and output."""
    st = Staged(spark, tables_dir, "fan_out_scaled_sinks")
    specs = [pl.PipelineSpec(n, st.path(f"out/{n}"), st.path(f"ckpt/{n}")) for n in names]
    pl.finish_all(pl.run_pipelines(spark, st.given("readings"), st.given("factor_changes"), specs))
    parts = [spark.read.parquet(s.sink).select(F.lit(s.name).alias("query"), *SCALED_COLUMNS) for s in specs]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedup_readings_stream(spark: SparkSession, tables_dir: str, cuts=DEFAULT_ROUND_CUTS) -> DataFrame:
    """Drop redelivered readings from the stream, emitting each offset once across batches and restarts."""
    st = Staged(spark, tables_dir, "dedup_readings_stream", logs=("readings",))
    for lower, upper in pl.round_bounds(list(cuts)):
        st.offer(lower, upper)
        run_to_end(pl.store_new_records(read_signals(spark, st.landing("readings"), streaming=True), pl.folder_writer(st.path("out")), st.path("ckpt")))
    return spark.read.parquet(st.path("out")).select("seq", "key", "ts", "ingested_at", "temp", "pressure")


def maintain_factor_table_stream(spark: SparkSession, tables_dir: str, cuts=DEFAULT_ROUND_CUTS) -> DataFrame:
    """Keep the current-factor table up to date from the changelog stream, restarting between rounds.

    Each micro-batch writes the keys that it changes. A tombstone stays in the
    table, so that no older change can bring its key back; readers leave it out.
    """
    st = Staged(spark, tables_dir, "maintain_factor_table_stream", logs=("factor_changes",))
    columns = ["key", "signalscalefactor", "seq", "ts", "deleted"]
    table = KeyedTable(st.path("table"), "key string, signalscalefactor int, seq bigint, ts timestamp, deleted boolean", ("seq",))
    for lower, upper in pl.round_bounds(list(cuts)):
        st.offer(lower, upper)
        changes = read_changelog(spark, st.landing("factor_changes"), streaming=True).select(*columns)
        run_to_end(changes.writeStream.foreachBatch(table.upsert).option("checkpointLocation", st.path("ckpt")).trigger(availableNow=True).start())
    return table.read(spark).where(~F.col("deleted")).drop("deleted")


def latest_scaled_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-value table of the newest scaled reading per key, fed by the live scaled stream."""
    st = Staged(spark, tables_dir, "latest_scaled_by_key")
    run_to_end(pl.scale_pipeline(spark, st.given("readings"), st.given("factor_changes"), st.path("scaled"), st.path("ckpt")))
    table = KeyedTable(st.path("table"), "key string, ts timestamp, seq bigint, temp int, pressure int, ingested_at timestamp", ("ingested_at", "seq"))
    scaled = spark.readStream.schema(spark.read.parquet(st.path("scaled")).schema).parquet(st.path("scaled")).select(*pl.SCALED_SINK_COLUMNS)
    run_to_end(scaled.writeStream.foreachBatch(table.upsert).option("checkpointLocation", st.path("ckpt2")).trigger(availableNow=True).start())
    return table.read(spark).select(*SCALED_COLUMNS)


def scaled_window_stats_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute statistics of scaled readings per key, with a ten-minute allowance for late readings.

    Windows are appended once final (the watermark passed their end). When the
    input is exhausted, the windows still open are final too, and are appended
    from the scaled output once the stream has stopped.
    """
    st = Staged(spark, tables_dir, "scaled_window_stats_stream")
    run_to_end(pl.scale_pipeline(spark, st.given("readings"), st.given("factor_changes"), st.path("scaled"), st.path("ckpt")))
    scaled = spark.readStream.schema(spark.read.parquet(st.path("scaled")).schema).parquet(st.path("scaled"))
    stats = window_stats(scaled.withWatermark("ts", WINDOW_LATENESS))
    run_to_end(stats.writeStream.format("parquet").outputMode("append").option("checkpointLocation", st.path("ckpt2"))
         .trigger(availableNow=True).start(st.path("windows")))
    emitted = spark.read.parquet(st.path("windows"))
    # Windows that end up to the last one emitted were final; only later ones are still open.
    last_end = emitted.agg(F.max("window_end").alias("last_end"))
    still_open = spark.read.parquet(st.path("scaled")).join(F.broadcast(last_end), F.col("last_end").isNull() | (F.col("ts") >= F.col("last_end")))
    remaining = window_stats(still_open).join(emitted.select("key", "window_start"), ["key", "window_start"], "left_anti")
    # The stream's folder is listed through its sink log, so the closing windows go to a folder of their own.
    remaining.write.mode("overwrite").parquet(st.path("windows_at_end"))
    columns = ["key", "window_start", "window_end", "readings", "temp_sum", "pressure_sum"]
    return emitted.select(*columns).unionByName(spark.read.parquet(st.path("windows_at_end")).select(*columns))


def window_stats(scaled: DataFrame) -> DataFrame:
    """Count and 64-bit sums of scaled readings per key and one-minute window of ``ts``."""
    g = scaled.groupBy("key", F.window("ts", "1 minute").alias("w")).agg(
        F.count("*").alias("readings"), F.sum(F.col("temp").cast("bigint")).alias("temp_sum"),
        F.sum(F.col("pressure").cast("bigint")).alias("pressure_sum"))
    return g.select("key", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "readings", "temp_sum", "pressure_sum")


def scale_stream_static_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale the readings stream against the factor table reloaded at every micro-batch.

    The factor table is not stream state: each micro-batch reads the changelog
    folder as it stands, reduces it to the current factor of each key and joins
    the batch's readings to it. Each batch writes its own output folder, so a
    replayed batch overwrites rather than duplicates.
    """
    st = Staged(spark, tables_dir, "scale_stream_static_snapshot")
    out = st.path("out")
    changelog_folder = st.given("factor_changes")

    def scale_batch(batch: DataFrame, batch_id: int) -> None:
        snapshot = lookup(latest_by_key(read_changelog(spark, changelog_folder)).select("key", "signalscalefactor"))
        usable = batch.where(F.col("key").isNotNull() & (F.col("temp").isNotNull() | F.col("pressure").isNotNull()))
        scaled = scale_columns(usable.join(snapshot, "key", "inner")).select(*SCALED_COLUMNS)
        scaled.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    run_to_end(pl.store_new_records(read_signals(spark, st.given("readings"), streaming=True), scale_batch, st.path("ckpt")))
    return spark.read.parquet(out).select(*SCALED_COLUMNS)


def compare_histories(target: DataFrame, source: DataFrame, rows: int = 0) -> DataFrame:
    """Every ``seq`` of both, with the ``action`` that turns the target's row into the source's; null where they are equal.

    The other columns are the source's, and for deletes the key and time of the target. A ``batch`` of the target stays. rows: about how many there are.
    """
    batch = ["batch"] if "batch" in target.columns else []
    t = spread(target.select("seq", F.col("key").alias("_tk"), F.col("ts").alias("_tts"),
                             F.col("temp").alias("_tt"), F.col("pressure").alias("_tp"), F.lit(True).alias("_in_t"), *batch), rows, "seq")
    s = spread(source.select("seq", "key", "ts", "temp", "pressure", F.lit(True).alias("_in_s")), rows, "seq")
    j = t.join(s, "seq", "full_outer")
    action = (F.when(F.col("_in_t").isNull(), "insert").when(F.col("_in_s").isNull(), "delete")
              .when(~(F.col("temp").eqNullSafe(F.col("_tt")) & F.col("pressure").eqNullSafe(F.col("_tp"))), "update"))
    return j.select("seq", action.alias("action"), F.coalesce("key", "_tk").alias("key"), F.coalesce("ts", "_tts").alias("ts"),
                    "temp", "pressure", *batch)


def restate_actions(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upserts and deletes that turn the stored live output into the replay, keyed by ``seq``."""
    return compare_histories(target, source).where(F.col("action").isNotNull()).drop("batch")


def merge_actions(table: str, compared: DataFrame) -> None:
    """Apply the actions of stored :func:`compare_histories` rows to the live output at ``table``.

    Rows without an action keep their micro-batch folder; inserted and updated rows go to ``batch=-1``.
    The compared rows hold the whole new table, so nothing is lost while the old one is replaced.
    """
    merged = compared.where(F.col("action").isNull() | (F.col("action") != "delete"))
    write_table(merged.select(*SCALED_COLUMNS, F.when(F.col("action").isNull(), F.col("batch")).otherwise(-1).alias("batch")), table, ["batch"])


def restate_scaled_history(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Merge the record-time replay into the stored live output; return the actions applied."""
    output = output or fresh_path(spark, "restate_scaled_history", "table")
    scale_readings_live(spark, tables_dir, output)
    live_out = spark.read.parquet(output).select(*SCALED_COLUMNS, "batch")
    replay = replay_scaled(tables.read_readings(spark, tables_dir), tables.read_factor_changes(spark, tables_dir))
    compared = write_table(compare_histories(live_out, replay, live_out.count()), fresh_path(spark, "restate_scaled_history", "compared"))
    merge_actions(output, compared)
    return compared.where(F.col("action").isNotNull()).select("seq", "action", "key", "ts", "temp", "pressure")


_ARRIVAL_MATCH_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM readings
  WHERE key IS NOT NULL AND (temp IS NOT NULL OR pressure IS NOT NULL)
), c AS (
  SELECT DISTINCT * FROM factor_changes WHERE key IS NOT NULL
), m AS (
  SELECT r.key, r.ts, r.seq, r.temp, r.pressure, c.signalscalefactor, c.deleted, c.seq AS factor_seq,
         row_number() OVER (PARTITION BY r.seq ORDER BY c.ingested_at DESC, c.seq DESC) AS rn
  FROM r JOIN c ON r.key = c.key AND c.ingested_at <= r.ingested_at
)
"""

ENRICH_READINGS_ON_ARRIVAL_SQL = _ARRIVAL_MATCH_SQL + """
SELECT key, ts, seq, temp, pressure, signalscalefactor, factor_seq FROM m WHERE rn = 1 AND NOT deleted
"""

SCALE_READINGS_LIVE_SQL = _ARRIVAL_MATCH_SQL + """
SELECT key, ts, seq,
  CAST(((CAST(temp AS BIGINT) * signalscalefactor + 2147483648) & 4294967295) - 2147483648 AS INTEGER) AS temp,
  CAST(((CAST(pressure AS BIGINT) * signalscalefactor + 2147483648) & 4294967295) - 2147483648 AS INTEGER) AS pressure
FROM m WHERE rn = 1 AND NOT deleted
"""

FAN_OUT_SCALED_SINKS_SQL = """
WITH s AS ({live})
SELECT 'scaled_signals' AS query, * FROM s UNION ALL SELECT 'scaled_signals_second', * FROM s
""".format(live=SCALE_READINGS_LIVE_SQL)

LATEST_SCALED_BY_KEY_SQL = """
WITH s AS ({live}), a AS (SELECT DISTINCT seq, ingested_at FROM readings)
SELECT key, ts, seq, temp, pressure FROM (
  SELECT s.*, row_number() OVER (PARTITION BY s.key ORDER BY a.ingested_at DESC, s.seq DESC) AS rn
  FROM s JOIN a ON s.seq = a.seq
) WHERE rn = 1
""".format(live=SCALE_READINGS_LIVE_SQL)

ASOF_VS_ARRIVAL_DIFF_SQL = """
WITH a AS ({asof}), l AS ({live}), r AS (SELECT DISTINCT seq, key, ts, ingested_at FROM readings)
SELECT r.seq, r.key, r.ts, r.ingested_at, a.signalscalefactor AS factor_asof, l.signalscalefactor AS factor_live
FROM a FULL OUTER JOIN l ON a.seq = l.seq JOIN r ON r.seq = coalesce(a.seq, l.seq)
WHERE (a.seq IS NULL) <> (l.seq IS NULL) OR a.signalscalefactor IS DISTINCT FROM l.signalscalefactor
""".format(asof=ENRICH_READINGS_ASOF_SQL, live=ENRICH_READINGS_ON_ARRIVAL_SQL)

RESTATE_SCALED_HISTORY_SQL = """
WITH t AS ({live}), s AS ({replay})
SELECT coalesce(s.seq, t.seq) AS seq,
  CASE WHEN t.seq IS NULL THEN 'insert' WHEN s.seq IS NULL THEN 'delete' ELSE 'update' END AS action,
  coalesce(s.key, t.key) AS key, coalesce(s.ts, t.ts) AS ts, s.temp, s.pressure
FROM t FULL OUTER JOIN s ON t.seq = s.seq
WHERE t.seq IS NULL OR s.seq IS NULL OR t.temp IS DISTINCT FROM s.temp OR t.pressure IS DISTINCT FROM s.pressure
""".format(live=SCALE_READINGS_LIVE_SQL, replay=REPLAY_SCALED_HISTORY_SQL)


def divergence_by_key(compared: DataFrame) -> DataFrame:
    """Per key: usable readings, how many the live join and the replay treat differently (``differs``), and the share."""
    per_key = compared.groupBy("key").agg(F.count(F.lit(1)).alias("readings"), F.count_if("differs").alias("diverging"))
    return per_key.where("diverging > 0").withColumn("share", F.col("diverging") / F.col("readings"))


def replay_divergence_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank keys by how many readings the live arrival-order join scales differently from the
    record-time replay, to find the sensors whose late or out-of-order data hurts most."""
    return divergence_by_key(live_against_replay(spark, tables_dir, ["key", "ts"]))


REPLAY_DIVERGENCE_BY_KEY_SQL = """
WITH d AS ({diff}),
u AS (SELECT key, count(DISTINCT seq) AS readings FROM readings
      WHERE key IS NOT NULL AND (temp IS NOT NULL OR pressure IS NOT NULL) GROUP BY key),
g AS (SELECT key, count(*) AS diverging FROM d WHERE key IS NOT NULL GROUP BY key)
SELECT u.key, u.readings, g.diverging, g.diverging / u.readings AS share FROM u JOIN g ON u.key = g.key
""".format(diff=ASOF_VS_ARRIVAL_DIFF_SQL)

# With the input offered in one round no reading is late, so every reading is counted.
SCALED_WINDOW_STATS_STREAM_SQL = """
WITH s AS ({live})
SELECT key, to_timestamp((epoch_us(ts) // 60000000) * 60) AS window_start,
       to_timestamp((epoch_us(ts) // 60000000) * 60 + 60) AS window_end,
       count(*) AS readings, sum(temp)::BIGINT AS temp_sum, sum(pressure)::BIGINT AS pressure_sum
FROM s GROUP BY ALL
""".format(live=SCALE_READINGS_LIVE_SQL)
