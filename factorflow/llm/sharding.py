"""Sharding by a k-d tree over document metadata, balanced by bytes.

A node that holds several shards is split along its widest dimension at the
weighted median, so that each side holds the bytes of its shards. The median is
found by narrowing histograms over all rows, never by sorting a node. Rows that
tie on the median value are split by their id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorflow.llm.tables import read_documents, stored, text_or_empty

#: Bins of one narrowing step.
BINS = 4096

#: Nodes are listed on the driver and broadcast, so their number is bounded.
MAX_SHARDS = 4096

#: Rows in one block when rows of a shard are numbered.
SLOT_ROWS = 20_000


def _nodes(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return F.broadcast(spark.createDataFrame([tuple(r.values()) for r in rows], schema))


def _cut(rows: DataFrame, aims: dict[int, tuple[int, int, int]]) -> dict[int, tuple[int, int]]:
    """Per node, the value at which the running weight reaches the aim, and the weight below that value.

    rows: ``node``, ``value``, ``weight``. aims: node -> (smallest value, largest value, weight to reach).
    """
    spark, found = rows.sparkSession, {}
    open_nodes = {n: (lo, hi, aim, 0) for n, (lo, hi, aim) in aims.items()}
    while open_nodes:
        for n in [n for n, (lo, hi, _, _) in open_nodes.items() if lo == hi]:
            lo, _, _, below = open_nodes.pop(n)
            found[n] = (lo, below)
        if not open_nodes:
            break
        state = _nodes(spark, [{"n": n, "lo": lo, "width": (hi - lo) // BINS + 1, "hi": hi, "aim": aim, "below": below}
                               for n, (lo, hi, aim, below) in open_nodes.items()],
                       "node int, lo bigint, width bigint, hi bigint, aim bigint, below bigint")
        binned = rows.join(state, "node").filter("value BETWEEN lo AND hi").groupBy(
            "node", F.expr("(value - lo) DIV width").alias("bin")).agg(
            F.sum("weight").alias("weight"), F.first("lo").alias("lo"), F.first("hi").alias("hi"), F.first("width").alias("width"),
            F.first("aim").alias("aim"), F.first("below").alias("below"))
        # At most BINS rows for each node.
        running = binned.withColumn("upto", F.col("below") + F.sum("weight").over(Window.partitionBy("node").orderBy("bin")))
        reached = running.filter("upto >= aim").groupBy("node").agg(F.min_by(F.struct("bin", "lo", "hi", "width", "aim", "upto", "weight"), "bin").alias("r"))
        for n, r in reached.collect():
            lo = r.lo + r.bin * r.width
            open_nodes[n] = (lo, min(r.hi, lo + r.width - 1), r.aim, r.upto - r.weight)
    return found


def assign_shards(rows: DataFrame, shards: int, dimensions: list[str]) -> DataFrame:
    """Adds ``shard`` (0 to ``shards`` - 1) to rows with ``id``, ``weight`` and whole-number dimensions.

    The bytes of two shards differ by little more than the largest row. Nulls in
    a dimension or an id count as the smallest value there.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"shards must lie between 1 and {MAX_SHARDS}")
    spark = rows.sparkSession
    least = F.lit(-(1 << 40)).cast("long")
    clean = [F.coalesce(F.col(d).cast("long"), least).alias(f"d{i}") for i, d in enumerate(dimensions)]
    placed = rows.select("*", F.coalesce("id", least).alias("tie"), *clean, F.lit(0).alias("node"))
    holds, spans = {0: (0, shards)}, None
    while any(n > 1 for _, n in holds.values()):
        stats = placed.groupBy("node").agg(F.sum("weight").alias("weight"), F.min("tie").alias("t0"), F.max("tie").alias("t1"),
                                           *[f(f"d{i}").alias(f"{k}{i}") for i in range(len(clean)) for k, f in (("lo", F.min), ("hi", F.max))]).collect()
        if not stats:
            break
        extent = lambda s, i: s[f"hi{i}"] - s[f"lo{i}"]
        spans = spans or [max(1, extent(stats[0], i)) for i in range(len(clean))]
        split = [s for s in stats if holds[s.node][1] > 1]
        widest = {s.node: max(range(len(clean)), key=lambda i, s=s: extent(s, i) / spans[i]) for s in split}
        aim = {s.node: s.weight * (holds[s.node][1] // 2) // holds[s.node][1] for s in split}
        axis = F.create_map(*[F.lit(x) for pair in widest.items() for x in pair])[F.col("node")]
        along = placed.withColumn("value", F.array(*[f"d{i}" for i in range(len(clean))])[axis])
        at = _cut(along, {s.node: (s[f"lo{widest[s.node]}"], s[f"hi{widest[s.node]}"], max(1, aim[s.node])) for s in split})
        ties = along.join(_nodes(spark, [{"n": n, "v": v} for n, (v, _) in at.items()], "node int, at bigint"), "node").filter("value = at")
        tied = _cut(ties.select("node", F.col("tie").alias("value"), "weight"),
                    {s.node: (s.t0, s.t1, max(1, aim[s.node] - at[s.node][1])) for s in split})
        cuts = _nodes(spark, [{"n": n, "at": at[n][0], "tie_at": tied[n][0], "first": holds[n][0], "left": holds[n][1] // 2} for n in at],
                      "node int, at bigint, tie_at bigint, first int, `left` int")
        right = (F.col("value") > F.col("at")) | ((F.col("value") == F.col("at")) & (F.col("tie") > F.col("tie_at")))
        # Nodes are named by their first shard.
        placed = stored(along.join(cuts, "node", "left").withColumn("node", F.when(right, F.col("first") + F.col("left")).otherwise(F.col("node")))
                        .select(*placed.columns), "kd_nodes")
        holds = {k: v for n, (first, count) in holds.items()
                 for k, v in (((first, (first, count // 2)), (first + count // 2, (first + count // 2, count - count // 2))) if n in at else ((n, (first, 1)),))}
    return placed.select(*rows.columns, F.col("node").alias("shard"))


def number_rows(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds ``slot``, gapless from 0 within each group, without sorting a whole group in one task."""
    blocks = max(1, rows.count() // SLOT_ROWS)
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = F.sum("n").over(Window.partitionBy(group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    starts = dealt.groupBy(group, "block").agg(F.count(F.lit(1)).alias("n")).select(group, "block", F.coalesce(before, F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy(group, "block").orderBy(*order))
    return dealt.withColumn("inside", inside).join(starts, [group, "block"]).withColumn(
        "slot", F.col("before") + F.col("inside") - 1).drop("block", "inside", "before")


def text_size(text: Column) -> Column:
    return F.octet_length(text).cast("long") + 1


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document with its shard, split by text size and text checksum into shards of nearly equal bytes.

    Columns: ``doc_id``, ``size`` (bytes of the text plus one), ``text_crc32``,
    ``law`` (``bytes``: shard sizes are balanced), ``shard``, ``slot`` (place in the
    shard) and ``grown_shard`` (null: a balanced split moves rows freely when the
    number of shards changes).

    Null and empty texts have size 1. Equal texts share all dimensions, so they
    stay together but where a median falls among them. Repeated rows are all
    placed. An empty table gives an empty result.
    """
    text = text_or_empty()
    rows = stored(docs.select(F.col("doc_id").alias("id"), text_size(text).alias("weight"), F.crc32(text.cast("binary")).alias("crc")), "document_sizes")
    placed = number_rows(assign_shards(rows, shards, ["weight", "crc"]), "shard", ["id", "crc"])
    return placed.select(F.col("id").alias("doc_id"), F.col("weight").alias("size"), F.col("crc").alias("text_crc32"), F.lit("bytes").alias("law"),
                         "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes over all documents."""
    return shard_documents(read_documents(spark, tables_dir))
