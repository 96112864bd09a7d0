"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction, and takes the vectors within a fixed angle of it. Vectors that
are close to each other have many filters in common, others hardly any. The directions are
the sums of one short code word for each section of the vector, after a random rotation.
This structure lets a vector list all filters that take it without trying every one.
Vectors that share a filter are compared by their exact cosine.

Equal vectors are compared once. A pair that shares several filters counts in the
first one only. A crowded filter is split into blocks that meet two at a time, and
leaves behind one row per vector (how many it is linked to, and one that it is
connected to), never a row per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.llm.components import connected_components
from factorflow.llm.tables import stored
from factorflow.session import ship_package

LEAST_COSINE = 0.9
SEED = 42

#: Filters of an average vector under one rotation.
FILTERS = 8
#: Vectors that an average filter holds by chance.
CROWD = 0.1
#: Code words for a section. More filters than their products make need more sections.
WORDS = 8192

#: Vectors in a block of a crowded filter, and rows that one task compares.
BLOCK, TASK_ROWS = 1024, 20_000


def rotations(vectors: int) -> int:
    """Independent rotations and codes: more vectors need narrower filters, of which a close pair shares fewer."""
    return max(12, math.ceil(4 * math.log10(max(vectors, 1))) - 4)


def _cross(sizes: np.ndarray, begins: np.ndarray, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs every entry of ``of`` with all members of its list; lists lie one after the other."""
    taken = sizes[of]
    entry = np.repeat(np.arange(len(of)), taken)
    return entry, begins[of][entry] + np.arange(len(entry)) - np.repeat(np.cumsum(taken) - taken, taken)


class ProductCode:
    """One rotation and its filters, whose number grows with that of the vectors."""

    def __init__(self, width: int, vectors: int, seed: int):
        wanted = max(16.0, vectors * FILTERS / CROWD)
        self.sections = max(2, int(np.ceil(np.log(wanted) / np.log(WORDS))))
        self.words = int(np.ceil(wanted ** (1 / self.sections)))
        self.section = -(-width // self.sections)
        draw = np.random.default_rng(seed)
        size = self.section * self.sections
        self.turn = np.linalg.qr(draw.standard_normal((size, size)))[0][:width]
        code = draw.standard_normal((self.sections, self.words, self.section))
        self.code = code / np.linalg.norm(code, axis=2, keepdims=True)
        tried = draw.standard_normal((256, width))
        parts = self._parts(tried / np.linalg.norm(tried, axis=1, keepdims=True))
        # The height at which an average vector has the wanted number of filters, from above: low heights list very many.
        self.least = parts.max(axis=2).sum(axis=0).max()
        while len(self._above(parts, self.least)[0]) < FILTERS * len(tried):
            self.least -= 0.01

    def _parts(self, units: np.ndarray) -> np.ndarray:
        turned = (units @ self.turn).reshape(len(units), self.sections, self.section)
        return np.stack([turned[:, s] @ self.code[s].T for s in range(self.sections)])

    def _above(self, parts: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
        best = parts.max(axis=2)
        total = best.sum(axis=0)
        least = np.minimum(least, total - 1e-9)  # every vector has at least its nearest filter
        of, height, number = np.arange(parts.shape[1]), np.zeros(parts.shape[1]), np.zeros(parts.shape[1], np.int64)
        ahead = total
        for part, top in zip(parts, best, strict=True):
            ahead = ahead - top
            vector, word = np.nonzero(part >= (least - total + top)[:, None])
            sizes = np.bincount(vector, minlength=len(top))
            entry, member = _cross(sizes, np.cumsum(sizes) - sizes, of)
            sums = height[entry] + part[vector, word][member]
            high = sums + ahead[of[entry]] >= least[of[entry]] - 1e-12
            entry = entry[high]
            of, height, number = of[entry], sums[high], number[entry] * self.words + word[member[high]]
        return of, number

    def filters(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a vector's index and the number of a filter that takes it."""
        return self._above(self._parts(units), self.least)


def _units(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors of length one; shorter ones end in zeros."""
    sizes, values = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy().astype(float)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < sizes[:, None]] = values
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _filters_of(vectors: DataFrame, width: int, count: int) -> DataFrame:
    """``row`` and ``filter`` for every filter that takes a vector."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = None
        for batch in batches:
            codes = codes or [ProductCode(width, count, SEED + r) for r in range(rotations(count))]
            for begin in range(0, batch.num_rows, 256):
                part = batch.slice(begin, 256)
                units, rows = _units(part.column("embedding"), width), part.column("row").to_numpy()
                found = [code.filters(units) for code in codes]
                of = np.concatenate([i for i, _ in found])
                number = np.concatenate([n * len(codes) + r for r, (_, n) in enumerate(found)])
                yield pa.RecordBatch.from_arrays([pa.array(rows[of]), pa.array(number)], ["row", "filter"])

    return vectors.select("row", "embedding").mapInArrow(work, "row bigint, filter bigint")


def _share_earlier(filters: list[np.ndarray], now: int) -> np.ndarray:
    """For each two vectors, whether they also share a filter with a smaller number."""
    earlier = [f[f < now] for f in filters]
    of = np.repeat(np.arange(len(filters)), [len(f) for f in earlier])
    _, column, uses = np.unique(np.concatenate(earlier), return_inverse=True, return_counts=True)
    of, column = of[uses[column] > 1], np.unique(column[uses[column] > 1], return_inverse=True)[1]
    shared = np.zeros((len(filters),) * 2, bool)
    for begin in range(0, int(column.max(initial=-1)) + 1, BLOCK):
        inside = (column >= begin) & (column < begin + BLOCK)
        has = np.zeros((len(filters), BLOCK), np.float32)
        has[of[inside], column[inside] - begin] = 1
        shared |= has @ has.T > 0
    return shared


def _first_connected(linked: np.ndarray) -> np.ndarray:
    """For each member, the first one that it can reach."""
    label = np.arange(len(linked))
    while True:
        near = np.minimum(np.where(linked, label, len(linked)).min(axis=1), label)
        near = near[near]
        if (near == label).all():
            return label
        label = near


def _compare(width: int, least_cosine: float):
    def work(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("filter", "ascending"), ("low", "ascending"), ("high", "ascending")]).combine_chunks()
        number, low, high, block, row, copies = (table.column(c).to_numpy() for c in ("filter", "low", "high", "block", "row", "copies"))
        units, filters = _units(table.column("embedding").chunk(0), width), table.column("filters").chunk(0)
        starts = np.flatnonzero(np.concatenate(([True], (np.diff(number) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0))))
        ends = np.append(starts[1:], len(row))
        cosine = np.einsum("ij,ij->i", units[starts], units[np.minimum(starts + 1, len(row) - 1)])
        # Most filters hold two vectors by chance.
        open_groups = (ends - starts > 2) | ((ends - starts == 2) & (cosine >= least_cosine - 1e-9))
        out = [(np.zeros(0, np.int64),) * 3]
        for i, j in zip(starts[open_groups].tolist(), ends[open_groups].tolist(), strict=True):
            linked = units[i:j] @ units[i:j].T >= least_cosine
            np.fill_diagonal(linked, False)
            if low[i] != high[i]:
                linked &= block[i:j, None] != block[i:j]
            some = np.flatnonzero(linked.any(axis=1))
            if len(some):
                linked = linked[np.ix_(some, some)]
                fresh = linked & ~_share_earlier([np.array(filters[i + k].as_py()) for k in some.tolist()], number[i])
                out.append((row[i + some], (fresh @ copies[i + some].astype(float)).astype(np.int64), row[i + some][_first_connected(linked)]))
        return pa.table(dict(zip(("row", "n", "first"), map(np.concatenate, zip(*out)))))

    return work


def _links(classes: DataFrame, width: int, count: int, least_cosine: float) -> DataFrame:
    """``row``, ``n`` (vectors linked in one filter) and ``first`` (a row connected there)."""
    entries = stored(_filters_of(classes, width, count), "cap_filters")
    shared = entries.groupBy("filter").count().filter("count > 1").select("filter", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    meeting = stored(entries.join(shared, "filter"), "shared_filters")
    # A vector has a bounded list of filters.
    lists = meeting.groupBy("row").agg(F.collect_list("filter").alias("filters"))
    members = stored(classes.select("row", "copies", "embedding").join(lists, "row"), "filter_members")
    block = F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")
    placed = meeting.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "row", "filter", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    tasks = max(1, placed.count() // TASK_ROWS)
    return placed.join(members, "row").groupBy(F.pmod(F.xxhash64("filter", "low", "high"), F.lit(tasks)).alias("task")).applyInArrow(
        _compare(width, least_cosine), "row bigint, n bigint, first bigint")


def link_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``id``, ``n_links``, ``component_id`` and ``kept`` for every row with an ``id`` and an ``embedding`` (an array of numbers).

    ``n_links`` counts the other vectors whose cosine in double precision is at least
    ``least_cosine``. ``component_id`` is the smallest id that can be reached over links, the row's own
    included, and ``kept`` marks the row that has it. The search may miss a link near the
    threshold (fewer than one in a hundred at a cosine of 0.9), and never reports one below it.

    Equal vectors are linked, under one id too. Vectors that are null, empty or zero, or hold null or
    non-finite numbers, have no links. A shorter vector counts as if it ended in zeros. Null
    ids are never a ``component_id`` unless the component has no other. An empty table gives an empty
    result; other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    usable = F.expr("coalesce(size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
                    " AND exists(embedding, x -> x <> 0), false)")
    rows = vectors.select("id", F.when(usable, F.col("embedding")).alias("embedding"))
    classes = stored(rows.filter("embedding IS NOT NULL").groupBy("embedding").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
                     .withColumn("row", F.monotonically_increasing_id()), "vector_classes")
    count, width = classes.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    links = stored(_links(classes, width, count, least_cosine), "vector_links")
    reached = connected_components(links.select(F.col("row").alias("a"), F.col("first").alias("b"))).withColumnRenamed("node", "row")
    linked = links.groupBy("row").agg(F.sum("n").alias("n"))
    grouped = stored(classes.join(linked, "row", "left").join(reached, "row", "left").select(
        "embedding", "first_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "row").alias("component")), "linked_classes")
    names = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    result = rows.join(grouped.join(names, "component").drop("component", "first_id"), "embedding", "left")
    component = F.when(F.col("n_links").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return result.select("id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
                         F.col("id").eqNullSafe(component).alias("kept"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings with a cosine of 0.9 or more, whatever their labels."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), "embedding")
    return link_vectors(vectors).withColumnRenamed("id", "vec_id")
