"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments. If two codes differ in fewer than
``segments * (r + 1)`` bits, some segment differs in at most r bits (pigeonhole). So
each search looks up segments at radius 0, 1, 2 and so on, verifies what it
finds by full distance, and stops once its k-th distance is below that bound:
nothing unseen can then be as near.

All codes are indexed, in blocks, and blocks of queries meet blocks of the index.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.llm.tables import stored
from factorflow.session import ship_package

SEGMENT_BITS = 16
INDEX_ROWS, QUERY_ROWS = 65_536, 512
NEIGHBOURS = 10
#: Every so many ids ask for their neighbours.
QUERY_STEP = 20


def codes_of(vectors: list, width: int = 0) -> np.ndarray:
    """A row of 16-bit segments for each vector, with a bit for each component above zero.

    All rows have as many segments as ``width`` components need, or the longest vector.
    """
    width = max(width, *map(len, vectors), 0)
    bits = np.zeros((len(vectors), -(-width // SEGMENT_BITS) * SEGMENT_BITS), np.uint8)
    for i, v in enumerate(vectors):
        bits[i, :len(v)] = np.array([x or 0 for x in v], float) > 0
    return np.ascontiguousarray(np.packbits(bits, axis=1)).view("<u2")


class SegmentIndex:
    """Codes by the value of each segment."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.codes = ids, codes
        self.order = [np.argsort(c, kind="stable") for c in codes.T]
        self.begins = [np.searchsorted(c[o], np.arange((1 << SEGMENT_BITS) + 1)) for c, o in zip(codes.T, self.order, strict=True)]
        self.seen = np.zeros(len(ids), bool)

    def search(self, code: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the k nearest codes, by distance and then id, without the query's own id."""
        found, distance = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            near = code[:, None] ^ flips(radius)
            fresh = []
            for order, begins, values in zip(self.order, self.begins, near, strict=True):
                begin, count = begins[values], begins[values + 1] - begins[values]
                fresh.append(order[np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())])
            new = np.unique(np.concatenate(fresh))
            new = new[~self.seen[new]]
            self.seen[new] = True
            found = np.concatenate((found, new))
            distance = np.concatenate((distance, np.bitwise_count(self.codes[new] ^ code).sum(axis=1, dtype=np.int64)))
            others = distance[self.ids[found] != own]
            if len(others) >= k and np.partition(others, k - 1)[k - 1] < len(code) * (radius + 1) or len(found) == len(self.ids):
                break
        self.seen[found] = False
        kept = self.ids[found] != own
        ids, distance = self.ids[found[kept]], distance[kept]
        best = np.lexsort((ids, distance))[:k]
        return ids[best], distance[best]


_FLIPS: dict[int, np.ndarray] = {}


def flips(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    if radius not in _FLIPS:
        _FLIPS[radius] = np.array([sum(1 << b for b in chosen) for chosen in combinations(range(SEGMENT_BITS), radius)], np.int64)
    return _FLIPS[radius]


def _packed_block(table: pa.Table, block: int, width: int) -> pa.Table:
    """One row with the packed ids and codes of a block."""
    codes = codes_of(table.column("embedding").to_pylist(), width)
    return pa.table({"block": pa.array([block], pa.int32()), "ids": pa.array([table.column("id").to_numpy().tobytes()], pa.binary()),
                     "codes": pa.array([codes.tobytes()], pa.binary())})


def _blocks(vectors: DataFrame, size: int, width: int) -> DataFrame:
    count = max(1, -(-vectors.count() // size))
    return vectors.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("block")).applyInArrow(
        lambda key, table: _packed_block(table, key[0].as_py(), width), "block int, ids binary, codes binary")


def nearest_codes(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest vectors of each query by Hamming distance of their signs.

    vectors, queries: ``id`` and ``embedding`` (an array of numbers). Columns of the
    result: ``id``, ``rank`` from 1, ``neighbour_id``, ``distance``. Equal distances rank by
    id, and a vector is not its own neighbour. Rows with a null or empty
    vector or a null id are left out, null components count as zero, and rows
    that repeat an id count once. A shorter vector counts as if it ended in zeros. With fewer vectors than k, all are returned.
    """
    ship_package(vectors.sparkSession)
    usable = lambda df: df.filter("id IS NOT NULL AND size(embedding) > 0").select(F.col("id").cast("long").alias("id"), "embedding").dropDuplicates(["id"])
    width = max(df.agg(F.max(F.size("embedding"))).first()[0] or 0 for df in (vectors, queries))
    index = stored(_blocks(usable(vectors), INDEX_ROWS, width), "code_blocks")
    asked = stored(_blocks(usable(queries), QUERY_ROWS, width), "query_blocks")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, searcher = None, None
        for batch in batches:
            for row in batch.to_pylist():
                ids, wanted = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["query_ids"], np.int64)
                if last != row["block"]:
                    last, searcher = row["block"], SegmentIndex(ids, np.frombuffer(row["codes"], "<u2").reshape(len(ids), -1).astype(np.int64))
                codes = np.frombuffer(row["query_codes"], "<u2").reshape(len(wanted), -1).astype(np.int64)
                found = [searcher.search(c, k, own) for c, own in zip(codes, wanted.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat(wanted, [len(i) for i, _ in found])), pa.array(np.concatenate([i for i, _ in found])),
                    pa.array(np.concatenate([d for _, d in found]).astype(np.int32))], ["id", "neighbour_id", "distance"])

    # A row is a whole block, so the pairs are few: every query meets every code, block by block.
    pairs = index.crossJoin(asked.select(F.col("ids").alias("query_ids"), F.col("codes").alias("query_codes"))).repartition(
        F.xxhash64("query_ids", "block"))
    near = pairs.mapInArrow(search, "id bigint, neighbour_id bigint, distance int")
    # At most k rows for each query and index block.
    ranked = near.groupBy("id").agg(F.slice(F.array_sort(F.collect_list(F.struct("distance", "neighbour_id"))), 1, k).alias("near"))
    return ranked.select("id", F.posexplode("near").alias("rank", "near")).select(
        "id", (F.col("rank") + 1).alias("rank"), "near.neighbour_id", "near.distance")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every twentieth one, among all embeddings."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), "embedding")
    return nearest_codes(vectors, vectors.filter(F.col("id") % QUERY_STEP == 0))
