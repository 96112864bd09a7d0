"""Drawing the documents that resemble a target corpus, by importance resampling of n-gram buckets.

Both corpora are reduced to hashed counts of their runs of one to three words. A
bucket that is more frequent in the target than in the documents gains weight, and
documents are drawn without replacement in proportion to the weight of all their
runs: the highest sums of weight and Gumbel noise win.

Words are cut by an untrained splitter of the tokenizers library, once for each
different string between white space. Its offset pairs give the width of each
word, and from widths and checksums of single words follows the checksum of any
window of words, without touching the text again.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.llm.pieces import ragged
from factorflow.llm.tables import read_documents, stored, text_blocks
from factorflow.session import ship_package

#: Digits, lower-case letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LONGEST_RUN = 3
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
SPACE = zlib.crc32(b" ")

#: Different strings that a task remembers before it starts anew.
REMEMBERED = 600_000


class _Numbered(dict):
    """Numbers strings from 0 as they are looked up, and lists those not seen before."""

    def __init__(self):
        self.new: list[bytes] = []

    def __missing__(self, string: bytes) -> int:
        self.new.append(string)
        self[string] = number = len(self)
        return number


class RunHasher:
    """Checksums of all runs of words in blocks of texts."""

    def __init__(self):
        from tokenizers import Regex
        from tokenizers.pre_tokenizers import Split

        self.splitter = Split(Regex(WORD), "removed", invert=True)
        self._forget()

    def _forget(self) -> None:
        self.known = _Numbered()
        self.sizes = np.zeros(0, np.int64)  # words in each known string
        self.words = np.zeros((0, 3), np.int64)  # of each word: checksum, checksum after a space, row of the shift table
        self.rows: dict[int, int] = {}
        self.shifts = np.zeros(0, np.int64)

    def _shift_row(self, width: int) -> int:
        """Row of the table that moves a checksum past ``width`` more bytes.

        That move is linear in the bits of the checksum, so a table for each of its four bytes holds it.
        """
        if width not in self.rows:
            blank = bytes(width)
            still = zlib.crc32(blank, 0)
            table = np.zeros((4, 256), np.int64)
            for bit in range(32):
                table[bit // 8, np.arange(256) >> bit % 8 & 1 == 1] ^= zlib.crc32(blank, 1 << bit) ^ still
            self.rows[width] = len(self.rows)
            self.shifts = np.concatenate((self.shifts, table.ravel()))
        return self.rows[width]

    def _past(self, crc: np.ndarray, row: np.ndarray) -> np.ndarray:
        at = row << 10
        return (self.shifts[at + (crc & 255)] ^ self.shifts[at + 256 + (crc >> 8 & 255)]
                ^ self.shifts[at + 512 + (crc >> 16 & 255)] ^ self.shifts[at + 768 + (crc >> 24)])

    def _learn(self, strings: list[bytes]) -> None:
        """Cuts new strings into words, all at once: none of them holds the line break that joins them."""
        text = b"\n".join(strings).decode("utf-8", "replace")
        found = self.splitter.pre_tokenize_str(text)
        begin, end = np.array([pair for _, pair in found], np.int64).reshape(-1, 2).T
        code = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        upto = np.concatenate(([0], np.cumsum(1 + (code >= 0x80) + (code >= 0x800) + (code >= 0x10000))))
        widths, kinds = np.unique(upto[end] - upto[begin], return_inverse=True)
        rows = np.array([self._shift_row(w + 1) for w in widths.tolist()], np.int64)[kinds]
        words = [word.encode() for word, _ in found]
        alone, spaced = np.array([zlib.crc32(w) for w in words], np.int64), np.array([zlib.crc32(w, SPACE) for w in words], np.int64)
        sizes = np.bincount(np.searchsorted(np.flatnonzero(code == 10), begin), minlength=len(strings))
        self.words = np.concatenate((self.words, np.stack((alone, spaced, rows), axis=1)))
        self.sizes = np.concatenate((self.sizes, sizes))

    def runs(self, texts: list[bytes]) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Words in each text, and for each length of run the texts and checksums of all runs."""
        if len(self.known) > REMEMBERED:
            self._forget()
        strings = [t.lower().split() for t in texts]
        count = [len(s) for s in strings]
        index = np.fromiter(map(self.known.__getitem__, chain.from_iterable(strings)), np.int64, sum(count))
        if self.known.new:
            self._learn(self.known.new)
            self.known.new = []
        owner = np.repeat(np.repeat(np.arange(len(texts)), count), self.sizes[index])
        crc, spaced, row = ragged(self.words, self.sizes, index).T
        out = [(owner, crc)]
        for length in range(1, LONGEST_RUN):
            crc = self._past(crc[:-1], row[length:]) ^ spaced[length:]
            inside = owner[length:] == owner[:len(crc)]
            out.append((owner[:len(crc)][inside], crc[inside]))
        return np.bincount(owner, minlength=len(texts)), out


def _texts(block: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in block.column("text").to_pylist()]


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """``bucket`` and ``n``: how many runs of one to three words in the ``text`` column fall in each bucket."""
    ship_package(texts.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, total = RunHasher(), np.zeros(buckets, np.int64)
        for block in text_blocks(batches):
            for _, crc in hasher.runs(_texts(block))[1]:
                total += np.bincount(crc % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(work, "bucket bigint, n bigint")
    return counted.groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of how much more frequent it is in the target, rounded down.

    Every bucket counts once more than it occurs, in both corpora.
    """
    counts = np.zeros((2, buckets))
    for i, texts in enumerate((docs, target)):
        for bucket, n in bucket_counts(texts, buckets).collect():  # at most one row for each bucket
            counts[i, bucket] = n
    raw, wanted = counts.tolist()
    all_raw, all_wanted = sum(raw) + buckets, sum(wanted) + buckets
    return np.array([math.floor(1000 * math.log((t + 1) * all_raw / ((s + 1) * all_wanted))) for s, t in zip(raw, wanted, strict=True)], np.int64)


def gumbel_noise(doc_id: object, seed: int) -> int:
    """A thousandfold Gumbel number, rounded down, that depends on the id and the seed only."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def weigh_documents(docs: DataFrame, gains: np.ndarray, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row."""
    ship_package(docs.sparkSession)
    names = ["doc_id", "n_words", "n_features", "weight", "score"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = RunHasher()
        for block in text_blocks(batches):
            n = block.num_rows
            words, runs = hasher.runs(_texts(block))
            features = sum(np.bincount(of, minlength=n) for of, _ in runs)
            weight = sum(np.bincount(of, gains[crc % len(gains)], n) for of, crc in runs).astype(np.int64)
            ids = block.column("doc_id")
            score = weight + np.array([gumbel_noise(i, seed) for i in ids.to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, (words, features, weight, score))], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        work, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint, score bigint")


def ranked(rows: DataFrame, order: list) -> DataFrame:
    """Adds ``rank`` from 1 in the given order over all rows; ranges of rows are sorted apart."""
    spark = rows.sparkSession
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "in_order")
    part = F.shiftright("place", 33)
    starts, before = [], 0
    for p, n in sorted(placed.groupBy(part).count().collect()):  # one row for each range
        starts.append((p, before))
        before += n
    starts = F.broadcast(spark.createDataFrame(starts, "part bigint, before bigint"))
    inside = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn("part", part).join(starts, "part").withColumn("rank", F.col("before") + inside + 1).drop("part", "before", "place")


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draws ``percent`` of the documents with at least ``least_words`` words, those that resemble the target texts.

    Columns of the result, one row for every row of ``docs``: ``doc_id``, ``n_words``,
    ``n_features`` (runs of one to three words), ``weight``, ``score`` and ``rank`` (from 1 by
    falling score, then by id; null if not drawn).

    Only A-Z are lower-cased. Null, empty and wordless texts have no runs, weight 0 and
    are never drawn when ``least_words`` is above 0. Very long texts count whole. Repeated
    rows are weighed and drawn one by one; a null id has noise of its own and comes
    first among equal scores. With an empty target, rare runs gain; an empty table gives an empty result.
    """
    weighed = stored(weigh_documents(docs, bucket_gains(docs, target), seed).withColumn("row", F.monotonically_increasing_id()), "weighed")
    eligible = weighed.filter(F.col("n_words") >= least_words)
    drawn = percent * eligible.count() // 100
    ranks = ranked(eligible.select("row", "score", "doc_id"), [F.desc("score"), F.asc("doc_id"), F.asc("row")]).filter(F.col("rank") <= drawn)
    return weighed.join(ranks.select("row", "rank"), "row", "left").drop("row")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight and rank of every document when a twentieth is drawn to resemble the benchmark texts."""
    target = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return resample(read_documents(spark, tables_dir), target).select("doc_id", "n_features", "weight", "score", "rank")
