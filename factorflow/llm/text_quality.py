"""Text quality by a factorisation machine over hashed words and structure statistics.

Each feature has a weight and a short vector; a pair of features adds the product
of their vectors' dot product and their values. The sum over all pairs equals
half of (the square of the summed vectors minus the summed squares), so a text
is scored in time linear in its different words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from factorflow.llm.pieces import LETTER, NUMBER, OTHER, Pieces
from factorflow.llm.tables import free_name, read_documents, text_blocks
from factorflow.session import ship_package

WORD_BITS = 14
STATISTICS = ("length", "letters", "digits", "symbols", "upper_case", "word_length", "repeated_words", "line_length", "repeated_symbols")
FEATURES = (1 << WORD_BITS) + len(STATISTICS)
RANK = 8
THRESHOLD = 0.5

#: The model is fitted on at most so many labelled texts, drawn by a hash of their ids.
SAMPLE_TEXTS = 8000
EPOCHS = 12


@dataclass
class Sparse:
    """Rows of features: ``row``, ``feature`` and ``value`` run in parallel."""

    n: int
    row: np.ndarray
    feature: np.ndarray
    value: np.ndarray


def features(texts: list[str]) -> Sparse:
    """The features of each text: shares of its hashed words, and bounded structure statistics."""
    p, n = Pieces(texts, spaced=False), len(texts)
    bucket = (p.keys() >> np.uint64(64 - WORD_BITS)).astype(np.int64)
    owner = np.repeat(np.arange(n), np.diff(p.bounds))
    pair, count = np.unique((owner << WORD_BITS) + bucket, return_counts=True)
    row, words = pair >> WORD_BITS, np.diff(p.bounds)
    value = np.sqrt(count / np.maximum(1, words)[row])
    per_text = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[p.offsets])
    size = np.diff(p.offsets)
    share = lambda flags: per_text(flags) / np.maximum(1, size)
    upper = (p.code >= 65) & (p.code <= 90)
    again = np.zeros(len(p.code), bool)
    again[1:] = (p.code[1:] == p.code[:-1]) & (p.kind[1:] == OTHER)
    lines = per_text(p.code == 10) + 1
    statistics = np.stack([
        np.log1p(size) / 12, share(p.kind == LETTER), share(p.kind == NUMBER), share(p.kind == OTHER), share(upper),
        np.minimum(1, size / np.maximum(1, words) / 20), 1 - np.bincount(row, minlength=n) / np.maximum(1, words),
        np.log1p(size / lines) / 12, share(again)], axis=1)
    known = statistics.shape[1]
    return Sparse(n, np.concatenate((row, np.repeat(np.arange(n), known))),
                  np.concatenate((pair & ((1 << WORD_BITS) - 1), np.tile((1 << WORD_BITS) + np.arange(known), n))),
                  np.concatenate((value, statistics.ravel())))


@dataclass
class Model:
    bias: float
    weight: np.ndarray
    factors: np.ndarray

    def raw(self, x: Sparse) -> tuple[np.ndarray, np.ndarray]:
        """The log-odds of each row, and its summed vectors."""
        add = lambda values: np.bincount(x.row, values, minlength=x.n)
        v = self.factors[x.feature] * x.value[:, None]
        summed = np.stack([add(v[:, k]) for k in range(v.shape[1])], axis=1)
        pairs = ((summed ** 2).sum(axis=1) - add((v ** 2).sum(axis=1))) / 2
        return self.bias + add(self.weight[x.feature] * x.value) + pairs, summed

    def score(self, x: Sparse) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.raw(x)[0], -30, 30)))


def fit(texts: Sequence[Sparse], labels: np.ndarray, seed: int = 7) -> Model:
    """Fits by AdaGrad on the log loss, one batch of texts at a time. Without texts every score is a half."""
    rng = np.random.default_rng(seed)
    model = Model(0.0, np.zeros(FEATURES), rng.normal(0, 0.05, (FEATURES, RANK)))
    if not len(labels):
        return model
    share = np.clip(labels.mean(), 0.01, 0.99)
    model.bias = float(np.log(share / (1 - share)))
    seen_w, seen_v, begin = np.full(FEATURES, 1e-6), np.full((FEATURES, RANK), 1e-6), np.cumsum([0, *(t.n for t in texts)])
    for _ in range(EPOCHS):
        for i in rng.permutation(len(texts)).tolist():
            x, y = texts[i], labels[begin[i]:begin[i + 1]]
            raw, summed = model.raw(x)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y)[x.row] * x.value / x.n
            used, at = np.unique(x.feature, return_inverse=True)
            add = lambda values, at=at, size=len(used): np.bincount(at, values, minlength=size)
            g = add(error) + 1e-5 * model.weight[used]
            own = model.factors[x.feature] * x.value[:, None]
            gv = np.stack([add(error * (summed[x.row, k] - own[:, k])) for k in range(RANK)], axis=1) + 1e-5 * model.factors[used]
            seen_w[used] += g ** 2
            seen_v[used] += gv ** 2
            model.weight[used] -= 0.3 * g / np.sqrt(seen_w[used])
            model.factors[used] -= 0.05 * gv / np.sqrt(seen_v[used])
            model.bias -= 0.05 * float((1 / (1 + np.exp(-np.clip(raw, -30, 30))) - y).mean())
    return model


class Batches(Sequence):
    """The features of a table's rows, kept as small numbers and widened one batch at a time."""

    def __init__(self, rows: pa.Table, size: int = 64):
        """rows: lists ``feature`` and ``value`` for each text."""
        self.rows, self.size = rows, size

    def __len__(self) -> int:
        return -(-self.rows.num_rows // self.size)

    def __getitem__(self, i: int) -> Sparse:
        if not 0 <= i < len(self):
            raise IndexError(i)
        part = self.rows.slice(i * self.size, self.size)
        sizes = np.array(pa.compute.list_value_length(part.column("feature")))
        flat = lambda c: pa.compute.list_flatten(part.column(c)).to_numpy()
        return Sparse(part.num_rows, np.repeat(np.arange(part.num_rows), sizes), flat("feature").astype(np.int64), flat("value").astype(float))


def held_out(doc_id: Column) -> Column:
    """A third of all ids, which no model learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Model:
    """A model of ``label`` from a bounded sample of the labelled documents that are not held out."""
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    sample = known.select(F.col("doc_id").alias("labelled"), F.col(label).cast("int").alias("label")).orderBy(F.xxhash64("labelled"), "labelled").limit(SAMPLE_TEXTS)
    ship_package(docs.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            x = features([t or "" for t in block.column("text").to_pylist()])
            order = np.argsort(x.row, kind="stable")
            cuts = np.concatenate(([0], np.cumsum(np.bincount(x.row, minlength=x.n)))).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(v[order])) for v in (x.feature.astype(np.int16), x.value.astype(np.float32))]
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), block.column("label"), *lists], ["doc_id", "label", "feature", "value"])

    # The sample has at most SAMPLE_TEXTS rows of two numbers.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled"))
    rows = texts.select("doc_id", "label", "text").mapInArrow(
        work, "doc_id bigint, label int, feature array<smallint>, value array<float>").toArrow().sort_by("doc_id")
    return fit(Batches(rows), rows.column("label").to_numpy())


def score(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """The documents with a column of scores from 0 to 1; null texts are scored as empty ones."""
    ship_package(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            found = held.value.score(features([t or "" for t in block.column("text").to_pylist()]))
            yield pa.RecordBatch.from_arrays([*block.columns, pa.array(found)], names=[*block.schema.names, name])

    return docs.mapInArrow(work, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def classify(docs: DataFrame, model: Model) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``score``, ``predicted`` (1 from a score of a half on)."""
    scored = score(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, model: Model) -> DataFrame:
    """The documents that the model does not reject, with all their columns."""
    name = free_name(docs, "quality_score")
    return score(docs, model, name).filter(F.col(name) >= THRESHOLD).drop(name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones that are not held out."""
    docs = read_documents(spark, tables_dir)
    return classify(docs, train(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
