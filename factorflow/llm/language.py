"""Language identification by interpolated Kneser-Ney models of characters, one per language.

The models share sorted arrays of hashed character sequences, with one row of
log-probabilities (a column per language) for each. A text goes to the language
with the lowest cross-entropy per character. The models count all of each
labelled text. Temperature and rejection limit are calibrated on all these texts
too: each half of them is graded by models that have counted the other half only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.llm.pieces import LETTER, kinds
from factorflow.llm.text_quality import held_out
from factorflow.llm.tables import read_documents, text_blocks
from factorflow.session import ship_package

ORDER = 4
UNKNOWN = "und"

#: The temperatures to choose from, and the width of the steps in which cross-entropies are counted.
TEMPERATURES = 2.0 ** np.arange(-6, 5)
ENTROPY_STEP = 0.001
#: A task hands on its counts when it holds so many.
TASK_COUNTS = 500_000
#: Share of good calibration texts whose cross-entropy the rejection limit lets pass.
ACCEPTED = 0.995


def symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' lower-case letters with a 0 for each run of anything else, where each text begins, and all places
    but the zeros before a text.

    Each text starts with so many zeros that no sequence reaches into the text before.
    """
    lower = [t.lower() for t in texts]
    blank = ORDER - 1
    code = np.frombuffer("".join(["\n" * blank + t for t in lower]).encode("utf-32-le", "surrogatepass"), np.uint32)
    begins = np.cumsum([0, *(len(t) + blank for t in lower)])
    before = np.zeros(len(code), bool)
    before[(begins[:-1, None] + np.arange(blank)).ravel()] = True
    letter = kinds()[code] == LETTER
    kept = letter | before
    kept[1:] |= letter[:-1]
    return np.where(letter, code, 0).astype(np.uint64)[kept], np.concatenate(([0], np.cumsum(kept)))[begins], np.flatnonzero(~before[kept])


def sequences(symbol: np.ndarray, order: int) -> np.ndarray:
    """A 64-bit key of the ``order`` symbols that end at each place; symbols before the first count as 0."""
    key = np.zeros(len(symbol), np.uint64)
    for back in range(order - 1, -1, -1):
        earlier = np.concatenate((np.zeros(min(back, len(symbol)), np.uint64), symbol[:len(symbol) - back]))
        key = (key + earlier + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Models:
    """For each order from 1: sorted keys and, per language, the log-probability of the last symbol
    and the log-weight that the sequence, as a context, gives to shorter ones."""

    languages: list[str]
    keys: list[np.ndarray] = field(default_factory=list)
    log_p: list[np.ndarray] = field(default_factory=list)
    back_off: list[np.ndarray] = field(default_factory=list)
    unseen: np.ndarray | None = None
    temperature: float = 1.0
    limit: float = np.inf

    def _log_p(self, symbol: np.ndarray, places: np.ndarray, order: int) -> np.ndarray:
        """Log-probabilities at some places, from sequences of at most ``order`` symbols."""
        if not order:
            return np.repeat(self.unseen[None], len(places), axis=0)
        at, found = _find(self.keys[order - 1], sequences(symbol, order)[places])
        out = self.log_p[order - 1][at]
        if not found.all():
            missing = places[~found]
            shorter = self._log_p(symbol, missing, order - 1)
            if order > 1:
                context, known = _find(self.keys[order - 2], sequences(symbol, order - 1)[missing - 1])
                shorter = shorter + np.where(known[:, None], self.back_off[order - 2][context], 0)
            out[~found] = shorter
        return out

    def cross_entropy(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Per text and language, the mean negative log-probability; and each text's number of symbols."""
        symbol, begins, places = symbols(texts)
        size = np.diff(begins) - (ORDER - 1)
        total = np.zeros((len(texts), len(self.languages)))
        if len(places):
            # A text repeats most of its sequences, and others share them: each different one is looked up once.
            index, keys = pd.factorize(sequences(symbol, ORDER)[places])
            at = np.zeros(len(keys), np.int64)
            at[index] = places
            some = size > 0
            total[some] = np.add.reduceat(self._log_p(symbol, at, ORDER)[index], (np.cumsum(size) - size)[some])
        return -total / np.maximum(1, size)[:, None], size

    def identify(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text the index of its language (-1 without letters), the calibrated confidence and whether to reject."""
        entropy, size = self.cross_entropy(texts)
        best = entropy.argmin(axis=1)
        lowest = entropy.min(axis=1, keepdims=True)
        odds = np.exp(-self.temperature * (entropy - lowest) * np.sqrt(np.maximum(1, size))[:, None])
        return np.where(size > 0, best, -1), np.where(size > 0, 1 / odds.sum(axis=1), 0), (size == 0) | (lowest[:, 0] > self.limit)


def count_sequences(texts: list[str]) -> dict[str, int]:
    """How often each sequence of ``ORDER`` symbols occurs, as a string with a zero character for a 0."""
    symbol, _, places = symbols(texts)
    index, keys = pd.factorize(sequences(symbol, ORDER)[places])
    at = np.zeros(len(keys), np.int64)
    at[index] = places
    found = symbol[at[:, None] + np.arange(1 - ORDER, 1)].astype("<u4").tobytes().decode("utf-32-le")
    return dict(zip([found[i:i + ORDER] for i in range(0, len(found), ORDER)], np.bincount(index, minlength=len(keys)).tolist(), strict=True))


def fit(counts: dict[str, dict[str, int]]) -> Models:
    """Interpolated Kneser-Ney models from the sequences counted in each language, not calibrated yet."""
    models = Models(sorted(language for language, counted in counts.items() if counted))
    if not models.languages:
        return models
    streams = []  # per language its different sequences one after another, the last place of each, and their counts
    for language in models.languages:
        symbol = np.frombuffer("".join(counts[language]).encode("utf-32-le"), "<u4").astype(np.uint64)
        streams.append((symbol, np.arange(ORDER - 1, len(symbol), ORDER), np.array(list(counts[language].values()))))
    n_languages = len(models.languages)
    grams = []  # per order: per language the sequences counted there and their counts
    for order in range(1, ORDER + 1):
        counted = []
        for symbol, inside, times in streams:
            here = sequences(symbol, order)[inside]
            if order < ORDER:  # shorter sequences count the different symbols before them
                _, once = np.unique(sequences(symbol, order + 1)[inside], return_index=True)
                inside, here = inside[once], here[once]
            keys, at, count = np.unique(here, return_index=True, return_counts=True)
            counted.append((keys, inside[at], count if order < ORDER else times[at]))
        grams.append(counted)
    alphabet = len(np.unique(np.concatenate([s for s, _, _ in streams]))) + 1
    models.unseen = np.full(n_languages, -np.log(alphabet))
    for order in range(1, ORDER + 1):
        union = np.unique(np.concatenate([keys for keys, _, _ in grams[order - 1]]))
        log_p = np.zeros((len(union), n_languages))
        weights = []
        for j, ((symbol, _, _), (keys, place, count)) in enumerate(zip(streams, grams[order - 1], strict=True)):
            context = sequences(symbol, order - 1)[place - 1] if order > 1 else np.zeros(len(keys), np.uint64)
            contexts, of = np.unique(context, return_inverse=True)
            total, kinds_after = np.bincount(of, count), np.bincount(of)
            ones, twos = (count == 1).sum(), (count == 2).sum()
            discount = min(0.95, max(0.05, ones / max(1, ones + 2 * twos)))
            weights.append((contexts, discount * kinds_after / total))
            place_of = np.searchsorted(union, keys)
            log_p[place_of, j] = np.maximum(count - discount, 0) / total[of]
        # Every sequence of the union gets its place in some text, to look up its shorter ones.
        for (symbol, _, _), (keys, place, _) in zip(streams, grams[order - 1], strict=True):
            row = np.searchsorted(union, keys)
            shorter = np.exp(models._log_p(symbol, place, order - 1))
            context = sequences(symbol, order - 1)[place - 1] if order > 1 else np.zeros(len(keys), np.uint64)
            todo = log_p[row, 0] >= 0  # not filled in yet: logarithms are negative
            row, shorter, context = row[todo], shorter[todo], context[todo]
            for j, (contexts, weight) in enumerate(weights):
                at, found = _find(contexts, context)
                log_p[row, j] = np.log(log_p[row, j] + np.where(found, weight[at], 1) * shorter[:, j])
        if order > 1:
            keys = models.keys[-1]
            back_off = np.zeros((len(keys), n_languages))
            for j, (contexts, weight) in enumerate(weights):
                at, found = _find(keys, contexts)
                back_off[at[found], j] = np.log(weight[found])
            models.back_off.append(back_off)
        models.keys.append(union)
        models.log_p.append(log_p)
    return models


def calibrate(models: Models, graded: list[tuple[int, int, list[float]]]) -> None:
    """Sets the temperature of least log loss and the cross-entropy that nearly all good texts stay under.

    graded: as from ``grades``.
    """
    if not graded:
        return
    steps, texts, losses = (np.array(column) for column in zip(*sorted(graded), strict=True))
    models.temperature = float(TEMPERATURES[losses.sum(axis=0).argmin()])
    reached = np.searchsorted(np.cumsum(texts), ACCEPTED * texts.sum())
    models.limit = float(steps[reached] + 1) * ENTROPY_STEP * 1.1


def language_counts(texts: DataFrame) -> DataFrame:
    """``language``, ``sequence``, ``n`` and ``first``: how often it occurs in all texts, and in those of half 0.

    texts: ``language``, ``text``, ``half``.
    """
    ship_package(texts.sparkSession)
    names = ["language", "half", "sequence", "n"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, int], Counter] = {}

        def counted() -> Iterator[pa.RecordBatch]:
            for (language, half), counts in found.items():
                n = len(counts)
                yield pa.RecordBatch.from_arrays([pa.array([language] * n, pa.string()), pa.array([half] * n, pa.int32()),
                                                  pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names)
            found.clear()

        for block in text_blocks(batches):
            groups: dict[tuple[str, int], list[str]] = {}
            for language, half, text in zip(*(block.column(c).to_pylist() for c in ("language", "half", "text")), strict=True):
                groups.setdefault((language, half), []).append(text)
            for group, own in groups.items():
                found.setdefault(group, Counter()).update(count_sequences(own))
            if sum(map(len, found.values())) > TASK_COUNTS:
                yield from counted()
        yield from counted()

    rows = texts.select("language", "half", "text").mapInArrow(work, "language string, half int, sequence string, n bigint")
    return rows.groupBy("language", "sequence").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("half") == 0, F.col("n")).otherwise(0)).alias("first"))


def learnable(docs: DataFrame) -> DataFrame:
    """``language``, ``text`` and ``half`` of every labelled text that is not held out; copies of a text share its half."""
    known = F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))
    return docs.filter(known).select(F.col("lang").alias("language"), "text", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("half"))


def train(docs: DataFrame) -> Models:
    """Models of all languages in ``lang``, learnt from and calibrated on all of every labelled text that is not held out."""
    known = learnable(docs)
    counts: dict[str, dict[str, int]] = {}
    halves: tuple[dict[str, dict[str, int]], dict[str, dict[str, int]]] = {}, {}
    # One row for each different sequence of a language, as the models hold them.
    for batch in language_counts(known).toArrow().sort_by([("language", "ascending"), ("sequence", "ascending")]).to_batches():
        for language, sequence, n, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            counts.setdefault(language, {})[sequence] = n
            for half, own in zip(halves, (first, n - first), strict=True):
                if own:
                    half.setdefault(language, {})[sequence] = own
    models = fit(counts)
    calibrate(models, [tuple(row) for row in grades(known, [fit(half) for half in halves]).collect()])
    return models


def grades(texts: DataFrame, halves: list[Models]) -> DataFrame:
    """How well the models of the other half fit every text that has a letter, in few rows however many texts there are.

    ``step``: a text's cross-entropy under its own language, in whole ``ENTROPY_STEP``; ``texts``: how many have it;
    ``losses``: their summed log loss at each of the ``TEMPERATURES``. Languages that the other half lacks are left out.
    """
    ship_package(texts.sparkSession)
    held = texts.sparkSession.sparkContext.broadcast(halves)  # one row for each different sequence

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = list(zip(*(block.column(c).to_pylist() for c in ("language", "half", "text")), strict=True))
            for half in (0, 1):
                models = held.value[1 - half]
                own = [(models.languages.index(language), text) for language, of, text in rows if of == half and language in models.languages]
                if not own:
                    continue
                truth = np.array([language for language, _ in own])
                entropy, size = models.cross_entropy([text for _, text in own])
                entropy, size, truth = entropy[size > 0], size[size > 0], truth[size > 0]
                right = entropy[np.arange(len(truth)), truth]
                lowest = entropy.min(axis=1)
                scale = np.sqrt(size)[:, None]
                gap, missed = (entropy - lowest[:, None]) * scale, (right - lowest) * scale[:, 0]
                losses = [t * missed + np.log(np.exp(-t * gap).sum(axis=1)) for t in TEMPERATURES]
                yield pa.RecordBatch.from_arrays([pa.array((right / ENTROPY_STEP).astype(np.int64)), *map(pa.array, losses)], ["step", *names])

    names = [f"loss_{i}" for i in range(len(TEMPERATURES))]
    found = texts.select("language", "half", "text").mapInArrow(work, ", ".join(["step bigint", *(f"{name} double" for name in names)]))
    return found.groupBy("step").agg(F.count(F.lit(1)).alias("texts"), F.array(*[F.sum(name) for name in names]).alias("losses"))


def identify_languages(docs: DataFrame, models: Models) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out``, ``lang_pred``, ``score``, ``rejected``.

    ``lang_pred`` is ``und`` for texts that are null or have no letter, with score 0,
    and for all texts if no language could be learnt. ``rejected`` marks texts
    that fit no model well; they keep their best language. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(models)  # one row for each different sequence
    names = ["doc_id", "lang_pred", "score", "rejected"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = held.value
        labels = np.array([*models.languages, UNKNOWN], object)
        for block in text_blocks(batches, 2 << 20):
            texts = [t or "" for t in block.column("text").to_pylist()]
            best, sure, rejected = models.identify(texts) if models.languages else (np.full(len(texts), -1), np.zeros(len(texts)), np.ones(len(texts), bool))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(labels[best], pa.string()), pa.array(sure, pa.float64()), pa.array(rejected)], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, lang_pred string, score double, rejected boolean")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that are not held out."""
    docs = read_documents(spark, tables_dir)
    return identify_languages(docs, train(docs))
