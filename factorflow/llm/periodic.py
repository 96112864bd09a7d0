"""Finding and collapsing passages that repeat a period of words over and over.

A run is a stretch of words in which words one period apart are the same and which
cannot be extended. Runs of at least four periods are found by the branching tandem
test on an enhanced suffix array: wherever two suffixes that part after ``depth``
words also start ``depth`` words apart, a square of that period ends. Only the smaller
side of each parting is looked at, so the work grows with n log n. Squares are then
rotated to the left as far as the words repeat, which merges them into runs.

The texts of a block share one suffix array over words that are told apart by text,
so that no match crosses texts. All steps are array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorflow.llm.tables import text_blocks
from factorflow.session import ship_package

#: A run has at least so many words, and repeats its period at least so many times.
LEAST_WORDS, LEAST_REPEATS = 6, 4

#: Suffixes that are tested at a time.
TESTED = 4_000_000


def ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Names of all substrings of 1, 2, 4 and so on symbols; the last list is the inverse suffix array.

    A name is the first place of the substring in sorted order, so equal names mean equal
    substrings. Each step sorts only what is still tied. One more entry stands for the end.
    """
    n = len(symbols)
    members = np.argsort(symbols, kind="stable")
    places, keys = np.arange(n), symbols[members]
    names, levels, width = np.full(n + 1, n, np.int32), [], 1
    while True:
        starts = np.ones(len(members), bool)
        starts[1:] = keys[1:] != keys[:-1]
        names = names.copy()
        names[members] = np.maximum.accumulate(np.where(starts, places, 0))
        levels.append(names)
        tied = ~(starts & np.append(starts[1:], True))
        members, places = members[tied], places[tied]
        if not len(members):
            return levels
        keys = names[members].astype(np.int64) * (n + 1) + names[np.minimum(members + width, n)]
        order = np.argsort(keys, kind="stable")
        members, keys, width = members[order], keys[order], 2 * width


def common_prefixes(levels: list[np.ndarray], suffixes: np.ndarray) -> np.ndarray:
    """For each suffix in sorted order, the symbols it shares with the one before it; 0 for the first."""
    common = np.zeros(len(suffixes), np.int64)
    pairs, sharing = np.arange(1, len(suffixes)), []
    for names in levels:
        pairs = pairs[names[suffixes[pairs - 1]] == names[suffixes[pairs]]]
        sharing.append(pairs)
    for level in range(len(levels) - 1, -1, -1):
        pairs = sharing[level]
        same = levels[level][suffixes[pairs - 1] + common[pairs]] == levels[level][suffixes[pairs] + common[pairs]]
        common[pairs[same]] += 1 << level
    return common


def reach(common: np.ndarray, at: np.ndarray, strict: bool) -> np.ndarray:
    """For each place in ``at``, how many entries after it are not below its own, or above it if strict."""
    n, floor, place = len(common), common[at] + strict, at + 1
    lowest, going, stopped = [np.append(common, -1)], np.arange(len(at)), []
    while True:  # steps of 1, 2, 4 and so on, as long as no entry in them is too low
        low, step = lowest[-1], 1 << len(stopped)
        far = low[place[going]] >= floor[going]
        stopped.append(going[~far])
        going = going[far]
        if not len(going):
            break
        place[going] += step
        lowest.append(np.minimum(low, low[np.minimum(np.arange(n + 1) + step, n)]))
    back = going
    for level in range(len(stopped) - 1, 0, -1):  # what is left is shorter than the last step
        back = np.concatenate((back, stopped[level]))
        place[back[lowest[level - 1][place[back]] >= floor[back]]] += 1 << level - 1
    return place - at - 1


def squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of every square that the symbol after it does not continue."""
    places = levels[-1]
    n = len(places) - 1
    suffixes = np.empty(n, np.int64)
    suffixes[places[:n]] = np.arange(n)
    common = common_prefixes(levels, suffixes)
    at = np.flatnonzero(common)
    after = reach(common, at, strict=False) + 1
    before = reach(common[::-1], n - 1 - at, strict=True) + 1
    small_left = before <= after
    begin, size = np.where(small_left, at - before, at), np.minimum(before, after)
    low, high = np.where(small_left, at, at - before), np.where(small_left, at + after, at)
    found = []
    cuts = np.searchsorted(np.cumsum(size), np.arange(0, size.sum() + TESTED, TESTED), side="right")
    for i, j in pairwise(cuts.tolist()):
        of = np.repeat(np.arange(i, j), size[i:j])
        tested = suffixes[begin[of] + np.arange(len(of)) - np.repeat(np.cumsum(size[i:j]) - size[i:j], size[i:j])]
        depth = common[at[of]]
        for other in (tested + depth, tested - depth):
            place = places[np.clip(other, 0, n)]
            hit = (other >= 0) & (place >= low[of]) & (place < high[of])
            found.append((np.minimum(tested, other)[hit], depth[hit]))
    return tuple(np.concatenate(x) for x in zip((np.zeros(0, np.int64),) * 2, *found))


def find_runs(symbols: np.ndarray, least: int = LEAST_WORDS, repeats: int = LEAST_REPEATS) -> np.ndarray:
    """Rows of start, length and period of all runs, by start and period."""
    if len(symbols) < 2:
        return np.zeros((0, 3), np.int64)
    levels = ranks(symbols)
    start, period = squares(levels)
    end = start + 2 * period
    for level in range(len(levels) - 1, -1, -1):  # rotate to the left
        earlier = start - (1 << level)
        same = (earlier >= 0) & (levels[level][np.maximum(earlier, 0)] == levels[level][np.maximum(earlier, 0) + period])
        start = np.where(same, earlier, start)
    long = end - start >= np.maximum(least, repeats * period)
    start, end, period = start[long], end[long], period[long]
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    # The same stretch also repeats multiples of its period: the smallest counts.
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    runs = np.stack((start, end - start, period), axis=1)[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for every row.

    Words end at ASCII white space. ``runs`` lists each run's ``start`` (word number from
    0), ``length`` and smallest ``period`` in words, by start and then period.
    ``collapsed`` is the text, its words joined by single spaces, with the first period of each
    run only; a word stays if no run repeats it.

    Null, empty and blank texts have no runs and an empty ``collapsed``. Very long texts are searched
    whole. Repeated rows and null ids come out as they are; an empty table gives an
    empty result, and other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            texts = [(t or b"").split() for t in block.column("text").to_pylist()]
            bounds = np.cumsum([0, *map(len, texts)])
            number: dict[bytes, int] = {}
            symbols = np.fromiter((number.setdefault(w, len(number)) for w in chain.from_iterable(texts)), np.int64, bounds[-1])
            owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
            runs = find_runs(owner * len(number) + symbols)
            start, length, period = runs.T
            edges = np.bincount(start + period, minlength=bounds[-1] + 1) - np.bincount(start + length, minlength=bounds[-1] + 1)
            gone = np.cumsum(edges) > 0
            of = np.searchsorted(bounds, start, side="right") - 1
            kept = [b" ".join(t) for t in texts]
            for i in np.unique(of).tolist():
                kept[i] = b" ".join([w for w, out in zip(texts[i], gone[bounds[i]:bounds[i + 1]].tolist()) if not out])
            fields = [pa.array(x) for x in (start - bounds[of], length, period)]
            listed = pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(texts) + 1)), pa.int32()),
                                              pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), listed, pa.array(kept, pa.binary())], ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(work, f"doc_id {kind}, runs {RUNS}, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_report(docs: DataFrame) -> DataFrame:
    """How periodic each document is: its number of runs, the run that repeats most, and digests of all runs and of the collapsed text.

    ``exponent_milli`` is a thousand times length over period, rounded down. Of equally
    periodic runs the first counts, and of those the one with the smallest period. Without a run the four columns are null.
    """
    most = F.expr("aggregate(runs, get(runs, 0), (a, r) -> IF(r.length * a.period > a.length * r.period, r, a))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return collapse_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
        F.expr("1000 * most.length DIV most.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
