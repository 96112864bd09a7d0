"""Removal of passages that an earlier document already has, down to single bytes.

A passage is repeated where a window of ``WINDOW`` bytes also starts in a document
with a smaller id. That is a question about the suffixes of all texts, ordered
only through their first ``WINDOW`` bytes: suffixes that tie there are the same
window. Ordering every suffix would multiply the corpus, so the sort works from
its most significant digit and drops what no longer ties:

1. *Anchors.* Each window has a k-gram of least hash, which is the same in every
   copy of the window. Only these anchors are compared at first. An anchor
   that a single document has settles all windows around it: they are unique.
2. *Surroundings.* Anchors whose surroundings are equal throughout repeat as a
   whole; only the smallest id needs a closer look.
3. *Digits.* For the anchors left, the windows around them are sorted radix-wise,
   eight bytes a pass, most significant first. Each pass takes only the windows
   that still tie, and groups left after the last byte are repeated windows.

Anchors travel in packed blocks, and copies inside a block are settled before any
shuffle, so a passage in very many documents costs one entry a block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.llm.tables import read_documents, release, stored, text_blocks, text_or_empty
from factorflow.session import ship_package

WINDOW = 50
ANCHOR = 20
#: Bytes of a window before or after its anchor, at most.
MARGIN = WINDOW - ANCHOR
STARTS = MARGIN + 1
#: All windows with the anchor lie within so many bytes.
AROUND = WINDOW + MARGIN
DIGIT = 8

#: Text bytes whose anchors, or whose texts, one task holds at a time.
ANCHOR_BYTES, TEXT_BYTES = 24 << 20, 12 << 20
#: Text bytes for which a task holds numbers for each byte at a time.
SLICE_BYTES = 1 << 20

#: Two independent hashes of byte strings: a number for each byte, and the step.
_RANDOM = np.random.default_rng(20)
BYTE_KEYS = [_RANDOM.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2)]
STEPS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)

#: A reply to a document: an anchor's place and which of the windows around it are repeated (a bit for
#: each start), or OPEN for an anchor whose windows must be compared.
OPEN, ALL = 0, (1 << STARTS) - 1
REPLY = np.dtype([("key", "<i8"), ("place", "<u4"), ("windows", "<u4")])
ENTRY = np.dtype([("hash", "V6"), ("around", "V6"), ("place", "<u4"), ("row", "<u2")])
SNIPPET = np.dtype([("hash", "<u8"), ("doc_id", "<i8"), ("key", "<i8"), ("place", "<u4"), ("before", "u1"), ("size", "u1"), ("bytes", "V%d" % AROUND)])


def window_hashes(values: np.ndarray, size: int, step: int) -> np.ndarray:
    """The hash of the ``size`` values from each place on, by doubling."""
    out, done, current, n = None, 0, values, 1
    while True:
        if size & n:
            if out is None:
                out, done = current, n
            else:
                m = len(values) - done - n + 1
                out, done = out[:m] * np.uint64(pow(step, n, 1 << 64)) + current[done:done + m], done + n
        if 2 * n > size:
            return out
        m = len(values) - 2 * n + 1
        current, n = current[:m] * np.uint64(pow(step, n, 1 << 64)) + current[n:n + m], 2 * n


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _running(best, values: np.ndarray, size: int) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) of the ``size`` values from each place on."""
    n, current = 1, values
    while 2 * n <= size:
        current, n = best(current[:-n], current[n:]), 2 * n
    m = len(values) - size + 1
    return current[:m] if n == size else best(current[:m], current[size - n:size - n + m])


def _slices(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts, which lie one after the other, with about ``SLICE_BYTES``; a longer text is alone."""
    begin = 0
    while begin < len(ends):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
        yield begin, end
        begin = end


def anchors(text: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the anchors in joined texts, their hashes, and hashes of the bytes around them inside their text.

    Each text must have at least ``WINDOW`` bytes.
    """
    n = len(text)
    padded = np.concatenate((np.zeros(MARGIN, np.uint8), text, np.zeros(AROUND, np.uint8)))
    first = BYTE_KEYS[0][text]
    h = _mixed(window_hashes(first, ANCHOR, STEPS[0]))
    least = _running(np.minimum, h, STARTS)
    outside = np.zeros(n + 1, np.int32)
    np.add.at(outside, np.maximum(begins, ends - WINDOW + 1), 1)
    np.add.at(outside, ends, -1)
    least[np.cumsum(outside)[:len(least)] > 0] = 0
    # An anchor is the least of some window, that is, of the largest of the leasts of the windows that hold it.
    most = _running(np.maximum, np.concatenate((np.zeros(MARGIN, np.uint64), least, np.zeros(MARGIN, np.uint64))), STARTS)
    place = np.flatnonzero(most[:len(h)] == h)
    row = np.searchsorted(begins, place, "right") - 1
    before = np.minimum(MARGIN, place - begins[row])
    after = np.minimum(WINDOW, ends[row] - place)
    # Bytes of neighbouring texts must not count, so surroundings that are cut off are hashed by what is inside.
    around = window_hashes(BYTE_KEYS[1][padded], AROUND, STEPS[1])[place]
    cut = np.flatnonzero((before < MARGIN) | (after < WINDOW))
    offsets = np.arange(AROUND)
    for some in np.array_split(cut, len(cut) // 20_000 + 1):
        inside = (offsets >= MARGIN - before[some, None]) & (offsets < MARGIN + after[some, None])
        values = np.where(inside, BYTE_KEYS[1][padded[place[some, None] + offsets]], 0)
        powers = np.array([pow(STEPS[1], AROUND - 1 - i, 1 << 64) for i in range(AROUND)], np.uint64)
        around[some] = (values * powers).sum(axis=1, dtype=np.uint64) + np.uint64(1) + before[some].astype(np.uint64) * np.uint64(STEPS[0])
    return place, h[place], _mixed(around)


def _packed(numbers: np.ndarray) -> np.ndarray:
    """The lower six bytes of each number."""
    return np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).view("V6").ravel()


def _unpacked(packed: np.ndarray) -> np.ndarray:
    out = np.zeros((len(packed), 8), np.uint8)
    out[:, :6] = np.ascontiguousarray(packed).view(np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _groups(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal rows together, and in that order the number of each row's group."""
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(order), bool)
    for c in columns:
        c = c[order]
        new[1:] |= c[1:] != c[:-1]
    return order, np.cumsum(new)


def _least_of(group: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For rows ordered by group, the least value of each row's group."""
    return np.minimum.reduceat(values, np.flatnonzero(np.diff(group, prepend=-1)))[group] if len(group) else values


def _dealt(items: np.ndarray, part: np.ndarray, parts: int) -> Iterator[tuple[int, bytes]]:
    """The items of each part, packed."""
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(cuts)).tolist():
        yield p, items[order[cuts[p]:cuts[p + 1]]].tobytes()


def _rows_of(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids, keys and the joined bytes of the texts, with where each begins and ends."""
    texts = [t or b"" for t in table.column("text").to_pylist()]
    ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
    begins = np.concatenate(([0], ends[:-1])) if len(ends) else ends
    return table.column("doc_id").to_numpy(), table.column("key").to_numpy(), np.frombuffer(b"".join(texts), np.uint8), begins, ends


def _anchor_blocks(parts: int, text_parts: int):
    """First digit, on whole texts: packed anchors for each part, and replies to copies inside a block."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, 4 << 20):
            block = block.filter(pa.compute.greater_equal(pa.compute.binary_length(block.column("text")), WINDOW))
            for at in range(0, block.num_rows, 1 << 16):
                some = block.slice(at, 1 << 16)
                doc_id, key, text, begins, ends = _rows_of(some)
                found = []
                for i, j in _slices(ends):
                    place, h, around = anchors(text[begins[i]:ends[j - 1]], begins[i:j] - begins[i], ends[i:j] - begins[i])
                    found.append((place + begins[i], h, around))
                place, h, around = map(np.concatenate, zip(*found, strict=True))
                row = np.searchsorted(begins, place, "right") - 1
                order, group = _groups(h ^ (around * np.uint64(STEPS[0])))
                later = np.zeros(len(order), bool)
                later[order] = doc_id[row[order]] > _least_of(group, doc_id[row[order]])
                out = []
                settled = np.zeros(int(later.sum()), REPLY)
                settled["key"], settled["place"], settled["windows"] = key[row[later]], (place - begins[row])[later], ALL
                for p, data in _dealt(settled, settled["key"] % text_parts, text_parts):
                    out.append((int(h[0] % np.uint64(parts)) if len(h) else 0, p, None, None, data))
                kept = ~later
                entries = np.zeros(int(kept.sum()), ENTRY)
                entries["hash"], entries["around"] = _packed(h[kept] // np.uint64(parts)), _packed(around[kept])
                entries["place"], entries["row"] = (place - begins[row])[kept], row[kept]
                part = (h[kept] % np.uint64(parts)).astype(np.int64)
                for p, data in _dealt(entries, part, parts):
                    e = np.frombuffer(data, ENTRY).copy()
                    used, e["row"] = np.unique(e["row"], return_inverse=True)
                    # Column by column, which compresses better.
                    out.append((p, -1, doc_id[used].tobytes(), key[used].tobytes(), b"".join(np.ascontiguousarray(e[c]).tobytes() for c in ENTRY.names)))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()), strict=True)],
                                                     ["part", "text_part", "ids", "keys", "data"])
    return work


ANCHOR_ROWS = "part int, text_part int, ids binary, keys binary, data binary"
REPLY_ROWS = "text_part int, data binary"


def _reply_table(replies: np.ndarray, text_parts: int, more: list[tuple[int, bytes]] = ()) -> pa.Table:
    rows = [*more, *_dealt(replies, replies["key"] % text_parts, text_parts)]
    return pa.table({"text_part": pa.array([p for p, _ in rows], pa.int32()), "data": pa.array([d for _, d in rows], pa.binary())})


def _compare_anchors(text_parts: int):
    """Settles the anchors of one part, and opens those whose windows must be compared."""
    def work(table: pa.Table) -> pa.Table:
        forwarded, columns = [], [[] for _ in range(5)]
        for p, ids, keys, data in zip(*(table.column(c).to_pylist() for c in ("text_part", "ids", "keys", "data")), strict=True):
            if p >= 0:
                forwarded.append((p, data))
                continue
            n, at, fields = len(data) // ENTRY.itemsize, 0, []
            for name in ENTRY.names:
                kind = ENTRY[name]
                fields.append(np.frombuffer(data, kind, n, at))
                at += n * kind.itemsize
            row = fields[3]
            for c, values in zip(columns, (_unpacked(fields[0]), _unpacked(fields[1]), fields[2], np.frombuffer(ids, np.int64)[row], np.frombuffer(keys, np.int64)[row]), strict=True):
                c.append(values)
        if not columns[0]:
            return _reply_table(np.zeros(0, REPLY), text_parts, forwarded)
        h, around, place, doc_id, key = map(np.concatenate, columns)
        order, group = _groups(h, around)
        h, place, doc_id, key = h[order], place[order], doc_id[order], key[order]
        first = _least_of(group, doc_id)
        same = np.cumsum(np.diff(h, prepend=h[:1]) != 0)
        # An anchor with other surroundings in another document is open, for the smallest id of its surroundings.
        begins = np.flatnonzero(np.diff(same, prepend=-1))
        several = (np.maximum.reduceat(group, begins) > np.minimum.reduceat(group, begins)) & (np.maximum.reduceat(doc_id, begins) > np.minimum.reduceat(doc_id, begins))
        later = doc_id > first
        chosen = later | several[same]
        replies = np.zeros(int(chosen.sum()), REPLY)
        replies["key"], replies["place"], replies["windows"] = key[chosen], place[chosen], np.where(later[chosen], ALL, OPEN)
        return _reply_table(replies, text_parts, forwarded)
    return work


def _replies(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("data").to_pylist()), REPLY)


def _placed(replies: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which text each reply is for, as pairs of reply and text; rows that repeat a key all get theirs."""
    order = np.argsort(key, kind="stable")
    begin, end = (np.searchsorted(key[order], replies["key"], side) for side in ("left", "right"))
    count = end - begin
    reply = np.repeat(np.arange(len(replies)), count)
    return reply, order[np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())]


def _cut_snippets(parts: int):
    """The bytes around the open anchors of the texts of one part."""
    def work(texts: pa.Table, replies: pa.Table) -> pa.Table:
        asked = _replies(replies)
        asked = asked[asked["windows"] == OPEN]
        doc_id, key, text, begins, ends = _rows_of(texts)
        _, once = np.unique(key, return_index=True)  # rows with equal id and text ask once
        doc_id, key, begins, ends = doc_id[once], key[once], begins[once], ends[once]
        reply, row = _placed(asked, key)
        place = asked["place"][reply].astype(np.int64)
        out = np.zeros(len(row), SNIPPET)
        before, after = np.minimum(MARGIN, place), np.minimum(WINDOW, (ends - begins)[row] - place)
        out["doc_id"], out["key"], out["place"], out["before"], out["size"] = doc_id[row], key[row], place, before, before + after
        if len(row):
            padded = np.concatenate((np.zeros(MARGIN, np.uint8), text, np.zeros(WINDOW, np.uint8)))
            view = np.lib.stride_tricks.sliding_window_view(padded, AROUND)
            around = view[begins[row] + place]
            out["hash"] = _mixed(window_hashes_at(around[:, MARGIN:MARGIN + ANCHOR]))
            out["bytes"] = np.ascontiguousarray(around).view("V%d" % AROUND).ravel()
        rows = list(_dealt(out, (out["hash"] % np.uint64(parts)).astype(np.int64), parts))
        return pa.table({"part": pa.array([p for p, _ in rows], pa.int32()), "data": pa.array([d for _, d in rows], pa.binary())})
    return work


def window_hashes_at(grams: np.ndarray) -> np.ndarray:
    """A hash of each row of bytes."""
    out = np.zeros(len(grams), np.uint64)
    for i in range(grams.shape[1]):
        out = out * np.uint64(STEPS[0]) + BYTE_KEYS[0][grams[:, i]]
    return out


def repeated_windows(group: np.ndarray, doc_id: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Which rows of ``windows`` (bytes) also occur in their group with a smaller id.

    A radix sort from the most significant digit that stops at the window's last
    byte; each pass takes only rows that tie in all digits before.
    """
    out = np.zeros(len(group), bool)
    left = np.arange(len(group))
    size = windows.shape[1]
    for at in range(0, size + DIGIT, DIGIT):
        if at:
            digit = np.zeros((len(left), DIGIT), np.uint8)
            part = windows[left, at - DIGIT:min(at, size)]
            digit[:, :part.shape[1]] = part
            order, new = _groups(group, digit.view(">u8").ravel().astype(np.uint64))
        else:
            order, new = _groups(group)
        ties = np.bincount(new, minlength=1)[new] > 1 if len(new) else np.zeros(0, bool)
        left, group = left[order[ties]], new[ties]
        if not len(left):
            return out
    _, group = np.unique(group, return_inverse=True)
    out[left] = doc_id[left] > _least_of(group, doc_id[left])
    return out


def _sort_windows(text_parts: int):
    """Compares the windows around the open anchors of one part."""
    def work(table: pa.Table) -> pa.Table:
        s = np.frombuffer(b"".join(table.column("data").to_pylist()), SNIPPET)
        around = np.ascontiguousarray(s["bytes"]).view(np.uint8).reshape(-1, AROUND)
        found = np.zeros(len(s), np.uint32)
        for start in range(STARTS):
            inside = np.flatnonzero((start >= MARGIN - s["before"].astype(int)) & (start + WINDOW <= MARGIN - s["before"].astype(int) + s["size"]))
            repeated = repeated_windows(s["hash"][inside], s["doc_id"][inside], around[inside, start:start + WINDOW])
            found[inside[repeated]] |= np.uint32(1 << start)
        some = found > 0
        replies = np.zeros(int(some.sum()), REPLY)
        replies["key"], replies["place"], replies["windows"] = s["key"][some], s["place"][some], found[some]
        return _reply_table(replies, text_parts)
    return work


CLEANED = "doc_id bigint, missing_id boolean, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"


def _removed(size: int, begins: np.ndarray, ends: np.ndarray, row: np.ndarray, place: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Which of the ``size`` bytes of joined texts lie in a repeated window; ``place`` counts from the start of its text ``row``."""
    place = begins[row] + place
    change = np.zeros(size + 1, np.int64)
    whole = windows == ALL
    change += np.bincount(np.maximum(place[whole] - MARGIN, begins[row[whole]]), minlength=len(change))
    change -= np.bincount(np.minimum(place[whole] + WINDOW, ends[row[whole]]), minlength=len(change))
    place, windows = place[~whole], windows[~whole]
    for start in range(STARTS) if len(place) else ():
        hit = place[(windows >> np.uint32(start)) & np.uint32(1) > 0] - MARGIN + start
        change += np.bincount(hit, minlength=len(change)) - np.bincount(hit + WINDOW, minlength=len(change))
    return np.cumsum(change)[:-1] > 0


def _remove(with_text: bool):
    """The texts of one part without their repeated windows."""
    def work(texts: pa.Table, replies: pa.Table) -> pa.Table:
        told = _replies(replies)
        told = told[told["windows"] != OPEN]
        doc_id, key, text, begins, ends = _rows_of(texts)
        reply, row = _placed(told, key)
        order = np.argsort(row, kind="stable")
        told, row = told[reply[order]], row[order]
        n_removed, n_spans = np.zeros((2, len(ends)), np.int64)
        digests, kept = [], []
        for i, j in _slices(ends):
            part, some = text[begins[i]:ends[j - 1]], slice(*np.searchsorted(row, (i, j)))
            first, last = begins[i:j] - begins[i], ends[i:j] - begins[i]
            gone = _removed(len(part), first, last, row[some] - i, told["place"][some].astype(np.int64), told["windows"][some])
            edge = gone.copy()
            edge[1:] &= ~gone[:-1]
            edge[first[first < last]] = gone[first[first < last]]
            for counts, x in ((n_removed, gone), (n_spans, edge)):
                sums = np.concatenate(([0], np.cumsum(x)))
                counts[i:j] = sums[last] - sums[first]
            for a, b in zip(first.tolist(), last.tolist(), strict=True):
                rest = part[a:b][~gone[a:b]].tobytes()
                digests.append(hashlib.sha256(rest).hexdigest())
                if with_text:
                    kept.append(rest)
        out = {"doc_id": texts.column("doc_id"), "missing_id": texts.column("missing_id"), "n_bytes": ends - begins,
               "n_removed": n_removed, "n_spans": n_spans, "kept_sha256": pa.array(digests, pa.string())}
        return pa.table(out | ({"kept": pa.array(kept, pa.binary())} if with_text else {}))
    return work


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Every document without the bytes of windows that also start in a document with a smaller id.

    Columns: ``doc_id``, ``n_bytes`` (of the text in UTF-8), ``n_removed``,
    ``n_spans`` (unbroken runs removed), ``kept_sha256`` and, if asked for, ``kept``
    (the bytes that stay). Windows are judged on the texts as they come, and never
    reach across documents. Null texts count as empty; texts shorter than a window
    stay whole. Rows that repeat an id have no smaller id among them, so they do not
    remove from each other. A null id counts as the smallest. An empty table
    gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    body = text_or_empty().cast("binary")
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"), F.col("doc_id").isNull().alias("missing_id"),
                       F.xxhash64("doc_id", body).alias("key"), body.alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, text_parts = total // ANCHOR_BYTES + 1, total // TEXT_BYTES + 1
    found = rows.select("doc_id", "key", "text").mapInArrow(_anchor_blocks(parts, text_parts), ANCHOR_ROWS)
    compared = stored(found.groupBy("part").applyInArrow(_compare_anchors(text_parts), REPLY_ROWS), "anchor_replies")
    release(spark)
    dealt = rows.withColumn("text_part", F.pmod("key", F.lit(text_parts)).cast("int"))
    snippets = dealt.groupBy("text_part").cogroup(compared.groupBy("text_part")).applyInArrow(_cut_snippets(parts), "part int, data binary")
    windows = stored(snippets.groupBy("part").applyInArrow(_sort_windows(text_parts), REPLY_ROWS), "window_replies")
    release(spark)
    cleaned = dealt.groupBy("text_part").cogroup(compared.unionByName(windows).groupBy("text_part")).applyInArrow(
        _remove(with_text), CLEANED + (", kept binary" if with_text else ""))
    return cleaned.withColumn("doc_id", F.when(~F.col("missing_id"), F.col("doc_id"))).drop("missing_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 bytes and more that an earlier one has."""
    return remove_repeats(read_documents(spark, tables_dir))
