"""Packing tokenised documents into as few fixed-length sequences as possible.

Documents are packed by best-fit decreasing in partitions of bounded size. Dual
feasible functions give a lower bound on the sequences a partition needs. Where
the packing meets the bound it is certified and final. Partitions with a gap
give up their unfilled sequences, whose documents are dealt into other
partitions and packed again, until that saves no sequence.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.llm.bpe import byte_characters
from factorflow.llm.pieces import PieceCache, Pieces, ragged
from factorflow.llm.tables import read_documents, stored, text_blocks
from factorflow.session import ship_package

CAPACITY = 2048
END_ID = 0
#: Pieces that one task packs.
PARTITION_PIECES = 50_000


class ByteEncoder:
    """Ids of pieces under a byte-level BPE file of the tokenizers library.

    The merges run in tiktoken, which gives the same ids from the same vocabulary in a quarter of the time.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        value = {c: b for b, c in enumerate(byte_characters())}
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        ranks = {bytes(value[c] for c in token): i for token, i in config["model"]["vocab"].items() if token not in self.special}
        self.coding = tiktoken.Encoding("pieces", pat_str=r"\x00|[^\x00]+", mergeable_ranks=ranks, special_tokens={})
        self.separator = ranks[b"\0"]

    def encode(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as little-endian 32-bit numbers."""
        joined = "\0".join(pieces)
        if joined.count("\0") >= len(pieces):  # a piece holds the separator itself
            return [np.array(self.coding.encode_ordinary(p), "<u4").tobytes() for p in pieces]
        ids = self.coding.encode_to_numpy(joined).astype("<u4")
        cuts, ids = (4 * np.flatnonzero(ids == self.separator)).tolist(), ids.tobytes()
        return [ids[i:j] for i, j in zip([0, *(c + 4 for c in cuts)], [*cuts, len(ids)], strict=True)]


def token_ids(texts: list[str], encoder: ByteEncoder, cache: PieceCache) -> list[bytes]:
    """The ids of each text as little-endian 32-bit numbers; strings of special tokens become those tokens."""
    parts, owner = [], []
    for i, text in enumerate(texts):
        rest = text
        while rest:
            at, mark = min(((p, s) for s in encoder.special if (p := rest.find(s)) >= 0), default=(len(rest), ""))
            parts += [(rest[:at], b""), ("", np.array([encoder.special[mark]], "<u4").tobytes())] if mark else [(rest[:at], b"")]
            owner += [i] * (1 + bool(mark))
            rest = rest[at + len(mark):]
    pieces = Pieces([p for p, _ in parts], spaced=True)
    values, index = cache.of(pieces)
    sizes = np.array([len(v) // 4 for v in values], np.int64)
    ids, upto = ragged(np.frombuffer(b"".join(values), "<u4"), sizes, index), np.concatenate(([0], np.cumsum(sizes[index])))[pieces.bounds]
    out: list[list[bytes]] = [[] for _ in texts]
    for k, (i, (_, mark)) in enumerate(zip(owner, parts, strict=True)):
        out[i].append(mark or ids[upto[k]:upto[k + 1]].tobytes())
    return [b"".join(x) for x in out]


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces to pack: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``.

    A document is its ids and an end id. Only one longer than the capacity is
    cut, into full pieces after a first one that may be shorter.
    """
    ship_package(docs.sparkSession)
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(vocabulary)
        cache = PieceCache(encoder.encode)
        end = np.array([END_ID], "<u4").tobytes()
        for block in text_blocks(batches):
            rows = []
            for i, ids in enumerate(token_ids([t or "" for t in block.column("text").to_pylist()], encoder, cache)):
                ids, begin = ids + end, 0
                n = len(ids) // 4
                for piece in range(-(-n // capacity)):
                    stop = begin + ((n - 1) % capacity + 1 if not piece else capacity)
                    rows.append((i, piece, begin, stop - begin, zlib.crc32(ids[4 * begin:4 * stop])))
                    begin = stop
            columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([block.column("doc_id").take(pa.array(columns[0])), pa.array(columns[1], pa.int32()),
                                              *map(pa.array, columns[2:])], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Sequences that any packing needs, by dual feasible functions.

    For each threshold t up to half the capacity, pieces longer than capacity - t
    count as a whole sequence, pieces of at least t by their length and
    shorter ones as nothing. The best threshold counts.
    """
    count = np.bincount(lengths, minlength=capacity + 1)[:capacity + 1]
    pieces, total = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    t = np.arange(1, capacity // 2 + 1)
    whole = pieces[capacity] - pieces[capacity - t]
    return int(np.max(whole + -(-(total[capacity - t] - total[t - 1]) // capacity), initial=-(-total[capacity] // capacity)))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Per piece, its sequence (from 0) and its offset there."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free, made = 0, 0  # free: bit r is set if a sequence has room r
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = free >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            s = room[left].pop()
            if not room[left]:
                free ^= 1 << left
        else:
            s, left, made = made, capacity, made + 1
        sequence[i], offset[i] = s, capacity - left
        if left > size:
            room[left - size].append(s)
            free |= 1 << (left - size)
    return sequence, offset


PACKED = "row bigint, length bigint, sequence_id bigint, offset bigint, final boolean"


def _pack_partition(capacity: int, first_id: int):
    def pack(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by("row")
        lengths, old = table.column("length").to_numpy(), table.column("sequence_id").to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        made = int(sequence.max()) + 1
        ids = first_id + (key[0].as_py() << 20) + sequence
        if old[0] >= 0 and made >= len(np.unique(old)):  # no better than before
            ids, offset = old, table.column("offset").to_numpy()
        certified = made == lower_bound(lengths, capacity)
        _, of = np.unique(ids, return_inverse=True)
        full = np.bincount(of, lengths)[of] == capacity
        return pa.table({"row": table.column("row"), "length": lengths, "sequence_id": ids, "offset": offset, "final": full | certified})

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Sequence ids are any numbers. Offsets in a sequence are gapless from 0.
    """
    ship_package(pieces.sparkSession)
    rows = stored(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")
    left = rows.select("row", "length", F.lit(-1).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    done, turn, count, held = [], 0, left.count(), None
    while count:
        parts = -(-count // PARTITION_PIECES)
        # Sequences that are given up move whole, so that a partition can always fall back on them.
        key = F.when(F.col("sequence_id") < 0, F.xxhash64("row")).otherwise(F.xxhash64("sequence_id", F.lit(turn)))
        packed = stored(left.withColumn("part", F.pmod(key, F.lit(parts))).groupBy("part").applyInArrow(
            _pack_partition(capacity, turn << 48), PACKED), "packed")
        begins, unsettled = F.col("offset") == 0, ~F.col("final")  # each sequence has one piece at offset 0
        made = packed.agg(F.count_if(begins).alias("sequences"), F.count_if(begins & unsettled).alias("open"), F.count_if(unsettled).alias("pieces")).first()
        last = parts == 1 or made.sequences == held
        done.append(packed if last else packed.filter("final"))
        if last:
            break
        left = packed.filter("NOT final").drop("final")
        turn, count, held = turn + 1, made.pieces, made.open
    places = rows.sparkSession.createDataFrame([], PACKED) if not done else done[0]
    for more in done[1:]:
        places = places.unionByName(more)
    return rows.join(places.select("row", "sequence_id", "offset"), "row").drop("row")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per packed piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    Null and empty texts are a single end id. Repeated rows are all packed. An
    empty table gives an empty result.

    vocabulary: path of a byte-level BPE file, readable on every executor.
    """
    return pack_pieces(cut_documents(docs, vocabulary, capacity), capacity)


def packed_corpus(spark: SparkSession, tables_dir: str, tokenizers_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens of the 50k byte vocabulary."""
    folder = tokenizers_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_documents(spark, tables_dir), os.path.join(folder, "byte_bpe_50k.json"))
