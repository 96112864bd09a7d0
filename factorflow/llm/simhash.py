"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint is cut into blocks, two more than the bits that may differ. Two
close fingerprints then agree in at least two whole blocks (pigeonhole), so only
fingerprints that share two blocks are compared. Inside such a group no pairs
are listed: fingerprints one changed bit apart from a common middle are within
two bits of each other, so grouping by the possible middles finds every close
pair in rows that grow with the group, not with its square. Each link is then
checked by its Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.llm.components import connected_components
from factorflow.llm.tables import free_name, read_documents, stored
from factorflow.session import ship_package

SEED = 42
MAX_DISTANCE = 2
BLOCKS = MAX_DISTANCE + 2
BLOCK_BITS = 64 // BLOCKS

#: For each value of a byte, its bits from the lowest.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as an unsigned 64-bit number; 0 without words.

    A-Z are lower-cased and words end at ASCII white space. A bit is set if it
    is set in over half the hashes of the shingles, counting repeats. A text
    with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    last = ends[min(shingle_words, len(words)) - 1:] - 1
    first = np.concatenate(([0], ends[:len(last) - 1]))
    of = xxhash.xxh64_intdigest
    hashes = np.array([of(joined[i:j], SEED) for i, j in zip(first.tolist(), last.tolist())], np.uint64)
    by_byte = hashes.view(np.uint8).reshape(-1, 8).astype(np.int64) + np.arange(0, 2048, 256)
    ones = np.einsum("bv,vk->bk", np.bincount(by_byte.ravel(), minlength=2048).reshape(8, 256), BYTE_BITS)
    return int(np.packbits((ones * 2 > len(hashes)).ravel(), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` as a signed 64-bit number, for every row."""
    ship_package(docs.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {kind}, fingerprint bigint")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_links(distinct: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct ``fingerprint`` values within the distance, directly or in steps of it."""
    full, block = (1 << 64) - 1, (1 << BLOCK_BITS) - 1
    shared = [sum(block << (BLOCK_BITS * b) for b in chosen) for chosen in combinations(range(BLOCKS), BLOCKS - MAX_DISTANCE)]
    free = {m: [1 << i for i in range(64) if not m >> i & 1] for m in shared}
    fp = F.col("fingerprint")
    keys = F.array(*[F.struct(F.lit(i).alias("choice"), fp.bitwiseAND(F.lit(_signed(m))).alias("blocks")) for i, m in enumerate(shared)])
    rows = distinct.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    crowded = rows.groupBy("choice", "blocks").agg(F.min("fingerprint").alias("lo"), F.max("fingerprint").alias("hi")).filter("lo != hi")
    meeting = rows.join(stored(crowded.select("choice", "blocks"), "shared_blocks"), ["choice", "blocks"])
    flips = F.array(*[F.array(F.lit(0).cast("long"), *[F.lit(_signed(b)) for b in free[m]]) for m in shared])
    middles = meeting.select("choice", "fingerprint", F.explode(flips[F.col("choice")]).alias("flip")).select(
        "choice", "fingerprint", fp.bitwiseXOR(F.col("flip")).alias("middle"))
    # At most one member for each free bit and the middle itself: a bounded list.
    met = middles.groupBy("choice", "middle").agg(F.collect_set("fingerprint").alias("members")).filter(F.size("members") > 1)
    links = met.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).filter("a != b").distinct()
    return links.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE)


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links of
    fingerprints differing in at most two bits. Null, empty and blank texts have
    fingerprint zero and link like any other. Repeated rows come out repeated. Null
    ids are never a ``component_id`` unless the component has no other. An
    empty table gives an empty result; other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    reached = connected_components(close_links(distinct)).select(F.col("node").alias("fingerprint"), "component")
    grouped = distinct.join(reached, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = stored(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")), "component_ids")
    members = stored(grouped.join(firsts, "component").select("fingerprint", "component_id"), "component_members")
    return marked.join(members, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One document of each near-duplicate component, that with the smallest ``doc_id``; all columns stay.

    Null ids come last. Of different texts with the same id, one stays. Rows that repeat both id and text are
    one document and stay or go together.
    """
    digest = F.xxhash64("text")
    document = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), digest.alias("digest"))
    other = near_duplicates(docs.select(document.alias("doc_id"), "text"), shingle_words).filter("doc_id != component_id")
    gone_id, gone_digest = free_name(docs, "gone_id"), free_name(docs, "gone_digest")
    dropped = stored(other.select(F.col("doc_id.id").alias(gone_id), F.col("doc_id.digest").alias(gone_digest)).distinct(), "near_duplicate_ids")
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped[gone_id]) & (F.xxhash64(docs["text"]) == dropped[gone_digest]), "left_anti")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, named by their smallest id."""
    return near_duplicates(read_documents(spark, tables_dir))
