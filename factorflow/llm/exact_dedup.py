"""Exact deduplication that shuffles only possibly repeated documents.

Texts are equal when they are identical after lower-casing A-Z. A first pass
over the digests builds a blocked Bloom filter of the bit positions that more
than one row sets. The second pass tests each digest against it: a row with a
position that nobody else sets is unique and passes straight through, and only
the others are grouped by digest. False positives of the filter cost a little
shuffling and never change the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.llm.tables import free_name, read_documents, stored, text_or_empty

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Bits of one block of the filter, as ``bitmap_construct_agg`` makes them.
BLOCK_BITS = 32768

#: The filter is broadcast, so its size is bounded: at most so many blocks of 4 KB (32 MB).
#: A corpus that fills it sends more rows through the grouping, with equal results.
MAX_BLOCKS = 8192


def fold_case(text: Column) -> Column:
    """Lower-case A-Z only. ``lower`` does just that to a text of single-byte characters, and faster."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def digest_of(text: Column) -> Column:
    return F.unhex(F.sha2(fold_case(text), 256))


def _positions(digest: Column, blocks: int) -> tuple[Column, Column]:
    """The filter block of a digest and its two bits there."""
    h = F.xxhash64(digest)
    bit = lambda shift: F.shiftrightunsigned(h, shift).bitwiseAND(F.lit(BLOCK_BITS - 1)).cast("int")
    return F.pmod(F.shiftrightunsigned(h, 32), F.lit(blocks)).cast("int"), F.array(bit(0), bit(15))


def repeated_filter(digests: DataFrame, blocks: int) -> DataFrame:
    """First pass: per filter block, the bitmap of the positions that at least two of the rows set."""
    block, bits = _positions(F.col("digest"), blocks)
    hits = digests.select(block.alias("block"), F.explode(bits).alias("bit")).groupBy("block", "bit").count()
    return hits.filter("count > 1").groupBy("block").agg(F.bitmap_construct_agg(F.col("bit").cast("long")).alias("bitmap"))


def split_by_filter(rows: DataFrame, bitmaps: DataFrame, blocks: int, digest: str) -> DataFrame:
    """Second pass: adds ``maybe_repeated`` to rows with a digest column; no row is shuffled."""
    block, bits = _positions(F.col(digest), blocks)
    at, flag = free_name(rows, "filter_block"), "maybe_repeated"
    held = F.broadcast(bitmaps.select(F.col("block").alias(at), F.col("bitmap").alias(free_name(rows, "filter_bitmap"))))
    bitmap = F.col(held.columns[1])
    byte = lambda bit: F.conv(F.hex(F.substring(bitmap, (F.shiftright(bit, 3) + 1), F.lit(1))), 16, 10).cast("int")
    is_set = lambda bit: F.getbit(byte(bit), bit.bitwiseAND(F.lit(7))) == 1
    return (rows.withColumn(at, block).join(held, at, "left")
            .withColumn(flag, bitmap.isNotNull() & F.forall(bits, is_set)).drop(*held.columns))


def _blocks_for(n_rows: int) -> int:
    """About 32 bits for each row, within the bound."""
    return min(MAX_BLOCKS, max(16, n_rows * 32 // BLOCK_BITS))


def _decide(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """Digests with the filter's verdict, the groups of equal digests, and the filter itself."""
    digests = stored(docs.select("doc_id", digest_of(text_or_empty()).alias("digest")), "digests")
    blocks = _blocks_for(digests.count())
    bitmaps = stored(repeated_filter(digests, blocks), "repeated_filter")
    split = split_by_filter(digests, bitmaps, blocks, "digest")
    groups = (split.filter("maybe_repeated").dropDuplicates(["doc_id", "digest"]).groupBy("digest")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    return split, stored(groups, "copy_groups"), bitmaps, blocks


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per document with the document that stays for its text.

    Columns: ``doc_id``, ``keep_id`` (the largest ``doc_id`` of the equal texts),
    ``group_size``, ``kept``, ``text_sha256``. Null and empty texts are equal.
    Rows that repeat both id and text are one document and come out once; an id
    with several texts comes out once per text. A null id is the smallest id.
    An empty table gives an empty result; other columns are ignored.
    """
    split, groups, _, _ = _decide(docs)
    sha = F.lower(F.hex("digest")).alias("text_sha256")
    single = split.filter(~F.col("maybe_repeated")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), sha)
    repeated = split.filter("maybe_repeated").dropDuplicates(["doc_id", "digest"]).select("doc_id", "digest")
    # The groups are stored, so the join reads both sides from shuffles of its own and Spark can split a hot digest.
    grouped = repeated.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), sha)
    return single.unionByName(grouped)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without those that have an equal text with a larger ``doc_id``; all columns stay.

    Unique texts are never shuffled. Of rows that repeat both id and text, one stays.
    """
    _, groups, bitmaps, blocks = _decide(docs)
    digest = free_name(docs, "text_digest")
    split = split_by_filter(docs.withColumn(digest, digest_of(text_or_empty())), bitmaps, blocks, digest)
    kept = groups.select(F.col("digest").alias(free_name(split, "kept_digest")), F.col("keep_id").alias(free_name(split, "kept_id")))
    # An inner join: Spark would move a semi join below the filter and shuffle every text for it.
    stay = (split.filter("maybe_repeated")
            .join(kept, (split[digest] == kept[kept.columns[0]]) & split["doc_id"].eqNullSafe(kept[kept.columns[1]]))
            .drop(*kept.columns).dropDuplicates(["doc_id", digest]))
    return split.filter(~F.col("maybe_repeated")).unionByName(stay).select(*docs.columns)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which one of each group stays."""
    return find_copies(read_documents(spark, tables_dir))


#: The same result, for DuckDB over the same tables.
EXACT_COPIES_SQL = """
WITH folded AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, text_sha256
FROM folded WINDOW same AS (PARTITION BY text_sha256)
"""
