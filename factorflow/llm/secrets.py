"""Credentials in texts, judged by who else in the corpus holds the same value.

Candidates are found by pattern. Their digests are then counted over the whole
corpus: a value that many owners hold in many repositories is a copied example,
while a value that only few owners hold looks like a live credential. Patterns
with a keyword or a fixed form always count as findings. Long mixed strings
without either are too common to report on sight, so they are findings only if
they are specific to their owners.

All positions count code points; the end is exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factorflow.llm.tables import free_name, read_documents, stored, text_or_empty

#: Kind, test that finds the texts worth matching, pattern, group of the value, its least length.
ASSIGN = ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]""",
          r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6)
ACCESS = ("access", "AKIA[A-Z0-9]{16}", "(AKIA[A-Z0-9]{16,})", 1, 20)
HEX = ("hex", "[0-9a-f]{24}", "([0-9a-f]{24,})", 1, 24)
#: Runs of 20 or more characters with a digit and a letter.
MIXED = ("mixed", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20}",
         r"(?<![A-Za-z0-9+/_-])((?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,})", 1, 20)
KINDS = (ASSIGN, ACCESS, HEX, MIXED)
BASE_KINDS = tuple(k[0] for k in KINDS[:3])

#: A value held by so many owners in so many repositories is a copied example.
COPIED_OWNERS, COPIED_REPOSITORIES = 5, 10

MASK = "[SECRET]"
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,digest:binary>>"


def _has_candidate(text: Column) -> Column:
    found = F.lit(False)
    for _, test, *_ in KINDS:
        found = found | text.rlike(test)
    return found


def _spans_of(text: Column, rank: int) -> Column:
    """The matches of one kind with their places, from the lengths of what lies between them."""
    kind, test, pattern, group, least = KINDS[rank]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
    parts = F.arrays_zip(between.alias("gap"), matches.alias("match"), values.alias("value"))
    start = lambda a, x: a["at"] + F.char_length(x["gap"])
    end = lambda a, x: start(a, x) + F.char_length(x["match"])
    span = lambda a, x: F.array(F.struct(start(a, x).alias("start"), F.lit(rank).alias("rank"), end(a, x).alias("end"),
                                         F.lit(kind).alias("kind"), F.unhex(F.sha2(x["value"], 256)).alias("digest"))).cast(SPANS)
    walked = F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), lambda a, x: F.struct(
        end(a, x).alias("at"),
        F.when(F.char_length(x["value"]) >= least, F.concat(a["spans"], span(a, x))).otherwise(a["spans"]).alias("spans")))
    return F.when(text.rlike(test), walked["spans"]).otherwise(F.array().cast(SPANS))


def _candidates(text: Column) -> Column:
    """All spans in order of their start; mixed strings only where no other kind matches."""
    base = F.concat(*[_spans_of(text, rank) for rank in range(len(BASE_KINDS))])
    loose = F.filter(_spans_of(text, len(BASE_KINDS)),
                     lambda m: ~F.exists(base, lambda b: (b["start"] < m["end"]) & (m["start"] < b["end"])))
    return F.array_sort(F.concat(base, loose))


def value_owners(candidates: DataFrame) -> DataFrame:
    """Per value digest, how many owners and repositories of the corpus hold it."""
    held = candidates.select(F.explode("spans.digest").alias("digest"), "owner", "repository").distinct()
    return held.groupBy("digest").agg(F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories"))


def _judged(candidates: DataFrame) -> DataFrame:
    """Per row number, its findings in order, each marked if its value is a copied example."""
    owners = stored(value_owners(candidates), "value_owners")
    copied = (F.col("owners") >= COPIED_OWNERS) & (F.col("repositories") >= COPIED_REPOSITORIES)
    spans = candidates.select("row", F.explode("spans").alias("span")).withColumn("digest", F.col("span.digest"))
    # The counts are stored, so Spark can split a value that very many rows hold.
    marked = spans.join(owners.select("digest", copied.alias("copied")), "digest").filter(F.col("span.kind").isin(*BASE_KINDS) | ~F.col("copied"))
    return marked.groupBy("row").agg(F.array_sort(F.collect_list(
        F.struct("span.start", "span.rank", "span.end", "span.kind", "copied"))).alias("found"))


def _numbered(rows: DataFrame, owner: str, repository: str, *more: str) -> DataFrame:
    text = text_or_empty()
    return stored(rows.select(F.monotonically_increasing_id().alias("row"), F.col(owner).alias("owner"),
                              F.col(repository).alias("repository"), _candidates(text).alias("spans"), *more), "candidates")


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """One row per document with its findings.

    Columns: ``doc_id``; ``n_assign``, ``n_access``, ``n_hex``, the findings with a
    keyword or fixed form; ``base_sha256``, the digest of those as text; ``spans``,
    all findings as ``kind:start:end`` joined by commas; ``n_mixed``, the other
    findings; ``n_copied``, findings whose value is a copied example.

    Null and empty texts have no findings. Rows that repeat an id come out
    repeated. A null owner or repository counts as none. Without documents the
    result is empty; other columns are ignored.
    """
    text = text_or_empty()
    some = _numbered(docs.filter(_has_candidate(text)), owner, repository, "doc_id")
    found = some.select("row", "doc_id").join(_judged(some), "row", "left").select(
        "doc_id", F.coalesce("found", F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,copied:boolean>>")).alias("found"))
    none = docs.filter(~_has_candidate(text)).select(
        "doc_id", F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,copied:boolean>>").alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return none.unionByName(found).select(
        "doc_id", *[count(kind) for kind in BASE_KINDS], F.sha2(shown(base), 256).alias("base_sha256"),
        shown(F.col("found")).alias("spans"), count("mixed"), F.size(F.filter("found", lambda s: s["copied"])).cast("long").alias("n_copied"))


def mask_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """All documents, each finding in ``text`` replaced by ``[SECRET]``; overlapping findings become one.

    Every row and column stays. Texts without a candidate pass straight through.
    """
    text, row = text_or_empty(), free_name(docs, "row_number")
    packed = F.struct(*[F.col(c) for c in docs.columns]).alias("doc")
    some = _numbered(docs.filter(_has_candidate(text)), owner, repository, packed)
    found = _judged(some).withColumnRenamed("row", row)
    body = F.col("doc.text")
    put = lambda a, s: F.concat(a["out"], F.substring(body, a["at"] + 1, s["start"] - a["at"]), F.lit(MASK))
    walked = F.aggregate("found", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), lambda a, s: F.struct(
        F.greatest(a["at"], s["end"]).alias("at"), F.when(s["start"] < a["at"], a["out"]).otherwise(put(a, s)).alias("out")))
    masked = F.concat(walked["out"], F.substring(body, walked["at"] + 1, F.char_length(body)))
    out = some.join(found, some["row"] == found[row], "left").withColumn("masked", F.when(F.col("found").isNull(), body).otherwise(masked))
    changed = out.select(*[F.col("masked").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])
    return docs.filter(~_has_candidate(text)).unionByName(changed)


def corpus_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document. A source is an owner, and each document a repository of its own."""
    return find_secrets(read_documents(spark, tables_dir))
