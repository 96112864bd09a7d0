"""As-of lookup: give each reading the change of its key in force at the reading's time.

The change in force for a left row at time ``t`` is the right row of the same key
with the greatest ``(time, tiebreak)`` among those with ``time <= t``. Spark has
no public as-of join, so two plans are composed from DataFrame operators:

``"interval"`` (default)
    The changelog becomes validity intervals ``[valid_from, valid_to)``
    (:func:`factorflow.operators.changelog.validity_intervals`), clipped to the
    left side's time range and exploded into fixed-width time buckets. The left
    side joins them on ``(key, bucket)`` with a range condition. A hot key is
    spread over its buckets, so no task holds a whole key, and each left row
    meets only the few intervals overlapping its bucket. The exploded intervals
    are counted first: below ``broadcast_rows`` they are broadcast and the left
    side is never shuffled; above it the join is a shuffled equi-join whose hot
    partitions adaptive execution can split.

``"sweep"``
    Union both sides, split every hot key into fixed-width time buckets and carry
    the last change forward with ``last(..., ignorenulls=True)`` over
    ``Window.partitionBy(key, bucket)`` sorted by ``(ts, changes first, seq)``.
    Each bucket starts from the change in force at its start, taken from a
    per-(key, bucket) table of the changelog's last change per bucket. A key with
    few rows has one bucket and needs no such start, so that table stays short
    however many keys there are. The left side is shuffled once and sorted, in parts that fit in
    memory; no left row is compared with more than its own bucket. A bucket
    that a burst of readings fills is cut again, at approximate quantiles of its times.

``"auto"`` (default)
    The interval plan when its exploded intervals are few enough to broadcast
    and no bucket holds more than ``max_candidates`` of them (each left row is
    compared with every interval of its bucket); the sweep plan otherwise.

``"window"``
    Union both sides and carry the last change forward over
    ``Window.partitionBy(key)``. Simple and exact, but a key's rows sort in one
    task; kept as a reference plan for tests and for many small keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factorflow.functions.timefn import MICROS_PER_HOUR, bucket_index
from factorflow.operators.changelog import validity_intervals
from factorflow.session import checkpointed, spread

DEFAULT_RIGHT_COLUMNS = {
    "signalscalefactor": "signalscalefactor",
    "seq": "factor_seq",
    "valid_from": "factor_ts",
    "deleted": "deleted",
}

# Exploded intervals up to this many rows are broadcast to the left side's tasks.
DEFAULT_BROADCAST_ROWS = 500_000
# The interval plan is used only while no (key, bucket) holds more intervals than this.
DEFAULT_MAX_CANDIDATES = 32
# Keys whose changes are dense get a finer interval bucket, about this many intervals each.
DEFAULT_INTERVALS_PER_BUCKET = 2
# At most this many keys get their own width (the table is broadcast).
DEFAULT_MAX_DENSE_KEYS = 200_000
# Bucket width bounds, and the target number of left rows of the hottest key per bucket.
MIN_BUCKET_MICROS = 1_000_000
DEFAULT_ROWS_PER_BUCKET = 200_000
# A bucket with over twice as many rows as wanted is cut into so many parts. There are at most
# this many such buckets: in very large inputs only fuller ones are cut (their table is broadcast).
BURST_PARTS = 128
MAX_BURSTS = 20_000


def asof_join(left: DataFrame, changes: DataFrame, *, key: str = "key", time: str = "ts",
              right_columns: Mapping[str, str] | None = None, how: str = "inner",
              strategy: str = "auto", bucket_micros: int | None = None,
              broadcast_rows: int = DEFAULT_BROADCAST_ROWS, max_candidates: int = DEFAULT_MAX_CANDIDATES,
              distinct_on: str | None = None, ranges: DataFrame | None = None) -> DataFrame:
    """Attach to each ``left`` row the change of its key in force at ``left[time]``.

    ``changes`` has the changelog columns (key, ts, seq, signalscalefactor,
    deleted); tombstones are matched too, with ``deleted`` true, so callers
    decide what a tombstone means. ``right_columns`` maps interval columns
    (signalscalefactor, seq, valid_from, valid_to, deleted) to output names.
    ``how`` is ``"inner"`` (left rows without a change in force are dropped)
    or ``"left"`` (kept with nulls). ``distinct_on`` keeps one row per value of
    that left column, for inputs where rows sharing it are identical copies
    (a record landed twice); a shuffled join drops them in its own
    partitioning by ``(key, bucket)`` instead of shuffling again. ``ranges`` are the
    :func:`key_ranges` of the left side, if the caller has them already; they may cover more rows.
    """
    right_columns = dict(right_columns or DEFAULT_RIGHT_COLUMNS)
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    if strategy == "window":
        out = _window_join(left, changes, key, time, right_columns, how)
        return out.dropDuplicates([distinct_on]) if distinct_on else out
    if strategy in ("interval", "auto", "sweep") and ranges is None:
        ranges = checkpointed(key_ranges(left, key, time))

    def sweep():
        return _sweep_join(left, changes, key, time, right_columns, how, TimeBuckets(left, key, time, bucket_micros, ranges), distinct_on)

    if strategy == "sweep":
        return sweep()
    if strategy in ("interval", "auto"):
        # The sizing jobs and the join itself all read the intervals.
        clipped = checkpointed(_clipped_intervals(changes, *_time_range(ranges)))
        default = int(bucket_micros or MICROS_PER_HOUR)
        widths = _dense_key_widths(clipped, default)
        if widths is None:
            if strategy == "auto":
                return sweep()
            widths = clipped.sparkSession.createDataFrame([], "key string, _w bigint")
        exploded = _with_buckets(clipped, widths, default)
        # Size the exploded intervals without exploding them; count the densest bucket only when small.
        n = exploded.agg(F.sum(F.size(F.col("_buckets"))).alias("n")).first()["n"] or 0
        if strategy == "interval":
            return _interval_join(left, exploded, widths, default, key, time, right_columns, how,
                                  n <= broadcast_rows, distinct_on)
        dense = 0
        if n <= broadcast_rows:
            dense = (exploded.select("key", F.explode("_buckets").alias("_bucket")).groupBy("key", "_bucket").count()
                     .agg(F.max("count")).first()[0] or 0)
        if "valid_to" in right_columns or (n <= broadcast_rows and dense <= max_candidates):
            return _interval_join(left, exploded, widths, default, key, time, right_columns, how,
                                  n <= broadcast_rows, distinct_on)
        return sweep()
    raise ValueError(f"unknown strategy {strategy!r}")


def key_ranges(rows: DataFrame, key: str, time: str, *also: str) -> DataFrame:
    """Rows of each key (``_h_key``) and of other columns: how many (``n``), and the first and last time (``lo``, ``hi``, epoch micros)."""
    return rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_h_key"), *also).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.unix_micros(time)).alias("lo"), F.max(F.unix_micros(time)).alias("hi"))


def _time_range(ranges) -> tuple[int, int]:
    """First and last time of the left side as epoch micros, the end exclusive."""
    lo, hi = ranges.agg(F.min("lo"), F.max("hi")).first()
    return lo or 0, (hi or 0) + 1


def hot_key_width(rows: DataFrame, key: str = "key", time: str = "ts") -> int:
    """Width in micros of time buckets in which the hottest key has about ``DEFAULT_ROWS_PER_BUCKET`` rows.

    At least one second: a dominant key is then split into many tasks, while
    tables with one row per key and bucket hold little more than one for each key
    if no key dominates.
    """
    per_key = rows.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count("*").alias("n"), F.min(F.unix_micros(time)).alias("lo"), F.max(F.unix_micros(time)).alias("hi"))
    hot, lo, hi = per_key.agg(F.max("n"), F.min("lo"), F.max("hi")).first()
    width = ((hi or 0) - (lo or 0) + 1) * DEFAULT_ROWS_PER_BUCKET // (hot or 1)
    return int(max(MIN_BUCKET_MICROS, width))


def bucket_counts(rows: DataFrame, key: str, time: str, width: int) -> DataFrame:
    """Number of rows (``_n``) in each bucket ``(_c_key, _c_bucket)`` that holds any."""
    return rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_c_key"), bucket_index(time, width).alias("_c_bucket")).agg(F.count(F.lit(1)).alias("_n"))


def burst_cuts(rows: DataFrame, key: str, time: str, width: int, counts: DataFrame | None = None) -> DataFrame | None:
    """Times (``_cuts``, epoch micros) that cut crowded buckets ``(_c_key, _c_bucket)`` into parts of about equal row count; None if there are none.

    counts: the :func:`bucket_counts` of these rows, if they are stored already.
    """
    counts = bucket_counts(rows, key, time, width) if counts is None else counts
    most, total = counts.agg(F.max("_n"), F.sum("_n")).first()
    limit = max(2 * DEFAULT_ROWS_PER_BUCKET, (total or 0) // MAX_BURSTS)
    if (most or 0) <= limit:
        return None
    crowded = F.broadcast(checkpointed(counts.where(F.col("_n") > limit).drop("_n")))
    dealt = rows.select(F.col(key).alias("_c_key"), bucket_index(time, width).alias("_c_bucket"), F.unix_micros(time).alias("_t"))
    parts = [i / BURST_PARTS for i in range(1, BURST_PARTS)]
    return checkpointed(dealt.join(crowded, ["_c_key", "_c_bucket"]).groupBy("_c_key", "_c_bucket").agg(
        F.array_distinct(F.percentile_approx("_t", parts, 1000)).alias("_cuts")))


def _with_bucket(rows: DataFrame, key: str, time: str, width: int, cuts: DataFrame | None) -> DataFrame:
    """Adds the bucket ``_b`` of each row; buckets of a key follow each other in time."""
    if cuts is None:
        return rows.withColumn("_b", bucket_index(time, width))
    bucket = bucket_index(time, width)
    found = rows.join(F.broadcast(cuts), (F.col(key) == F.col("_c_key")) & (bucket == F.col("_c_bucket")), "left")
    part = F.size(F.filter("_cuts", lambda cut: cut <= F.unix_micros(time)))
    return found.withColumn("_b", bucket * BURST_PARTS + F.when(F.col("_cuts").isNull(), 0).otherwise(part)).drop("_c_key", "_c_bucket", "_cuts")


class TimeBuckets:
    """Deals rows to buckets ``_b``: a hot key has several, one after the other in time, any other key has one.

    With a given width every key is cut.
    """

    def __init__(self, rows: DataFrame, key: str, time: str, width: int | None = None, ranges: DataFrame | None = None):
        """ranges: the stored :func:`key_ranges` of the rows, if the caller has them."""
        self.key, self.hot, self.counts, self.cuts = key, None, None, None
        per_key = checkpointed(key_ranges(rows, key, time)) if ranges is None else ranges
        total, most, lo, hi = per_key.agg(F.sum("n"), F.max("n"), F.min("lo"), F.max("hi")).first()
        self.rows = total or 0
        limit = max(DEFAULT_ROWS_PER_BUCKET, self.rows // MAX_BURSTS)
        any_cut = width is not None or (most or 0) > limit
        if width is None:
            self.hot = F.broadcast(checkpointed(per_key.where(F.col("n") > limit).select("_h_key")))
            width = max(MIN_BUCKET_MICROS, ((hi or 0) - (lo or 0) + 1) * DEFAULT_ROWS_PER_BUCKET // (most or 1))
        self.width = int(width)
        if any_cut:
            cut = self.of_cut_keys(rows)
            self.counts = checkpointed(bucket_counts(cut, key, time, self.width))
            self.cuts = burst_cuts(cut, key, time, self.width, self.counts)

    def filled(self) -> DataFrame:
        """The buckets ``(_k, _b)`` of cut keys that hold rows; of a crowded bucket all parts."""
        if self.counts is None:  # no key is cut
            return self.hot.select(F.col("_h_key").alias("_k"), F.lit(0).cast("bigint").alias("_b"))
        if self.cuts is None:
            return self.counts.select(F.col("_c_key").alias("_k"), F.col("_c_bucket").alias("_b"))
        found = self.counts.join(F.broadcast(self.cuts), ["_c_key", "_c_bucket"], "left")
        parts = F.sequence(F.lit(0), F.when(F.col("_cuts").isNull(), 0).otherwise(F.size("_cuts")))
        return found.select(F.col("_c_key").alias("_k"), F.explode(F.transform(parts, lambda part: F.col("_c_bucket") * BURST_PARTS + part)).alias("_b"))

    def of_cut_keys(self, rows: DataFrame) -> DataFrame:
        """Rows of the keys that have several buckets."""
        return rows if self.hot is None else rows.join(self.hot, F.col(self.key) == F.col("_h_key"), "left_semi")

    def deal(self, rows: DataFrame, time: str) -> DataFrame:
        """Adds the bucket ``_b`` of each row."""
        if self.counts is None:
            return rows.withColumn("_b", F.lit(0).cast("bigint"))
        if self.hot is None:
            return _with_bucket(rows, self.key, time, self.width, self.cuts)
        marked = _with_bucket(rows.join(self.hot, F.col(self.key) == F.col("_h_key"), "left"), self.key, time, self.width, self.cuts)
        return marked.withColumn("_b", F.when(F.col("_h_key").isNotNull(), F.col("_b")).otherwise(0)).drop("_h_key")


def _clipped_intervals(changes, lo, hi_excl):
    """Validity intervals (tombstones included) clipped to ``[lo, hi_excl)`` as epoch micros ``_start``/``_end``."""
    intervals = validity_intervals(changes, keep_tombstones=True)
    start = F.greatest(F.unix_micros("valid_from"), F.lit(lo))
    end = F.least(F.coalesce(F.unix_micros("valid_to"), F.lit(hi_excl)), F.lit(hi_excl))
    return intervals.withColumn("_start", start).withColumn("_end", end).where(F.col("_start") < F.col("_end"))


def _dense_key_widths(clipped, default_width, per_bucket=DEFAULT_INTERVALS_PER_BUCKET,
                      max_keys=DEFAULT_MAX_DENSE_KEYS):
    """Finer bucket widths for keys whose factor changes often, so each bucket holds about
    ``per_bucket`` intervals; other keys keep ``default_width``.

    A key needs its own width only when it has more than ``per_bucket`` intervals per default
    bucket, so the table has at most (intervals / per_bucket) rows; it is counted before it is
    broadcast, and ``None`` is returned above ``max_keys``.
    """
    per_key = clipped.groupBy("key").agg(F.count("*").alias("_n"), F.min("_start").alias("_lo"),
                                         F.max("_end").alias("_hi"))
    width = F.greatest(F.lit(MIN_BUCKET_MICROS), ((F.col("_hi") - F.col("_lo")) * per_bucket / F.col("_n")).cast("bigint"))
    dense = per_key.select("key", width.alias("_w")).where(F.col("_w") < F.lit(default_width))
    if dense.count() > max_keys:
        return None
    return dense


def _with_buckets(clipped, widths, default_width):
    """Intervals with the array of buckets (of their key's width) they overlap."""
    w = F.coalesce(F.col("_w"), F.lit(default_width))
    return clipped.join(F.broadcast(widths), "key", "left").withColumn(
        "_buckets",
        F.sequence(
            ((F.col("_start") - F.pmod("_start", w)) / w).cast("bigint"),
            ((F.col("_end") - 1 - F.pmod(F.col("_end") - 1, w)) / w).cast("bigint"),
        ),
    ).drop("_w")


def _interval_join(left, intervals, widths, default_width, key, time, right_columns, how, broadcast, distinct_on):
    exploded = intervals.withColumn("_bucket", F.explode("_buckets"))
    right = exploded.select(
        F.col("key").alias("_r_key"), F.col("_bucket").alias("_r_bucket"),
        F.col("valid_from").alias("_r_from"), F.col("valid_to").alias("_r_to"),
        *[F.col(src).alias(f"_r_{dst}") for src, dst in right_columns.items()],
    )
    if broadcast:
        right = F.broadcast(right)

    # Each left row uses its key's bucket width (the dense-key table is small and counted).
    lw = left.join(F.broadcast(widths.withColumnRenamed("key", "_w_key")), F.col(key) == F.col("_w_key"), "left")
    m = F.unix_micros(time)
    w = F.coalesce(F.col("_w"), F.lit(default_width))
    lb = lw.withColumn("_l_bucket", ((m - F.pmod(m, w)) / w).cast("bigint")).drop("_w", "_w_key")
    cond = (
        (lb[key] == right["_r_key"]) & (lb["_l_bucket"] == right["_r_bucket"])
        & (lb[time] >= right["_r_from"]) & (right["_r_to"].isNull() | (lb[time] < right["_r_to"]))
    )
    joined = lb.join(right, cond, how)
    if distinct_on:
        # Copies share key and time, hence bucket: after a shuffled join, deduplicating on
        # (key, bucket, id) reuses its partitioning; after a broadcast join the id alone is cheapest.
        joined = joined.dropDuplicates([distinct_on] if broadcast else [key, "_l_bucket", distinct_on])
    out_cols = [F.col(c) for c in left.columns] + [F.col(f"_r_{dst}").alias(dst) for dst in right_columns.values()]
    return joined.select(*out_cols)


_CHANGE_FIELDS = {"signalscalefactor": "signalscalefactor", "seq": "seq", "valid_from": "ts", "deleted": "deleted"}


def _sweep_join(left, changes, key, time, right_columns, how, buckets, distinct_on):
    if "valid_to" in right_columns:
        raise ValueError("the sweep plan does not produce valid_to")
    usable = changes.where(F.col(key).isNotNull())
    dealt = buckets.deal(left, time)
    rstruct = F.struct(*[F.col(_CHANGE_FIELDS[src]).alias(dst) for src, dst in right_columns.items()])
    rtype = usable.select(rstruct).schema[0].dataType

    def as_changes(rows):
        return buckets.deal(rows, "ts").select(F.col(key).alias("_k"), "_b", F.struct("ts", "seq").alias("_ord"), rstruct.alias("_r"))

    # Flat union rows: left columns other than key and time travel as plain columns
    # (null on change rows); a change travels as one struct (null on left rows).
    carried = [c for c in left.columns if c not in (key, time)]
    types = dict(left.dtypes)
    l_side = dealt.select(F.col(key).alias("_k"), "_b", F.lit(1).alias("_phase"),
                         F.col(time).alias("_t"), F.lit(1).alias("_side"), F.lit(None).cast("bigint").alias("_o"),
                         *[F.col(c).alias(f"_l_{c}") for c in carried], F.lit(None).cast(rtype).alias("_r"))
    nulls = [F.lit(None).cast(types[c]).alias(f"_l_{c}") for c in carried]
    r_side = as_changes(usable).select("_k", "_b", F.lit(1).alias("_phase"), F.col("_ord.ts").alias("_t"), F.lit(0).alias("_side"),
                      F.col("_ord.seq").alias("_o"), *nulls, "_r")
    union = l_side.unionByName(r_side).unionByName(_carry_side(usable, buckets, as_changes, rtype, nulls))
    # Keys often begin alike; a sort compares the number first, which tells most of them apart.
    # Copies share key and time, hence bucket, and follow each other in this order.
    order = Window.partitionBy("_h", "_k", "_b").orderBy("_phase", "_t", "_side", "_o", *([f"_l_{distinct_on}"] if distinct_on else []))
    u = spread(union, buckets.rows, "_k", "_b").withColumn("_h", F.xxhash64("_k", "_b")).withColumn(
        "_m", F.last("_r", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    if distinct_on:
        copy = (F.lag("_side").over(order) == 1) & F.lag(f"_l_{distinct_on}").over(order).eqNullSafe(F.col(f"_l_{distinct_on}"))
        u = u.withColumn("_copy", F.coalesce(copy, F.lit(False)))
    u = u.where((F.col("_side") == 1) & ~F.col("_copy") if distinct_on else F.col("_side") == 1)
    if how == "inner":
        u = u.where(F.col("_m").isNotNull())
    names = list(right_columns.values())
    flat = u.select("_k", F.col("_t").alias(time), *[F.col(f"_l_{c}").alias(c) for c in carried],
                    *[F.col(f"_m.{n}").alias(n) for n in names])
    return flat.withColumnRenamed("_k", key).select(*left.columns, *names)


def _carry_side(usable, buckets, as_changes, rtype, nulls):
    """The change in force at the start of each bucket that holds left rows: the last one of the key's latest earlier bucket with changes."""
    last_per_bucket = as_changes(buckets.of_cut_keys(usable)).groupBy("_k", "_b").agg(F.max_by("_r", "_ord").alias("_last"), F.lit(1).alias("_kind"))
    left_buckets = buckets.filled().select("_k", "_b", F.lit(None).cast(rtype).alias("_last"), F.lit(0).alias("_kind"))
    per_key = Window.partitionBy("_k").orderBy("_b", "_kind").rowsBetween(Window.unboundedPreceding, -1)
    carry = (left_buckets.unionByName(last_per_bucket)
             .withColumn("_carry", F.last("_last", ignorenulls=True).over(per_key))
             .where((F.col("_kind") == 0) & F.col("_carry").isNotNull()))
    return carry.select("_k", "_b", F.lit(0).alias("_phase"), F.lit(None).cast("timestamp").alias("_t"), F.lit(0).alias("_side"),
                        F.lit(None).cast("bigint").alias("_o"), *nulls, F.col("_carry").alias("_r"))


def _window_join(left, changes, key, time, right_columns, how):
    intervals_cols = {
        "signalscalefactor": F.col("signalscalefactor"), "seq": F.col("seq"), "valid_from": F.col("ts"),
        "deleted": F.col("deleted"),
    }
    usable = changes.where(F.col(key).isNotNull())
    rstruct = F.struct(*[intervals_cols[src].alias(dst) for src, dst in right_columns.items() if src != "valid_to"])
    lstruct = F.struct(*[F.col(c) for c in left.columns])
    l_side = left.select(F.col(key).alias("_k"), F.col(time).alias("_t"), F.lit(1).alias("_side"),
                         F.lit(None).cast("bigint").alias("_o"), lstruct.alias("_l"),
                         F.lit(None).cast(usable.select(rstruct).schema[0].dataType).alias("_r"))
    r_side = usable.select(F.col(key).alias("_k"), F.col("ts").alias("_t"), F.lit(0).alias("_side"),
                           F.col("seq").alias("_o"), F.lit(None).cast(left.select(lstruct).schema[0].dataType).alias("_l"),
                           rstruct.alias("_r"))
    w = Window.partitionBy("_k").orderBy("_t", "_side", "_o").rowsBetween(Window.unboundedPreceding, 0)
    u = l_side.unionByName(r_side).withColumn("_m", F.last("_r", ignorenulls=True).over(w)).where(F.col("_side") == 1)
    if how == "inner":
        u = u.where(F.col("_m").isNotNull())
    names = [dst for src, dst in right_columns.items() if src != "valid_to"]
    return u.select(*[F.col(f"_l.{c}").alias(c) for c in left.columns], *[F.col(f"_m.{n}").alias(n) for n in names])
