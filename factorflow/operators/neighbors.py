"""Previous / next row within a key, without sorting a whole key in one task.

``lag``/``lead`` over ``Window.partitionBy(key)`` puts every row of a key in one
task, which stalls when one key holds a large share of the log. Here the key is
split into ordered buckets (a range of record time or offset): the window runs
per ``(key, bucket)``, and the first or last row of each bucket is handed to
its neighbouring bucket through a per-key table of bucket edges, whose size is
the number of non-empty buckets of the key, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_neighbor(df: DataFrame, key: str, order: Sequence[str], bucket: Column, fields: Sequence[str],
                  direction: str, alias: str) -> DataFrame:
    """Add struct column ``alias`` holding ``fields`` of the next (``"next"``) or previous
    (``"prev"``) row of the same key in ``order``; null at the key's end.

    ``bucket`` must be monotone in ``order`` within a key (e.g. a floor of the
    first ordering column). Rows with a null key are returned with a null
    neighbour.
    """
    if direction not in ("next", "prev"):
        raise ValueError("direction must be 'next' or 'prev'")
    forward = direction == "next"
    payload = F.struct(*[F.col(f).alias(f) for f in fields])
    order_key = F.struct(*[F.col(c) for c in order])
    d = df.withColumn("_nb_bucket", bucket).withColumn("_nb_payload", payload).withColumn("_nb_order", order_key)
    inner = Window.partitionBy(key, "_nb_bucket").orderBy(*[F.col(c) for c in order])
    shift = F.lead if forward else F.lag
    d = d.withColumn("_nb_inner", shift("_nb_payload").over(inner))

    # The row a bucket hands to its neighbour: its first row when looking
    # forward from the previous bucket, its last row when looking back from the next one.
    edge_agg = F.min_by if forward else F.max_by
    edges = d.where(F.col(key).isNotNull()).groupBy(key, "_nb_bucket").agg(
        edge_agg("_nb_payload", "_nb_order").alias("_nb_edge")
    )
    across = Window.partitionBy(key).orderBy("_nb_bucket")
    edges = edges.withColumn("_nb_carry", shift("_nb_edge").over(across)).select(key, "_nb_bucket", "_nb_carry")

    out = d.join(edges, on=[key, "_nb_bucket"], how="left")
    out = out.withColumn(alias, F.coalesce("_nb_inner", "_nb_carry"))
    return out.drop("_nb_bucket", "_nb_payload", "_nb_order", "_nb_inner", "_nb_carry")
