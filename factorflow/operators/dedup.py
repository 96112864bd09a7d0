"""Remove records landed more than once.

A record that was landed twice appears as two identical rows sharing its
offset (``seq``), so one row per offset is kept. The shuffle is on ``seq``,
which is nearly unique, so no key skew reaches it; partial aggregation drops
copies that meet in the same map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record offset, all columns unchanged.

    Copies are equal in every column, so whole rows are compared: Spark hashes
    them, where keeping the first row of an offset would sort twice.
    """
    return df.distinct()
