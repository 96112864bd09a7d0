"""Connected components of a link table, by minimum labels with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorflow.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of the links ``(a, b)``; the component is its smallest node.

    Each round gives a node the smallest label among its neighbours and then
    its label's own label, so chains shrink by more than half. Labels and links
    stay in stored tables; the driver sees one count per round.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).filter("a != b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node"))
                .agg(F.min("component").alias("near")))
        hooked = stored(labels.join(near, "node").select(
            "node", F.least("component", "near").alias("component"), (F.col("near") < F.col("component")).alias("moved")), "hooked")
        if not hooked.filter("moved").limit(1).count():
            return labels
        of = hooked.select(F.col("node").alias("component"), F.col("component").alias("further"))
        labels = stored(hooked.join(of, "component").select("node", F.col("further").alias("component")), "labels")
