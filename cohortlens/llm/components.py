"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """node and label (the least node it is connected to) for the nodes of ``links`` (a, b).

    Every round, a node takes the least label among its neighbours and then the
    label of that label, so the rounds grow with the logarithm of the longest
    path. Labels are written to the shared folder after each round.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("label")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.col("label").alias("old"), F.least("label", "near").alias("next"))
        target = labels.select(F.col("node").alias("next"), F.col("label").alias("jump"))
        labels = written(lower.join(target, "next", "left").select("node", F.least("next", F.coalesce("jump", "next")).alias("label"), "old"), "labels")
        if labels.where("label <> old").isEmpty():
            return labels.select("node", "label")
        labels = labels.select("node", "label")
