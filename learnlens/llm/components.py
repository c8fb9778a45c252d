"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlens.llm.tables import join_groups, written


def _distinct_links(rows: DataFrame, name: str) -> DataFrame:
    return written(rows.where("high != low").distinct(), name)


def _nearest(links: DataFrame, key: str) -> DataFrame:
    """Per node: its smallest neighbour and the number of links that name it in ``key``."""
    both = links.select(F.col(key).alias("node"), F.col("low" if key == "high" else "high").alias("other"), F.lit(1).alias("n"))
    if key == "low":
        both = both.union(links.select("high", "low", F.lit(0)))
    return written(both.groupBy("node").agg(F.min("other").alias("near"), F.sum("n").alias("n")).where("n > 0")
                   .withColumnRenamed("node", key), "nearest")


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach.

    ``links`` has two long columns, in any order, with repeats and loops allowed;
    nodes without a link to another node are not in the result (``node``, ``component``).

    Alternates two steps until nothing changes: every larger neighbour of a node is
    linked to the smallest one instead, then every smaller one is. The links end as
    stars around the smallest nodes. Each step is written, so a lost executor costs one step.
    """
    a, b = links.columns
    links = _distinct_links(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")), "links")
    mark = None
    while True:
        near = _nearest(links, "low")
        links = _distinct_links(join_groups(links, near, "low", "n", "high").select(
            "high", F.least("near", "low").alias("low")), "links")
        near = _nearest(links, "high")
        lower = join_groups(links, near, "high", "n", "low").select(F.col("low").alias("high"), F.col("near").alias("low"))
        links = _distinct_links(lower.union(near.select("high", "near")), "links")
        now = links.agg(F.count("low"), F.sum(F.xxhash64("high", "low").cast("decimal(20)"))).first()
        if now == mark:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
        mark = now
