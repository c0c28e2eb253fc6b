"""Distributed connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthstat.llm.joins import salted_join
from hearthstat.llm.staging import StagingArea
from hearthstat.operators.joins import MAX_BROADCAST_ROWS


def connected_components(links: DataFrame, staging: StagingArea) -> DataFrame:
    """Return the ``root`` (smallest reachable node) of every non-root ``node`` that has an edge.

    ``links`` is an edge list with two bigint columns. In each iteration, every node takes its smallest neighbour as
    its parent. The edge to the parent is redirected to the grandparent, and any other edge to the parents of its
    endpoints, until every component is a star. The edge count never grows and path lengths halve (Liu and Tarjan,
    "Simple concurrent labeling algorithms for connected components", 2019).
    """
    endpoints_df = links.toDF("a", "b").withColumn("moved", F.lit(True))
    previous_dfs = []
    while True:
        oriented_df = endpoints_df.filter("a != b").selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low", "moved"
        )
        edges_df = staging.store(
            oriented_df.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
        staging.discard(*previous_dfs)
        previous_dfs = [edges_df]
        edge_count, changed_count = edges_df.select(
            F.count("*"), F.count_if("moved")
        ).first()
        if not changed_count:
            return edges_df.selectExpr("high AS node", "low AS root")
        endpoints_df = _join_parents(edges_df, edge_count).selectExpr(
            "IF(low = high_parent, high, high_parent) AS a",
            "coalesce(low_parent, low) AS b",
            "low != high_parent OR low_parent IS NOT NULL AS moved",
        )


def _join_parents(edges_df: DataFrame, size: int) -> DataFrame:
    parents_df = edges_df.groupBy("high").agg(F.min("low"))
    joined_df = edges_df
    for join_key in ("high", "low"):
        lookup_df = parents_df.toDF(join_key, f"{join_key}_parent")
        if size <= MAX_BROADCAST_ROWS:
            joined_df = joined_df.join(F.broadcast(lookup_df), join_key, "left")
        else:
            joined_df = salted_join(
                joined_df,
                lookup_df,
                [join_key],
                "left",
                edges_df.groupBy(join_key).count(),
            )
    return joined_df
