"""Connected components of a link table, by alternating star contractions.

Each round points every node at the smallest neighbour it can see, first among
all its neighbours and then among the smaller ones. Rounds end when the links
form stars: one root each, that is no other root's child. All steps are grouped minima and
equi-joins, so a node with very many links is aggregated before the shuffle and
split by adaptive execution in the joins.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecost.session import checkpointed


def unite(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Points all members of linked groups at their smallest position."""
    while len(a):
        left, right = roots[a], roots[b]
        low = np.minimum(left, right)
        if (left == right).all():
            break
        np.minimum.at(roots, left, low)
        np.minimum.at(roots, right, low)
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _is_stars(links: DataFrame) -> bool:
    """Whether every child has one parent and no parent is a child."""
    roles = links.select(F.col("child").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("parent").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    seen = roles.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of links (a, b), component being the smallest node reachable.

    Only nodes that are not their component's smallest are returned; links
    with a null end and links of a node to itself say nothing and are ignored.
    """
    oriented = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("child"), F.least("a", "b").alias("parent")
    )
    links = checkpointed(oriented.distinct())
    while not _is_stars(links):
        both = links.unionByName(links.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
        lowest = both.groupBy("child").agg(F.min("parent").alias("low")).select(
            "child", F.least("child", "low").alias("low")
        )
        large = (
            both.join(lowest, "child").where(F.col("parent") > F.col("child"))
            .select(F.col("parent").alias("child"), F.col("low").alias("parent")).distinct()
        )
        lowest = large.groupBy("child").agg(F.min("parent").alias("low"))
        small = large.join(lowest, "child").select(
            F.explode(F.array(
                F.struct(F.col("parent").alias("child"), F.col("low").alias("parent")),
                F.struct(F.col("child"), F.col("low").alias("parent")),
            )).alias("link")
        ).select("link.*").where(F.col("child") != F.col("parent"))
        links = checkpointed(small.distinct())
    return links.select(F.col("child").alias("node"), F.col("parent").alias("component"))
