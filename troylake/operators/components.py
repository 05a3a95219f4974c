"""Connected components using alternating large-star and small-star contraction.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with
the logarithm of a component's size rather than with its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from troylake.session import Workspace


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its connected component.

    Roots and isolated nodes have no row in the result.
    """
    endpoints = edges.columns
    links = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    ).filter("node != root")
    with Workspace("links") as workspace:
        links = workspace.spool(links)
        while not _is_star_forest(links):
            previous_links, links = links, workspace.spool(
                _small_star(_large_star(links))
            )
            workspace.discard(previous_links)
        return workspace.keep(links)


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node of its neighbourhood."""
    min_roots = links.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return links.join(min_roots, "root", "left").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    min_roots = links.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return (
        links.join(min_roots, "node")
        .select(source_node.alias("node"), col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints = links.select(posexplode(array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        count_if(col("side") == 0).alias("smaller"), count("*").alias("all")
    )
    return degrees.filter((col("smaller") > 0) & (col("all") > 1)).isEmpty()
