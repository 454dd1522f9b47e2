"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

A node's neighbors are aggregated to their minimum and never collected into a list, so high-degree
nodes are safe. The number of iterations grows with the logarithm of the component size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from tripcast.sources.storage import Location, materialize


def _min_neighbors(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(join_key, "lowest")


def _large_star(edges: DataFrame, scratch: Location) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's smallest lower neighbor, if any."""
    joined = edges.join(
        materialize(_min_neighbors(edges, "low"), scratch), "low", "left"
    )
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, scratch: Location) -> DataFrame:
    """Connect each node and its lower neighbors to the smallest of those neighbors."""
    joined = edges.join(materialize(_min_neighbors(edges, "high"), scratch), "high")
    endpoint = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(endpoint.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no edge's high endpoint appears in another edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node").groupBy("node")
    is_internal = bool_or(col("end") == "high") & (count("*") > 1)
    return endpoints.agg(is_internal.alias("inner")).filter(col("inner")).count() == 0


def connected_components(pairs: DataFrame, scratch: Location) -> DataFrame:
    """Return ``node`` and ``component`` for the graph with edges ``(a, b)``.

    The component id is its smallest node, which is omitted from the output. Each iteration is
    materialized in ``scratch`` to truncate the lineage and let Spark split skewed joins.
    """
    endpoints = greatest("a", "b").alias("high"), least("a", "b").alias("low")
    edges = pairs.filter(col("a") != col("b")).select(*endpoints)
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges, scratch), scratch), scratch)
    return edges.toDF("node", "component")
