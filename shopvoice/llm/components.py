"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from shopvoice.operators.joins import match
from shopvoice.sources.scratch import materialize, staging


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node (``high``) to the smallest node in its component (``low``).

    Each input edge must go from a ``high`` node to a smaller ``low`` node. The smallest node of a component has
    no output row. The edge count never grows, and even long chains converge in few iterations. Each iteration is
    written to the shared scratch directory. Adjacency lists are never collected: minima are aggregated before
    the shuffle, and the joins are eligible for Spark's skew handling on high-degree nodes.
    """
    spark = edges.sparkSession
    with staging(spark) as stage:
        while True:
            written = stage.write(edges.distinct())
            edges = written.read(spark)
            if not written.rows or _is_star_forest(edges):
                return materialize(edges)
            edges = _small_star(_large_star(edges))


def _find_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_parents = match(
        edges, _find_parents(edges).withColumnRenamed("high", "low"), ["low"]
    )
    return with_parents.select(
        "high", coalesce("parent", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("parent"), col("high")).otherwise(col("low"))
    return match(edges, _find_parents(edges), ["high"], "inner").select(
        new_high.alias("high"), col("parent").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("side", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), count("*").alias("links")
    )
    return not nodes.filter((col("side") == 0) & (col("links") > 1)).count()
