"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, and the
number of steps is logarithmic rather than linear in the length of the longest path.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookups import lookup_join
from tillhouse.operators.skew import coalesce_for_write
from tillhouse.scratch import materialize


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component. Roots have no row of their own.

    `raw_edges` has two columns holding the endpoints of undirected edges. Null endpoints and self-loops are ignored.
    """
    src, dst = raw_edges.columns
    edges = _materialize_edges(
        raw_edges.select(
            F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
        ),
        raw_edges,
    )
    while not _is_forest_of_stars(edges):
        edges = _materialize_edges(
            _small_star(_materialize_edges(_large_star(edges), edges)), edges
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour, if that is smaller than the node."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = lookup_join(edges, _min_neighbours(edges), ["high"])
    return joined.select(new_high.alias("high"), F.col("smallest").alias("low"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("neighbours")
    )
    return degrees.where("is_high = 1 AND neighbours > 1").isEmpty()


def _materialize_edges(edges: DataFrame, source: DataFrame) -> DataFrame:
    return materialize(
        coalesce_for_write(edges.where("high <> low").distinct(), source)
    )
