"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.frames import materialize_compact
from tillcast.sources.workspace import release_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the smallest node in its component.

    Roots themselves are omitted. Every step is a partial aggregation or a join between materialized tables, so
    high-degree nodes are split across tasks, and losing an executor requires recomputing at most one step.
    """
    # The edge count never increases, so the initial count is an upper bound for every step.
    (src_col, dst_col), edge_count = edges.columns, edges.count()

    def materialize_edges(df: DataFrame) -> DataFrame:
        return materialize_compact(df.filter("node > root").distinct(), edge_count)

    edges = materialize_edges(
        edges.select(
            F.greatest(src_col, dst_col).alias("node"),
            F.least(src_col, dst_col).alias("root"),
        )
    )
    while not _is_forest_of_stars(edges):
        for step in (_small_star, _large_star):
            previous_edges = edges
            min_neighbours = materialize_compact(
                edges.groupBy("node").agg(F.min("root").alias("smallest")), edge_count
            )
            edges = materialize_edges(step(previous_edges, min_neighbours))
            release_materialized(previous_edges, min_neighbours)
    return edges


def _large_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    joined_df = edges.join(smallest.withColumnRenamed("node", "root"), "root", "left")
    return joined_df.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    node_to_link = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return edges.join(smallest, "node").select(
        node_to_link.alias("node"), F.col("smallest").alias("root")
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge, meaning the algorithm has converged."""
    endpoints_df = edges.selectExpr("stack(2, node, true, root, false) AS (end, hangs)")
    return (
        endpoints_df.groupBy("end")
        .agg((F.bool_or("hangs") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .count()
        == 0
    )
