"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, when

from fundspark.operators.joins import with_group_aggregates
from fundspark.sources.folders import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges `(a, b)`, map each `node` to its `root`, the smallest node in its component.

    Root nodes have no row of their own. The number of iterations is logarithmic in component size.
    Each iteration is materialized, so losing an executor recomputes at most one iteration.
    """
    edges = input_edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node")).toDF("node", "neighbour")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    not_converged = (F.min("neighbour") < col("node")) & (count("*") > 1)
    return (
        edges_by_node.agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _with_min_neighbour(edges: DataFrame, neighbour_col: str) -> DataFrame:
    # Force a sort-merge join; broadcasts would accumulate on the driver, two per iteration.
    hinted = edges.hint("merge")
    return with_group_aggregates(
        hinted, ["node"], {"smallest": F.min(neighbour_col)}, spread_by=neighbour_col
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(
        _symmetrize_edges(edges), "neighbour"
    ).filter("neighbour > node")
    return (
        larger_neighbours.select("neighbour", least("smallest", "node"))
        .toDF("node", "root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return (
        _with_min_neighbour(edges, "root")
        .select(source_node, "smallest")
        .toDF("node", "root")
        .distinct()
    )
