"""Connected components by alternating star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path of n nodes
converges in about log2(n) iterations, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from tallyhaul.operators.grouping import union_by_name
from tallyhaul.operators.joins import lookup_join
from tallyhaul.sources.scratch import StageMaterializer


def find_component_roots(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each `node` in an edge list to its `root`, the smallest node in its connected component.

    Root nodes have no output row of their own. Edges with a null endpoint are ignored.
    """
    materializer = StageMaterializer()
    edges_df = materializer.advance(
        df.where(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).alias("high"),
            least(src_col, dst_col).alias("low"),
        )
        .distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materializer.advance(_small_star(_large_star(edges_df)))
    return edges_df.select(col("high").alias("node"), col("low").alias("root"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbor, if smaller."""
    min_neighbors_df = edges_df.groupBy("high").agg(F.min("low").alias("smallest"))
    joined_df = lookup_join(
        edges_df, min_neighbors_df.withColumnRenamed("high", "low"), "low", "left"
    )
    return joined_df.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbors to the smallest of them."""
    min_neighbors_df = edges_df.groupBy("high").agg(F.min("low").alias("smallest"))
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return (
        lookup_join(edges_df, min_neighbors_df, "high")
        .select(new_high.alias("high"), col("smallest").alias("low"))
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    endpoints_df = union_by_name(
        edges_df.select(col("high").alias("node"), lit(True).alias("has_smaller")),
        edges_df.select(col("low").alias("node"), lit(False).alias("has_smaller")),
    )
    not_converged = bool_or("has_smaller") & (count("*") > 1)
    return (
        endpoints_df.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .where("unsettled")
        .isEmpty()
    )
