"""Find item pairs that co-occur in at least two baskets, without a full self-join.

Such a pair is a four-cycle in the bipartite basket-item graph. Following Chiba and Nishizeki
("Arboricity and subgraph listing algorithms", 1985), each edge is expanded through its
lower-degree endpoint. This avoids self-joining a huge basket or the many baskets of a popular
item. Results are exact: no basket or item is capped or dropped.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from tierline.operators.frames import join_totals
from tierline.runtime import checkpoint_to_shared_dir

# Baskets up to this size are always cheap to self-join, regardless of item frequency.
MAX_SMALL_BASKET_SIZE = 32


def count_recurring_pairs(
    basket_items_df: DataFrame,
    item_counts_df: DataFrame,
    max_small_basket_size: int = MAX_SMALL_BASKET_SIZE,
) -> DataFrame:
    """Count the shared `baskets` of each unordered pair (`item`, `other`) that has at least two.

    `basket_items_df` has distinct (`basket`, `item`) rows, and `item_counts_df` has the number of
    `baskets` per item. Both are read more than once. `other` is the less frequent item of the pair.
    """
    recurring_df = item_counts_df.filter(col("baskets") > 1).withColumnRenamed(
        "baskets", "degree"
    )
    edges_df = join_totals(basket_items_df, recurring_df, "item")
    sizes_df = (
        edges_df.groupBy("basket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    is_heavy = col("size") > greatest("degree", lit(max_small_basket_size))
    edges_df = checkpoint_to_shared_dir(
        join_totals(edges_df, sizes_df, "basket").select(
            "basket", "item", "degree", is_heavy.alias("heavy")
        )
    )
    heavy_edges_df = edges_df.filter("heavy")

    # Count a basket here if its edge to the pair's more frequent item is light.
    light_pairs_df = _join_rarer_items(
        edges_df.filter(~col("heavy")), edges_df, ["basket"]
    )
    # Otherwise both edges are heavy. Pairs that occur only in such baskets are found by intersecting them.
    overlaps_df = _find_basket_overlaps(heavy_edges_df)
    overlap_pairs_df = _join_rarer_items(
        overlaps_df, overlaps_df, ["basket", "other_basket"]
    )
    candidates_df = checkpoint_to_shared_dir(
        light_pairs_df.withColumn("baskets", lit(1))
        .unionByName(overlap_pairs_df.withColumn("baskets", lit(0)))
        .groupBy("item", "other")
        .agg(F.sum("baskets").alias("baskets"))
    )

    heavy_baskets_df = heavy_edges_df.select("basket", "item")
    heavy_pairs_df = (
        candidates_df.join(heavy_baskets_df, "item")
        .join(
            heavy_baskets_df.withColumnRenamed("item", "other"),
            ["basket", "other"],
            "left_semi",
        )
        .select("item", "other", lit(1).alias("baskets"))
    )
    totals_df = (
        candidates_df.unionByName(heavy_pairs_df)
        .groupBy("item", "other")
        .agg(F.sum("baskets").alias("baskets"))
    )
    return totals_df.filter(col("baskets") > 1)


def _join_rarer_items(
    left_df: DataFrame, right_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Pair each item with the less frequent items in `right_df` that share its join keys, breaking ties by item."""
    others_df = right_df.select(
        *join_keys, col("item").alias("other"), col("degree").alias("other_degree")
    )
    is_rarer = (col("other_degree") < col("degree")) | (
        (col("other_degree") == col("degree")) & (col("other") < col("item"))
    )
    return left_df.join(others_df, join_keys).filter(is_rarer).select("item", "other")


def _find_basket_overlaps(heavy_edges_df: DataFrame) -> DataFrame:
    """Return the items shared by each pair of baskets. On a heavy edge, item degree is less than basket size."""
    others_df = heavy_edges_df.select("item", col("basket").alias("other_basket"))
    return heavy_edges_df.join(others_df, "item").filter(
        col("basket") < col("other_basket")
    )
