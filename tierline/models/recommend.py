"""Top-k recommendations of products a user hasn't seen.

Products are grouped into clusters (`aisle`) learned from users' product-to-product transitions. A
product's score is the user's affinity for its cluster times its popularity within that cluster.
The ranking within a cluster is therefore the same for all users, so the exact top k can be found
among the top few products of each cluster, without cross joining users with the catalogue.
"""

from datetime import date
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    asc,
    bit_xor,
    coalesce,
    col,
    count_distinct,
    datediff,
    desc,
    exp,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tierline.functions.times import date_literal, utc_date
from tierline.operators.frames import join_null_safe, join_totals
from tierline.operators.ranks import compute_distribution, top_k_per_group
from tierline.operators.timeline import with_next_events
from tierline.runtime import checkpoint_to_shared_dir, staged, staging_folder

# A user's candidate ranks in a pool are generated in blocks of this size, so no row or task holds them all.
RANKS_PER_BLOCK = 1_024

# The weight of a product interaction decays to 1/e after this many days.
INTEREST_DECAY_DAYS = 60

# Strength of the global popularity prior given to every user, as a pseudo-count of products.
PRIOR_PRODUCTS = 2.0


def recommend_products(silver: DataFrame, cutoff: date, k: int = 10) -> DataFrame:
    """Recommend `k` unseen products per user, training only on events before the cutoff."""
    age_days = datediff(date_literal(cutoff), utc_date("event_ts"))
    history = silver.filter(isnotnull("product_id") & (age_days > 0))
    interactions = checkpoint_to_shared_dir(
        history.groupBy("user_id", "product_id").agg(
            exp(-F.min(age_days) / INTEREST_DECAY_DAYS).alias("interest")
        )
    )
    catalogue = checkpoint_to_shared_dir(
        interactions.groupBy("product_id")
        .agg(F.count("*").alias("users"))
        .join(cluster_products(history), "product_id", "left")
        .withColumn("aisle", coalesce("aisle", "product_id"))
    )
    return rank_unseen_products(interactions, catalogue, k)


def cluster_products(events: DataFrame) -> DataFrame:
    """Cluster products by label propagation on the graph of within-session transitions.

    Each product joins the cluster with the highest modularity gain. It can only join a cluster whose
    volume (total degree) is at least that of its own, which prevents label oscillation. Iteration
    stops when a label assignment repeats, which happens immediately if no label changes.
    """
    transitions = with_next_events(events, ["product_id"]).filter(
        col("next_1.product_id") != col("product_id")
    )
    endpoints = array("product_id", "next_1.product_id")
    pairs = transitions.groupBy(
        array_min(endpoints).alias("a"), array_max(endpoints).alias("b")
    ).agg(count_distinct("user_id").alias("weight"))
    symmetric_edges = array(
        struct(col("a").alias("product_id"), col("b").alias("neighbour")),
        struct(col("b").alias("product_id"), col("a").alias("neighbour")),
    )
    with staging_folder(events.sparkSession, "aisles") as staging_dir:
        edges = staged(
            pairs.select(inline(symmetric_edges), "weight"), f"{staging_dir}/links"
        )
        total_weight = edges.agg(F.sum("weight")).first()[0] or 1
        labels = edges.groupBy("product_id").agg(F.sum("weight").alias("degree"))
        labels = labels.withColumn("aisle", col("product_id"))
        seen_digests = set()
        for iteration in count():
            labels = staged(labels, f"{staging_dir}/{iteration}")
            digest = labels.agg(bit_xor(xxhash64("product_id", "aisle"))).first()[0]
            if digest in seen_digests:
                return checkpoint_to_shared_dir(labels.drop("degree"))
            seen_digests.add(digest)
            labels = _propagate_labels(edges, labels, total_weight)


def _propagate_labels(
    edges: DataFrame, labels: DataFrame, total_weight: int
) -> DataFrame:
    volumes = labels.groupBy("aisle").agg(F.sum("degree").alias("volume"))
    current = join_totals(labels, volumes, "aisle").select(
        "product_id",
        "degree",
        col("aisle").alias("own"),
        col("volume").alias("own_volume"),
    )
    neighbour_labels = edges.join(
        labels.select(col("product_id").alias("neighbour"), "aisle"), "neighbour"
    )
    self_labels = labels.select("product_id", "aisle", lit(0).alias("weight"))
    volume_excluding_self = col("volume") - when(
        col("aisle") == col("own"), col("degree")
    ).otherwise(0)
    modularity_gain = col("weight") - col("degree") * (
        volume_excluding_self / total_weight
    )
    candidates = (
        neighbour_labels.drop("neighbour")
        .unionByName(self_labels)
        .groupBy("product_id", "aisle")
    )
    return (
        join_totals(candidates.agg(F.sum("weight").alias("weight")), volumes, "aisle")
        .join(current, "product_id")
        .filter(col("volume") >= col("own_volume"))
        .groupBy("product_id", "degree")
        .agg(F.max(struct(modularity_gain, "aisle"))["aisle"].alias("aisle"))
    )


def rank_unseen_products(
    interactions: DataFrame, catalogue: DataFrame, k: int
) -> DataFrame:
    """Return the exact top `k` unseen products for each user.

    `interactions` has `user_id`, `product_id` and `interest`; `catalogue` has `product_id`, `aisle`
    and `users`. Each cluster is a candidate pool (`shelf`), and a global pool (null) covers clusters
    the user hasn't interacted with. A user who has seen n products in a pool needs its top n + k.
    """
    pool = explode(array("aisle", lit(None))).alias("shelf")
    # Add jitter from the hashed ID to spread out the many products with the same user count.
    tie_break = pmod(xxhash64("product_id"), lit(1 << 20)) / (1 << 30)
    pool_products = catalogue.select(
        "product_id", "users", (-col("users") - tie_break).alias("order"), pool
    )
    ranked = join_null_safe(
        pool_products,
        compute_distribution(pool_products, ["shelf"], "order"),
        ["shelf", "order"],
    )
    pool_stats = pool_products.groupBy("shelf").agg(
        F.sum("users").alias("shelf_users"), F.count("*").alias("size")
    )
    affinities = (
        interactions.join(catalogue, "product_id")
        .select("user_id", "interest", pool)
        .groupBy("user_id", "shelf")
        .agg(F.sum("interest").alias("interest"), F.count("*").alias("seen"))
    )
    affinity = when(isnull("shelf"), 0.0).otherwise(
        col("interest") / col("shelf_users")
    )
    prior = PRIOR_PRODUCTS / catalogue.agg(F.sum("users")).scalar()
    last_rank = least(col("seen") + k, "size") - 1
    block_start = col("first")
    block_starts = sequence(
        lit(0).cast("long"), last_rank, lit(RANKS_PER_BLOCK).cast("long")
    )
    blocks = join_null_safe(
        affinities, pool_stats.hint("rebalance"), ["shelf"]
    ).withColumn("first", explode(block_starts))
    block_ranks = sequence(
        block_start, least(block_start + RANKS_PER_BLOCK - 1, last_rank)
    )
    candidate_ranks = blocks.repartition("user_id", "shelf", "first").select(
        "user_id",
        "shelf",
        (affinity + prior).alias("taste"),
        explode(block_ranks).alias("below"),
    )
    candidates = (
        join_null_safe(candidate_ranks, ranked, ["shelf", "below"])
        .groupBy("user_id", "product_id")
        .agg(F.max(col("taste") * col("users")).alias("score"))
        .join(interactions, ["user_id", "product_id"], "left_anti")
    )
    top_k = top_k_per_group(
        candidates, ["user_id"], [desc("score"), asc("product_id")], k
    )
    return top_k.select("user_id", "place", "product_id", "score")
