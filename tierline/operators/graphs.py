"""Iterative graph algorithms. Each iteration is materialised, so executor loss recomputes only one iteration."""

from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    least,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from tierline.operators.frames import join_totals
from tierline.runtime import (
    cached,
    checkpoint_to_shared_dir,
    settings,
    staged,
    staging_folder,
)
from tierline.sources import files

# Short cycles are cheaper, but a system that converges slowly needs long ones.
FIRST_CYCLE_STEPS = 8
MAX_CYCLE_STEPS = 14
MAX_CYCLES = 2_000

# Nodes with too many edges for one task, such as a site's home page, are split into shards.
EDGES_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to the minimum node of its `component`, omitting the minimum nodes themselves.

    `edges` has endpoint columns `a` and `b`. Alternates the large-star and small-star steps of Kiveris
    et al. ("Connected components in MapReduce and beyond", 2014): long chains take logarithmically
    many iterations, and a high-degree node's neighbours are only aggregated, never collected.
    """
    oriented_edges = edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    with staging_folder(edges.sparkSession, "components") as staging_dir:
        oriented_edges = staged(oriented_edges.distinct(), f"{staging_dir}/start")
        for iteration in count():
            if _is_star_forest(oriented_edges):
                return checkpoint_to_shared_dir(
                    oriented_edges.toDF("node", "component")
                )
            oriented_edges = staged(
                _small_star(_large_star(oriented_edges)), f"{staging_dir}/{iteration}"
            )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its lower endpoint."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return join_totals(edges, min_neighbours, "low", "left").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    edges_with_min = join_totals(edges, _min_neighbours(edges), "high")
    return edges_with_min.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a lower node has degree 1."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.min("end").alias("end")
    )
    return degrees.filter((col("end") == 0) & (col("links") > 1)).isEmpty()


def solve_fixed_point(
    constants: DataFrame,
    edges: DataFrame,
    tolerance: float = 1e-10,
    links_per_shard: int = EDGES_PER_TASK,
) -> DataFrame:
    """Solve x = b + Wx for a non-negative weight matrix W with spectral radius below 1.

    `constants` has `node` and `b`, and `edges` has `source`, `target` and `weight`: a node's `x` is
    its `b` plus the weighted `x` of its sources. Edges are partitioned once, and each step shuffles
    only node values. After each cycle of steps, the next estimate is extrapolated from the step deltas
    (reduced rank extrapolation), which takes far fewer steps than plain fixed-point iteration. Only a
    small matrix of inner products is collected to the driver.
    """
    spark = edges.sparkSession
    with staging_folder(spark, "fixed-point") as staging_dir:
        system = staged(
            _shard_system(constants, edges, links_per_shard), f"{staging_dir}/system"
        )
        estimate = system.filter(isnotnull("b")).selectExpr(
            "source AS node", "shards", "b AS x"
        )
        # Every step has the same known size and no hot keys, so adaptive query execution has no benefit.
        n_partitions = system.count() // EDGES_PER_TASK + 1
        conf_overrides = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": n_partitions,
        }
        with settings(spark, conf_overrides), cached(
            system.repartition(n_partitions, "source", "shard")
        ) as partitioned:
            for cycle in range(MAX_CYCLES):
                n_steps = min(FIRST_CYCLE_STEPS + 2 * cycle, MAX_CYCLE_STEPS)
                history = _iterate(
                    partitioned, estimate, n_steps, f"{staging_dir}/{cycle}"
                )
                deltas = [f"(x{step + 1} - x{step})" for step in range(n_steps)]
                products_sql = ", ".join(
                    f"sum({a} * {b})"
                    for a, b in combinations_with_replacement(deltas, 2)
                )
                residual_sql = f"max(abs({deltas[-1]}) / greatest(abs(x{n_steps}), 1))"
                max_residual, inner_products = history.selectExpr(
                    residual_sql, f"array({products_sql})"
                ).first()
                if max_residual is None or max_residual <= tolerance:
                    return checkpoint_to_shared_dir(
                        history.selectExpr("node", f"x{n_steps} AS x")
                    )
                weights = _compute_extrapolation_weights(inner_products, n_steps)
                correction = sum(
                    expr(delta) * weight for delta, weight in zip(deltas, weights)
                )
                estimate = history.select(
                    "node", "shards", (col(f"x{n_steps}") + correction).alias("x")
                )
    raise RuntimeError(f"No convergence in {MAX_CYCLES} cycles")


def _shard_system(
    constants: DataFrame, edges: DataFrame, links_per_shard: int
) -> DataFrame:
    """Assign each edge to a `shard` of its source node, and add a self-loop for each node.

    Self-loops have a null weight and carry the node's constant and `shards` count through each step.
    """
    self_loops = constants.selectExpr("node AS source", "node AS target", "b")
    system = edges.unionByName(self_loops, allowMissingColumns=True)
    shard_counts = system.groupBy("source").agg(
        ceil(F.count("*") / links_per_shard).alias("shards")
    )
    return join_totals(system, shard_counts, "source").withColumn(
        "shard", pmod(xxhash64("target"), "shards")
    )


def _iterate(
    system: DataFrame, estimate: DataFrame, n_steps: int, staging_dir: str
) -> DataFrame:
    """Run one cycle of steps, returning the initial estimate as `x0` and one column per step's result."""
    values = staged(estimate, f"{staging_dir}/steps/step=0")
    for step in range(1, n_steps + 1):
        replicated = values.selectExpr(
            "node AS source", "explode(sequence(0L, shards - 1)) AS shard", "x"
        )
        grouped = system.join(
            replicated.hint("shuffle_hash"), ["source", "shard"]
        ).groupBy(col("target").alias("node"))
        values = grouped.agg(
            expr("max(if(b IS NULL, NULL, shards)) AS shards"),
            expr("sum(coalesce(b, weight * x)) AS x"),
        )
        values = staged(values, f"{staging_dir}/steps/step={step}")
    all_steps = system.sparkSession.read.schema(values.schema).parquet(
        files.escape_glob(f"{staging_dir}/steps")
    )
    step_cols = (
        expr(f"max(if(step = {step}, x, NULL)) AS x{step}")
        for step in range(n_steps + 1)
    )
    return staged(
        all_steps.groupBy("node", "shards").agg(*step_cols), f"{staging_dir}/history"
    )


def _compute_extrapolation_weights(
    upper_triangle: list[float], n_steps: int
) -> list[float]:
    """Compute step delta weights that minimise the residual when the weighted deltas are added to the last iterate."""
    inner_products = np.zeros((n_steps, n_steps))
    rows, columns = np.triu_indices(n_steps)
    inner_products[rows, columns] = inner_products[columns, rows] = upper_triangle
    norms = np.sqrt(np.diag(inner_products))
    if not norms.all():
        return [0.0] * n_steps
    scaled = inner_products / np.outer(norms, norms) + 1e-14 * np.eye(n_steps)
    coefficients = np.linalg.solve(scaled, 1 / norms) / norms
    coefficients /= coefficients.sum()
    if coefficients @ inner_products @ coefficients > 0.25 * inner_products[-1, -1]:
        return [0.0] * n_steps
    return (coefficients - np.cumsum(coefficients)).tolist()
