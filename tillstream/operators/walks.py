"""Solve the linear system of a random walk on a graph using joins.

Ranks and reach probabilities both satisfy ``x[id] = constant[id] + sum(weight * x[from_id])``.
Fixed-point iteration solves this, but costs one shuffle per step and needs well over 100 steps.
Instead, each pass propagates the residual along the links for a few steps, then applies the linear
combination of those steps that minimizes the residual (restarted GMRES). Only the steps' inner
products are collected to the driver.
"""

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.events import all_not_null
from tillstream.operators.skew import HotKeys, task_count
from tillstream.storage.scratch import IterationMaterializer, materialize

TOLERANCE = 1e-10
STEPS_PER_PASS = 10
MAX_PASSES = 500

# The residual column for each step of a pass, and the differences between consecutive residuals.
_RESIDUALS = [f"r{step}" for step in range(STEPS_PER_PASS + 1)]
_RESIDUAL_DELTAS = [
    f"({prev_col} - {next_col})" for prev_col, next_col in pairwise(_RESIDUALS)
]

# A pass counts as slow or stalled if more than this fraction of the squared residual remains.
_SLOW_CONVERGENCE_RATIO = 0.25
_STALLED_CONVERGENCE_RATIO = 0.98

_CONTRACTIONS_PER_SLOW_PASS = 4

_LINKS_PER_TASK = 8_000_000


def assign_node_ids(nodes: DataFrame) -> DataFrame:
    """Add a unique ``id``, materialized to keep it stable. Numeric keys join faster than strings."""
    return materialize(nodes.withColumn("id", F.monotonically_increasing_id()))


def solve_walk(
    links: DataFrame, constants: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Solve for each node's ``(id, value)``, iterating until all residuals are within ``tolerance``.

    ``links`` has ``id``, ``from_id`` and a positive ``weight``. ``constants`` has ``id`` and
    ``constant`` for every node. Every walk must eventually terminate, by damping or by absorption.
    """
    state_materializer = IterationMaterializer(links.sparkSession)
    link_materializer = IterationMaterializer(links.sparkSession)
    self_loops = constants.select("id", "id", F.lit(0.0))
    links = link_materializer.advance(
        links.select("id", "from_id", "weight").union(self_loops)
    )
    hot_keys = HotKeys.of(links, "from_id")
    num_partitions = task_count(links.sparkSession, links.count(), _LINKS_PER_TASK)
    state = constants.select(
        "id", F.lit(0.0).alias("value"), F.col("constant").alias("r0")
    )
    min_error = np.inf
    for _ in range(MAX_PASSES):
        state = state_materializer.advance(
            _propagate_residual(state, links, hot_keys, num_partitions)
        )
        inner_products = _inner_products(state, ["r0", *_RESIDUAL_DELTAS])
        min_error = min(min_error, inner_products[0, 0])
        step_weights, error = _solve_step_weights(inner_products)
        if error > _STALLED_CONVERGENCE_RATIO * min_error:
            # Fall back to fixed-point iteration (unit weights), which is slow but cannot stall.
            step_weights = np.ones_like(step_weights)
        state = state.selectExpr(
            "id",
            f"value + {_weighted_sum_sql(step_weights, _RESIDUALS)} AS value",
            f"r0 - {_weighted_sum_sql(step_weights, _RESIDUAL_DELTAS)} AS r0",
        )
        if state.filter(F.abs("r0") > tolerance).isEmpty():
            return state.selectExpr("id", "value + r0 AS value")
        for _ in range(
            _CONTRACTIONS_PER_SLOW_PASS
            if error > _SLOW_CONVERGENCE_RATIO * min_error
            else 0
        ):
            if (chain_nodes := _find_chain_nodes(links)).isEmpty():
                break
            contracted_links, state = _contract_chains(
                links, chain_nodes, state, hot_keys
            )
            state = state_materializer.advance(state)
            links = link_materializer.advance(contracted_links.union(self_loops))
            hot_keys = HotKeys.of(links, "from_id")
            min_error = np.inf
    raise ArithmeticError(f"no solution within {tolerance} after {MAX_PASSES} passes")


def _propagate_residual(
    state: DataFrame, links: DataFrame, hot_keys: HotKeys, num_partitions: int
) -> DataFrame:
    """Add ``r1``, ``r2``, etc., each the weighted sum of the previous residual over a node's links.

    Zero-weight self-loops carry each node's existing columns forward. The state is therefore read
    once per step, and the query plan grows linearly instead of doubling with each step.

    Each task shuffles one partial sum per destination node. With many small tasks that approaches
    one row per link, so the join output is coalesced to ``num_partitions`` before aggregating.
    """
    # Spark infers this filter for all but the last step. Adding it lets all reuse one links shuffle.
    links = links.filter(all_not_null("id", "from_id"))
    carried_cols = ["value"]
    for prev_col, next_col in pairwise(_RESIDUALS):
        carried_cols.append(prev_col)
        carried_aggs = (
            F.expr(f"max(if(id = from_id, {name}, NULL)) AS {name}")
            for name in carried_cols
        )
        source_state = state.withColumnRenamed("id", "from_id").hint("shuffle_hash")
        next_residual = F.expr(f"sum(weight * {prev_col}) AS {next_col}")
        state = (
            hot_keys.join(links, source_state)
            .coalesce(num_partitions)
            .groupBy("id")
            .agg(*carried_aggs, next_residual)
        )
    return state


def _inner_products(state: DataFrame, vectors: list[str]) -> np.ndarray:
    row_idx, col_idx = np.triu_indices(len(vectors))
    sum_exprs = (
        f"coalesce(sum({vectors[i]} * {vectors[j]}), 0)"
        for i, j in zip(row_idx, col_idx)
    )
    inner_products = np.empty((len(vectors), len(vectors)))
    inner_products[row_idx, col_idx] = inner_products[col_idx, row_idx] = (
        state.selectExpr(*sum_exprs).first()
    )
    return inner_products


def _solve_step_weights(inner_products: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the least-squares step weights and the resulting squared residual norm."""
    scale = np.sqrt(np.diag(inner_products)[1:])
    scale[scale == 0] = 1
    gram = inner_products[1:, 1:] / scale / scale[:, None]
    rhs = inner_products[0, 1:] / scale
    weights = np.linalg.lstsq(gram, rhs, rcond=1e-14)[0]
    return (
        weights / scale,
        inner_products[0, 0] - 2 * weights @ rhs + weights @ gram @ weights,
    )


def _weighted_sum_sql(weights: np.ndarray, vectors: list[str]) -> str:
    terms = (f"{weight:.17e} * {vector}" for weight, vector in zip(weights, vectors))
    return f"({' + '.join(terms)})"


def _find_chain_nodes(links: DataFrame) -> DataFrame:
    """Return the nodes with exactly one link. A bot session can create a chain of thousands."""
    return (
        links.filter(F.col("weight") > 0)
        .groupBy("id")
        .agg(F.count("*").alias("links"), F.max("from_id"), F.max("weight"))
        .filter(F.col("links") == 1)
        .toDF("from_id", "links", "onward_id", "onward_weight")
    )


def _contract_chains(
    links: DataFrame, chain_nodes: DataFrame, state: DataFrame, hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Substitute chain nodes' equations into all others, halving each chain without adding links."""
    joined = hot_keys.join(links.filter(F.col("weight") > 0), chain_nodes, "left")
    contracted_links = joined.groupBy(
        "id", F.coalesce("onward_id", "from_id").alias("from_id")
    ).agg(
        F.sum(F.col("weight") * F.coalesce("onward_weight", F.lit(1.0))).alias("weight")
    )
    propagated_residuals = (
        hot_keys.join(
            joined.filter(all_not_null("onward_id")),
            state.selectExpr("id AS from_id", "r0"),
        )
        .groupBy("id")
        .agg(F.sum(F.col("weight") * F.col("r0")).alias("relayed"))
    )
    state = state.join(propagated_residuals, "id", "left")
    return contracted_links, state.selectExpr(
        "id", "value", "r0 + coalesce(relayed, 0) AS r0"
    )
