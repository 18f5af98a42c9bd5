"""User journey analysis on the graph of transitions between products."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.events import total
from tillstream.functions.times import SESSION_GAP
from tillstream.operators.funnels import filter_product_events
from tillstream.operators.ordering import with_next_event
from tillstream.operators.skew import HotKeys, salted_join
from tillstream.operators.walks import assign_node_ids, solve_walk
from tillstream.schema import FUNNEL_TYPES, PURCHASE, VIEW
from tillstream.storage.scratch import materialize

DAMPING = 0.85


def extract_product_transitions(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each user's direct transitions from one product (``origin``) to another (``target``).

    ``events`` must have non-null user IDs, product IDs and event times. Timestamp ties are broken
    by product ID.
    """
    return (
        with_next_event(events, ["product_id"], gap)
        .select(
            "user_id",
            F.col("product_id").alias("origin"),
            F.col("next.product_id").alias("target"),
        )
        .filter(F.col("origin") != F.col("target"))
    )


def compute_product_affinity(events: DataFrame) -> DataFrame:
    """Count the distinct ``users`` with a transition between two products in either direction.

    Each pair is returned in both orders. Counting users rather than transitions means a bot
    contributes only once per pair, like any other user.
    """
    pairs = (
        extract_product_transitions(events)
        .select("user_id", F.least("origin", "target"), F.greatest("origin", "target"))
        .toDF("user_id", "a", "b")
        .groupBy("a", "b")
        .agg(F.count_distinct("user_id").alias("users"))
    )
    symmetric_pairs = F.stack(F.lit(2), "a", "b", "b", "a").alias(
        "product_id", "other_id"
    )
    return pairs.select(symmetric_pairs, "users")


def compute_product_pagerank(events: DataFrame, damping: float = DAMPING) -> DataFrame:
    """Compute each product's PageRank ``score`` in the graph of view-to-view transitions."""
    transitions = materialize(
        extract_product_transitions(filter_product_events(events, VIEW))
        .groupBy("origin", "target")
        .agg(F.count("*").alias("moves"))
    )
    side = F.col("side")
    endpoints = F.posexplode(F.array("origin", "target"))
    products = assign_node_ids(
        transitions.select(endpoints.alias("side", "product_id"), "moves")
        .groupBy("product_id")
        .agg(
            total(F.when(side == 0, F.col("moves"))).alias("moves_out"),
            total(F.when(side == 1, F.col("moves"))).alias("moves_in"),
        )
    )
    origins = products.selectExpr("product_id AS origin", "id AS from_id", "moves_out")
    targets = products.selectExpr("product_id AS target", "id")
    edges = HotKeys.of(transitions, "target").join(
        salted_join(transitions, origins, "origin"), targets
    )
    edges = edges.withColumn("weight", damping * F.col("moves") / F.col("moves_out"))
    # Teleportation is uniform, including from dangling nodes, so it only scales the solution.
    # It is enough to use a constant term of 1 per product and normalize at the end.
    raw_scores = solve_walk(edges, products.withColumn("constant", F.lit(1.0)))
    score = F.col("value") / raw_scores.agg(F.sum("value")).scalar()
    return raw_scores.join(products, "id").select(
        "product_id", score.alias("score"), "moves_in"
    )


def compute_purchase_probability(
    events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute the probability that a view or cart of a product leads to any purchase.

    Journeys are modelled as an absorbing Markov chain over (product, view or cart) states. A
    journey ends with a purchase, or when the user has no further event within ``gap``.
    """
    purchase_stage = FUNNEL_TYPES.index(PURCHASE) + 1
    funnel_events = filter_product_events(events, *FUNNEL_TYPES).withColumn(
        "stage",
        F.array_position(F.lit(list(FUNNEL_TYPES)), F.col("event_type")).cast("int"),
    )
    state_cols = ["product_id", "stage"]
    next_cols = ["next_product_id", "next_stage"]
    transitions = materialize(
        with_next_event(funnel_events, ["stage", "product_id"], gap)
        .filter(F.col("stage") != purchase_stage)
        .groupBy(
            *state_cols,
            *(F.col(f"next.{name}").alias(f"next_{name}") for name in state_cols),
        )
        .agg(F.count("*").alias("steps"))
    )
    purchase_count = total(
        F.when(F.col("next_stage") == purchase_stage, F.col("steps"))
    )
    states = assign_node_ids(
        transitions.groupBy(*state_cols).agg(
            F.sum("steps").alias("visits"),
            (purchase_count / F.sum("steps")).alias("constant"),
        )
    )
    non_terminal = transitions.filter(F.col("next_stage") != purchase_stage)
    successors = states.select(*state_cols, "id").toDF(*next_cols, "from_id")
    edges = HotKeys.of(non_terminal, *next_cols).join(
        salted_join(non_terminal, states, *state_cols), successors
    )
    probabilities = solve_walk(
        edges.withColumn("weight", F.col("steps") / F.col("visits")), states
    )
    return states.join(probabilities, "id").select(
        "product_id",
        F.element_at(F.lit(list(FUNNEL_TYPES)), F.col("stage")).alias("event_type"),
        "visits",
        F.least(F.greatest("value", F.lit(0.0)), F.lit(1.0)).alias("probability"),
    )
