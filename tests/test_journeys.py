"""Tests that compare the graph algorithms with direct linear algebra solutions."""

import random
from collections import Counter
from collections.abc import Iterator
from datetime import timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import DataFrame

from tests.support import (
    Event,
    assert_rows_equal,
    at,
    create_events_df,
    load_events,
    rows,
)
from tillstream.operators import graphs, journeys
from tillstream.plans.products import product_browse_rank, purchase_reach_probability

GAP = timedelta(minutes=30)
STAGES = ["view", "cart", "purchase"]


@pytest.fixture(params=["odd_tables", "small_tables"])
def data_dir(request) -> str:
    if request.param == "odd_tables":
        request.getfixturevalue("everything_is_hot")
    return request.getfixturevalue(request.param)


def steps(events: list[Event], event_types: list[str]) -> Iterator[tuple]:
    """Yield a (state, next state) transition for each distinct event.

    A state is (product, event type). The next state is None if the user has no
    further event within GAP.
    """
    distinct = {
        (e.user_id, e.event_time, STAGES.index(e.event_type), e.product_id)
        for e in events
        if e.event_type in event_types and None not in e[:4]
    }
    for _, user_events in groupby(sorted(distinct), key=lambda event: event[0]):
        for current, following in pairwise([*user_events, None]):
            within_gap = following and following[1] - current[1] <= GAP
            yield (current[3], STAGES[current[2]]), (
                (following[3], STAGES[following[2]]) if within_gap else None
            )


def test_browse_rank_matches_stationary_distribution(spark, data_dir):
    edges = [
        (a[0], b[0]) for a, b in steps(load_events(data_dir), ["view"]) if b and a != b
    ]
    index = {
        name: i for i, name in enumerate({name for edge in edges for name in edge})
    }
    counts = np.zeros((len(index), len(index)))
    for origin, target in edges:
        counts[index[origin], index[target]] += 1
    weights = np.where(counts.any(axis=1, keepdims=True), counts, 1)
    transition_matrix = 0.85 * weights / weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(index)
    scores = np.linalg.matrix_power(transition_matrix, 512)[0]

    result = {
        name: metrics for name, *metrics in rows(product_browse_rank(spark, data_dir))
    }
    assert result == {
        name: [pytest.approx(scores[i], rel=1e-8), counts[:, i].sum()]
        for name, i in index.items()
    }


def assert_purchase_probabilities(result_df: DataFrame, events: list[Event]) -> None:
    transitions = [pair for pair in steps(events, STAGES) if pair[0][1] != "purchase"]
    visits = Counter(state for state, _ in transitions)
    index = {state: i for i, state in enumerate(visits)}
    matrix = np.diag([float(count) for count in visits.values()])
    purchases = np.zeros(len(index))
    for state, next_state in transitions:
        if next_state in index:
            matrix[index[state], index[next_state]] -= 1
        elif next_state:
            purchases[index[state]] += 1
    probabilities = np.linalg.solve(matrix, purchases)
    assert {row[:2]: row[2:] for row in rows(result_df)} == {
        state: (visits[state], pytest.approx(probabilities[i], abs=1e-8))
        for state, i in index.items()
    }


def test_purchase_reach_matches_linear_system_solution(spark, data_dir):
    assert_purchase_probabilities(
        purchase_reach_probability(spark, data_dir), load_events(data_dir)
    )


@pytest.mark.parametrize("products, views", [(2, 5000), (1500, 1500), (300, 1500)])
def test_purchase_reach_handles_long_bot_session(spark, products, views):
    events = [
        Event(
            "robot",
            "view",
            at("10:00") + timedelta(seconds=step),
            f"p{step % products}",
        )
        for step in range(views)
    ]
    events.append(Event("robot", "purchase", events[-1].event_time))
    assert_purchase_probabilities(
        journeys.compute_purchase_probability(create_events_df(spark, events)), events
    )


def test_connected_components_handles_long_chain_star_and_self_loop(
    spark, everything_is_hot
):
    chain = random.Random(9).sample(range(600), 600)
    star = [(1999, leaf) for leaf in range(1000, 1200)]
    edges_df = spark.createDataFrame(
        [*pairwise(chain), *star, *star, (5000, 5000)], "a int, b int"
    )
    expected = [(node, 0) for node in range(1, 600)]
    expected += [(node, 1000) for node in [*range(1001, 1200), 1999]]
    assert_rows_equal(graphs.connected_components(edges_df), expected)
