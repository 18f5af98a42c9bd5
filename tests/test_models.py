"""Model tests covering holdout performance, edge-case rows and look-ahead leakage."""

import math
import random
from collections import Counter, defaultdict
from collections.abc import Sequence
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest

from tests.support import (
    Event,
    assert_rows_equal,
    at,
    create_events_df,
    load_events,
    rows,
    write_tables,
)
from tillstream.models import embeddings, neighbours, online_logistic
from tillstream.models.online_logistic import OnlineLogistic
from tillstream.models.recommendations import fit_neighbours, recommend
from tillstream.plans import predictions
from tillstream.schema import FUNNEL_TYPES
from tillstream.session import SHUFFLE_PARTITIONS, using_settings
from tillstream.streaming.conversion import online_conversion_job


def get_last_day_start(events: list[Event]) -> datetime:
    return max(e.landed_at for e in events).replace(
        hour=0, minute=0, second=0, microsecond=0
    )


def area_under_curve(positives: Sequence[float], negatives: Sequence[float]) -> float:
    ordered = np.sort(negatives)
    ranks = np.searchsorted(ordered, positives) + np.searchsorted(
        ordered, positives, "right"
    )
    return ranks.mean() / 2 / len(ordered)


def assert_predictive(scored: list[tuple[bool, float]]) -> None:
    labels, probabilities = map(np.array, zip(*scored))
    assert area_under_curve(probabilities[labels], probabilities[~labels]) >= 0.6
    assert abs(probabilities.mean() - labels.mean()) <= 0.1


def cart_outcomes(events: list[Event]) -> dict[tuple, bool]:
    times = defaultdict(list)
    for e in events:
        if None not in e[:4]:
            times[e.event_type, e.user_id, e.product_id].append(e.event_time)
    return {
        (user, product, cart_time): any(
            cart_time <= purchase_time <= cart_time + timedelta(minutes=30)
            for purchase_time in times.get(("purchase", user, product), [])
        )
        for (event_type, user, product), event_times in times.items()
        if event_type == "cart"
        for cart_time in event_times
    }


def test_cart_model_is_predictive_on_holdout_day(spark, medium_tables):
    scored_df = predictions.cart_conversion_model(spark, medium_tables)
    assert_predictive(rows(scored_df.select("converted", "probability")))


def test_cart_model_has_correct_labels_and_no_lookahead_leakage(
    spark, odd_tables, tmp_path
):
    events = load_events(odd_tables)
    cutoff = at("11:00", 3)
    scored = {
        r[:3]: r[3:] for r in rows(predictions.cart_conversion_model(spark, odd_tables))
    }
    expected = {
        cart: label
        for cart, label in cart_outcomes(events).items()
        if cart[2] >= at("00:00", 3)
    }
    assert {cart: converted for cart, (converted, _) in scored.items()} == expected

    past_events = [
        event for event in events if event.event_time and event.event_time <= cutoff
    ]
    past_tables = write_tables(tmp_path, shop_events=past_events)
    past_scores = rows(predictions.cart_conversion_model(spark, past_tables))
    assert past_scores
    for *cart, _, probability in past_scores:
        assert 0 < probability < 1 and probability == pytest.approx(
            scored[tuple(cart)][1], abs=1e-9
        )


def test_online_model_starts_untrained_and_becomes_predictive(spark, medium_tables):
    events = load_events(medium_tables)
    scored = rows(predictions.online_conversion_model(spark, medium_tables))
    assert len({row[:3] for row in scored}) == len(scored)
    assert {
        probability for *_, probability, trained_on, _, _ in scored if trained_on == 0
    } == {0.5}
    labelled = [row for row in scored if row[5] is not None]
    outcomes = cart_outcomes(events)
    assert {row[:3] for row in scored} == outcomes.keys()
    assert len(labelled) > 0.9 * len(outcomes)
    # A purchase arriving after its cart was labelled is missed, so labels can be
    # false negatives but never false positives.
    assert all(outcomes[row[:3]] for row in labelled if row[5])
    assert np.mean([outcomes[row[:3]] == row[5] for row in labelled]) > 0.97
    cutoff = get_last_day_start(events)
    assert_predictive([(row[5], row[3]) for row in labelled if row[2] >= cutoff])


def test_late_and_future_carts_are_scored_and_clock_skew_does_not_finalize_labels(
    inbox, home
):
    batches = [
        [
            ("waits", "cart", "10:00"),
            ("left", "cart", "09:00"),
            ("future", "cart", "12:00"),
        ],
        [
            ("waits", "purchase", "10:20"),
            ("late", "cart", "08:00"),
            ("open", "cart", "11:00"),
        ],
    ]
    for arrival, batch in zip(("10:00", "11:00"), batches):
        inbox.land(
            *(
                Event(u, event_type, at(time), landed_at=at(arrival))
                for u, event_type, time in batch
            )
        )
        job = online_conversion_job(inbox.stream, home).drain()
    assert_rows_equal(
        job.read().select("user_id", "converted", "is_missed"),
        [("waits", True, False), ("left", False, False), ("late", None, True)]
        + [("open", None, False), ("future", None, False)],
    )


def test_training_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(online_logistic, "_MAX_NEWTON_STEPS", 1)
    train_df = spark.range(1000).selectExpr("double(id % 2) AS x", "id % 2 = 1 AS y")
    with pytest.raises(ArithmeticError, match="did not settle"):
        OnlineLogistic.untrained(["x"]).learn(train_df, "y")


def test_incremental_training_recovers_true_weights(spark):
    rng = random.Random(4)
    model = OnlineLogistic.untrained(["x"])
    for _ in range(3):
        inputs = [rng.gauss(3, 1) for _ in range(3000)]
        examples = [(x, rng.random() < 1 / (1 + math.exp(5 - 2 * x))) for x in inputs]
        model = model.learn(spark.createDataFrame(examples, "x double, y boolean"), "y")
    assert model.examples == 9000
    assert model.weights == pytest.approx([-5, 2], rel=0.1)


@pytest.mark.parametrize("tables", ["odd_tables", "small_tables", "medium_tables"])
def test_clusters_are_compact_and_users_are_assigned_to_nearest_centroid(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    result = rows(predictions.shopper_clusters(spark, data_dir))
    events = load_events(data_dir)
    counts = Counter(event[:2] for event in events)
    users = {event.user_id for event in events} - {None}
    expected = [
        (user, *(counts[user, event_type] for event_type in FUNNEL_TYPES))
        for user in users
    ]
    assert_rows_equal([row[:4] for row in result], expected)
    points = np.log1p([row[1:4] for row in result])
    labels = np.array([row[4] for row in result])
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.35 * points.var(
        axis=0
    ).sum() * len(points)


def test_clustering_handles_fewer_distinct_points_than_clusters(spark, tmp_path):
    events = [
        Event("a", "view", None),
        Event("b", "view", None),
        Event("c", None, None),
    ]
    result_df = predictions.shopper_clusters(
        spark, write_tables(tmp_path, shop_events=events)
    )
    assert_rows_equal(
        result_df.select("user_id", "cluster"), [("a", 1), ("b", 1), ("c", 0)]
    )


def split_user_histories(events: list[Event]) -> tuple[dict[str, set], dict[str, set]]:
    """Split each user's products into training and holdout sets at the start of the last day."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    cutoff = get_last_day_start(events)
    for e in events:
        if e.event_type in FUNNEL_TYPES and None not in e[:4]:
            (train if e.event_time < cutoff else holdout)[e.user_id].add(e.product_id)
    return train, holdout


def get_validated_recommendations(
    spark, data_dir: str, train: dict[str, set]
) -> dict[str, list]:
    recs = defaultdict(list)
    catalogue = set().union(*train.values())
    for user, rank, product in sorted(
        rows(predictions.product_recommendations(spark, data_dir))
    ):
        recs[user].append(product)
        assert rank == len(recs[user])
    assert recs.keys() <= train.keys()
    for user, seen in train.items():
        assert set(recs[user]) <= catalogue - seen
        assert len(set(recs[user])) == len(recs[user]) == min(10, len(catalogue - seen))
    return recs


def test_recommendations_fill_top_n_with_unseen_products(spark, odd_tables):
    assert any(
        get_validated_recommendations(
            spark, odd_tables, split_user_histories(load_events(odd_tables))[0]
        ).values()
    )


def test_recommendations_beat_popularity_baseline(spark, medium_tables):
    train, holdout = split_user_histories(load_events(medium_tables))
    recs = get_validated_recommendations(spark, medium_tables, train)
    user_counts = Counter(product for seen in train.values() for product in seen)
    most_popular = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    hits = baseline_hits = 0
    for user, seen in train.items():
        hits += bool(holdout[user] & set(recs[user]))
        baseline_hits += bool(
            holdout[user] & set([p for p in most_popular if p not in seen][:10])
        )
    assert hits >= 1.5 * baseline_hits > 0


def test_candidate_depth_adapts_to_user_history(spark):
    def make_views(user: str, products: list[str], gap: timedelta) -> list[Event]:
        return [
            Event(user, "view", at("10:00") + n * gap, p)
            for n, p in enumerate(products)
        ]

    popular, rare = (
        [f"{name} {n}" for n in range(1100)] for name in ("popular", "rare")
    )
    long_gap = timedelta(hours=1)
    short_gap = timedelta(minutes=1)
    events = make_views("knows the chart", popular, long_gap) + make_views(
        "knows all", popular + rare, long_gap
    )
    for n in range(40):
        for user in range(50 - n):
            events += make_views(f"mover {n} {user}", ["hub", popular[n]], short_gap)
    events += make_views("knows 30 neighbours", ["hub", *popular[:30]], long_gap)
    history_df = create_events_df(spark, events)
    recs = defaultdict(list)
    for user, _, product in sorted(
        rows(recommend(history_df, fit_neighbours(history_df)))
    ):
        recs[user].append(product)
    assert recs["knows the chart"][0] == "hub"
    assert len(set(recs["knows the chart"]) & set(rare)) == 9
    assert recs["knows 30 neighbours"] == popular[30:40]
    assert recs["knows all"] == ["hub"]


def test_forecast_trains_on_full_history(spark, tmp_path):
    past_times = [at("10:00", -day) for day in range(30, 100)] * 4
    events = [
        Event("u1", "view", time, landed_at=time) for time in [*past_times, at("10:00")]
    ]
    forecast_df = predictions.traffic_forecast(
        spark, write_tables(tmp_path, shop_events=events)
    )
    assert sum(row[-1] for row in rows(forecast_df)) == 4


def test_forecast_beats_previous_day_mean_baseline(spark, medium_tables):
    events = [event for event in load_events(medium_tables) if event.event_time]
    cutoff = get_last_day_start(events)
    hourly_counts = Counter(
        (e.event_time.replace(minute=0, second=0, microsecond=0), e.event_type)
        for e in events
    )
    prev_day_counts = Counter(
        e.event_type
        for e in events
        if e.landed_at < cutoff and cutoff - timedelta(days=1) <= e.event_time < cutoff
    )
    result = rows(predictions.traffic_forecast(spark, medium_tables))
    assert len({row[:2] for row in result}) == len(result) == 72
    assert all(
        actual == hourly_counts[hour, event_type]
        for hour, event_type, actual, _ in result
    )
    error = sum(abs(actual - forecast) for *_, actual, forecast in result)
    assert error <= 0.85 * sum(
        abs(actual - prev_day_counts[event_type] / 24)
        for _, event_type, actual, _ in result
    )


def test_forecast_ignores_events_arriving_on_holdout_day(spark, odd_tables, tmp_path):
    late_events = [
        Event("u1", "view", at("10:00", day), landed_at=at("20:00", 3))
        for day in range(4)
    ]
    late_tables = write_tables(
        tmp_path, shop_events=load_events(odd_tables) + late_events * 500
    )
    forecast = rows(predictions.traffic_forecast(spark, odd_tables).drop("actual"))
    assert len(forecast) == 72 and all(0 <= row[2] < math.inf for row in forecast)
    assert_rows_equal(
        predictions.traffic_forecast(spark, late_tables).drop("actual"), forecast
    )


def test_embeddings_distinguish_holdout_transitions_from_random_pairs(
    spark, medium_tables
):
    events = [
        e
        for e in load_events(medium_tables)
        if e.event_type == "view" and None not in e[:4]
    ]
    cutoff = get_last_day_start(events)
    vectors_df = embeddings.fit_embeddings(
        create_events_df(spark, [e for e in events if e.event_time < cutoff])
    )
    vectors = {product: np.array(vector) for product, _, vector in rows(vectors_df)}
    holdout = sorted(
        {e[:4] for e in events if e.event_time >= cutoff and e.product_id in vectors}
    )
    transitions = [
        (a[3], b[3]) for a, b in pairwise(holdout) if a[0] == b[0] and a[3] != b[3]
    ]
    targets = random.Random(1).sample(
        [target for _, target in transitions], len(transitions)
    )
    positives = [vectors[origin] @ vectors[target] for origin, target in transitions]
    negatives = [
        vectors[origin] @ vectors[other]
        for (origin, _), other in zip(transitions, targets)
    ]
    assert area_under_curve(positives, negatives) >= 0.65

    product = transitions[0][0]
    nearest = sorted(
        vectors.keys() - {product}, key=lambda p: -vectors[p] @ vectors[product]
    )
    assert [
        row[0] for row in rows(embeddings.related_products(vectors_df, product, 3))
    ] == nearest[:3]


def test_edge_case_products_get_unit_vectors_and_als_blocks_ignore_shuffle_partitions(
    spark, odd_tables, monkeypatch
):
    als_params, original_als = {}, embeddings.ALS

    def record_als_params(**params):
        als_params.update(params)
        return original_als(**params)

    monkeypatch.setattr(embeddings, "ALS", record_als_params)
    with using_settings(spark, {SHUFFLE_PARTITIONS: "300"}):
        result = rows(predictions.product_vectors(spark, odd_tables))
    assert als_params["numUserBlocks"] == als_params["numItemBlocks"] == 4
    assert {row[0] for row in result} == {
        e.product_id for e in load_events(odd_tables)
    } - {None}
    assert np.linalg.norm([row[2] for row in result], axis=1) == pytest.approx(1)


def test_nearest_products_have_high_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_BLOCK", 50)
    monkeypatch.setattr(neighbours, "_SAMPLE", 100)
    vectors = np.random.default_rng(1).normal(size=(900, 8))
    vectors[:300] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    records = [(str(i), vector.tolist()) for i, vector in enumerate(vectors)]
    nearest_df = neighbours.find_nearest_products(
        spark.createDataFrame(records, ["product_id", "vector"])
    )
    cosines = vectors @ vectors.T - 9 * np.eye(900)
    top10_cutoffs = np.sort(cosines)[:, -10]
    pairs = [(int(a), int(b), s) for a, _, b, s in rows(nearest_df)]
    assert len({pair[:2] for pair in pairs}) == len(pairs) == 9000
    assert all(similarity == pytest.approx(cosines[a, b]) for a, b, similarity in pairs)
    assert (
        np.mean([cosines[a, b] >= top10_cutoffs[a] - 1e-9 for a, b, _ in pairs]) >= 0.93
    )


def test_related_products_double_hit_rate_of_popularity_baseline(spark, medium_tables):
    events = load_events(medium_tables)
    views = sorted(
        {e[:4] for e in events if e.event_type == "view" and None not in e[:4]}
    )
    transitions = [
        (a, b)
        for a, b in pairwise(views)
        if a[0] == b[0] and a[3] != b[3] and b[2] - a[2] <= timedelta(minutes=30)
    ]
    cutoff = get_last_day_start(events)
    related = defaultdict(set)
    train = [(a[3], b[3]) for a, b in transitions if b[2] < cutoff]
    for product, _, other, _ in rows(
        predictions.related_products(spark, medium_tables)
    ):
        related[product].add(other)
    assert related.keys() == {product for transition in train for product in transition}
    assert {len(others) for others in related.values()} == {10}
    holdout = [
        (a[3], b[3])
        for a, b in transitions
        if a[2] >= cutoff and {a[3], b[3]} <= related.keys()
    ]
    most_popular = [
        product for product, _ in Counter(target for _, target in train).most_common(11)
    ]
    baseline_hits = sum(
        b in [other for other in most_popular if other != a][:10] for a, b in holdout
    )
    assert sum(b in related[a] for a, b in holdout) >= 2 * baseline_hits > 0
