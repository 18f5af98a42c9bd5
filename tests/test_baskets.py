"""Co-purchase counts and audience similarity are exact regardless of basket size."""

import random
from collections import Counter
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.support import (
    Event,
    assert_rows_equal,
    at,
    create_events_df,
    rows,
    run_sql,
    write_tables,
)
from tillstream.operators import co_purchases
from tillstream.operators.audiences import find_similar_audiences
from tillstream.operators.baskets import Baskets
from tillstream.plans.catalog import specification
from tillstream.sources.tables import read_events
from tillstream.storage import scratch
from tillstream.storage.parquet import store

ANALYSES = {
    "bought_together": co_purchases.top_partners,
    "product_groups": co_purchases.linked_groups,
    "frequent_baskets": co_purchases.frequent_sets,
}


def purchases(baskets: Iterable[Iterable[int]]) -> list[Event]:
    return [
        Event(f"u{index}", "purchase", at("10:00"), f"p{product:05d}")
        for index, basket in enumerate(baskets)
        for product in basket
    ]


@pytest.fixture(scope="module")
def mixed_tables(tmp_path_factory) -> str:
    """Write small baskets, a best seller, and overlapping wide baskets in which many products always co-occur."""
    rng = random.Random(5)
    small = [
        rng.sample(range(start, start + 6), rng.randint(1, 4))
        for start in range(0, 80, 2)
    ]
    best_seller = [[3, rng.randrange(80)] for _ in range(60)]
    overlapping = [
        range(90, 130),
        range(110, 150),
        range(135, 170),
        [*range(90, 100), 3, 7],
    ]
    random_baskets = [rng.sample(range(80), 12) for _ in range(8)]
    events = purchases(small * 2 + best_seller + overlapping + random_baskets)
    return write_tables(tmp_path_factory.mktemp("mixed"), shop_events=events)


@pytest.mark.parametrize("narrow_limit", [1, 3])
@pytest.mark.parametrize("name", ANALYSES)
def test_wide_basket_results_match_reference_sql(
    spark, mixed_tables, everything_is_hot, name, narrow_limit
):
    baskets = Baskets.of_events(
        read_events(spark, mixed_tables), narrow_limit=narrow_limit
    )
    assert baskets.any_wide
    assert_rows_equal(
        ANALYSES[name](baskets), rows(run_sql(specification(name), mixed_tables))
    )


def test_min_support_count_scales_with_basket_count(spark):
    rng = random.Random(6)
    transactions = [
        sorted({int(20 ** rng.random()) for _ in range(4)}) for _ in range(200)
    ]
    support_counts = Counter(
        itemset
        for basket in transactions
        for size in (2, 3, 4)
        for itemset in combinations(basket, size)
    )
    expected = [
        (",".join(f"p{product:05d}" for product in itemset), len(itemset), count)
        for itemset, count in support_counts.items()
        if count >= 200 / 30
    ]
    assert {size for _, size, _ in expected} >= {2, 3}
    baskets = Baskets.of_events(create_events_df(spark, purchases(transactions)))
    assert_rows_equal(
        co_purchases.frequent_sets(baskets, min_support=Fraction(1, 30)), expected
    )


def test_full_catalogue_baskets_are_not_exploded_into_pairs(spark):
    """Exploding these baskets would produce 2.5 billion pairs."""
    num_products = 50_000
    baskets = Baskets.of_events(
        create_events_df(
            spark, purchases([range(num_products), range(num_products), [7, 40_000]])
        )
    )
    partners = (
        co_purchases.top_partners(baskets)
        .filter("product_id = 'p00007'")
        .orderBy("place")
    )
    assert rows(partners.select("other_id", "baskets")) == [
        ("p40000", 3),
        *((f"p0000{index}", 2) for index in range(4)),
    ]
    groups = co_purchases.linked_groups(baskets).drop("product_id").distinct()
    assert rows(groups) == [("p00000", num_products)]
    assert rows(co_purchases.frequent_sets(baskets)) == [("p00007,p40000", 2, 3)]


def test_distinct_wide_baskets_give_exact_counts_without_materializing_pairs(
    spark, monkeypatch
):
    rng = random.Random(8)
    num_products = 2500
    row_counts = []
    transactions = [rng.sample(range(num_products), 1000) for _ in range(20)]

    def store_and_count(df, path):
        stored_df = store(df, path)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(scratch, "store", store_and_count)
    baskets = Baskets.of_events(create_events_df(spark, purchases(transactions)))
    incidence = np.array(
        [np.bincount(basket, minlength=num_products) for basket in transactions]
    )
    cooccurrence = incidence.T @ incidence * (1 - np.eye(num_products, dtype=int))
    expected = [
        (f"p{a:05d}", rank, f"p{b:05d}", int(cooccurrence[a, b]))
        for a in range(num_products)
        for rank, b in enumerate(
            np.argsort(-cooccurrence[a], kind="stable")[:5], start=1
        )
        if cooccurrence[a, b] >= 2
    ]
    assert_rows_equal(
        co_purchases.top_partners(baskets).drop("confidence", "lift"), expected
    )
    assert max(row_counts) <= 20 * 1000


def test_commas_and_backslashes_in_product_ids_are_escaped(spark):
    events = [
        Event(u, "purchase", at("10:00"), p)
        for u in "xyz"
        for p in ("a,b", "a\\", "a-")
    ]
    actual = co_purchases.frequent_sets(
        Baskets.of_events(create_events_df(spark, events))
    )
    assert rows(actual.filter("set_size = 3")) == [(r"a\,b,a-,a\\", 3, 3)]


@pytest.mark.parametrize("similarity", [Fraction(3, 10), Fraction(2, 3)])
def test_similar_audiences_match_brute_force(spark, everything_is_hot, similarity):
    rng = random.Random(7)
    audiences = {
        f"p{product:03d}": {
            f"u{product // 6 * 4 + rng.randrange(12)}" for _ in range(product % 14)
        }
        | {f"robot {bot}" for bot in range(3) if rng.random() < 0.9 - 0.3 * bot}
        for product in range(480)
    }
    views = [
        Event(user, "view", None, product_id)
        for product_id, users in audiences.items()
        for user in users
    ]
    expected = [
        (a, b, len(users_a & users_b), len(users_a & users_b) / len(users_a | users_b))
        for (a, users_a), (b, users_b) in combinations(audiences.items(), 2)
        if min(len(users_a), len(users_b)) >= 5
        and Fraction(len(users_a & users_b), len(users_a | users_b)) >= similarity
    ]
    assert len(expected) > 5
    assert_rows_equal(
        find_similar_audiences(create_events_df(spark, views * 2), similarity), expected
    )
