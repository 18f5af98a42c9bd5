"""Check each plan against its SQL specification and on empty input tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_rows_equal, rows, run_sql
from tillstream.plans.catalog import PLANS, specification
from tillstream.storage.paths import StoragePath

PLANS_WITH_SQL = [name for name in PLANS if specification(name)]
PLANS_WITHOUT_SQL = [
    name for name in PLANS if name not in [*PLANS_WITH_SQL, "live_jobs_until_stopped"]
]


def assert_meets_specification(spark, name: str, data_dir: str) -> None:
    result_df = PLANS[name](spark, data_dir)
    expected = run_sql(specification(name), data_dir)
    assert result_df.columns == expected.column_names
    assert_rows_equal(result_df, rows(expected))


@pytest.fixture(scope="module")
def comparisons(spark, request) -> dict[tuple[str, str], Future]:
    """Run the selected comparisons concurrently, since one small plan leaves most cores idle."""
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        futures = {
            (name, tables): pool.submit(
                assert_meets_specification, spark, name, request.getfixturevalue(tables)
            )
            for name, tables in selected_cases
        }
    assert not spark.streams.active
    return futures


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_meets_its_specification(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_specification_returns_rows_for_edge_case_tables(odd_tables, name):
    assert run_sql(specification(name), odd_tables).num_rows > 0


@pytest.mark.parametrize(
    "name",
    [
        "resent_files",
        "ordered_funnel",
        "purchase_attribution",
        "abandoned_cart_alerts",
        "similar_products",
    ],
)
def test_skew_handling_preserves_results(spark, odd_tables, everything_is_hot, name):
    assert_meets_specification(spark, name, odd_tables)


@pytest.mark.parametrize(
    "name", ["tumbling_counts_resume", "tumbling_counts_backlog", "batch_ledger"]
)
def test_replay_on_object_store_meets_specification(
    spark, odd_tables, monkeypatch, name
):
    monkeypatch.setattr(StoragePath, "renames_atomically", lambda path: False)
    assert_meets_specification(spark, name, odd_tables)


@pytest.mark.parametrize("name", PLANS_WITHOUT_SQL)
def test_plan_returns_no_rows_for_empty_input(spark, empty_tables, name):
    assert rows(PLANS[name](spark, empty_tables)) == []
