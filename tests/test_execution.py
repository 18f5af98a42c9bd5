"""Tests for physical plan properties that affect scalability: shuffles, pushdown and joins."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, rows
from tillstream.operators import skew
from tillstream.operators.feed_health import validate_lines
from tillstream.operators.ordering import top_n_per_group
from tillstream.plans.catalog import PLANS
from tillstream.session import ADAPTIVE_EXECUTION, using_settings
from tillstream.sources.tables import EVENT_LINES, read_events, read_table

SHUFFLES = {
    "all_purchases": 0,
    "tick_users": 0,
    "type_counts": 1,
    "tumbling_recount": 1,
    "sliding_recount": 1,
    "user_segments": 1,
    "json_field_drift": 1,
    "approx_arrival_lag": 1,
    "heavy_hitter_keys": 2,
    "user_bursts": 2,
    "abandoner_recovery": 3,
    "rolling_active_users": 4,
    "segment_transitions": 4,
    "ordered_funnel": 3,
}


def physical_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name, shuffles", SHUFFLES.items())
def test_plans_run_in_jvm_with_expected_shuffle_count(
    spark, small_tables, capsys, name, shuffles
):
    plan = physical_plan(PLANS[name](spark, small_tables), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Python|CartesianProduct|NestedLoop|SinglePartition", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables, capsys):
    plan = physical_plan(PLANS["ordered_funnel"](spark, small_tables), capsys)
    assert re.search(r"PushedFilters: .*In\(event_type.*IsNotNull\(user_id\)", plan)
    assert "price" not in plan and "landed_at" not in plan


def test_top_n_applies_partial_limit_before_shuffle(spark, small_tables, capsys):
    top_df = top_n_per_group(
        read_events(spark, small_tables), ["user_id"], [F.desc("price")], 5
    )
    assert re.search(r"row_number\(\), 5, Partial", physical_plan(top_df, capsys))


def test_validate_lines_parses_json_once(spark, small_tables, capsys):
    validated_df = validate_lines(read_table(spark, small_tables, EVENT_LINES))
    assert physical_plan(validated_df, capsys).count("from_json") == 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(
    spark, monkeypatch, how
):
    monkeypatch.setattr(skew, "HOT_ROWS", 500)
    skewed_df = spark.range(6000).selectExpr(
        "if(id < 4000, 0, nullif(id, 4001)) AS key", "id"
    )
    lookup_df = spark.range(0, 6000, 2).selectExpr("id AS key", "-id AS value")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        ADAPTIVE_EXECUTION: "false",
    }
    with using_settings(spark, shuffle_join_conf):
        joined_df = skew.salted_join(skewed_df, lookup_df, "key", how=how)
        result = rows(joined_df.withColumn("task", F.spark_partition_id()))
    assert_rows_equal(
        [row[:-1] for row in result], rows(skewed_df.join(lookup_df, "key", how))
    )
    assert len({row[-1] for row in result if row[0] == 0}) > 1


def test_broadcast_if_small_respects_row_limit(spark, monkeypatch, capsys):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    with using_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for size, is_broadcast in [(10, True), (11, False)]:
            joined_df = spark.range(100).join(
                skew.broadcast_if_small(spark.range(size)), "id"
            )
            assert (
                "BroadcastHashJoin" in physical_plan(joined_df, capsys)
            ) == is_broadcast
