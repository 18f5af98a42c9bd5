"""Embedding training shuffles events once and sends each vector to a small number of blocks."""

from tests.support import Event, assert_rows_equal, at, create_events_df
from tillstream.models.embeddings import num_factor_blocks
from tillstream.operators.ordering import with_next_event


def test_factor_block_count_grows_only_when_blocks_are_full():
    assert (
        num_factor_blocks(100_000)
        == num_factor_blocks(1_000_000)
        < num_factor_blocks(10_000_000)
    )


def test_events_are_deduplicated_and_sorted_in_one_shuffle(spark, capsys):
    views = [Event("u1", "view", at("10:00"), product) for product in "abacc"]
    event_pairs_df = with_next_event(create_events_df(spark, views), ["product_id"])
    event_pairs_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    transitions_df = event_pairs_df.selectExpr(
        "product_id", "next.product_id AS target"
    )
    assert_rows_equal(transitions_df, [("a", "b"), ("b", "c"), ("c", None)])
