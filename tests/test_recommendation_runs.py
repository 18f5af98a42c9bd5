"""Tests that candidates are fetched in chunks and score the same as they would individually."""

import pytest

from tests.support import assert_rows_equal
from tillstream.models import recommendations


@pytest.mark.parametrize("depth, runs", [(32, 1), (70, 3), (300, 10)])
def test_candidates_are_fetched_in_chunks_to_requested_depth(spark, depth, runs):
    candidates_df = spark.range(400).selectExpr(
        "'hub' AS origin",
        "string(id) AS product_id",
        "id AS rank",
        "1 / (id + 1) AS score",
    )
    requests_df = spark.sql(
        f"SELECT 'u1' AS user_id, 'hub' AS origin, {depth} AS depth"
    )
    chunks_df = recommendations._fetch_top_entries(requests_df, candidates_df)
    assert chunks_df.count() == runs
    scored_df = recommendations._max_candidate_scores(
        chunks_df.union(chunks_df), 3
    ).select("product_id", "score")
    assert_rows_equal(scored_df, [(str(rank), 1 / (rank + 1)) for rank in range(depth)])
