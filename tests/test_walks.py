"""Each walk step shuffles few partial sums per node, regardless of the shuffle partition count."""

from tests.support import assert_rows_equal
from tillstream.operators.walks import STEPS_PER_PASS, solve_walk
from tillstream.storage.scratch import IterationMaterializer


def test_each_step_aggregates_in_one_task_per_core(spark, monkeypatch, capsys):
    original_advance = IterationMaterializer.advance

    def explain_and_advance(self, state):
        state.explain()
        return original_advance(self, state)

    monkeypatch.setattr(IterationMaterializer, "advance", explain_and_advance)
    edges_df = spark.range(20).selectExpr(
        "id", "(id + 1) % 20 AS from_id", "0.5D AS weight"
    )
    result_df = solve_walk(edges_df, spark.range(20).selectExpr("id", "1D AS constant"))
    assert_rows_equal(result_df, [(node, 2.0) for node in range(20)])
    cores = spark.sparkContext.defaultParallelism
    assert capsys.readouterr().out.count(f"Coalesce {cores}\n") >= STEPS_PER_PASS
