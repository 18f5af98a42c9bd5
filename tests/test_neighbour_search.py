"""Tests that nearest-neighbour search keeps vectors on the executors without broadcasting them."""

import re

import numpy as np

from tillstream.models import neighbours
from tillstream.storage.scratch import materialize


def test_materialized_vectors_are_not_broadcast_even_when_small(
    spark, monkeypatch, capsys
):
    def explain_and_materialize(df):
        df.explain("formatted")
        return materialize(df)

    monkeypatch.setattr(neighbours, "materialize", explain_and_materialize)
    records = [(str(n), [float(np.cos(n)), float(np.sin(n))]) for n in range(50)]
    vectors_df = materialize(spark.createDataFrame(records, ["product_id", "vector"]))
    assert neighbours.find_nearest_products(vectors_df).count() == 500
    broadcast_inputs = re.findall(
        r"BroadcastExchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert set(re.findall(r"(\w+)#", " ".join(broadcast_inputs))) == {
        "district",
        "blocks",
    }
