"""Prevent a few very late rows from forcing a batch to shuffle a table's entire history."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.operators.skew import broadcast_if_small

# The earliest rows in a batch, up to this fraction, are treated as late-arriving (stragglers).
_SHARE = 0.03


@dataclass(frozen=True)
class Stragglers:
    """The key ``hashes`` of a batch's late rows: those before ``cut``, in epoch microseconds.

    The cutoff affects only how many stored rows are pruned before a shuffle, never results.
    """

    cut: int
    key: Column
    hashes: DataFrame

    @classmethod
    def of(cls, batch: DataFrame, time_col: str, *key_cols: str) -> "Stragglers":
        """Find the late rows in ``batch``, which must be cached and have no null ``time_col``."""
        time_micros = F.unix_micros(time_col)
        key_hash = F.xxhash64(*key_cols)
        (cutoff,) = batch.agg(
            F.coalesce(F.percentile_approx(time_micros, _SHARE, 200), F.lit(0))
        ).first()
        hashes = batch.filter(time_micros < cutoff).select(key_hash.alias("straggler"))
        return cls(cutoff, key_hash, broadcast_if_small(hashes))

    def narrow(self, stored_rows: DataFrame, time_col: str) -> DataFrame:
        """Drop the stored rows before the cutoff whose key does not match any late row."""
        is_before_cutoff = F.col(time_col) < F.timestamp_micros(F.lit(self.cut))
        matched_rows = stored_rows.filter(is_before_cutoff).join(
            self.hashes, self.key == F.col("straggler"), "left_semi"
        )
        return stored_rows.filter(~is_before_cutoff | F.col(time_col).isNull()).union(
            matched_rows
        )
