"""Deterministic random column expressions.

``rand(seed)`` depends on how rows are split across partitions and batches, so a task retried
after executor loss can produce different values. These expressions hash a row identifier instead.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_DOUBLE_BITS = 53


@dataclass(frozen=True)
class DeterministicRandom:
    """Generate random columns that depend only on ``identity``, ``seed`` and a per-call ``name``.

    Columns generated with different names are statistically independent.
    """

    identity: Column | str
    seed: int = DEFAULT_SEED

    def uniform(self, name: str) -> Column:
        """Sample a double uniformly from [0, 1)."""
        row_hash = F.xxhash64(F.lit(f"{self.seed}:{name}"), self.identity)
        return F.shiftrightunsigned(row_hash, 64 - _DOUBLE_BITS) / float(
            2**_DOUBLE_BITS
        )

    def integer(self, name: str, values: range) -> Column:
        """Sample an integer uniformly from ``values``."""
        return values.start + F.floor(self.uniform(name) * len(values)) * values.step

    def identifier(self, name: str, prefix: str, id_range: range) -> Column:
        """Generate a random prefixed ID, such as ``u7``."""
        return F.concat(F.lit(prefix), self.integer(name, id_range).cast("string"))

    def choice(self, name: str, options: Sequence[str]) -> Column:
        """Sample a value uniformly from ``options``."""
        return F.get(
            F.lit(list(options)), self.integer(name, range(len(options))).cast("int")
        )

    def weighted(self, name: str, weights: Mapping[str, float]) -> Column:
        """Sample a key from ``weights`` with probability proportional to its weight."""
        sample = self.uniform(name) * sum(weights.values())
        *options, last_option = weights
        bounds = accumulate(weights.values())
        cases = [
            F.when(sample < bound, option) for option, bound in zip(options, bounds)
        ]
        return F.coalesce(*cases, F.lit(last_option))
