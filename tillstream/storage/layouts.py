"""Partitioning strategies for :class:`~tillstream.storage.merge_table.MergeTable`."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.times import utc_date


@dataclass(frozen=True)
class ByDate:
    """One partition per date; for tables whose old rows rarely change.

    :param time: a timestamp column whose UTC date is the partition value. It lets a merge skip rows
        before the earliest changed timestamp, even within a partition. If omitted, the table must
        already contain ``column``.
    :param column: the partition column name used in directory names.
    """

    time: str | None = None
    column: str = "event_date"

    def partition(self, num_buckets: int) -> Column:
        return utc_date(self.time) if self.time else F.col(self.column)

    def position(self) -> Column:
        return F.unix_micros(self.time) if self.time else F.lit(0)

    def between(self, start: int, end: int) -> Column:
        """Build an inclusive range filter on position that supports predicate pushdown."""
        bounds = (F.timestamp_micros(F.lit(position)) for position in (start, end))
        return F.col(self.time).between(*bounds) if self.time else F.lit(True)


@dataclass(frozen=True)
class ByKeyHash:
    """One partition per hash bucket of ``key``; for tables keyed by user or product."""

    key: str
    column: ClassVar[str] = "bucket"

    def partition(self, num_buckets: int) -> Column:
        return F.pmod(F.hash(self.key), F.lit(num_buckets))

    def position(self) -> Column:
        return F.lit(0)

    def between(self, start: int, end: int) -> Column:
        return F.lit(True)


Layout = ByDate | ByKeyHash
