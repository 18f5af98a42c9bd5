"""Time-based split between training and holdout data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.times import DAY, slot, slot_start


def last_day_start(events: DataFrame) -> Column:
    """Return the start of the UTC day of the latest ``landed_at``, as a constant column."""
    (day,) = events.agg(slot(F.max("landed_at"), DAY)).first()
    return slot_start(F.lit(day), DAY)
