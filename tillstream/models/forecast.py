"""Day-ahead traffic forecast based on the daily seasonality of previous days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.events import is_type, total
from tillstream.functions.times import HOUR, slot, slot_start
from tillstream.schema import FUNNEL_TYPES
from tillstream.storage.scratch import materialize

_HOURS_PER_DAY = 24

# Weights of the previous, current and next hour in each hourly forecast.
_SMOOTHING_WEIGHTS = {-1: 0.25, 0: 0.5, 1: 0.25}


def forecast_day(events: DataFrame, cutoff: Column) -> DataFrame:
    """Return ``forecast`` and ``actual`` views, carts and purchases for 24 hours from the cutoff.

    Each hourly forecast is the median for that hour of day over all earlier days, smoothed with the
    adjacent hours. The median is robust to outliers such as a flash sale or outage. The forecast
    uses only rows that landed before the cutoff.
    """
    first_landed_hour, cutoff_hour = events.agg(
        slot(F.min("landed_at"), HOUR), slot(cutoff, HOUR)
    ).first()
    hours = range(0)
    if first_landed_hour is not None:
        hours = range(min(first_landed_hour, cutoff_hour), cutoff_hour + _HOURS_PER_DAY)
    series = _hourly_counts(events, hours, cutoff)
    is_past = F.col("hour") < slot(cutoff, HOUR)
    smoothing = F.create_map(
        *(F.lit(value) for pair in _SMOOTHING_WEIGHTS.items() for value in pair)
    )
    seasonal_profile = (
        series.filter(is_past)
        .groupBy("event_type", _hour_of_day(F.col("hour")))
        .agg(F.median("landed_before").alias("typical"))
        .select("*", F.explode(smoothing).alias("offset", "weight"))
        .groupBy("event_type", _hour_of_day(F.col("hour_of_day") + F.col("offset")))
        .agg(total(F.col("typical") * F.col("weight")).alias("forecast"))
    )
    return (
        series.filter(~is_past)
        .select("*", _hour_of_day(F.col("hour")))
        .join(seasonal_profile, ["event_type", "hour_of_day"], "left")
        .select(
            slot_start(F.col("hour"), HOUR).alias("hour_start"),
            "event_type",
            "actual",
            F.coalesce("forecast", F.lit(0.0)).alias("forecast"),
        )
    )


def _hour_of_day(hour: Column) -> Column:
    return F.pmod(hour, F.lit(_HOURS_PER_DAY)).alias("hour_of_day")


def _hourly_counts(events: DataFrame, hours: range, cutoff: Column) -> DataFrame:
    """Count events per hour and type, in total and landed before the cutoff, zero-filling gaps."""
    counts = (
        events.filter(is_type(*FUNNEL_TYPES))
        .filter(F.col("event_time") >= slot_start(F.lit(hours.start), HOUR))
        .groupBy(slot("event_time", HOUR).alias("hour"), "event_type")
        .agg(
            F.count("*").alias("actual"),
            F.count_if(F.col("landed_at") < cutoff).alias("landed_before"),
        )
    )
    time_spine = events.sparkSession.range(hours.start, hours.stop).select(
        F.col("id").alias("hour"),
        F.explode(F.lit(list(FUNNEL_TYPES))).alias("event_type"),
    )
    return materialize(
        time_spine.join(counts, ["hour", "event_type"], "left").fillna(0)
    )
