"""Forecast each zone's hourly entries as a daily level times a weekday factor times an hourly share.

A few weeks of data give noisy estimates for a low-traffic zone, so its factors and shares are shrunk towards
the fleet's. The model is a table with one row per zone, and both fitting and forecasting are aggregations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    posexplode,
    size,
    transform,
    try_divide,
)

from doortally.functions.clock import DEFAULT_TZ
from doortally.functions.numbers import array_literal, sum_by_category
from doortally.operators.crossings import count_hourly_entries
from doortally.periods import start_of_last_week
from doortally.schemas import ZONE_KEYS, ZONE_DDL
from doortally.sources.store import Table
from doortally.workspace import checkpoint

MODEL_DDL = f"{ZONE_DDL}, level double, weekday_factors array<double>, hour_shares array<double>"

WEEKDAYS, HOURS = range(7), range(24)

# Weight of the fleet prior as pseudo-counts: days for the weekday factors, entries for the hourly shares.
PRIOR_DAYS = 2
PRIOR_ENTRIES = 100

# An inactive zone may have closed, so its level halves for each inactive day beyond this grace period.
GRACE_DAYS = 1


def fit(hourly_entries: DataFrame, cutoff_date: Column) -> DataFrame:
    """Fit the model on the output of ``count_hourly_entries``, using only dates before ``cutoff_date``."""
    entries = col("entries")
    zones = checkpoint(
        hourly_entries.filter(col("date") < cutoff_date)
        .groupBy(ZONE_KEYS)
        .agg(
            collect_set("date").alias("open_dates"),
            F.sum(entries).alias("entries"),
            sum_by_category(F.weekday("date"), WEEKDAYS, entries).alias("by_weekday"),
            sum_by_category(col("hour"), HOURS, entries).alias("by_hour"),
        )
        .withColumn("level", entries / size("open_dates"))
        .withColumn("days", array([_count_open_days(weekday) for weekday in WEEKDAYS]))
    )
    fleet_factors, fleet_shares = _fleet_seasonality(zones)

    def weekday_factor(observed: Column, weekday: Column) -> Column:
        return (observed / col("level") + PRIOR_DAYS * fleet_factors[weekday]) / (
            col("days")[weekday] + PRIOR_DAYS
        )

    def hour_share(observed: Column, hour: Column) -> Column:
        return (observed + PRIOR_ENTRIES * fleet_shares[hour]) / (
            entries + PRIOR_ENTRIES
        )

    inactive_days = datediff(cutoff_date, array_max("open_dates")) - 1
    return zones.select(
        *ZONE_KEYS,
        transform("by_weekday", weekday_factor).alias("weekday_factors"),
        transform("by_hour", hour_share).alias("hour_shares"),
        (col("level") * F.pow(0.5, greatest(inactive_days - GRACE_DAYS, lit(0)))).alias(
            "level"
        ),
    )


def predict_hourly_entries(
    model: DataFrame, start_date: Column, horizon_days: int = 7
) -> DataFrame:
    """Return the ``predicted`` entries per zone and hour for ``horizon_days`` days from ``start_date``."""
    dates = array([date_add(start_date, offset) for offset in range(horizon_days)])
    predicted = col("level") * col("weekday_factors")[F.weekday("date")] * col("share")
    return (
        model.withColumn("date", explode(dates))
        .select("*", posexplode("hour_shares").alias("hour", "share"))
        .select(*ZONE_KEYS, "date", "hour", predicted.alias("predicted"))
    )


def backtest_last_week(
    crossings: DataFrame, model_dir: str, tz: str = DEFAULT_TZ
) -> DataFrame:
    """Fit and save a model with the last seven days held out, and join its forecast to the ``actual`` entries."""
    hourly_entries = checkpoint(count_hourly_entries(crossings, tz))
    cutoff_date = start_of_last_week(hourly_entries)
    model_table = Table(
        crossings.sparkSession, f"{model_dir}/footfall_forecast", MODEL_DDL
    )
    model_table.replace(fit(hourly_entries, cutoff_date))
    join_keys = [*ZONE_KEYS, "date", "hour"]
    joined = predict_hourly_entries(model_table.read(), cutoff_date).join(
        hourly_entries.filter(col("date") >= cutoff_date), join_keys, "left"
    )
    return joined.select(
        *join_keys, coalesce("entries", lit(0)).alias("actual"), "predicted"
    )


def _count_open_days(weekday: int) -> Column:
    return size(F.filter("open_dates", lambda day: F.weekday(day) == weekday))


def _fleet_seasonality(zones: DataFrame) -> tuple[Column, Column]:
    """Return the fleet's seven weekday factors and 24 hourly shares as array literals."""

    def weekday_factor(weekday: int) -> Column:
        # Decimal sums don't depend on the order of addition, which keeps the model deterministic across runs.
        expected = F.sum(
            (col("level") * col("days")[weekday]).cast("decimal(28,6)")
        ).cast("double")
        return coalesce(
            try_divide(F.sum(col("by_weekday")[weekday]), expected), lit(1.0)
        )

    shares = [F.sum(col("by_hour")[hour]) / F.sum("entries") for hour in HOURS]
    seasonality = zones.agg(
        array(*map(weekday_factor, WEEKDAYS)), array(*shares)
    ).first()
    return array_literal(seasonality[0], "double"), array_literal(
        seasonality[1], "double"
    )
