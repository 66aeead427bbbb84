"""Daily invoice volume forecasts per client.

A day's forecast is the client's level multiplied by the market factor for that day. The factor
captures weekly seasonality and trend, both estimated across all clients because most clients have
too little data on their own. Levels are medians, which makes them robust to retry spikes. The full
history is used, with exponentially decaying weights.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from payops.defaults import FORECAST_START
from payops.functions.measures import total
from payops.functions.timestamps import subtract_days
from payops.jobs import job
from payops.plans.clients.conversion import DAYS_PER_WEEK, aggregate_by_client_day
from payops.sources.scratch import materialize
from payops.sources.tables import Source, Tables, open_tables

# Weighted medians need integer weights, so they range from about this (latest day) down to 1.
_WEIGHT_SCALE = 10**9


def _build_daily_series(tables: Tables, start: date, end: date) -> DataFrame:
    """Return zero-filled daily ``invoices`` through ``end`` for clients seen before ``start``."""
    first_day = F.min("created_day").over(Window.partitionBy("client_id"))
    daily = (
        aggregate_by_client_day(tables)
        .withColumn("first_day", first_day)
        .filter(F.col("first_day") < start)
    )
    # Explode each client's first row over its full date range so that missing days get a zero.
    date_range = F.sequence("first_day", F.lit(end))
    is_first_day = F.col("created_day") == F.col("first_day")
    dates = F.when(is_first_day, date_range).otherwise(F.array("created_day"))
    observed_count = F.when(F.col("day") == F.col("created_day"), F.col("invoices"))
    return (
        daily.withColumn("day", F.explode(dates))
        .filter(F.col("day") <= end)
        .groupBy("client_id", "day")
        .agg(total(observed_count).alias("invoices"))
    )


def _compute_decay_weight(start: date, half_life_days: float) -> Column:
    """Return each day's exponential decay weight, or 0 for days on or after ``start``."""
    age = F.datediff(F.lit(start), "day")
    weight = F.floor(_WEIGHT_SCALE * F.pow(0.5, age / half_life_days)) + 1
    return F.when(age > 0, weight).otherwise(0)


def _compute_market_factors(daily: DataFrame, start: date, weight: Column) -> DataFrame:
    """Estimate each day's ``factor``, the expected market volume, from days before ``start``."""

    def weighted_mean(value: Column, window: WindowSpec) -> Column:
        return F.try_divide(
            F.sum(weight * value).over(window), F.sum(weight).over(window)
        )

    market = daily.groupBy("day").agg(F.sum("invoices").alias("invoices"))
    day_offset = F.datediff("day", F.lit(start)).cast("double")
    log_volume = F.log1p("invoices")
    # These windows are bounded: one row per day of the history and the horizon.
    weekday_window = Window.partitionBy(F.weekday("day"))
    global_window = Window.partitionBy()
    centred = market.withColumns(
        {
            "excess": log_volume - weighted_mean(log_volume, weekday_window),
            "lead": F.round(day_offset - weighted_mean(day_offset, weekday_window), 6),
        }
    )
    centred_day = F.col("lead")
    slope = F.try_divide(
        weighted_mean(centred_day * F.col("excess"), global_window),
        weighted_mean(centred_day * centred_day, global_window),
    )
    with_trend = centred.withColumn("trend", F.coalesce(slope, F.lit(0.0)) * day_offset)
    detrended = log_volume - F.col("trend")
    seasonality = F.coalesce(
        F.percentile(detrended, 0.5, weight).over(weekday_window),
        weighted_mean(detrended, global_window),
    )
    return with_trend.select("day", F.exp(F.col("trend") + seasonality).alias("factor"))


@job
def client_volume_forecast(
    spark: SparkSession,
    source: Source,
    start: date = FORECAST_START,
    horizon_days: int = 14,
    half_life_days: float = 60.0,
) -> DataFrame:
    """Forecast each client's daily invoice count and return it alongside the actual count.

    All invoices from before ``start`` are used, and a day's weight halves every ``half_life_days``.
    ``baseline`` is the seasonal naive forecast: the count on the same weekday in the week before
    ``start``.
    """
    end = start + timedelta(horizon_days - 1)
    weight = _compute_decay_weight(start, half_life_days)
    daily = materialize(_build_daily_series(open_tables(spark, source), start, end))
    day, invoices = F.col("day"), F.col("invoices")
    client_window = Window.partitionBy("client_id")
    level = F.percentile(invoices / F.col("factor"), 0.5, weight).over(client_window)
    last_week_count = F.when(
        day.between(subtract_days(start, DAYS_PER_WEEK), subtract_days(start, 1)),
        invoices,
    )
    baseline = F.max(last_week_count).over(
        Window.partitionBy("client_id", F.weekday(day))
    )
    forecasts = daily.join(
        F.broadcast(_compute_market_factors(daily, start, weight)), "day"
    ).select(
        "client_id",
        day.alias("forecast_day"),
        invoices.alias("actual"),
        F.coalesce(baseline, F.lit(0)).alias("baseline"),
        (level * F.col("factor")).alias("forecast"),
    )
    return forecasts.filter(F.col("forecast_day") >= start)
