"""Forecast hourly feed traffic from its daily and weekly seasonality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    try_divide,
    when,
    zeroifnull,
)

from amparo.functions.times import HOUR, floor_div, to_micros, period_number
from amparo.operators.deliveries import deduplicate_requests
from amparo.sources.outputs import Output
from amparo.sources.tables import DataDir, read_table
from amparo.sources.workspace import stage

HOURS_PER_DAY = 24
DAYS_PER_WEEK = 7


def aggregate_hourly_traffic(requests: DataFrame) -> DataFrame:
    """Count requests per epoch ``hour`` as ``actual``, zero-filling gaps to cover whole UTC days.

    The seven days ending on the day of the last request are flagged as the ``test`` week.
    """
    hour = period_number(col("requested_at"), HOUR).alias("hour")
    counts = stage(
        deduplicate_requests(requests, hour)
        .groupBy("hour")
        .agg(count("*").alias("actual"))
    )
    day = floor_div(col("hour"), HOURS_PER_DAY)
    test_start = col("last_day") - (DAYS_PER_WEEK - 1)
    return (
        counts.agg(F.min(day).alias("first_day"), F.max(day).alias("last_day"))
        .withColumn(
            "day", explode(sequence(least("first_day", test_start), "last_day"))
        )
        .withColumn("hour_of_day", explode(sequence(lit(0), lit(HOURS_PER_DAY - 1))))
        .select(
            (col("day") * HOURS_PER_DAY + col("hour_of_day")).alias("hour"),
            "hour_of_day",
            pmod("day", lit(DAYS_PER_WEEK)).alias("weekday"),
            (col("day") >= test_start).alias("test"),
        )
        .join(counts, "hour", "left")
        .fillna(0, ["actual"])
    )


def with_forecast(hourly_traffic: DataFrame) -> DataFrame:
    """Add a ``forecast`` from the hours before the test week, and their mean as the ``baseline``.

    The forecast is the weekday mean, scaled by the ratio of the hour-of-day mean to the overall
    mean. These 31 means need far less history than one for each of a week's 168 hours. There is
    one row per calendar hour, so the window partitions stay small regardless of log size.
    """
    train_mean = avg(when(~col("test"), col("actual")))
    weekday_mean = coalesce(train_mean.over(Window.partitionBy("weekday")), "baseline")
    hour_mean = train_mean.over(Window.partitionBy("hour_of_day"))
    return hourly_traffic.withColumn(
        "baseline", zeroifnull(hourly_traffic.agg(train_mean).scalar())
    ).withColumn(
        "forecast", zeroifnull(try_divide(weekday_mean * hour_mean, "baseline"))
    )


def forecast_feed_traffic(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Forecast hourly feed traffic for capacity planning, backtested on the log's last week.

    Publishes the ``forecast`` and ``quality``: the mean absolute error of forecast and baseline.
    """
    requests = read_table(spark, data_dir, "read_requests").filter(
        "route = 'incidents'"
    )
    test_week = stage(with_forecast(aggregate_hourly_traffic(requests)).filter("test"))
    hour_start = timestamp_micros(col("hour") * to_micros(HOUR)).alias("hour_start")
    tables = {
        "forecast": test_week.select(hour_start, "actual", "forecast"),
        "quality": test_week.selectExpr(
            "avg(abs(forecast - actual)) AS error",
            "avg(abs(baseline - actual)) AS baseline_error",
        ),
    }
    return Output(spark, output_dir).publish(tables).read("forecast")
