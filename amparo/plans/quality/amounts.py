"""Detect outlier amounts that are likely data entry errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from amparo.operators.lookup import lookup_join
from amparo.operators.running import Measure, Slices, with_running_aggregates
from amparo.sources.tables import DataDir, read_table
from amparo.sources.workspace import stage


def compute_median_amounts(incidents: DataFrame, min_cases: int) -> DataFrame:
    """Compute the exact lower median of each owner's positive amounts.

    Owners with fewer than ``min_cases`` positive amounts are omitted.
    """
    positive = incidents.filter("value > 0")
    measures = {
        "up_to": Measure(F.sum, col("count")),
        "n_cases": Measure(F.sum, col("count"), whole_group=True),
    }
    histogram = positive.groupBy("ong_id", "value").count()
    return (
        with_running_aggregates(
            histogram,
            measures,
            ["value"],
            ["ong_id"],
            slices=Slices.of(positive, "value"),
        )
        .filter(col("n_cases") >= min_cases)
        .filter("2 * (up_to - count) < n_cases AND n_cases <= 2 * up_to")
        .select("ong_id", col("value").alias("usual_value"))
    )


def amount_outliers(
    spark: SparkSession, data_dir: DataDir, *, factor: int = 50, min_cases: int = 5
) -> DataFrame:
    """Flag amounts that are probably mistyped by comparing them with the owner's median.

    The flag is ``not_positive``, or ``too_high`` or ``too_low`` if the amount differs from the
    median by more than ``factor`` times.
    """
    incidents = read_table(spark, data_dir, "incidents").select("id", "ong_id", "value")
    value = col("value")
    median = col("usual_value")
    flag = (
        when(value <= 0, "not_positive")
        .when(value > median * factor, "too_high")
        .when(value * factor < median, "too_low")
    )
    return (
        lookup_join(
            incidents,
            stage(compute_median_amounts(incidents, min_cases)),
            "ong_id",
            "left",
            spread_by="id",
        )
        .select(*incidents.columns, median, flag.alias("flag"))
        .filter("flag IS NOT NULL")
    )
