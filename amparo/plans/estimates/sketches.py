"""Approximate distinct counts, quantiles and heavy hitters, shuffling only bounded sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from amparo.functions.contacts import normalize_state_code
from amparo.functions.times import utc_day
from amparo.plans.feed.pages import with_owner
from amparo.schemas import MONEY
from amparo.sources.outputs import Output
from amparo.sources.tables import DataDir, read_table, read_tables

# A HyperLogLog sketch of 2^15 registers takes at most 32 KB and has a standard error of 0.6%.
AUDIENCE_PRECISION = 15

# A KLL sketch of this size has a rank error below 0.07% of the rows, with 99% confidence.
QUANTILE_SKETCH_SIZE = 4096
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A frequent-items sketch that tracks this many callers has a count error of at most 0.011% of the
# rows.
TRACKED_CALLERS = 20_000
HEAVY_SHARE = 0.001

# Per-task sketches are merged in this many groups first, so that no single task merges them all.
MERGE_GROUPS = 256


def daily_audiences(reads: DataFrame) -> DataFrame:
    """Build one mergeable HyperLogLog sketch of ``devices`` per ``route`` and UTC ``day``."""
    # The sketch ignores empty strings, so hash the device to have them counted.
    device_sketch = hll_sketch_agg(xxhash64("device"), AUDIENCE_PRECISION)
    return (
        reads.dropna(subset=["device", "route"])
        .groupBy("route", utc_day(col("requested_at")).alias("day"))
        .agg(device_sketch.alias("devices"))
    )


def _estimate_audience(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch))


def estimate_audience_between(
    audiences: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct devices per route over an inclusive date range of ``daily_audiences``."""
    in_range = audiences.filter(col("day").between(start_date, end_date))
    return in_range.groupBy("route").agg(
        _estimate_audience(col("devices")).alias("n_devices")
    )


def approx_active_devices(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Estimate each read route's distinct devices per day and over a trailing seven-day window.

    Publishes ``daily_audiences``, from which any range can be estimated without reading the log.
    """
    sketches = {
        "daily_audiences": daily_audiences(read_table(spark, data_dir, "read_requests"))
    }
    daily = Output(spark, output_dir).publish(sketches).read("daily_audiences")
    return (
        daily.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy("route", date_add("day", "age").alias("day"))
        .agg(
            _estimate_audience(when(col("age") == 0, col("devices"))).alias(
                "devices_day"
            ),
            _estimate_audience(col("devices")).alias("devices_week"),
        )
        .filter("devices_day > 0")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the median and upper quantiles of the requested amounts in each state.

    The sketch stores integer cents, so every estimate is an amount that occurs in the data.
    """
    incidents, ongs = read_tables(spark, data_dir, "incidents", "ongs")
    cents = (col("value") * 100).cast("long")

    def quantile(rank: float) -> Column:
        quantile_cents = kll_sketch_get_quantile_bigint("cents", lit(rank))
        return (quantile_cents.cast("decimal(19,0)") / 100).cast(MONEY)

    return (
        with_owner(incidents, ongs, [normalize_state_code(col("uf")).alias("state")])
        .groupBy("state")
        .agg(
            count("*").alias("n_incidents"),
            kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("cents"),
        )
        .select(
            "state",
            "n_incidents",
            *[quantile(q).alias(name) for name, q in QUANTILES.items()],
        )
    )


def approx_heavy_callers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the callers that account for at least 0.1% of all writes and reads.

    The threshold is 25% below that share, well beyond the sketch's error, so none is missed.
    """
    writes, reads = read_tables(spark, data_dir, "change_log", "read_requests")
    share_threshold = 0.75 * HEAVY_SHARE
    capacity = lit(TRACKED_CALLERS)
    top_k = lit(int(2 / HEAVY_SHARE))
    return (
        writes.select("caller")
        .union(reads.select("caller"))
        .dropna()
        .withColumn("group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("group")
        .agg(
            call_function("approx_top_k_accumulate", col("caller"), capacity).alias(
                "sketch"
            ),
            count("*").alias("n_total"),
        )
        # Unlike a global aggregate, this returns no row (and so no empty sketch) for empty input.
        .groupBy(lit("all"))
        .agg(
            call_function("approx_top_k_combine", col("sketch"), capacity).alias(
                "sketch"
            ),
            F.sum("n_total").alias("n_total"),
        )
        .select(
            inline(call_function("approx_top_k_estimate", col("sketch"), top_k)),
            "n_total",
        )
        .toDF("caller", "n_estimated", "n_total")
        .filter(col("n_estimated") >= col("n_total") * share_threshold)
    )
