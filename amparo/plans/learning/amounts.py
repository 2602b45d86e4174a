"""Suggest an amount from an incident's text.

Cost is quantity times price, so log cost is a sum of terms for the magnitude of the quantity and
for the words that name the goods. A ridge regression fits both.
"""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    col,
    concat,
    concat_ws,
    count,
    exp,
    greatest,
    least,
    length,
    lit,
    log,
    log10,
    regexp_extract_all,
    transform,
)

from amparo.functions.text import case_text
from amparo.plans.learning.models import (
    case_tokens,
    held_out,
    load_model,
    save_model,
    build_word_vectorizer,
)
from amparo.sources.outputs import Output
from amparo.sources.sizes import repartition_small_scan
from amparo.sources.tables import DataDir, read_table
from amparo.sources.workspace import stage

# Predictions are clamped to the valid amount range, regardless of the input text.
LOWEST_AMOUNT, HIGHEST_AMOUNT = 0.01, 1e16

# Log-scale buckets per power of ten for numbers found in the text.
SIZES_PER_DECADE = 5


def build_amount_features(incidents: DataFrame) -> DataFrame:
    """Replace the text columns with ``words``, adding a position and magnitude token per number."""

    def to_magnitude_token(digits: Column, position: Column) -> Column:
        magnitude = length(digits) + log10(concat(lit("."), digits).cast("double"))
        return concat_ws("#", position, F.round(SIZES_PER_DECADE * magnitude))

    numbers = regexp_extract_all(case_text(), lit("[1-9][0-9]*"), 0)
    tokens = array_union(case_tokens(), transform(numbers, to_magnitude_token))
    return incidents.withColumn("words", tokens).drop("title", "description")


def fit_amount_model(features: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression on the output of ``build_amount_features``.

    Every ``value`` must be positive. Returns None if the input is empty.
    """
    n_incidents = features.count()
    if not n_incidents:
        return None
    ridge = LinearRegression(
        solver="l-bfgs", regParam=3 / n_incidents, standardization=False, maxIter=50
    )
    stages = [build_word_vectorizer(), ridge]
    return Pipeline(stages=stages).fit(features.withColumn("label", log("value")))


def with_suggested_value(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add ``suggested_value`` to the output of ``build_amount_features``, or 1 without a model."""
    if model is None:
        return features.withColumn("suggested_value", lit(1.0))
    log_min = lit(math.log(LOWEST_AMOUNT))
    log_max = lit(math.log(HIGHEST_AMOUNT))
    suggestion = exp(least(greatest("prediction", log_min), log_max))
    return model.transform(features).select(
        *features.columns, suggestion.alias("suggested_value")
    )


def suggest_amount(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Train a cost model on incident text and suggest an amount for every incident.

    Publishes the model, its ``suggestions``, and ``quality``: the mean absolute log error on the
    holdout set, for the model and for a baseline that always predicts the median.
    """
    incidents = repartition_small_scan(read_table(spark, data_dir, "incidents"))
    features = stage(
        build_amount_features(
            incidents.select("id", held_out(), "value", "title", "description")
        )
    )
    training = features.filter("NOT held_out AND value > 0")
    output = Output(spark, output_dir)
    metadata = save_model(output, fit_amount_model(training))
    scored = with_suggested_value(features, load_model(output, metadata))
    suggestions = stage(scored.select("id", "held_out", "value", "suggested_value"))

    def mean_abs_log_error(predicted: Column) -> Column:
        return avg(F.abs(log(predicted / col("value"))))

    (median,) = training.approxQuantile("value", [0.5], 0.0001) or [1.0]
    quality = suggestions.filter("held_out AND value > 0").agg(
        count("*").alias("n_held_out"),
        mean_abs_log_error(col("suggested_value")).alias("error"),
        mean_abs_log_error(lit(median)).alias("baseline_error"),
    )
    tables = {"suggestions": suggestions, "quality": quality}
    return output.publish(tables, metadata).read("suggestions")
