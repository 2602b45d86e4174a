"""Predict which incidents their owners will delete, by logistic regression on text and amount."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count_if,
    format_string,
    greatest,
    lit,
    log10,
    sequence,
    transform,
)

from amparo.operators.running import Measure, Slices, with_running_aggregates
from amparo.plans.learning.models import (
    case_tokens,
    held_out,
    load_model,
    save_model,
    build_word_vectorizer,
)
from amparo.plans.owners.profiles import get_withdrawal_claims
from amparo.sources.outputs import Output
from amparo.sources.sizes import repartition_small_scan
from amparo.sources.tables import DataDir, read_tables
from amparo.sources.workspace import stage

# Amounts are encoded as cumulative log-scale buckets, with this many per power of ten.
STEPS_PER_DECADE = 4


def build_withdrawal_features(incidents: DataFrame) -> DataFrame:
    """Replace the text columns with ``words``, adding a token per bucket up to the amount's own."""
    max_bucket = ceil(STEPS_PER_DECADE * log10(greatest("value", lit(0)) + 1))
    amount_tokens = transform(
        sequence(lit(0), max_bucket), lambda i: format_string("$%d", i)
    )
    tokens = concat(case_tokens(), amount_tokens)
    return incidents.withColumn("words", tokens).drop("title", "description")


def fit_withdrawal_model(features: DataFrame) -> PipelineModel | None:
    """Fit a classifier for ``withdrawn`` on the output of ``build_withdrawal_features``.

    Returns None if the input is empty.
    """
    n_incidents = features.count()
    if not n_incidents:
        return None
    regression = LogisticRegression(
        family="binomial", regParam=30 / n_incidents, standardization=False, maxIter=30
    )
    stages = [build_word_vectorizer(), regression]
    return Pipeline(stages=stages).fit(
        features.withColumn("label", col("withdrawn").cast("double"))
    )


def with_withdrawal_score(
    features: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Add ``score``: the predicted probability of withdrawal, or 0.5 without a model."""
    if model is None:
        return features.withColumn("score", lit(0.5))
    score = vector_to_array(col("probability"))[1].alias("score")
    return model.transform(features).select(*features.columns, score)


def evaluate_scores(scored: DataFrame) -> DataFrame:
    """Return one row of metrics on how well ``score`` predicts ``withdrawn``.

    ``auc`` is the exact fraction of positive-negative pairs in which the withdrawn incident scores
    higher, with ties counting half. It uses a running count over the scores to avoid a cross join.
    """
    counts_by_score = scored.groupBy("score").agg(
        count_if("withdrawn").cast("double").alias("gone"),
        count_if(~col("withdrawn")).cast("double").alias("kept"),
    )
    measures = {"kept_so_far": Measure(F.sum, col("kept"))}
    return with_running_aggregates(
        counts_by_score, measures, ["score"], slices=Slices.of(scored, "score")
    ).selectExpr(
        "bigint(zeroifnull(sum(gone + kept))) AS n_cases",
        "try_divide(sum(gone * (kept_so_far - kept / 2)), sum(gone) * sum(kept)) AS auc",
        "sum(gone) / sum(gone + kept) AS share_withdrawn",
        "sum((gone + kept) * score) / sum(gone + kept) AS mean_score",
        "sum(gone * pow(1 - score, 2) + kept * pow(score, 2)) / sum(gone + kept) AS brier_score",
    )


def predict_withdrawal(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Predict which incidents their owners will delete, the only signal that one is resolved.

    Publishes the model, its ``scores`` for every incident, and ``quality`` on the holdout set.
    """
    incidents, deletes = read_tables(spark, data_dir, "incidents", "delete_requests")
    claims = get_withdrawal_claims(deletes).withColumn("withdrawn", lit(True))
    features = stage(
        build_withdrawal_features(
            repartition_small_scan(incidents).select("*", held_out())
        )
        .join(claims, ["id", "ong_id"], "left")
        .fillna(False, ["withdrawn"])
    )
    output = Output(spark, output_dir)
    metadata = save_model(output, fit_withdrawal_model(features.filter("NOT held_out")))
    scored = with_withdrawal_score(features, load_model(output, metadata))
    scores = stage(scored.select("id", "held_out", "withdrawn", "score"))
    tables = {"scores": scores, "quality": evaluate_scores(scores.filter("held_out"))}
    return output.publish(tables, metadata).read("scores")
