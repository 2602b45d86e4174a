"""Cluster incidents into themes based on word co-occurrence.

Subspace iteration finds the leading eigenvectors of the word correlation matrix in a few passes,
without materializing the matrix. Clustering the resulting embeddings gives each word an affinity to
each theme. Every incident is labelled with the theme of highest total affinity, and these labels
train a naive Bayes model. Unlike k-means over the incidents, this is robust to initialization and
to how the rows are partitioned.
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sort_array,
    struct,
    unwrap_udt,
)

from amparo.operators.running import top_n_per_group
from amparo.plans.learning.models import (
    BIAS_TOKEN,
    NUM_FEATURES,
    case_tokens,
    load_model,
    save_model,
    build_word_vectorizer,
)
from amparo.sources.outputs import Output
from amparo.sources.sizes import repartition_small_scan
from amparo.sources.tables import DataDir, read_table
from amparo.sources.workspace import stage

NUM_TOP_WORDS = 10

# Number of subspace iterations, and the oversampling dimensions that speed up convergence.
PASSES, SPARE_DIRECTIONS = 6, 16

# Added to each word's variance, so a few rare words that always co-occur do not form a theme.
DAMPING = 3e-5

RESTARTS, ITERATIONS = 50, 15

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def compute_word_embeddings(
    vectors: DataFrame, n_incidents: int, n_components: int
) -> np.ndarray:
    """Embed each feature using the top ``n_components`` eigenvectors of the damped correlations.

    Each incident's vector of ``present`` features is L2-normalized, so long texts carry no extra
    weight.
    """
    means, mean_squares = (
        _sums_by_feature(vectors, lambda _, weights: np.c_[weights, weights**2]).T
        / n_incidents
    )
    scale = ((mean_squares > 0) / np.sqrt(mean_squares - means**2 + DAMPING))[:, None]
    subspace = np.random.default_rng(0).normal(
        size=(NUM_FEATURES, n_components + SPARE_DIRECTIONS)
    )
    for _ in range(PASSES):
        basis = np.linalg.qr(subspace)[0]
        basis_bc = vectors.sparkSession.sparkContext.broadcast(scale * basis)
        products = _sums_by_feature(
            vectors,
            lambda indices, weights: _sums_by_case(indices, basis_bc.value)
            * weights[:, None] ** 2,
        )
        subspace = scale * (
            products / n_incidents - np.outer(means, means @ (scale * basis))
        )
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ subspace)
    return (basis @ eigenvectors * np.sqrt(eigenvalues.clip(0)) * (scale > 0))[
        :, -n_components:
    ]


def compute_word_affinities(embeddings: np.ndarray, n_themes: int) -> np.ndarray:
    """Compute each feature's affinity to each theme by spherical k-means on ``embeddings``.

    The leading eigenvectors separate the themes, so words of one theme point in the same direction,
    while words common to all themes stay near the origin.
    """
    word_vectors = embeddings[embeddings.any(axis=1)]
    rng = np.random.default_rng(0)
    squared_norms = np.square(word_vectors).sum(axis=1)
    if not squared_norms.sum():
        return np.zeros((len(embeddings), 1))

    def run_kmeans() -> np.ndarray:
        centroids = rng.choice(
            word_vectors, n_themes, p=squared_norms / squared_norms.sum()
        )
        for _ in range(ITERATIONS):
            unit_centroids = centroids.T / np.linalg.norm(centroids, axis=1).clip(1e-12)
            centroids = (
                np.eye(n_themes)[(word_vectors @ unit_centroids).argmax(axis=1)].T
                @ word_vectors
            )
        return unit_centroids

    runs = (run_kmeans() for _ in range(RESTARTS))
    return embeddings @ max(
        runs, key=lambda centroids: (word_vectors @ centroids).max(axis=1).sum()
    )


def fit_theme_model(tokenized: DataFrame, n_themes: int) -> PipelineModel | None:
    """Fit a theme model on ``words``. Returns None if there are fewer than two incidents."""
    n_incidents = tokenized.count()
    if n_incidents < 2:
        return None
    vectorizer = build_word_vectorizer()
    indices_col = unwrap_udt("features")["indices"].alias("present")
    vectors = stage(vectorizer.transform(tokenized).select("features", indices_col))
    embeddings = compute_word_embeddings(vectors, n_incidents, n_themes)
    affinities_bc = tokenized.sparkSession.sparkContext.broadcast(
        compute_word_affinities(embeddings, n_themes)
    )

    @arrow_udf("long")
    def assign_theme(indices: pa.Array) -> pa.Array:
        return pa.array(_sums_by_case(indices, affinities_bc.value).argmax(axis=1))

    classifier = NaiveBayes(smoothing=0.1).fit(
        vectors.withColumn("label", assign_theme("present"))
    )
    return PipelineModel([vectorizer, classifier])


def _sums_by_case(indices: pa.Array, matrix: np.ndarray) -> np.ndarray:
    """For each incident, sum the rows of ``matrix`` selected by its feature indices."""
    offsets = indices.offsets.to_numpy()
    return np.add.reduceat(
        matrix[indices.flatten().to_numpy()], offsets[:-1] - offsets[0]
    )


def _sums_by_feature(
    vectors: DataFrame, value_fn: Callable[[pa.Array, np.ndarray], np.ndarray]
) -> np.ndarray:
    """For each feature, sum the rows returned by ``value_fn`` over the incidents that contain it.

    ``value_fn`` receives a batch's feature indices and each incident's 1 / sqrt(feature count).
    Each task pre-aggregates its partition, so the data shuffled and collected is bounded by the
    number of features.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((1, NUM_FEATURES))
        for batch in batches:
            sizes = batch["present"].value_lengths().to_numpy()
            features, values = batch["present"].flatten(), value_fn(
                batch["present"], sizes**-0.5
            )
            sums = sums + [
                np.bincount(features, col.repeat(sizes), NUM_FEATURES)
                for col in values.T
            ]
        axes, features = np.nonzero(np.broadcast_to(sums.any(axis=0), sums.shape))
        yield pa.record_batch(
            {"feature": features, "axis": axes, "part": sums[axes, features]}
        )

    partial_sums = vectors.select("present").mapInArrow(
        sum_partition, "feature long, axis long, part double"
    )
    features, axes, sums = map(
        np.array, partial_sums.groupBy("feature", "axis").sum("part").toArrow()
    )
    matrix = np.zeros((NUM_FEATURES, axes.max(initial=0) + 1))
    matrix[features, axes] = sums
    return matrix


def with_theme(tokenized: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the ``theme`` predicted from each incident's ``words``, or 0 without a model."""
    if model is None:
        return tokenized.withColumn("theme", lit(0))
    theme = F.col("prediction").cast("int").alias("theme")
    return model.transform(tokenized).select(*tokenized.columns, theme)


def describe_themes(assignments: DataFrame) -> DataFrame:
    """Return each theme's size and top words: those frequent in it and rare in other themes."""
    total_count = F.sum("count").over(Window.partitionBy("word"))
    word_scores = (
        assignments.select(
            "theme", explode(array_remove("words", BIAS_TOKEN)).alias("word")
        )
        .groupBy("theme", "word")
        .count()
        .withColumn(
            "typicality", F.col("count") * F.pow(F.col("count") / total_count, 2)
        )
    )
    top_words = (
        top_n_per_group(
            word_scores, ["theme"], [desc("typicality"), "word"], NUM_TOP_WORDS, "place"
        )
        .groupBy("theme")
        .agg(
            sort_array(collect_list(struct("place", "word")))["word"].alias(
                "typical_words"
            )
        )
    )
    sizes = assignments.groupBy("theme").agg(count("*").alias("n_incidents"))
    return sizes.join(top_words, "theme", "left")


def incident_themes(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    *,
    n_themes: int = 8
) -> DataFrame:
    """Cluster incidents into themes based on their text, since the registry has no categories.

    Publishes the model, the ``assignments`` of all incidents, and the ``themes`` with their sizes
    and top words.
    """
    incidents = repartition_small_scan(read_table(spark, data_dir, "incidents"))
    tokenized = stage(incidents.select("id", "ong_id", case_tokens()))
    output = Output(spark, output_dir)
    metadata = save_model(output, fit_theme_model(tokenized, n_themes))
    assignments = stage(with_theme(tokenized, load_model(output, metadata)))
    tables = {
        "assignments": assignments.drop("words"),
        "themes": describe_themes(assignments),
    }
    return output.publish(tables, metadata).read("assignments")
