"""Shared helpers for the ML jobs: holdout split, tokenization and model persistence."""

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column
from pyspark.sql.functions import array_append, array_distinct, col

from amparo.functions.text import case_text, words
from amparo.sources.files import unique_name
from amparo.sources.outputs import Output

# Tokens are hashed into a fixed number of features, so model size does not depend on the data.
NUM_FEATURES = 2**16

# Appended to every incident's tokens, so even empty text produces a non-zero vector.
BIAS_TOKEN = "*"

HOLDOUT_MODULUS = 5


def held_out() -> Column:
    """Return whether an incident is in the holdout set, which is excluded from training."""
    return (col("id") % HOLDOUT_MODULUS == 0).alias("held_out")


def case_tokens() -> Column:
    """Return an incident's distinct normalized words and numbers, plus the bias token.

    This is the input column for ``build_word_vectorizer``.
    """
    return array_append(array_distinct(words(case_text())), BIAS_TOKEN).alias("words")


def build_word_vectorizer() -> HashingTF:
    """Build the first stage of every pipeline, which hashes ``words`` into binary ``features``."""
    return HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )


def save_model(output: Output, model: PipelineModel | None) -> dict:
    """Save a model to a new directory and return the metadata to publish, which holds its path."""
    if model is None:
        return {"model": None}
    model_dir = unique_name("models/model")
    model.save((output.root / model_dir).uri)
    return {"model": model_dir}


def load_model(output: Output, metadata: dict | None = None) -> PipelineModel | None:
    """Load the model referenced by ``metadata``, defaulting to the latest published one.

    Returns None if no model was trained.
    """
    model_dir = (metadata or output.latest().marks)["model"]
    return PipelineModel.load((output.root / model_dir).uri) if model_dir else None
