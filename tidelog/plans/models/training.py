"""Shared training utilities: the holdout split, a binary classifier and model versioning."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, col, lit, substring

from tidelog.storage import Storage

# Session IDs end in a random hex digit, so these suffixes hold out 25% of sessions.
HOLDOUT_SUFFIXES = ("0", "1", "2", "3")
PRIOR_WEIGHT = 1e-3


def is_held_out() -> Column:
    """Return whether the session is held out of training for model evaluation."""
    return substring("session_id", -1, 1).isin(*HOLDOUT_SUFFIXES)


def add_prior_examples(encoded: DataFrame, num_features: int) -> DataFrame:
    """Select ``(features, label, weight)`` and append two low-weight zero vectors labelled 0 and 1.

    These let training succeed on a new site that has no examples yet, or only a single class.
    """
    prior = encoded.sparkSession.range(2, numPartitions=1).select(
        array_to_vector(array_repeat(lit(0.0), num_features)), "id", lit(PRIOR_WEIGHT)
    )
    return encoded.select("features", "label", "weight").union(prior)


def fit_classifier(
    examples: DataFrame, encoder: Transformer, num_features: int, penalty: float
) -> PipelineModel:
    """Fit a logistic regression on the vectors of size ``num_features`` produced by ``encoder``.

    Each row of ``examples`` must have a ``label`` of 0 or 1 and a ``weight``.
    """
    regression = LogisticRegression(
        weightCol="weight", family="binomial", regParam=penalty, maxIter=50, tol=1e-4
    )
    return PipelineModel(
        [
            encoder,
            regression.fit(
                add_prior_examples(encoder.transform(examples), num_features)
            ),
        ]
    )


def positive_probability() -> Column:
    """Extract the probability of the positive class (label 1) from a classifier's output."""
    return F.round(vector_to_array(col("probability"))[1], 9)


class ModelStore:
    """Versioned model storage. Each save adds a version, and the latest complete one is active."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._files = Storage(spark, path)

    def save(self, model: PipelineModel) -> PipelineModel:
        """Save ``model`` as a new version and return it reloaded from storage.

        Reloading ensures scores come from exactly what was saved. It also drops the training
        summary, which references the Spark session and cannot always be serialized to executors.
        """
        version = f"version={max(self._files.numbers('version=*'), default=0) + 1}"
        model.save(self._files.path(version))
        self._files.make_folder(f"{version}/_complete")
        return self.load()

    def load(self) -> PipelineModel:
        """Load the latest complete model version."""
        versions = self._files.numbers("version=*/_complete")
        if not versions:
            raise FileNotFoundError(f"no model has been saved in {self._files.root}")
        return PipelineModel.load(self._files.path(f"version={versions[-1]}"))
