"""Log-linear model that predicts a request's response time from its path and method."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expm1, greatest, lit, log1p, percentile_approx

from tidelog.functions.columns import all_not_null
from tidelog.functions.fields import duration_ms, path_prefix
from tidelog.plans.models.training import ModelStore, is_held_out, add_prior_examples
from tidelog.sources.requests import read_records
from tidelog.workspace import materialize, output_folder

FEATURE_COLUMNS = ("area", "folder", "method")
NUM_HASHED_FEATURES = 2**9


def extract_request_features(requests: DataFrame) -> DataFrame:
    """Add ``actual_ms`` and ``FEATURE_COLUMNS``, keeping requests with a URL and valid duration."""
    columns = {
        "actual_ms": duration_ms(),
        "area": path_prefix(1),
        "folder": path_prefix(2),
    }
    return requests.withColumns(columns).where(all_not_null("url", "actual_ms"))


def timed_requests(requests: DataFrame) -> DataFrame:
    """Build deduplicated train and test examples from requests with a session ID and duration."""
    return (
        extract_request_features(requests.where(all_not_null("session_id")))
        .select("seq", is_held_out().alias("held_out"), "actual_ms", *FEATURE_COLUMNS)
        .distinct()
    )


def train_response_time_model(request_features: DataFrame) -> PipelineModel:
    """Fit a ridge regression to the log median response time of each feature combination.

    Requests are scanned once to compute the medians, which are robust to outliers and slowdowns.
    """
    log_medians = request_features.groupBy(*FEATURE_COLUMNS).agg(
        log1p(percentile_approx("actual_ms", 0.5, 1_000)).alias("label"),
        count("*").alias("weight"),
    )
    encoder = FeatureHasher(
        inputCols=list(FEATURE_COLUMNS),
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    regression = LinearRegression(weightCol="weight", regParam=1e-3, solver="normal")
    examples = add_prior_examples(
        encoder.transform(materialize(log_medians)), NUM_HASHED_FEATURES
    )
    return PipelineModel([encoder, regression.fit(examples)])


def predict_response_time(
    model: PipelineModel, request_features: DataFrame
) -> DataFrame:
    """Add ``expected_ms`` to each request."""
    expected_ms = greatest(expm1("prediction"), lit(0.0))
    return model.transform(request_features).select(
        *request_features.columns, expected_ms.alias("expected_ms")
    )


def response_time_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the response time model and return its predictions for the held-out requests."""
    request_features = timed_requests(read_records(spark, data_dir))
    model_store = ModelStore(
        spark, f"{output_folder(spark, output, 'response_time_model')}/model"
    )
    model = model_store.save(
        train_response_time_model(request_features.where("NOT held_out"))
    )
    predictions = predict_response_time(model, request_features.where("held_out"))
    return predictions.select("seq", "actual_ms", "expected_ms")


JOBS = [response_time_model]
