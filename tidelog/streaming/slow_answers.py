"""Monitor the stream for responses that are much slower than the saved model predicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    exp,
    expr,
    lit,
    ln,
    unix_millis,
    when,
    window,
)

from tidelog.plans.models.response_time import (
    predict_response_time,
    timed_requests,
    train_response_time_model,
    extract_request_features,
)
from tidelog.plans.models.training import ModelStore
from tidelog.sources.requests import read_records
from tidelog.streaming.job import UpsertJob
from tidelog.streaming.replay import replay
from tidelog.workspace import output_folder

NUM_FOLDS = 4


def session_fold(num_folds: int) -> Column:
    """Hash the session ID to a fold. Sessionless requests get fold 0 and are never trained on."""
    return coalesce(crc32("session_id") % num_folds, lit(0))


class CrossFittedModel(Transformer):
    """Scores a request in fold ``n`` with ``models[n]``, which was trained on the other folds."""

    def __init__(self, models: Sequence[PipelineModel]) -> None:
        super().__init__()
        self.models = models

    def _transform(self, dataset: DataFrame) -> DataFrame:
        fold = session_fold(len(self.models))
        scored = dataset.withColumn("chosen", lit(None).cast("double"))
        for fold_id, model in enumerate(self.models):
            prediction = when(fold == fold_id, col("prediction")).otherwise(
                col("chosen")
            )
            scored = model.transform(scored).select(
                *dataset.columns, prediction.alias("chosen")
            )
        return scored.withColumnRenamed("chosen", "prediction")


class SlowResponsesJob(UpsertJob):
    """Upserts a comparison of actual and predicted response times per arrival minute.

    ``slow`` counts responses whose actual-to-predicted ratio exceeds ``factor``. ``slowdown`` is
    the ratio's geometric mean, so unlike a mean response time it is insensitive to the page mix.
    """

    reads = ("arrived_at", "url", "method", "response_time", "session_id")
    table_name = "minutes"
    schema = "minute_ms bigint, requests bigint, slow bigint, slowdown double"
    key = ("minute_ms",)

    def __init__(
        self, spark: SparkSession, output: str, model: Transformer, factor: float = 3.0
    ) -> None:
        super().__init__(spark, output)
        self.model = model
        self.factor = factor

    def plan(self, source: DataFrame) -> DataFrame:
        ratio = expr("(actual_ms + 1) / (expected_ms + 1)")
        return (
            predict_response_time(self.model, extract_request_features(source))
            .groupBy(window("arrived_at", "1 minute"))
            .agg(
                count("*").alias("requests"),
                count_if(ratio > self.factor).alias("slow"),
                exp(avg(ln(ratio))).alias("slowdown"),
            )
            .withColumn("minute_ms", unix_millis("window.start"))
        )


def stream_slow_answers(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Stream the per-minute slowdown of response times relative to a model's predictions.

    Every request with a URL and a valid response time is scored by the model saved in
    ``model_dir``. Without one, sessions are split into ``NUM_FOLDS`` folds, each scored by a model
    trained on the others, so a session's slow responses cannot inflate its own predictions.
    This requires sessions in at least two folds; a smaller log needs a saved model.
    """
    output_dir = output_folder(spark, output, "stream_slow_answers")
    requests = read_records(spark, data_dir)
    if model_dir is None:
        model = _cross_fit(requests, f"{output_dir}/models")
    else:
        model = ModelStore(spark, model_dir).load()
    return replay(requests, SlowResponsesJob(spark, output_dir, model))


def _cross_fit(requests: DataFrame, models_dir: str) -> CrossFittedModel:
    def fit_excluding_fold(fold: int) -> PipelineModel:
        train_df = timed_requests(requests.where(session_fold(NUM_FOLDS) != fold))
        model_store = ModelStore(requests.sparkSession, f"{models_dir}/fold={fold}")
        return model_store.save(train_response_time_model(train_df))

    return CrossFittedModel([fit_excluding_fold(fold) for fold in range(NUM_FOLDS)])


JOBS = [stream_slow_answers]
