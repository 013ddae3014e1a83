"""Propensity model that predicts from a session's first requests whether it will reach /sub."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    count,
    expr,
    flatten,
    row_number,
    sort_array,
)

from tidelog.functions.columns import all_not_null
from tidelog.functions.fields import is_error, is_sub, path_prefix
from tidelog.plans.models.training import (
    ModelStore,
    fit_classifier,
    is_held_out,
    positive_probability,
)
from tidelog.sources.requests import read_records
from tidelog.workspace import materialize, output_folder

NUM_HASHED_FEATURES = 2**10


def describe_openings(requests: DataFrame, length: int = 3) -> DataFrame:
    """Return ``signs`` and ``converted`` for sessions whose first ``length`` requests are not /sub.

    ``signs`` holds feature tokens for the path prefix, method and outcome of those requests only.
    """
    views = requests.where(all_not_null("ts", "session_id", "url")).select(
        "session_id",
        "ts",
        "seq",
        is_sub().alias("is_sub"),
        path_prefix(1).alias("area"),
        "method",
        is_error().alias("failed"),
    )
    # Spark applies the row number limit before the shuffle, so long sessions do not cause skew.
    row_num = row_number().over(Window.partitionBy("session_id").orderBy("ts", "seq"))
    tokens = expr(
        "array('area=' || area, 'method=' || method, if(failed, 'failed', NULL))"
    )
    session_features = (
        views.distinct()
        .withColumn("nth", row_num)
        .where(col("nth") <= length)
        .groupBy("session_id")
        .agg(
            sort_array(array_compact(flatten(collect_list(tokens)))).alias("signs"),
            expr("count_if(NOT is_sub) AS outside_sub"),
        )
        .where(col("outside_sub") == length)
    )
    converted_sessions = views.where("is_sub").select("session_id", "is_sub").distinct()
    return session_features.join(converted_sessions, "session_id", "left").selectExpr(
        "session_id", "signs", "is_sub IS NOT NULL AS converted"
    )


def train_propensity_model(session_features: DataFrame) -> PipelineModel:
    """Fit a classifier on the training split, merging identical examples into one weighted row."""
    examples = (
        session_features.where(~is_held_out())
        .groupBy("signs", col("converted").cast("int").alias("label"))
        .agg(count("*").alias("weight"))
    )
    encoder = HashingTF(
        inputCol="signs", outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    return fit_classifier(
        materialize(examples), encoder, NUM_HASHED_FEATURES, penalty=0.05
    )


def sub_propensity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each held-out session's probability of reaching /sub from its first three requests."""
    session_features = materialize(describe_openings(read_records(spark, data_dir)))
    model_store = ModelStore(
        spark, f"{output_folder(spark, output, 'sub_propensity')}/model"
    )
    model = model_store.save(train_propensity_model(session_features))
    return model.transform(session_features.where(is_held_out())).select(
        "session_id", "converted", positive_probability().alias("score")
    )


JOBS = [sub_propensity]
