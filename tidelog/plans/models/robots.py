"""Robot traffic detection. Robots send many requests at regular intervals and rarely POST."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tidelog.functions.columns import flag, all_not_null
from tidelog.functions.fields import is_error, is_sub
from tidelog.operators.intervals import TickSpan
from tidelog.operators.joins import lookup_join
from tidelog.operators.ordered import OrderedGroups, previous_non_null
from tidelog.plans.models.training import (
    ModelStore,
    fit_classifier,
    is_held_out,
    positive_probability,
)
from tidelog.plans.stats.metrics import COUNTED_COLUMNS, to_stats_rows, standard_census
from tidelog.sources.requests import filter_session_requests, read_records
from tidelog.sources.tables import read_table
from tidelog.workspace import materialize, output_folder

# ``pause`` is the logarithm of the time since the session's previous request.
FEATURES = {
    "size": "ln(count(*))",
    "post_share": "avg(posted)",
    "sub_share": "avg(subscribed)",
    "error_share": "avg(failed)",
    "has_pause": "sign(count(pause))",
    "mean_pause": "coalesce(avg(pause), 0)",
    "evenness": "coalesce(exp(-3 * stddev(pause)), 0)",
    "proven_evenness": "coalesce(exp(-3 * stddev(pause)) * ln(count(*)), 0)",
}


def extract_session_features(requests: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` per session, using arrival time where the event time is missing."""
    events = requests.where(all_not_null("session_id")).select(
        "session_id",
        "seq",
        coalesce("ts_ms", "arrived_ms").alias("at_ms"),
        flag(col("method") == "POST").alias("posted"),
        flag(is_sub()).alias("subscribed"),
        flag(is_error()).alias("failed"),
    )
    return (
        OrderedGroups.of(events, ["session_id"], ["at_ms", "seq"], drop_copies=True)
        .scan(before_ms=previous_non_null("at_ms"))
        .rows.withColumn("pause", F.expr("log1p(at_ms - before_ms)"))
        .groupBy("session_id")
        .agg(*(F.expr(f"{expr} AS {name}") for name, expr in FEATURES.items()))
    )


def train_robot_model(session_features: DataFrame, labels: DataFrame) -> PipelineModel:
    """Fit a classifier on the labelled sessions in the training split."""
    train_labels = labels.where(~is_held_out()).selectExpr(
        "*", "is_robot AS label", "1 AS weight"
    )
    encoder = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return fit_classifier(
        session_features.join(train_labels, "session_id"),
        encoder,
        len(FEATURES),
        penalty=0.003,
    )


def score_robots(
    requests: DataFrame, labels: DataFrame, model_store: ModelStore
) -> DataFrame:
    """Train and save a model, then return a ``robot_score`` from 0 to 1 for each session."""
    session_features = materialize(extract_session_features(requests))
    model = model_store.save(train_robot_model(session_features, labels))
    return model.transform(session_features).select(
        "session_id",
        is_held_out().alias("held_out"),
        positive_probability().alias("robot_score"),
    )


def drop_robots(
    requests: DataFrame, scores: DataFrame, labels: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Filter out robot requests. A session's label, if any, takes precedence over its score."""
    robots = materialize(
        scores.join(labels, "session_id", "left")
        .where(coalesce(col("is_robot") == 1, col("robot_score") >= threshold))
        .selectExpr("session_id", "true AS robot")
    )
    return (
        lookup_join(requests, robots, ["session_id"])
        .where("robot IS NULL")
        .drop("robot")
    )


def robot_session_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the robot classifier on labelled sessions and score every session."""
    model_store = ModelStore(
        spark, f"{output_folder(spark, output, 'robot_session_classifier')}/model"
    )
    labels = read_table(spark, data_dir, "session_labels")
    return score_robots(read_records(spark, data_dir), labels, model_store)


def stats_without_robots(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute the standard per-second metrics, excluding likely robot sessions."""
    model_store = ModelStore(
        spark, f"{output_folder(spark, output, 'stats_without_robots')}/model"
    )
    labels = read_table(spark, data_dir, "session_labels")
    requests = read_records(spark, data_dir)
    session_requests = filter_session_requests(requests).select(*COUNTED_COLUMNS)
    human_requests = drop_robots(
        session_requests, score_robots(requests, labels, model_store), labels
    )
    aggregator = standard_census()
    return to_stats_rows(
        aggregator.take(
            human_requests, TickSpan.of(session_requests, aggregator.tick_ms)
        )
    )


JOBS = [robot_session_classifier, stats_without_robots]
