"""Next-page prediction with a first-order Markov model.

The model is a ``(page, predicted_page)`` table, so it scales with the size of the site. The row
with a null page holds the fallback prediction for pages not seen in training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, isnull, lit, when

from tidelog.functions.columns import most_frequent, explode_rows, all_not_null
from tidelog.functions.fields import page
from tidelog.operators.joins import lookup_join
from tidelog.operators.ordered import next_non_null
from tidelog.plans.models.training import is_held_out
from tidelog.plans.navigation.views import page_views
from tidelog.sinks.parquet import save
from tidelog.sources.requests import read_records
from tidelog.workspace import materialize, output_folder


def page_steps(requests: DataFrame) -> DataFrame:
    """Return page views with ``page`` and ``next_page`` (null for a session's last view)."""
    return page_views(requests, page=page()).scan(next_page=next_non_null("page")).rows


def train_next_page_model(transitions: DataFrame) -> DataFrame:
    """Compute the most common next page for each page, plus a global fallback.

    Counts distinct sessions rather than transitions, so one very active client cannot dominate.
    """
    candidates = explode_rows(
        [
            {"page": "page", "guess": "next_page"},
            # A page with no inbound transitions has zero weight but can still be the fallback.
            {"page": lit(None).cast("string"), "guess": coalesce("next_page", "page")},
        ]
    )
    return (
        transitions.groupBy("page", "next_page")
        .agg(
            count_distinct(when(all_not_null("next_page"), col("session_id"))).alias(
                "sessions"
            )
        )
        .select("sessions", candidates)
        .where(all_not_null("guess"))
        .groupBy("page", "guess")
        .agg(F.sum("sessions").alias("sessions"))
        .groupBy("page")
        .agg(most_frequent("guess", "sessions").alias("predicted_page"))
    )


def predict_next_page(model: DataFrame, views: DataFrame) -> DataFrame:
    """Add ``predicted_page`` to each view, using the fallback if its ``page`` is not in the model."""
    (fallback,) = model.where(isnull("page")).agg(F.min("predicted_page")).first()
    return lookup_join(views, model, ["page"]).withColumn(
        "predicted_page", coalesce("predicted_page", lit(fallback))
    )


def next_page_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the next-page model and return its predictions for the held-out sessions."""
    transitions = materialize(page_steps(read_records(spark, data_dir)).drop("time_us"))
    path = f"{output_folder(spark, output, 'next_page_model')}/model"
    model = save(train_next_page_model(transitions.where(~is_held_out())), path)
    predictions = predict_next_page(
        model, transitions.where(is_held_out() & all_not_null("next_page"))
    )
    return predictions.select("seq", "page", "next_page", "predicted_page")


JOBS = [next_page_model]
