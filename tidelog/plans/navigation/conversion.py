"""Conversion funnel and attribution for the subscription section."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tidelog.functions.columns import any_of, all_not_null
from tidelog.functions.fields import is_sub, page
from tidelog.functions.times import HOUR_MS, floor_to
from tidelog.operators.joins import lookup_join
from tidelog.operators.ordered import next_non_null, previous_non_null
from tidelog.plans.navigation.views import page_views
from tidelog.sources.requests import read_records
from tidelog.workspace import materialize

# Funnel steps in order, mapped to their URL prefixes.
FUNNEL_STEPS = {"main": "/main", "doc": "/doc", "sub": "/sub"}


def measure_funnel(requests: DataFrame) -> DataFrame:
    """Compute sessions per funnel step and the mean time to convert, by hour of funnel entry."""
    step_conditions = {
        step: col("url").startswith(prefix) for step, prefix in FUNNEL_STEPS.items()
    }
    views = page_views(
        requests.where(any_of(step_conditions.values())),
        by_millis=True,
        **{
            f"{step}_ms": when(cond, col("ts_ms"))
            for step, cond in step_conditions.items()
        },
    )
    # Looking backward and forward from the middle step finds all three steps in one scan.
    is_second_step = "doc_ms IS NOT NULL AND main_before IS NOT NULL"
    sessions = (
        views.scan(
            main_before=previous_non_null("main_ms"), sub_after=next_non_null("sub_ms")
        )
        .rows.groupBy("session_id")
        .agg(
            expr("min(main_ms) AS first_ms"),
            expr(f"min(ts_ms) FILTER (WHERE {is_second_step}) AS second_ms"),
            expr(f"min(sub_after) FILTER (WHERE {is_second_step}) AS third_ms"),
        )
    )
    return (
        sessions.where(all_not_null("first_ms"))
        .groupBy(floor_to("first_ms", HOUR_MS).alias("hour_ms"))
        .agg(
            expr("count(*) AS reached_main"),
            expr("count(second_ms) AS reached_doc"),
            expr("count(third_ms) AS reached_sub"),
            expr("avg(third_ms - first_ms) AS mean_ms_to_sub"),
        )
    )


def attribute_conversions(requests: DataFrame) -> DataFrame:
    """Compute first-touch, last-touch and linear credit for pages before a session's first /sub."""
    views = page_views(
        requests, page=page(), converts=is_sub(), sub=when(is_sub(), True)
    ).scan(
        seq_before=previous_non_null("seq"),
        sub_before=previous_non_null("sub"),
        sub_after=next_non_null("sub"),
        next_converts=next_non_null("converts"),
    )
    touches = materialize(
        views.rows.where("NOT converts AND sub_before IS NULL AND sub_after")
        .groupBy("session_id", "page")
        .agg(
            expr("count(*) AS touches"),
            expr("count_if(seq_before IS NULL) AS first_touch"),
            expr("count_if(next_converts) AS last_touch"),
        )
    )
    totals = touches.groupBy("session_id").agg(F.sum("touches").alias("all_touches"))
    return (
        lookup_join(touches, totals, ["session_id"])
        .groupBy("page")
        .agg(
            expr("sum(first_touch) AS first_touch"),
            expr("sum(last_touch) AS last_touch"),
            expr("sum(touches / all_touches) AS linear_credit"),
        )
    )


def section_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many sessions go from /main through /doc to /sub, and how long that takes."""
    return measure_funnel(read_records(spark, data_dir))


def sub_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute /sub conversions to pages using first-touch, last-touch and linear models."""
    return attribute_conversions(read_records(spark, data_dir))


JOBS = [section_funnel, sub_attribution]
