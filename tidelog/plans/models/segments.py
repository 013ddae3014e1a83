"""Behavioural segmentation of sessions with k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit

from tidelog.functions.columns import flag, all_not_null
from tidelog.functions.fields import is_error, is_sub
from tidelog.sinks.parquet import save
from tidelog.sources.requests import read_records
from tidelog.workspace import materialize, output_folder

SHARE_COLUMNS = ("post_share", "sub_share", "error_share")
FEATURE_EXPRS = ("ln(requests)", *SHARE_COLUMNS)


def profile_sessions(requests: DataFrame) -> DataFrame:
    """Compute each session's request count and its shares of POST, /sub and failed requests."""
    conditions = (col("method") == "POST", is_sub(), is_error())
    flags = (
        flag(cond).alias(name)
        for name, cond in zip(SHARE_COLUMNS, conditions, strict=True)
    )
    return (
        requests.where(all_not_null("session_id"))
        .select("seq", "session_id", *flags)
        .distinct()
        .groupBy("session_id")
        .agg(
            count("*").alias("requests"),
            *(avg(name).alias(name) for name in SHARE_COLUMNS),
        )
    )


def assign_segments(
    profiles: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Standardize the features to mean 0 and variance 1, then add each session's ``segment``."""
    moments = profiles.selectExpr(
        *(f"struct(avg({e}), stddev_pop({e}))" for e in FEATURE_EXPRS)
    ).first()
    scaled_cols = [
        (F.expr(expr) - mean) / std
        for expr, (mean, std) in zip(FEATURE_EXPRS, moments)
        if std
    ]
    if not scaled_cols:
        return profiles.withColumn("segment", lit(0))
    session_features = profiles.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(session_features).transform(session_features).drop("features")


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Compute each segment's size and centroid in the original, unscaled units."""
    return segmented.groupBy("segment").agg(
        F.expr("count(*) AS sessions"),
        F.expr("exp(avg(ln(requests))) AS requests"),
        *(avg(name).alias(name) for name in SHARE_COLUMNS),
    )


def session_segments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster sessions into five segments by request count and POST, /sub and error shares."""
    segmented = assign_segments(
        materialize(profile_sessions(read_records(spark, data_dir)))
    )
    save(
        segment_centres(segmented),
        f"{output_folder(spark, output, 'session_segments')}/centres",
    )
    return segmented


JOBS = [session_segments]
