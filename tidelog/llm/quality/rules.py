"""Quality filtering with two fixed rules and an isolation forest for the anomalies they miss.

Texts are scanned once into a narrow table of counts, on which the forest is fitted without
supervision. Labels are used only to calibrate the anomaly score threshold for rejection.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    expr,
    isnull,
    lit,
    xxhash64,
)

from tidelog.llm.arrays import make_text_udf
from tidelog.llm.quality.labels import get_unanimous_labels
from tidelog.llm.quality.statistics import (
    COUNTS,
    count_structure,
    ratio_columns,
    structure_ratios,
)
from tidelog.llm.tables import (
    pack_rows,
    document_join_key,
    sample_by_hash,
    unpack_rows,
    text_or_empty,
)
from tidelog.llm.thresholds import find_min_cost_threshold, score_histogram
from tidelog.llm.trees import TreeEnsemble, fit_isolation_trees
from tidelog.llm.words import TokenizedTexts
from tidelog.operators.joins import lookup_join
from tidelog.workspace import materialize


@dataclass(frozen=True)
class RuleSettings:
    """Settings for the fixed rules and the isolation forest.

    Attributes:
        min_words: documents with fewer words fail.
        max_repeat_percent: documents with a higher percentage of repeated words fail.
        trees: number of trees in the forest.
        rows_per_tree: the forest is fitted on a sample of at most ``trees * rows_per_tree`` rows.
        loss_of_good: cost of rejecting a good document relative to keeping a bad one.
        default_threshold: anomaly score threshold used unless the labels cover both classes.
        seed: random seed for sampling and tree splits.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 100
    rows_per_tree: int = 256
    loss_of_good: float = 3.0
    default_threshold: float = 0.7
    seed: int = 0


def evaluate_documents(
    docs: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return a verdict for each row of ``docs (doc_id, text)``, given ``labels (doc_id, quality)``.

    The result has ``doc_id``, the ``COUNTS`` columns, ``base_failed`` (failed a fixed rule), an
    ``anomaly_score`` between 0 and 1, the calibrated ``threshold``, and ``kept`` (passed the fixed
    rules and scored below the threshold). The threshold minimises misclassification cost over all
    labelled rows that pass the fixed rules.

    Null and empty texts have all-zero counts and fail. Long texts are not truncated. Identical texts
    get identical verdicts, and duplicate rows are preserved. Other columns are ignored.
    """
    return _compute_verdicts(docs, labels, settings).drop("key")


def filter_passing_documents(
    docs: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return the rows of ``docs`` that ``evaluate_documents`` marks as kept, with all columns."""
    verdicts = _compute_verdicts(docs, labels, settings)
    rejected_keys = materialize(
        verdicts.where("NOT kept").select("key", lit(1).alias("out")).distinct()
    )
    joined = lookup_join(
        pack_rows(docs, key=document_join_key()), rejected_keys, ["key"]
    )
    return unpack_rows(joined.where(isnull("out")))


def _compute_verdicts(
    docs: DataFrame, labels: DataFrame, settings: RuleSettings
) -> DataFrame:
    counts_udf = make_text_udf(
        _compute_text_counts, ", ".join(f"{name} bigint" for name in COUNTS)
    )
    num_words = col("n_words")
    num_repeated = col("n_repeat_words")
    base_failed = (num_words < settings.min_words) | (
        100 * num_repeated > settings.max_repeat_percent * num_words
    )
    doc_stats = materialize(
        docs.select(
            "doc_id",
            document_join_key().alias("key"),
            counts_udf(text_or_empty()).alias("counts"),
        )
        .select("doc_id", "key", "counts.*")
        .withColumn("base_failed", base_failed)
    )
    passing_stats = doc_stats.where("NOT base_failed")
    score = _anomaly_score(_fit_forest(passing_stats, settings))

    labelled = lookup_join(
        passing_stats, get_unanimous_labels(labels), ["doc_id"]
    ).where("quality IS NOT NULL")
    histogram = score_histogram(labelled, score, col("quality") == 0).collect()
    threshold = find_min_cost_threshold(
        histogram, settings.loss_of_good, settings.default_threshold
    )
    scored = doc_stats.withColumns(
        {"anomaly_score": score, "threshold": lit(threshold)}
    )
    return scored.withColumn(
        "kept", expr("NOT base_failed AND anomaly_score < threshold")
    )


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    return pa.record_batch(count_structure(TokenizedTexts.of(texts))).to_struct_array()


def _fit_forest(passing_stats: DataFrame, settings: RuleSettings) -> TreeEnsemble:
    """Fit the forest on deduplicated counts, so heavily duplicated outliers do not appear normal.

    The trees are trained on a sample, but the feature bounds they split are computed over all rows.
    """
    distinct_stats = materialize(passing_stats.select(*COUNTS).distinct())
    bound_exprs = (array(*map(agg_fn, ratio_columns())) for agg_fn in (F.min, F.max))
    num_rows, lower, upper = distinct_stats.agg(count("*"), *bound_exprs).first()
    bounds = np.array([lower, upper], float)
    sample_hash = xxhash64(lit(settings.seed), *COUNTS)
    sample_size = settings.trees * settings.rows_per_tree
    sample = sample_by_hash(
        distinct_stats, sample_hash, sample_size, num_rows
    ).toArrow()
    ratios = structure_ratios({name: sample[name].to_numpy() for name in COUNTS})
    return fit_isolation_trees(
        ratios, bounds, settings.trees, settings.rows_per_tree, settings.seed
    )


def _anomaly_score(forest: TreeEnsemble) -> Column:
    def score(*columns):
        counts = {name: column.to_numpy() for name, column in zip(COUNTS, columns)}
        return pa.array(np.exp2(-forest.total(structure_ratios(counts))))

    return arrow_udf(score, "double")(*COUNTS)
