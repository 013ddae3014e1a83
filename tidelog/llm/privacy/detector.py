"""PII detection and redaction using gradient-boosted trees over candidate spans.

In addition to the base patterns, generators produce overlapping candidates. Boosted trees score
each from its format and context, and a calibrated per-kind threshold filters them. Detection is a
single scan of the texts with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from tidelog.functions.columns import evaluate_once
from tidelog.llm.arrays import SLICE_ROWS, as_matrix, make_text_udf, text_slices
from tidelog.llm.privacy.candidates import (
    CONTEXT_CHARS,
    PII_KINDS,
    PREFILTER_PATTERN,
    features,
    find_candidates,
)
from tidelog.llm.privacy.examples import generate_labelled_candidates
from tidelog.llm.privacy.patterns import Span, find_base_spans
from tidelog.llm.stored import load_arrays, save_arrays
from tidelog.llm.tables import (
    pack_rows,
    document_join_key,
    sample_by_hash,
    unpack_rows,
    text_or_empty,
)
from tidelog.llm.thresholds import find_min_cost_threshold, score_histogram
from tidelog.llm.trees import TreeEnsemble, fit_boosted_trees, logistic

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, is_base: boolean>>"
EXAMPLE_SCHEMA = (
    "seed bigint, number int, kind string, is_personal boolean, features array<float>"
)


@dataclass(frozen=True)
class BoostingConfig:
    """Training configuration for the PII detector.

    Attributes:
        examples: approximate number of synthetic injections to train on, in a seeded document sample.
        trees: number of boosting rounds.
        depth: depth of each tree.
        rate: learning rate.
        false_alarm_cost: cost of a false positive (needless redaction) relative to a false negative.
        seed: random seed for sampling and synthetic value generation.
    """

    examples: int = 8000
    trees: int = 60
    depth: int = 6
    rate: float = 0.3
    false_alarm_cost: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class PiiDetector:
    """A boosted-tree candidate classifier with a minimum score for each PII kind."""

    trees: TreeEnsemble
    thresholds: Mapping[str, float]

    @classmethod
    def fit(
        cls, docs: DataFrame, config: BoostingConfig = BoostingConfig()
    ) -> PiiDetector:
        """Train on synthetic values injected into excerpts of ``docs (doc_id, text)``.

        Thresholds are then calibrated on fresh injections into every document. A small or empty
        corpus is oversampled, so the detector performs as well on it as on a large one.
        """
        excerpts = _extract_excerpts(docs)
        num_excerpts = docs.count() + 1
        repeats = math.ceil(config.examples / num_excerpts)
        injections = _build_injection_seeds(excerpts, repeats, 2 * config.seed)
        sample = sample_by_hash(
            injections, col("seed"), config.examples, repeats * num_excerpts
        )
        # Duplicate rows share a seed, so add empty excerpts to guarantee enough distinct examples.
        empty_excerpts = docs.sparkSession.range(config.examples // 4).selectExpr(
            "'' AS prose", "id AS seed"
        )
        examples = (
            sample.union(empty_excerpts)
            .repartition("seed")
            .mapInArrow(_generate_training_examples, EXAMPLE_SCHEMA)
        )
        train_table = examples.toArrow().sort_by(
            [("seed", "ascending"), ("number", "ascending")]
        )
        num_features = len(train_table["features"][0])
        feature_matrix = as_matrix(train_table["features"], num_features)
        labels = train_table["is_personal"].to_numpy()
        trees = fit_boosted_trees(
            feature_matrix, labels, config.trees, config.depth, config.rate
        )

        def score_examples(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _generate_training_examples(batches):
                scores = pa.array(
                    logistic(trees.total(as_matrix(batch["features"], num_features)))
                )
                yield batch.select(["kind", "is_personal"]).append_column(
                    "score", scores
                )

        calibration_scores = _build_injection_seeds(
            excerpts, repeats, 2 * config.seed + 1
        ).mapInArrow(score_examples, "kind string, is_personal boolean, score double")
        histogram = score_histogram(
            calibration_scores, col("score"), col("is_personal"), "kind"
        ).collect()
        bins_by_kind = {
            kind: [row for row in histogram if row.kind == kind] for kind in PII_KINDS
        }
        cost = config.false_alarm_cost
        return cls(
            trees,
            {
                kind: find_min_cost_threshold(bins_by_kind[kind], cost, 0.5)
                for kind in PII_KINDS
            },
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the detector to a new directory, so later documents are redacted consistently."""
        kinds, thresholds = zip(*self.thresholds.items())
        save_arrays(spark, path, kinds=kinds, bars=thresholds, **vars(self.trees))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PiiDetector:
        """Load a detector written by ``save``."""
        arrays = load_arrays(spark, path)
        thresholds = dict(
            zip(arrays.pop("kinds").tolist(), arrays.pop("bars").tolist())
        )
        return cls(TreeEnsemble(**arrays), thresholds)

    def with_spans(self, docs: DataFrame) -> DataFrame:
        """Add or replace a ``spans`` column with the PII detected in the full ``text``.

        A span has ``kind``, ``start``, ``end`` (code point offsets, end exclusive) and ``is_base``.
        Spans are sorted by kind, in ``PII_KINDS`` order, then by start. All base spans are included.
        Additional spans never overlap each other, and overlap a base span only if they extend it.
        Null and empty texts have no spans, and identical texts get identical spans.
        """
        spans = evaluate_once(make_text_udf(self.find, SPANS_TYPE)(text_or_empty()))
        return unpack_rows(pack_rows(docs, spans=spans), spans=col("spans"))

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span from ``with_spans`` with a placeholder for its kind, e.g. ``[EMAIL]``.

        Overlapping spans are merged and use the first span's placeholder. All rows and columns are
        preserved, and texts without spans are unchanged, including nulls.
        """
        masked = evaluate_once(make_text_udf(self._mask, "string")(text_or_empty()))
        text = coalesce("masked", col("row.text").cast("string"))
        return unpack_rows(pack_rows(docs, masked=masked), text=text)

    def find(self, texts: pa.Array) -> pa.Array:
        """Return the PII spans detected in each text."""
        matched_indices = np.flatnonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        )
        text_by_index = dict(
            zip(matched_indices, texts.take(matched_indices).to_pylist())
        )
        accepted = {index: [] for index in text_by_index}
        candidates = (
            (index, span)
            for index, text in text_by_index.items()
            for span in find_candidates(text)
        )
        while batch := list(islice(candidates, SLICE_ROWS)):
            feature_matrix = np.array(
                [features(text_by_index[index], span) for index, span in batch],
                np.float32,
            )
            for (index, span), score in zip(
                batch, logistic(self.trees.total(feature_matrix))
            ):
                if score >= self.thresholds[span.kind]:
                    accepted[index].append((-score, span))
        spans = [
            (
                _select_non_overlapping_spans(text_by_index[index], accepted[index])
                if index in text_by_index
                else []
            )
            for index in range(len(texts))
        ]
        fields = {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "is_base": pa.bool_(),
        }
        return pa.array(spans, pa.list_(pa.struct(fields)))

    def _mask(self, texts: pa.Array) -> pa.Array:
        """Mask each text's spans. Texts without spans return null to avoid serialising them back."""
        pairs = zip(texts, self.find(texts).to_pylist())
        masked = [
            _mask_spans(text.as_py(), spans) if spans else None for text, spans in pairs
        ]
        return pa.array(masked, pa.string())


def _extract_excerpts(docs: DataFrame) -> DataFrame:
    """Return one excerpt per document, sized to cover the feature context, plus one empty excerpt."""
    key = xxhash64(document_join_key())
    width = 4 * CONTEXT_CHARS
    start = pmod(key, greatest(length(text_or_empty()) - width, lit(1))).cast("int") + 1
    excerpts = docs.select(
        key.alias("key"), substring(text_or_empty(), start, width).alias("prose")
    )
    return excerpts.union(docs.sparkSession.sql("SELECT 0L AS key, '' AS prose"))


def _build_injection_seeds(excerpts: DataFrame, repeats: int, seed: int) -> DataFrame:
    repeated = excerpts.withColumn("repeat", explode(sequence(lit(1), lit(repeats))))
    return repeated.select("prose", xxhash64(lit(seed), "key", "repeat").alias("seed"))


def _generate_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the labelled candidates and their features for each synthetic injection."""
    fields = {"seed": pa.int64(), "number": pa.int32(), "kind": pa.string()}
    fields |= {"is_personal": pa.bool_(), "features": pa.list_(pa.float32())}
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["prose"])
    ):
        examples = []
        for excerpt, seed in zip(rows["prose"].to_pylist(), rows["seed"].to_pylist()):
            text, candidates = generate_labelled_candidates(excerpt, seed)
            examples += [
                (
                    seed,
                    index,
                    span.kind,
                    label,
                    np.array(features(text, span), np.float32),
                )
                for index, (span, label) in enumerate(candidates)
            ]
        yield pa.RecordBatch.from_struct_array(pa.array(examples, pa.struct(fields)))


def _select_non_overlapping_spans(
    text: str, accepted: list[tuple[float, Span]]
) -> list[tuple]:
    """Return all base spans plus non-overlapping candidates, chosen greedily by descending score."""
    base_spans = find_base_spans(text)
    base_mask, selected_mask = np.zeros((2, len(text)), bool)
    for span in base_spans:
        base_mask[span.start : span.end] = True
    selected = [(*span, True) for span in base_spans]
    for _, span in sorted(accepted):
        if not (
            selected_mask[span.start : span.end].any()
            or base_mask[span.start : span.end].all()
        ):
            selected_mask[span.start : span.end] = True
            selected.append((*span, False))
    return sorted(selected, key=lambda span: (PII_KINDS.index(span[0]), span[1:]))


def _mask_spans(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += text[cursor : span["start"]], f"[{span['kind'].upper()}]"
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
