"""Quality classifier: a factorisation machine over word, structure and metadata features.

Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): in each epoch, every shard
trains a copy of the model in its own task, and the results are averaged. Only the fixed-size
parameters are collected from the executors. Scoring is a single scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, lit, min_by, pmod, xxhash64

from tidelog.functions.columns import ColumnOrName, as_column, evaluate_once
from tidelog.llm.arrays import (
    as_lists,
    as_matrix,
    counts_to_offsets,
    list_parent_indices,
    make_text_udf,
)
from tidelog.llm.quality.labels import get_unanimous_labels
from tidelog.llm.quality.machine import (
    SparseRows,
    gradient_step,
    init_parameters,
    predict_logits,
)
from tidelog.llm.quality.statistics import RATIOS, count_structure, structure_ratios
from tidelog.llm.stored import load_arrays, save_arrays
from tidelog.llm.tables import (
    pack_rows,
    document_join_key,
    sample_by_hash,
    unpack_rows,
    text_or_empty,
)
from tidelog.llm.trees import logistic
from tidelog.llm.words import TokenizedTexts
from tidelog.workspace import loop_tables, materialize

LEVELS = 16
# Features that precede the hashed ones: a bias term, each ratio, and each ratio's one-hot bins.
FIXED_FEATURES = 1 + len(RATIOS) * (1 + LEVELS)


@dataclass(frozen=True)
class TrainingConfig:
    """Model size and training hyperparameters.

    Attributes:
        buckets: number of feature hash buckets, shared by words and metadata.
        rank: number of latent factors per feature.
        max_examples: maximum number of labelled documents in the seeded training sample.
        shards: number of tasks the examples are split across.
        passes: number of epochs; the shard models are averaged after each.
        steps: gradient steps per shard per epoch.
        batch_rows: mini-batch size.
        rate: learning rate.
        decay: weight decay (L2 regularisation) coefficient.
        seed: random seed for sampling, factor initialisation and batch order.
    """

    buckets: int = 2**16
    rank: int = 8
    max_examples: int = 40_000
    shards: int = 8
    passes: int = 4
    steps: int = 60
    batch_rows: int = 32
    rate: float = 0.5
    decay: float = 1e-4
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the metadata columns it uses alongside the text."""

    parameters: np.ndarray
    metadata: Sequence[ColumnOrName] = ()

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory, so later documents get comparable scores."""
        save_arrays(spark, path, parameters=self.parameters, tags=len(self.metadata))

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, metadata: Sequence[ColumnOrName] = ()
    ) -> QualityModel:
        """Load a model written by ``save``. Pass the ``metadata`` used in training, in order."""
        arrays = load_arrays(spark, path)
        if arrays["tags"] != len(metadata):
            raise ValueError(
                f"the model in {path} reads {arrays['tags']} metadata columns"
            )
        return cls(arrays["parameters"], metadata)

    def with_scores(self, docs: DataFrame) -> DataFrame:
        """Add or replace a ``score`` column with the predicted probability that quality is 1.

        Every row is scored on its full text, with null treated as empty. Null metadata is treated
        as its own category. Rows with identical text and metadata get identical scores.
        """
        parameters = self.parameters

        def score(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
            rows = extract_features(
                texts, metadata_hashes, len(parameters) - FIXED_FEATURES
            )
            return pa.array(logistic(predict_logits(parameters, rows)))

        score_col = make_text_udf(score, "double")(
            text_or_empty(), _hash_metadata(self.metadata)
        )
        return unpack_rows(
            pack_rows(docs, score=evaluate_once(score_col)), score=col("score")
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[ColumnOrName] = (),
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on ``docs (doc_id, text)``, categorical ``metadata`` and ``labels (doc_id, quality)``.

    Null, conflicting and unmatched labels are dropped, and examples are deduplicated by ``doc_id``.
    With no examples, the model scores every document 0.5. Other columns are ignored.
    """

    def encode(texts: pa.Array, metadata_hashes: pa.Array) -> pa.Array:
        rows = extract_features(texts, metadata_hashes, config.buckets)
        list_arrays = [
            as_lists(entries, rows.offsets) for entries in (rows.features, rows.values)
        ]
        return pa.StructArray.from_arrays(list_arrays, ["features", "values"])

    sample_hash = xxhash64(lit(config.seed), "doc_id")
    valid_labels = materialize(get_unanimous_labels(labels))
    sampled_labels = sample_by_hash(
        valid_labels, sample_hash, config.max_examples, valid_labels.count()
    )
    inputs = docs.select(
        "doc_id",
        document_join_key().alias("key"),
        text_or_empty().alias("text"),
        _hash_metadata(metadata),
    )
    encoded = make_text_udf(encode, "features array<int>, values array<float>")(
        "text", "tags"
    )
    examples = (
        inputs.join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", "key", encoded.alias("example"))
        .groupBy("doc_id", "quality")
        .agg(min_by("example", "key").alias("example"))
        .select(
            pmod(sample_hash, config.shards).alias("shard"),
            "doc_id",
            "quality",
            "example.*",
        )
    )
    parameters = init_parameters(
        FIXED_FEATURES + config.buckets, config.rank, config.seed
    )
    with loop_tables(docs.sparkSession) as store:
        examples = store(examples)
        if examples.isEmpty():
            return QualityModel(np.zeros_like(parameters), metadata)
        for epoch in range(config.passes):
            parameters = _train_averaged_epoch(examples, parameters, config, epoch)
    return QualityModel(parameters, metadata)


def extract_features(
    texts: pa.Array, metadata_hashes: pa.Array, num_buckets: int
) -> SparseRows:
    """Build a sparse feature row from each text and its ``metadata_hashes``.

    Words are weighted by the square root of their relative frequency, so length does not scale the score.
    """
    words = TokenizedTexts.of(texts)
    num_rows = len(texts)
    word_buckets = (words.hashes(ignore_case=True) % num_buckets).view(np.int64)
    keys, term_counts = np.unique(
        list_parent_indices(words.offsets) << 32 | word_buckets, return_counts=True
    )
    row_indices = keys >> 32
    bucket_indices = keys & 2**32 - 1
    term_weights = np.sqrt(term_counts / np.diff(words.offsets)[row_indices])

    ratios = np.sqrt(structure_ratios(count_structure(words)))
    ratio_bins = np.minimum(ratios * LEVELS, LEVELS - 1).astype(np.int64)
    feature_indices = np.column_stack(
        [
            np.tile(np.arange(1 + len(RATIOS)), (num_rows, 1)),
            1 + len(RATIOS) + LEVELS * np.arange(len(RATIOS)) + ratio_bins,
            FIXED_FEATURES
            + as_matrix(metadata_hashes, len(metadata_hashes[0])) % num_buckets,
        ]
    )
    values = np.ones(feature_indices.shape)
    values[:, 1 : 1 + len(RATIOS)] = ratios

    word_offsets = np.searchsorted(row_indices, np.arange(num_rows + 1))
    insert_positions = np.repeat(word_offsets[:-1], feature_indices.shape[1])
    return SparseRows(
        np.insert(
            FIXED_FEATURES + bucket_indices, insert_positions, feature_indices.ravel()
        ).astype(np.int32),
        np.insert(term_weights, insert_positions, values.ravel()).astype(np.float32),
        word_offsets + np.arange(num_rows + 1) * feature_indices.shape[1],
    )


def _hash_metadata(metadata: Sequence[ColumnOrName]) -> Column:
    hashes = (
        xxhash64(lit(index), as_column(column)) for index, column in enumerate(metadata)
    )
    return array(*hashes).cast("array<bigint>").alias("tags")


def _train_averaged_epoch(
    examples: DataFrame, parameters: np.ndarray, config: TrainingConfig, epoch: int
) -> np.ndarray:
    """Train each shard starting from ``parameters`` and average the results, weighted by shard size."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        rows = SparseRows(
            pc.list_flatten(shard["features"]).to_numpy(),
            pc.list_flatten(shard["values"]).to_numpy(),
            counts_to_offsets(pc.list_value_length(shard["values"]).to_numpy()),
        )
        shard_id = shard["shard"][0].as_py()
        labels = shard["quality"].to_numpy()
        local_parameters = parameters.copy()
        order = np.random.default_rng([config.seed, epoch, shard_id]).permutation(
            len(shard)
        )
        for batch in np.resize(
            order, (config.steps, min(config.batch_rows, len(shard)))
        ):
            gradient_step(
                local_parameters,
                rows.take(batch),
                labels[batch],
                config.rate,
                config.decay,
            )
        return pa.table(
            {
                "shard": [shard_id],
                "size": [len(shard)],
                "model": [local_parameters.tobytes()],
            }
        )

    schema = "shard bigint, size bigint, model binary"
    results = sorted(
        examples.groupBy("shard").applyInArrow(train_shard, schema).collect()
    )
    weighted_sum = sum(
        row.size * np.frombuffer(row.model, np.float32) for row in results
    )
    return weighted_sum.reshape(parameters.shape) / sum(row.size for row in results)
