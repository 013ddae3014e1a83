"""Cluster near-duplicate documents using ProbMinHash, LSH banding and exact verification.

1. Exact duplicates collapse into one node, and each node gets a sketch.
2. Nodes that share an LSH bucket and have similar enough sketches form *candidate clusters*.
3. Only texts in candidate clusters are shuffled, then linked by their exact similarity.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    isnull,
    lit,
    md5,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tidelog.llm.arrays import as_binary, make_text_udf, text_slices
from tidelog.llm.dedup.linking import Matcher, TaskLimits, find_similar_components
from tidelog.llm.dedup.sketches import Shingles, probability_jaccard
from tidelog.llm.tables import pack_rows, unpack_rows, text_or_empty
from tidelog.operators.joins import lookup_join
from tidelog.workspace import loop_tables, materialize

SKETCH_DEVIATIONS = 4.5
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, banding misses about 6 in 100,000 pairs that are exactly at the threshold.

    Attributes:
        threshold: minimum probability Jaccard similarity for two texts to be near-duplicates.
        shingle_words: number of words per shingle.
        bands: number of LSH bands; a match in any band makes two texts candidates.
        band_size: number of registers per band, all of which must match.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                f"the threshold must lie in (0, 1] and all sizes be positive: {self}"
            )

    @property
    def registers(self) -> int:
        """Number of one-byte registers in a sketch."""
        return self.bands * self.band_size

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Compute the ProbMinHash sketch of each text."""
        sketches = Shingles.of(texts, self.shingle_words).sketches(self.registers)
        return as_binary(sketches.ravel(), np.arange(len(texts) + 1) * self.registers)

    def by_sketch(self, table: pa.Table) -> Matcher:
        """Build a matcher that rejects pairs whose sketch similarity is far below the threshold."""
        sketches = np.frombuffer(b"".join(table["sketch"].to_numpy()), np.uint8)
        sketches = sketches.reshape(len(table), self.registers)
        expected = self.registers * self.threshold
        min_matches = expected - SKETCH_DEVIATIONS * math.sqrt(
            expected * (1 - self.threshold)
        )
        return lambda row, candidates: candidates[
            (sketches[candidates] == sketches[row]).sum(axis=1) >= min_matches
        ]

    def by_text(self, table: pa.Table) -> Matcher:
        """Build a matcher that prefilters by sketch, then checks exact ``text`` similarity."""
        texts = table["text"].combine_chunks()
        prefilter = self.by_sketch(table)
        chunks = (
            Shingles.of(texts[part], self.shingle_words) for part in text_slices(texts)
        )
        bags = [bag for shingles in chunks for bag in shingles.bags()]

        def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
            candidates = prefilter(row, candidates)
            similarity = np.array(
                [probability_jaccard(bags[row], bags[i]) for i in candidates]
            )
            return candidates[similarity >= self.threshold - ROUNDING_TOLERANCE]

        return find_matches


def with_duplicate_clusters(
    docs_df: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Add or overwrite ``class_id`` and ``class_size``, describing each document's cluster.

    A cluster is a connected component of near-duplicate texts. Its id is its smallest ``doc_id``
    (null only if all are null), and its size is its row count, including duplicate rows. Matching
    ignores case and whitespace. Null, empty and blank texts form a single cluster. Texts are not
    truncated.
    """
    clustered_df = _join_clusters(docs_df, config, limits)
    return unpack_rows(
        clustered_df,
        class_id=coalesce("class_id", "row.doc_id"),
        class_size=coalesce("class_size", lit(1)),
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    limits: TaskLimits = TaskLimits(),
) -> DataFrame:
    """Keep exactly one row per cluster (see ``with_duplicate_clusters``), with all its columns.

    The row with the smallest ``doc_id`` is kept. Ties are broken by text hash, then arbitrarily
    if the texts are also identical.
    """
    clustered_df = _join_clusters(docs_df, config, limits)
    representatives_df = clustered_df.where(
        "node = first_node AND row.doc_id <=> class_id"
    ).dropDuplicates(["node"])
    return unpack_rows(
        clustered_df.where("class_size IS NULL").unionByName(representatives_df)
    )


def _node_id() -> Column:
    return unhex(md5(text_or_empty()))


def _join_clusters(
    docs_df: DataFrame, config: SimilarityConfig, limits: TaskLimits
) -> DataFrame:
    """Join each packed ``row`` to its cluster summary, which is null for singletons."""
    sketch = make_text_udf(config.sketch, "binary")("text").alias("sketch")
    texts_df = docs_df.select(
        "doc_id", _node_id().alias("node"), text_or_empty().alias("text")
    )
    with loop_tables(docs_df.sparkSession) as store:
        sketches_df = store(texts_df.select("doc_id", "node", sketch))
        nodes_df = store(
            sketches_df.groupBy("node", "sketch").agg(
                F.min("doc_id").alias("doc_id"), count("*").alias("copies")
            )
        )
        candidates_df = find_similar_components(
            _lsh_bucket_members(nodes_df, config, store), config.by_sketch, limits
        )
        verified_df = find_similar_components(
            _candidate_texts(texts_df, nodes_df, candidates_df), config.by_text, limits
        )
        clusters_df = materialize(_summarize_clusters(nodes_df, verified_df, store))
    return lookup_join(pack_rows(docs_df, node=_node_id()), clusters_df, ["node"])


def _lsh_bucket_members(
    nodes_df: DataFrame,
    config: SimilarityConfig,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the members of multi-node LSH buckets. Sketches are joined only after filtering."""
    band_size = config.band_size
    buckets = [
        xxhash64(lit(band), substring("sketch", band * band_size + 1, band_size))
        for band in range(config.bands)
    ]
    entries_df = nodes_df.select("node", explode(array(*buckets)).alias("group"))
    collisions_df = store(entries_df.groupBy("group").count().where("count > 1"))
    members_df = (
        lookup_join(entries_df, collisions_df, ["group"])
        .where("count > 1")
        .join(nodes_df, "node")
    )
    return members_df.select(
        "group", "node", "sketch", lit(config.registers).alias("bytes")
    )


def _candidate_texts(
    texts_df: DataFrame, nodes_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Return one text for each node in a candidate cluster."""
    matched_df = lookup_join(
        texts_df.select("node", "text"), candidates_df, ["node"]
    ).where("component IS NOT NULL")
    return (
        matched_df.distinct()
        .join(nodes_df, "node")
        .selectExpr(
            "component AS group",
            "node",
            "sketch",
            "text",
            "octet_length(text) AS bytes",
        )
    )


def _summarize_clusters(
    nodes_df: DataFrame, verified_df: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the cluster id, size and representative node for each node in a multi-row cluster."""
    members_df = store(
        nodes_df.join(verified_df, "node", "left")
        .where("component IS NOT NULL OR copies > 1")
        .selectExpr(
            "node", "doc_id", "copies", "coalesce(component, node) AS component"
        )
    )
    representative = F.min(struct(isnull("doc_id"), "doc_id", "node"))
    summary_df = members_df.groupBy("component").agg(
        representative["doc_id"].alias("class_id"),
        representative["node"].alias("first_node"),
        F.sum("copies").alias("class_size"),
    )
    joined_df = lookup_join(members_df, store(summary_df), ["component"])
    return joined_df.select("node", "class_id", "class_size", "first_node")
