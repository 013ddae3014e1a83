"""Inner-product search using an inverted file (IVF) index and an adaptive dimension scan.

Each vector is assigned to the inverted *list* of its nearest centroid. Small lists are packed
together and large ones are split, so each task processes a bounded *cell* of vectors and a bounded
batch of the queries that probe it. Neither vectors nor queries are ever broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    arrow_udf,
    col,
    concat,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tidelog.llm.arrays import as_lists, as_matrix, counts_to_offsets
from tidelog.llm.search.scan import (
    MAX_VALUES_PER_TILE,
    TopKAccumulator,
    DimensionScan,
    normalize_vectors,
)
from tidelog.llm.stored import load_arrays, save_arrays
from tidelog.llm.tables import sample_by_hash
from tidelog.session import task_count
from tidelog.workspace import materialize

SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
CLUSTERING_PASSES = 8


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    Attributes:
        sample_rows: maximum size of the seeded sample used to fit the centroids.
        max_lists: cap on the number of lists, otherwise the square root of the vector count.
        trial_queries: number of queries also run by brute force to calibrate the probe count.
        recall: fraction of the trial queries' true neighbours that the probed lists must contain.
        significance: fraction of true neighbours that a single pruning test may discard.
        cell_rows: number of vectors per task.
        batch_rows: number of queries per task.
        seed: random seed for sampling and the rotation.
    """

    sample_rows: int = 16_384
    max_lists: int = 2048
    trial_queries: int = 256
    recall: float = 0.96
    significance: float = 0.005
    cell_rows: int = 8192
    batch_rows: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """IVF index of the valid vectors in ``rows (id, vector, list)``, with centroids and sizes."""

    rows: DataFrame
    centroids: np.ndarray
    sizes: np.ndarray
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> VectorIndex:
        """Build an index from ``vectors (vec_id, embedding)``; other columns are ignored.

        Rows with a null id are dropped, as are vectors that are null, empty or all zeros, or that
        contain a null or non-finite component. Shorter vectors are zero-padded to the longest
        length. Duplicate rows are removed.
        """
        valid_df = _filter_valid_vectors(vectors)
        count, dimensions = valid_df.agg(F.count("*"), F.max(F.size("vector"))).first()
        if not count:
            return cls(valid_df, np.zeros((0, 0)), np.zeros(0, np.int64), settings)
        resized_df = materialize(_resize_vectors(valid_df, dimensions))
        _, sample = _sample_vectors(
            resized_df, settings.sample_rows, dimensions, settings.seed
        )
        centroids = _fit_centroids(
            normalize_vectors(sample)[0], min(math.isqrt(count), settings.max_lists)
        )

        def assign_list(column):
            return pa.array(
                np.concatenate(
                    [x.argmax(1) for x in _centroid_scores(column, centroids)]
                )
            )

        indexed_df = materialize(
            resized_df.withColumn("list", arrow_udf(assign_list, "bigint")("vector"))
        )
        return cls(
            indexed_df,
            centroids,
            _count_by_index(indexed_df, "list", len(centroids)),
            settings,
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory. ``lists`` is written last as a completion marker."""
        self.rows.write.parquet(f"{path}/vectors")
        metadata = {"centroids": self.centroids, "sizes": self.sizes}
        save_arrays(
            self.rows.sparkSession, f"{path}/lists", **metadata, **vars(self.settings)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> VectorIndex:
        """Load an index written by ``save``."""
        arrays = load_arrays(spark, f"{path}/lists")
        centroids = arrays.pop("centroids")
        sizes = arrays.pop("sizes")
        settings = IndexSettings(
            **{name: value.item() for name, value in arrays.items()}
        )
        return cls(spark.read.parquet(f"{path}/vectors"), centroids, sizes, settings)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the approximate top ``k`` neighbours for each of ``queries (vec_id, embedding)``.

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact inner
        product in double precision. If fewer than ``k`` candidates exist, all are returned. Ties go
        to the smaller id, and a query's own id is excluded. Queries are cleaned like indexed
        vectors. Different queries with the same id share a ranking.
        """
        candidates = self.rows.sparkSession.createDataFrame([], SEARCH_RESULT_SCHEMA)
        if len(self.centroids):
            valid_queries = materialize(
                _resize_vectors(_filter_valid_vectors(queries), self.centroids.shape[1])
            )
            candidates = self._scan_lists(
                self._routed(valid_queries, self._probes_needed(valid_queries, k), k), k
            )
        return _rank_top_k(candidates, k)

    def _probes_needed(self, queries: DataFrame, k: int) -> int:
        """Return the minimum probe count that meets the target recall against brute force."""
        settings = self.settings
        dimensions = self.centroids.shape[1]
        ids, trial_vectors = _sample_vectors(
            queries, settings.trial_queries, dimensions, settings.seed + 1
        )
        if not len(ids):
            return 1

        def search_brute_force(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Yield the exact top k, with trial index as ``query_id`` and list id as ``vec_id``."""
            top_k = TopKAccumulator(len(ids), k)
            chunk_size = max(MAX_VALUES_PER_TILE // 16 // len(ids), 1)
            for chunk in (
                b[i : i + chunk_size]
                for b in batches
                for i in range(0, len(b), chunk_size)
            ):
                scores = trial_vectors @ _to_matrix(chunk, dimensions).T
                is_not_self = ids[:, None] != chunk["id"].to_numpy()
                trial_idx, row_idx = np.nonzero(
                    (scores > top_k.scores[:, -1:]) & is_not_self
                )
                top_k.offer(
                    trial_idx,
                    chunk["list"].to_numpy()[row_idx],
                    scores[trial_idx, row_idx],
                )
            yield from _to_result_table(top_k, np.arange(len(ids))).to_batches()

        ground_truth = _rank_top_k(
            self.rows.mapInArrow(search_brute_force, SEARCH_RESULT_SCHEMA), k
        ).toArrow()
        list_ranks = (
            (-trial_vectors @ self.centroids.T)
            .argsort(axis=1, kind="stable")
            .argsort(axis=1)
        )
        probe_ranks = list_ranks[
            ground_truth["query_id"].to_numpy(), ground_truth["vec_id"].to_numpy()
        ]
        return (
            int(np.quantile(probe_ranks, settings.recall, method="higher")) + 1
            if len(probe_ranks)
            else 1
        )

    def _routed(self, queries: DataFrame, num_probes: int, k: int) -> DataFrame:
        """Add the ``lists`` each query probes, extended until they hold over ``k`` vectors."""
        centroids, sizes = self.centroids, self.sizes

        def select_probe_lists(column):
            chunks = []
            for scores in _centroid_scores(column, centroids):
                order = (-scores).argsort(axis=1, kind="stable").astype(np.int32)
                preceding_counts = sizes[order].cumsum(axis=1) - sizes[order]
                is_probed = (np.arange(len(sizes)) < num_probes) | (
                    preceding_counts <= k
                )
                chunks.append(
                    as_lists(order[is_probed], counts_to_offsets(is_probed.sum(axis=1)))
                )
            return pa.concat_arrays(chunks)

        return materialize(
            queries.withColumn(
                "lists", arrow_udf(select_probe_lists, "array<int>")("vector")
            )
        )

    def _scan_lists(self, queries: DataFrame, k: int) -> DataFrame:
        """Cogroup each pack's query batches with its cells and find the top ``k`` per cell."""
        spark = self.rows.sparkSession
        settings = self.settings
        dimensions = self.centroids.shape[1]
        pack_ids = _pack_lists(self.sizes, settings.cell_rows)
        list_to_pack = from_json(lit(str(pack_ids.tolist())), "array<int>")
        probed_packs = array_distinct(
            transform("lists", lambda list_id: list_to_pack[list_id])
        )
        probes_df = queries.withColumn("pack", explode(probed_packs)).withColumn(
            "lists",
            F.filter("lists", lambda list_id: list_to_pack[list_id] == col("pack")),
        )
        num_cells, num_batches = (
            from_json(lit(str((-(-counts // limit)).tolist())), "array<int>")[
                col("pack")
            ]
            for counts, limit in (
                (
                    np.bincount(pack_ids, self.sizes).astype(np.int64),
                    settings.cell_rows,
                ),
                (
                    _count_by_index(probes_df, "pack", pack_ids[-1] + 1),
                    settings.batch_rows,
                ),
            )
        )

        def salt_and_replicate(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> DataFrame:
            bucket_counts = {"cell": num_cells, "batch": num_batches}
            return (
                df.where((num_cells > 0) & (num_batches > 0))
                .withColumn(salt_col, pmod(F.hash("id"), bucket_counts[salt_col]))
                .withColumn(
                    replica_col,
                    explode(sequence(lit(0), bucket_counts[replica_col] - 1)),
                )
                .repartition(task_count(spark), "pack", "cell", "batch")
            )

        scanner = DimensionScan.of(dimensions, settings.significance, settings.seed)

        def search_cell(vector_table: pa.Table, query_table: pa.Table) -> pa.Table:
            return _search_cell(vector_table, query_table, scanner, k)

        vectors_df = salt_and_replicate(
            self.rows.withColumn("pack", list_to_pack[col("list")]), "cell", "batch"
        )
        return (
            vectors_df.groupBy("pack", "cell", "batch")
            .cogroup(
                salt_and_replicate(probes_df, "batch", "cell").groupBy(
                    "pack", "cell", "batch"
                )
            )
            .applyInArrow(search_cell, SEARCH_RESULT_SCHEMA)
        )


def _search_cell(
    vector_table: pa.Table, query_table: pa.Table, scanner: DimensionScan, k: int
) -> pa.Table:
    candidates, queries = (
        scanner.prepare(
            table["id"].to_numpy(), _to_matrix(table, len(scanner.rotation))
        )
        for table in (vector_table, query_table)
    )
    list_ids = vector_table["list"].to_numpy()
    top_k = TopKAccumulator(len(query_table), k)
    probed_lists = pc.list_flatten(query_table["lists"]).to_numpy()
    query_indices = pc.list_parent_indices(query_table["lists"]).to_numpy()
    for list_id in np.intersect1d(list_ids, probed_lists):
        scanner.scan(
            queries,
            query_indices[probed_lists == list_id],
            candidates[list_ids == list_id],
            top_k,
        )
    return _to_result_table(top_k, queries.ids)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr(
        "CAST(vec_id AS bigint) AS id", "embedding AS vector"
    ).where(
        "id IS NOT NULL AND exists(vector, x -> x <> 0) "
        "AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    )


def _resize_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    """Zero-pad or truncate vectors to ``dimensions``, then drop zero vectors and duplicate rows.

    Truncation does not affect scores: the dropped components would only multiply zero padding.
    """
    zero = lit(0).cast(df.schema["vector"].dataType.elementType)
    resized = F.slice(concat("vector", array_repeat(zero, dimensions)), 1, dimensions)
    has_target_size = F.size("vector") == dimensions
    resized_df = df.withColumn(
        "vector", when(has_target_size, col("vector")).otherwise(resized)
    )
    return resized_df.where("exists(vector, x -> x <> 0)").distinct()


def _to_matrix(table: pa.Table | pa.RecordBatch, dimensions: int) -> np.ndarray:
    return as_matrix(table["vector"], dimensions).astype(np.float64)


def _sample_vectors(
    df: DataFrame, sample_size: int, dimensions: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    row_hash = xxhash64(lit(seed), "id", "vector")
    sample = sample_by_hash(df, row_hash, sample_size, df.count()).toArrow()
    return sample["id"].to_numpy(), _to_matrix(sample, dimensions)


def _fit_centroids(unit_vectors: np.ndarray, num_lists: int) -> np.ndarray:
    """Run spherical k-means on a randomly ordered sample. Empty clusters keep their centroids."""
    unit_vectors = unit_vectors.astype(np.float32)
    centroids = unit_vectors[:num_lists].copy()
    for _ in range(CLUSTERING_PASSES):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (unit_vectors @ centroids.T).argmax(axis=1), unit_vectors)
        centroids[sums.any(axis=1)] = normalize_vectors(sums[sums.any(axis=1)])[0]
    return centroids


def _centroid_scores(vectors: pa.Array, centroids: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the inner products of vectors and centroids in chunks of bounded size."""
    chunk_size = max(MAX_VALUES_PER_TILE // len(centroids), 1)
    for start in range(0, len(vectors), chunk_size):
        chunk = as_matrix(vectors[start : start + chunk_size], centroids.shape[1])
        yield chunk.astype(np.float64) @ centroids.T


def _count_by_index(df: DataFrame, column: str, size: int) -> np.ndarray:
    """Return the row count for each value of ``column`` in ``range(size)``."""
    counts = dict(df.groupBy(column).count().collect())
    return np.array([counts.get(index, 0) for index in range(size)], np.int64)


def _pack_lists(sizes: np.ndarray, limit: int) -> np.ndarray:
    """Assign each list a pack id. A pack holds at most ``limit`` vectors or one oversized list."""
    pack_ids, pack_id, pack_size = [], 0, 0
    for size in sizes:
        if pack_size and pack_size + size > limit:
            pack_id, pack_size = pack_id + 1, 0
        pack_ids.append(pack_id)
        pack_size += size
    return np.array(pack_ids)


def _to_result_table(top_k: TopKAccumulator, query_ids: np.ndarray) -> pa.Table:
    filled_slots = np.nonzero(top_k.scores > -np.inf)
    columns = (
        query_ids[filled_slots[0]],
        top_k.ids[filled_slots],
        top_k.scores[filled_slots],
    )
    return pa.table(list(columns), ["query_id", "vec_id", "score"])


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates.selectExpr("query_id", rank, "vec_id", "score").where(
        col("rank") <= k
    )
