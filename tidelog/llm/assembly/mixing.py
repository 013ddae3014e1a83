"""Mix sources to target weights using capped water-filling.

The mix is planned on a narrow table of document sizes, and the plan has one row per source.
Applying it does not shuffle the text. No single task has to hold all documents of a source or the
full list of sources.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tidelog.functions.columns import flag
from tidelog.llm.tables import pack_rows, unpack_rows, text_or_empty
from tidelog.llm.words import WORD_PATTERN
from tidelog.operators.joins import lookup_join
from tidelog.operators.ordered import OrderedGroups, running_sum
from tidelog.workspace import materialize

# Adds a ``weight`` column to a DataFrame of ``(source, source_size)`` with one row per source.
Weighting = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for how many words to sample from each source.

    Attributes:
        weighting: assigns source weights; see ``named_weights`` and ``cycled_weights``.
        share: target size of the mix, as a multiple of the corpus size.
        max_epochs: maximum number of passes over a source.
        seed: seed for sampling the documents of a fractional epoch.
    """

    weighting: Weighting
    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs < 0:
            raise ValueError("share and max_epochs must not be negative")


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Weight sources by name (``None`` matches null). Unlisted sources get ``default_weight``."""
    _validate_weights([*weights.values(), default_weight])

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        cases = (
            when(col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        )
        return sources_df.withColumn("weight", coalesce(*cases, lit(default_weight)))

    return assign_weights


def cycled_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    _validate_weights(weights)

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        sorted_df = sources_df.orderBy(col("source").asc_nulls_last())
        indexed_df = sorted_df.withColumns(
            {"place": monotonically_increasing_id(), "one": lit(1)}
        )
        ranked = OrderedGroups.of(materialize(indexed_df), [], ["place"]).scan(
            rank=running_sum("one")
        )
        weight_index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked.rows.withColumn(
            "weight", lit(list(map(float, weights)))[weight_index]
        )

    return assign_weights


def plan_mix(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times each row of ``docs_df (doc_id, text, source)`` appears in the mix.

    The result has ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and
    ``target``, and ``copies``. Targets are proportional to the weights and capped at ``max_epochs``
    times the source size. The excess is redistributed by weight until no source exceeds its cap. If
    all sources are capped, the mix is smaller than requested. Every document appears once per full
    epoch of its source, and a seeded sample appears once more, to come within half a document of
    the target.

    Null is treated as a separate source. Null or empty text has size 0, and sources with no words
    get no copies. Documents are never split, regardless of length. Rows of a source with the same
    id (or the same text, if the id is null) get the same copy count. Other columns are ignored.
    """
    sizes_df = _compute_doc_sizes(docs_df, config)
    return lookup_join(sizes_df, _plan_sources(sizes_df, config), ["origin"]).select(
        "doc_id",
        "origin.source",
        "size",
        "source_size",
        "target",
        _copy_count().alias("copies"),
    )


def mix_documents(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    """Repeat each row of ``docs_df`` as many times as ``plan_mix`` specifies, with all columns."""
    df = pack_rows(docs_df, origin=_source_join_key(), draw=_sampling_key(config))
    df = lookup_join(
        df, _plan_sources(_compute_doc_sizes(docs_df, config), config), ["origin"]
    )
    return unpack_rows(
        df.select("row", explode(array_repeat(lit(0), _copy_count().cast("int"))))
    )


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError(f"weights must be finite and not negative: {weights}")


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))


def _sampling_key(config: MixConfig) -> Column:
    """Return a seeded hash that orders documents for fractional epoch sampling."""
    return xxhash64(lit(config.seed), "doc_id", when(isnull("doc_id"), text_or_empty()))


def _copy_count() -> Column:
    return col("epochs") + flag(expr("draw <= last_draw OR draw = filler_draw"))


def _compute_doc_sizes(docs_df: DataFrame, config: MixConfig) -> DataFrame:
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    columns = (
        _source_join_key().alias("origin"),
        _sampling_key(config).alias("draw"),
        word_count.alias("size"),
    )
    return materialize(docs_df.select("doc_id", *columns))


def _plan_sources(sizes_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, full epoch count and fractional epoch sample."""
    totals_df = sizes_df.groupBy("origin.source").agg(
        F.sum("size").alias("source_size")
    )
    sources_df = materialize(
        config.weighting(totals_df).select(
            _source_join_key().alias("origin"),
            "source_size",
            col("weight").cast("double"),
            (col("source_size") * float(config.max_epochs)).alias("cap"),
        )
    )
    target = least(
        "cap", col("weight") * _solve_words_per_weight(sources_df, config.share)
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets_df = (
        sources_df.withColumn("target", target)
        .withColumn("epochs", epochs)
        .withColumn("rest", expr("target - epochs * source_size"))
    )
    return _with_fractional_epoch(sizes_df, targets_df)


def _solve_words_per_weight(sources_df: DataFrame, share: float) -> float:
    """Find the words per unit weight by repeatedly capping sources and redistributing the rest."""
    level = 0.0
    while True:
        is_capped = col("weight") * level >= col("cap")
        corpus_size, capped_size, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, col("cap")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (share * corpus_size - capped_size) / uncapped_weight)
            <= level
        ):
            return level
        level = next_level


def _with_fractional_epoch(sizes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Sample in ``draw`` order up to ``rest`` words, then add the best fit for the shortfall."""
    candidates_df = materialize(
        sizes_df.groupBy("origin", "draw").agg(F.sum("size").alias("size"))
    )
    cumulative_df = (
        OrderedGroups.of(candidates_df, ["origin"], ["draw"])
        .scan(reached=running_sum("size"))
        .rows
    )
    cutoffs_df = (
        lookup_join(cumulative_df, targets_df, ["origin"])
        .where("rest > 0 AND reached <= rest")
        .groupBy("origin")
        .agg(F.max("draw").alias("last_draw"), F.max("reached").alias("reached"))
    )
    plans_df = targets_df.join(cutoffs_df, "origin", "left")
    plans_df = materialize(
        plans_df.withColumn("gap", expr("rest - coalesce(reached, 0)"))
    )
    best_fit_df = (
        lookup_join(candidates_df, plans_df, ["origin"])
        .where("(last_draw IS NULL OR draw > last_draw) AND abs(size - gap) < gap")
        .groupBy("origin")
        .agg(expr("min(struct(abs(size - gap), draw)).draw AS filler_draw"))
    )
    return materialize(plans_df.join(best_fit_df, "origin", "left"))
