"""Longest-prefix matching of URLs against the site's section lookup table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    substring,
    when,
)

from tidelog.operators.joins import HotKeys, fits_broadcast

NO_SECTION = "(none)"
MAX_INLINE_PREFIXES = 200


class SectionLookup:
    """Lookup table ``(url_prefix, section_name)``. Prefixes are unique, literal and case-sensitive.

    A table of up to ``max_inline`` rows is inlined as an expression to avoid a join. A larger one
    is joined once per distinct prefix length: broadcast if it is small enough, otherwise with hot
    URL prefixes salted. Streaming input cannot be sampled, so it is never salted. Every strategy
    returns one row per request.
    """

    def __init__(self, table: DataFrame, max_inline: int = MAX_INLINE_PREFIXES) -> None:
        self._table = table.select("url_prefix", "section_name")
        head = self._table.take(max_inline + 1)
        if len(head) <= max_inline:
            self._inline = sorted(head, key=lambda row: -len(row.url_prefix))
            lengths = {len(row.url_prefix) for row in head}
        else:
            self._inline = None
            lengths = {
                n for (n,) in table.select(F.length("url_prefix")).distinct().collect()
            }
        self._lengths = sorted(lengths, reverse=True)

    def with_section(self, requests: DataFrame) -> DataFrame:
        """Add the ``section_name`` of the longest prefix matching ``url``, or ``(none)``."""
        return self._with_longest(requests, "section_name", lit(NO_SECTION))

    def with_longest_prefix(self, requests: DataFrame) -> DataFrame:
        """Add the longest ``url_prefix`` that ``url`` starts with, or null."""
        return self._with_longest(requests, "url_prefix", lit(None).cast("string"))

    def under_all_prefixes(self, df: DataFrame) -> DataFrame:
        """Explode each row to its own ``url_prefix`` and every ancestor prefix in the table."""
        candidates = (
            df.withColumn("_length", explode(lit(self._lengths).cast("array<int>")))
            .where("_length <= length(url_prefix)")
            .withColumn("url_prefix", expr("left(url_prefix, _length)"))
        )
        return candidates.drop("_length").join(self._table, "url_prefix", "left_semi")

    def _with_longest(
        self, requests: DataFrame, column: str, default: Column
    ) -> DataFrame:
        url = col("url")
        if self._inline is not None:
            matches = [
                when(url.startswith(row.url_prefix), row[column])
                for row in self._inline
            ]
            return requests.withColumn(column, coalesce(*matches, default))
        joined = requests
        can_broadcast = fits_broadcast(self._table)
        for length in self._lengths:
            prefixes = self._table.where(F.length("url_prefix") == length).selectExpr(
                "url_prefix AS _start", f"{column} AS _match_{length}"
            )
            join_key = substring(url, 1, length).alias("_start")
            joined = joined.withColumn("_start", join_key)
            if can_broadcast or requests.isStreaming:
                joined = joined.join(
                    broadcast(prefixes) if can_broadcast else prefixes, "_start", "left"
                )
            else:
                hot_keys = HotKeys(requests.select(join_key), ["_start"])
                joined = hot_keys.spread(joined).join(
                    hot_keys.replicate(prefixes), hot_keys.join_keys, "left"
                )
        longest_match = coalesce(
            *(f"_match_{length}" for length in self._lengths), default
        )
        return joined.select(*requests.columns, longest_match.alias(column))
