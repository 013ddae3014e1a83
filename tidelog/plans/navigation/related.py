"""Page similarity by audience overlap, for "visitors also viewed" links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    row_number,
)

from tidelog.functions.columns import explode_rows, all_not_null
from tidelog.functions.fields import page
from tidelog.operators.joins import HotKeys, lookup_join
from tidelog.plans.sessions.addresses import ANONYMOUS_IDS
from tidelog.sources.requests import read_records
from tidelog.workspace import materialize

# Each crawler uses one bit of a 64-bit bitmask, excluding the sign bit.
MAX_CRAWLERS = 63


def compute_audience_overlap(requests: DataFrame, places: int) -> DataFrame:
    """Return ``(a, b, shared_sessions, similarity)`` for pages ``a < b`` sharing 2+ sessions.

    The result includes each page's top ``places`` matches, and all values are exact. Pairs come
    from a self-join on session ID, but a crawler's pages are joined only to a few top candidates.
    A full-site crawl therefore adds a few pairs per page instead of a quadratic number of pairs.
    """
    page_sessions = _with_crawler_bits(
        materialize(
            requests.where(
                all_not_null("url") & ~col("session_id").isin(*ANONYMOUS_IDS)
            )
            .select(page().alias("page"), "session_id")
            .distinct()
        )
    )
    page_stats = page_sessions.groupBy("page").agg(
        count("*").alias("size"), bit_or("bit").alias("crawlers")
    )
    # Drop each page's largest crawler: pages sharing two sessions still join on the smaller one.
    visits = materialize(
        lookup_join(page_sessions, materialize(page_stats), ["page"]).where(
            "bit = 0 OR crawlers & (bit - 1) > 0"
        )
    )
    candidates = visits.where("bit = 0").union(
        _leaders(visits.where("bit > 0"), places)
    )
    left = visits.selectExpr("session_id", "bit", "struct(page, size, crawlers) AS a")
    right = candidates.selectExpr("session_id", "struct(page, size, crawlers) AS b")
    hot_keys = HotKeys(left, ["session_id"])
    return (
        hot_keys.spread(left)
        .join(hot_keys.replicate(right), hot_keys.join_keys)
        .where("a.page < b.page OR (bit > 0 AND a.page > b.page)")
        .groupBy(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .agg(expr("count_if(bit = 0) AS ordinary"))
        .withColumn(
            "shared_sessions", expr("ordinary + bit_count(a.crawlers & b.crawlers)")
        )
        .where("shared_sessions >= 2")
        .withColumn(
            "similarity", expr("shared_sessions / (a.size + b.size - shared_sessions)")
        )
        .selectExpr("a.page AS a", "b.page AS b", "shared_sessions", "similarity")
    )


def _with_crawler_bits(page_sessions: DataFrame) -> DataFrame:
    """Add ``bit``: 1, 2, 4 and so on for the sessions with the most pages, and 0 for all others."""
    sessions_by_size = (
        page_sessions.groupBy("session_id").count().orderBy(desc("count"), "session_id")
    )
    crawler_ids = array(
        *(lit(row.session_id) for row in sessions_by_size.take(MAX_CRAWLERS))
    )
    rank = array_position(crawler_ids.cast("array<string>"), col("session_id")).cast(
        "int"
    )
    return page_sessions.withColumn("place", rank).selectExpr(
        "page", "session_id", "if(place = 0, 0L, shiftleft(1L, place - 1)) AS bit"
    )


def _leaders(crawler_visits: DataFrame, places: int) -> DataFrame:
    """Keep the pages with the fewest sessions for each crawler and set of larger crawlers.

    A page that shares no smaller session with a pruned page overlaps at least as much with every
    retained candidate, so they all rank higher. One extra is kept, as it may be that page itself.
    """
    window = Window.partitionBy("bit", expr("crawlers & (bit - 1)")).orderBy(
        "size", "page"
    )
    ranked = crawler_visits.withColumn("place", row_number().over(window))
    return ranked.where(col("place") <= places + 1).drop("place")


def find_related_pages(requests: DataFrame, places: int = 10) -> DataFrame:
    """Return each page's top ``places`` related pages by Jaccard similarity of their sessions."""
    symmetric_pairs = explode_rows(
        [{"page": "a", "related_page": "b"}, {"page": "b", "related_page": "a"}]
    )
    # Spark applies the row number limit before the shuffle, so no single task receives all pages.
    window = Window.partitionBy("page").orderBy(desc("similarity"), "related_page")
    return (
        compute_audience_overlap(requests, places)
        .select(symmetric_pairs, "shared_sessions", "similarity")
        .withColumn("place", row_number().over(window))
        .where(col("place") <= places)
        .select("page", "place", "related_page", "shared_sessions", "similarity")
    )


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most similar pages for each page, by audience overlap."""
    return find_related_pages(read_records(spark, data_dir))


JOBS = [related_pages]
