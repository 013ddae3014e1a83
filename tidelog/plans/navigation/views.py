"""Page views: each session's requests, deduplicated and ordered by request time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import unix_micros

from tidelog.functions.columns import all_not_null
from tidelog.operators.ordered import OrderedGroups


def page_views(
    requests: DataFrame, by_millis: bool = False, **columns: Column
) -> OrderedGroups:
    """Group requests that have a timestamp and URL by session, with ``seq`` and ``columns``.

    Rows are ordered by ``time_us``, the exact request time. Jobs that compute durations from
    ``ts_ms`` set ``by_millis`` to order by that column instead. Ties are broken by ``seq``.
    """
    time_col = "ts_ms" if by_millis else "time_us"
    views = (
        requests.where(all_not_null("ts", "session_id", "url"))
        .withColumn("time_us", unix_micros("ts"))
        .select(
            "session_id",
            time_col,
            "seq",
            *(expr.alias(name) for name, expr in columns.items()),
        )
    )
    return OrderedGroups.of(
        views, keys=["session_id"], order=[time_col, "seq"], drop_copies=True
    )
