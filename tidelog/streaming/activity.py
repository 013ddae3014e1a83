"""An index of each session's active minutes, maintained in Spark's state store.

Some results depend on arbitrarily old session history. This index provides that activity for just
the sessions in a micro-batch. It is an aggregate, so hot session keys are reduced on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array, when

from tidelog.functions.columns import all_not_null
from tidelog.functions.times import MINUTE_MS, floor_to


def with_session_activity(
    requests: DataFrame, extra_events: DataFrame | None = None
) -> DataFrame:
    """Add ``minute_ms`` to the streaming ``requests`` and union one activity row per session.

    Activity rows have a null ``arrived_ms``. Their ``minutes`` is the sorted list of all minutes in
    which the session had a request, and ``failed_minutes`` lists those with a ``failed`` request.
    ``extra_events`` is an optional stream of additional ``(session_id, minute_ms)`` rows.
    """
    requests = requests.withColumn("minute_ms", floor_to("arrived_ms", MINUTE_MS))
    events = requests.where(all_not_null("session_id")).select(
        "session_id", "minute_ms", "failed"
    )
    if extra_events is not None:
        events = events.unionByName(extra_events, allowMissingColumns=True)
    activity = events.groupBy("session_id").agg(
        sort_array(collect_set("minute_ms")).alias("minutes"),
        collect_set(when(col("failed"), col("minute_ms"))).alias("failed_minutes"),
    )
    return requests.unionByName(activity, allowMissingColumns=True)


def get_session_activity(batch: DataFrame) -> DataFrame:
    """Return the activity and ``batch_minutes`` of each session with requests in a micro-batch.

    ``first_ms`` is the earliest of the ``batch_minutes``.
    """
    return (
        batch.where(all_not_null("session_id"))
        .groupBy("session_id")
        .agg(
            collect_set("minute_ms").alias("batch_minutes"),
            F.min("minute_ms").alias("first_ms"),
            F.max("minutes").alias("minutes"),
            F.max("failed_minutes").alias("failed_minutes"),
        )
        .where("size(batch_minutes) > 0")
    )
