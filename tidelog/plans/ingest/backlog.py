"""Consumer capacity planning: simulate queueing delay at a given processing rate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from tidelog.functions.columns import explode_rows
from tidelog.functions.times import HOUR_MS, floor_to, next_tick
from tidelog.operators.ordered import OrderedGroups, running_max, running_sum
from tidelog.settings import DEFAULT_SETTINGS, MetricSettings
from tidelog.sources.requests import with_arrival
from tidelog.sources.tables import read_table

SERVICE_TIMES_MS = (1, 10, 100, 1000)


def simulate_queue_waits(
    messages: DataFrame,
    service_times_ms: Sequence[int] = SERVICE_TIMES_MS,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute hourly wait times for one consumer per shard that takes ``cost_ms`` per message.

    Message ``n`` starts at ``n * cost + max(arrival_j - j * cost)`` over all ``j <= n``. This
    reduces the queue to a running maximum, which can be parallelized across tasks.
    """
    arrivals = with_arrival(messages).selectExpr(
        "shard", "arrived_ms", "seq", "1 AS one"
    )
    arrival = col("arrived_ms")
    position = col("nth")
    queues = (
        OrderedGroups.of(arrivals, ["shard"], ["arrived_ms", "seq"])
        .scan_first(nth=running_sum("one"))
        .derive(
            **{f"slack_{cost}": arrival - position * cost for cost in service_times_ms}
        )
        .scan(
            **{
                f"idle_{cost}": running_max(f"slack_{cost}")
                for cost in service_times_ms
            }
        )
    )
    start_times = explode_rows(
        {"cost_ms": lit(cost), "start_ms": col(f"idle_{cost}") + position * cost}
        for cost in service_times_ms
    )
    start = col("start_ms")
    return (
        queues.rows.select("shard", arrival, start_times)
        .groupBy("cost_ms", "shard", floor_to(arrival, HOUR_MS).alias("hour_ms"))
        .agg(
            count("*").alias("messages"),
            count_if(start >= next_tick(arrival, settings.tick_ms)).alias(
                "missed_second"
            ),
            count_if(start - arrival > settings.timeout_ms).alias("timed_out"),
            avg(start - arrival).alias("mean_wait_ms"),
            F.max(start - arrival).alias("max_wait_ms"),
        )
    )


def consumer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the simulated queueing delay per shard at several processing rates."""
    return simulate_queue_waits(read_table(spark, data_dir, "weblog_lines"))


JOBS = [consumer_backlog]
