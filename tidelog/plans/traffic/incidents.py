"""Detect incidents: consecutive minutes with a high error rate. Redeliveries are deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, lit

from tidelog.functions.columns import most_frequent, explode_rows, flag, all_not_null
from tidelog.functions.fields import is_error, page, status
from tidelog.functions.times import MINUTE_MS, floor_to
from tidelog.operators.joins import lookup_join
from tidelog.operators.ordered import OrderedGroups, running_max
from tidelog.operators.sections import SectionLookup
from tidelog.operators.trailing import with_trailing_sums
from tidelog.sources.requests import read_records
from tidelog.sources.tables import read_table
from tidelog.workspace import materialize


class Incidents:
    """Incidents formed by consecutive minutes that reach the volume and error-rate thresholds."""

    def __init__(
        self, requests: DataFrame, min_requests: int = 5, min_error_percent: int = 20
    ) -> None:
        timestamped_df = requests.where(all_not_null("ts_ms")).withColumn(
            "minute_ms", floor_to("ts_ms", MINUTE_MS)
        )
        incident_minutes_df = (
            timestamped_df.select("seq", "minute_ms", flag(is_error()).alias("failed"))
            .distinct()
            .groupBy("minute_ms")
            .agg(count("*").alias("requests"), F.sum("failed").alias("errors"))
            .where(
                f"requests >= {min_requests} AND errors * 100 >= requests * {min_error_percent}"
            )
        )
        self._errors = timestamped_df.where(is_error())
        self._minutes = _with_run_start(incident_minutes_df)

    def summary(self) -> DataFrame:
        """Return each incident's time range and its request, error and affected-session counts."""
        totals_df = self._minutes.groupBy("start_ms").agg(
            (F.max("minute_ms") + MINUTE_MS).alias("end_ms"),
            F.sum("requests").alias("requests"),
            F.sum("errors").alias("errors"),
        )
        affected_sessions_df = (
            self._during(self._errors.select("minute_ms", "session_id").distinct())
            .groupBy("start_ms")
            .agg(count_distinct("session_id").alias("sessions_hit"))
        )
        return totals_df.join(affected_sessions_df, "start_ms", "left").fillna(
            {"sessions_hit": 0}
        )

    def suspects(self, sections: SectionLookup) -> DataFrame:
        """Return the value with the most errors and its error share, per incident and dimension."""
        errors_df = sections.with_section(self._errors).select(
            "seq",
            "minute_ms",
            "section_name",
            page().alias("page"),
            "method",
            status().cast("string").alias("status"),
            "ip_addr",
        )
        dimensions = explode_rows(
            {"trait": lit(c), "value": c} for c in errors_df.columns[2:]
        )
        return (
            self._during(errors_df.distinct())
            .select("start_ms", dimensions)
            .groupBy("start_ms", "trait", "value")
            .agg(count("*").alias("n"), count("value").alias("known"))
            .groupBy("start_ms", "trait")
            .agg(
                most_frequent("value", "known").alias("suspect"),
                expr("max(known) AS errors"),
                expr("max(known) / sum(n) AS share"),
            )
            .where("errors > 0")
        )

    def _during(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to minutes within an incident and add that incident's ``start_ms``."""
        starts_df = self._minutes.select("minute_ms", "start_ms")
        return lookup_join(df, starts_df, ["minute_ms"]).where(all_not_null("start_ms"))


def _with_run_start(df: DataFrame) -> DataFrame:
    """Add ``start_ms``, the first minute of each row's run of consecutive minutes."""
    windowed_df = with_trailing_sums(
        df.withColumn("one", lit(1)), "minute_ms", MINUTE_MS, {"of_two": "one"}
    )
    flagged_df = windowed_df.selectExpr(
        *df.columns, "if(of_two = 1, minute_ms, NULL) AS opens_ms"
    )
    ordered = OrderedGroups.of(materialize(flagged_df), keys=[], order=["minute_ms"])
    return materialize(
        ordered.scan(start_ms=running_max("opens_ms")).rows.drop("opens_ms")
    )


def error_rate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group periods of high error rate into incidents and count the affected sessions."""
    return Incidents(read_records(spark, data_dir)).summary()


def incident_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the section, page, method, status and IP address with the most errors per incident."""
    sections = SectionLookup(read_table(spark, data_dir, "url_sections"))
    return Incidents(read_records(spark, data_dir)).suspects(sections)


JOBS = [error_rate_incidents, incident_suspects]
