"""Pseudonymize the access log for sharing or long-term retention."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_replace,
    sha2,
    split,
    substring_index,
    when,
)

from tidelog.functions.fields import page
from tidelog.sinks.parquet import save
from tidelog.sources.requests import read_records
from tidelog.workspace import output_folder

OCTET_PATTERN = "(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
IPV4_PATTERN = rf"\A{OCTET_PATTERN}(\.{OCTET_PATTERN}){{3}}\z"
IPV6_PATTERN = r"\A[0-9a-f]{1,4}(:[0-9a-f]{1,4}){7}\z"


def network(address: Column) -> Column:
    """Mask an address to its /24 (IPv4) or /48 (IPv6) prefix. Return null for any other input."""
    parts = split(address, "::", 2)
    left, right = (nullif(get(parts, i), lit("")) for i in (0, 1))
    hextet_count = regexp_count(address, lit("[^:]+"))
    zeros = array_repeat(lit("0"), greatest(8 - hextet_count, lit(1)))
    expanded = when(
        address.contains("::"), concat_ws(":", left, zeros, right)
    ).otherwise(address)
    ipv6_prefix = regexp_replace(
        substring_index(lower(expanded), ":", 3), r"\b0+(?=\w)", ""
    )
    return when(
        address.rlike(IPV4_PATTERN),
        concat(substring_index(address, ".", 3), lit(".0/24")),
    ).when(lower(expanded).rlike(IPV6_PATTERN), concat(ipv6_prefix, lit("::/48")))


def pseudonymize(requests: DataFrame, secret: str) -> DataFrame:
    """Deduplicate requests, mask IPs, reduce URLs to pages and hash session IDs with a key."""
    # Pass the secret as data. A literal would expose it in query plans and event logs.
    key = requests.sparkSession.createDataFrame([(secret,)], "secret string").scalar()
    inner_hash = sha2(concat("key", "session_id"), 256)
    return (
        requests.withColumn("page", page())
        .drop("url", "ts", "arrived_at", "arrived_ms")
        .distinct()
        .withColumn("key", key)
        .select(
            "seq",
            network(col("ip_addr")).alias("network"),
            "ts_ms",
            "method",
            "page",
            "response_code",
            "response_time",
            sha2(concat("key", inner_hash), 256).substr(1, 32).alias("pseudonym"),
        )
    )


def export_pseudonymous_log(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Export the log with masked IP addresses, pseudonymized session IDs and no query strings.

    Exports that share a ``secret`` can be linked. By default, a random one is used and discarded.
    """
    export_df = pseudonymize(
        read_records(spark, data_dir), secret or secrets.token_hex(32)
    )
    return save(
        export_df, f"{output_folder(spark, output, 'export_pseudonymous_log')}/export"
    )


JOBS = [export_pseudonymous_log]
