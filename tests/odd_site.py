"""Synthetic edge-case traffic for tests, spanning about 15 minutes across midnight.

Covers sub-millisecond and tied timestamps, lags and gaps at every threshold, decades of clock
skew, null and malformed values in every field, duplicate deliveries, an ingestion stall, an error
spike, a shared gateway address and one hot session with a third of the rows.
"""

from __future__ import annotations

from random import Random

from tests.builders import T0, at, format_log_line, make_message, record, sample

SPAN_MS = 16 * 60_000
STALL_RANGE_MS = range(200_000, 275_000)
INCIDENT_RANGE_MS = range(420_000, 600_000)
YEAR_MS = 365 * 86_400_000

LAGS = (
    0,
    0.4,
    999,
    1_000,
    29_999,
    30_000,
    30_001,
    4e6,
    -1,
    -1_000,
    -90_000,
    -YEAR_MS,
    None,
)
PAUSES = (0, 0.2, 1, 500, 1_000, 2_000, 7_000, 29_999, 30_000, 30_001, 95_000)
PAGES = ("/main", "/main/home", "/doc", "/doc/api/x", "/sub", "/other")
EDGE_CASE_URLS = (
    None,
    "",
    "?a",
    "/subscribe?q=1&q=2&&flag",
    "/Sub/x",
    "/main/sub?x=1?y==2",
    "/doc/a b",
    "/main/café",
    "/main/café",
    "/main/～",
    "/main/\U0001f600",
    "/labs/a_b",
    "/labs/axb",
    "/doc/" + "x" * 8_000,
)
EDGE_CASE_VALUES = {
    "ip_addr": (None, "", "-", "2001:db8::1", "a b"),
    "method": (None, "", "get", "POST", "POST", "PUT", "GET\n"),
    "url": EDGE_CASE_URLS,
    "response_code": (
        None,
        "",
        "399",
        "400",
        "+404",
        "0404",
        "-1",
        "4e2",
        "404\t",
        "2147483648",
    ),
    "response_time": (
        None,
        "",
        "0",
        "01500",
        "6000",
        "-1",
        "1.25",
        "999999",
        "1000000",
        "١",
    ),
    "session_id": (None, "", "-", "HOT"),
}
MALFORMED_LINES = (
    None,
    "",
    "# comment",
    "a 2025-03-14T23:53:00Z GET /main 200 1   ",
    "a 2025-02-30T00:00:00Z GET /main 200 1 s",
    "a 2025-03-14T23:53Z GET /main 200 1 s",
    "a 2025-03-14T23:53:00 GET /main 200 1 s",
    "a 2025-03-15T05:38:01.9999+05:45 GET /main 200 1 s",
    "a\t2025-03-14T15:53-08:00\tGET\t/main\t200\t1\ts",
    " a 2025-03-14T23:53:00Z GET /main 200 1 s",
)
SECTIONS = {
    "/main": "main",
    "/main/café": "food",
    "/doc": "docs",
    "/doc/api/": "api",
    "/sub": "subscription",
    "/subscribe": "subscription",
    "/labs/a_b": "trials",
    "/unused": "unused",
}
TAGS = ("ACTIVE_SESSION", "SUB_PER_SECOND", "REQUEST_PER_SECOND", "ERROR_PER_SECOND")


def edge_case_records(seed: int = 0, num_sessions: int = 60) -> list[dict]:
    rng = Random(seed)
    requests = [
        ("hot", "198.51.100.9", rng.randrange(SPAN_MS) // 500 * 500) for _ in range(230)
    ]
    requests += [("hot", "198.51.100.9", 700_000 + rng.random()) for _ in range(20)]
    for n in range(num_sessions):
        time_ms = rng.randrange(SPAN_MS - 200_000)
        for _ in range(rng.randrange(1, 16)):
            ip_addr = rng.choice(
                ("gateway", f"192.0.2.{n}", f"192.0.2.{n + n % 3 // 2}")
            )
            requests.append((f"s{n}", ip_addr, time_ms))
            time_ms += rng.choice(PAUSES)

    records = []
    for seq, (session_id, ip_addr, time_ms) in enumerate(
        rng.sample(requests, len(requests)), -5
    ):
        lag = rng.choice(LAGS) if rng.random() < 0.25 else 0
        if ip_addr == "gateway" and seq % 4:
            lag = 5_000
        arrival_ms = STALL_RANGE_MS.stop if int(time_ms) in STALL_RANGE_MS else time_ms
        fields = {
            "session_id": session_id,
            "ip_addr": ip_addr,
            "url": rng.choice(PAGES),
            "response_code": (
                "503"
                if rng.random() < 0.6 * (int(time_ms) in INCIDENT_RANGE_MS)
                else "200"
            ),
            "response_time": str(rng.randrange(3_000)),
        }
        for name, values in EDGE_CASE_VALUES.items():
            if rng.random() < 0.15:
                fields[name] = rng.choice(values)
        total_lag = None if lag is None else lag + arrival_ms - time_ms
        records.append(record(seq, arrival_ms, total_lag, **fields))
    records.append(record(10**15, 300_000, lag=T0 + 301_500.5, session_id="s1"))
    return records + rng.sample(records, 40) + records[:1] * 60


def edge_case_messages(seed: int = 1) -> list[dict]:
    rng = Random(seed)
    deliveries = [
        (
            (request["arrived_at"] - at(0)).total_seconds() * 1000,
            format_log_line(request),
        )
        for request in edge_case_records(seed)
    ]
    deliveries += [
        (arrival_ms + delay_ms, line)
        for arrival_ms, line in deliveries[:30]
        for delay_ms in (60_000, 120_001)
    ]
    deliveries += [
        (arrival_ms, f"{line} extra tokens ") for arrival_ms, line in deliveries[30:40]
    ]
    deliveries += [
        (rng.randrange(-5_000, SPAN_MS), line) for line in MALFORMED_LINES * 3
    ]
    return [
        make_message(seq, arrival_ms, line)
        for seq, (arrival_ms, line) in enumerate(deliveries)
    ]


def edge_case_samples(seed: int = 2) -> list[dict]:
    rng = Random(seed)
    samples = []
    for seq in range(600):
        second = 475 if seq % 3 == 0 else rng.randrange(420, 540)
        arrival_ms = 1000 * second + rng.choice((0, 0.3, 20, 300_000))
        tag = rng.choice((*TAGS, *TAGS, None, "active_session"))
        samples.append(
            sample(seq, arrival_ms, second, tag, rng.choice((None, -3, 0, 1, 2, 9)))
        )
    samples.append({**sample(600, 0, 430, TAGS[0], 2**31 - 1), "ts_ms": T0 + 430_250})
    return samples + rng.sample(samples, 30)


def edge_case_tables(seed: int = 3) -> dict[str, list]:
    rng = Random(seed)
    saved_times = (-4e6, -29_001, -29_000, -15_000, -0.5, 90_000, YEAR_MS)
    stored_seconds = [s for s in range(-20, 500) if s % 17 and not 100 < s < 240]
    events = [
        (
            n // 2,
            rng.choice((None, at(60_000 * rng.randrange(200)), at(rng.random() * 1e7))),
            rng.choice((None, 1, 1, 1, *range(8))),
            rng.choice((None, "signup", "error", "Error", "view")),
        )
        for n in range(150)
    ]
    return {
        "weblog_records": edge_case_records(),
        "weblog_lines": edge_case_messages(),
        "metric_samples": edge_case_samples(),
        "stats_store": [(at(1000 * s), s % 3, s % 2, 9, 1) for s in stored_seconds],
        "saved_sessions": [
            (
                f"s{n}",
                at(rng.choice(saved_times)),
                rng.choice((None, *map(at, saved_times))),
            )
            for n in range(0, 90, 2)
        ],
        "session_labels": [
            ("hot", 1),
            *((f"s{n}", int(n % 7 == 0)) for n in range(10, 70)),
        ],
        "url_sections": list(SECTIONS.items()),
        "events": events + events[:20],
    }
