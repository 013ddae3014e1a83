"""Tests that models beat naive baselines on held-out data and never train on that data."""

from __future__ import annotations

from random import Random

import numpy as np
import pandas as pd
import pytest

from tests.builders import make_df, record, make_requests_df
from tests.comparing import run_sql_definition, sorted_rows
from tests.odd_site import edge_case_records, edge_case_tables
from tidelog.plans.models import (
    anomalies,
    forecast,
    next_page,
    propensity,
    response_time,
    robots,
    segments,
)
from tidelog.plans.models.training import ModelStore
from tidelog.sinks.stats import METRICS
from tidelog.sources.tables import SCHEMAS


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    num_positives = is_positive.sum()
    num_negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].mean() - (num_positives + 1) / 2) / num_negatives


def is_held_out(session_id: str | None) -> bool:
    return (session_id or "").endswith(tuple("0123"))


def training_and_test(
    definition_name: str, data_dir: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Run a SQL definition, sort by its first column and return a train/test split by session."""
    pdf = run_sql_definition(definition_name, data_dir).to_pandas()
    pdf = pdf.sort_values(pdf.columns[0])
    held_out_mask = pdf.session_id.map(is_held_out)
    return pdf[~held_out_mask], pdf[held_out_mask]


def test_robot_classifier_separates_robots_from_humans(spark, large_sample):
    scores_pdf = robots.robot_session_classifier(spark, large_sample).toPandas()
    sessions = [
        session
        for session, *_ in sorted_rows(
            run_sql_definition("session_profiles", large_sample)
        )
    ]
    assert sorted(scores_pdf.session_id) == sessions
    assert scores_pdf.held_out.equals(scores_pdf.session_id.map(is_held_out))
    assert scores_pdf.robot_score.between(0, 1).all()
    labels_pdf = pd.read_parquet(f"{large_sample}/session_labels.parquet")
    test_pdf = scores_pdf[scores_pdf.held_out].merge(labels_pdf)
    assert area_under_roc(test_pdf.robot_score, test_pdf.is_robot == 1) >= 0.8


def test_held_out_labels_do_not_affect_robot_scores(spark, site, odd_site, output):
    tables = edge_case_tables()
    labels = tables["session_labels"]
    tables["session_labels"] = [
        (id_, is_robot ^ is_held_out(id_)) for id_, is_robot in labels
    ]
    expected = sorted_rows(robots.robot_session_classifier(spark, odd_site, output))
    assert (
        sorted_rows(robots.robot_session_classifier(spark, site(**tables), output))
        == expected
    )
    saved_model = ModelStore(spark, f"{output}/model").load()
    assert saved_model.stages[-1].numFeatures == len(robots.FEATURES)


def test_label_overrides_robot_score(spark):
    requests_df = make_requests_df(
        spark, [record(n, 0, session_id=s) for n, s in enumerate("abcde")]
    )
    score_by_session = {"a": 0.9, "b": 0.9, "c": 0.1, "d": 0.1}
    scores_df = make_df(
        spark, "session_id string, robot_score double", score_by_session.items()
    )
    labels_df = make_df(spark, SCHEMAS["session_labels"], [("b", 0), ("c", 1)])
    human_requests_df = robots.drop_robots(requests_df, scores_df, labels_df)
    assert sorted(row.session_id for row in human_requests_df.collect()) == [
        "b",
        "d",
        "e",
    ]


def test_stats_without_robots_match_stats_of_human_sessions(spark, site):
    records = [record(0, -5_000), *edge_case_records(), record(-9, 2e6)]
    session_ids = {request["session_id"] for request in records} - {None}
    data_dir = site(
        weblog_records=records,
        session_labels=[(s, int(s == "hot")) for s in session_ids],
    )
    human_only_dir = site(
        weblog_records=[
            request for request in records if request["session_id"] != "hot"
        ]
    )
    expected = sorted_rows(run_sql_definition("record_stats", human_only_dir))
    assert sorted_rows(robots.stats_without_robots(spark, data_dir)) == expected


def test_next_page_model_beats_most_frequent_baseline(spark, large_sample):
    train_pdf, test_pdf = training_and_test("page_steps", large_sample)
    result_pdf = (
        next_page.next_page_model(spark, large_sample).toPandas().sort_values("seq")
    )
    input_columns = ["seq", "page", "next_page"]
    assert np.array_equal(result_pdf[input_columns], test_pdf[input_columns].dropna())
    assert result_pdf.predicted_page.isin(train_pdf.page).all()
    baseline_hits = (result_pdf.next_page == train_pdf.next_page.mode()[0]).sum()
    assert (
        result_pdf.next_page == result_pdf.predicted_page
    ).sum() >= 1.5 * baseline_hits


def test_next_page_model_fits_on_training_sessions_only(spark, site):
    paths = {"train": ["/a", "/b", "/c", "/b"], "test0": ["/b", "/new", "/new", "/new"]}
    views = [(session, url) for session, urls in paths.items() for url in urls]
    records = [
        record(n, n, session_id=session, url=url)
        for n, (session, url) in enumerate(views)
    ]
    predictions_df = next_page.next_page_model(spark, site(weblog_records=records))
    assert [row[-1] for row in sorted_rows(predictions_df)] == ["/c", "/b", "/b"]


def test_next_page_model_falls_back_without_training_transitions(spark, site):
    records = [
        record(0, 0, url="/seen"),
        *(record(n, n, session_id="test0") for n in (1, 2)),
    ]
    predictions_df = next_page.next_page_model(spark, site(weblog_records=records))
    assert sorted_rows(predictions_df) == [(1, "/main", "/main", "/seen")]


def test_response_time_model_beats_median_baseline(spark, large_sample):
    train_pdf, test_pdf = training_and_test("timed_requests", large_sample)
    result_pdf = (
        response_time.response_time_model(spark, large_sample)
        .toPandas()
        .sort_values("seq")
    )
    assert np.array_equal(
        result_pdf[["seq", "actual_ms"]], test_pdf[["seq", "actual_ms"]]
    )
    baseline_mae = (result_pdf.actual_ms - train_pdf.actual_ms.median()).abs().mean()
    assert (
        result_pdf.actual_ms - result_pdf.expected_ms
    ).abs().mean() <= 0.85 * baseline_mae


def test_held_out_response_times_do_not_affect_predictions(spark, site, odd_site):
    records = [
        (
            {**request, "response_time": "7"}
            if is_held_out(request["session_id"])
            else request
        )
        for request in edge_case_records()
    ]
    before, after = (
        {
            seq: predicted
            for seq, _, predicted in sorted_rows(
                response_time.response_time_model(spark, data_dir)
            )
        }
        for data_dir in (odd_site, site(weblog_records=records))
    )
    assert all(0 <= predicted < 10**6 for predicted in before.values())
    assert {seq: after[seq] for seq in before} == pytest.approx(before)


@pytest.mark.parametrize(
    ("folder", "min_area"), [("odd_site", 0), ("large_sample", 0.62)]
)
def test_initial_requests_predict_conversion(spark, request, folder, min_area):
    data_dir = request.getfixturevalue(folder)
    _, test_pdf = training_and_test("undecided_sessions", data_dir)
    result_pdf = (
        propensity.sub_propensity(spark, data_dir).toPandas().sort_values("session_id")
    )
    assert np.array_equal(result_pdf[["session_id", "converted"]], test_pdf)
    assert result_pdf.score.between(0, 1).all()
    assert area_under_roc(result_pdf.score, result_pdf.converted) >= min_area


def test_propensity_features_do_not_leak_later_requests(spark):
    short_session = [record(n, n) for n in range(3)]
    long_session = [record(10 + n, n, session_id="b") for n in range(3)]
    long_session.append(
        record(20, 9, session_id="b", url="/sub", method="POST", response_code="500")
    )
    short_row, long_row = sorted_rows(
        propensity.describe_openings(
            make_requests_df(spark, short_session + long_session + long_session)
        )
    )
    assert short_row[1] == long_row[1]
    assert (short_row[2], long_row[2]) == (False, True)


@pytest.mark.parametrize("folder", ["medium_sample", "large_sample"])
def test_forecast_beats_mean_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    minute_counts = np.array(
        sorted_rows(run_sql_definition("arrivals_per_minute", data_dir))
    )
    train, test = np.split(
        minute_counts, [len(minute_counts) - len(minute_counts) // 4]
    )
    result = np.array(sorted_rows(forecast.request_forecast(spark, data_dir)))
    assert np.array_equal(result[:, :2], test)
    baseline_mae = np.abs(test[:, 1] - train[:, 1].mean()).mean()
    assert np.abs(test[:, 1] - result[:, 2]).mean() <= 0.8 * baseline_mae


def test_forecast_does_not_leak_target_minute(spark):
    steady = [record(n, 60_000 * n) for n in range(12) if n != 10]
    burst = [record(100 + n, 60_000 * 11) for n in range(50)]
    steady_backtest = sorted_rows(forecast.backtest(make_requests_df(spark, steady)))
    burst_backtest = sorted_rows(
        forecast.backtest(make_requests_df(spark, steady + burst))
    )
    assert [actual for _, actual, _ in burst_backtest] == [1, 0, 51]
    assert [row[-1] for row in steady_backtest] == [row[-1] for row in burst_backtest]


@pytest.mark.parametrize("folder", ["odd_site", "medium_sample"])
def test_session_clusters_are_compact_and_converged(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result = np.array(
        [row[1:] for row in sorted_rows(segments.session_segments(spark, data_dir))]
    )
    features, segment_ids = result[:, :4], result[:, 4].astype(int)
    assert np.allclose(
        features,
        [
            row[1:]
            for row in sorted_rows(run_sql_definition("session_profiles", data_dir))
        ],
    )
    assert set(segment_ids) == set(range(5))

    features[:, 0] = np.log(features[:, 0])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array([features[segment_ids == n].mean(axis=0) for n in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segment_ids).mean() >= 0.95
    assert ((features - centroids[segment_ids]) ** 2).sum() <= 0.6 * (features**2).sum()


def test_multivariate_outlier_is_flagged_as_anomaly(spark):
    rng = Random(0)
    traffic_levels = [rng.randrange(20, 200) for _ in range(3_000)]
    inliers = [
        (t, 5 * n, 0, n + rng.randrange(5), n // 20)
        for t, n in enumerate(traffic_levels)
    ]
    many_sessions_but_few_requests = (-1, 900, 0, 25, 1)
    schema = ", ".join(f"{name} bigint" for name in ("ts_ms", *METRICS))
    stats_df = make_df(spark, schema, [*inliers, many_sessions_but_few_requests])
    scored_pdf = anomalies.score_anomalies(stats_df).toPandas().set_index("ts_ms")
    assert scored_pdf.anomaly_score.idxmax() == -1
    assert scored_pdf.is_anomaly[-1]
    assert scored_pdf.is_anomaly.sum() <= 5


def test_every_second_gets_an_anomaly_score(spark, odd_site):
    scored_rows = sorted_rows(anomalies.metric_anomaly_scores(spark, odd_site))
    assert [row[:5] for row in scored_rows] == sorted_rows(
        run_sql_definition("stats_by_name", odd_site)
    )
    assert np.isfinite([row[5] for row in scored_rows]).all()


@pytest.mark.parametrize(
    "job",
    [
        robots.robot_session_classifier,
        response_time.response_time_model,
        propensity.sub_propensity,
        segments.session_segments,
    ],
)
def test_models_return_finite_predictions_without_training_data(spark, site, job):
    data_dir = site(weblog_records=[record(n, n, session_id="test0") for n in range(3)])
    predictions = [row[-1] for row in sorted_rows(job(spark, data_dir))]
    assert predictions and np.isfinite(predictions).all()
