"""Tests that approximate and fitted results stay within their documented error bounds."""

import math
import random
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from riskgrove.operators.calibration import fit_logistic_correction
from riskgrove.operators.ranking import auc_interval, compute_auc, sketched_auc
from riskgrove.plans import quality, records, sql, topics
from riskgrove.sources.tables import local_table
from riskgrove.spec import CLINICAL
from tests.comparison import pairwise_auc, to_tuples, run_sql


def create_predictions_df(spark, cases):
    return local_table(spark, "probability double, actual int", cases)


def generate_noisy_predictions(count, to_probability=lambda risk: risk):
    rng = random.Random(5)
    risks = [rng.random() for _ in range(count)]
    return [(to_probability(risk), int(rng.random() < risk)) for risk in risks]


def assert_is_quantile(value, values, quantile, relative_error):
    rank_tolerance = relative_error * len(values) + 1
    assert value in values
    assert (
        sum(other < value for other in values)
        <= quantile * len(values) + rank_tolerance
    )
    assert (
        sum(other <= value for other in values)
        >= quantile * len(values) - rank_tolerance
    )


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, data_root, awkward_folder):
    return f"{data_root}/sf0.01" if request.param == "sample" else awkward_folder


def test_auc_counts_ties_as_half(spark):
    assert (
        compute_auc(
            create_predictions_df(spark, [(0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1)])
        )
        == 0.875
    )


@pytest.mark.parametrize("cases", [[], [(0.2, 1), (0.7, 1)]])
def test_auc_is_null_without_both_classes(spark, cases):
    predictions_df = create_predictions_df(spark, cases)
    assert compute_auc(predictions_df) is None
    assert to_tuples(sketched_auc(predictions_df)) == [(len(cases), 0, None)]
    assert to_tuples(auc_interval(predictions_df)) == [
        (len(cases), None, None, None, None)
    ]


@pytest.mark.parametrize(
    "to_probability",
    [lambda r: r, lambda r: 0.5 + r * 1e-9, lambda r: math.floor(r * 3) / 3],
)
def test_sketched_auc_is_accurate_for_uniform_clustered_and_tied_scores(
    spark, to_probability
):
    cases = generate_noisy_predictions(9000, to_probability)
    positives, negatives, auc = sketched_auc(
        create_predictions_df(spark, cases)
    ).first()
    assert (positives, positives + negatives) == (
        sum(label for _, label in cases),
        len(cases),
    )
    assert auc == pytest.approx(pairwise_auc(cases), abs=0.001)


def test_auc_standard_error_matches_bootstrap_estimate(spark):
    cases = generate_noisy_predictions(90, lambda risk: math.floor(risk * 6) / 6)
    rng = random.Random(2)
    classes = [[case for case in cases if case[1] == label] for label in (0, 1)]
    bootstrap_aucs = [
        pairwise_auc(
            case for group in classes for case in rng.choices(group, k=len(group))
        )
        for _ in range(6000)
    ]
    count, auc, std_error, lower, upper = auc_interval(
        create_predictions_df(spark, cases)
    ).first()
    assert (count, auc) == (90, pytest.approx(pairwise_auc(cases)))
    assert std_error == pytest.approx(np.std(bootstrap_aucs), rel=0.03)
    assert (lower, upper) == pytest.approx(
        (auc - 1.96 * std_error, auc + 1.96 * std_error)
    )


@pytest.mark.parametrize(
    "cases",
    [
        generate_noisy_predictions(500, lambda risk: risk**3) + [(0.0, 1), (1.0, 0)],
        generate_noisy_predictions(500, lambda risk: 1 - risk),
        generate_noisy_predictions(500, lambda risk: 0.9 + risk * 1e-5),
        [(0.1, 0)] * 200 + [(0.49, 1), (0.51, 0)] + [(0.9, 1)] * 200,
    ],
)
def test_logistic_correction_converges_to_zero_gradient(spark, cases):
    count, slope, intercept, loss_before, loss_after = fit_logistic_correction(
        create_predictions_df(spark, cases)
    ).first()
    raw_probs, actual = np.array(cases).T
    raw_probs = raw_probs.clip(0.000001, 0.999999)
    logits = np.log(raw_probs / (1 - raw_probs))
    calibrated_probs = 1 / (1 + np.exp(-(slope * logits + intercept)))
    residual = actual - calibrated_probs
    assert count == len(cases)
    assert residual.mean() == pytest.approx(0, abs=1e-9)
    assert (residual * (logits - logits.mean()) / logits.std()).mean() == pytest.approx(
        0, abs=1e-9
    )
    losses = [
        -np.log(np.where(actual, p, 1 - p)).mean()
        for p in (raw_probs, calibrated_probs)
    ]
    assert [loss_before, loss_after] == pytest.approx(losses, rel=1e-9)


@pytest.mark.parametrize(
    "cases",
    [
        [],
        [(0.2, 1), (0.7, 1)],
        [(0.3, 0), (0.3, 1)],
        [(0.2, 1), (0.8, 0)],
        [(0.2, 0), (0.5, 0), (0.5, 1), (0.8, 1)],
    ],
)
def test_logistic_correction_is_null_without_class_overlap(spark, cases):
    fit = fit_logistic_correction(create_predictions_df(spark, cases)).first()
    assert (fit.slope, fit.intercept, fit.log_loss_after) == (None, None, None)
    assert fit.result_count == len(cases)
    assert (fit.log_loss_before is None) == (not cases)


def test_feature_quantiles(spark, folder):
    vectors = run_sql(folder, sql.statement("training_vectors"))["features"].to_pylist()
    values = dict(zip(CLINICAL.feature_names, zip(*vectors)))
    actual = to_tuples(records.approx_feature_quantiles(spark, folder))
    assert sorted(row[:2] for row in actual) == sorted(product(values, range(1, 32)))
    for name, quantile_index, count, value in actual:
        assert count == len(vectors)
        assert_is_quantile(value, values[name], quantile_index / 32, 0.001)


def test_daily_risk_summary(spark, folder):
    columns = "make_timestamp(epoch_us(sent_at))::DATE::VARCHAR, msg_key, probability"
    scored = run_sql(folder, sql.with_views(f"SELECT {columns} FROM $scored_results"))
    results_by_period = defaultdict(list)
    for day, *result in to_tuples(scored):
        results_by_period[day].append(result)
        results_by_period["all"].append(result)
    actual = to_tuples(quality.approx_daily_risk_summary(spark, folder))
    assert sorted(row[0] for row in actual) == sorted(results_by_period)
    for period, count, distinct_count, *percentiles in actual:
        keys, risks = zip(*results_by_period[period])
        assert count == len(risks)
        assert distinct_count == pytest.approx(len(set(keys) - {None}), rel=0.03)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert_is_quantile(value, risks, quantile, 0.005)


def test_latency_percentiles(spark, folder):
    columns = "make_timestamp(epoch_us(sent_at))::DATE, latency_us"
    query = sql.with_views(
        f"SELECT {columns} FROM $latencies WHERE latency_us IS NOT NULL"
    )
    latencies_by_day = defaultdict(list)
    for day, latency in to_tuples(run_sql(folder, query)):
        latencies_by_day[day].append(latency)
    actual = to_tuples(topics.approx_latency_percentiles(spark, folder))
    assert sorted(row[0] for row in actual) == sorted(latencies_by_day)
    for day, count, on_time_count, max_latency, *percentiles in actual:
        values = latencies_by_day[day]
        assert (count, max_latency) == (len(values), max(values))
        assert on_time_count == sum(value < 5_000_000 for value in values)
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            assert_is_quantile(value, values, quantile, 0.005)
