import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tallyworks.plans.inference import bayesian, classical, resampling
from tests.support import assert_rows, read_report, collect_rows, source

NORMAL = NormalDist()


def filter_finite(values: pd.Series) -> pd.Series:
    return values[np.isfinite(values)]


def split_by_premium(
    riders: pd.DataFrame, measure: str = "avg_dist"
) -> tuple[pd.Series, pd.Series]:
    """Return the finite values of `measure` for premium and non-premium riders, in that order."""
    return tuple(
        filter_finite(riders[riders.black_car_user == is_premium][measure])
        for is_premium in (True, False)
    )


@pytest.fixture
def values_csv(tmp_path):
    def write_csv(premium, non_premium) -> str:
        rows = [(value, "true") for value in premium] + [
            (value, "false") for value in non_premium
        ]
        lines = [
            f"{row_id},{value},{flag}" for row_id, (value, flag) in enumerate(rows)
        ]
        (tmp_path / "values.csv").write_text("\n".join(["id,value,flag", *lines]))
        return str(tmp_path / "values.csv")

    return write_csv


def test_confidence_bounds_use_tabulated_critical_values(spark, values_csv):
    bounds = classical.mean_confidence_bounds(
        spark, "unused", values_csv=values_csv([1, 2, 3, 4, 5, "NaN", ""], [7])
    )
    z = 1.959963985 * math.sqrt(2 / 5)
    t = 2.776445105 * math.sqrt(2.5 / 5)
    lower = 2.131846786 * math.sqrt(2 / 5)
    expected = [
        (
            "black_car",
            5,
            3.0,
            math.sqrt(2),
            math.sqrt(2.5),
            3 - z,
            3 + z,
            3 - t,
            3 + t,
            3 - lower,
        ),
        ("other", 1, 7.0, 0.0, None, 7.0, 7.0, None, None, None),
    ]
    assert_rows(bounds.where("cohort != 'all'"), expected)
    assert_rows(bounds.where("cohort = 'all'").select("n", "mean"), [(6, 22 / 6)])


def test_two_sample_tests_match_closed_forms(spark, values_csv):
    # Student's t-distribution has closed-form tail probabilities for one and two degrees of freedom.
    expected = [
        ("pooled", 2, 2, 3.0, 3.0, 2.0, 1 - 3 / math.sqrt(11), False),
        ("welch", 2, 2, 3.0, 3.0, 1.0, 1 - 2 * math.atan(3) / math.pi, False),
        ("z", 2, 2, 3.0, 3.0, None, 2 * NORMAL.cdf(-3), True),
    ]
    assert_rows(
        classical.two_sample_tests(spark, "unused", values_csv([3, 5], [1, 1])),
        expected,
    )
    assert classical.two_sample_tests(
        spark, "unused", values_csv([0.1] * 3, [0.7] * 7)
    ).isEmpty()


def test_ab_test_readout_matches_reference(spark, rough):
    expected = []
    for city, riders in source(rough, "riders").groupby("city"):
        for metric in classical.SUCCESS_METRICS:
            b, a = split_by_premium(riders, metric)
            if min(len(a), len(b)) > 1:
                z = (b.mean() - a.mean()) / math.hypot(a.sem(), b.sem())
                lift = b.mean() / a.mean() - 1
                p_value = NORMAL.cdf(-z)
                expected.append(
                    (
                        city,
                        metric,
                        len(a),
                        len(b),
                        a.mean(),
                        b.mean(),
                        lift,
                        z,
                        p_value,
                        p_value < 0.05,
                    )
                )
    assert_rows(classical.ab_test_readout(spark, rough), expected)


def test_tail_shares_match_reference(spark, rough):
    expected = []
    for feature in classical.TAIL_FEATURES:
        values = filter_finite(source(rough, "riders")[feature])
        for z in range(-1, 6):
            threshold = values.mean() + z * values.std(ddof=0)
            is_above = values > threshold + 1e-9
            expected.append(
                (
                    feature,
                    z,
                    len(values),
                    threshold,
                    is_above.sum(),
                    is_above.mean(),
                    NORMAL.cdf(-z),
                )
            )
    assert_rows(classical.normal_tail_shares(spark, rough), expected)


def test_group_box_plot_statistics_match_reference(spark, rough):
    expected = []
    for is_premium, values in zip(
        (True, False), split_by_premium(source(rough, "riders")), strict=True
    ):
        q1, median, q3 = values.quantile([0.25, 0.5, 0.75])
        inliers = values[values.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
        expected.append(
            (
                is_premium,
                len(values),
                q1,
                median,
                q3,
                inliers.min(),
                inliers.max(),
                len(values) - len(inliers),
            )
        )
    assert_rows(classical.distance_group_boxes(spark, rough), expected)


def test_bootstrap_mean_interval_matches_normal_approximation(spark, typical, output):
    values = filter_finite(source(typical, "riders").avg_dist)
    result = resampling.bootstrap_mean_interval(spark, typical, output).first()
    se = values.sem(ddof=0)
    assert (result.n, result.mean) == (len(values), pytest.approx(values.mean()))
    assert result.std_error == pytest.approx(se, rel=0.05)
    bounds = values.mean() + se * np.array([-1.96, -1.645, 1.96])
    assert [result.ci_low, result.lower_bound, result.ci_high] == pytest.approx(
        bounds, abs=0.25 * se
    )
    assert len(read_report(output, "replicates")) == 10_000
    assert_rows(resampling.bootstrap_mean_interval(spark, typical), [result])


def test_bootstrap_std_difference_approximates_delta_method(spark, typical):
    a, b = split_by_premium(source(typical, "riders"))
    se = math.sqrt(
        sum(
            ((x - x.mean()) ** 2).var(ddof=0) / (4 * x.var(ddof=0) * len(x))
            for x in (a, b)
        )
    )
    result = resampling.bootstrap_std_difference(spark, typical).first()
    assert result.observed == pytest.approx(a.std(ddof=0) - b.std(ddof=0))
    bounds = [result.observed - 1.96 * se, result.observed + 1.96 * se]
    assert [result.ci_low, result.ci_high] == pytest.approx(bounds, abs=0.4 * se)


def test_bootstrap_mean_test_approximates_z_test(spark, typical):
    a, b = split_by_premium(source(typical, "riders"))
    result = resampling.bootstrap_mean_test(spark, typical).first()
    assert (result.n_a, result.n_b, result.observed) == (
        len(a),
        len(b),
        pytest.approx(a.mean() - b.mean()),
    )
    assert result.p_value == pytest.approx(
        NORMAL.cdf(-result.observed / math.hypot(a.sem(), b.sem())), abs=0.025
    )


def test_sample_means_follow_central_limit_theorem(spark, rough):
    values = filter_finite(source(rough, "riders").set_index("rider_id").avg_dist)
    samples = resampling.sampling_distribution(spark, rough).toPandas()
    expected = []
    assert set(np.concatenate(samples.rider_ids)) == set(values.index)
    for size, group in samples.groupby("sample_size"):
        se = values.std(ddof=0) / math.sqrt(size)
        means = group.sample_mean
        assert sorted(group.sample_no) == list(range(1, 366))
        assert np.allclose(means, [values[ids].sum() / size for ids in group.rider_ids])
        assert means.mean() == pytest.approx(values.mean(), abs=0.3 * se)
        assert means.std() == pytest.approx(se, rel=0.25)
        covered = (means - values.mean()).abs() <= NORMAL.inv_cdf(0.975) * se
        expected.append(
            (size, values.mean(), se, means.mean(), means.std(ddof=0), covered.mean())
        )
    assert_rows(resampling.central_limit_check(spark, rough), expected)


@pytest.mark.parametrize("size", [4, 400])
def test_gamma_posterior_matches_grid_approximation(spark, values_csv, size):
    values = np.random.default_rng(size).gamma(2.0, 3.0, size)
    priors = values.mean() ** 2 / values.var(), values.mean() / values.var()
    shapes, rates = (prior * np.arange(0.002, 8, 0.004) for prior in priors)
    shape_terms = shapes * (np.log(values).sum() - 1 / priors[0]) - size * np.vectorize(
        math.lgamma
    )(shapes)
    log_density = (
        shape_terms[:, None]
        + size * np.outer(shapes, np.log(rates))
        - rates * (values.sum() + 1 / priors[1])
    )
    mass = np.exp(log_density - log_density.max())
    actual = collect_rows(
        bayesian.gamma_posterior(
            spark, "unused", values_csv([9.0], [*values, 0.0, -1.0])
        )
    )
    for row, prior, grid, weights in zip(
        actual, priors, (shapes, rates), (mass.sum(1), mass.sum(0)), strict=True
    ):
        mean = np.average(grid, weights=weights)
        std = math.sqrt(np.average((grid - mean) ** 2, weights=weights))
        credible_interval = np.interp(
            [0.025, 0.975], weights.cumsum() / weights.sum(), grid
        )
        assert row[1:3] == (size, pytest.approx(prior))
        assert row[3:] == pytest.approx((mean, *credible_interval), abs=0.1 * std)


def test_fitted_gamma_density_matches_histogram(spark, values_csv):
    values = np.random.default_rng(1).gamma(4.0, 1.0, 20_000)
    bins = (
        bayesian.gamma_fit_check(spark, "unused", values_csv=values_csv([], values))
        .toPandas()
        .sort_values("bin")
    )
    assert np.allclose(bins.density, np.histogram(values, 30, density=True)[0])
    assert np.allclose(bins.fitted_density, bins.density, atol=0.015)
