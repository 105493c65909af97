import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from tallyworks.models.distributions import student_t_quantile, two_sided_p_value
from tallyworks.plans.housing import diagnostics, regressions, sql, tracts
from tests.support import (
    assert_matches_sql,
    assert_rows,
    job_name,
    read_report,
    read_sample_table,
    source,
)

PREDICTORS = list(tracts.PREDICTORS)


def read_finite_rows(data_dir: str, columns=tracts.MEASURES) -> pd.DataFrame:
    pdf = source(data_dir, "housing_tracts")
    return pdf[np.isfinite(pdf[list(columns)]).all(axis=1)]


def fit_least_squares(design, target) -> tuple[np.ndarray, float]:
    """Fit OLS and return the coefficients (intercept first) and the residual sum of squares."""
    design = np.c_[np.ones(len(target)), design]
    coefficients = np.linalg.lstsq(design, target)[0]
    return coefficients, float(((target - design @ coefficients) ** 2).sum())


def r_squared(design, target) -> float:
    return 1 - fit_least_squares(design, target)[1] / (len(target) * target.var(ddof=0))


def standardise(pdf: pd.DataFrame) -> np.ndarray:
    return ((pdf - pdf.mean()) / pdf.std(ddof=0)).to_numpy()


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (tracts.housing_summary, sql.MEASURE_SUMMARY),
        (tracts.housing_correlations, sql.CORRELATIONS),
        (tracts.housing_cap_and_rank, sql.CAPPED_AND_RANKED),
        (regressions.housing_simple_fits, sql.SIMPLE_FITS),
        (diagnostics.housing_outlier_refit, sql.FITS_WITH_AND_WITHOUT_OUTLIERS),
    ],
    ids=job_name,
)
def test_job_matches_sql(spark, rough, job, statement):
    assert_matches_sql(job(spark, rough), statement, rough)


def test_full_regression_matches_reference(spark, rough, output):
    pdf = read_finite_rows(rough)
    n = len(pdf)
    design = np.c_[np.ones(len(pdf)), pdf[PREDICTORS]]
    coefficients, rss = fit_least_squares(pdf[PREDICTORS], pdf.price)
    std_errors = np.sqrt(rss / (n - 14) * (np.linalg.pinv(design) ** 2).sum(axis=1))
    r2 = r_squared(pdf[PREDICTORS], pdf.price)
    expected = [
        (term, n, coef, se, coef / se, two_sided_p_value(coef / se, n - 14), r2)
        for term, coef, se in zip(
            ["intercept", *PREDICTORS], coefficients, std_errors, strict=True
        )
    ]
    assert_rows(regressions.housing_price_regression(spark, rough, output), expected)
    assert (read_report(output, "predictions").residual ** 2).sum() == pytest.approx(
        rss
    )
    fit_check = read_report(output, "fit_check").iloc[0]
    assert (fit_check.left_out, fit_check.residuals_balance) == (
        len(source(rough, "housing_tracts")) - n,
        True,
    )


def test_nested_models_match_reference(spark, rough):
    pdf = read_finite_rows(rough)
    expected = []
    previous = None
    n = len(pdf)
    tss = len(pdf) * pdf.price.var(ddof=0)
    for model in regressions.NESTED_MODELS:
        k = len(model)
        rss = fit_least_squares(pdf[list(model)], pdf.price)[1]
        mse = rss / (n - k - 1)
        aic = n * math.log(2 * math.pi * rss / n) + n + 2 * (k + 1)
        partial_f = previous and (previous[1] - rss) / (k - previous[0]) / mse
        r2_scores = 1 - rss / tss, 1 - mse * (n - 1) / tss
        expected.append(
            (
                k,
                n,
                rss,
                tss - rss,
                tss,
                *r2_scores,
                mse,
                (tss - rss) / k / mse,
                aic,
                partial_f,
            )
        )
        previous = k, rss
    assert_rows(regressions.housing_model_comparison(spark, rough), expected)


def test_ridge_matches_reference(spark, rough):
    pdf, expected = read_finite_rows(rough), []
    design = standardise(pdf[PREDICTORS])
    for penalty in (0.01, 0.1, 1.0, 10.0):
        slopes = np.linalg.solve(
            design.T @ design + len(pdf) * penalty * np.eye(13), design.T @ pdf.price
        )
        expected += zip(
            [penalty] * 14,
            ["intercept", *PREDICTORS],
            [pdf.price.mean(), *slopes],
            strict=True,
        )
    assert_rows(regressions.housing_ridge_fit(spark, rough), expected)


def test_principal_component_regression_matches_reference(spark, rough):
    pdf = read_finite_rows(rough)
    scores, singular_values, _ = np.linalg.svd(
        standardise(pdf[PREDICTORS]), full_matrices=False
    )
    cumulative_variance_ratio = (singular_values**2).cumsum() / (
        singular_values**2
    ).sum()
    expected = [
        (k, cumulative_variance_ratio[k - 1], r_squared(scores[:, :k], pdf.price))
        for k in range(1, 14)
    ]
    assert_rows(regressions.housing_component_regression(spark, rough), expected)


def test_variance_inflation_matches_reference(spark, rough):
    pdf = read_finite_rows(rough)[PREDICTORS]
    r2_by_predictor = {
        name: r_squared(pdf.drop(columns=name), pdf[name]) for name in PREDICTORS
    }
    expected = [(name, r2, 1 / (1 - r2)) for name, r2 in r2_by_predictor.items()]
    assert_rows(regressions.housing_variance_inflation(spark, rough), expected)


def test_skips_models_with_collinear_predictors(spark, tables):
    rows = [
        row | {"green": row["rm"] and 3 * row["rm"] - 1}
        for row in read_sample_table("housing_tracts").to_pylist()
    ]
    data_dir = tables(housing_tracts=rows)
    assert regressions.housing_price_regression(spark, data_dir).isEmpty()
    assert regressions.housing_variance_inflation(spark, data_dir).isEmpty()
    assert_rows(
        regressions.housing_model_comparison(spark, data_dir).select("k"),
        [(1,), (3,), (5,)],
    )


def test_default_formula_matches_reference(spark, rough):
    pdf = read_finite_rows(rough, ["price", "crim", "rm", "ptratio", "rad"]).query(
        "crim > 0"
    )
    dummies = pd.get_dummies(pdf.rad.astype(int), prefix="rad", dtype=float)
    design = dummies.assign(log_crim=np.log(pdf.crim), rm=pdf.rm, ptratio=pdf.ptratio)
    expected = zip(
        design.columns,
        [len(pdf)] * design.shape[1],
        np.linalg.lstsq(design, pdf.price)[0],
        strict=True,
    )
    assert_rows(regressions.housing_formula_fit(spark, rough), expected)


def test_formula_with_intercept_and_two_categorical_terms(spark, rough):
    pdf = read_finite_rows(rough, ["price", "rm", "age", "rad", "chas"])
    dummies = pd.get_dummies(
        pdf[["rad", "chas"]].astype(int),
        columns=["rad", "chas"],
        drop_first=True,
        dtype=float,
    )
    design = dummies.assign(rm_age=pdf.rm + pdf.age)
    expected = zip(
        ["intercept", *design.columns],
        fit_least_squares(design, pdf.price)[0],
        strict=True,
    )
    coefficients_df = regressions.housing_formula_fit(
        spark, rough, "price ~ (rm + age) + C(rad) + C(chas)"
    )
    assert_rows(coefficients_df.drop("n"), expected)


def test_residual_diagnostics_match_reference(spark, rough):
    pdf = read_finite_rows(rough, ["ptratio", "price"])
    (intercept, slope), _ = fit_least_squares(pdf.ptratio, pdf.price)
    n = len(pdf)
    fitted = intercept + slope * pdf.ptratio
    points = pdf[["tract_id"]].assign(
        fitted=fitted, residual=(pdf.price - fitted).round(9)
    )
    points = points.assign(
        leverage=(1 + standardise(pdf.ptratio) ** 2) / n
    ).sort_values(["residual", "tract_id"])
    plotting_positions = [
        1 - 0.5 ** (1 / n),
        *((rank - 0.3175) / (n + 0.365) for rank in range(2, n)),
        0.5 ** (1 / n),
    ]
    points["normal_quantile"] = [
        NormalDist().inv_cdf(position) for position in plotting_positions
    ]
    points["worst_ten"] = (
        points.sort_values("tract_id")
        .residual.abs()
        .rank(method="first", ascending=False)
        <= 10
    )
    assert_rows(
        diagnostics.housing_residual_diagnostics(spark, rough),
        points.itertuples(index=False),
    )


def test_gradient_descent_steps_match_reference(spark, rough, tmp_path):
    pdf = read_finite_rows(rough, ["age", "price"])
    slope, intercept, expected = 0.0, 0.0, []
    for step in range(101):
        errors = slope * pdf.age + intercept - pdf.price
        if step in regressions.TRACED_STEPS:
            expected.append((step, slope, intercept, (errors**2).mean()))
        slope = slope - 2e-5 * (errors * pdf.age).mean()
        intercept = intercept - 2e-5 * errors.mean()
    assert_rows(regressions.gradient_descent_line(spark, rough), expected)
    pdf[["age", "price"]].to_csv(tmp_path / "points.csv", header=False, index=False)
    assert_rows(
        regressions.gradient_descent_line(
            spark, "unused", points_csv=str(tmp_path / "points.csv")
        ),
        expected,
    )


def test_approximate_percentiles_are_within_rank_tolerance(spark, typical):
    estimates = tracts.housing_quantiles_approx(spark, typical).collect()
    pdf = source(typical, "housing_tracts")
    assert len(estimates) == 14 * 7
    for measure, percentile, n, estimate in estimates:
        values = pdf[measure][np.isfinite(pdf[measure])]
        assert n == len(values)
        assert (values == estimate).any()
        assert (values < estimate).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (values <= estimate).sum() >= (percentile / 100 - 0.001) * n - 1


def test_histograms_match_reference(spark, rough):
    bins = tracts.housing_histograms(spark, rough).toPandas().sort_values("bin")
    assert set(bins.measure) == {*tracts.MEASURES, "log_crim"}
    counts, edges = np.histogram(
        np.log(read_finite_rows(rough, ["crim"]).query("crim > 0").crim), 20
    )
    assert np.allclose(
        bins.query("measure == 'log_crim'")[["tracts", "bin_low"]],
        np.c_[counts, edges[:-1]],
    )


def fit_ols_with_standard_errors(
    design: pd.DataFrame, target: pd.Series
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit OLS and return the coefficients, their standard errors and the residual sum of squares."""
    matrix = design.to_numpy(float)
    coefficients, (rss,), _, _ = np.linalg.lstsq(matrix, target)
    return (
        coefficients,
        np.sqrt(
            np.diag(np.linalg.inv(matrix.T @ matrix)) * rss / np.subtract(*matrix.shape)
        ),
        rss,
    )


def test_formula_summaries_match_reference(spark, rough):
    pdf = read_finite_rows(rough, ["price", "crim", "rm", "rad", "chas"]).query(
        "crim > 0"
    )
    univariate_pdf = read_finite_rows(rough, ["price", "rm"])
    base_features = pd.DataFrame(
        {"log_crim": np.log(pdf.crim), "rm": pdf.rm, "chas_1": pdf.chas == 1}
    )
    dummies = pd.get_dummies(pdf.rad.astype(int), prefix="rad")
    contrasts = dummies.iloc[:, 1:].assign(intercept=1)
    cases = {
        "price ~ rm": (
            univariate_pdf[["rm"]].assign(intercept=1),
            univariate_pdf.price,
            1,
        ),
        "price ~ rm - 1": (univariate_pdf[["rm"]], univariate_pdf.price, 0),
        "price ~ log(crim) + rm + C(rad) + C(chas)": (
            base_features.join(contrasts),
            pdf.price,
            1,
        ),
        "price ~ log(crim) + rm + C(rad) + C(chas) + 0": (
            base_features.join(dummies),
            pdf.price,
            1,
        ),
    }
    expected = []
    for formula, (design, price, k_const) in cases.items():
        (n, p), (coefficients, std_errors, rss) = (
            design.shape,
            fit_ols_with_standard_errors(design, price),
        )
        tss = ((price - k_const * price.mean()) ** 2).sum()
        t_critical = student_t_quantile(0.975, n - p)
        fit_stats = (
            1 - rss / tss,
            1 - rss / (n - p) * (n - k_const) / tss,
            (tss - rss) / (p - k_const) * (n - p) / rss,
        )
        aic = n * math.log(2 * math.pi * rss / n) + n + 2 * p
        for term, coef, se in zip(
            design.columns, coefficients, std_errors, strict=True
        ):
            t_test = (
                coef / se,
                two_sided_p_value(coef / se, n - p),
                coef - t_critical * se,
                coef + t_critical * se,
            )
            expected.append((formula, term, n, coef, se, *t_test, *fit_stats, aic))
    degenerate_formulas = ["price ~ price", "price ~ rm + (2 * rm)"]
    assert_rows(
        regressions.housing_formula_summary(
            spark, rough, [*cases, *degenerate_formulas]
        ),
        expected,
    )


def test_refit_without_influential_tracts_matches_reference(spark, rough, output):
    pdf = read_finite_rows(rough, ["price", "crim", "rm", "ptratio"])
    design = pdf[["crim", "rm", "ptratio"]].assign(intercept=1.0)
    initial_coefficients, _, rss = fit_ols_with_standard_errors(design, pdf.price)
    high_leverage = (np.linalg.qr(design).Q ** 2).sum(axis=1) > 8 / len(pdf)
    outliers = (pdf.price - design @ initial_coefficients).abs() > 3 * math.sqrt(
        rss / (len(pdf) - 4)
    )
    expected = []
    for stage, mask in (
        ("all", high_leverage | True),
        ("low_leverage", ~high_leverage),
        ("kept", ~high_leverage & ~outliers),
    ):
        coefficients, std_errors, rss = fit_ols_with_standard_errors(
            design[mask], pdf.price[mask]
        )
        r2 = 1 - rss / (mask.sum() * pdf.price[mask].var(ddof=0))
        estimates = zip(design.columns, coefficients, std_errors, strict=True)
        expected += [
            (stage, term, mask.sum(), coef, se, r2) for term, coef, se in estimates
        ]
    assert_rows(diagnostics.housing_influence_refit(spark, rough, output), expected)
    assert sorted(read_report(output, "removed_tracts").tract_id) == sorted(
        pdf.tract_id[high_leverage | outliers]
    )
