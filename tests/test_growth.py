"""Compare the growth model with a direct maximum likelihood fit. All trajectories are randomly simulated."""

from collections import defaultdict

import numpy as np
import pytest
from cohortloom.models import queries
from cohortloom.models.growth import fit_growth_models
from cohortloom.models.mixed_effects import TERMS
from tests.builders import table

TRAJECTORY_SCHEMA = "label string, empi string, case int, years long, value double"


def simulate_trajectories(
    label: str,
    std_devs=(5, 0.4, 2),
    n_subjects: int = 60,
    level: float = 100,
    case_years=None,
):
    rng = np.random.default_rng(len(label))
    for i in range(n_subjects):
        case, random_intercept, random_slope = int(i % 3 == 0), *rng.normal(
            0, std_devs[:2]
        )
        years = (
            case_years
            if case and case_years
            else 2 * rng.choice(6, 1 + i % 5, replace=False)
        )
        for year in map(int, years):
            value = (
                level
                + random_intercept
                + 3 * case
                + (0.5 + case + random_slope) * year
                + rng.normal(0, std_devs[2])
            )
            yield label, str(i), case, year, float(value)


def reference_fit(rows) -> tuple[np.ndarray, np.ndarray]:
    """Return estimates and standard errors, fitted by random search using each subject's full covariance matrix."""
    trajectories = defaultdict(list)
    by_length = defaultdict(list)
    for _, empi, case, years, value in rows:
        trajectories[empi].append((1, years, case, case * years, value))
    for trajectory in trajectories.values():
        by_length[len(trajectory)].append(trajectory)
    batches = [np.array(group, float) for group in by_length.values()]

    def profile_likelihood(theta):
        random_effects = [
            batch[..., :2] @ np.array([[theta[0], 0], theta[1:]]) for batch in batches
        ]
        cholesky_factors = [
            np.linalg.cholesky(np.eye(z.shape[1]) + z @ z.swapaxes(1, 2))
            for z in random_effects
        ]
        whitened = np.vstack(
            [
                np.linalg.solve(*pair).reshape(-1, 5)
                for pair in zip(cholesky_factors, batches)
            ]
        )
        estimates, (rss,), *_ = np.linalg.lstsq(whitened[:, :4], whitened[:, 4])
        deviance = len(whitened) * np.log(rss) + 2 * sum(
            np.linalg.slogdet(factor)[1].sum() for factor in cholesky_factors
        )
        unscaled_cov = np.linalg.inv(whitened[:, :4].T @ whitened[:, :4])
        return deviance, estimates, np.sqrt(rss / len(whitened) * np.diag(unscaled_cov))

    theta, step_size, rng = np.array([1, 0, 0.1]), 0.5, np.random.default_rng(0)
    while step_size > 1e-4:
        candidate_steps = step_size * np.vstack(
            [np.zeros(3), rng.normal(0, [1, 0.1, 0.1], (30, 3))]
        )
        best_step = min(
            candidate_steps, key=lambda step: profile_likelihood(theta + step)[0]
        )
        theta, step_size = theta + best_step, (
            step_size if best_step.any() else step_size * 0.7
        )
    return profile_likelihood(theta)[1:]


def assert_matches_reference_fit(result_df, rows, fitted_labels) -> None:
    actual = {(row.label, row.term): row for row in result_df.collect()}
    assert actual.keys() == {(row[0], term) for row in rows for term in TERMS}
    for label in {row[0] for row in rows}:
        label_rows, term_rows = [row for row in rows if row[0] == label], [
            actual[label, term] for term in TERMS
        ]
        assert {(row.n_subjects, row.n_periods) for row in term_rows} == {
            (len({row[1] for row in label_rows}), len(label_rows))
        }
        if label not in fitted_labels:
            assert {(row.estimate, row.std_error) for row in term_rows} == {
                (None, None)
            }, label
            continue
        for row, estimate, std_error in zip(term_rows, *reference_fit(label_rows)):
            assert row.estimate == pytest.approx(estimate, abs=0.002 * std_error), label
            assert row.std_error == pytest.approx(std_error, rel=0.002), label


def test_interior_and_boundary_fits_match_reference_and_non_estimable_fits_are_null(
    spark,
):
    estimable_rows = [
        *simulate_trajectories("usual"),
        *simulate_trajectories("parallel", (5, 0, 2)),
        *simulate_trajectories("all alike", (0, 0, 2)),
        *simulate_trajectories("fanning out", (0, 1, 2)),
        *simulate_trajectories("large values", level=1e7),
        *simulate_trajectories("twenty seen thrice", n_subjects=34),
    ]
    non_estimable_rows = [
        *simulate_trajectories("nineteen seen thrice", n_subjects=33),
        *simulate_trajectories("no noise", (5, 0.4, 0)),
        *simulate_trajectories("cases seen once", case_years=[2]),
        *(row for row in simulate_trajectories("no cases") if not row[2]),
        *((*row[:4], 7.1) for row in simulate_trajectories("constant")),
    ]
    rows = estimable_rows + non_estimable_rows
    assert_matches_reference_fit(
        fit_growth_models(table(spark, TRAJECTORY_SCHEMA, rows)),
        rows,
        {row[0] for row in estimable_rows},
    )
    assert fit_growth_models(table(spark, TRAJECTORY_SCHEMA, [])).collect() == []
