"""Linear growth model with a random intercept and slope per subject, fitted by maximum likelihood.

This is the Laird and Ware model (Biometrics 38:963), with separate mean lines for controls and cases. A subject's
least-squares line and residual sum of squares are sufficient statistics, and subjects with equivalent observation
times (a *schedule*) contribute only through the moments of their lines. Two aggregations therefore reduce any number
of subjects to one row per schedule. The date range bounds the number of schedules, and no iteration rescans the data.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    regr_slope,
    regr_sxy,
    regr_syy,
    var_pop,
    when,
    zeroifnull,
)

TERMS = ("intercept", "years", "case", "case_years")
MIN_SUBJECTS_WITH_THREE_PERIODS = 20

# A residual sum of squares below this fraction of the within-subject total sum of squares is rounding error.
_ROUNDING_TOLERANCE = 1e-13
_MAX_ITERATIONS = 200
_START_SCALES = (1.0, 0.1, 10.0)


class _ProfileFit(NamedTuple):
    """The best fit for a fixed random-effects covariance, with the deviance ``gradient`` w.r.t. its square root."""

    deviance: float
    gradient: np.ndarray
    estimates: np.ndarray
    std_errors: np.ndarray


def compute_schedule_moments(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``empi``, ``case`` (0 or 1), integer ``years`` and ``value`` rows by key and schedule for ``fit``."""
    years = col("years").cast("double")
    subject_stats = df.groupBy(*keys, "empi", "case").agg(
        count("*").alias("n"),
        F.sum(years).alias("years"),
        F.sum(years * years).alias("years_squared"),
        avg("value").alias("level"),
        zeroifnull(regr_slope("value", years)).alias("slope"),
        regr_syy("value", years).alias("variation"),
        regr_sxy("value", years).alias("covariation"),
    )
    residual_ss = when(
        col("n") > 2, col("variation") - col("slope") * col("covariation")
    ).otherwise(0.0)
    return subject_stats.groupBy(*keys, "case", "n", "years", "years_squared").agg(
        count("*").alias("n_subjects"),
        avg("level").alias("level"),
        avg("slope").alias("slope"),
        var_pop("level").alias("level_variance"),
        covar_pop("level", "slope").alias("covariance"),
        var_pop("slope").alias("slope_variance"),
        F.sum("variation").alias("variation"),
        F.sum(residual_ss).alias("scatter"),
    )


def fit(schedules: Sequence[Row]) -> list[tuple[float, float]] | None:
    """Return the estimate and generalised least-squares standard error for each of the ``TERMS``.

    Returns None if too few subjects have at least three rows, if cases or controls lack two distinct observation
    times, or if every subject's values lie exactly on a line, in which case the likelihood has no maximum.
    """
    if (
        sum(row.n_subjects for row in schedules if row.n >= 3)
        < MIN_SUBJECTS_WITH_THREE_PERIODS
    ):
        return None
    likelihood = _ProfileLikelihood(schedules)
    if not likelihood.has_maximum():
        return None
    candidate_fits = (
        _minimize_deviance(likelihood, scale * likelihood.guess())
        for scale in _START_SCALES
    )
    best_fit = min(candidate_fits, key=lambda profile: profile.deviance)
    return list(zip(best_fit.estimates.tolist(), best_fit.std_errors.tolist()))


class _ProfileLikelihood:
    """Likelihood of two orthonormal projections per subject, with covariance ``sigma^2 * (I + basis G basis')``.

    The fixed effects and residual variance ``sigma^2`` are profiled out. The random-effects covariance ``G`` is
    parameterized by its square root, so it may be singular.
    """

    def __init__(self, schedules: Sequence[Row]):
        columns = {
            name: np.array([row[name] for row in schedules])
            for name in schedules[0].__fields__
        }
        n = columns["n"]
        self._counts = columns["n_subjects"]
        self._cases = columns["case"]
        self._times = columns["years"] / n
        scales = np.sqrt(
            np.column_stack(
                [n, np.maximum(columns["years_squared"] - n * self._times**2, 0)]
            )
        )
        self._has_slope = scales[:, 1] > 0

        self._basis = scales[:, :, None] * (
            np.eye(2) + self._times[:, None, None] * np.eye(2, k=1)
        )
        self._design = np.concatenate(
            [self._basis, self._cases[:, None, None] * self._basis], axis=2
        )
        self._means = scales * np.column_stack([columns["level"], columns["slope"]])
        moments = [
            columns[name]
            for name in ("level_variance", "covariance", "covariance", "slope_variance")
        ]
        self._spread = (
            np.column_stack(moments).reshape(-1, 2, 2)
            * scales[:, :, None]
            * scales[:, None, :]
        )
        self._n_rows, self._spare_rows = self._counts @ n, self._counts @ np.maximum(
            n - 2, 0
        )
        self._scatter = columns["scatter"].sum()
        self._rounding = _ROUNDING_TOLERANCE * (
            columns["variation"].sum()
            + _ROUNDING_TOLERANCE * self._counts @ self._means[:, 0] ** 2
        )

    def has_maximum(self) -> bool:
        group_masks = (self._cases == case for case in (0, 1))
        is_identifiable = all(
            self._has_slope[mask].any() or len(set(self._times[mask])) > 1
            for mask in group_masks
        )
        return (
            is_identifiable
            and np.isfinite(self._spread).all()
            and self._scatter > self._rounding
        )

    def guess(self) -> np.ndarray:
        """Return an initial covariance root that attributes all between-subject variation to the random effects."""
        scales = np.einsum("sii->si", self._basis)
        weights = self._counts @ scales**2
        deviations = self._means - scales * (
            self._counts @ (scales * self._means) / weights
        )
        variances = (
            self._counts
            @ (deviations**2 + np.einsum("sii->si", self._spread))
            / weights
        )
        return np.diag(
            np.sqrt(variances * self._spare_rows / self._scatter + 1 / weights)
        )

    def at(self, covariance_root: np.ndarray) -> _ProfileFit:
        loadings = self._basis @ covariance_root
        covariances = np.eye(2) + loadings @ loadings.swapaxes(1, 2)
        precisions = np.linalg.inv(covariances)
        weighted_design = self._counts[:, None, None] * precisions @ self._design
        unscaled_covariance = np.linalg.inv(
            np.einsum("sia,sib->ab", self._design, weighted_design)
        )
        estimates = unscaled_covariance @ np.einsum(
            "sia,si->a", weighted_design, self._means
        )

        residuals = self._means - self._design @ estimates
        weighted_moments = precisions @ (
            self._spread + residuals[:, :, None] * residuals[:, None, :]
        )
        residual_variance = (
            self._scatter + self._counts @ np.einsum("sii->s", weighted_moments)
        ) / self._n_rows
        deviance = self._counts @ np.linalg.slogdet(covariances)[
            1
        ] + self._n_rows * np.log(residual_variance)
        covariance_gradients = self._counts[:, None, None] * (
            precisions - weighted_moments @ precisions / residual_variance
        )
        gradient = 2 * np.einsum(
            "sia,sij,sjb->ab", self._basis, covariance_gradients, loadings
        )
        return _ProfileFit(
            deviance,
            gradient,
            estimates,
            np.sqrt(residual_variance * np.diag(unscaled_covariance)),
        )


def _minimize_deviance(
    likelihood: _ProfileLikelihood, initial_root: np.ndarray
) -> _ProfileFit:
    """Run damped Newton steps in units of ``initial_root``, taking absolute eigenvalues for negative curvature."""

    def evaluate(params: np.ndarray) -> tuple[_ProfileFit, np.ndarray]:
        profile = likelihood.at(initial_root @ params.reshape(2, 2))
        return profile, (initial_root.T @ profile.gradient).ravel()

    params, damping = np.eye(2).ravel(), 1.0
    best_fit, gradient = evaluate(params)
    for _ in range(_MAX_ITERATIONS):
        hessian = np.array(
            [
                (evaluate(params + step)[1] - gradient) / 1e-6
                for step in 1e-6 * np.eye(4)
            ]
        )
        eigenvalues, eigenvectors = np.linalg.eigh((hessian + hessian.T) / 2)
        step = eigenvectors @ (
            eigenvectors.T @ gradient / (np.abs(eigenvalues) + damping)
        )
        if step @ gradient < 1e-12:
            break
        trial_fit, trial_gradient = evaluate(params - step)
        if trial_fit.deviance <= best_fit.deviance:
            params, best_fit, gradient, damping = (
                params - step,
                trial_fit,
                trial_gradient,
                damping / 4,
            )
        else:
            damping = max(8 * damping, 1e-3 * np.abs(eigenvalues).max())
    return best_fit
