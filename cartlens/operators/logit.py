"""Ridge logistic regression on categorical factors, fitted from aggregated counts.

With categorical factors, trials and successes per combination of levels are sufficient
statistics. Spark aggregates the rows to those counts, then sums the gradient and the sparse
Hessian over them in each Newton iteration. Only the Newton step, which scales with the size of
the model, is solved on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions import kernels
from cartlens.functions.measures import coalesce_zero
from cartlens.functions.rows import explode_records
from cartlens.sources.files import ScratchDir

INTERCEPT = "intercept"

# Caps the coefficient count, since they are collected and broadcast. Hash higher-cardinality factors into buckets.
MAX_TERMS = 1_000_000

_MATRIX_ENTRY_SCHEMA = "row long, column long, value double"
_MAX_NEWTON_STEPS = 200
_MAX_SOLVER_STEPS = 2_000


def _term_name(factor: str) -> Column:
    """Build a term name that is unique across factors and distinguishes null from any string value."""
    return F.concat_ws("=", F.lit(factor), F.col(factor).cast("string"))


def _conjugate_gradient(
    matvec: Callable, diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = rhs``, using ``diagonal`` as a Jacobi preconditioner."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / diagonal
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(_MAX_SOLVER_STEPS):
        if sq_norm <= 1e-26 * initial_sq_norm:
            break
        product = matvec(direction)
        step_size = sq_norm / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        sq_norm, prev_sq_norm = residual @ (residual / diagonal), sq_norm
        direction = residual / diagonal + sq_norm / prev_sq_norm * direction
    return solution


class _NewtonSolver:
    """Driver-side Newton solver for ``levels`` with ``key``, ``factor``, ``trials`` and ``successes``.

    Adding a constant to a factor's coefficients and subtracting it from the intercept changes no
    prediction, so only the penalty makes the model identifiable: at the optimum each factor sums to 0.
    With billions of trials the penalty would be lost to rounding error. Each factor's most frequent
    level is therefore fixed at 0 as the reference, the penalty applies to deviations from the
    factor's mean, and the coefficients are centred after the fit.
    """

    def __init__(self, levels: pa.Table, penalty: float) -> None:
        self.keys, self._factors, trials, successes = (
            column.to_numpy() for column in levels.sort_by("key").columns
        )
        self._sizes, self._penalties = np.bincount(self._factors), penalty * (
            self._factors > 0
        )
        self._is_free = np.ones(len(trials), bool)
        self._is_free[
            [
                np.argmax(trials * (self._factors == factor))
                for factor in range(1, len(self._sizes))
            ]
        ] = False
        self.coefficients = (self._factors == 0) * np.log(
            successes.max() / (trials.max() - successes.max())
        )

    def _means(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._factors, values) / self._sizes

    def _pull(self, values: np.ndarray) -> np.ndarray:
        return self._penalties * (values - self._means(values)[self._factors])

    def step(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> bool:
        """Apply one Newton update from the aggregated derivatives and return whether the fit has converged."""

        def sum_by_row(mask: np.ndarray) -> np.ndarray:
            return np.bincount(rows[mask], values[mask], len(self.keys))

        gradient = (
            sum_by_row(columns == kernels.GRADIENT) + self._pull(self.coefficients)
        ) * self._is_free
        diagonal = sum_by_row(rows == columns)
        is_off_diag = (rows != columns) & (columns != kernels.GRADIENT)
        indices = np.array([rows[is_off_diag], columns[is_off_diag]])
        off_diag = values[is_off_diag]

        def multiply_hessian(vector: np.ndarray) -> np.ndarray:
            off_diag_product = np.bincount(
                indices.ravel(), (off_diag * vector[indices[::-1]]).ravel(), len(vector)
            )
            return (
                diagonal * vector + off_diag_product + self._pull(vector)
            ) * self._is_free

        step = _conjugate_gradient(
            multiply_hessian, diagonal + self._penalties, gradient
        )
        # Damp large steps, because the quadratic approximation only holds for small changes in log odds.
        step_norm = max(np.abs(step).max(), 1.0)
        self.coefficients = (
            self.coefficients - step * (1 + np.log(step_norm)) / step_norm
        )
        return np.abs(gradient / (diagonal + self._penalties)).max() < 1e-7

    def centred(self) -> np.ndarray:
        """Return the coefficients with each factor's mean absorbed into the intercept."""
        means = self._means(self.coefficients)
        return np.where(
            self._factors == 0, means.sum(), self.coefficients - means[self._factors]
        )


def _fit(counts: DataFrame, levels: pa.Table, penalty: float) -> pa.Table:
    solver = _NewtonSolver(levels, penalty)
    for _ in range(_MAX_NEWTON_STEPS):
        model = counts.sparkSession.sparkContext.broadcast(
            (solver.keys, solver.coefficients)
        )
        partial_sums = counts.mapInArrow(
            partial(kernels.logit_derivatives, model=model), _MATRIX_ENTRY_SCHEMA
        )
        derivatives = (
            partial_sums.groupBy("row", "column").agg(F.sum("value")).toArrow()
        )
        model.unpersist()
        if solver.step(*(column.to_numpy() for column in derivatives.columns)):
            return pa.table({"key": solver.keys, "coefficient": solver.centred()})
    raise ArithmeticError(
        f"the logistic fit did not converge in {_MAX_NEWTON_STEPS} steps"
    )


def fit_logit(
    df: DataFrame, factors: Sequence[str], scratch: ScratchDir, penalty: float = 1.0
) -> DataFrame:
    """Fit the log odds of ``successes`` out of ``trials`` as a sum of one coefficient per factor.

    Minimizes the negative log likelihood plus ``penalty``/2 times the squared coefficients,
    excluding the intercept. Returns ``dimension``, ``value``, ``trials``, ``successes`` and
    ``coefficient`` for the intercept and every level, including null. The result is empty unless
    there are both successes and failures, and it reads from data staged in ``scratch``.
    """
    aggs = [F.sum(name).alias(name) for name in ("trials", "successes")]
    keys = {name: F.xxhash64(_term_name(name)) for name in (INTERCEPT, *factors)}
    counts = scratch.stage(df.groupBy(*factors).agg(*aggs).filter(F.col("trials") > 0))
    counts = counts.withColumn(INTERCEPT, F.lit(None))
    level_rows = explode_records(
        {
            "key": key,
            "factor": factor_index,
            "dimension": name,
            "value": F.col(name).cast("string"),
        }
        for factor_index, (name, key) in enumerate(keys.items())
    )
    levels = (
        counts.select("trials", "successes", level_rows)
        .groupBy("key", "factor", "dimension", "value")
        .agg(*aggs)
    )

    local_levels = levels.drop("dimension", "value").limit(MAX_TERMS + 1).toArrow()
    if local_levels.num_rows > MAX_TERMS:
        raise ValueError(
            f"a model holds at most {MAX_TERMS} values of all its factors together"
        )
    trials, successes = (
        local_levels[name].to_numpy().max(initial=0) for name in ("trials", "successes")
    )
    if successes in (0, trials):
        return (
            levels.withColumn("coefficient", F.lit(0.0))
            .drop("key", "factor")
            .filter(F.lit(False))
        )
    fitted = _fit(
        counts.select(F.array(*keys.values()).alias("terms"), "trials", "successes"),
        local_levels,
        penalty,
    )
    return levels.join(df.sparkSession.createDataFrame(fitted), "key").drop(
        "key", "factor"
    )


def with_score(df: DataFrame, model: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Add ``score``, the probability of success predicted by a stored model.

    Unseen levels contribute 0 to the log odds, so an empty model scores every row 0.5.
    """
    intercept = model.filter(F.col("dimension") == INTERCEPT).first()
    scored = df.withColumn(
        "log_odds", F.lit(intercept.coefficient if intercept else 0.0)
    )
    coefficients = model.select(
        F.concat_ws("=", "dimension", "value").alias("term"), "coefficient"
    )
    for name in factors:
        scored = (
            scored.withColumn("term", _term_name(name))
            .join(coefficients, "term", "left")
            .withColumn("log_odds", F.col("log_odds") + coalesce_zero("coefficient"))
            .drop("term", "coefficient")
        )
    return scored.select(
        *df.columns, (1 / (1 + F.exp(-F.col("log_odds")))).alias("score")
    )
