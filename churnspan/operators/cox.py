"""Ridge Cox regression with Efron's method for ties (Cox 1972; Efron 1977), fitted by Newton's method.

A Newton step takes two passes over the customers. The first sums hazards per day of tenure, which gives the
likelihood and its gradient. The second sums cross products with weights from the first, which gives the
information matrix. Models for multiple groups or penalties are fitted in the same passes.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp

from churnspan.operators import blocks
from churnspan.operators.curves import distinct_tenures
from churnspan.operators.design import CodedRows, Design, shift_cross_products
from churnspan.operators.moments import (
    Moments,
    predictor_moments,
    require_no_missing_values,
)
from churnspan.schemas import CHURNED, TENURE

PENALTY = 0.1
_TOLERANCE = 1e-9
_DIRECT_TERMS = 64


class ConvergenceError(RuntimeError):
    """Raised when Newton's method fails to converge."""


@dataclass(frozen=True)
class CoxModel:
    """A fitted Cox model. Arrays are aligned with ``predictors``, which excludes constant predictors."""

    group: Any
    penalty: float
    predictors: Design
    means: np.ndarray
    deviations: np.ndarray
    standardised_coef: np.ndarray
    standardised_se: np.ndarray
    n_rows: int
    n_events: int
    penalised_log_likelihood: float
    null_log_likelihood: float

    @property
    def coef(self) -> np.ndarray:
        return self.standardised_coef / self.deviations

    @property
    def se(self) -> np.ndarray:
        return self.standardised_se / self.deviations

    @property
    def log_likelihood(self) -> float:
        squared_norm = self.standardised_coef @ self.standardised_coef
        return (
            self.penalised_log_likelihood
            + self.n_rows * self.penalty / 2 * squared_norm
        )

    @property
    def aic(self) -> float:
        return 2 * len(self.predictors) - 2 * self.penalised_log_likelihood

    def log_hazard(self) -> Column:
        """Return each customer's log hazard relative to the average customer."""
        return self.predictors.weighted_sum(self.coef.tolist(), self.means.tolist())

    def score(self, customers: DataFrame) -> DataFrame:
        return customers.withColumn("relative_hazard", exp(self.log_hazard()))


def fit_cox(
    customers: DataFrame, predictors: Mapping[str, Column], penalty: float = PENALTY
) -> CoxModel:
    """Maximise the partial log-likelihood minus ``n_rows * penalty / 2 * sum(standardised_coef**2)``."""
    [model] = fit_cox_models(customers, predictors, [penalty])
    return model


def fit_cox_models(
    customers: DataFrame,
    predictors: Mapping[str, Column],
    penalties: Sequence[float] = (PENALTY,),
    by: str | None = None,
    min_events: int = 1,
    max_steps: int = 100,
) -> list[CoxModel]:
    """Fit one model per penalty for each ``by`` group with at least ``min_events`` churn events."""
    design = Design.of(predictors)
    moments_by_group = predictor_moments(customers, design, by)
    groups = {
        group: moments
        for group, moments in moments_by_group.items()
        if moments.n_events >= min_events
    }
    if not groups:
        if by is None:
            raise ValueError("A Cox model cannot be fitted when nobody churned")
        return []
    for moments in groups.values():
        require_no_missing_values(predictors, moments)
    solvers = [
        [_NewtonSolver(moments, penalty) for penalty in penalties]
        for moments in groups.values()
    ]
    days = distinct_tenures(customers)
    n_shards = blocks.choose_shard_count(
        customers.sparkSession, sum(moments.n_rows for moments in groups.values())
    )
    block_rdd = _pack_blocks(customers, design, by, groups, days, n_shards).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        _run_until_converged(solvers, block_rdd, len(days), max_steps)
    finally:
        block_rdd.unpersist()
    return [
        solver.model(group, design)
        for group, group_solvers in zip(groups, solvers)
        for solver in group_solvers
    ]


class _Weights(NamedTuple):
    """Cross-product weights: each row's hazard times the ``by_cell`` entry for its (day, outcome) cell."""

    coef: np.ndarray
    by_cell: np.ndarray


class _NewtonSolver:
    """Newton solver for one model's standardised coefficients. Input sums are on the ``CodedRows`` scale."""

    def __init__(self, moments: Moments, penalty: float):
        self.moments = moments
        self.penalty = penalty
        self.ridge = moments.n_rows * penalty
        self.varying = np.flatnonzero(moments.deviations)
        self.shifts, self.scales = (
            moments.shifts[self.varying],
            moments.deviations[self.varying],
        )
        self.coef = self.step = np.zeros(len(self.varying))
        self.objective = -np.inf
        self.null_objective = self.churner_sums = self.gradient = self.mean_products = (
            self.covariance
        ) = None

    @property
    def is_done(self) -> bool:
        return self.covariance is not None

    def unscaled(self, coef: np.ndarray) -> np.ndarray:
        """Convert standardised coefficients to the vector that maps ``CodedRows`` to log hazards."""
        vector = np.zeros(1 + len(self.moments.means))
        vector[1 + self.varying] = coef / self.scales
        vector[0] = -vector[1 + self.varying] @ self.shifts
        return vector

    def try_step(self, day_sums: np.ndarray) -> _Weights | None:
        """Try the pending step and return the cross-product weights if it is accepted.

        If the objective decreases or is not finite, halve the step and return None.
        ``day_sums[day, churned]`` holds the sum of hazards and the hazard-weighted sum of each predictor.
        """
        with np.errstate(all="ignore"):
            hazards = day_sums[..., :1]
            day_sums = np.dstack(
                [
                    hazards,
                    (day_sums[..., 1 + self.varying] - hazards * self.shifts)
                    / self.scales,
                ]
            )
        if self.churner_sums is None:
            self.churner_sums = day_sums[:, 1]
        coef = self.coef + self.step
        has_events = self.churner_sums[:, 0] > 0
        ties = self.churner_sums[has_events, 0]
        at_risk = np.cumsum(day_sums.sum(axis=1)[::-1], axis=0)[::-1][has_events]
        event_sums = day_sums[has_events, 1]
        with np.errstate(all="ignore"):
            logs, inverses, inverse_squares = efron_sums(
                ties, event_sums[:, 0] / at_risk[:, 0]
            )
            observed = self.churner_sums[:, 1:].sum(axis=0)
            objective = (
                observed @ coef
                - (ties * np.log(at_risk[:, 0]) + logs).sum()
                - self.ridge / 2 * coef @ coef
            )
        if not (
            np.isfinite(objective)
            and objective >= self.objective - 1e-12 * (1 + abs(objective))
        ):
            self.step = self.step / 2
            return None
        if self.null_objective is None:
            self.null_objective = objective
        self.coef, self.objective = coef, objective

        # The predictor means of a day's k-th risk set lie on the line from the churners' means through the
        # full risk set's means: event_means + delta / (1 - k * hazard_share / ties).
        event_means = event_sums[:, 1:] / event_sums[:, :1]
        delta = at_risk[:, 1:] / at_risk[:, :1] - event_means
        self.gradient = (
            observed - ties @ event_means - inverses @ delta - self.ridge * coef
        )
        cross = (event_means.T * inverses) @ delta
        self.mean_products = (
            (event_means.T * ties) @ event_means
            + cross
            + cross.T
            + (delta.T * inverse_squares) @ delta
        )
        by_cell = np.zeros((len(has_events), 2))
        by_cell[has_events] = (inverses / at_risk[:, 0])[:, None]
        by_cell = np.cumsum(by_cell, axis=0)
        by_cell[has_events, 1] -= (inverses - ties) / event_sums[:, 0]
        return _Weights(self.unscaled(coef), by_cell.ravel())

    def plan_step(self, cross_products: np.ndarray) -> None:
        indices = np.append(0, 1 + self.varying)
        standardised = (
            shift_cross_products(cross_products[np.ix_(indices, indices)], self.shifts)
            / self.scales
        )
        information = (
            standardised / self.scales[:, None]
            - self.mean_products
            + self.ridge * np.eye(len(self.coef))
        )
        try:
            covariance = np.linalg.inv(information)
        except np.linalg.LinAlgError as error:
            raise ConvergenceError(
                "The predictors are collinear; use a positive penalty"
            ) from error
        self.step = covariance @ self.gradient
        if np.all(np.abs(self.step) < _TOLERANCE):
            self.coef, self.covariance = self.coef + self.step, covariance

    def model(self, group: Any, design: Design) -> CoxModel:
        varying = self.moments.deviations > 0
        return CoxModel(
            group=group,
            penalty=self.penalty,
            predictors=design.only(varying),
            means=self.moments.means[varying],
            deviations=self.moments.deviations[varying],
            standardised_coef=self.coef,
            standardised_se=np.sqrt(np.diag(self.covariance)),
            n_rows=self.moments.n_rows,
            n_events=self.moments.n_events,
            penalised_log_likelihood=float(self.objective),
            null_log_likelihood=float(self.null_objective),
        )


def efron_sums(
    ties: np.ndarray, hazard_share: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum ln(f), 1/f and 1/f**2 over 0 <= k < ``ties``, where f = 1 - k * hazard_share / ties.

    Ties per day grow with the customer count, so only the smallest few f are summed directly. The remainder
    is computed from differences of the log-gamma function and its derivatives, using their asymptotic series.
    """
    scale = ties / hazard_share
    offsets = np.arange(1, _DIRECT_TERMS + 1)
    mask = offsets <= ties[:, None]
    direct_terms = ((scale - ties)[:, None] + offsets) / scale[:, None]
    n_tail = np.maximum(ties - _DIRECT_TERMS, 0)
    high = scale + 1
    low = high - n_tail
    log_ratio = np.log1p(n_tail / low)

    def inv_diff(power: int) -> np.ndarray:
        return -np.expm1(-power * log_ratio) / low**power

    logs = (
        (low - 0.5) * log_ratio
        + n_tail * (np.log1p(1 / scale) - 1)
        - inv_diff(1) / 12
        + inv_diff(3) / 360
        - inv_diff(5) / 1260
    )
    inverses = scale * (
        log_ratio
        + inv_diff(1) / 2
        + inv_diff(2) / 12
        - inv_diff(4) / 120
        + inv_diff(6) / 252
    )
    inverse_squares = scale * (
        scale
        * (
            inv_diff(1)
            + inv_diff(2) / 2
            + inv_diff(3) / 6
            - inv_diff(5) / 30
            + inv_diff(7) / 42
        )
    )
    return (
        logs + np.sum(np.log(direct_terms), axis=1, where=mask),
        inverses + np.sum(1 / direct_terms, axis=1, where=mask),
        inverse_squares + np.sum(1 / direct_terms**2, axis=1, where=mask),
    )


def _pack_blocks(
    customers: DataFrame,
    design: Design,
    by: str | None,
    groups: Mapping[Any, Moments],
    days: np.ndarray,
    n_shards: int,
) -> RDD:
    """Pack rows into single-group blocks: group index, each row's (day, outcome) cell, ``CodedRows.of`` arguments."""
    columns = blocks.alias_by_position(design.coded_columns())
    level_counts = design.level_counts
    n_columns = len(columns)
    group_keys = list(groups)
    centres = [moments.centres for moments in groups.values()]

    def to_blocks(table: pa.Table) -> Iterator[tuple]:
        values = blocks.table_to_matrix(table, n_columns)
        cells = (
            2 * np.searchsorted(days, table[TENURE].to_numpy())
            + table[CHURNED].to_numpy()
        ).astype(np.int32)
        group_indices = np.zeros(table.num_rows, int)
        if by:
            group_indices = (
                pc.index_in(table[by], pa.array(group_keys, table[by].type))
                .fill_null(-1)
                .to_numpy()
            )
        for group_idx in np.unique(group_indices[group_indices >= 0]).tolist():
            row_indices = np.flatnonzero(group_indices == group_idx)
            encoded = [_downcast(column) for column in values[:, row_indices]]
            yield group_idx, cells[row_indices], (
                encoded,
                len(row_indices),
                centres[group_idx],
                level_counts,
            )

    return blocks.pack_partitions(
        customers.select(TENURE, CHURNED, *([by] if by else []), *columns).coalesce(
            n_shards
        ),
        to_blocks,
    )


def _downcast(column: np.ndarray) -> np.ndarray:
    """Downcast category codes and small integers to uint8 when lossless, reducing the data read per pass."""
    as_uint8 = np.clip(column, 0, 255).astype(np.uint8)
    return as_uint8 if np.array_equal(as_uint8, column) else column


def _run_until_converged(
    solvers: list[list[_NewtonSolver]], block_rdd: RDD, n_days: int, max_steps: int
) -> None:
    for _ in range(max_steps):
        active = [
            [solver for solver in group if not solver.is_done] for group in solvers
        ]
        day_sums = _day_sums(
            block_rdd,
            [[s.unscaled(s.coef + s.step) for s in group] for group in active],
            n_days,
        )
        step_results = [
            [
                (solver, solver.try_step(day_sums[group_idx, solver_idx]))
                for solver_idx, solver in enumerate(group)
            ]
            for group_idx, group in enumerate(active)
        ]
        accepted = [
            [(solver, weights) for solver, weights in group if weights]
            for group in step_results
        ]
        products = _cross_products(
            block_rdd, [[weights for _, weights in group] for group in accepted]
        )
        for (group_idx, solver_idx), cross_products in products.items():
            accepted[group_idx][solver_idx][0].plan_step(cross_products)
        if all(solver.is_done for group in solvers for solver in group):
            return
    raise ConvergenceError(f"The Cox fit did not converge in {max_steps} steps")


def _day_sums(
    block_rdd: RDD, coefs: list[list[np.ndarray]], n_days: int
) -> blocks.Sums:
    def aggregate_block(block: tuple) -> blocks.Sums:
        group_idx, cells, row_args = block
        rows = CodedRows.of(*row_args)
        with np.errstate(all="ignore"):
            return {
                (group_idx, solver_idx): rows.sums(
                    np.exp(rows.times(coef)), cells, 2 * n_days
                ).reshape(n_days, 2, -1)
                for solver_idx, coef in enumerate(coefs[group_idx])
            }

    return blocks.sum_blocks(
        block_rdd,
        aggregate_block,
        sum(2 * n_days * coef.nbytes for group in coefs for coef in group),
    )


def _cross_products(block_rdd: RDD, weights: list[list[_Weights]]) -> blocks.Sums:
    def aggregate_block(block: tuple) -> blocks.Sums:
        group_idx, cells, row_args = block
        rows = CodedRows.of(*row_args)
        return {
            (group_idx, solver_idx): rows.cross_products(
                np.exp(rows.times(coef)) * by_cell.take(cells)
            )
            for solver_idx, (coef, by_cell) in enumerate(weights[group_idx])
        }

    return blocks.sum_blocks(
        block_rdd,
        aggregate_block,
        sum(len(coef) * coef.nbytes for group in weights for coef, _ in group),
    )
