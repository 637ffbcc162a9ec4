"""Design matrices that store each categorical predictor as a single level code instead of one-hot indicators.

Compute and memory per row do not grow with the number of levels. Only per-predictor and pairwise sums do.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    get,
    lit,
    nullif,
    when,
)

from churnspan.functions.numeric import array_literal

_MAX_LINEAR_SEARCH_LEVELS = 64


def indicator(category: str, level: str) -> Column:
    return col(category).eqNullSafe(level).cast("double")


def level_code(category: str, levels: Sequence[str]) -> Column:
    """Return the 1-based index of a row's level in ascending ``levels``, or 0 for null and unlisted values."""
    level_array = array_literal(levels, "string")
    value = col(category)
    if len(levels) <= _MAX_LINEAR_SEARCH_LEVELS:
        return coalesce(array_position(level_array, value).cast("int"), lit(0))
    return aggregate(
        lit([1 << bit for bit in reversed(range(len(levels).bit_length()))]),
        lit(0),
        lambda pos, step: when(
            get(level_array, pos + step - 1) <= value, pos + step
        ).otherwise(pos),
        lambda pos: when(get(level_array, pos - 1) == value, pos).otherwise(0),
    )


@dataclass(frozen=True, eq=False)
class Design(Mapping[str, Column]):
    """Predictor columns by name: ``numeric`` first, then one indicator for each of a category's ascending ``levels``."""

    numeric: Mapping[str, Column]
    levels: Mapping[str, Sequence[str]]

    @classmethod
    def of(cls, predictors: Mapping[str, Column]) -> "Design":
        return predictors if isinstance(predictors, Design) else cls(predictors, {})

    def __iter__(self) -> Iterator[str]:
        yield from self.numeric
        yield from (
            f"{category}_{level}"
            for category, levels in self.levels.items()
            for level in levels
        )

    def __len__(self) -> int:
        return len(self.numeric) + sum(self.level_counts)

    def __getitem__(self, name: str) -> Column:
        for category, levels in self.levels.items():
            if (
                name.startswith(f"{category}_")
                and (level := name.removeprefix(f"{category}_")) in levels
            ):
                return indicator(category, level)
        return self.numeric[name]

    @property
    def level_counts(self) -> list[int]:
        return [len(levels) for levels in self.levels.values()]

    def coded_columns(self) -> list[Column]:
        """Return the numeric predictors followed by each category's level code."""
        return [
            *self.numeric.values(),
            *(level_code(*category) for category in self.levels.items()),
        ]

    def indicator_places(self) -> list[Column]:
        """Return the 0-based predictor index of each category's active indicator, or null if none is active."""
        offsets = np.cumsum([len(self.numeric), *self.level_counts]).tolist()
        codes = self.coded_columns()[len(self.numeric) :]
        return [
            nullif(code, lit(0)) + (offset - 1) for code, offset in zip(codes, offsets)
        ]

    def only(self, mask: Iterable[bool]) -> "Design":
        """Select the predictors for which ``mask`` is true."""
        flags = iter(mask)
        numeric = dict(compress(self.numeric.items(), flags))
        return Design(
            numeric,
            {
                category: list(compress(levels, flags))
                for category, levels in self.levels.items()
            },
        )

    def weighted_sum(
        self, weights: Sequence[float], centres: Sequence[float]
    ) -> Column:
        """Return the sum of ``weight * (value - centre)`` over all predictors."""
        n_numeric = len(self.numeric)
        weight_array = array_literal(weights, "double")
        terms = [
            (value - centre) * weight
            for value, centre, weight in zip(self.numeric.values(), centres, weights)
        ]
        terms += [
            coalesce(get(weight_array, index), lit(0.0))
            for index in self.indicator_places()
        ]
        return sum(terms, lit(-float(np.dot(weights[n_numeric:], centres[n_numeric:]))))


class CodedRows(NamedTuple):
    """A design matrix block with ``width`` columns: the intercept, centred numeric predictors and indicators.

    ``dense`` holds the intercept and numeric columns, transposed. ``places`` has one row per category, holding
    the column index of the active indicator, or ``width`` if none is active.
    """

    dense: np.ndarray
    places: np.ndarray
    width: int

    @classmethod
    def of(
        cls,
        columns: Sequence[np.ndarray],
        n_rows: int,
        centres: np.ndarray,
        level_counts: list[int],
    ) -> "CodedRows":
        """Build a block from the values of ``Design.coded_columns`` and a centre for each numeric predictor."""
        dense = np.array(
            [
                np.ones(n_rows),
                *(values - centre for values, centre in zip(columns, centres)),
            ]
        )
        *offsets, last_col = np.cumsum([len(centres), *level_counts]).tolist()
        codes = np.array(columns[len(centres) :], np.intp).reshape(len(offsets), n_rows)
        return cls(
            dense,
            np.where(
                codes > 0, codes + np.array(offsets, np.intp)[:, None], last_col + 1
            ),
            last_col + 1,
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        return vector[: len(self.dense)] @ self.dense + np.append(vector, 0.0).take(
            self.places
        ).sum(axis=0)

    def sums(
        self, weights: np.ndarray, groups: np.ndarray, n_groups: int
    ) -> np.ndarray:
        """Compute the weighted column sums for each group."""
        sums = np.zeros((n_groups, self.width + 1))
        for column, values in enumerate(self.dense):
            sums[:, column] = np.bincount(groups, weights * values, n_groups)
        for indices in self.places:
            np.add.at(sums.ravel(), groups * np.intp(self.width + 1) + indices, weights)
        return sums[:, :-1]

    def cross_products(self, weights: np.ndarray) -> np.ndarray:
        """Compute the weighted cross-product (Gram) matrix of the columns."""
        n_dense = len(self.dense)
        products = np.zeros((self.width, self.width))
        for indices in self.places:
            products += self.sums(weights, indices, self.width + 1)[:-1]
        products[:n_dense] = products[:, :n_dense].T
        products[:n_dense, :n_dense] = (self.dense * weights) @ self.dense.T
        return products


def shift_cross_products(products: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """Derive the cross products of the predictors minus ``shifts`` from the result of ``CodedRows.cross_products``."""
    correction = np.outer(shifts, products[0, 1:] - products[0, 0] * shifts / 2)
    return products[1:, 1:] - correction - correction.T
