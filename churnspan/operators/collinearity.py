"""Multicollinearity diagnostics, computed for all predictors from one distributed cross-product matrix."""

import math
from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from churnspan.operators import blocks
from churnspan.operators.design import CodedRows, Design, shift_cross_products
from churnspan.operators.moments import (
    Moments,
    predictor_moments,
    require_no_missing_values,
)
from churnspan.schemas import DOUBLE, INT, STRING, schema
from churnspan.sources.tables import create_small_df

# A VIF above this indicates perfect collinearity and is only finite because of rounding error.
MAX_VIF = 1e9
_ROUNDING_TOLERANCE = 1e-13


def variance_inflation(df: DataFrame, predictors: Mapping[str, Column]) -> DataFrame:
    """Compute and rank each predictor's variance inflation factor (VIF); null if perfectly collinear.

    ``vif`` regresses a predictor on the others without an intercept, ``centred_vif`` with one.
    """
    design = Design.of(predictors)
    centred = uncentred = np.zeros((len(design), len(design)))
    if moments := predictor_moments(df, design).get(None):
        require_no_missing_values(design, moments)
        totals = _sum_rows(
            df,
            design,
            moments,
            lambda block: {"products": block.cross_products(block.dense[0])},
        )
        centred = shift_cross_products(totals["products"], moments.shifts)
        uncentred = centred + moments.n_rows * np.outer(moments.means, moments.means)
    ranked = sorted(
        zip(predictors, _compute_vif(uncentred), _compute_vif(centred)),
        key=lambda row: (-math.inf if row[1] is None else -round(row[1], 6), row[0]),
    )
    output_schema = schema(feature=STRING, vif=DOUBLE, centred_vif=DOUBLE, vif_rank=INT)
    return create_small_df(
        df.sparkSession,
        [(*row, rank) for rank, row in enumerate(ranked, 1)],
        output_schema,
    )


def pairwise_correlations(df: DataFrame, predictors: Mapping[str, Column]) -> DataFrame:
    """Compute the Pearson correlation of each predictor pair, using the rows where neither is missing."""
    design = Design.of(predictors)
    names = np.array(list(design), object)
    idx_a, idx_b = np.argsort(names)[np.array(np.triu_indices(len(names), 1))]
    counts = np.zeros(len(idx_a))
    correlations = np.full(len(idx_a), np.nan)
    if moments := predictor_moments(df, design).get(None):
        totals = _sum_rows(df, design, moments, _pairwise_complete_sums)
        # An indicator shares the constant column's non-null mask and equals its own square.
        mask_idx = np.where(
            np.arange(len(names)) < moments.n_numeric, np.arange(len(names)) + 1, 0
        )
        all_squares = np.column_stack(
            [totals["squares"], totals["sums"][:, moments.n_numeric + 1 :]]
        )
        pair_idx = mask_idx[[idx_b, idx_a]], np.array([idx_a, idx_b]) + 1
        sums = totals["sums"][pair_idx]
        squares = all_squares[pair_idx]
        counts = totals["counts"][mask_idx[idx_a], mask_idx[idx_b]]
        centred_ss = squares - sums**2 / np.maximum(counts, 1)
        covariances = totals["products"][idx_a + 1, idx_b + 1] - sums.prod(
            axis=0
        ) / np.maximum(counts, 1)
        valid = (centred_ss > 100 * _ROUNDING_TOLERANCE * squares).all(axis=0)
        correlations[valid] = np.clip(
            covariances[valid] / np.sqrt(centred_ss[:, valid]).prod(axis=0), -1, 1
        )
    features = pa.array(names, pa.string())
    pairs = {
        "feature_a": features.take(idx_a),
        "feature_b": features.take(idx_b),
        "n_rows": counts.astype(np.int64),
    }
    pairs["correlation"] = pa.array(correlations, mask=np.isnan(correlations))
    return df.sparkSession.createDataFrame(pa.table(pairs))


def _sum_rows(
    df: DataFrame,
    design: Design,
    moments: Moments,
    aggregate_block: Callable[[CodedRows], blocks.Sums],
) -> blocks.Sums:
    columns = blocks.alias_by_position(design.coded_columns())
    centres = moments.centres
    level_counts = design.level_counts
    encoded_df = df.select(columns).coalesce(
        blocks.choose_shard_count(df.sparkSession, moments.n_rows)
    )
    return blocks.sum_blocks(
        blocks.pack_partitions(
            encoded_df, lambda table: [blocks.table_to_matrix(table, table.num_columns)]
        ),
        lambda values: aggregate_block(
            CodedRows.of(values, values.shape[1], centres, level_counts)
        ),
        8 * (len(design) + 1) ** 2,
    )


def _pairwise_complete_sums(block: CodedRows) -> blocks.Sums:
    """Return cross products, plus counts, sums and sums of squares over each dense column's non-null rows."""
    not_null = (~np.isnan(block.dense)).astype(float)
    block = block._replace(dense=np.nan_to_num(block.dense))
    group_ids = np.zeros(not_null.shape[1], np.intp)
    return {
        "products": block.cross_products(not_null[0]),
        "counts": not_null @ not_null.T,
        "sums": np.concatenate([block.sums(mask, group_ids, 1) for mask in not_null]),
        "squares": not_null @ (block.dense**2).T,
    }


def _compute_vif(cross_products: np.ndarray) -> list[float | None]:
    """Return the diagonal of the scaled matrix's inverse, using eigendecomposition to handle singular matrices."""
    vifs = np.full(len(cross_products), np.inf)
    nonzero = np.flatnonzero(np.diag(cross_products) > 0)
    scale = np.sqrt(np.diag(cross_products)[nonzero])
    eigvals, eigvecs = np.linalg.eigh(
        cross_products[np.ix_(nonzero, nonzero)] / np.outer(scale, scale)
    )
    near_zero = eigvals < _ROUNDING_TOLERANCE
    is_collinear = (eigvecs[:, near_zero] ** 2).sum(axis=1) > _ROUNDING_TOLERANCE
    vifs[nonzero] = np.where(
        is_collinear, np.inf, eigvecs[:, ~near_zero] ** 2 @ (1 / eigvals[~near_zero])
    )
    return [max(float(vif), 1.0) if vif <= MAX_VIF else None for vif in vifs]
