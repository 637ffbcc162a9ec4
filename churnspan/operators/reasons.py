"""Feature contributions to each customer's margin, as exact TreeSHAP values (Lundberg et al. 2020).

Features are the mart's columns, so all one-hot indicators of a category count as one feature. When a feature is
absent from a coalition, splits on it average both children, weighted by cover (the number of customers reaching each).

A leaf's contribution is a product with one factor per feature on its path. Its Shapley values are integrals of
low-degree polynomials, and depend on a customer only through which of those features satisfy the path's conditions.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from churnspan.operators import blocks
from churnspan.operators.boosting.ensemble import (
    SplitCondition,
    Tree,
    TreeModel,
    leaf_values,
    build_router,
    used_inputs,
)
from churnspan.schemas import (
    BIGINT,
    CATEGORICAL_PREDICTORS,
    DOUBLE,
    FEATURES,
    STRING,
    schema,
)

MODEL_INPUTS = ("age", *CATEGORICAL_PREDICTORS, *FEATURES)
_SHORT_NAMES = (
    "age",
    "gender",
    "channel",
    "velocity",
    "density",
    "volatility",
    "midnight",
    "cancel_return",
    "burnout",
)
EFFECT_COLUMNS = tuple(f"{name}_effect" for name in _SHORT_NAMES)
_REASONS_SCHEMA = schema(
    user_id=BIGINT,
    margin=DOUBLE,
    base_margin=DOUBLE,
    **dict.fromkeys(EFFECT_COLUMNS, DOUBLE),
    top_reason=STRING,
)
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _PathFactor:
    """The split decisions on one feature along a path, and the fraction of customers who follow them."""

    turns: tuple[tuple[SplitCondition, bool], ...] = ()
    share: float = 1.0


def explain_margins(mart: DataFrame, model: TreeModel) -> DataFrame:
    """Return each customer's ``margin``, the mean margin, per-feature SHAP values and the top contributing feature."""
    inputs = used_inputs([model])
    names, trees = list(inputs), model.trees
    input_df = mart.select("user_id", *blocks.alias_by_position(inputs.values()))

    def extract_features(table: pa.Table) -> dict[str, np.ndarray]:
        return dict(zip(names, blocks.table_to_matrix(table, len(names))))

    def count_rows_per_leaf(features: dict[str, np.ndarray]) -> blocks.Sums:
        route = build_router(features).leaves
        return {
            i: np.bincount(route(tree.splits), minlength=len(tree.values))
            for i, tree in enumerate(trees)
        }

    count_blocks = blocks.pack_partitions(
        input_df, lambda table: [count_rows_per_leaf(extract_features(table))]
    )
    covers = blocks.sum_blocks(
        count_blocks, lambda counts: counts, 8 * sum(len(tree.values) for tree in trees)
    )
    leaves = [
        leaf
        for i, cover in sorted(covers.items())
        for leaf in zip(trees[i].values, _get_leaf_path_factors(trees[i], cover))
    ]
    base_margin = float(
        sum(
            value * np.prod([factor.share for factor in path.values()])
            for value, path in leaves
        )
    )
    arrow_schema = to_arrow_schema(_REASONS_SCHEMA)

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks.coalesce_batches(batches):
            features = extract_features(table)
            margin = sum(leaf_values(trees, features), np.zeros(table.num_rows))
            effects = _compute_effects(leaves, features)
            top_reason = pa.array(MODEL_INPUTS).take(
                (effects >= effects.max(axis=0) - _TIE_TOLERANCE).argmax(axis=0)
            )
            columns = [
                table["user_id"].combine_chunks(),
                margin,
                np.full(table.num_rows, base_margin),
                *effects,
                top_reason,
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    return input_df.mapInArrow(explain_batches, _REASONS_SCHEMA)


def _get_leaf_path_factors(
    tree: Tree, leaf_covers: np.ndarray
) -> list[dict[int, _PathFactor]]:
    """Return each leaf's path factors, keyed by feature index."""
    covers, right_shares = leaf_covers.tolist(), []
    for leaf, _ in reversed(tree.splits):
        right_cover = covers.pop()
        covers[leaf] += right_cover
        right_shares.insert(0, right_cover / covers[leaf] if covers[leaf] else 0.5)

    paths: list[dict[int, _PathFactor]] = [{}]
    for (leaf, condition), share in zip(tree.splits, right_shares):
        feature_idx = next(
            i
            for i, name in enumerate(MODEL_INPUTS)
            if f"{condition[0]}_".startswith(f"{name}_")
        )
        factor = paths[leaf].get(feature_idx, _PathFactor())
        paths.append(
            paths[leaf]
            | {
                feature_idx: _PathFactor(
                    (*factor.turns, (condition, True)), factor.share * share
                )
            }
        )
        paths[leaf] |= {
            feature_idx: _PathFactor(
                (*factor.turns, (condition, False)), factor.share * (1 - share)
            )
        }
    return paths


def _compute_effects(
    leaves: list[tuple[float, dict[int, _PathFactor]]],
    features: Mapping[str, np.ndarray],
) -> np.ndarray:
    router = build_router(features)
    effects = np.zeros((len(MODEL_INPUTS), len(features["age"])))
    # Five-point Gauss-Legendre quadrature is exact for a product of up to nine linear factors.
    points, weights = np.polynomial.legendre.leggauss(5)
    for value, path in (leaf for leaf in leaves if leaf[1]):
        match_patterns = np.arange(1 << len(path))[:, None] >> np.arange(len(path)) & 1
        shares = np.array([factor.share for factor in path.values()])
        interpolated = (
            shares + (match_patterns - shares) * (points[:, None, None] + 1) / 2
        )
        pattern_ids = sum(
            router.taking(factor.turns).astype(np.intp) << bit
            for bit, factor in enumerate(path.values())
        )
        for bit, feature_idx in enumerate(path):
            integral = weights @ np.delete(interpolated, bit, axis=2).prod(axis=2) / 2
            effects[feature_idx] += (
                value * (match_patterns[:, bit] - shares[bit]) * integral
            ).take(pattern_ids)
    return effects
