"""The tree ensemble model: node table serialisation and scoring."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, exp
from pyspark.sql.types import ArrayType, MapType

from churnspan.operators.boosting.routing import LeafRouter
from churnspan.operators.encoding import MartEncoding, predictor_column
from churnspan.schemas import DOUBLE, MODEL_NODES, STRING, schema
from churnspan.sources.tables import collect_bounded, create_small_df

# The model is sent to every task, so its size is checked on load.
MAX_NODES = 2_000_000

_ENCODING_SCHEMA = schema(
    velocity_median=DOUBLE, levels=MapType(STRING, ArrayType(STRING))
)

# (feature, threshold, missing_left). Values at or above the threshold go right; missing values go left if flagged.
SplitCondition = tuple[str, float, bool]


@dataclass(frozen=True)
class Tree:
    """A decision tree, stored as splits in ``LeafRouter`` format and leaf values."""

    splits: list[tuple[int, SplitCondition]]
    values: list[float]

    @classmethod
    def from_nodes(cls, nodes: Mapping[int, dict]) -> "Tree":
        splits, leaf_node_ids = [], [1]
        for node_id, node in sorted(nodes.items()):
            if not node["is_leaf"]:
                leaf = leaf_node_ids.index(node_id)
                splits.append(
                    (leaf, (node["feature"], node["threshold"], node["missing_left"]))
                )
                leaf_node_ids[leaf] = 2 * node_id
                leaf_node_ids.append(2 * node_id + 1)
        return cls(splits, [nodes[node_id]["leaf_value"] for node_id in leaf_node_ids])

    def in_node_order(self) -> "Tree":
        """Return an equivalent tree with its splits in node order, as if reloaded from the node table."""
        return Tree.from_nodes(
            {node[0]: dict(zip(MODEL_NODES.names[1:], node)) for node in self.nodes()}
        )

    def nodes(self) -> Iterator[tuple]:
        """Yield node table rows without ``tree_no``. Node k has left child 2k and right child 2k + 1."""
        leaf_node_ids = [1]
        for leaf, condition in self.splits:
            node_id = leaf_node_ids[leaf]
            yield node_id, False, *condition, 0.0
            leaf_node_ids[leaf] = 2 * node_id
            leaf_node_ids.append(2 * node_id + 1)
        for node_id, value in zip(leaf_node_ids, self.values):
            yield node_id, True, "", 0.0, False, value


def build_router(inputs: Mapping[str, np.ndarray]) -> LeafRouter:
    """Build a router from feature arrays keyed by name. Missing values are represented as NaN."""

    def goes_right(condition: SplitCondition) -> np.ndarray:
        feature, threshold, missing_left = condition
        return (
            inputs[feature] >= threshold
            if missing_left
            else ~(inputs[feature] < threshold)
        )

    return LeafRouter(len(next(iter(inputs.values()))), goes_right)


def leaf_values(
    trees: Sequence[Tree], inputs: Mapping[str, np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield one array per tree with each row's leaf value."""
    router = build_router(inputs)
    return (np.take(tree.values, router.leaves(tree.splits)) for tree in trees)


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble and its feature encoding. A customer's margin (log hazard) is the sum of their leaf values."""

    trees: list[Tree]
    encoding: MartEncoding

    @classmethod
    def from_nodes(cls, nodes: DataFrame, encoding: MartEncoding) -> "TreeModel":
        nodes_by_tree = {}
        for node in collect_bounded(
            nodes.select(*MODEL_NODES.names), MAX_NODES, "tree nodes"
        ).to_pylist():
            nodes_by_tree.setdefault(node["tree_no"], {})[node["node_no"]] = node
        return cls(
            [
                Tree.from_nodes(nodes_by_tree[tree_id])
                for tree_id in sorted(nodes_by_tree)
            ],
            encoding,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        encoding = MartEncoding(
            **spark.read.schema(_ENCODING_SCHEMA)
            .parquet(f"{path}/encoding")
            .first()
            .asDict()
        )
        return cls.from_nodes(
            spark.read.schema(MODEL_NODES).parquet(f"{path}/nodes"), encoding
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.nodes(spark).coalesce(1).write.parquet(f"{path}/nodes", "overwrite")
        encoding = create_small_df(
            spark, [asdict(self.encoding).values()], _ENCODING_SCHEMA
        )
        encoding.write.parquet(f"{path}/encoding", "overwrite")

    def nodes(self, spark: SparkSession) -> DataFrame:
        rows = [
            (tree_id, *node)
            for tree_id, tree in enumerate(self.trees)
            for node in sorted(tree.nodes())
        ]
        return create_small_df(spark, rows, MODEL_NODES)

    def score(self, mart: DataFrame) -> DataFrame:
        """Add the ``margin`` and ``risk`` (relative hazard) columns."""
        return mart.withColumn("margin", predict_margins([self])[0]).withColumn(
            "risk", exp("margin")
        )


def used_inputs(models: Sequence[TreeModel]) -> dict[str, Column]:
    """Return the features used by models that share an encoding. Age is always included to avoid an empty result."""
    split_features = {
        feature
        for model in models
        for tree in model.trees
        for _, (feature, _, _) in tree.splits
    }
    return {
        name: predictor_column(name, models[0].encoding.velocity_median)
        for name in sorted({"age", *split_features})
    }


def predict_margins(models: Sequence[TreeModel]) -> Column:
    """Return an array column with each model's margin for a mart row. The models must share an encoding.

    Trees are evaluated on Arrow batches because Spark cannot compile CASE expressions for a thousand splits
    into a single efficient method.
    """
    inputs = used_inputs(models)
    feature_names = list(inputs)
    ensembles = [model.trees for model in models]

    @arrow_udf(ArrayType(DOUBLE))
    def tree_margins(*columns: pa.Array) -> pa.Array:
        features = {
            name: column.to_numpy(zero_copy_only=False)
            for name, column in zip(feature_names, columns)
        }
        margins = np.column_stack(
            [
                sum(leaf_values(trees, features), np.zeros(len(columns[0])))
                for trees in ensembles
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(0, margins.size + 1, len(ensembles)), margins.ravel()
        )

    return tree_margins(*inputs.values())
