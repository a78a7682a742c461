"""Binary decision tree classifiers on plain numeric columns, trained with Spark ML."""

import json
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from gaugeway.functions.numbers import is_finite
from gaugeway.storage import join_path, read_text, write_text

# Declare both classes explicitly in case the training data contains only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}


class Node(NamedTuple):
    """A tree node. The root is 1; node n routes ``feature <= threshold`` to 2n and the rest to 2n + 1."""

    node_id: int
    feature: str | None
    threshold: float | None
    prediction: int | None


def with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the features into the vector column ``_vector``."""
    return df.withColumn(
        "_vector", array_to_vector(F.array(*features).cast("array<double>"))
    )


@dataclass(frozen=True)
class Tree:
    """A fitted decision tree. With no training examples, it is a single leaf that predicts 0."""

    features: Sequence[str]
    model: DecisionTreeClassificationModel | None

    @classmethod
    def fit(
        cls,
        examples_df: DataFrame,
        features: Sequence[str],
        depth: int,
        bins: int,
        categories: Mapping[str, int] | None = None,
    ) -> "Tree":
        """Fit a tree to a 0/1 ``label`` using Gini impurity, on rows whose features are all finite.

        ``categories`` maps indexed nominal features to their cardinality. These always use subset
        splits, and ``bins`` is increased if needed. Spark rejects a cardinality greater than the
        number of examples, so index only the categories present in the training data.
        """
        examples_df = examples_df.filter(
            reduce(operator.and_, map(is_finite, map(F.col, features)))
        )
        if examples_df.isEmpty():
            return cls(features, None)
        label = (
            F.col("label")
            .cast("double")
            .alias("label", metadata=_BINARY_LABEL_METADATA)
        )
        train_df = with_feature_vector(examples_df, features).select(label, "_vector")
        if categories:
            max_cardinality = max(categories.values())
            if examples_df.limit(max_cardinality).count() < max_cardinality:
                raise ValueError(
                    f"a feature has {max_cardinality} categories, more than there are examples"
                )
            bins = max(bins, max_cardinality)
            category_sizes = {
                features.index(name): size
                for name, size in categories.items()
                if size > 1
            }
            train_df = train_df.withMetadata(
                "_vector", _vector_metadata(len(features), category_sizes)
            )
        classifier = DecisionTreeClassifier(
            featuresCol="_vector", impurity="gini", maxDepth=depth, maxBins=bins, seed=0
        )
        return cls(features, classifier.fit(train_df))

    def save(self, spark: SparkSession, path: str) -> None:
        if self.model is not None:
            self.model.write().overwrite().save(join_path(path, "model"))
        metadata = {"features": list(self.features), "fitted": self.model is not None}
        write_text(spark, join_path(path, "tree.json"), json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tree":
        metadata = json.loads(read_text(spark, join_path(path, "tree.json")))
        model = None
        if metadata["fitted"]:
            model = DecisionTreeClassificationModel.load(join_path(path, "model"))
        return cls(metadata["features"], model)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a 0/1 ``prediction`` column to a batch or streaming DataFrame."""
        if self.model is None:
            return df.withColumn("prediction", F.lit(0))
        scored_df = self._apply(df, "predictionCol")
        return scored_df.select(
            *df.columns, F.col("_result").cast("int").alias("prediction")
        )

    def with_leaf(self, df: DataFrame) -> DataFrame:
        """Add ``leaf_id``, the node ID of the leaf that each row reaches."""
        if self.model is None:
            return df.withColumn("leaf_id", F.lit(1))
        leaf_ids = [str(node.node_id) for node in self.nodes() if node.feature is None]
        leaf_id = F.expr(f"array({', '.join(leaf_ids)})[int(_result)]")
        return self._apply(df, "leafCol").select(*df.columns, leaf_id.alias("leaf_id"))

    def nodes(self) -> list[Node]:
        """Return the nodes in preorder, parsed from the model's ``toDebugString``."""
        if self.model is None:
            return [Node(1, None, None, 0)]
        nodes, stack = [], [1]
        for line in self.model.toDebugString.splitlines():
            match line.replace("(", " ").replace(")", " ").split():
                case ["If", "feature", feature_index, "<=", threshold]:
                    node_id = stack.pop()
                    nodes.append(
                        Node(
                            node_id,
                            self.features[int(feature_index)],
                            float(threshold),
                            None,
                        )
                    )
                    stack += [2 * node_id + 1, 2 * node_id]
                case ["If", "feature", _, "in", *_]:
                    raise ValueError(
                        "a tree that splits categories has no thresholds to list"
                    )
                case ["Predict:", label]:
                    nodes.append(Node(stack.pop(), None, None, int(float(label))))
        return nodes

    def node_table(self, spark: SparkSession) -> DataFrame:
        """Return the `nodes` as a DataFrame."""
        schema = "node_id int, feature string, threshold double, prediction int"
        nodes_json = json.dumps([node._asdict() for node in self.nodes()])
        nodes = F.from_json(F.lit(nodes_json), ArrayType(StructType.fromDDL(schema)))
        return spark.range(0, 1, numPartitions=1).select(F.inline(nodes))

    def _apply(self, df: DataFrame, output_param: str) -> DataFrame:
        """Apply the model, computing only the requested output as ``_result``."""
        output_params = (
            "predictionCol",
            "rawPredictionCol",
            "probabilityCol",
            "leafCol",
        )
        param_map = {
            self.model.getParam(name): "_result" if name == output_param else ""
            for name in output_params
        }
        return self.model.transform(with_feature_vector(df, self.features), param_map)


def path_to_leaf(leaf_id_col: str) -> Column:
    """Return the node IDs on the path from the root to a leaf."""
    shifts_expr = f"sequence(length(bin({leaf_id_col})) - 1, 0)"
    return F.expr(f"transform({shifts_expr}, up -> shiftright({leaf_id_col}, up))")


def ancestor_at_depth(leaf_id_col: str, depth: str) -> Column:
    """Return a leaf's ancestor at ``depth``, or the leaf itself if it is shallower."""
    return F.expr(
        f"shiftright({leaf_id_col}, greatest(length(bin({leaf_id_col})) - 1 - {depth}, 0))"
    )


def error_aggregates() -> dict[str, Column]:
    """Return aggregates comparing ``prediction`` with ``label``. The ratio is null for empty input."""
    error_count = F.count_if(F.col("label") != F.col("prediction"))
    return {
        "predictions": F.count("*"),
        "wrong_predictions": error_count,
        "error_ratio": F.try_divide(error_count, F.count("*")),
    }


def _vector_metadata(num_features: int, category_sizes: Mapping[int, int]) -> dict:
    """Build Spark ML vector metadata declaring the index and cardinality of each categorical feature."""
    nominal_attrs = [
        {"idx": index, "num_vals": size} for index, size in category_sizes.items()
    ]
    return {
        "ml_attr": {
            "num_attrs": num_features,
            "attrs": {"nominal": nominal_attrs} if nominal_attrs else {},
        }
    }
