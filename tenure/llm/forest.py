"""A random forest trained with MLlib and evaluated as a column expression.

Unlike a model's `transform`, an expression can score array elements in place. This avoids
exploding a document's findings into rows and shuffling to regroup them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    lit,
    sequence,
    transform,
    when,
    xxhash64,
)

from tenure.sources.scratch import cached, new_scratch_path, scratch_scope

_NODE_TYPE = (
    "struct<feature int, threshold double, left int, right int, probability double>"
)


@dataclass(frozen=True)
class RandomForest:
    """A forest whose trees are node lists with the root first. A leaf is its own left and right child."""

    trees: list[list[dict]]
    depth: int

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability for `features`, an array of doubles, averaged over the trees."""
        trees = from_json(lit(json.dumps(self.trees)), f"array<array<{_NODE_TYPE}>>")

        def find_leaf(tree: Column, values: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                return tree[
                    when(values[node.feature] <= node.threshold, node.left).otherwise(
                        node.right
                    )
                ]

            return aggregate(sequence(lit(1), lit(self.depth)), tree[0], descend)

        def average_probabilities(values: Column) -> Column:
            total = aggregate(
                trees,
                lit(0.0),
                lambda acc, tree: acc + find_leaf(tree, values).probability,
            )
            return total / len(self.trees)

        # Wrap the features in an array so they are evaluated once instead of once per node.
        return transform(array(features), average_probabilities)[0]


def fit_forest(
    df: DataFrame, num_trees: int, max_depth: int, sample_rows: int
) -> RandomForest:
    """Train on at most `sample_rows` distinct rows of `features` (array of doubles) and `label` (boolean).

    With no training rows, the forest predicts probability 0 for every input.
    """
    sample_hash = xxhash64("features", "label")
    sample = (
        df.select("features", "label")
        .dropna()
        .distinct()
        .orderBy(sample_hash)
        .limit(sample_rows)
    )
    sample = sample.select(
        array_to_vector("features").alias("features"), col("label").cast("double")
    )
    with cached(sample):
        if sample.isEmpty():
            return RandomForest(
                [
                    [
                        {
                            "feature": 0,
                            "threshold": 0.0,
                            "left": 0,
                            "right": 0,
                            "probability": 0.0,
                        }
                    ]
                ],
                1,
            )
        model = RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, seed=0
        ).fit(sample)
    spark = df.sparkSession
    with scratch_scope(spark):
        model.save(model_path := new_scratch_path(spark, "forest"))
        node_rows = (
            spark.read.parquet(f"{model_path}/data")
            .select("treeID", "nodeData.*")
            .collect()
        )
    node_rows.sort(key=lambda node: node.id)
    return RandomForest(
        [
            [_parse_node(node) for node in node_rows if node.treeID == tree_id]
            for tree_id in range(num_trees)
        ],
        max_depth,
    )


def _parse_node(node: Row) -> dict:
    is_leaf = node.leftChild < 0
    return {
        "feature": 0 if is_leaf else node.split.featureIndex,
        "threshold": 0.0 if is_leaf else node.split.leftCategoriesOrThreshold[0],
        "left": node.id if is_leaf else node.leftChild,
        "right": node.id if is_leaf else node.rightChild,
        "probability": (
            1 - node.impurityStats[0] / sum(node.impurityStats)
            if any(node.impurityStats)
            else 0.0
        ),
    }
