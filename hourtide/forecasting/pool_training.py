"""Distributed training of a single gradient-boosted tree model, saved in MLlib's format."""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from hourtide.functions.java import java_instance
from hourtide.session import get_shared_dir

JAVA_SOURCE = Path(__file__).with_name("PoolBooster.java")
NODE_FIELDS = """
    treeID int, id int, impurityStats array<double>, rawCount long, gain double, leftChild int, rightChild int,
    featureIndex int, leftCategoriesOrThreshold array<double>
"""


@dataclass(frozen=True)
class PoolTrainer:
    """Trains the same trees as ``GBTRegressor`` with these hyperparameters, up to floating-point summation error."""

    n_trees: int
    max_depth: int
    learning_rate: float
    min_leaf_rows: int
    seed: int

    def __post_init__(self) -> None:
        if min(self.n_trees, self.min_leaf_rows) < 1 or not (
            0 <= self.max_depth <= 30 and 0 < self.learning_rate <= 1
        ):
            raise ValueError(f"Tree settings out of range: {self}")

    def train(self, df: DataFrame, path: str, max_tasks: int | None = None) -> None:
        """Train on ``features``, ``label`` and positive ``weight``, and save a ``GBTRegressionModel`` to ``path``.

        Each tree level runs as one job with a task per partition, capped at ``max_tasks``. The cap does not
        affect the resulting trees.
        """
        spark = df.sparkSession
        get_shared_dir(spark)
        n_rows, total_weight = df.agg(count("*"), F.sum("weight")).collect()[0]
        if not n_rows:
            raise ValueError("A pooled model needs at least one training row")
        booster = java_instance(spark, JAVA_SOURCE)
        train_rdd = df.select("features", "label", "weight")._jdf.javaRDD()
        n_features = booster.chooseBins(train_rdd, n_rows, total_weight, self.seed)
        hyperparams = (
            self.n_trees,
            self.max_depth,
            float(self.learning_rate),
            self.min_leaf_rows,
        )
        nodes = booster.boost(
            train_rdd, max_tasks or train_rdd.getNumPartitions(), *hyperparams
        )
        schema = spark._jvm.org.apache.spark.sql.types.StructType.fromDDL(NODE_FIELDS)
        self._save(
            DataFrame(spark._jsparkSession.createDataFrame(nodes, schema), spark),
            n_features,
            path,
        )

    def _save(self, nodes: DataFrame, n_features: int, path: str) -> None:
        spark = nodes.sparkSession
        tree_params = {
            "maxDepth": self.max_depth,
            "minInstancesPerNode": self.min_leaf_rows,
            "seed": self.seed,
        }
        model_params = {
            **tree_params,
            "maxIter": self.n_trees,
            "stepSize": float(self.learning_rate),
            "weightCol": "weight",
        }

        def build_metadata(class_name: str, params: dict, **sizes: int) -> str:
            identifiers = {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
            }
            provenance = {
                "timestamp": int(time.time() * 1000),
                "sparkVersion": spark.version,
            }
            param_maps = {
                "paramMap": params,
                "defaultParamMap": {"impurity": "variance"},
            }
            return json.dumps({**identifiers, **provenance, **param_maps, **sizes})

        weight, label_sum, sum_of_squares = (
            col("impurityStats")[index] for index in range(3)
        )
        node = struct(
            "id",
            (label_sum / weight).alias("prediction"),
            ((sum_of_squares - label_sum * label_sum / weight) / weight).alias(
                "impurity"
            ),
            *("impurityStats", "rawCount", "gain", "leftChild", "rightChild"),
            struct(
                "featureIndex",
                "leftCategoriesOrThreshold",
                lit(-1).alias("numCategories"),
            ).alias("split"),
        )
        nodes.select("treeID", node.alias("nodeData")).coalesce(1).write.parquet(
            f"{path}/data"
        )
        spark.range(self.n_trees, numPartitions=1).select(
            col("id").cast("int").alias("treeID"),
            lit(build_metadata("DecisionTreeRegressionModel", tree_params)).alias(
                "metadata"
            ),
            when(col("id") == 0, 1.0).otherwise(self.learning_rate).alias("weights"),
        ).write.parquet(f"{path}/treesMetadata")
        metadata = build_metadata(
            "GBTRegressionModel",
            model_params,
            numFeatures=n_features,
            numTrees=self.n_trees,
        )
        spark.range(1, numPartitions=1).select(lit(metadata)).write.text(
            f"{path}/metadata"
        )
