"""Gradient-boosted regression trees on the design matrix, as Spark ML models."""

from __future__ import annotations

import json
import math
import time
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, unwrap_udt

from starcast.cluster import (
    map_concurrently,
    new_scratch_path,
    scratch_scope,
    create_small_df,
)
from starcast.operators.boosting import (
    NO_FOLD,
    BoostingResult,
    BinnedDataset,
    Node,
    TreeRequest,
)
from starcast.operators.forest import Forest
from starcast.operators.tree_blocks import MISSING_VALUE
from starcast.settings import TreeSettings

# Spark ML fits every tree after the first to the residuals scaled by this factor.
RESIDUAL_SCALE = 2.0

_SAVED_NODES_SCHEMA = (
    "treeID INT, nodeData STRUCT<id: INT, prediction: DOUBLE, impurity: DOUBLE, "
    "impurityStats: ARRAY<DOUBLE>, rawCount: BIGINT, gain: DOUBLE, leftChild: INT, "
    "rightChild: INT, "
    "split: STRUCT<featureIndex: INT, leftCategoriesOrThreshold: ARRAY<DOUBLE>, "
    "numCategories: INT>>"
)


def with_vector(design: DataFrame) -> DataFrame:
    """Add an ML ``vector`` column from ``features`` if absent, replacing non-finite values."""
    if "vector" in design.columns:
        return design
    finite_features = expr(
        f"transform(features, x -> IF(abs(x) < float('inf'), x, {MISSING_VALUE}D))"
    )
    return design.withColumn("vector", array_to_vector(finite_features))


def _labelled_vectors(design: DataFrame) -> DataFrame:
    return with_vector(design).selectExpr("vector", "double(float(stars)) AS label")


def _to_spark_ml_node(node_id: int, node: Node, scale: float) -> tuple:
    """Convert a node to Spark ML's saved format. Variance is NaN, as prediction doesn't use it."""
    prediction = scale * node.mean
    fields = (
        node_id,
        prediction,
        math.nan,
        [node.n_rows, node.n_rows * prediction, math.nan],
        node.n_rows,
    )
    if node.left < 0:
        return *fields, -1.0, -1, -1, (-1, [], -1)
    gain = scale**2 * node.gain / node.n_rows
    return *fields, gain, node.left, node.left + 1, (node.feature, [node.threshold], -1)


def _to_spark_ml_model(
    spark: SparkSession, request: TreeRequest, model: BoostingResult, width: int
) -> GBTRegressionModel:
    """Convert trees to a Spark ML model via its saved format, the only way to import them."""
    settings = request.settings
    step_size = settings.learning_rate / RESIDUAL_SCALE

    def build_metadata(class_name: str, **params) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{class_name}",
                "timestamp": int(1000 * time.time()),
                "sparkVersion": spark_version,
                "uid": class_name,
                "paramMap": params,
                "defaultParamMap": {"impurity": "variance"},
                "numFeatures": width,
                "numTrees": len(model.trees),
            }
        )

    spark_version = spark.version
    model_metadata = build_metadata(
        "GBTRegressionModel",
        featuresCol="vector",
        predictionCol="_estimate",
        maxIter=settings.trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf_rows,
        stepSize=step_size,
        subsamplingRate=float(settings.row_sample),
        featureSubsetStrategy=str(float(settings.column_sample)),
        seed=settings.seed,
    )
    tree_metadata = [
        (
            tree_id,
            build_metadata("DecisionTreeRegressionModel"),
            step_size if tree_id else 1.0,
        )
        for tree_id in range(len(model.trees))
    ]
    nodes = [
        (tree_id, _to_spark_ml_node(node_id, node, RESIDUAL_SCALE if tree_id else 1.0))
        for tree_id, tree in enumerate(model.trees)
        for node_id, node in enumerate(tree)
    ]
    with scratch_scope():
        model_path = new_scratch_path(spark, "trees")
        for subdir, file_format, rows, schema in (
            ("metadata", "text", [(model_metadata,)], "value STRING"),
            ("treesMetadata", "parquet", tree_metadata, "_1 INT, _2 STRING, _3 DOUBLE"),
            ("data", "parquet", nodes, _SAVED_NODES_SCHEMA),
        ):
            create_small_df(spark, rows, schema).coalesce(1).write.save(
                f"{model_path}/{subdir}", file_format
            )
        return GBTRegressionModel.read().session(spark).load(model_path)


def _validate_settings(settings: TreeSettings) -> None:
    fractions = (
        settings.row_sample,
        settings.column_sample,
        settings.learning_rate / RESIDUAL_SCALE,
    )
    counts = (
        settings.trees,
        settings.min_leaf_rows,
        settings.max_depth + 1,
        settings.max_bins - 1,
    )
    if min(counts) < 1 or not all(0 < fraction <= 1 for fraction in fractions):
        raise ValueError(f"no trees can be fitted with {settings}")


class TreeTrainer:
    """Fits trees on a design matrix of ``n_rows`` rows. Models in one call share data passes."""

    def __init__(self, design: DataFrame, n_rows: int):
        if "business_id" in design.columns:
            design = design.sortWithinPartitions("business_id")
        feature_exprs = ["size(features) AS width", "features AS numbers"]
        if "vector" in design.columns:
            design = design.withColumn("vector", unwrap_udt("vector"))
            feature_exprs = [
                "coalesce(vector.size, size(vector.values)) AS width",
                "vector.values AS numbers",
                "coalesce(vector.indices, sequence(0, size(vector.values) - 1)) AS places",
            ]
        fold_expr = "fold" if "fold" in design.columns else "0 AS fold"
        self._rows = design.selectExpr(
            "line_no", fold_expr, "float(stars) AS label", *feature_exprs
        )
        self._n_rows = n_rows

    def _boost(
        self, requests: Sequence[TreeRequest]
    ) -> Iterator[tuple[TreeRequest, BoostingResult, int]]:
        """Yield each request with its boosting result and feature count, in no particular order."""
        for request in requests:
            _validate_settings(request.settings)
        for max_bins in {request.settings.max_bins for request in requests}:
            request_group = [
                request for request in requests if request.settings.max_bins == max_bins
            ]
            folds = {request.held_out_fold for request in request_group}
            with closing(
                BinnedDataset(self._rows, self._n_rows, max_bins, folds)
            ) as dataset:
                for request, model in dataset.boost(request_group):
                    yield request, model, dataset.width

    def fit_all(self, requests: Sequence[TreeRequest]) -> list[GBTRegressionModel]:
        """Fit one model per request."""
        spark = self._rows.sparkSession
        fits = {fit[0]: fit for fit in self._boost(requests)}
        return map_concurrently(
            spark, lambda r: _to_spark_ml_model(spark, *fits[r]), requests
        )

    def fit(
        self, settings: TreeSettings, held_out_fold: int | None = None
    ) -> GBTRegressionModel:
        """Fit one model, excluding the rows in ``held_out_fold`` if it is given."""
        fold = NO_FOLD if held_out_fold is None else held_out_fold
        return self.fit_all([TreeRequest(settings, fold)])[0]

    def staged_fold_mse(
        self, requests: Sequence[TreeRequest]
    ) -> dict[TreeRequest, list[float]]:
        """Return each request's MSE on its held-out fold after each boosting iteration."""
        return {
            request: model.held_out_mse for request, model, _ in self._boost(requests)
        }


def fit_trees(
    design: DataFrame, settings: TreeSettings = TreeSettings()
) -> GBTRegressionModel:
    """Fit one model on all rows of a design matrix."""
    return TreeTrainer(design, design.count()).fit(settings)


@dataclass(frozen=True)
class FittedTrees:
    """Trained boosted models that have not been saved yet."""

    models: Sequence[GBTRegressionModel]

    def with_estimates(self, design: DataFrame) -> DataFrame:
        """Add ``tree_estimates``, an array of each model's unclipped prediction on ``features``."""
        prediction_cols = [f"_tree_{index}" for index in range(len(self.models))]
        scored_df = with_vector(design)
        for model, col_name in zip(self.models, prediction_cols):
            scored_df = model.transform(scored_df).withColumnRenamed(
                "_estimate", col_name
            )
        return scored_df.withColumn("tree_estimates", array(*prediction_cols)).drop(
            "vector", *prediction_cols
        )


def predict_trees(design: DataFrame, model: GBTRegressionModel | Forest) -> DataFrame:
    """Add one model's unclipped ``prediction``."""
    trees = model if isinstance(model, Forest) else FittedTrees([model])
    scored_df = trees.with_estimates(design)
    return scored_df.withColumn("prediction", col("tree_estimates")[0]).drop(
        "tree_estimates"
    )


def staged_rmse(design: DataFrame, model: GBTRegressionModel | Forest) -> list[float]:
    """Compute the RMSE after each tree in one pass over a non-empty labelled design matrix."""
    if isinstance(model, Forest):
        return list(map(math.sqrt, model.staged_mse(design)))
    return [
        math.sqrt(mse)
        for mse in model.evaluateEachIteration(_labelled_vectors(design), "squared")
    ]
