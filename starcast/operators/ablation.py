"""Feature ablation: train the GBT model on feature subsets to measure each block's contribution."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit

from starcast.cluster import map_concurrently, materialize, create_small_df
from starcast.functions.literals import double_array
from starcast.functions.scores import rmse
from starcast.operators.lookup import join_dimensions
from starcast.operators.trees import TreeTrainer, predict_trees, with_vector
from starcast.operators.vocabulary import Vocabulary
from starcast.schemas import INDICATOR_BLOCKS, NUMERIC_FEATURES, USER_FEATURES
from starcast.settings import TreeSettings

Variant = Callable[[DataFrame], DataFrame]


def _feature_slice_variant(start: int, length: int | Column) -> Variant:
    return lambda df: df.withColumn("features", F.slice("features", start + 1, length))


def _raw_indicator_variant(
    vocabulary: Vocabulary, businesses: DataFrame, numeric_variant: Variant
) -> Variant:
    """Build a variant with the numeric features followed by a 0/1 indicator per vocabulary entry.

    The indicators are computed once per business, as a sparse vector. They are mean-imputed for
    user-business pairs whose business has no profile.
    """
    index_exprs, width = [], 0
    for block in INDICATOR_BLOCKS:
        index_exprs.append(f"transform({block}, idx -> idx + {width})")
        width += vocabulary.widths[block]
    if not width:
        return numeric_variant
    encoded_df = vocabulary.encode(businesses, "business_id")
    active_indices = (
        expr(f"concat({', '.join(index_exprs)})").cast("array<string>").alias("ones")
    )
    index_terms = [str(index) for index in range(width)]
    vectorizer = CountVectorizerModel.from_vocabulary(index_terms, "ones", "indicators")
    indicators_df = materialize(
        vectorizer.transform(encoded_df.select("business_id", active_indices))
    )
    counts = dict(
        indicators_df.select(explode("ones")).groupBy("col").count().collect()
    )
    n_businesses = indicators_df.count()
    means = array_to_vector(
        double_array(counts.get(term, 0) / n_businesses for term in index_terms)
    )

    def assemble_features(features_df: DataFrame) -> DataFrame:
        df = join_dimensions(features_df, (indicators_df.drop("ones"), "business_id"))
        df = with_vector(numeric_variant(df)).withColumnRenamed("vector", "numeric")
        df = df.withColumn("indicators", coalesce("indicators", means))
        sizes = {"numeric": len(NUMERIC_FEATURES), "indicators": width}
        for name, size in sizes.items():
            df = VectorSizeHint(inputCol=name, size=size).transform(df)
        return VectorAssembler(inputCols=list(sizes), outputCol="vector").transform(df)

    return assemble_features


def ablate_feature_blocks(
    train_features: DataFrame,
    holdout_features: DataFrame,
    vocabulary: Vocabulary,
    businesses: DataFrame,
    settings: TreeSettings,
    get_full_model: Callable[[], GBTRegressionModel],
) -> DataFrame:
    """Return the holdout RMSE of five feature variants and its change from the full feature set.

    ``businesses`` has one row per business, with the text that ``vocabulary`` encodes.
    ``get_full_model`` returns the model trained on all features, which is usually already fitted.
    """
    train_df = materialize(train_features)
    holdout_df = materialize(holdout_features)
    numeric_variant = _feature_slice_variant(0, len(NUMERIC_FEATURES))
    variants = {
        "all": lambda df: df,
        "user_only": _feature_slice_variant(0, len(USER_FEATURES)),
        "business_only": _feature_slice_variant(len(USER_FEATURES), F.size("features")),
        "no_embedding": numeric_variant,
        "raw_indicators": _raw_indicator_variant(
            vocabulary, businesses, numeric_variant
        ),
    }
    n_rows = train_df.count()

    def evaluate(name: str) -> tuple:
        variant = variants[name]
        model = (
            get_full_model()
            if name == "all"
            else TreeTrainer(variant(train_df), n_rows).fit(settings)
        )
        predictions = predict_trees(variant(holdout_df), model)
        return (
            name,
            model.numFeatures,
            *predictions.agg(count("stars"), rmse(col("prediction"))).first(),
        )

    results = map_concurrently(train_features.sparkSession, evaluate, variants)
    report = create_small_df(
        train_features.sparkSession,
        results,
        "variant STRING, n_features INT, n BIGINT, rmse DOUBLE",
    )
    return report.withColumn("rmse_change", col("rmse") - lit(results[0][-1]))
