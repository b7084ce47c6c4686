"""Feature engineering reports: profile features, encodings, embeddings and the design matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from starcast.operators import features, ordering
from starcast.operators.embedding import describe_components, fit_components
from starcast.operators.vocabulary import fit_vocabulary, threshold_coverage
from starcast.queries.workspace import DEFAULT_OPTIONS, Options, Workspace
from starcast.schemas import BUSINESS_FEATURES, NUMERIC_FEATURES, USER_FEATURES
from starcast.sources import parsing
from starcast.sources.lines import read_lines

COVERAGE_THRESHOLDS = (1, 10, 50, 100, 200, 500, 1000)


def user_features(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the eight numeric features per user that are used in training and scoring."""
    return features.user_features(
        Workspace(spark, sf_dir, options).users(), options.as_of
    )


def business_features(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the four numeric features per business."""
    return features.business_features(Workspace(spark, sf_dir, options).businesses())


def fallback_means(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the means used to impute features for users and businesses without a profile."""
    means = features.column_means(
        user_features(spark, sf_dir, options), USER_FEATURES
    ).union(
        features.column_means(
            business_features(spark, sf_dir, options), BUSINESS_FEATURES
        )
    )
    feature_index = array_position(lit(list(NUMERIC_FEATURES)), col("feature")) - 1
    return means.select(feature_index.cast("int").alias("feature_no"), "*")


def enrich_pairs(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Join numeric user and business features to holdout pairs, imputing means for unknown IDs."""
    workspace = Workspace(spark, sf_dir, options)
    businesses = features.FeatureTable.of(
        "business", features.business_features(workspace.businesses())
    )
    users = features.user_table(workspace.users(), options.as_of)
    return features.enrich_pairs(workspace.holdout().drop("stars"), users, businesses)


def business_vocabularies(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the indicator vocabulary: states, frequent cities and frequent category tokens."""
    profiles = Workspace(spark, sf_dir, options).businesses()
    return fit_vocabulary(profiles, options.settings.embedding).entries


def vocabulary_threshold_coverage(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the vocabulary size and business coverage at each count threshold."""
    return threshold_coverage(
        Workspace(spark, sf_dir, options).businesses(), COVERAGE_THRESHOLDS
    )


def _current_indicators(
    spark: SparkSession, sf_dir: str, options: Options
) -> tuple[DataFrame, dict[str, int]]:
    profiles = Workspace(spark, sf_dir, options).businesses()
    vocabulary = fit_vocabulary(profiles, options.settings.embedding)
    latest_profiles = ordering.get_latest_rows(profiles, "business_id")
    return vocabulary.encode(latest_profiles, "business_id"), vocabulary.widths


def location_one_hot(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each business's one-hot state and city indices; a rare city has a null index."""
    indicators, widths = _current_indicators(spark, sf_dir, options)
    return indicators.selectExpr(
        "business_id",
        f"{widths['state']} AS state_width",
        "get(state, 0) AS state_idx",
        f"{widths['city']} AS city_width",
        "get(city, 0) AS city_idx",
    )


def category_multi_hot(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the non-zero indices of each business's multi-hot category encoding."""
    indicators, widths = _current_indicators(spark, sf_dir, options)
    return indicators.selectExpr(
        "business_id", f"{widths['category']} AS width", "n_tokens", "category AS ones"
    )


def indicator_components(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the principal components of each indicator block and their explained variance."""
    profiles = Workspace(spark, sf_dir, options).businesses()
    vocabulary = fit_vocabulary(profiles, options.settings.embedding)
    components = fit_components(
        profiles, vocabulary, options.settings.embedding.components
    )
    return describe_components(spark, components)


def embed_new_businesses(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Embed delivered businesses with the saved projection, without waiting for retraining."""
    workspace = Workspace(spark, sf_dir, options)
    store = workspace.saved_store()
    lines = read_lines(spark, workspace.locate("business_lines"))
    delivered = parsing.accepted(
        parsing.parse_businesses(lines, workspace.layout.json_keys)
    )
    embedded = store.projection().embed(
        ordering.get_latest_rows(delivered, "business_id")
    )
    existing_ids = store.businesses.read().selectExpr("business_id", "false AS is_new")
    return existing_ids.join(embedded, "business_id", "right").fillna({"is_new": True})


def design_matrix(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each rating's label, 42 single-precision features and named numeric feature columns."""
    workspace = Workspace(spark, sf_dir, options)
    return features.build_design_matrix(
        workspace.ratings(), *workspace.feature_tables()
    ).selectExpr(
        "line_no",
        "float(stars) AS label",
        *(f"float({name}) AS {name}" for name in NUMERIC_FEATURES),
        "features",
    )


def assign_folds(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Assign ratings to the shuffled, equal-sized folds shared by the tree and factor models."""
    ratings = Workspace(spark, sf_dir, options).ratings()
    return ordering.assign_folds(
        ratings, options.settings.members, options.settings.seed
    )
