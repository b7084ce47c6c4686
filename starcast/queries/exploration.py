"""Data quality and exploratory reports on the inputs, for use before training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.cluster import materialize
from starcast.operators import audit, exploration, graph, recommendation
from starcast.operators.features import business_features, user_features
from starcast.operators.ordering import append_rows
from starcast.queries.workspace import DEFAULT_OPTIONS, Options, Workspace
from starcast.schemas import NUMERIC_FEATURES, PAIR_KEY
from starcast.sources import parsing
from starcast.sources.inputs import read_pairs
from starcast.sources.lines import read_lines


def input_column_profile(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Profile each training input column: nulls, empty strings, distinct values and range."""
    workspace = Workspace(spark, sf_dir, options)
    return audit.column_profile(
        {
            "ratings": workspace.ratings(),
            "user_profiles": workspace.users(),
            "business_profiles": workspace.businesses(),
        }
    )


def repeated_key_audit(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find duplicate profile IDs and rating keys, which overwrite features or leak across folds."""
    workspace = Workspace(spark, sf_dir, options)
    return (
        audit.find_duplicate_keys("ratings", workspace.ratings(), PAIR_KEY)
        .union(
            audit.find_duplicate_keys("user_profiles", workspace.users(), ["user_id"])
        )
        .union(
            audit.find_duplicate_keys(
                "business_profiles", workspace.businesses(), ["business_id"]
            )
        )
    )


def cold_start_coverage(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Count the holdout pairs that hit each cold-start fallback or leak from the training data."""
    workspace = Workspace(spark, sf_dir, options)
    return audit.cold_start_coverage(
        workspace.holdout(),
        workspace.ratings(),
        workspace.users(),
        workspace.businesses(),
    )


def profile_rating_gap(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Compare published averages with observed ratings to detect stale profiles and leakage."""
    workspace = Workspace(spark, sf_dir, options)
    return audit.profile_rating_gap(
        workspace.ratings(),
        workspace.holdout(),
        workspace.users(),
        workspace.businesses(),
    )


def _rated_feature_values(
    spark: SparkSession, sf_dir: str, options: Options
) -> DataFrame:
    workspace = Workspace(spark, sf_dir, options)
    features_by_key = {
        "user_id": user_features(workspace.users(), options.as_of),
        "business_id": business_features(workspace.businesses()),
    }
    return exploration.rated_feature_values(workspace.ratings(), features_by_key)


def feature_label_correlation(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return each numeric feature's correlation with the star rating, without mean imputation."""
    return exploration.label_correlations(
        materialize(_rated_feature_values(spark, sf_dir, options)), NUMERIC_FEATURES
    )


def approx_feature_quantiles(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate each numeric feature's percentiles over the training rows to expose long tails."""
    return exploration.feature_percentiles(
        _rated_feature_values(spark, sf_dir, options), NUMERIC_FEATURES
    )


def feature_drift(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Measure feature drift between training rows and scoring pairs with updated user profiles."""
    workspace = Workspace(spark, sf_dir, options)
    users = workspace.users()
    businesses = business_features(workspace.businesses())
    lines = read_lines(spark, workspace.locate("user_lines"))
    delivered = parsing.accepted(parsing.parse_users(lines, workspace.layout.json_keys))

    def get_feature_values(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
        features_by_key = {
            "user_id": user_features(profiles, options.as_of),
            "business_id": businesses,
        }
        return exploration.pair_feature_values(pairs, features_by_key)

    scoring_values = get_feature_values(
        read_pairs(spark, workspace.locate("pair_lines")), append_rows(users, delivered)
    )
    return exploration.feature_drift(
        get_feature_values(workspace.ratings(), users), scoring_values, NUMERIC_FEATURES
    )


def star_distribution_by_segment(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the distribution of star ratings by state, city and category."""
    workspace = Workspace(spark, sf_dir, options)
    return exploration.star_distribution(workspace.ratings(), workspace.businesses())


def rating_activity_histogram(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Bucket users and businesses by rating count to show the rating matrix's sparsity and skew."""
    workspace = Workspace(spark, sf_dir, options)
    return exploration.activity_histogram(
        workspace.ratings(), workspace.users(), workspace.businesses()
    )


def approx_distinct_raters(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Estimate the rating matrix size per state and overall using approximate distinct counts."""
    workspace = Workspace(spark, sf_dir, options)
    return exploration.distinct_counts_by_state(
        workspace.ratings(), workspace.businesses()
    )


def approx_hot_keys(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Find hot keys: users and businesses with enough ratings to dominate training."""
    return exploration.find_heavy_hitters(Workspace(spark, sf_dir, options).ratings())


def rating_graph_components(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the connected components of the user-business rating graph."""
    return graph.rating_components(Workspace(spark, sf_dir, options).ratings())


def friend_rating_features(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """For each holdout pair, aggregate the training ratings the user's friends gave the business."""
    workspace = Workspace(spark, sf_dir, options)
    return graph.add_friend_rating_features(
        workspace.holdout().select("line_no", *PAIR_KEY),
        workspace.ratings(),
        workspace.users(),
    )


def similar_businesses(
    spark: SparkSession, sf_dir: str, options: Options = DEFAULT_OPTIONS
) -> DataFrame:
    """Return the five nearest neighbours by embedding for every business, rated or not."""
    return recommendation.find_similar_businesses(
        Workspace(spark, sf_dir, options).saved_store().businesses.read()
    )
