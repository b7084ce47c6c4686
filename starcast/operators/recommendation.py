"""Top-k business recommendations, ranking metrics and similar-business search."""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    least,
    lit,
    log2,
    try_divide,
    when,
    xxhash64,
)

from starcast.cluster import materialize, create_small_df
from starcast.functions.literals import double_array, double_sql
from starcast.functions.scores import clamp_rating
from starcast.operators.cells import NEGATIVE_DOT_PRODUCT, SQUARED_DISTANCE
from starcast.operators.evaluation import aggregate_rows
from starcast.operators.factor_model import FactorModel
from starcast.operators.lookup import join_dimensions, bloom_filter_rows
from starcast.operators.nearest import (
    nearest,
    nearest_among_candidates,
    with_vector_key,
)
from starcast.operators.ordering import get_latest_rows
from starcast.schemas import PAIR_KEY, SIDE_KEYS

# Minimum rating for a business to count as relevant to a user.
MIN_LIKED_STARS = 4

# Number of candidate businesses selected per top-k position, for each user norm quantile.
LEADERS_PER_PLACE = 50
# Quantiles of the user factor norms at which candidates are selected.
_NORM_QUANTILES = [0.02, 0.2, 0.5, 0.8, 0.95, 0.995]
_FACTOR_NORM_EXPR = (
    "sqrt(aggregate(factors, 0D, (total, x) -> total + x * x)) AS length"
)


def _select_top_candidates(users: DataFrame, businesses: DataFrame, k: int) -> pa.Table:
    """Select a bounded set of businesses by score upper bound. Affects speed, never results."""
    user_norms = set(users.approxQuantile("length", _NORM_QUANTILES, 0.002)) or {0.0}
    upper_bounds = (col("bias") + user_norm * col("length") for user_norm in user_norms)
    candidate_dfs = (
        businesses.orderBy(upper_bound.desc(), "point_id").limit(LEADERS_PER_PLACE * k)
        for upper_bound in upper_bounds
    )
    candidates_df = reduce(DataFrame.union, candidate_dfs).select("point_id", "vector")
    return candidates_df.dropDuplicates(["point_id"]).toArrow().sort_by("point_id")


def _build_cost_lower_bound(
    businesses: DataFrame,
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function giving each user's lower bound on cost (negated score) over ``businesses``.

    A dot product is at most the product of the norms (Cauchy-Schwarz), so only the maximum bias
    and norm of each narrow norm bucket are needed.
    """
    norm_buckets = businesses.groupBy(expr("floor(32 * log2(greatest(length, 0.01)))"))
    bucket_maxima = norm_buckets.agg(F.max("bias"), F.max("length")).toArrow()
    biases, norms = (column.to_numpy() for column in bucket_maxima.columns[1:])

    def cost_lower_bound(users: np.ndarray) -> np.ndarray:
        upper_bounds = biases + np.linalg.norm(users[:, 2:], axis=1)[:, None] * norms
        return -users[:, 0] - upper_bounds.max(axis=1, initial=-np.inf)

    return cost_lower_bound


def _aggregate_rated_by_user(rated: DataFrame, places: DataFrame) -> DataFrame:
    """Return each user's ``count`` of distinct rated businesses and ``excluded`` candidate indices.

    Possible duplicate pairs are detected by hash, so only those pairs are shuffled in full.
    """
    pair_key = ["query_id", "point_id"]
    hashes_df = rated.select(xxhash64(*pair_key).alias("hash")).repartition("hash")
    possible_duplicates_df = bloom_filter_rows(
        rated,
        pair_key,
        hashes_df.groupBy("hash").count().filter("count > 1").select("hash"),
    )
    duplicates_df = (
        possible_duplicates_df.groupBy(*pair_key).count().filter("count > 1")
    )
    return (
        rated.join(places, "point_id", "left")
        .selectExpr("query_id", "place", "1L AS count")
        .union(duplicates_df.selectExpr("query_id", "int(NULL)", "1 - count"))
        .groupBy("query_id")
        .agg(F.sum("count").alias("count"), collect_set("place").alias("excluded"))
    )


def recommend_top_businesses(
    model: FactorModel, ratings: DataFrame, k: int = 10
) -> DataFrame:
    """Return each user's exact top ``k`` unrated businesses by unclipped ``score``.

    ``ratings`` is the training data of ``model``. Ties are broken by the lower business id, and
    ``n_candidates`` is the number of businesses that the user hasn't rated.

    Most users are served from a small candidate set that is available to every task. A user falls
    back to the full search only if a business outside that set might score as high.
    """
    # Adding the biases as two extra dimensions turns a prediction into a plain dot product.
    users = model.side("user").selectExpr(
        "user_id AS query_id",
        f"concat(array({double_sql(model.global_mean)} + bias, 1D), factors) AS vector",
        _FACTOR_NORM_EXPR,
    )
    businesses = model.side("business").selectExpr(
        "business_id AS point_id",
        "concat(array(1D, bias), factors) AS vector",
        "bias",
        _FACTOR_NORM_EXPR,
    )
    rated = ratings.selectExpr("user_id AS query_id", "business_id AS point_id")
    candidates = _select_top_candidates(users, businesses, k)
    indexed_ids = enumerate(candidates["point_id"].to_pylist())
    candidate_index_df = broadcast(
        create_small_df(ratings.sparkSession, indexed_ids, "place INT, point_id STRING")
    )
    non_candidate_bound = _build_cost_lower_bound(
        businesses.join(candidate_index_df, "point_id", "anti")
    )
    first_pass_df = materialize(
        users.join(
            _aggregate_rated_by_user(rated, candidate_index_df), "query_id", "left"
        )
        .withColumn(
            "found",
            nearest_among_candidates(
                candidates, k, NEGATIVE_DOT_PRODUCT, non_candidate_bound
            ),
        )
        .selectExpr(
            "query_id",
            f"{businesses.count()} - coalesce(count, 0) AS n_candidates",
            "found",
            "IF(found IS NULL, vector, NULL) AS vector",
        )
    )
    top_k_df = first_pass_df.selectExpr("*", "posexplode(found)").selectExpr(
        "query_id", "n_candidates", "pos + 1 AS list_rank", "col.*"
    )
    unresolved_df = materialize(
        first_pass_df.drop("found").filter("vector IS NOT NULL")
    )
    if not unresolved_df.isEmpty():
        excluded_df = join_dimensions(
            rated, (unresolved_df.select("query_id"), "query_id"), how="inner"
        )
        fallback_df = nearest(
            unresolved_df.select("query_id", "vector"),
            businesses.select("point_id", "vector"),
            k,
            NEGATIVE_DOT_PRODUCT,
            excluded=materialize(excluded_df.distinct()),
        )
        top_k_df = top_k_df.unionByName(
            fallback_df.join(unresolved_df.drop("vector"), "query_id")
        )
    return top_k_df.selectExpr(
        "query_id AS user_id",
        "list_rank",
        "n_candidates",
        "point_id AS business_id",
        "-cost AS score",
    ).withColumn("prediction", clamp_rating(col("score")))


def recommend_popular_businesses(
    model: FactorModel, ratings: DataFrame, k: int = 10
) -> DataFrame:
    """Recommend as ``recommend_top_businesses`` does, but rank by rating count alone."""
    terms = model.terms.selectExpr(
        "side",
        "id",
        "n",
        "IF(side = 'business', n, 0D) AS bias",
        "slice(factors, 1, 0) AS factors",
    )
    return recommend_top_businesses(FactorModel(0.0, 0, terms), ratings, k).drop(
        "prediction"
    )


def get_relevant_pairs(
    model: FactorModel, ratings: DataFrame, holdout: DataFrame
) -> DataFrame:
    """Return recommendable pairs whose latest holdout rating is at least ``MIN_LIKED_STARS``."""
    latest_df = get_latest_rows(holdout.filter("stars IS NOT NULL"), *PAIR_KEY)
    is_liked = col("stars") >= MIN_LIKED_STARS
    liked_df = latest_df.filter(is_liked).select(*PAIR_KEY)
    rated = bloom_filter_rows(
        ratings.select(*PAIR_KEY),
        PAIR_KEY,
        holdout.filter(is_liked).select(xxhash64(*PAIR_KEY)),
    )
    unrated_df = materialize(liked_df.join(rated.distinct(), list(PAIR_KEY), "anti"))
    known_ids = ((model.side(side).select(key), key) for side, key in SIDE_KEYS.items())
    return materialize(join_dimensions(unrated_df, *known_ids, how="inner"))


def compute_ranking_metrics(
    recommendations: DataFrame,
    relevant_pairs: DataFrame,
    n_businesses: int,
    k: int = 10,
) -> DataFrame:
    """Compute ``precision``, ``recall``, ``ndcg`` and ``coverage`` at each cutoff from 1 to ``k``.

    The first three are averaged over the ``n_users`` users in ``relevant_pairs``. Coverage is the
    fraction of all businesses that are recommended to at least one user.
    """
    cutoffs = range(1, k + 1)
    relevant_counts_df = relevant_pairs.groupBy("user_id").agg(
        count("*").alias("n_liked")
    )
    n_users = lit(relevant_counts_df.count()).cast("bigint")
    ideal_dcgs = double_array(
        accumulate(1 / math.log2(1 + cutoff) for cutoff in cutoffs)
    )
    rank = col("list_rank")
    n_liked = col("n_liked")

    def mean_over_users(cutoff: int, gain: Column) -> Column:
        return try_divide(
            coalesce(F.sum(when(rank <= cutoff, gain)), lit(0.0)), n_users
        )

    def accuracy_at(cutoff: int) -> dict:
        ideal_dcg = ideal_dcgs[least(n_liked, lit(cutoff)) - 1]
        return {
            "k": cutoff,
            "n_users": n_users,
            "precision": mean_over_users(cutoff, lit(1 / cutoff)),
            "recall": mean_over_users(cutoff, 1 / n_liked),
            "ndcg": mean_over_users(cutoff, 1 / log2(1 + rank) / ideal_dcg),
        }

    def coverage_at(cutoff: int) -> dict:
        return {"k": cutoff, "coverage": count_if(rank <= cutoff) / n_businesses}

    possible_hits_df = bloom_filter_rows(
        recommendations, PAIR_KEY, relevant_pairs.select(xxhash64(*PAIR_KEY))
    )
    hits_df = possible_hits_df.join(relevant_pairs, list(PAIR_KEY)).join(
        relevant_counts_df, "user_id"
    )
    best_ranks_df = recommendations.groupBy("business_id").agg(
        F.min(rank).alias("list_rank")
    )
    return aggregate_rows(hits_df, list(map(accuracy_at, cutoffs))).join(
        aggregate_rows(best_ranks_df, list(map(coverage_at, cutoffs))), "k"
    )


def find_similar_businesses(businesses: DataFrame, k: int = 5) -> DataFrame:
    """Return each business's exact ``k`` nearest neighbors by ``embedding``.

    Businesses with identical embeddings share one query. It fetches ``k + 1`` neighbors so that
    each business can exclude itself from the result.
    """
    points_df = businesses.selectExpr("business_id AS point_id", "embedding AS vector")
    keyed_df = with_vector_key(points_df).withColumnRenamed("vector_key", "query_id")
    queries_df = materialize(keyed_df.drop("point_id").dropDuplicates(["query_id"]))
    neighbors_df = (
        nearest(queries_df, points_df, k + 1, SQUARED_DISTANCE)
        .groupBy("query_id")
        .agg(expr("sort_array(collect_list(struct(cost, point_id))) AS neighbors"))
    )
    exclude_self_expr = (
        f"slice(filter(neighbors, neighbor -> neighbor.point_id != point_id), 1, {k})"
    )
    return (
        join_dimensions(keyed_df, (neighbors_df, "query_id"))
        .selectExpr("point_id", f"posexplode({exclude_self_expr})")
        .selectExpr(
            "point_id AS business_id",
            "pos + 1 AS list_rank",
            "col.point_id AS neighbor_id",
            "sqrt(col.cost) AS distance",
        )
    )
