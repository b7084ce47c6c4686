"""Graph operations on ratings: connected components and friend rating features."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr

from starcast.cluster import ScratchTable, materialize
from starcast.functions.profile import friend_ids
from starcast.operators.baselines import explode_by_side
from starcast.operators.lookup import get_hot_keys, join_dimensions
from starcast.operators.ordering import get_latest_rows
from starcast.schemas import PAIR_KEY

# Reusing a random node ordering lets leader labels propagate quickly. Reseeding every few
# iterations keeps a bad ordering from stalling convergence on a long chain.
_STEPS_PER_ORDERING = 4


def component_leaders(edges: DataFrame) -> DataFrame:
    """Return ``(node, leader)``, with one leader per connected component of the edges ``(a, b)``.

    Uses randomised graph contraction: each node is assigned to the minimum of itself and its
    neighbours under a random ordering, and the edges between these leaders form the next, smaller
    graph. Each iteration removes a constant fraction of the nodes, so the number of iterations is
    logarithmic in component size, regardless of diameter.
    """
    leader_mappings = []
    edge_table = ScratchTable(edges)
    for iteration in count():
        hash_a, hash_b = (
            f"xxhash64({iteration // _STEPS_PER_ORDERING}, {endpoint})"
            for endpoint in "ab"
        )
        endpoints_df = edge_table.rows.selectExpr(
            "explode(array(a, b)) AS node",
            f"least(struct({hash_a} AS place, a AS name), struct({hash_b} AS place, b AS name)) AS first",
        )
        leaders_df = materialize(
            endpoints_df.groupBy("node").agg(
                expr("min(first).name AS leader"), expr("count(*) AS n")
            )
        )
        leader_mappings.append(leaders_df.drop("n"))
        labeled_edges_df = join_dimensions(
            edge_table.rows,
            *(
                (
                    leaders_df.toDF(endpoint, f"leader_{endpoint}", f"n_{endpoint}"),
                    endpoint,
                    f"n_{endpoint}",
                )
                for endpoint in "ab"
            ),
        )
        contracted_table = ScratchTable(
            labeled_edges_df.filter("leader_a != leader_b")
            .selectExpr(
                "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
            )
            .distinct()
        )
        edge_table.drop()
        edge_table = contracted_table
        if edge_table.rows.isEmpty():
            break
    edge_table.drop()

    resolved_df = leader_mappings.pop()
    for mapping_df in reversed(leader_mappings):
        joined_df = join_dimensions(
            mapping_df, (resolved_df.toDF("leader", "final"), "leader")
        )
        resolved_df = joined_df.selectExpr("node", "coalesce(final, leader) AS leader")
    return resolved_df


def rating_components(ratings: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each user and business, with the component's size.

    A component is identified by its lowest user id. Factors learned in different components are
    unrelated, so they are not comparable.
    """
    edges_df = ratings.selectExpr(
        "concat('u', user_id) AS a", "concat('b', business_id) AS b"
    )
    leaders_df = component_leaders(edges_df.distinct())
    nodes_df = (
        explode_by_side(ratings)
        .groupBy("side", "id")
        .count()
        .selectExpr("*", "concat(left(side, 1), id) AS node")
    )
    nodes_df = materialize(nodes_df.join(leaders_df, "node"))
    components_df = nodes_df.groupBy("leader").agg(
        expr("min(id) FILTER (WHERE side = 'user') AS component"),
        expr("count_if(side = 'user') AS n_users"),
        expr("count_if(side = 'business') AS n_businesses"),
        expr("sum(count) FILTER (WHERE side = 'user') AS n_ratings"),
    )
    return join_dimensions(
        nodes_df.select("side", "id", "leader"), (components_df, "leader")
    ).drop("leader")


def add_friend_rating_features(
    pairs: DataFrame, ratings: DataFrame, users: DataFrame
) -> DataFrame:
    """Add ``n_friends`` and the count and mean of the friends' latest ratings of the business.

    Each pair needs the intersection of the user's friends and the business's raters. The shorter
    list is expanded and joined to the longer one, so neither a popular business nor a user with
    many friends causes a large join fan-out.
    """
    friend_lists_df = get_latest_rows(
        users.select("line_no", "user_id", "friends"), "user_id"
    )
    friendships_df = materialize(
        friend_lists_df.select(
            "user_id",
            explode(friend_ids(col("friends"), col("user_id"))).alias("friend_id"),
        )
    )
    friend_ratings_df = ratings.selectExpr(
        "line_no", "user_id AS friend_id", "business_id", "stars"
    )
    pair_degrees_df = materialize(
        join_dimensions(
            pairs.select(*PAIR_KEY).distinct(),
            (
                friendships_df.groupBy("user_id").agg(F.count("*").alias("n_friends")),
                "user_id",
            ),
            (
                friend_ratings_df.groupBy("business_id").agg(
                    F.count("*").alias("n_raters")
                ),
                "business_id",
            ),
        )
    )

    friends_spec = (friendships_df, "user_id", "n_friends")
    raters_spec = (friend_ratings_df, "business_id", "n_raters")

    def expand_pairs(condition: str, join_spec: tuple) -> DataFrame:
        adjacency_df, join_key, degree_col = join_spec
        selected_df = pair_degrees_df.filter(condition)
        # A key's load is its pair count times its degree, so even a few pairs can make it a hot key.
        loads_df = materialize(
            selected_df.groupBy(join_key, degree_col).agg(
                expr(f"count(*) * {degree_col} AS load")
            )
        )
        # Prune adjacency lists that no selected pair needs, keeping the longest out of the next join.
        pruned_df = join_dimensions(
            adjacency_df, (loads_df, join_key, degree_col), how="inner"
        ).select(adjacency_df.columns)
        hot_keys = get_hot_keys(loads_df, join_key, "load")
        return materialize(
            join_dimensions(
                selected_df.select(*PAIR_KEY),
                (pruned_df, join_key, hot_keys),
                how="inner",
            )
        )

    # Deduplicate ratings in the shuffle the join already needs, or afterwards on the few matches.
    rating_key = ["business_id", "friend_id"]
    friend_matches_df = join_dimensions(
        expand_pairs("n_friends <= n_raters", friends_spec),
        (get_latest_rows(friend_ratings_df, *rating_key), rating_key),
        how="inner",
    )
    rater_matches_df = join_dimensions(
        expand_pairs("n_raters < n_friends", raters_spec),
        (friendships_df, ["user_id", "friend_id"]),
        how="inner",
    )
    matches_df = friend_matches_df.select(*PAIR_KEY, "stars").union(
        get_latest_rows(rater_matches_df, *PAIR_KEY, "friend_id").select(
            *PAIR_KEY, "stars"
        )
    )
    features_df = (
        matches_df.unionByName(
            pair_degrees_df.drop("n_raters"), allowMissingColumns=True
        )
        .groupBy(*PAIR_KEY)
        .agg(
            expr("coalesce(max(n_friends), 0) AS n_friends"),
            expr("count(stars) AS n_friends_rated"),
            expr("avg(stars) AS friend_mean_stars"),
        )
    )
    return join_dimensions(pairs, (features_df, PAIR_KEY))
