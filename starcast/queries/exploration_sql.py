"""DuckDB reference queries for the reports in ``exploration``."""

from starcast import schemas
from starcast.queries.shared_sql import (
    BUSINESS_FEATURES,
    CATEGORY_TOKENS,
    CURRENT_BUSINESSES,
    CURRENT_USERS,
    PARSED_PAIRS,
    USER_FEATURES,
    latest_per_key_sql,
)
from starcast.queries.streams_sql import FRESH_USER_FEATURES

_TABLES = {
    "ratings": schemas.RATINGS,
    "user_profiles": schemas.USER_PROFILES,
    "business_profiles": schemas.BUSINESS_PROFILES,
}


def _column_profile_sql(table: str, column: str, sql_type: str) -> str:
    value_expr = (
        f"length({column})::DOUBLE" if sql_type == "STRING" else f"{column}::DOUBLE"
    )
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count({column}) AS n_null, count(*) FILTER ({column}::VARCHAR = '') AS n_empty,
           count(DISTINCT {column}) AS n_distinct,
           min({value_expr}) AS min_value, max({value_expr}) AS max_value, avg({value_expr}) AS mean_value
    FROM {table}
    """


COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table, *column_ddl.split())
    for table, schema in _TABLES.items()
    for column_ddl in schema.split(",")[1:]
)

REPEATED_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
           {user_expr} AS user_id, {business_expr} AS business_id, count(*) AS n,
           count(DISTINCT struct_pack(*COLUMNS(* EXCLUDE (line_no)))) AS n_variants
    FROM {table} GROUP BY 4, 5 HAVING count(*) > 1
    """
    for table, user_expr, business_expr in (
        ("ratings", "user_id", "business_id"),
        ("user_profiles", "user_id", "NULL"),
        ("business_profiles", "NULL", "business_id"),
    )
)

COLD_START_COVERAGE = """
SELECT user_id IN (SELECT user_id FROM ratings) AS user_seen,
       business_id IN (SELECT business_id FROM ratings) AS business_seen,
       [user_id, business_id] IN (SELECT [user_id, business_id] FROM ratings) AS pair_seen,
       user_id IN (SELECT user_id FROM user_profiles) AS has_user,
       business_id IN (SELECT business_id FROM business_profiles) AS has_business,
       count(*) AS n, count(DISTINCT (user_id, business_id)) AS n_pairs,
       count(stars) AS n_labelled, avg(stars) AS mean_stars
FROM holdout_ratings
GROUP BY 1, 2, 3, 4, 5
"""

PROFILE_RATING_GAP = " UNION ALL ".join(
    f"""
    SELECT '{side}' AS side, {key} AS id, {stars_col} AS published_stars, review_count,
           coalesce(t.n, 0) AS n_train, coalesce(h.n, 0) AS n_holdout,
           t.mean AS train_mean, h.mean AS holdout_mean,
           n_train + n_holdout > review_count AS is_stale,
           CASE WHEN review_count > 0 THEN n_holdout / review_count END AS holdout_share
    FROM ({profiles_sql})
    LEFT JOIN (SELECT {key}, count(stars) AS n, avg(stars) AS mean FROM ratings GROUP BY 1) t
        USING ({key})
    LEFT JOIN (SELECT {key}, count(stars) AS n, avg(stars) AS mean
               FROM holdout_ratings GROUP BY 1) h
        USING ({key})
    WHERE t.n > 0 OR h.n > 0
    """
    for side, key, stars_col, profiles_sql in (
        ("user", "user_id", "average_stars", CURRENT_USERS),
        ("business", "business_id", "stars", CURRENT_BUSINESSES),
    )
)

LABEL_CORRELATIONS = f"""
WITH rated AS (
    FROM ratings
    LEFT JOIN ({USER_FEATURES}) USING (user_id) LEFT JOIN ({BUSINESS_FEATURES}) USING (business_id)
)
""" + " UNION ALL ".join(
    f"""
    SELECT '{feature}' AS feature, count(*) AS n,
           CASE WHEN count(DISTINCT {feature}) > 1 AND count(DISTINCT stars) > 1
                THEN corr({feature}, stars) END AS correlation
    FROM rated WHERE {feature} IS NOT NULL
    """ for feature in schemas.NUMERIC_FEATURES
)

STAR_DISTRIBUTION = f"""
WITH businesses AS ({CURRENT_BUSINESSES}),
segments AS (
    SELECT business_id, 'state' AS block, coalesce(state, '(none)') AS value FROM businesses
    UNION SELECT business_id, 'city', coalesce(city, '(none)') FROM businesses
    UNION SELECT business_id, 'category', unnest({CATEGORY_TOKENS}) FROM businesses
)
SELECT block, value, count(*) AS n, count(DISTINCT business_id) AS n_businesses,
       avg(stars) AS mean_stars, count(*) FILTER (stars < 2) AS n_1,
       count(*) FILTER (floor(stars) = 2) AS n_2, count(*) FILTER (floor(stars) = 3) AS n_3,
       count(*) FILTER (floor(stars) = 4) AS n_4, count(*) FILTER (stars >= 5) AS n_5
FROM ratings JOIN segments USING (business_id)
GROUP BY block, value
"""

ACTIVITY_HISTOGRAM = " UNION ALL ".join(f"""
    SELECT '{side}' AS side, IF(n IS NULL, 0, pow(2, floor(log2(n + 0.5))))::BIGINT AS bucket,
           count(*) AS n_ids, count(*) - count(has_profile) AS n_without_profile,
           coalesce(sum(n), 0)::BIGINT AS n_ratings,
           coalesce(sum(n), 0) / (SELECT count(*) FROM ratings) AS rating_share
    FROM (SELECT {key}, count(*) AS n FROM ratings GROUP BY 1)
    FULL JOIN (SELECT DISTINCT {key}, true AS has_profile FROM {side}_profiles) USING ({key})
    GROUP BY 1, 2
    """ for side, key in schemas.SIDE_KEYS.items())

FRIEND_RATINGS = f"""
WITH friendships AS (
    SELECT DISTINCT user_id, trim(piece, ' ') AS friend
    FROM (SELECT user_id, unnest(string_split(friends, ',')) AS piece FROM ({CURRENT_USERS}))
    WHERE friend NOT IN ('', 'None', user_id)
),
opinions AS (
    SELECT user_id AS friend, business_id, stars AS opinion
    FROM ({latest_per_key_sql("user_id, business_id", "ratings")})
)
SELECT line_no, user_id, business_id, count(friend) AS n_friends, count(opinion) AS n_friends_rated,
       avg(opinion) AS friend_mean_stars
FROM holdout_ratings
LEFT JOIN friendships USING (user_id) LEFT JOIN opinions USING (friend, business_id)
GROUP BY ALL
"""

FEATURE_DRIFT = f"""
WITH pairs AS (
    SELECT true AS is_train, business_id, users.*
    FROM ratings LEFT JOIN ({USER_FEATURES}) users ON users.user_id = ratings.user_id
    UNION ALL BY NAME
    SELECT false AS is_train, business_id, users.*
    FROM ({PARSED_PAIRS}) asked
    LEFT JOIN ({FRESH_USER_FEATURES}) users ON users.user_id = asked.user_id
    WHERE status = 'ok'
),
cells AS (
    SELECT is_train, unnest({list(schemas.NUMERIC_FEATURES)}) AS feature,
           unnest([{", ".join(schemas.NUMERIC_FEATURES)}]) AS x
    FROM pairs LEFT JOIN ({BUSINESS_FEATURES}) USING (business_id)
),
split AS (SELECT *, IF(is_train, x, NULL) AS train, IF(is_train, NULL, x) AS score FROM cells),
gaps AS (
    SELECT *, count(train) OVER up_to / nullif(count(train) OVER whole, 0)
            - count(score) OVER up_to / nullif(count(score) OVER whole, 0) AS gap
    FROM split WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(train) AS n_train, count(score) AS n_score,
       count(*) FILTER (is_train AND x IS NULL) AS n_train_missing,
       count(*) FILTER (NOT is_train AND x IS NULL) AS n_score_missing,
       avg(train) AS train_mean, avg(score) AS score_mean, max(abs(gap)) AS distance
FROM gaps GROUP BY feature
"""
