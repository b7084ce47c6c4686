"""DuckDB reference queries for the reports in ``deliveries``."""

from starcast.queries.shared_sql import (
    BUSINESS_FEATURE_COLUMNS,
    CURRENT_BUSINESSES,
    CURRENT_USERS,
    DELIVERED_BUSINESSES,
    DELIVERED_RATINGS,
    DELIVERED_USERS,
)

MERGED_USERS = f"""
WITH stored AS (SELECT * EXCLUDE (line_no) FROM ({CURRENT_USERS})),
delivered AS (SELECT * EXCLUDE (line_no) FROM ({DELIVERED_USERS}))
SELECT user_id, 'kept' AS action, * EXCLUDE (user_id)
FROM stored ANTI JOIN delivered USING (user_id)
UNION ALL
SELECT user_id, 'unchanged', * EXCLUDE (user_id) FROM (FROM delivered INTERSECT FROM stored)
UNION ALL
SELECT user_id, IF(user_id IN (SELECT user_id FROM stored), 'updated', 'inserted'),
       * EXCLUDE (user_id)
FROM (FROM delivered EXCEPT FROM stored)
"""

MERGED_BUSINESSES = f"""
WITH stored AS ({CURRENT_BUSINESSES}), delivered AS ({DELIVERED_BUSINESSES}),
changed AS (
    SELECT business_id, city, state, categories FROM delivered
    EXCEPT SELECT business_id, city, state, categories FROM stored
)
SELECT business_id, 'kept' AS action, {BUSINESS_FEATURE_COLUMNS}, false AS needs_embedding
FROM stored ANTI JOIN delivered USING (business_id)
UNION ALL
SELECT business_id, IF(business_id IN (SELECT business_id FROM stored), 'replaced', 'inserted'),
       {BUSINESS_FEATURE_COLUMNS}, business_id IN (SELECT business_id FROM changed)
FROM delivered
"""

MERGED_RATINGS = f"""
WITH pairs AS (
    SELECT user_id, business_id,
           last(stars ORDER BY is_new, line_no) AS stars,
           arg_max(stars, line_no) FILTER (NOT is_new) AS previous_stars,
           count(*) AS n_versions,
           bool_or(is_new) AS was_delivered
    FROM (SELECT *, false AS is_new FROM ratings
          UNION ALL SELECT *, true FROM ({DELIVERED_RATINGS}))
    GROUP BY user_id, business_id
)
SELECT * EXCLUDE (was_delivered),
       CASE WHEN previous_stars IS NULL THEN 'inserted' WHEN NOT was_delivered THEN 'kept'
            WHEN stars <> previous_stars THEN 'updated' ELSE 'unchanged' END AS action
FROM pairs
"""
