"""DuckDB reference SQL for the ``streams`` reports after all input has been processed."""

from starcast.queries.shared_sql import (
    CURRENT_USERS,
    DELIVERED_RATINGS,
    DELIVERED_USERS,
    USER_FEATURE_COLUMNS,
    with_rating_means_sql,
)

_SENT_RATINGS = f"""(
    FROM ({DELIVERED_RATINGS})
    JOIN (SELECT DISTINCT line_no, sent_at FROM rating_lines) USING (line_no)
)"""

LATEST_RATINGS = f"""
SELECT user_id, business_id, line_no, stars, sent_at, count(*) OVER pair AS n_versions
FROM {_SENT_RATINGS}
WINDOW pair AS (PARTITION BY user_id, business_id)
QUALIFY line_no = max(line_no) OVER pair
"""

RATING_TOTALS = f"""
SELECT side, id, count(*) AS n, count(*) FILTER (is_new) AS n_new, avg(stars) AS mean_stars
FROM (
    SELECT *, unnest(['user', 'business', 'all']) AS side, unnest([user_id, business_id, '']) AS id
    FROM (SELECT *, false AS is_new FROM ratings
          UNION ALL SELECT *, true FROM ({DELIVERED_RATINGS}))
)
GROUP BY side, id
"""

FRESH_USER_FEATURES = f"""
WITH delivered AS ({DELIVERED_USERS})
SELECT user_id, line_no AS delivered_line_no, {USER_FEATURE_COLUMNS} FROM delivered
UNION ALL
SELECT user_id, NULL, {USER_FEATURE_COLUMNS}
FROM ({CURRENT_USERS}) ANTI JOIN delivered USING (user_id)
"""

DAILY_ERRORS = f"""
SELECT sent_at::DATE AS sent_date, count(*) AS n, count(*) - count(u) AS n_unseen_user,
       count(*) - count(b) AS n_unseen_business, avg(stars) AS mean_stars,
       avg(additive) AS mean_prediction, sqrt(avg(pow(stars - additive, 2))) AS rmse
FROM ({with_rating_means_sql(_SENT_RATINGS)})
GROUP BY sent_date
"""
