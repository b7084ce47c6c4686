"""DuckDB reference queries for the reports in ``baselines``."""

from starcast.queries.shared_sql import (
    BUSINESS_FEATURES,
    USER_FEATURES,
    with_rating_means_sql,
)

RATING_MATRIX_STATS = " UNION ALL ".join(
    f"""
    SELECT '{side}' AS side, {key} AS id, count(*) AS n,
           count(DISTINCT (user_id, business_id)) AS n_pairs, avg(stars) AS mean_stars
    FROM ratings GROUP BY ALL
    """
    for side, key in (("user", "user_id"), ("business", "business_id"), ("all", "''"))
)

MEAN_PREDICTOR_ERRORS = f"""
SELECT model, count(stars) AS n, sqrt(avg(pow(stars - prediction, 2))) AS rmse,
       avg(abs(stars - prediction)) AS mae
FROM (
    SELECT stars, unnest(['global_mean', 'user_mean', 'business_mean', 'additive']) AS model,
           unnest([g, coalesce(u, g), coalesce(b, g), additive]) AS prediction
    FROM ({with_rating_means_sql("holdout_ratings")})
)
GROUP BY model
"""

MEAN_PREDICTOR_FOLD_ERRORS = """
WITH copies AS (SELECT *, unnest(range(10))::INT AS member FROM ratings),
marked AS (SELECT *, CASE WHEN line_no % 10 <> member THEN stars END AS learned FROM copies),
means AS (
    SELECT *, avg(learned) OVER (PARTITION BY member) AS g,
           avg(learned) OVER (PARTITION BY member, user_id) AS u,
           avg(learned) OVER (PARTITION BY member, business_id) AS b
    FROM marked
),
errors AS (
    SELECT member, unnest(['user_mean', 'business_mean']) AS family, stars,
           IF(learned IS NULL, 'validation', 'train') AS split,
           stars - unnest([coalesce(u, g), coalesce(b, g)]) AS error
    FROM means
),
cells AS (
    SELECT *, unnest(['train', 'validation']) AS split
    FROM (SELECT range::INT AS member, unnest(['user_mean', 'business_mean']) AS family
          FROM range(10))
)
SELECT member, family, split, count(stars) AS n, sqrt(avg(error * error)) AS rmse
FROM cells LEFT JOIN errors USING (member, family, split)
GROUP BY ALL
"""

PUBLISHED_BLEND_SWEEP = f"""
WITH users AS ({USER_FEATURES}), businesses AS ({BUSINESS_FEATURES}),
scored AS (
    SELECT stars, unnest(range(11))::INT AS step,
           coalesce(average_stars, (SELECT avg(average_stars) FROM users)) AS a,
           coalesce(business_stars, (SELECT avg(business_stars) FROM businesses)) AS b
    FROM holdout_ratings LEFT JOIN users USING (user_id) LEFT JOIN businesses USING (business_id)
),
errors AS (
    SELECT step, step / 20 AS weight, count(stars) AS n,
           sqrt(avg(pow(stars - (step / 20 * a + (1 - step / 20) * b), 2))) AS rmse
    FROM scored GROUP BY step
)
SELECT *, rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse, step) = 1 AS is_best FROM errors
"""

PUBLISHED_ERROR_HISTOGRAM = f"""
SELECT bucket,
       count(*) FILTER (least(4, floor(abs(error))) = bucket AND error IS NOT NULL) AS n_absolute,
       count(*) FILTER (least(4, greatest(0, floor(error))) = bucket AND error IS NOT NULL)
           AS n_signed
FROM (
    SELECT stars - coalesce(business_stars, 3.5) AS error, unnest(range(5))::INT AS bucket
    FROM holdout_ratings LEFT JOIN ({BUSINESS_FEATURES}) USING (business_id)
)
GROUP BY bucket
"""
