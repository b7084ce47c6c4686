"""DuckDB reference SQL for the ``features`` reports."""

from starcast import schemas
from starcast.queries.shared_sql import (
    BUSINESS_FEATURES,
    CATEGORY_TOKENS,
    CURRENT_BUSINESSES,
    USER_FEATURES,
)

_FEATURE_SOURCES = {
    **dict.fromkeys(schemas.USER_FEATURES, "users"),
    **dict.fromkeys(schemas.BUSINESS_FEATURES, "businesses"),
}
_WITH_FEATURES = f"""
WITH users AS (SELECT *, true AS known FROM ({USER_FEATURES})),
businesses AS (SELECT *, true AS known FROM ({BUSINESS_FEATURES}))
"""

FALLBACK_MEANS = _WITH_FEATURES + " UNION ALL ".join(
    f"SELECT {index} AS feature_no, '{name}' AS feature, count({name}) AS n, "
    f"avg({name}) AS mean_value FROM {source}"
    for index, (name, source) in enumerate(_FEATURE_SOURCES.items())
)

_VALUES_OR_MEANS = ", ".join(
    f"CASE WHEN {source}.known THEN {name} ELSE (SELECT avg({name}) FROM {source}) END AS {name}"
    for name, source in _FEATURE_SOURCES.items()
)

ENRICHED_PAIRS = f"""
{_WITH_FEATURES}
SELECT line_no, user_id, business_id, users.known IS NOT NULL AS has_user,
       businesses.known IS NOT NULL AS has_business, {_VALUES_OR_MEANS}
FROM holdout_ratings LEFT JOIN users USING (user_id) LEFT JOIN businesses USING (business_id)
"""

_OCCURRENCES = f"""
SELECT line_no, 'state' AS block, state AS value FROM business_profiles
UNION ALL SELECT line_no, 'city', city FROM business_profiles
UNION ALL SELECT line_no, 'category', unnest({CATEGORY_TOKENS}) FROM business_profiles
"""

VOCABULARIES = f"""
SELECT block, (row_number() OVER (PARTITION BY block ORDER BY value NULLS FIRST) - 1)::INT AS idx,
       value, count(*) AS n
FROM ({_OCCURRENCES})
GROUP BY block, value
HAVING count(*) >= CASE block WHEN 'city' THEN 100 WHEN 'category' THEN 200 ELSE 1 END
"""

LOCATION_INDICATORS = f"""
WITH states AS (SELECT * FROM ({VOCABULARIES}) WHERE block = 'state'),
cities AS (SELECT * FROM ({VOCABULARIES}) WHERE block = 'city')
SELECT business_id,
       (SELECT count(*) FROM states)::INT AS state_width, states.idx AS state_idx,
       (SELECT count(*) FROM cities)::INT AS city_width, cities.idx AS city_idx
FROM ({CURRENT_BUSINESSES})
LEFT JOIN states ON state IS NOT DISTINCT FROM states.value
LEFT JOIN cities ON city IS NOT DISTINCT FROM cities.value
"""

CATEGORY_INDICATORS = f"""
WITH vocabulary AS (SELECT * FROM ({VOCABULARIES}) WHERE block = 'category'),
businesses AS (SELECT business_id, {CATEGORY_TOKENS} AS tokens FROM ({CURRENT_BUSINESSES})),
hits AS (
    SELECT business_id, list_sort(list(DISTINCT idx)) AS ones
    FROM (SELECT business_id, unnest(tokens) AS value FROM businesses) JOIN vocabulary USING (value)
    GROUP BY business_id
)
SELECT business_id, (SELECT count(*) FROM vocabulary)::INT AS width, len(tokens)::INT AS n_tokens,
       coalesce(ones, []) AS ones
FROM businesses LEFT JOIN hits USING (business_id)
"""

THRESHOLD_COVERAGE = f"""
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY block, value) AS n FROM ({_OCCURRENCES})),
thresholds AS (
    SELECT block, unnest([1, 10, 50, 100, 200, 500, 1000]) AS min_count
    FROM (VALUES ('city'), ('category')) AS blocks(block)
)
SELECT t.block, min_count,
       count(DISTINCT [value]) FILTER (n IS NOT NULL) AS n_values,
       count(n) AS n_occurrences,
       count(DISTINCT line_no) AS n_rows_covered,
       count(DISTINCT line_no) / (SELECT count(*) FROM business_profiles) AS coverage
FROM thresholds t LEFT JOIN counted c ON t.block = c.block AND n >= min_count
GROUP BY t.block, min_count
"""
