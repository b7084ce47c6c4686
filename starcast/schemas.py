"""Input schemas and column names shared across the package.

``line_no`` is a row's position in its source. It identifies the row, preserves input order in
outputs and determines the latest profile for each id.
"""

LINES = "line_no BIGINT, raw_line STRING"
SENT_LINES = f"{LINES}, sent_at TIMESTAMP_NTZ"
RATINGS = "line_no BIGINT, user_id STRING, business_id STRING, stars DOUBLE"
USER_PROFILES = (
    "line_no BIGINT, user_id STRING, member_since STRING, review_count BIGINT, "
    "average_stars DOUBLE, fans BIGINT, friends STRING, useful BIGINT, funny BIGINT, cool BIGINT"
)
BUSINESS_PROFILES = (
    "line_no BIGINT, business_id STRING, stars DOUBLE, review_count BIGINT, latitude DOUBLE, "
    "longitude DOUBLE, city STRING, state STRING, categories STRING"
)

# Key column for each side of the rating matrix.
SIDE_KEYS = {"user": "user_id", "business": "business_id"}
PAIR_KEY = ("user_id", "business_id")

USER_FEATURES = (
    "tenure_days",
    "user_review_count",
    "average_stars",
    "fans_squared",
    "friends_squared",
    "useful",
    "funny",
    "cool",
)
BUSINESS_FEATURES = ("business_stars", "business_review_count", "latitude", "longitude")
NUMERIC_FEATURES = USER_FEATURES + BUSINESS_FEATURES

# Indicator blocks, in the order their components are appended after the numeric features.
INDICATOR_BLOCKS = ("state", "city", "category")
# Profile columns that the indicators are derived from.
EMBEDDED_TEXT_COLUMNS = ("state", "city", "categories")
