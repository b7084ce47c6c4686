"""DuckDB SQL shared by the other ``*_sql`` modules: current profiles and parsed lines."""


def date_or_null_sql(expr: str) -> str:
    """Return SQL that parses ``expr`` as a year-month-day date, or NULL unless it fully matches."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                     AND NOT starts_with({expr}, '0000') THEN try_cast({expr} AS DATE) END"""


def latest_per_key_sql(key: str, relation: str) -> str:
    """Return SQL that selects the row with the highest line number for each key."""
    return f"SELECT * FROM {relation} QUALIFY line_no = max(line_no) OVER (PARTITION BY {key})"


CURRENT_USERS = f"""
SELECT * REPLACE ({date_or_null_sql("member_since")} AS member_since)
FROM ({latest_per_key_sql("user_id", "user_profiles")})
"""

CURRENT_BUSINESSES = latest_per_key_sql("business_id", "business_profiles")

USER_FEATURE_COLUMNS = """
(DATE '2020-01-01' - member_since)::DOUBLE AS tenure_days,
review_count::DOUBLE AS user_review_count,
average_stars,
pow(fans, 2) AS fans_squared,
pow(CASE WHEN friends <> '' THEN len(string_split(friends, ',')) ELSE 0 END, 2) AS friends_squared,
useful::DOUBLE AS useful, funny::DOUBLE AS funny, cool::DOUBLE AS cool
"""

BUSINESS_FEATURE_COLUMNS = """
stars AS business_stars, review_count::DOUBLE AS business_review_count, latitude, longitude
"""

USER_FEATURES = f"SELECT user_id, {USER_FEATURE_COLUMNS} FROM ({CURRENT_USERS})"

BUSINESS_FEATURES = (
    f"SELECT business_id, {BUSINESS_FEATURE_COLUMNS} FROM ({CURRENT_BUSINESSES})"
)

CATEGORY_TOKENS = (
    "list_filter(string_split(coalesce(categories, ''), ','), lambda t: t <> '')"
)

PARSED_RATINGS = r"""
WITH split AS (
    SELECT DISTINCT line_no, string_split(raw_line, ',') AS f
    FROM rating_lines WHERE raw_line <> 'user_id,business_id,stars'
),
judged AS (
    SELECT *, CASE WHEN len(f) <> 3 THEN 'bad_fields'
                   WHEN regexp_full_match(f[3], ' *[0-9]+(\.[0-9]+)? *')
                        AND try_cast(f[3] AS DOUBLE) BETWEEN 1 AND 5 THEN 'ok'
                   ELSE 'bad_stars' END AS status
    FROM split
)
SELECT line_no, status,
       CASE status WHEN 'ok' THEN f[1] END AS user_id,
       CASE status WHEN 'ok' THEN f[2] END AS business_id,
       CASE status WHEN 'ok' THEN try_cast(f[3] AS DOUBLE) END AS stars
FROM judged
"""

PARSED_PAIRS = """
WITH split AS (
    SELECT line_no, string_split(raw_line, ',') AS f, contains(raw_line, ',') AS ok
    FROM pair_lines WHERE raw_line <> (SELECT arg_min(raw_line, line_no) FROM pair_lines)
)
SELECT line_no,
       CASE WHEN ok THEN 'ok' ELSE 'bad_fields' END AS status,
       CASE WHEN ok THEN row_number() OVER (PARTITION BY ok ORDER BY line_no) END AS row_no,
       CASE WHEN ok THEN f[1] END AS user_id,
       CASE WHEN ok THEN f[2] END AS business_id
FROM split
"""


def _parse_json_sql(
    table: str, fields: dict[str, str], may_be_null: str = "", may_be_absent: str = ""
) -> str:
    """Return SQL to parse and validate ``table``'s JSON lines; ``fields`` maps keys to types."""
    numeric_types = {
        "BIGINT": "'BIGINT', 'UBIGINT'",
        "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    }
    typed_cols, checks = [], []
    for name, sql_type in fields.items():
        text = f"(doc ->> '$.{name}')"
        json_type = f"coalesce(json_type(doc, '$.{name}'), 'ABSENT')"
        value = (
            date_or_null_sql(text)
            if sql_type == "DATE"
            else f"try_cast({text} AS {sql_type})"
        )
        allowed_types = numeric_types.get(sql_type, "'VARCHAR'")
        typed_cols.append(
            f"CASE WHEN {json_type} IN ({allowed_types}) THEN {value} END AS {name}"
        )
        if name in may_be_absent.split():
            checks.append(f"({name} IS NOT NULL OR {json_type} IN ('NULL', 'ABSENT'))")
        elif name in may_be_null.split():
            checks.append(f"({name} IS NOT NULL OR {json_type} = 'NULL')")
        else:
            checks.append(f"{name} IS NOT NULL")
    output_cols = ", ".join(
        f"CASE status WHEN 'ok' THEN {name} END AS {name}" for name in fields
    )
    return f"""
    WITH docs AS (SELECT line_no, try_cast(raw_line AS JSON) AS doc FROM {table}),
    typed AS (SELECT *, {", ".join(typed_cols)} FROM docs),
    judged AS (
        SELECT *, CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
                       WHEN {" AND ".join(checks)} THEN 'ok' ELSE 'bad_field' END AS status
        FROM typed
    )
    SELECT line_no, status, {output_cols} FROM judged
    """


PARSED_USERS = _parse_json_sql(
    "user_lines",
    {
        "user_id": "VARCHAR",
        "member_since": "DATE",
        "review_count": "BIGINT",
        "average_stars": "DOUBLE",
        "fans": "BIGINT",
        "friends": "VARCHAR",
        "useful": "BIGINT",
        "funny": "BIGINT",
        "cool": "BIGINT",
    },
    may_be_absent="friends",
)

PARSED_BUSINESSES = _parse_json_sql(
    "business_lines",
    {
        "business_id": "VARCHAR",
        "stars": "DOUBLE",
        "review_count": "BIGINT",
        "latitude": "DOUBLE",
        "longitude": "DOUBLE",
        "city": "VARCHAR",
        "state": "VARCHAR",
        "categories": "VARCHAR",
    },
    may_be_null="city state",
    may_be_absent="latitude longitude categories",
)

DELIVERED_RATINGS = (
    f"SELECT * EXCLUDE (status) FROM ({PARSED_RATINGS}) WHERE status = 'ok'"
)

DELIVERED_USERS = latest_per_key_sql(
    "user_id", f"(SELECT * EXCLUDE (status) FROM ({PARSED_USERS}) WHERE status = 'ok')"
)

DELIVERED_BUSINESSES = latest_per_key_sql(
    "business_id",
    f"(SELECT * EXCLUDE (status) FROM ({PARSED_BUSINESSES}) WHERE status = 'ok')",
)


def with_rating_means_sql(pairs: str) -> str:
    """Return SQL that adds mean ratings and the additive baseline prediction to ``pairs``.

    ``g`` is the global mean. ``u`` and ``b`` are the user and business means, which are NULL for
    ids with no ratings.
    """
    return f"""
    SELECT *, least(5, greatest(1, coalesce(u, g) + coalesce(b, g) - g)) AS additive
    FROM (SELECT *, (SELECT avg(stars) FROM ratings) AS g FROM {pairs})
    LEFT JOIN (SELECT user_id, avg(stars) AS u FROM ratings GROUP BY 1) USING (user_id)
    LEFT JOIN (SELECT business_id, avg(stars) AS b FROM ratings GROUP BY 1) USING (business_id)
    """
