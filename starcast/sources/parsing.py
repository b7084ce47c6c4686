"""Parse raw lines into typed records, flagging malformed lines instead of failing on them.

Every parser preserves its input columns and adds ``status`` and the record's fields, which are
null unless the status is ``ok``. Callers then handle invalid lines with ``accepted``,
``get_rejected_lines`` or ``require_valid``. Parsing uses plain column expressions, so it also
works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    isnull,
    lit,
    min_by,
    size,
    split,
    trim,
    when,
)

from starcast.functions.profile import parse_date
from starcast.settings import MAX_STARS, MIN_STARS

STATUS_OK = "ok"
STATUS_HEADER = "header"

# CSV headers of the rating and pair files.
RATINGS_HEADER = "user_id,business_id,stars"
PAIRS_HEADER = "user_id,business_id"

# Matches a plain decimal number from 1 to 5, with optional surrounding spaces.
_STARS_PATTERN = r"^ *0*([1-4](\.[0-9]+)?|5(\.0+)?) *\z"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}

# Maps each column type to the JSON value types it accepts, using Spark's type names.
_JSON_TYPES = {
    "STRING": "STRING",
    "DATE": "STRING",
    "BIGINT": "BIGINT",
    "DOUBLE": "BIGINT|DECIMAL|DOUBLE",
}


@dataclass(frozen=True)
class Field:
    """A top-level JSON field. It may be null if ``nullable`` and missing if ``optional``."""

    name: str
    type: str
    nullable: bool = False
    optional: bool = False


USER_FIELDS = (
    Field("user_id", "STRING"),
    Field("member_since", "DATE"),
    Field("review_count", "BIGINT"),
    Field("average_stars", "DOUBLE"),
    Field("fans", "BIGINT"),
    Field("friends", "STRING", nullable=True, optional=True),
    Field("useful", "BIGINT"),
    Field("funny", "BIGINT"),
    Field("cool", "BIGINT"),
)
BUSINESS_FIELDS = (
    Field("business_id", "STRING"),
    Field("stars", "DOUBLE"),
    Field("review_count", "BIGINT"),
    Field("latitude", "DOUBLE", nullable=True, optional=True),
    Field("longitude", "DOUBLE", nullable=True, optional=True),
    Field("city", "STRING", nullable=True),
    Field("state", "STRING", nullable=True),
    Field("categories", "STRING", nullable=True, optional=True),
)


def _with_status_and_values(
    lines: DataFrame, status: Column, values: Mapping[str, Column]
) -> DataFrame:
    is_ok = col("status") == STATUS_OK
    return lines.withColumn("status", status).withColumns(
        {name: when(is_ok, value) for name, value in values.items()}
    )


def parse_ratings(
    lines: DataFrame, require_stars: bool = True, keep_headers: bool = False
) -> DataFrame:
    """Parse ``user_id,business_id,stars`` lines, dropping headers wherever they stand.

    Quotes are ordinary characters and ids are kept verbatim. The status is ``bad_fields``,
    ``bad_stars`` or ``ok``. With ``require_stars`` off, the stars may be blank or left out. With
    ``keep_headers``, header lines stay, with the status ``header``.
    """
    fields = split("raw_line", ",")
    stars = get(fields, 2)
    has_valid_stars = stars.rlike(_STARS_PATTERN)
    if not require_stars:
        has_valid_stars = has_valid_stars | stars.isNull() | (trim(stars) == "")
    is_header = col("raw_line") == RATINGS_HEADER
    status = (
        when(is_header, STATUS_HEADER)
        .when(~size(fields).between(3 if require_stars else 2, 3), "bad_fields")
        .when(~has_valid_stars, "bad_stars")
        .otherwise(STATUS_OK)
    )
    values = {
        "user_id": get(fields, 0),
        "business_id": get(fields, 1),
        "stars": stars.try_cast("double"),
    }
    return _with_status_and_values(
        lines if keep_headers else lines.filter(~is_header), status, values
    )


def parse_pairs(lines: DataFrame, header: str | None = None) -> DataFrame:
    """Parse ``user_id,business_id`` lines, ignoring any further fields.

    Every line equal to ``header`` is dropped; by default that is the first line, whatever it
    holds. The status is ``bad_fields`` for a line without a comma.
    """
    if header is None:
        header = lines.agg(min_by("raw_line", "line_no")).first()[0]
    fields = split("raw_line", ",", 3)
    return _with_status_and_values(
        lines.filter(col("raw_line") != lit(header)),
        when(size(fields) < 2, "bad_fields").otherwise(STATUS_OK),
        {"user_id": get(fields, 0), "business_id": get(fields, 1)},
    )


def _parse_json_objects(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_object`` (the line's ``keys`` as variants, or null) and ``_intact`` (all were parsed).

    Spark's JSON parser is lenient in two ways that matter here. It coerces between strings and
    numbers, so fields are read as variants, which preserve their JSON type. It also ignores content
    after the first value, so each line is wrapped in an array that ends with a sentinel derived
    from its hash. The sentinel is the second element only if the line is exactly one value.
    """
    fields_ddl = ", ".join(f"`{key}`: VARIANT" for key in keys)
    wrapped_json = expr(
        """concat('{"items":[', raw_line, ',{"_seal":', xxhash64(raw_line), '}]}')"""
    )
    schema = f"items ARRAY<STRUCT<{fields_ddl}, _seal: STRING>>, unreadable STRING"
    is_single_value = "size(_json.items) = 2 AND get(_json.items, 1)._seal = string(xxhash64(raw_line))"
    return _with_pushdown_barrier(
        lines, "_json", from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)
    ).selectExpr(
        *lines.columns,
        f"IF({is_single_value}, get(_json.items, 0), NULL) AS _object",
        "_json.unreadable IS NULL AS _intact",
    )


def _with_pushdown_barrier(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a generator, so predicate pushdown cannot inline it in filters."""
    return rows.withColumn(name, explode(array(value)))


def parse_records(
    lines: DataFrame,
    fields: Sequence[Field],
    json_keys: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse JSON Lines against ``fields``; the status is ``bad_json``, ``bad_field`` or ``ok``.

    ``json_keys`` maps field names to JSON keys, for files that use different names.
    """
    keys = [(json_keys or {}).get(field.name, field.name) for field in fields]
    struct_exprs = ["_object IS NOT NULL AS is_object"]
    checks = [col("_intact")]
    values = {}
    for field, key in zip(fields, keys):
        name = field.name
        cast_type = "STRING" if field.type == "DATE" else field.type
        struct_exprs += [
            f"schema_of_variant(_object.`{key}`) AS {name}_type",
            f"try_cast(_object.`{key}` AS {cast_type}) AS {name}",
        ]
        checks.append(
            expr(
                f"""CASE WHEN _record.{name}_type IS NULL THEN {field.optional}
                         WHEN _record.{name}_type = 'VOID' THEN {field.nullable}
                         ELSE _record.{name}_type RLIKE '^({_JSON_TYPES[field.type]})' END"""
            )
        )
        values[name] = expr(f"_record.{name}")
        if field.type == "DATE":
            values[name] = parse_date(values[name])
            checks.append(values[name].isNotNull())
    record = expr(f"struct({', '.join(struct_exprs)})")
    records_df = _with_pushdown_barrier(
        _parse_json_objects(lines, keys), "_record", record
    )
    status = when(~col("_record.is_object"), "bad_json").when(
        reduce(and_, checks), STATUS_OK
    )
    parsed_df = _with_status_and_values(
        records_df, status.otherwise("bad_field"), values
    )
    return parsed_df.drop("_object", "_intact", "_record")


def parse_users(
    lines: DataFrame,
    json_keys: Mapping[str, str] | None = None,
    require_date: bool = True,
) -> DataFrame:
    """Parse user profiles. If ``require_date`` is false, ``member_since`` may be any string."""
    relaxed_fields = [
        replace(f, type="STRING") if f.type == "DATE" else f for f in USER_FIELDS
    ]
    return parse_records(
        lines, USER_FIELDS if require_date else relaxed_fields, json_keys
    )


def parse_businesses(
    lines: DataFrame, json_keys: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse business profiles."""
    return parse_records(lines, BUSINESS_FIELDS, json_keys)


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the typed records of the valid lines."""
    return parsed_df.filter(col("status") == STATUS_OK).drop("status", "raw_line")


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text, for a quarantine table."""
    return parsed_df.filter(col("status") != STATUS_OK).select(
        "line_no", "status", "raw_line"
    )


def judge_rows(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Validate typed profiles, adding the ``status`` they would get if parsed from JSON Lines."""
    checks = [col(field.name).isNotNull() for field in fields if not field.nullable]
    checks += [parse_date(col(f.name)).isNotNull() for f in fields if f.type == "DATE"]
    return rows.withColumn(
        "status", when(reduce(and_, checks), STATUS_OK).otherwise("bad_field")
    )


def judge_ratings(rows: DataFrame, require_stars: bool = True) -> DataFrame:
    """Validate typed ratings, adding the ``status`` they would get if parsed from CSV."""
    has_valid_stars = coalesce(
        col("stars").between(MIN_STARS, MAX_STARS), lit(not require_stars)
    )
    status = when(isnull("user_id") | isnull("business_id"), "bad_fields").when(
        has_valid_stars, STATUS_OK
    )
    return rows.withColumn("status", status.otherwise("bad_stars"))


class BadRecordError(ValueError):
    """Raised when a strictly validated input has a record with a missing or malformed field."""


def require_valid(parsed_df: DataFrame, source: str) -> None:
    """Raise ``BadRecordError`` for the first invalid line, if any."""
    invalid_df = parsed_df.filter(~col("status").isin(STATUS_OK, STATUS_HEADER)).select(
        "line_no", "status"
    )
    if first_invalid := invalid_df.orderBy("line_no").first():
        raise BadRecordError(
            f"{source}, line {first_invalid.line_no}: {first_invalid.status}"
        )
