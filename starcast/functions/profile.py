"""Parse profile text fields: sign-up dates, friend lists and category lists."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    coalesce,
    datediff,
    lit,
    octet_length,
    replace,
    split,
    transform,
    trim,
    when,
)

# Year-month-day; zero padding is optional for month and day.
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Sentinel value that profiles use for an empty friend list.
_NO_FRIENDS = "None"


def parse_date(text: Column) -> Column:
    """Parse ``text`` as a date, returning null unless the entire string is a valid date."""
    text = text.cast("string")
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def tenure_days(member_since: Column, as_of: date) -> Column:
    """Return the days from the sign-up date to ``as_of``; negative if the sign-up is later."""
    return datediff(lit(as_of.isoformat()).cast("date"), parse_date(member_since))


def friend_count(friends: Column) -> Column:
    """Count comma-separated entries without validating them; 0 for a null or empty list."""
    n_commas = octet_length(friends) - octet_length(replace(friends, lit(",")))
    return when(friends != "", n_commas + 1).otherwise(0)


def friend_ids(friends: Column, user_id: Column) -> Column:
    """Return the distinct user ids in a friend list, excluding the user's own id."""
    tokens = transform(
        split(coalesce(friends, lit("")), ","), lambda token: trim(token)
    )
    return array_except(tokens, array(lit(""), lit(_NO_FRIENDS), user_id))


def category_tokens(categories: Column) -> Column:
    """Split on commas and drop empty tokens, preserving duplicates and whitespace."""
    return array_remove(split(coalesce(categories, lit("")), ","), "")
