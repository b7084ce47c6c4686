"""Render model parameters as SQL literals, so any number of values takes a single JVM call."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def double_sql(value: float | None) -> str:
    """Return the exact SQL literal for a double, including null, NaN and infinity."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def double_array(values: Iterable[float | None]) -> Column:
    """A constant ``ARRAY<DOUBLE>``."""
    return expr(f"CAST(array({', '.join(map(double_sql, values))}) AS ARRAY<DOUBLE>)")
