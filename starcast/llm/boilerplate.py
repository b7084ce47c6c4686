"""Remove the lines that a site repeats on many of its pages. Built-in functions only.

Lines are counted per host as pairs of hashes, summed in each task before the shuffle, so a large
host or a ubiquitous line burdens no single task. Each page is then joined to its host's list of
boilerplate lines and filters its text in place; texts are never exploded and reassembled.

That list doesn't grow with the host: no more than ``1 / max_ratio`` times the lines of its average
page can each be on that share of its pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    btrim,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    lit,
    log2,
    lower,
    make_valid_utf8,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from starcast.llm.frames import settle, nest_columns, clean_text, unnest_columns
from starcast.operators.lookup import get_hot_keys, join_dimensions

_WHITESPACE_CHARS = " \t\r\v\f"


def url_host(url: str | Column) -> Column:
    """A URL's host in lower case and without a leading ``www.``; empty if it has none."""
    host = (
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
    )
    return regexp_extract(lower(url), host, 1)


def _line_hash(line: Column) -> Column:
    return xxhash64(btrim(line, lit(_WHITESPACE_CHARS)))


def _sorted_array_contains(key: Column, ordered: Column) -> Column:
    """Whether a sorted array, which may be null, holds ``key``; a binary search."""

    def advance(place: Column, power: Column) -> Column:
        further = place + F.pow(2, power).cast("int")
        return when(get(ordered, further) <= key, further).otherwise(place)

    powers = sequence(floor(log2(array_size(ordered))), lit(0))
    return get(ordered, aggregate(powers, lit(0), advance)).eqNullSafe(key)


def remove_boilerplate(
    docs: DataFrame,
    host: str | Column = "source",
    *,
    max_ratio: float = 0.02,
    min_pages: int = 5,
    text_column: str = "text",
) -> DataFrame:
    """Drop each line that more than ``max_ratio`` of its host's pages contain.

    A line must also be on ``min_pages`` pages, or a small host would lose everything. Blanks around
    a line are ignored. Every row stays, with its text rewritten and with ``n_lines`` and
    ``n_removed_lines`` added.

    Each row is a page, also a repeated one, and counts once for a line that it has twice. Rows with
    a null host form one host. A line with a ratio of exactly ``max_ratio`` stays, as do blank
    lines. A null text stays null; like an empty one, it has no lines.
    """
    host = xxhash64(host).alias("host")
    hosts = settle(docs.groupBy(host).agg(count("*").alias("host_pages")))
    hot = get_hot_keys(hosts, "host", "host_pages")

    keys = array_distinct(transform(split(clean_text(text_column), "\n"), _line_hash))
    frequent = (
        docs.select(
            host, explode(array_remove(keys, _line_hash(lit("")))).alias("line")
        )
        .groupBy("host", "line")
        .agg(count("*").alias("n_pages"))
        .filter(col("n_pages") >= min_pages)
    )
    boilerplate = settle(
        join_dimensions(frequent, (hosts, "host", hot), how="inner")
        .filter(col("n_pages") / col("host_pages") > max_ratio)
        .groupBy("host")
        .agg(sort_array(collect_list("line")).alias("unwanted"))
    )

    # The hash of the text is what spreads the pages of a hot host, should they be shuffled.
    pages = nest_columns(docs, host=host, spread=xxhash64(text_column))
    text = col("row")[text_column].cast("string")
    unwanted = col("unwanted")
    cleaned = (
        join_dimensions(pages, (boilerplate, "host", hot))
        .withColumn("lines", split(make_valid_utf8(text), "\n"))
        .withColumn(
            "wanted",
            F.filter(
                "lines",
                lambda line: ~_sorted_array_contains(_line_hash(line), unwanted),
            ),
        )
    )
    n_lines, n_wanted = (
        when(text != "", size(lines)).otherwise(0).cast("long")
        for lines in ("lines", "wanted")
    )
    return unnest_columns(
        cleaned,
        **{text_column: array_join("wanted", "\n")},
        n_lines=n_lines,
        n_removed_lines=n_lines - n_wanted,
    )
