"""Tests for removing boilerplate lines that recur across a host's pages."""

import random
from collections import Counter

from starcast.cluster import create_small_df
from starcast.llm.boilerplate import remove_boilerplate, url_host
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    to_multiset,
    make_documents,
    with_conflicting_columns,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed_lines")


def reference_remove_boilerplate(
    rows: list[tuple], max_ratio: float, min_pages: int
) -> Counter:
    def strip_line(line: str) -> str:
        return line.strip(" \t\r\v\f")

    pages = [
        (i, text, host, text.split("\n") if text else []) for i, text, _, host in rows
    ]
    pages_per_host = Counter(host for _, _, host, _ in pages)
    pages_per_line = Counter(
        (host, line)
        for *_, host, lines in pages
        for line in set(map(strip_line, lines))
    )
    boilerplate = {
        (host, line)
        for (host, line), n in pages_per_line.items()
        if line and n >= min_pages and n / pages_per_host[host] > max_ratio
    }
    expected = Counter()
    for doc_id, text, host, lines in pages:
        content_lines = [
            line for line in lines if (host, strip_line(line)) not in boilerplate
        ]
        expected[
            doc_id,
            text and "\n".join(content_lines),
            len(lines),
            len(lines) - len(content_lines),
        ] += 1
    return expected


def test_removes_line_only_on_hosts_where_it_exceeds_max_ratio(spark):
    rows = [
        (1, "menu\nhalf\nown\n\n menu\r", "en", "a"),
        (2, "half\nmenu\n", "en", "a"),
        (3, "menu", "en", "a"),
        (4, "twice\ntwice\ntwice\n", "en", "a"),
        (5, "menu\nalone on its host", "en", "b"),
    ]
    actual = remove_boilerplate(
        make_documents(spark, rows), max_ratio=0.5, min_pages=2
    ).collect()
    assert sorted(to_multiset(actual, *RESULT_COLUMNS)) == [
        (1, "half\nown\n", 5, 2),
        (2, "half\n", 3, 1),
        (3, "", 1, 1),
        (4, "twice\ntwice\ntwice\n", 4, 0),
        (5, "menu\nalone on its host", 2, 0),
    ]


def test_matches_reference_on_edge_cases_with_skewed_host(spark, everything_is_large):
    rng = random.Random(10)

    def random_page(n_lines: int) -> str:
        return "\n".join(f"line {int(rng.paretovariate(0.4))}" for _ in range(n_lines))

    texts = (
        [random_page(rng.randrange(9)) for _ in range(300)]
        + [random_page(100_000)]
        + EDGE_CASE_TEXTS * 6
    )
    rows = [
        (
            rng.choice([None, 0, index]),
            text,
            None,
            rng.choice(["hot", "hot", "hot", "", None]),
        )
        for index, text in enumerate(texts)
    ]
    rows += rows[:20]
    docs = with_conflicting_columns(make_documents(spark, rows))
    actual = remove_boilerplate(docs, max_ratio=0.1).collect()
    assert to_multiset(actual, *RESULT_COLUMNS) == reference_remove_boilerplate(
        rows, 0.1, 5
    )
    assert_conflicting_columns_preserved(actual)


def test_avoids_quadratic_time_on_long_boilerplate_pages(spark):
    boilerplate = "\n".join(f"line {i}" for i in range(2**16))
    actual = remove_boilerplate(
        make_documents(spark, [f"{boilerplate}\n{n}" for n in range(5)])
    ).collect()
    assert [row.text for row in sorted(actual)] == list("01234")


def test_handles_empty_input(spark):
    assert (
        remove_boilerplate(make_documents(spark, []), host=url_host("source")).collect()
        == []
    )


def test_url_host_extracts_normalized_host(spark):
    expected_hosts = {
        "HTTPS://user@WWW.Example.org:8080/a b?c=//d": "example.org",
        "//m.example.org#top": "m.example.org",
        "no address": "",
        None: None,
    }
    urls_df = create_small_df(spark, [(url,) for url in expected_hosts], "url STRING")
    assert dict(urls_df.select("url", url_host("url")).collect()) == expected_hosts
