"""Test the corpus queries on the sample tables against reference implementations."""

import html
import re
from collections import Counter
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from starcast.llm import queries, queries_sql
from tests.llm.corpus import load_reference_tokenizer, split_words
from tests.llm.test_kneser_ney import ReferenceKneserNey
from tests.llm.test_near_duplicates import brute_force_groups
from tests.llm.test_packing import count_gapless_sequences
from tests.llm.test_quality import reference_quality_counts
from tests.support import assert_matches_sql, get_physical_plan


@pytest.fixture(scope="module")
def tables(data_dir):
    return str(Path(data_dir).with_name("sf0.001"))


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(tables):
    return read_column_by_id(tables, "documents", "text")


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, tables, texts
):
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 10 == 0}
    reference = ReferenceKneserNey(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 3
    )
    rows = queries.language_model_scores(spark, tables).collect()
    held_out_rows = [row for row in rows if row.held_out]
    assert (
        len(rows) == len(texts)
        and {row.doc_id for row in held_out_rows} == held_out_ids
    )
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )
    for row in sorted(held_out_rows, key=lambda row: row.n_tokens)[:3]:
        actual = [row.n_tokens, row.n_known, row.base_score, row.score, row.perplexity]
        assert actual == pytest.approx(reference.row(texts[row.doc_id]))
        assert row.train_tokens == reference.unigrams.total()


def test_near_duplicate_groups(spark, tables, texts):
    actual = Counter(map(tuple, queries.near_duplicate_groups(spark, tables).collect()))
    assert actual == brute_force_groups(texts, 4)


def test_hamming_search_has_full_recall(spark, data_dir):
    result_df = queries.hamming_neighbours(spark, data_dir)
    assert_matches_sql(result_df, data_dir, queries_sql.HAMMING_NEIGHBOURS)


def test_page_texts_match_article_blocks(spark, tables):
    def parse_article(page: str) -> str:
        blocks = re.search("<article>(.*)</article>", page, re.DOTALL)[1].split("<p>")
        block_texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, block_texts))

    pages = read_column_by_id(tables, "pages", "html")
    actual = dict(queries.page_texts(spark, tables).select("page_id", "text").collect())
    assert actual == {page_id: parse_article(page) for page_id, page in pages.items()}


def test_secret_findings(spark, data_dir):
    texts = read_column_by_id(data_dir, "documents", "text")
    rows = queries.secret_findings(spark, data_dir).collect()
    assert len(rows) == len(texts) and any(row.n_hex for row in rows)
    for row in rows:
        spans = [
            f"{kind}:{match.start(1 if kind == 'hex' else 0)}:{match.end(1)}"
            for match in re.finditer('(?i)token = "([0-9a-f]+)"', texts[row.doc_id])
            for kind in ("assign", "hex")[: 1 + match[1].islower()]
        ]
        assert ",".join(spans) in row.spans and row.base_sha256 == sha256_hex(row.spans)
        assert row.n_assign + row.n_access + row.n_hex == row.spans.count(":") / 2


def test_secret_findings_lists_full_matches_sorted_by_start_offset(spark, tmp_path):
    # These are fake test credentials. The first hex match includes the leading "a" of "apikey".
    rows = [(1, "é Token = 'made-up'"), (2, "0" * 24 + "apikey=" + "f" * 24), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    actual = sorted(queries.secret_findings(spark, str(tmp_path)).collect())
    expected = ["assign:2:18", "hex:0:25,assign:24:55,hex:31:55", ""]
    assert [(row.spans, row.base_sha256) for row in actual] == [
        (s, sha256_hex(s)) for s in expected
    ]


def test_boilerplate_removal_matches_sql_without_python_udfs(
    spark, data_dir, written_plans
):
    result_df = queries.texts_without_boilerplate(spark, data_dir)
    assert_matches_sql(result_df, data_dir, queries_sql.TEXTS_WITHOUT_BOILERPLATE)
    assert not re.search(
        "Python|Arrow|Pandas|RDD",
        "".join([*written_plans, get_physical_plan(result_df)]),
    )


def test_quality_verdicts_match_labels_without_python_udfs(
    spark, data_dir, written_plans
):
    texts = read_column_by_id(data_dir, "documents", "text")
    labels = read_column_by_id(data_dir, "labels", "quality")
    result_df = queries.quality_verdicts(spark, data_dir)
    rows = result_df.collect()
    assert len(rows) == len(texts)
    assert all(row[1:7] == reference_quality_counts(texts[row.doc_id]) for row in rows)
    labelled_rows = [
        row for row in rows if row.doc_id in labels and not row.base_failed
    ]
    matches_label = [row.kept == labels[row.doc_id] for row in labelled_rows]
    assert np.mean(matches_label) > 0.98
    assert not re.search(
        "Python|Arrow|Pandas|RDD",
        "".join([*written_plans, get_physical_plan(result_df)]),
    )


def test_token_digests_and_packed_pieces(spark, tables, texts):
    tokenizer = load_reference_tokenizer()
    ids_by_doc = {doc_id: tokenizer.encode(text).ids for doc_id, text in texts.items()}
    assert sorted(queries.token_digests(spark, tables).collect()) == sorted(
        (
            doc_id,
            len(ids_by_doc[doc_id]),
            sha256_hex(",".join(map(str, ids_by_doc[doc_id]))),
            sha256_hex(text),
        )
        for doc_id, text in texts.items()
    )
    pieces = queries.packed_pieces(spark, tables).collect()
    for piece in pieces:
        tokens = np.array([*ids_by_doc[piece.doc_id], 2], "<u4")
        assert piece.ids_crc32 == crc32(tokens[piece.start :][: piece.length])
    n_tokens = sum(len(ids) + 1 for ids in ids_by_doc.values())
    assert sum(piece.length for piece in pieces) == n_tokens
    assert count_gapless_sequences(pieces, 1024) < 1.03 * n_tokens / 1024


def test_long_lines_are_deduplicated(spark, tables, texts):
    def count_long_lines(texts) -> Counter:
        lines = (line for text in texts for line in text.split("\n"))
        return Counter(line for line in lines if len(split_words(line)) > 50)

    rows = queries.texts_without_repeats(spark, tables).collect()
    assert max(count_long_lines(texts.values()).values()) > 1
    assert max(count_long_lines(row.text for row in rows).values()) == 1
    assert sum(row.text == texts[row.doc_id] for row in rows) > len(texts) / 2
