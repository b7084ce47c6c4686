"""Test the corpus pipeline on synthetic documents designed to exercise each stage."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    to_multiset,
    make_documents,
    load_reference_tokenizer,
    random_sentence,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(23)
    clean_texts = [random_sentence(rng, rng.randrange(80, 900)) for _ in range(40)]
    footer = random_sentence(rng, 12)
    secret_template = (
        f'{random_sentence(rng, 90)} password = "{{}}" {random_sentence(rng, 90)}'
    )
    texts = [
        *(f"{text}\n{footer}" for text in clean_texts[:20]),
        *clean_texts[20:],
        secret_template.format("made-up-for-the-test"),
        "too short",
        random_sentence(rng, 200).replace(" ", " ### "),
        footer,
        clean_texts[0],
        f"{clean_texts[30]} and a tail",
    ]
    docs = make_documents(spark, texts).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    ids_by_doc = defaultdict(list)
    for piece in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()):
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    tokenizer = load_reference_tokenizer()
    decoded = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()}
    assert decoded == dict(
        enumerate([*clean_texts, secret_template.format("[REDACTED]")])
    )


LONG_ROW = (None, random_sentence(random.Random(24), 60_000))
EDGE_CASE_ROWS = [LONG_ROW, LONG_ROW, *((1, text) for text in EDGE_CASE_TEXTS)]
EXPECTED_ROWS_BY_STAGE = {
    "quality_rules": [LONG_ROW, LONG_ROW],
    "line_dedup": EDGE_CASE_ROWS,
    "near_dedup": EDGE_CASE_ROWS[1:],
    "secret_scan": [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
}


@pytest.fixture(scope="module")
def odd_documents(spark):
    docs = make_documents(spark, [(*row, None, None) for row in EDGE_CASE_ROWS])
    return with_conflicting_columns(
        docs.withColumn("n_chars", length("text").cast("long"))
    )


@pytest.mark.parametrize("name", EXPECTED_ROWS_BY_STAGE)
def test_text_stage_handles_edge_cases_and_empty_input(spark, odd_documents, name):
    result = STAGES[name](spark, odd_documents, "")
    rows = result.collect()
    assert result.dtypes == odd_documents.dtypes
    assert to_multiset(rows, "doc_id", "text") == Counter(EXPECTED_ROWS_BY_STAGE[name])
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )
    assert_conflicting_columns_preserved(rows)
    assert STAGES[name](spark, odd_documents.limit(0), "").collect() == []


def test_packing_stage_handles_edge_cases_and_empty_input(spark, odd_documents):
    assert STAGES["packing"](spark, odd_documents, "").filter(
        "piece = 0"
    ).count() == len(EDGE_CASE_ROWS)
    assert STAGES["packing"](spark, odd_documents.limit(0), "").collect() == []
