"""Synthetic test documents, and edge cases that every operator must handle."""

import os
import random
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from starcast.cluster import create_small_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "One word only\x1c\x85",
    "ÉCOLE école İ K \U0001f600 a\x00b",
    "x" * 33 + " " + "x" * 32 + "y " + "x" * 300,
    "\n\nline\r\nline\r\n",
]

# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "row result id id_key content_key node group host line lines words span cut scores a.b".split()


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = (
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "") if lower else text
    )
    return re.findall("[^ \t-\r]+", text or "")


def random_words(rng: random.Random, count: int, vocabulary: int = 20_000) -> list[str]:
    """Sample words of two to eight letters uniformly from a vocabulary of the given size."""
    word_ids = (rng.randrange(vocabulary) for _ in range(count))
    digits_to_letters = str.maketrans("0123456789", "etaoinshrd")
    return [f"{n:02d}".translate(digits_to_letters) + "xyz"[: n % 4] for n in word_ids]


def random_sentence(rng: random.Random, n_words: int, vocabulary: int = 20_000) -> str:
    """Generate a sentence of random words that ends with a period."""
    return " ".join(random_words(rng, n_words, vocabulary)) + "."


def make_documents(spark, rows: list) -> DataFrame:
    """Build a DataFrame from texts (given sequential IDs) or ``(doc_id, text[, lang, source])``."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return create_small_df(
        spark, [(*row, "en", "site")[:4] for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the ``CONFLICTING_COLUMNS``, each with its own name as a literal value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows: list) -> None:
    """Assert that ``rows`` is non-empty and the ``CONFLICTING_COLUMNS`` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def to_multiset(rows, *columns: str) -> Counter:
    """Return the given columns of collected rows as a multiset of tuples."""
    return Counter(tuple(row[column] for column in columns) for row in rows)


def load_reference_tokenizer() -> Tokenizer:
    """Load the default vocabulary with the ``tokenizers`` library."""
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
