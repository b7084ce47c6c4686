"""Tests for secret scanning. All credentials in this file are fake."""

import random
import string

from starcast.llm.secret_scan import SecretScanner, novelty_score
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_documents,
    random_sentence,
    with_conflicting_columns,
)

RNG = random.Random(9)
HEX = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def random_string(
    length: int, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(RNG.choices(alphabet, k=length - 1)) + "7"


def scan_secrets(
    spark, texts: list, scanner: SecretScanner = SecretScanner()
) -> list[list[tuple]]:
    rows = sorted(scanner.find(make_documents(spark, texts)).collect())
    return [[(s.kind, row.text[s.start : s.end]) for s in row.secrets] for row in rows]


def test_detects_secrets_by_pattern(spark):
    cases = {
        '\U0001f600é "API_Key" : "abc.def"': [("assign", "abc.def")],
        "password=short and passwd='long-enough'": [("assign", "long-enough")],
        "token=token: abcdefgh": [],
        "secret=password=abcdef": [("assign", "password=abcdef")],
        "toKen=abcdefgh, token\t=abcdefgh": [],
        f"token = {HEX}": [("assign", HEX), ("hex", HEX)],
        f"{HEX[:23]} x{HEX[:24]}x": [("hex", HEX[:24])],
        f"{ACCESS_KEY[:-1]} {ACCESS_KEY.lower()} {ACCESS_KEY}9z": [
            ("access", f"{ACCESS_KEY}9")
        ],
    } | dict.fromkeys(EDGE_CASE_TEXTS, [])
    assert scan_secrets(spark, list(cases)) == list(cases.values())


def test_flags_random_strings_in_sensitive_contexts_as_novel(spark):
    contexts = [
        "Authorization: Bearer {}",
        "signing_key={0} # {0}",
        "connect(user, pwd='{}')",
    ]
    secrets = [random_string(length) for length in (16, 24, 40, 300)]
    secrets += [
        random_string(64, "0123456789ABCDEF"),
        f"{random_string(20)}.{random_string(30)}==",
    ]
    texts = [context.format(secret) for secret in secrets for context in contexts]
    assert scan_secrets(spark, texts) == [
        [("novel", secret)] * context.count("{")
        for secret in secrets
        for context in contexts
    ]


def test_ignores_identifiers_placeholders_and_non_sensitive_contexts(spark):
    benign_texts = [
        "key = settings.DEFAULT_ADMIN_PASSWORD",
        "auth = getAuthenticationTokenProvider2()",
        'private_key = "REPLACE_WITH_YOUR_SECRET"',
        'key: "xxxxxxxxxxxxxxxxxxxxxxxxxxxx"',
        "def frobnicateQuuxWidget(): pass\nsession = frobnicateQuuxWidgetV2",
        "The key to it all is incomprehensibilities",
        "key " + "-" * 200 + "x7",
        f"checksum {random_string(40)}",
        f"a key\n{random_string(40)}",
    ]
    assert scan_secrets(spark, benign_texts) == [[]] * len(benign_texts)


def test_ignores_identifiers_learned_from_corpus(spark):
    ambiguous_text = "auth = zyxglorphVindaloopQwerkins"
    assert scan_secrets(spark, [ambiguous_text]) == [
        [("novel", "zyxglorphVindaloopQwerkins")]
    ]
    other_texts = ["key = zyxglorph(myVindaloop, Qwerkins)"] * 3
    assert scan_secrets(spark, [ambiguous_text, *other_texts]) == [[]] * 4


def test_novelty_score_is_lower_when_primer_contains_string():
    secret = random_string(40)
    assert (
        novelty_score(secret, f"before {secret} after")
        < 0.3
        < 1
        < novelty_score(secret, "something else")
    )


def test_redaction_covers_full_text_and_preserves_all_rows(spark):
    long_text = random_sentence(RNG, 300_000)
    rows = [(None, f"{long_text} token: '{HEX}' {ACCESS_KEY}", None, None)] * 2 + [
        (1, None),
        (1, "key"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    redacted = SecretScanner().redact(docs)
    assert redacted.columns == docs.columns
    actual = redacted.collect()
    masked = f"{long_text} token: '[REDACTED]' [REDACTED]"
    assert [row.text for row in actual] == [masked, masked, "", "key"]
    assert_conflicting_columns_preserved(actual)
    assert (
        scan_secrets(spark, []) == SecretScanner().redact(docs.limit(0)).collect() == []
    )
