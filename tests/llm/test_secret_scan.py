"""Secret scanning tests. All credentials are fake and grant no access."""

import math
import string
import time
from collections import Counter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from orelake.llm.secret_scan import (
    CharacterClass,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_ordered_by_id, create_documents_df

FAKE_SECRET_KEY = "q7Zt2LmX9vB4nR8cW1yH6kP3sD5g"
HEX_STRING = "0a1b2c3d4e5f60718293a4b5"


@given(st.text("abcdefgh01", max_size=40))
def test_incremental_entropy_matches_per_window_entropy(text):
    def entropy(window: str) -> float:
        return -sum(
            count / 8 * math.log2(count / 8) for count in Counter(window).values()
        )

    expected = [entropy(text[i : i + 8]) for i in range(len(text) - 7)]
    assert list(CharacterClass("a-z01", 8, 0).entropies(text)) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize(
    "text, spans",
    [
        ('\U0001f511 PassWord\' :  "abc.ef"', [("assign", 2, 22)]),
        ("APIKEY=abcdef api_key: abcde", [("assign", 0, 13)]),
        ("token=token: abcdef", []),
        ("to\N{KELVIN SIGN}en=abcdef secret\t=abcdef", []),
        ("x" + "AKIA" * 5 + " AKIA" + "A" * 15, [("access", 1, 21)]),
        (f"{HEX_STRING} {'0' * 23}", [("hex", 0, 24)]),
        (f"secret={HEX_STRING}", [("assign", 0, 31), ("hex", 7, 31)]),
        (f"Bearer {FAKE_SECRET_KEY}.", [("entropy", 7, 35)]),
        (f'token = "{FAKE_SECRET_KEY}"', [("assign", 0, 37)]),
        (HEX_STRING.upper(), [("entropy", 0, 24)]),
    ],
)
def test_scanner_returns_expected_spans(text, spans):
    assert SecretScanner().spans(text) == spans


def test_sliding_window_finds_key_in_long_low_entropy_string():
    ((kind, start, end),) = SecretScanner().spans(
        "0z" * 200 + FAKE_SECRET_KEY + "0z" * 200
    )
    assert kind == "entropy" and 385 < start <= 400 and 428 <= end < 443


@pytest.mark.parametrize(
    "harmless",
    [
        "Donaudampfschifffahrtsgesellschaftskapitaenswitwe",
        "THEQUICKBROWNFOXJUMPSOVERLAZYDOGS",
        "parseJsonWithDefaultBackupXMLQuery",
        "src/main/java/org/quickfix/v2/ProxyBuilder_2024-07-01",
        "3f2504e0-4f89-41d3-9a0c-0305e82c3301",
        "request_id=3f2504e0-4f89-41d3-9a0c-0305e82c3301",
        f"{FAKE_SECRET_KEY}EXAMPLE",
        f"sha256-{FAKE_SECRET_KEY}",
        string.ascii_letters + string.digits,
    ],
)
def test_harmless_strings_are_not_flagged(harmless):
    assert SecretScanner().spans(f"see {harmless} here") == []


def test_allowlist_suppresses_entropy_findings_but_not_pattern_matches():
    scanner = SecretScanner(allowed_values=frozenset([FAKE_SECRET_KEY, HEX_STRING]))
    assert scanner.spans(f"{HEX_STRING} {FAKE_SECRET_KEY} build={FAKE_SECRET_KEY}") == [
        ("hex", 0, 24)
    ]


@pytest.mark.parametrize(
    "alphabet",
    [
        string.digits + "ABCDEF",
        string.digits + string.ascii_uppercase,
        string.digits + string.ascii_lowercase,
        string.digits + string.ascii_letters + "+/",
    ],
)
def test_detects_full_span_of_nearly_all_random_keys(alphabet):
    rng, scanner = Random(0), SecretScanner()
    keys = ["".join(rng.choices(alphabet, k=40)) for _ in range(500)]
    assert sum(scanner.spans(key) == [("entropy", 0, 40)] for key in keys) >= 475


def test_scans_long_pathological_strings_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "aB", "Abc", "a/", "1", "token ", "a1/-"):
        SecretScanner().spans(fragment * 30_000 + FAKE_SECRET_KEY)
    assert time.process_time() - start_time < 20


def test_finds_and_redacts_secrets_leaving_other_text_unchanged(spark):
    texts = [f"é secret={HEX_STRING}, {FAKE_SECRET_KEY}!", *EDGE_CASE_TEXTS]
    docs_df = create_documents_df(spark, texts).selectExpr("*", "1 AS secrets")
    spans = [("assign", 2, 33), ("hex", 9, 33), ("entropy", 35, 63)]
    expected = [
        spans,
        *[
            [("hex", 0, 6_000)] if text == "ab" * 3_000 else []
            for text in EDGE_CASE_TEXTS
        ],
    ]
    assert collect_ordered_by_id(find_secrets(docs_df), "secrets") == expected

    expected_edge_cases = [
        "[REDACTED]" if text == "ab" * 3_000 else text for text in EDGE_CASE_TEXTS
    ]
    assert collect_ordered_by_id(redact_secrets(docs_df), "text") == [
        "é [REDACTED], [REDACTED]!",
        *expected_edge_cases,
    ]
