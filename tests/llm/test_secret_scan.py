import math
import random
import string
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from phonolink.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    SecretScanner,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.llm import brute_force
from tests.llm.helpers import (
    sort_rows,
    create_documents_df,
    edge_case_rows,
    get_executed_plan,
)

# All keys and passwords in this file are synthetic test data.
RANDOM_KEY = "q7Zp2LxV9tRk4WmB8sYd3HfN"
HEX_KEY = "9b0b3c6a43eb78aa99cbd7049c572391"
SCANNER = SecretScanner(CHARACTER_CLASSES, ALLOW_LIST)


@settings(deadline=None)
@given(st.text("abAB12+", max_size=60), st.integers(1, 12))
def test_incremental_entropy_matches_full_recomputation(text, window_size):
    windows = [text[i : i + window_size] for i in range(len(text) - window_size + 1)]
    entropies = [
        -sum(
            n / window_size * math.log2(n / window_size)
            for n in Counter(window).values()
        )
        for window in windows
    ]
    class_counts = [
        sum(
            any(map(predicate, window))
            for predicate in (str.isupper, str.islower, str.isdigit)
        )
        for window in windows
    ]
    assert list(window_entropies(text, window_size)) == [
        (pytest.approx(entropy, abs=1e-9), n)
        for entropy, n in zip(entropies, class_counts)
    ]


def test_known_patterns_match_brute_force_on_edge_cases(spark):
    texts = [
        f'😀é token = "{HEX_KEY}"',
        "PassWord:short apiKEY='long-enough' api_key\"  =  abcdefg",
        "token=secret=abc passwd=token",
        "toKen=abcdefghij ſecret=abcdefghij",
        "AKIA12345678901 xAKIAEXAMPLEEXAMPLE1 " + "0" * 31 + " " + "0" * 32,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    results = find_secrets(create_documents_df(spark, rows)).collect()
    pattern_matches = [
        (doc_id, [secret[:3] for secret in secrets if "entropy" not in secret.kind])
        for doc_id, secrets in results
    ]
    assert sort_rows(pattern_matches) == sort_rows(
        (doc_id, brute_force.find_known_secrets(text)) for doc_id, text in rows
    )


def test_redact_all_handles_sliced_arrow_array():
    batch = pa.array(["clean " * 50, "clean", HEX_KEY])
    assert SCANNER.redact_all(batch[1:], "x").to_pylist() == [None, "x"]


def test_sliding_window_detects_key_in_low_entropy_padding():
    padded_key = "A" * 80 + RANDOM_KEY + "A" * 80
    assert SCANNER.find(f"é {padded_key}.") == [
        ("entropy_base64", 2, 2 + len(padded_key), 2)
    ]


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ],
)
def test_detects_random_keys_with_high_recall(alphabet):
    rng = random.Random(1)
    assert (
        sum(
            bool(SCANNER.find("".join(rng.choices(alphabet, k=40)))) for _ in range(200)
        )
        >= 194
    )


@pytest.mark.parametrize(
    "harmless",
    [
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "/usr/local/share/documentation/index",
        "3F2504E0-4f89-11D3-9a0c-0305E82C3301",
        f"sha256-{RANDOM_KEY}",
        string.ascii_letters + string.digits,
    ],
)
def test_ignores_words_identifiers_and_allow_listed_strings(harmless):
    assert SCANNER.find(harmless) == []


def test_allow_list_suppresses_entropy_findings_but_not_known_patterns():
    lenient_scanner = SecretScanner(CHARACTER_CLASSES, [RANDOM_KEY, HEX_KEY])
    assert [kind for kind, *_ in SCANNER.find(f"{RANDOM_KEY} {HEX_KEY}")] == [
        "entropy_base64",
        "hex",
    ]
    assert [kind for kind, *_ in lenient_scanner.find(f"{RANDOM_KEY} {HEX_KEY}")] == [
        "hex"
    ]


def test_redaction_replaces_only_secret_values(spark):
    docs_df = create_documents_df(
        spark, [(1, f'é token = "{HEX_KEY}" and {RANDOM_KEY}.'), *edge_case_rows()]
    )
    redacted_df = redact_secrets(docs_df)
    expected_df = create_documents_df(
        spark, [(1, 'é token = "[REDACTED]" and [REDACTED].'), *edge_case_rows()]
    )
    assert redacted_df.columns == docs_df.columns
    assert sort_rows(redacted_df.collect()) == sort_rows(expected_df.collect())


def test_handles_empty_input_and_avoids_shuffle(spark):
    assert (
        find_secrets(create_documents_df(spark, [])).collect()
        == redact_secrets(create_documents_df(spark, [])).collect()
        == []
    )
    assert "Exchange" not in get_executed_plan(
        find_secrets(spark.range(3).selectExpr("id AS doc_id", "'a' AS text"))
    )
