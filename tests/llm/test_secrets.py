"""Tests for secret detection and redaction. All credentials in this file are fake."""

import random
import re
import string
import sysconfig
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from routelake.llm.queries import secret_scan
from routelake.llm.secrets import find_secrets, redact_secrets, text_p_value
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS, TEXT_SCHEMA, table
from tests.support import assert_rows

HEX_TOKEN = "04dbebab91ab85687d33eeaaf9ac699e"
BASE62 = string.ascii_letters + string.digits
RANDOM_TOKEN = "".join(random.Random(5).choices(BASE62, k=32))

NON_SECRET_TOKENS = [
    "Donaudampfschifffahrtsgesellschaftskapitaen",
    "INTERNATIONALIZATIONSTRATEGY",
    "AbstractSingletonProxyFactoryBean",
    "getElementsByTagNameAndNamespace2",
    "my-service-v2-production-eu-west-1",
    "com/en/articles/2024/how-to-bake-bread",
    "THE_MAXIMUM_NUMBER_OF_RETRIES_2",
    "123e4567-e89b-12d3-a456-426614174000",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "A1A1A1A1A1A1A1A1A1A1A1A1A1A1A1A1",
    "-" * 80,
]


def collect_secret_spans(spark, texts):
    secrets_df = find_secrets(table(spark, TEXT_SCHEMA, list(enumerate(texts)))).select(
        "doc_id", "secrets"
    )
    return [
        [tuple(span) for span in spans] for _, spans in sorted(secrets_df.collect())
    ]


def test_pattern_detection_matches_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_key",
        "PassWord",
        "secret",
        "=",
        ": ",
        '"',
        " ",
        "AKIA",
        "😀",
        "\n",
    ]
    fragments += ["ſecret=", "A1B2C3D", "abc123", HEX_TOKEN, "/x-y.z"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(60)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token: secret : abcdefghijklmnop",
        f"{HEX_TOKEN[:16]} " * 3000,
    ]
    for text, spans in zip(texts, collect_secret_spans(spark, texts)):
        assert [
            span for span in spans if span[2] != "random"
        ] == brute_force.find_secrets_by_pattern(text)


def test_scan_assignment_span_starts_at_key_name(spark, tmp_path):
    expected_by_text = {
        f'😀 Token = "{HEX_TOKEN}"': (1, 0, 1, "assign:2:43,hex:11:43"),
        "my_api_key:AKIA0123456789ABCD": (1, 1, 0, "assign:3:29,access:11:29"),
        f"secret={RANDOM_TOKEN}": (1, 0, 0, "assign:0:39"),
        "password=elevenchars passwd=twelve-chars": (1, 0, 0, "assign:21:40"),
        None: (0, 0, 0, ""),
    }
    table(spark, TEXT_SCHEMA, list(enumerate(expected_by_text))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (doc_id, *counts, brute_force.sha256(spans), spans, 0)
        for doc_id, (*counts, spans) in enumerate(expected_by_text.values())
    ]
    assert_rows(secret_scan(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "alphabet",
    [
        BASE62,
        BASE62 + "+/",
        BASE62 + "-_",
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ],
)
def test_detects_random_tokens_in_each_encoding(spark, alphabet):
    rng = random.Random(alphabet)
    tokens = [
        "".join(rng.choices(alphabet, k=length)) for length in [24, 32, 40, 64] * 25
    ]
    spans_per_text = collect_secret_spans(spark, [f"é {token}." for token in tokens])
    hits = [
        (2, 2 + len(token), "random") in spans
        for token, spans in zip(tokens, spans_per_text)
    ]
    assert sum(hits) >= 0.95 * len(tokens)


def test_words_and_identifiers_are_not_flagged(spark):
    assert collect_secret_spans(
        spark, [*NON_SECRET_TOKENS, " ".join(NON_SECRET_TOKENS)]
    ) == [[]] * (len(NON_SECRET_TOKENS) + 1)


def compute_p_values(spark, tokens):
    tokens_df = table(spark, TEXT_SCHEMA, list(enumerate(tokens)))
    return dict(tokens_df.select("text", text_p_value(F.col("text"))).collect())


def test_p_values_bound_false_positive_rate_on_held_out_identifiers(spark):
    headers = Path(sysconfig.get_path("include")).rglob("*.h")
    words = (
        re.findall(r"\w{20,}", file.read_text(errors="ignore"), re.ASCII)
        for file in headers
    )
    identifiers = sorted(set().union(*words))
    if len(identifiers) < 2000:
        pytest.skip("Python's C headers are not installed")
    p_values = compute_p_values(spark, identifiers).values()
    for alpha in (0.05, 0.01, 0.001):
        assert sum(p <= alpha for p in p_values) <= alpha * len(identifiers)


def test_p_values_match_brute_force(spark):
    rng, expected = random.Random(0), {}
    alnum_classes = [string.digits, string.ascii_uppercase, string.ascii_lowercase]
    for char_classes in (
        [string.digits, "abcdef"],
        alnum_classes[::2],
        alnum_classes,
        [*alnum_classes, "-_"],
    ):
        for length in (20, 33, 90):
            # Append the last character of each class so the token cannot match a narrower encoding.
            token = "".join(
                rng.choices("".join(char_classes), k=length)
                + [c[-1] for c in char_classes]
            )
            expected[token] = brute_force.compute_text_p_value(token, char_classes)
    expected |= {
        word: brute_force.compute_text_p_value(word, alnum_classes)
        for word in NON_SECRET_TOKENS[2:4]
    }
    assert compute_p_values(spark, expected) == pytest.approx(expected, abs=2e-4)


def test_detects_very_long_token(spark):
    token = "".join(random.Random(0).choices(BASE62, k=1_000_000))
    assert (2, 1_000_002, "random") in collect_secret_spans(spark, [f"a {token} b"])[0]


def test_detection_threshold_tightens_with_candidate_count(spark):
    short_token = RANDOM_TOKEN[:20]
    noise = " ".join(NON_SECRET_TOKENS * 40)
    short_spans, noisy_short_spans, noisy_long_spans = collect_secret_spans(
        spark, [short_token, f"{short_token} {noise}", f"{RANDOM_TOKEN} {noise}"]
    )
    assert short_spans == [(0, 20, "random")] and noisy_short_spans == []
    assert noisy_long_spans == [(0, 32, "random")]


def test_redaction_merges_overlaps_and_preserves_other_content(spark):
    rows = [
        (1, f'😀 token = "{HEX_TOKEN}" and {RANDOM_TOKEN}\n{HEX_TOKEN}', 0),
        (2, f"secret=x.{HEX_TOKEN}.y!", 0),
        (3, "clean", 0),
        (3, "clean", 0),
        (None, None, None),
    ]
    documents_df = table(spark, f"{TEXT_SCHEMA}, n_chars bigint", rows)
    redacted_df = redact_secrets(documents_df, length_column="n_chars")
    assert redacted_df.dtypes == documents_df.dtypes
    assert_rows(
        redacted_df.select("doc_id", "text", "n_chars"),
        [
            (1, '😀 token = "[SECRET]" and [SECRET]\n[SECRET]', 42),
            (2, "secret=[SECRET]!", 16),
            *rows[2:],
        ],
    )
    assert find_secrets(redacted_df).filter(F.size("secrets") > 0).isEmpty()


def test_empty_table(spark):
    assert redact_secrets(table(spark, TEXT_SCHEMA, [])).isEmpty()
