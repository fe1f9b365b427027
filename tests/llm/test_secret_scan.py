"""Tests for pattern-based and novelty-based secret detection. All credentials here are fake."""

import base64
import random
import re
import string
import textwrap

import pyarrow as pa
import pytest

from leaselight.llm.secret_scan import SecretScanner, with_secrets
from tests.llm.corpus import documents, collect_in_id_order, generate_text
from tests.plans import physical_plan


def scan(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for kind, start, end, _ in SecretScanner()(pa.array([text]))[0]
    ]


def random_key(seed: int, length: int) -> str:
    return "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
    )


def test_pattern_spans_match_reference_regexes():
    reference_patterns = {
        "assign": r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        "access": "(AKIA[A-Z0-9]+)",
        "hex": "([0-9a-f]+)",
    }
    min_lengths = {"assign": 6, "access": 20, "hex": 24}
    fragments = ["token", "API_Key", "ſecret", "=", ": ", '"', " ", "\n", "😀"]
    fragments += ["AKIA", "Z" * 8, "0a" * 6]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(1500)]

    for text, spans in zip(texts, SecretScanner()(pa.array(texts))):
        expected = [
            (kind, *match.span())
            for kind, pattern in reference_patterns.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_lengths[kind]
        ]
        actual = [span[:3] for span in spans if span[0] != "novel"]
        assert actual == sorted(expected, key=lambda span: span[1])


def test_flags_random_keys_after_sensitive_keyword_as_novel():
    prefixes = [
        "Authorization: Bearer ",
        "postgres://admin:",
        "signing key is ",
        'setCookie("',
    ]
    n_detected = 0
    for seed in range(200):
        key = random_key(seed, 16 + seed % 50)
        text = f"{generate_text(seed, seed % 90)}\n{prefixes[seed % 4]}{key} {generate_text(-seed, seed % 40)}"
        n_detected += scan(text) == [("novel", key)]

    assert n_detected >= 196


def test_ignores_identifiers_and_placeholders_after_sensitive_keyword():
    identifiers = [
        "getDefaultCredentialsProvider",
        "DATABASE_CONNECTION_PASSWORD",
        "replace_with_your_access_token",
        "xxxxxxxxxxxxxxxxxxxxxxxx",
        "AuthenticationContextFactory",
    ]
    for seed, identifier in enumerate(identifiers):
        assert scan(f"{generate_text(seed, 20 * seed)}\nauth -> {identifier}\n") == []


def test_context_suppresses_identifiers_but_not_repeated_keys():
    identifier = "zorbleQuuxFrobnicate"
    key = random_key(1, 30)

    assert scan(f"auth({identifier})") == [("novel", identifier)]
    assert scan(f"{identifier} = load()\nauth({identifier})") == []
    assert scan(f'auth("{key}")\nauth("{key}")') == [("novel", key)] * 2


def test_ignores_random_string_without_nearby_sensitive_keyword():
    assert scan(f"the key. {generate_text(1, 40)} video {random_key(3, 30)}") == []


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\n    ", "\\n", '\\n" +\n  "'])
def test_detects_every_line_of_pem_body(line_break):
    # Fake keys made of random bytes, sized to cover every possible last-line length.
    for size in range(600, 648):
        lines = textwrap.wrap(
            base64.b64encode(random.Random(size).randbytes(size)).decode(), 64
        )
        lines.insert(5, "A" * 64)
        pem_block = [
            "-----BEGIN RSA PRIVATE KEY-----",
            *lines,
            "-----END RSA PRIVATE KEY-----",
        ]

        detected = [secret for _, secret in scan(line_break.join(pem_block))]

        assert len(detected) == len(lines)
        assert all(map(str.endswith, detected, lines))


@pytest.mark.parametrize(
    "claims", [b"{}", b'{"sub":"1234567890","name":"Ka Lo","iat":1516239022}']
)
def test_detects_every_jwt_segment(claims):
    # Fake token: the signature is random bytes.
    segments = (
        b'{"alg":"HS256","typ":"JWT","kid":"7"}',
        claims,
        random.Random(4).randbytes(32),
    )
    segments = [
        base64.urlsafe_b64encode(segment).decode().rstrip("=") for segment in segments
    ]

    detected = scan(f"Authorization: Bearer {'.'.join(segments)}\nAccept: text/plain")

    assert detected == [("novel", segment) for segment in segments]


def test_secret_ends_after_padding_or_before_identifiers_and_prose():
    key = random_key(5, 64)
    other_key = random_key(6, 30)

    assert scan(f"Bearer {key}\nQg==\nDone") == [("novel", key), ("novel", "Qg==")]
    for suffix in (
        ".json",
        "\nDATABASE_CONNECTION_TIMEOUT=5",
        f"\nsee\n{other_key}",
        f". {other_key}",
    ):
        assert scan(f"Bearer {key}{suffix}") == [("novel", key)]


def test_scans_null_empty_and_long_texts_without_shuffle(spark):
    long_prefix = "é " * 1_000_000
    docs_df = documents(
        spark, [None, "", f"{long_prefix}password=hunter22"]
    ).selectExpr("*", "1 AS secrets")

    scanned_df = with_secrets(docs_df.union(docs_df))

    span = {
        "kind": "assign",
        "start": len(long_prefix),
        "end": len(long_prefix) + 17,
        "novelty": None,
    }
    assert collect_in_id_order(scanned_df, "secrets") == [[]] * 4 + [[span]] * 2
    assert "Exchange" not in physical_plan(scanned_df)
