"""Tests for URL filtering, including the rule trie against a linear scan of all rules."""

import random

import pytest

from leaselight.llm.url_filter import Rule, RuleTrie, with_url_verdicts
from tests.plans import physical_plan

RULES = [
    Rule.parse(line)
    for line in (
        "allow org/",
        "block example.org/es/",
        "block example.org/en/1",
        "block bad.net",
    )
]
CASES = {
    "https://A.Example.ORG/en/12?x=/es/": (
        "a.example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "https://example.org/en/2#/en/1": ("example.org", "/en/2", "org/", "allow"),
    "https://example.org/es": ("example.org", "/es", "org/", "allow"),
    "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "https://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
    "https://example.org": ("example.org", "", None, "allow"),
    "https://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "http://x.bad.net?next=http://example.org/": ("x.bad.net", "", "bad.net", "block"),
    "://É.org/a\nb": ("É.org", "/a\nb", "org/", "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "x://bad.net" + "/a" * 200_000: ("bad.net", "/a" * 200_000, "bad.net", "block"),
}


@pytest.mark.parametrize("trie_characters", [1000, 10])
def test_single_pass_and_multi_pass_verdicts_match(spark, trie_characters):
    input_rows = [(url, "mine", "replaced") for url in CASES] * 2
    pages_df = spark.createDataFrame(
        input_rows, "url string, host string, judgement string"
    ).coalesce(2)

    output_rows = with_url_verdicts(
        pages_df, RULES, trie_characters=trie_characters
    ).collect()

    assert len(output_rows) == len(input_rows)
    assert {row.url: tuple(row.judgement) for row in output_rows} == CASES
    assert {row.host for row in output_rows} == {"mine"}


def test_trie_returns_longest_matching_rule():
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, ("/" + "".join(rng.choices("/ab", k=5)))[: rng.randint(0, 6)]

    rules = [
        Rule(rng.choice(["allow", "block"]), *generate_host_and_path())
        for _ in range(150)
    ]
    trie = RuleTrie(rules)
    for host, path in (generate_host_and_path() for _ in range(2000)):
        matches = [
            (
                len(rule.host + rule.path),
                len(rule.host),
                rule.verdict,
                rule.host + rule.path,
            )
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        assert trie.longest_fit(host, path) == max(matches, default=None)


def test_block_takes_precedence_over_allow_on_tie():
    rules = [Rule("block", "a.org", "/"), Rule("allow", "A.org", "/")]

    assert RuleTrie(rules).longest_fit("a.org", "/x")[2] == "block"


def test_empty_rules_use_default_verdict_without_shuffle(spark):
    pages_df = spark.createDataFrame([("http://a.org/",)], "url string").coalesce(1)
    verdicts_df = with_url_verdicts(pages_df, [], default="block")

    assert verdicts_df.first().judgement.verdict == "block"
    assert "Exchange" not in physical_plan(verdicts_df)


def test_rejects_malformed_rule():
    with pytest.raises(ValueError, match="usable rule"):
        Rule.parse("permit example.org/")
