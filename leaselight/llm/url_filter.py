"""Allow or block pages by the longest rule that matches their URL.

Rules are stored in a trie keyed by reversed host labels, then by path segments. The trie is
broadcast, so matching a URL needs no shuffle and only a few lookups, regardless of the rule count.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    regexp_extract,
    struct,
    translate,
)
from pyspark.sql.pandas.types import from_arrow_type

from leaselight.llm.workers import fold_in_passes, prepare_workers

ALLOW, BLOCK = "allow", "block"

# Limit on total rule characters per broadcast trie, which keeps it under 100 MB in a worker.
TRIE_CHARACTERS = 4_000_000

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# A matched rule. Matches are compared as tuples, and the greatest takes precedence.
_RuleMatch = tuple[int, int, str, str]
_RULE_MATCH_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "host_length": pa.int32(),
        "verdict": pa.string(),
        "rule": pa.string(),
    }
)


@dataclass(frozen=True)
class Rule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.path[:1] not in ("", "/")
        ):
            raise ValueError(f"Not a usable rule: {self}")

    @classmethod
    def parse(cls, line: str) -> "Rule":
        """Parse a rule such as ``block example.org/private/``."""
        verdict, address = line.split()
        host, slash, path = address.partition("/")
        return cls(verdict, host, slash + path)


class RuleTrie:
    """Trie of URL rules with integer node IDs.

    Path segments keep their trailing slash to distinguish them from host labels. A rule's path may
    end mid-segment, so the rule is stored at the node of its last complete segment, keyed by the
    remainder.
    """

    def __init__(self, rules: Iterable[Rule]):
        self.children: dict[tuple[int, str], int] = {}
        self.fits: dict[tuple[int, str], _RuleMatch] = {}
        self.rest_lengths: dict[int, tuple[int, ...]] = {}
        for rule in rules:
            self._add(rule)

    def _add(self, rule: Rule) -> None:
        host, node = rule.host.translate(_LOWER_CASE), 0
        *segments, remainder = rule.path.split("/")
        for edge in [
            *reversed(host.split(".")),
            *(f"{segment}/" for segment in segments),
        ]:
            node = self.children.setdefault((node, edge), len(self.children) + 1)
        match = (len(host + rule.path), len(host), rule.verdict, host + rule.path)
        self.fits[node, remainder] = max(match, self.fits.get((node, remainder), match))
        self.rest_lengths[node] = tuple(
            {*self.rest_lengths.get(node, ()), len(remainder)}
        )

    def _along_path(
        self, node: int | None, segments: list[str]
    ) -> Iterator[_RuleMatch]:
        for segment in segments:
            for length in self.rest_lengths.get(node, ()):
                if match := self.fits.get((node, segment[:length])):
                    yield match
            if (node := self.children.get((node, f"{segment}/"))) is None:
                return

    def longest_fit(self, host: str, path: str) -> _RuleMatch | None:
        node, segments, matches = 0, path.split("/"), []
        for label in reversed(host.split(".")):
            if (node := self.children.get((node, label))) is None:
                break
            matches.extend(self._along_path(node, segments))
        return max(matches, default=None)


def _batch_rules(rules: Iterable[Rule], batch_characters: int) -> Iterator[list[Rule]]:
    batch, size = [], 0
    for rule in rules:
        if size >= batch_characters:
            yield batch
            batch, size = [], 0
        batch.append(rule)
        size += len(rule.host) + len(rule.path)
    yield batch


def _match_longest_rule(
    spark: SparkSession, rules: list[Rule], host: Column, path: Column
) -> Column:
    prepare_workers(spark)
    trie = spark.sparkContext.broadcast(RuleTrie(rules))

    def match_urls(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(
            map(trie.value.longest_fit, hosts.to_pylist(), paths.to_pylist()),
            _RULE_MATCH_TYPE,
        )

    return arrow_udf(match_urls, from_arrow_type(_RULE_MATCH_TYPE))(host, path)


def with_url_verdicts(
    pages: DataFrame,
    rules: Iterable[Rule],
    default: str = ALLOW,
    url_column: str = "url",
    output: str = "judgement",
    trie_characters: int = TRIE_CHARACTERS,
) -> DataFrame:
    """Add the struct ``output`` with each page's ``host``, ``path``, ``rule`` and ``verdict``.

    The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, including any port,
    with ASCII letters lowercased. The path follows, up to a ``?`` or ``#``. Both are empty if the
    URL is null or has no ``://``. The longest matching rule takes precedence; ties go to the longer
    host, then to a block rule. If no rule matches, the rule is null and the verdict is ``default``.

    All rows are preserved, including duplicates, and an existing ``output`` column is replaced.
    Rule sets larger than ``trie_characters`` are applied in multiple passes, with the same result.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW} or {BLOCK}")
    url = coalesce(col(url_column).cast("string"), lit(""))
    host, path = (regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    rule_batches = _batch_rules(rules, trie_characters)
    matches = (
        _match_longest_rule(pages.sparkSession, batch, host, path)
        for batch in rule_batches
    )
    verdict_struct = struct(
        host.alias("host"),
        path.alias("path"),
        col(output)["rule"].alias("rule"),
        coalesce(col(output)["verdict"], lit(default)).alias("verdict"),
    )
    return fold_in_passes(pages, output, matches, greatest).withColumn(
        output, verdict_struct
    )
