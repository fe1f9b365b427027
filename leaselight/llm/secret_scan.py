"""Detect credentials in text using regexes and a compression-based novelty score.

Three regexes match well-known formats. In addition, any long string that follows a sensitive
keyword is a candidate. Its novelty is the number of bytes per character that it adds to its
zstandard-compressed context, using a dictionary of common identifiers. Names and paths score low
because their substrings occur in the dictionary or the context; random keys score high.

A long secret, such as a signed token or a line-wrapped key, may span several fragments. Any string
separated from a detected span by a dot or line break is therefore also a candidate, regardless of
its distance from the keyword.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leaselight.llm.workers import make_text_udf

# Maps each kind to its regex and the minimum length of the regex's last capture group.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
NOVEL = "novel"
KINDS = (*PATTERNS, NOVEL)

# Keywords that typically precede a credential, and the username part of a URL.
SENSITIVE_CONTEXT_PATTERN = (
    r"(?i:passw|pwd|secret|token|key|credential|auth|bearer|signature|cookie|://\w+:)"
)

# Fragments are separated by dots, an escaped newline, or a newline with optional indent and quotes.
_FRAGMENT_SEPARATOR = r"""(?:\.+|(?:\\r)?(?:\\n)?["', \t+\\]*(?:\r\n?|\n)[ \t]*+(?:[+ ]*["'])?|(?:\\r)?\\n?)"""
_NEXT_FRAGMENT = re.compile(_FRAGMENT_SEPARATOR + r"([A-Za-z0-9+/_-]+={0,2})")

# Terminators after the last fragment: a PEM footer, or the end of a padded Base64 value.
_BLOCK_END = re.compile(_FRAGMENT_SEPARATOR + "-----END")
_PADDED_END = re.compile(r"""(?<==)["']?(?:[\s,;)}\\]|$)""")

# Words commonly used in code and configuration identifiers.
IDENTIFIER_WORDS = """
    access account address admin algorithm application array attribute authentication authorization
    base bearer bucket buffer builder cache callback certificate channel check class client command
    common component config configuration connection constant container content context controller
    cookie create credentials current custom data database decode default delete development
    directory element enabled encode encryption endpoint environment error event example exception
    expired factory field file filter format from function generate group handler header helper
    host identifier identity index information input instance interface internal invalid item
    length level library list listener load local location login manager maximum message method
    minimum missing model module name namespace number object options output parameter parser
    password path placeholder policy prefix primary private process production profile project
    property provider public query read refresh region registry remote replace repository request
    required reset resolver resource response result secret security server service session
    settings signature source standard state status storage store stream string system target
    template test timeout token type update user username util validate validation value variable
    version with write your
""".split()

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "novelty": pa.float64(),
        }
    )
)

_Span = tuple[str, int, int, float | None]

# The lazy strategy parses the context the same way with and without the candidate. The optimal
# parsers used at high compression levels do not, and the resulting noise would mask a short key.
_ZSTD_PARAMS = {"strategy": zstandard.STRATEGY_LAZY2, "min_match": 4, "search_log": 6}

# zstd never starts a match in the last bytes of its input, so pad after the candidate.
_TAIL_PADDING = " " * 16


@dataclass(frozen=True)
class SecretScanner:
    """Configurable scanner that finds secret spans in a batch of texts.

    Attributes:
        identifiers: Words for the compression dictionary, added in snake, camel and upper case.
        min_length: Minimum candidate length. Compressed sizes are too coarse to score shorter ones.
        min_novelty: A candidate is reported if it adds at least this many compressed bytes per
            character, plus ``margin_bytes``. Random hex digits carry half a byte of entropy each.
        margin_bytes: Allowance for the overhead of encoding even a string of known substrings.
        reach: Number of characters before a candidate to search for a sensitive keyword.
        surroundings: Number of context characters on each side to compress with a candidate.
    """

    identifiers: Sequence[str] = tuple(IDENTIFIER_WORDS)
    min_length: int = 16
    min_novelty: float = 0.45
    margin_bytes: int = 7
    reach: int = 48
    surroundings: int = 512

    def __call__(self, texts: pa.Array) -> list[list[_Span]]:
        # Prefilter in a single regex pass to skip texts that none of the searches below can match.
        prefilter = "|".join(
            [SENSITIVE_CONTEXT_PATTERN, *(pattern for pattern, _ in PATTERNS.values())]
        )
        compressor = self._compressor()
        spans_by_row = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            text = texts[row].as_py()
            spans = list(_pattern_spans(text))
            spans += list(self._novel_spans(text, spans, compressor))
            spans_by_row[row] = sorted(
                spans, key=lambda span: (span[1], KINDS.index(span[0]))
            )
        return spans_by_row

    def _compressor(self) -> zstandard.ZstdCompressor:
        snake_case = "_".join(self.identifiers)
        content = f"{snake_case.upper()} {snake_case.title().replace('_', '')} {snake_case}".encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        params = zstandard.ZstdCompressionParameters(
            write_content_size=False, **_ZSTD_PARAMS
        )
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)

    def _novel_spans(
        self, text: str, known_spans: list[_Span], compressor: zstandard.ZstdCompressor
    ) -> Iterator[_Span]:
        keyword_re = re.compile(SENSITIVE_CONTEXT_PATTERN, re.ASCII)
        covered = bytearray(len(text))
        for _, start, end, _ in known_spans:
            covered[start:end] = b"\1" * (end - start)
        span_ends = [end for _, _, end, _ in known_spans]
        for candidate in re.finditer(
            f"[A-Za-z0-9+/_-]{{{self.min_length},}}={{0,2}}", text
        ):
            start, end = candidate.span()
            if all(covered[start:end]) or not keyword_re.search(
                text, start - self.reach, start
            ):
                continue
            added_bytes = self._added_bytes(text, start, end, compressor)
            if self._is_novel(added_bytes, end - start):
                covered[start:end] = b"\1" * (end - start)
                span_ends.append(end)
                yield NOVEL, start, end, added_bytes / (end - start)
        scan_offset = 0
        for end in sorted(span_ends):
            if end > scan_offset:
                fragments = list(self._later_pieces(text, end))
                scan_offset = fragments[-1][1] if fragments else end
                yield from self._continuation(text, fragments, covered, compressor)

    def _later_pieces(self, text: str, end: int) -> Iterator[tuple[int, int, bool]]:
        """Yield ``(start, end, ends_block)`` for each fragment that follows a span."""
        while (fragment := _NEXT_FRAGMENT.match(text, end)) and not fragment[
            1
        ].startswith("-----"):
            start, end = fragment.span(1)
            is_padded = (end - start) % 4 == 0 and _PADDED_END.match(text, end)
            ends_block = bool(is_padded or _BLOCK_END.match(text, end))
            if (
                end - start < self.min_length
                and not ends_block
                and not fragment[0].startswith(".")
            ):
                return
            yield start, end, ends_block

    def _continuation(
        self,
        text: str,
        fragments: list,
        covered: bytearray,
        compressor: zstandard.ZstdCompressor,
    ) -> Iterator[_Span]:
        """Yield unreported fragments up to the last one that is itself a secret or ends a block.

        Intermediate fragments are part of the secret even if too short or compressible to qualify.
        """
        pending = []
        for start, end, ends_block in fragments:
            if not all(covered[start:end]):
                added_bytes = self._added_bytes(text, start, end, compressor)
                pending.append((NOVEL, start, end, added_bytes / (end - start)))
                if not ends_block and not self._is_novel(added_bytes, end - start):
                    continue
            yield from pending
            pending = []

    def _added_bytes(
        self, text: str, start: int, end: int, compressor: zstandard.ZstdCompressor
    ) -> int:
        candidate = text[start:end]
        context = text[max(start - self.surroundings, 0) : start]
        context += text[end : end + self.surroundings]
        # Repetition should lower the score of an identifier, but must not hide a duplicated key.
        if text[start - 1] in "\"'" or re.search(r"\d.*\d", candidate):
            context = context.replace(candidate, "")
        baseline_size = len(compressor.compress((context + _TAIL_PADDING).encode()))
        return (
            len(compressor.compress((context + candidate + _TAIL_PADDING).encode()))
            - baseline_size
        )

    def _is_novel(self, added_bytes: int, length: int) -> bool:
        return (
            length >= self.min_length
            and added_bytes >= self.min_novelty * length + self.margin_bytes
        )


def _pattern_spans(text: str) -> Iterator[_Span]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[1]) >= min_length:
                yield kind, match.start(), match.end(), None


def with_secrets(
    documents: DataFrame,
    scanner: SecretScanner = SecretScanner(),
    text_column: str = "text",
    output_column: str = "secrets",
) -> DataFrame:
    """Add an array column of detected secrets: ``kind``, ``start``, ``end`` and ``novelty``.

    Each span covers a full match, with offsets in code points and an exclusive end. Spans are
    sorted by start, then by ``KINDS`` order; different kinds may overlap. Only ``novel`` spans have
    a novelty score, and they are omitted if fully covered by regex matches. A fragmented secret has
    one span per fragment.

    Null and empty texts have no spans, and long texts are never truncated. All rows are preserved,
    including duplicates, and an existing ``output_column`` is replaced. No shuffle is required.
    """
    scan_udf = make_text_udf(
        documents.sparkSession, scanner, SPANS_TYPE, slice_bytes=8 << 20
    )
    return documents.withColumn(output_column, scan_udf(col(text_column)))
