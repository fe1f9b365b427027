"""Language identification for texts and for spans within mixed-language texts.

Candidate languages are first filtered by the scripts present in the text. Each word is then scored
per candidate with a naive Bayes model over character n-grams, and Viterbi decoding finds the
highest-scoring label sequence, applying a penalty for every language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, desc, get, lit, pmod, xxhash64

from leaselight.llm.arrays import expand_ranges
from leaselight.llm.scripts import SCRIPTS, get_script_indices
from leaselight.llm.words import Words, character_table
from leaselight.llm.workers import (
    sanitize_utf8,
    iter_text_slices,
    aggregate_counts,
    make_text_udf,
)

UNDETERMINED = "und"

# A model has 2**17 two-byte weights per language, so it is at most 64 MB.
FEATURE_BITS = 17
MAX_LANGUAGES = 256

# Approximate number of training documents sampled per language.
DOCUMENTS_PER_LANGUAGE = 4_000

# Minimum fraction of a language's words in a script for the language to count as using it.
SCRIPT_SHARE = 0.02

# Scores are quantized to integers at this scale, so ties are exact and results are deterministic.
_UNITS_PER_NAT = 64
_NUM_FEATURES = 1 << FEATURE_BITS
_UNSEEN_PROBABILITY = 0.02 / _NUM_FEATURES
_LETTERS = r"\p{L}\p{M}"
_TRELLIS_WORDS = 2048
_HASH_MULTIPLIER = np.uint32(2654435761)

_SPAN_TYPE = pa.struct({"lang": pa.string(), "start": pa.int64(), "end": pa.int64()})
_LABEL_TYPE = pa.struct(
    {"lang": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)


class _Vocabulary:
    """The distinct words in a batch of texts, with their scripts and hashed features.

    Features are the word itself and the character 1-, 2- and 3-grams ending at each letter and at
    the trailing word boundary.
    """

    def __init__(self, texts: list[str]):
        self.words = words = Words(texts, _LETTERS)
        encoded = pa.array(words.hashes()).dictionary_encode()
        self.numbers = encoded.indices.to_numpy().astype(np.intp)
        example_indices = np.empty(len(encoded.dictionary), np.intp)
        example_indices[self.numbers] = np.arange(len(self.numbers))
        starts = words.starts[example_indices]
        self.sizes = words.ends[example_indices] - starts + 1
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.scripts = get_script_indices(words.points[starts])
        self.own = (encoded.dictionary.to_numpy() >> np.uint64(64 - FEATURE_BITS)).view(
            np.int64
        )

        positions = expand_ranges(starts, self.sizes)
        current = words.points[positions]
        previous = words.points[positions - 1]
        self.has_letter = np.logical_or.reduceat(
            character_table(r"\p{L}")[current], self.offsets
        )
        self.grams, ngram_hashes = [], np.uint32(0)
        for code_points in (
            current,
            previous,
            words.points[positions - 2] * (previous > 0),
        ):
            ngram_hashes = (
                ngram_hashes + code_points + np.uint32(1)
            ) * _HASH_MULTIPLIER
            self.grams.append(
                (ngram_hashes >> np.uint32(32 - FEATURE_BITS)).astype(np.intp)
            )

    def counts(self) -> np.ndarray:
        """Return the feature counts concatenated with the word counts per script."""
        word_counts = np.bincount(self.numbers)
        feature_counts = np.bincount(self.own, word_counts, _NUM_FEATURES)
        for ngram_ids in self.grams:
            feature_counts += np.bincount(
                ngram_ids, word_counts.repeat(self.sizes), _NUM_FEATURES
            )
        script_counts = np.bincount(self.scripts, word_counts, len(SCRIPTS))
        return np.concatenate([feature_counts, script_counts]).astype(np.int64)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return each distinct word's log likelihood under one language's weights."""
        char_scores = sum(weights[ngram_ids] for ngram_ids in self.grams)
        return (
            np.add.reduceat(char_scores, self.offsets, dtype=np.int64)
            + weights[self.own]
        )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Feature log probabilities and a script mask per language, most frequent language first."""

    languages: list[str]
    weights: np.ndarray
    writes: np.ndarray


def _count_features(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    zeros = np.zeros(_NUM_FEATURES + len(SCRIPTS), np.int64)
    for language in range(pc.max(batch["language"]).as_py() + 1):
        texts = batch["text"].filter(pc.equal(batch["language"], language))
        yield sum(
            (
                _Vocabulary(chunk.to_pylist()).counts()
                for chunk in iter_text_slices(texts)
            ),
            zeros,
        )


def fit_language_model(
    labelled_df: DataFrame,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on a stratified sample of about ``documents_per_language`` rows per label.

    Features are counted on the executors. Rows are sampled by a hash of id and text, so training
    is deterministic. Rows without a label or text are ignored.
    """
    training_df = labelled_df.select(
        col(label_column).cast("string").alias("label"),
        sanitize_utf8(col(text_column)).alias("text"),
        xxhash64(id_column, text_column).alias("lot"),
    ).filter("label IS NOT NULL")
    label_counts = (
        training_df.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .take(MAX_LANGUAGES + 1)
    )
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values")
    languages = [row["label"] for row in label_counts]
    counts = np.zeros((len(languages), _NUM_FEATURES + len(SCRIPTS)), np.float32)
    if languages:
        language_index = (array_position(lit(languages), col("label")) - 1).cast("int")
        label_count = get(lit([row["count"] for row in label_counts]), language_index)
        sampled_df = training_df.filter(
            pmod("lot", label_count) < documents_per_language
        )
        examples_df = sampled_df.select(language_index.alias("language"), "text")
        counts = aggregate_counts(examples_df, _count_features, counts.shape)
    feature_probs, script_shares = (
        block / block.sum(axis=1, keepdims=True).clip(min=1)
        for block in np.hsplit(counts, [_NUM_FEATURES])
    )
    # Divide by 3 because each letter is counted once per n-gram order.
    weights = np.rint(
        np.log(feature_probs + _UNSEEN_PROBABILITY) * _UNITS_PER_NAT / 3
    ).astype(np.int16)
    return LanguageModel(languages, weights, script_shares >= SCRIPT_SHARE)


def viterbi(scores: np.ndarray, penalty: int) -> list[tuple[int, int, int]]:
    """Return the best path through ``scores[language, word]`` as (language, start, end) spans.

    The best path score for a language at a given word is its cumulative score plus the maximum
    gain from switching into it at any earlier word. That gain is a running maximum, so the trellis
    is computed in vectorized chunks, with one extra pass per switch.
    """
    totals = np.zeros((len(scores), scores.shape[1] + 1), np.int64)
    np.cumsum(scores, axis=1, out=totals[:, 1:])
    gains = np.empty_like(totals)
    carry = np.zeros((len(scores), 1), np.int64)
    for start in range(0, totals.shape[1], _TRELLIS_WORDS):
        chunk_totals = totals[:, start : start + _TRELLIS_WORDS]
        best = (chunk_totals + carry).max(axis=0)
        while True:
            gain = np.maximum.accumulate(
                np.maximum(best - penalty - chunk_totals, carry), axis=1
            )
            best, previous_best = (chunk_totals + gain).max(axis=0), best
            if np.array_equal(best, previous_best):
                break
        gains[:, start : start + _TRELLIS_WORDS], carry = gain, gain[:, -1:]
    spans, end = [], scores.shape[1]
    while end > 0:
        language = int((totals[:, end] + gains[:, end]).argmax())
        start = int(gains[language].searchsorted(gains[language, end]))
        spans.append((language, start, end))
        end = start
    return spans[::-1]


def _score_words(
    model: LanguageModel, candidates: np.ndarray, vocabulary: _Vocabulary, penalty: int
) -> np.ndarray:
    """Score each distinct word per candidate language, normalized so that the best score is 0.

    Scores are clipped so that a single word in one of a language's scripts never triggers a
    switch. A word in a script used only by other candidates always does.
    """
    script_mask = model.writes[np.ix_(candidates, vocabulary.scripts)]
    scores = np.stack(
        [vocabulary.scores(model.weights[language]) for language in candidates]
    )
    scores -= scores.max(axis=0, where=script_mask, initial=scores.min())
    mismatch_scores = np.where(script_mask.any(axis=0), -3 * penalty, 0)
    return np.where(
        script_mask, scores.clip(min=-(2 * penalty) // 3), mismatch_scores
    ).astype(np.int32)


def _label_text(
    text: str, labels: list[str], scores: np.ndarray, sizes: np.ndarray, penalty: int
) -> tuple:
    spans = viterbi(scores, penalty)
    n_letters = np.zeros(len(labels))
    span_scores = np.zeros((len(labels), len(labels)))
    for language, start, end in spans:
        n_letters[language] += sizes[start:end].sum()
        span_scores[language] += scores[:, start:end].sum(axis=1)
    primary = n_letters.argmax()
    odds = np.exp((span_scores[primary] - span_scores[primary].max()) / _UNITS_PER_NAT)
    splits = [start for _, start, _ in spans[1:]]
    if splits:
        splits = (Words([text], _LETTERS, fold=False).starts[splits] - 1).tolist()
    labelled_spans = zip(
        (labels[language] for language, _, _ in spans),
        [0, *splits],
        [*splits, len(text)],
    )
    return (
        labels[primary],
        n_letters[primary] / n_letters.sum() * odds[primary] / odds.sum(),
        list(labelled_spans),
    )


def _label_texts(
    texts: pa.Array, model: LanguageModel, penalty: int
) -> Iterator[tuple]:
    texts = texts.to_pylist()
    vocabulary = _Vocabulary(texts)
    batch_languages = np.flatnonzero(
        model.writes[:, np.unique(vocabulary.scripts)].any(axis=1)
    )
    scores = (
        _score_words(model, batch_languages, vocabulary, penalty)
        if len(batch_languages)
        else None
    )
    for text, word_ids in zip(
        texts, np.split(vocabulary.numbers, vocabulary.words.bounds[1:-1])
    ):
        script_mask = (
            np.bincount(vocabulary.scripts[word_ids], minlength=len(SCRIPTS)) > 0
        )
        candidates = np.flatnonzero(model.writes[batch_languages] @ script_mask)
        if not model.languages or not vocabulary.has_letter[word_ids].any():
            yield UNDETERMINED, 0.0, []
        elif not len(candidates):
            yield model.languages[0], 0.0, []
        else:
            labels = [
                model.languages[language] for language in batch_languages[candidates]
            ]
            text_scores = np.stack(
                [scores[candidate].take(word_ids) for candidate in candidates]
            )
            yield _label_text(
                text, labels, text_scores, vocabulary.sizes[word_ids], penalty
            )


def with_languages(
    documents: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 12.0,
    text_column: str = "text",
    output: str = "language",
) -> DataFrame:
    """Add the struct column ``output`` with each text's ``lang``, ``score`` and ``spans``.

    The spans cover the text, each with a ``lang`` and ``start`` and ``end`` code point offsets. The
    primary language is the one with the most letters, with ties broken by training frequency. The
    score, from 0 to 1, is its share of the letters times the model's confidence in its spans.

    Null texts and texts without letters are labelled ``und``, as is every text if the model is
    empty. Texts entirely in unknown scripts fall back to the most frequent language. Both cases
    score 0 and have no spans. Only the text column is used, without truncation. All rows are
    preserved, including duplicates, and an existing ``output`` column is replaced. No shuffle is
    required.

    Args:
        switch_penalty: Penalty for each language switch, in nats.
    """
    if switch_penalty < 1:
        raise ValueError("A change of language must cost at least one nat")
    label_batch = partial(
        _label_texts, model=model, penalty=round(switch_penalty * _UNITS_PER_NAT)
    )
    label_udf = make_text_udf(documents.sparkSession, label_batch, _LABEL_TYPE)
    return documents.withColumn(output, label_udf(col(text_column)))
