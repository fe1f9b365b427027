"""Test language identification on synthetic languages and held-out sample documents."""

import numpy as np
import pytest

from leaselight.llm import language_id, queries
from leaselight.llm.language_id import fit_language_model, viterbi, with_languages
from tests.llm.corpus import documents, collect_in_id_order, generate_text
from tests.plans import physical_plan

SYLLABLES = {
    "soft": "la le mi no su ra ve lo ni".split(),
    "hard": "krz ßt ach tz pf gro und la".split(),
    "east": "да не ко ми ра ту же".split(),
}


def generate_language_text(language: str, seed: object, n_words: int) -> str:
    return generate_text(seed, n_words, SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark):
    labels = ["soft"] * 30 + ["hard"] * 20 + ["east"] * 10
    rows = [
        (n, generate_language_text(lang, n, 80), lang) for n, lang in enumerate(labels)
    ]
    rows += [(None, None, "soft"), (None, "unlabelled", None), (99, "123", "wordless")]
    training_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return fit_language_model(training_df.coalesce(2))


def label(spark, model, texts: list) -> list[dict]:
    docs_df = documents(spark, texts).selectExpr(
        "*", "'ignored' AS lang", "0 AS language"
    )
    predictions_df = with_languages(docs_df, model)
    assert "Exchange" not in physical_plan(predictions_df)
    return collect_in_id_order(predictions_df, "language")


@pytest.mark.parametrize("trellis_words", [2048, 7])
def test_viterbi_path_score_matches_reference_recurrence(monkeypatch, trellis_words):
    monkeypatch.setattr(language_id, "_TRELLIS_WORDS", trellis_words)
    rng = np.random.default_rng(4)
    for _ in range(300):
        scores = -rng.integers(0, 6, (rng.integers(1, 5), rng.integers(1, 60)))
        switch_penalty = rng.integers(1, 9)
        best_scores = np.zeros(len(scores))
        for word_scores in scores.T:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - switch_penalty)
                + word_scores
            )

        spans = viterbi(scores, switch_penalty)

        emission_score = sum(
            scores[language, start:end].sum() for language, start, end in spans
        )
        assert emission_score - switch_penalty * (len(spans) - 1) == best_scores.max()
        assert [span[1] for span in spans] + [scores.shape[1]] == [0] + [
            span[2] for span in spans
        ]


def test_splits_multilingual_text_at_language_boundaries(spark, model):
    segments = [
        f"{generate_language_text('hard', 'a', 15)} krzßt. ",
        "Да! ",
        f"Velo {generate_language_text('soft', 'b', 60)}",
    ]
    text = "".join(segments)

    (prediction,) = label(spark, model, [text])

    spans = [
        (span["lang"], text[span["start"] : span["end"]])
        for span in prediction["spans"]
    ]
    assert spans == list(zip(["hard", "east", "soft"], segments))
    assert prediction["lang"] == "soft"
    assert prediction["score"] == pytest.approx(len(segments[2]) / len(text), abs=0.03)


def test_single_loanword_does_not_create_span(spark, model):
    (prediction,) = label(
        spark,
        model,
        [
            f"{generate_language_text('soft', 1, 9)} krzachtz {generate_language_text('soft', 2, 9)} pfund"
        ],
    )

    assert [span["lang"] for span in prediction["spans"]] == ["soft"]


def test_handles_edge_case_texts(spark, model):
    long_text = f"{generate_language_text('soft', 1, 100_000)} {generate_language_text('hard', 2, 150_000)}"
    texts = [None, "", "12 + 3!", "\u0301", "中文", "щ", "щ", long_text]

    predictions = label(spark, model, texts)

    assert [row["lang"] for row in predictions] == ["und"] * 4 + [
        "soft",
        "east",
        "east",
        "hard",
    ]
    assert [row["score"] for row in predictions[:7]] == [0] * 5 + [1, 1]


def test_model_trained_without_labels_predicts_undetermined(spark):
    unlabelled_df = documents(spark, ["some text"]).selectExpr(
        "*", "string(NULL) AS lang"
    )

    assert (
        label(spark, fit_language_model(unlabelled_df), ["some text"])[0]["lang"]
        == "und"
    )


def test_held_out_sample_documents_are_labelled_correctly(spark, sample):
    ground_truth_df = queries.read_corpus_table(spark, sample, "documents").select(
        "doc_id", "lang"
    )

    rows = (
        queries.languages(spark, sample)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
        .collect()
    )

    assert len(rows) > 150
    assert np.mean([row.lang == row.lang_pred for row in rows]) >= 0.98
    assert all(0 <= row.score <= 1 for row in rows)
