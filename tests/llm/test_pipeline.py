"""End-to-end tests for the corpus pipeline, where each stage reads the previous stage's output."""

from collections import Counter

import pytest

import corpus_pipeline
from leaselight.sinks.workspace import stage_as_parquet
from tests.llm.corpus import generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text("item", 25)


def write_tables(spark, input_dir, rows: list[tuple]) -> str:
    spark.createDataFrame(rows, SCHEMA).coalesce(2).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.coalesce(1).write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory) -> dict[str, list]:
    """Output rows by stage, for a corpus with a case for each stage and colliding column names."""
    texts = {n: f"{generate_text(n, 200)}\nka lo mi" for n in range(12)}
    texts |= {
        20: None,
        21: "",
        22: "1234",
        30: generate_text("twin", 300),
        31: generate_text("twin", 300).upper(),
    }
    texts |= {
        40: f"{generate_text('leak', 50)} {BENCHMARK_ITEM}",
        50: generate_text("long", 60_000),
    }
    texts[None] = generate_text("no id", 80)
    rows = [(doc_id, text, "xx", "web", None) for doc_id, text in texts.items()]
    rows += [(60, generate_text("repeated", 90), None, None, 0)] * 3
    input_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), rows)
    colliding_columns = [
        f"'mine' AS {name}"
        for name in ("language", "matches", "n_lines", "row", "size")
    ]
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet").selectExpr(
        "*", *colliding_columns
    )
    results = {}
    results["input"] = docs_df.collect()
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stage_as_parquet(stage(spark, docs_df, input_dir))
        results[name] = docs_df.collect()
    return results


def count_dropped_ids(input_rows: list, output_rows: list) -> Counter:
    return Counter(row.doc_id for row in input_rows) - Counter(
        row.doc_id for row in output_rows
    )


def test_each_stage_drops_only_expected_documents(after):
    assert count_dropped_ids(after["input"], after["language_id"]) == {
        20: 1,
        21: 1,
        22: 1,
    }
    assert count_dropped_ids(after["language_id"], after["line_dedup"]) == {}
    assert count_dropped_ids(after["line_dedup"], after["simhash_near_dedup"]) == {
        31: 1,
        60: 2,
    }
    assert count_dropped_ids(
        after["simhash_near_dedup"], after["benchmark_decontamination"]
    ) == {40: 1}


def test_line_dedup_keeps_only_first_occurrence(after):
    assert [row.doc_id for row in after["line_dedup"] if "\n" in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in after["line_dedup"])


def test_source_mixing_upsamples_to_at_most_two_copies(after):
    copy_counts = Counter(row.doc_id for row in after["source_mixing"])

    assert set(copy_counts.values()) == {1, 2}
    assert set(copy_counts) <= {
        row.doc_id for row in after["benchmark_decontamination"]
    }


def test_preserves_input_columns(after):
    columns = after["input"][0].__fields__
    for name, rows in after.items():
        assert rows[0].__fields__ == columns + ["copy"] * (name == "source_mixing")
        assert {row[5:10] for row in rows} == {("mine",) * 5}


@pytest.mark.parametrize(("start", "end"), [(11, 13), (8, 17)])
def test_detects_benchmark_item_partially_removed_by_line_dedup(
    spark, tmp_path, start, end
):
    words = BENCHMARK_ITEM.split()
    head, line, tail = (
        " ".join(part) for part in (words[:start], words[start:end], words[end:])
    )
    texts = [f"{generate_text(n, 40)}\n{line}" for n in range(12)]
    texts += [
        f"{generate_text(20, 50)} {head}\n{line}\n{tail} {generate_text(21, 50)}",
        f"{head}\n{line}\n{tail}",
    ]
    rows = [(doc_id, text, "xx", "web", None) for doc_id, text in enumerate(texts)]
    input_dir = write_tables(spark, tmp_path, rows)
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")

    deduped_df = stage_as_parquet(
        corpus_pipeline.drop_repeated_lines(spark, docs_df, input_dir)
    )
    decontaminated_df = corpus_pipeline.drop_benchmark_leaks(
        spark, deduped_df, input_dir
    )

    deduped_rows = deduped_df.collect()
    assert {row.doc_id for row in deduped_rows if f"{head}\n{tail}" in row.text} == {
        12,
        13,
    }
    assert count_dropped_ids(deduped_rows, decontaminated_df.collect()) == {
        12: 1,
        13: 1,
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
