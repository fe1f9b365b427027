"""Tests that an interrupted run resumes after its last completed stage and rejects changed input."""

from unittest.mock import Mock

import pytest

from leaselight.llm.stages import bind_output_to_inputs, run_stages
from leaselight.sinks import files
from leaselight.sources import InputError
from tests.faults import stopped_at
from tests.llm.corpus import documents, collect_in_id_order


def mock_filter_stage(condition: str) -> Mock:
    return Mock(wraps=lambda spark, docs_df, input_dir: docs_df.filter(condition))


def test_resume_reruns_only_incomplete_stages(spark, tmp_path):
    docs_df = documents(spark, ["a", "", "b", None, "c"])
    stages = [
        ("filled", mock_filter_stage("text != ''")),
        ("not_b", mock_filter_stage("text != 'b'")),
    ]
    with stopped_at(files, "create_text", call=2):
        run_stages(docs_df, stages, "", str(tmp_path))

    for _ in range(2):
        assert collect_in_id_order(
            run_stages(docs_df, stages, "", str(tmp_path)), "text"
        ) == ["a", "c"]
    assert [stage.call_count for _, stage in stages] == [1, 2]


def test_rejects_changed_input_for_existing_output_dir(spark, tmp_path):
    table_path = f"{tmp_path}/documents"
    output_dir = f"{tmp_path}/output"
    documents(spark, ["a"]).write.parquet(table_path)
    for _ in range(2):
        bind_output_to_inputs(spark, output_dir, spark.read.parquet(table_path))
    documents(spark, ["b"]).write.parquet(table_path, mode="append")

    with pytest.raises(InputError, match="other input files"):
        bind_output_to_inputs(spark, output_dir, spark.read.parquet(table_path))
