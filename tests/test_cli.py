"""Tests for the command-line interface."""

import json
import shutil

import pytest

from leaselight.cli import main
from tests.tables import at, make_customer, day, rows, write_tables


@pytest.fixture
def source(spark, tmp_path):
    return write_tables(tmp_path / "in", customers=[make_customer(1, "04-20")])


def test_daily_run_accepts_paths_run_date_and_policy(spark, source, tmp_path):
    policy = {"free_days": 5, "milestones": [{"message_type": "FORTNIGHT", "day": 15}]}
    (tmp_path / "policy.json").write_text(json.dumps(policy))

    exit_code = main(
        f"daily_billing_run --input {source} --output-dir {tmp_path}/out --run-dates 2026-05-05 "
        f"--policy {tmp_path}/policy.json --result {tmp_path}/result".split()
    )

    assert exit_code == 0
    assert rows(
        spark.read.parquet(f"{tmp_path}/result"), "run_date", "kind", "trigger_time"
    ) == [
        (day("05-05"), kind, at("05-05"))
        for kind in ("FORTNIGHT", "MONTHLY_GRACE", "RESTRICTION_WARNING")
    ]


def test_report_prints_preview(source, capsys):
    assert (
        main(["delinquency_status", "--input", str(source), "--as-of", "2026-08-01"])
        == 0
    )
    assert "RECOVERY" in capsys.readouterr().out


def test_write_job_requires_as_of_argument(source, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["payment_trigger", "--input", str(source), "--output-dir", str(tmp_path)])
    assert "--as-of" in capsys.readouterr().err


def test_reports_unknown_policy_setting(source, tmp_path, capsys):
    (tmp_path / "policy.json").write_text('{"free_weeks": 4}')

    with pytest.raises(SystemExit):
        main(
            ["invoices", "--input", str(source), "--policy", f"{tmp_path}/policy.json"]
        )
    assert "free_weeks" in capsys.readouterr().err


def test_invalid_input_schema_prints_error_and_exits_nonzero(source, tmp_path, capsys):
    shutil.copytree(source / "products.parquet", tmp_path / "wrong/customers.parquet")

    assert main(["read_customers", "--input", f"{tmp_path}/wrong"]) == 1
    assert "customer_id is missing" in capsys.readouterr().err
