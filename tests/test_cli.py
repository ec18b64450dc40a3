"""Tests for the command-line interface."""

import json
import re
from pathlib import Path

import pytest

from tallyhaul.cli import main as cli
from tallyhaul.cli.commands import BATCH_JOBS, STREAMS
from tallyhaul.intake.dispatch_extracts import EXTRACT_SCHEMA
from tallyhaul.streaming.ledger import OverdueAlerts
from tests.support import read_csv_lines, payment, write_rows, write_tables

COMMANDS = [*[job.__name__ for job in BATCH_JOBS], *STREAMS]


@pytest.fixture
def run(spark, monkeypatch):
    """Return a function that runs a command in the test SparkSession and returns its exit code."""
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda command: cli.main(command.split())


def test_docs_list_every_command():
    jobs_doc = (Path(__file__).parents[1] / "docs/jobs.md").read_text()
    assert re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE) == COMMANDS


def test_every_command_prints_help(capsys):
    parser = cli.build_parser()
    for command in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command, "--help"])
        assert "--output" in capsys.readouterr().out


def test_close_week_publishes_each_report_to_week_directory(
    run, sample_tables, tmp_path, capsys
):
    path_args = f"--source {sample_tables} --output {tmp_path}"
    assert run(f"close_week {path_args} --run-date 2017-10-21 --show 4") == 0
    assert "control_total" in capsys.readouterr().out
    run_log = {
        path.stem: json.loads(path.read_text())
        for path in tmp_path.glob("run_log/*/*.json")
    }
    assert len(run_log) == 4
    assert all(
        entry["row_count"] and entry["week_end"] == "2017-10-14"
        for entry in run_log.values()
    )
    assert all((tmp_path / report / "2017-10-14").is_dir() for report in run_log)

    assert read_csv_lines(tmp_path / "location_invoice/2017-10-14/invoice")[
        0
    ].startswith("Location,")


def test_upserts_selected_load_and_lists_output_files(
    run, sample_tables, tmp_path, capsys
):
    path_args = f"--source {sample_tables} --output {tmp_path}"
    assert run(f"dispatch_upsert {path_args} --loads 2017-12-01/..") == 0
    assert run(f"files {tmp_path}/current_dispatches") == 0
    data_dirs = capsys.readouterr().out.split()
    assert data_dirs and all(
        list(Path(data_dir).glob("*.parquet")) for data_dir in data_dirs
    )


def test_options_override_job_settings_and_table_paths(spark, run, tmp_path):
    source_dir = write_tables(tmp_path / "feed", payments=[payment(1), payment(2)])
    write_rows(tmp_path / "elsewhere", "accounts", [("L1", "AC1"), ("L2", "AC2")])
    path_args = f"--source {source_dir} --table accounts={tmp_path}/elsewhere --output {tmp_path}"
    assert (
        run(
            f"payment_submission {path_args} --batches 2 --batch 1 --payee LENDER --scale 2"
        )
        == 0
    )
    _, upload_lines = read_csv_lines(tmp_path / "upload")
    assert upload_lines == ["AC1,2017-11-01,,10.00,1,BLANK,BLANK,PAYMENT,LENDER,1"]


def test_report_is_written_in_requested_format(spark, run, sample_tables, tmp_path):
    path_args = f"--source {sample_tables} --output {tmp_path}"
    assert run(f"invoice_totals {path_args} --format csv --first-week 2017-12-02") == 0
    header, lines = read_csv_lines(tmp_path / "invoice_totals")
    assert header.startswith("week_end,location,")
    assert {line[:10] for line in lines} == {"2017-12-02"}


def test_stream_processes_available_data_and_stops(spark, run, tmp_path):
    write_rows(tmp_path / "inbox/payments/1.parquet", "payments", [payment(1)])
    write_rows(tmp_path / "inbox/postings/1.parquet", "postings", [])
    path_args = f"--inbox {tmp_path}/inbox --output {tmp_path}"
    assert (
        run(f"follow_overdue_payments {path_args} --state-partitions 1 --finish") == 0
    )
    assert OverdueAlerts(spark, str(tmp_path)).read().count() == 1


def test_loader_ingests_files_from_inbox(run, tmp_path, capsys):
    (tmp_path / "inbox").mkdir()
    lines = [
        "|".join(EXTRACT_SCHEMA.names),
        "1|20171101|T1|11|7|5|100||2017-11-06T08:00:00",
    ]
    (tmp_path / "inbox/extract.csv").write_text("\n".join(lines))
    assert (
        run(
            f"load_dispatch_extract --inbox {tmp_path}/inbox --output {tmp_path} --show 1"
        )
        == 0
    )
    assert "2017-11-04" in capsys.readouterr().out


def test_command_fails_on_input_schema_mismatch(run, sample_tables, tmp_path, capsys):
    wrong_table_arg = f"--table insurance={sample_tables}/trucks.parquet"
    assert run(f"insurance_lines {wrong_table_arg} --output {tmp_path}") == 1
    assert "insurance.week_ends is missing" in capsys.readouterr().err


@pytest.mark.parametrize(
    "command",
    [
        "contractor_expenses",
        "contractor_expenses --week-end 2017-11-04 --tablet-rate five",
        "dispatch_upsert --loads 2017-11-01T00:00+01:00/..",
        "dispatch_upsert --loads 2017-11-01",
        "billing_weeks --table dispatches",
    ],
)
def test_rejects_missing_and_invalid_options(run, command):
    with pytest.raises(SystemExit, match="2"):
        run(f"{command} --output unused")
