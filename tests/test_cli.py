"""End-to-end CLI tests, from a raw delivery to the top-ranked customers."""

import json

import pyarrow.parquet as pq
import pytest

from cohortkit import cli
from cohortkit.settings import Settings
from cohortkit.sources.bronze import bronze_path
from cohortkit.sources.schemas import CARDS, CUSTOMERS, TRANSACTIONS
from tests.support import assert_same_rows, parse_iso_time, column, defined


@pytest.fixture
def run(spark, capsys):
    def run_command(line: str) -> str:
        cli.run(spark, cli.parse_args(line.split()))
        return capsys.readouterr().out

    return run_command


def list_reports(folder) -> set[str]:
    return {path.name for path in folder.iterdir()}


def test_parses_options_into_settings():
    args = cli.parse_args(
        "target --silver s --gold g --model m --snapshot 2026-03-01".split()
    )
    assert args.settings == Settings(snapshot=parse_iso_time("2026-03-01"))


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("evaluate-model --silver s --reports r --holdout-share 1", "between 0 and 1"),
        ("clean --bronze b --silver s --names missing.json", "No such file"),
        ("clean --bronze b", "--silver"),
    ],
)
def test_rejects_invalid_options_before_spark_starts(line, complaint, capsys):
    with pytest.raises(SystemExit):
        cli.parse_args(line.split())
    assert complaint in capsys.readouterr().err


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit):
        cli.parse_args([command, "--help"])
    assert f"cohortkit {command}" in capsys.readouterr().out


def test_pipeline_produces_reports_and_priority_ranking(run, odd_delivery, tmp_path):
    silver = f"--silver {tmp_path}/silver"
    gold = f"--gold {tmp_path}/gold"
    assert "rows_removed" in run(f"clean --bronze {odd_delivery} {silver}")

    assert "treated" in run(
        f"evaluate-pilot {silver} --reports {tmp_path}/pilot --period-days 30"
    )
    assert list_reports(tmp_path / "pilot") >= {
        "audience_overlap",
        "contact_alignment",
        "activation_rates",
        "activation_delay",
        "covariate_balance",
        "period_summary",
        "loaded_rows",
    }
    assert (
        "under_30_days"
        in pq.read_table(tmp_path / "pilot" / "followup_coverage").column_names
    )

    assert "scored_candidates" in run(
        f"target {silver} {gold} --model {tmp_path}/model"
    )
    top_customers = json.loads(run(f"top {gold} --limit 3"))
    assert [customer["priority_rank"] for customer in top_customers] == [1, 2, 3]


def test_downstream_commands_run_after_refresh(run, odd_delivery, tmp_path):
    silver = f"--silver {tmp_path}/silver"
    gold = f"--gold {tmp_path}/gold"
    reports = f"--reports {tmp_path}/reports"
    customers = bronze_path(odd_delivery, CUSTOMERS)
    assert "gold_csv" in run(f"refresh --bronze {odd_delivery} --output {tmp_path}")
    assert "duplicate_rows" in run(f"profile --bronze {odd_delivery} {reports}")
    assert "roc_auc" in run(
        f"evaluate-model {silver} {reports} --seed 1 --holdout-share 0.3"
    )
    assert "scored_candidates" in run(f"score {silver} {gold} --model {tmp_path}/model")
    assert "rows_corrected" in run(f"merge-customers --customers {customers} {silver}")
    assert "wave.gold_ranking" in run(f"register --database wave {silver} {gold}")

    output = f"--output {tmp_path}/current"
    for stream, table, options in [
        ("transactions", TRANSACTIONS, silver),
        ("coverage", TRANSACTIONS, output),
        ("ownership", CARDS, output),
        ("features", TRANSACTIONS, f"{silver} {output} --calendar-days"),
    ]:
        source = bronze_path(odd_delivery, table)
        run(
            f"stream-{stream} --source {source} --state {tmp_path}/state/{stream} {options}"
        )
    expected_tables = {"monthly_coverage", "card_holders", "candidate_features"}
    assert list_reports(tmp_path / "current") == expected_tables


def test_analyze_writes_result_under_query_name(run, odd_delivery, tmp_path):
    run(f"analyze --query segment_sizes --tables {odd_delivery} --reports {tmp_path}")
    actual = pq.read_table(tmp_path / "segment_sizes")
    assert_same_rows(actual, defined("segment_sizes", odd_delivery))


def test_analyze_uses_snapshot_option(run, odd_delivery, tmp_path):
    path_options = f"--tables {odd_delivery} --reports {tmp_path}"
    run(f"analyze --query candidate_population {path_options} --snapshot 2026-03-01")
    dates = column(pq.read_table(tmp_path / "candidate_population"), "reference_date")
    assert set(dates) == {parse_iso_time("2026-03-01")}
