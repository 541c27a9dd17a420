"""Tests for a later wave: readout, Silver merge, model retraining and next-wave planning."""

import json
import shutil
from math import sqrt
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortkit import cli
from cohortkit.jobs.cleaning import run_cleaning
from cohortkit.jobs.late_customers import run_customer_merge
from cohortkit.jobs.later_delivery import run_delivery_merge
from cohortkit.jobs.promotion import run_registry_scoring, run_training
from cohortkit.jobs.wave import run_wave_planning, run_wave_readout
from cohortkit.plans import wave
from cohortkit.queries.definitions import inline_dependencies
from cohortkit.queries.jobs import changed_delivery_job
from cohortkit.queries.wave import (
    delivery_schema_drift,
    wave_incrementality,
    wave_readout,
)
from cohortkit.sources import gold, silver
from cohortkit.sources.bronze import bronze_path
from cohortkit.sources.registry import ModelRegistry
from cohortkit.sources.schemas import CARDS, CUSTOMERS, TABLE_COLUMNS, TRANSACTIONS
from tests.brute_force import KEY, ExactLogisticRegression, compute_auc, model_table
from tests.support import (
    Stopped,
    assert_same_rows,
    parse_iso_time,
    column,
    defined,
    create_df,
    to_mapping,
    create_raw_table,
    to_records,
    run_sql,
    inject_failure,
    write_delivery,
)

# Synthetic wave data, small enough to compute the expected results by hand.
ASSIGNMENTS = [
    ("r1", " Random", "2026-12-01"),
    ("r1", "priority", "2026-12-02"),
    ("r2", "waiting", "01/12/2026"),
    ("r2", "RANDOM", "2026-12-01 00:00:00"),
    ("w1", "Waiting", "2026-12-01"),
    ("w1", "Waiting", "2026-12-01"),
    ("w2", "waiting", "2026-12-01 00:00:01"),
    ("w2", "priority", "soon"),
    ("p1", "priority", "2026-12-01"),
    ("p1", "pilot", "2026-11-01"),
    ("n/a", "random", "2026-12-01"),
]
CARD_ROWS = [
    (1, "r1", "F", "2026-12-01", "2026-12-31 23:59:59", "Courier"),
    (2, "r1", "F", "2026-12-05", None, "null"),
    (3, "r2", "física", "2026-12-01", "2027-01-01", "branch"),
    (4, "p1", "F", "2026-11-30 23:59:59", "2026-12-02", "branch"),
    (5, "w1", "V", "2026-12-02", "2026-12-02", None),
]
TRANSACTION_ROWS = [
    (1, "r1", "2026-12-01", "10", "chip"),
    (1, "r1", "01/12/2026", "$10.00", "chip"),
    (1, "r1", "2026-12-01", "10", "tap"),
    (2, "r1", "2026-12-01 08:00:00", "-4", "chip"),
    (3, "r2", "2026-12-02", "2", "chip"),
    (4, "w1", "2026-10-02", "6", "chip"),
    (5, "w1", "2027-01-30", "99", "chip"),
    (6, "p1", "2026-12-09", "7", "N/A"),
]


def write_wave(
    wave_dir: Path, assignments=ASSIGNMENTS, cards=CARD_ROWS, payments=TRANSACTION_ROWS
) -> str:
    def write_extract(name: str, columns: str, rows: list[tuple]) -> None:
        id_types = dict.fromkeys(("card_id", "transaction_id"), pa.int64())
        schema = pa.schema({x: id_types.get(x, pa.string()) for x in columns.split()})
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, wave_dir / f"wave_{name}.parquet")

    write_extract("assignments", "customer_id arm assigned_at", assignments)
    write_extract(
        "cards", "card_id customer_id card_type issued_at activated_at handover", cards
    )
    detail_columns = "entry_mode transaction_type is_refund merchant_code"
    write_extract(
        "transactions",
        f"transaction_id customer_id occurred_at amount {detail_columns}",
        payments,
    )
    return str(wave_dir)


def index_by_first_column(result) -> dict:
    return {
        key: values for key, *values in (row.values() for row in to_records(result))
    }


def test_readout_matches_expected_values(spark, tmp_path):
    assert index_by_first_column(
        run_wave_readout(spark, write_wave(tmp_path), f"{tmp_path}/out")
    ) == {
        "priority": [1, 0, 0, None, 1, 7, 1, 0],
        "random": [2, 2, 1, 0.5, 2, 13, 1.5, 0],
        "waiting": [2, 0, 0, None, -0.5, -3, -0.5, 1],
    }
    checks = pq.read_table(tmp_path / "out" / "wave_assignment_checks")
    assert index_by_first_column(checks) == {11: [3, 1, 1, 1, 2]}
    assert pq.read_table(tmp_path / "out" / "wave_period_summary").num_rows == 6


def test_incrementality_matches_expected_values(spark, tmp_path):
    effects = index_by_first_column(wave_incrementality(spark, write_wave(tmp_path)))
    for metric, effect, variance in [
        ("tx_count", 2.5, 2 / 2 + 0.5 / 2),
        ("total_amount", 16, 242 / 2 + 18 / 2),
        ("active_days", 2, 0.5 / 2 + 0.5 / 2),
    ]:
        margin = 1.96 * sqrt(variance)
        expected = [2, 2, effect, sqrt(variance), effect - margin, effect + margin]
        assert effects.pop(metric) == pytest.approx(expected)
    assert not effects


def test_uplift_validation_matches_expected_values(spark, tmp_path):
    scores = [
        ("r1", 4.0, 10),
        ("w1", 2.0, 10),
        ("r2", 1.0, 3),
        ("w2", 1.0, 2),
        ("p1", 9.0, 10),
    ]
    ranking_df = create_df(
        spark, "customer_id string, uplift_score double, uplift_decile int", scores
    )
    result_df = wave.uplift_validation(
        wave.Wave.read(spark, write_wave(tmp_path)), ranking_df
    )
    assert index_by_first_column(result_df) == dict.fromkeys(
        range(11), [0, 0, None, None, None]
    ) | {
        0: [2, 2, 2, 1, 0],
        2: [0, 1, 1, None, None],
        3: [1, 0, 1, None, None],
        10: [1, 1, 3, 1, None],
    }


def test_handles_empty_wave_and_empty_transactions(spark, tmp_path):
    wave_dir = write_wave(tmp_path, [], [], [])
    assert wave_readout(spark, wave_dir).collect() == []
    effects = index_by_first_column(wave_incrementality(spark, wave_dir))
    assert list(effects.values()) == [[0, 0, None, None, None, None]] * 3
    readout_df = wave_readout(spark, write_wave(tmp_path, payments=[]))
    unfinished_by_arm = to_mapping(readout_df, "arm", "unfinished")
    assert unfinished_by_arm == {"priority": 1, "random": 2, "waiting": 2}


def test_schema_drift_matches_expected_values(spark, tmp_path):
    write_delivery(tmp_path)
    drift_df = delivery_schema_drift(spark, write_wave(tmp_path))
    card_drift, transaction_drift = (
        index_by_first_column(
            drift_df.where(drift_df["table_name"] == name).drop("table_name")
        )
        for name in ("wave_cards", "wave_transactions")
    )
    assert (len(card_drift), len(transaction_drift)) == (7, 8)
    assert card_drift["card_id"] == ["string", "bigint", "retyped", 5, 0, 0, 5]
    assert card_drift["handover"] == [None, "string", "added", 5, 1, 1, 3]
    assert card_drift["status_code"] == ["int", None, "missing", 5, None, None, None]
    assert transaction_drift["is_refund"] == ["string", "string", "same", 8, 8, 0, 0]


class TestLaterDelivery:
    @pytest.fixture
    def root(self, spark, tmp_path) -> str:
        """Seed Silver with one transaction that the wave redelivers without an entry mode."""
        existing_row = dict(
            zip(TABLE_COLUMNS[TRANSACTIONS], ("6", "p1", "09/12/2026", "7.00"))
        )
        run_cleaning(
            spark,
            write_delivery(tmp_path, transactions=[existing_row]),
            f"{tmp_path}/silver",
        )
        write_wave(tmp_path)
        return f"{tmp_path}/silver"

    def test_merge_is_idempotent_after_failure_or_rerun(self, spark, root, tmp_path):
        failure = inject_failure(
            silver, "write_table", at_call=1, after=silver.write_table
        )
        with failure, pytest.raises(Stopped):
            run_delivery_merge(spark, str(tmp_path), root)
        with pytest.raises(RuntimeError, match="incomplete"):
            silver.read_silver(spark, root)
        run_delivery_merge(spark, str(tmp_path), root)
        rerun_counts = index_by_first_column(
            run_delivery_merge(spark, str(tmp_path), root)
        )
        assert rerun_counts == {"wave_cards": [5, 0, 5], "wave_transactions": [8, 0, 7]}

    def test_customer_merge_preserves_added_columns(self, spark, root, tmp_path):
        cli.run(
            spark,
            cli.parse_args(f"merge-delivery --wave {tmp_path} --silver {root}".split()),
        )
        pq.write_table(
            create_raw_table(CUSTOMERS, [{"customer_id": "r1"}]),
            tmp_path / "later.parquet",
        )
        run_customer_merge(spark, f"{tmp_path}/later.parquet", root)
        cards_df = silver.read_whole_table(spark, root, CARDS).where(
            "NOT is_orphan_customer"
        )
        assert to_mapping(cards_df, "card_id", "handover") == {
            "1": "Courier",
            "2": None,
        }

    def test_merge_handles_reordered_and_retyped_columns_and_empty_tables(
        self, spark, root, tmp_path
    ):
        write_wave(tmp_path, cards=[], payments=TRANSACTION_ROWS[-1:])
        path = tmp_path / "wave_transactions.parquet"
        timestamps = pa.array([parse_iso_time("2026-12-09")], pa.timestamp("us", "UTC"))
        retyped = pq.read_table(path).set_column(2, "occurred_at", timestamps)
        pq.write_table(retyped.select(retyped.column_names[::-1]), path)
        assert column(run_delivery_merge(spark, str(tmp_path), root), "added_rows") == [
            0,
            0,
        ]
        assert silver.read_whole_table(spark, root, CARDS).columns[-1] == "handover"

    def test_missing_required_column_leaves_silver_unchanged(
        self, spark, root, tmp_path
    ):
        path = tmp_path / "wave_transactions.parquet"
        pq.write_table(pq.read_table(path).drop_columns("merchant_code"), path)
        mtimes_before = {
            file: file.stat().st_mtime_ns for file in Path(root).rglob("*")
        }
        with pytest.raises(
            ValueError, match="wave_transactions lacks the columns merchant_code"
        ):
            run_delivery_merge(spark, str(tmp_path), root)
        assert {
            file: file.stat().st_mtime_ns for file in Path(root).rglob("*")
        } == mtimes_before


@pytest.fixture(scope="module")
def as_one_delivery(sample_delivery, tmp_path_factory) -> str:
    """Union the sample and wave tables into one delivery for the reference SQL definitions.

    Values of the added transaction columns are appended to the merchant code, which no feature
    uses, so that rows differing only in those columns are not deduplicated.
    """
    delivery_dir = str(tmp_path_factory.mktemp("both"))
    for table in TABLE_COLUMNS:
        shutil.copyfile(
            bronze_path(sample_delivery, table), bronze_path(delivery_dir, table)
        )
    entry_mode_sql = "if(lower(trim(entry_mode, ' ')) IN ('', 'nan', 'null', 'none', 'n/a'), '', entry_mode)"
    wave_projections = {
        CARDS: "* EXCLUDE (handover)",
        TRANSACTIONS: f"""* EXCLUDE (entry_mode, installments)
            REPLACE (concat(nullif(regexp_extract(merchant_code, '(?i).*mr-.*'), ''), '|',
                            {entry_mode_sql}, '|', installments) AS merchant_code)""",
    }
    for table, projection in wave_projections.items():
        wave_sql = f"SELECT {projection} FROM '{sample_delivery}/wave_{table}.parquet'"
        combined = run_sql(
            f"FROM bronze_{table} UNION ALL BY NAME {wave_sql}", sample_delivery
        )
        pq.write_table(combined, bronze_path(delivery_dir, table))
    return delivery_dir


def test_incremental_merge_matches_full_load(spark, sample_delivery, as_one_delivery):
    merged_df = changed_delivery_job(spark, sample_delivery)
    expected = defined("silver_transactions", as_one_delivery)
    assert merged_df.dtypes[-2:] == [("entry_mode", "string"), ("installments", "int")]
    compared_columns = [
        name for name in expected.column_names if "merchant" not in name
    ]
    assert_same_rows(
        merged_df.select(compared_columns), expected.select(compared_columns)
    )


@pytest.fixture(scope="module")
def sample_silver(spark, sample_delivery, tmp_path_factory) -> str:
    silver_root = str(tmp_path_factory.mktemp("silver"))
    run_cleaning(spark, sample_delivery, silver_root)
    return silver_root


def test_new_model_version_is_evaluated_on_new_rows_and_promoted_atomically(
    spark, sample_delivery, sample_silver, as_one_delivery, tmp_path
):
    silver_root = str(shutil.copytree(sample_silver, tmp_path / "silver"))
    registry = ModelRegistry(spark, f"{tmp_path}/registry")
    for _ in range(2):
        assert column(run_training(spark, silver_root, registry.root), "version") == [1]
    run_delivery_merge(spark, sample_delivery, silver_root)
    with inject_failure(ModelRegistry, "record", at_call=1), pytest.raises(Stopped):
        run_training(spark, silver_root, registry.root)
    assert registry.version().number == len(registry.versions()) == 1
    report_df = run_training(spark, silver_root, registry.root)
    assert_same_rows(run_training(spark, silver_root, registry.root), report_df)

    before_merge = model_table(sample_delivery).query("population == 'training'")
    after_merge = model_table(as_one_delivery).query("population == 'training'")
    split_hash_sql = (
        "-- uses: training_population\nSELECT *, md5('42|' || customer_id) AS ticket"
    )
    after_merge = after_merge.merge(
        run_sql(
            inline_dependencies(f"{split_hash_sql} FROM training_population"),
            as_one_delivery,
        ).to_pandas()
    )
    new_rows = after_merge[
        ~after_merge.set_index(KEY).index.isin(before_merge.set_index(KEY).index)
    ]
    holdout_size = -(-len(new_rows) // 5)
    positive_count = int(holdout_size * new_rows["target"].mean() + 0.5)
    strata = new_rows.sort_values(["ticket", *KEY]).groupby("target")
    sample_sizes = {0: holdout_size - positive_count, 1: positive_count}
    holdout = pd.concat(rows.head(sample_sizes[label]) for label, rows in strata)
    training_sets = {1: before_merge, 2: after_merge.drop(holdout.index)}
    aucs = {
        v: compute_auc(ExactLogisticRegression(df).scores(holdout), holdout["target"])
        for v, df in training_sets.items()
    }
    current_version = 2 if aucs[2] > aucs[1] else 1
    assert index_by_first_column(report_df) == {
        v: [
            len(training_sets[v]),
            holdout_size,
            pytest.approx(aucs[v], rel=0.005),
            v == current_version,
        ]
        for v in aucs
    }
    for version, expected_version in ((None, current_version), (2, 2)):
        scoring_result = run_registry_scoring(
            spark, silver_root, f"{tmp_path}/gold", registry.root, version
        )
        assert scoring_result.training_rows == len(training_sets[expected_version])


def test_wave_planning_uses_recommended_or_explicit_snapshot(
    spark, sample_delivery, sample_silver, empty_delivery, tmp_path
):
    output_dir = f"{tmp_path}/wave"
    assignments = run_wave_planning(spark, sample_silver, output_dir)
    readiness = to_records(defined("snapshot_readiness", sample_delivery))
    (recommended_snapshot,) = (
        parse_iso_time(str(row["snapshot"]))
        for row in readiness
        if row["is_recommended"]
    )
    assert set(column(assignments, "reference_date")) == {recommended_snapshot}
    settings = json.loads(Path(output_dir, "settings.json").read_text())
    assert settings["snapshot"].startswith(f"{recommended_snapshot:%F}")

    assignments = run_wave_planning(
        spark, sample_silver, output_dir, parse_iso_time("2026-05-01")
    ).toArrow()
    assert_same_rows(
        assignments.select(KEY), defined("candidate_population", sample_delivery)
    )
    ranking_df = gold.read_ranking(spark, f"{output_dir}/gold")
    assert_same_rows(assignments.select(gold.RANKING_COLUMNS), ranking_df)

    run_cleaning(spark, empty_delivery, f"{tmp_path}/empty")
    empty_df = run_wave_planning(spark, f"{tmp_path}/empty", output_dir)
    assert (empty_df.count(), empty_df.columns) == (0, assignments.column_names)
    assert_same_rows(pq.read_table(f"{output_dir}/assignments"), assignments)


def test_wave_cli_commands(spark, sample_silver, tmp_path, capsys):
    silver_arg = f"--silver {sample_silver}"
    registry_arg = f"--registry {tmp_path}/registry"
    for command, expected_output in [
        (f"train {silver_arg} {registry_arg} --lookback-days 30", "is_current"),
        (
            f"score-version {silver_arg} {registry_arg} --gold {tmp_path}/gold --version 1",
            "version-1",
        ),
        (
            f"plan-wave {silver_arg} --output {tmp_path}/wave --as-of 2026-04-10",
            "2026-04-10",
        ),
        (
            f"evaluate-wave --wave {write_wave(tmp_path)} --reports {tmp_path}/out",
            "unfinished",
        ),
    ]:
        cli.run(spark, cli.parse_args(command.split()))
        assert expected_output in capsys.readouterr().out
