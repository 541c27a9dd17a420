"""Tests for batch job outputs and for recovery after a failed run."""

import csv
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cohortkit.jobs.cleaning import run_cleaning
from cohortkit.jobs.evaluation import run_model_evaluation
from cohortkit.jobs.late_customers import run_customer_merge
from cohortkit.jobs.lookup import resolve_limit, read_top_customers
from cohortkit.jobs.refresh import run_refresh
from cohortkit.jobs.registration import register_outputs
from cohortkit.jobs.targeting import run_scoring, run_targeting
from cohortkit.plans import targeting
from cohortkit.queries.catalog import all_queries
from cohortkit.settings import Settings
from cohortkit.sources import gold, layer, silver
from cohortkit.sources.bronze import bronze_path, open_source
from cohortkit.sources.models import ModelArtifact
from cohortkit.sources.schemas import (
    CARDS,
    CUSTOMERS,
    TABLE_COLUMNS,
    TRANSACTIONS,
    bronze_name,
)
from cohortkit.sources.updates import StagedRewrite
from tests.odd_delivery import generate_edge_case_tables
from tests.support import (
    Stopped,
    assert_same_rows,
    parse_iso_time,
    column,
    defined,
    create_df,
    create_raw_table,
    to_records,
    inject_failure,
    write_delivery,
)


def assert_silver_matches_sql(spark, delivery: str, root: Path | str) -> None:
    silver_tables = silver.read_silver(spark, str(root))
    for table in TABLE_COLUMNS:
        assert_same_rows(silver_tables[table], defined(f"silver_{table}", delivery))


@pytest.fixture(scope="module")
def outputs(spark, odd_delivery, tmp_path_factory) -> Path:
    """Return the output root of a successful refresh. Tests that modify it must use a copy."""
    root = tmp_path_factory.mktemp("outputs")
    run_refresh(spark, odd_delivery, str(root))
    return root


def test_stored_silver_matches_sql_definitions(spark, odd_delivery, outputs):
    assert_silver_matches_sql(spark, odd_delivery, outputs / "silver")


@pytest.mark.parametrize(
    "name", ["event_periods", "lookback_features", "segment_sizes"]
)
def test_queries_on_stored_silver_match_sql(spark, odd_delivery, outputs, name):
    assert_same_rows(
        all_queries()[name](spark, f"{outputs}/silver"), defined(name, odd_delivery)
    )


def test_stored_transactions_are_sorted_by_time_and_have_statistics(outputs):
    for path in (outputs / "silver" / TRANSACTIONS).rglob("*.parquet"):
        parquet_file = pq.ParquetFile(path)
        timestamps = [ts for ts in column(parquet_file.read(), "occurred_at") if ts]
        assert timestamps == sorted(timestamps)
        assert parquet_file.metadata.row_group(0).column(2).statistics.has_min_max


def test_failed_refresh_blocks_reads_and_rerun_leaves_no_stale_data(
    spark, outputs, tmp_path
):
    root = str(shutil.copytree(outputs, tmp_path / "outputs"))
    delivery = write_delivery(tmp_path / "next", **generate_edge_case_tables(seed=8))
    with inject_failure(silver, "write_table", at_call=3), pytest.raises(Stopped):
        run_refresh(spark, delivery, root)
    with pytest.raises(RuntimeError, match="incomplete"):
        run_targeting(spark, f"{root}/silver", f"{root}/gold", f"{root}/model")
    assert_same_rows(
        run_refresh(spark, delivery, root), defined("bronze_to_gold_job", delivery)
    )
    assert_silver_matches_sql(spark, delivery, f"{root}/silver")


def test_refresh_counts_do_not_rescan_silver(spark, odd_delivery, tmp_path):
    counts_df = run_refresh(spark, odd_delivery, str(tmp_path))
    assert {Path(file).parents[1].name for file in counts_df.inputFiles()} == {"gold"}
    assert_same_rows(counts_df, defined("bronze_to_gold_job", odd_delivery))


def test_reconciliation_counts_distinct_customers(spark, tmp_path):
    # Synthetic rows: an exact duplicate, a repeated transaction ID, a padded customer ID
    # and two forms of missing customer ID.
    id_pairs = [
        ("T1", "A"),
        ("T1", "A"),
        ("T2", "A"),
        ("T2", " A"),
        ("T3", None),
        ("T4", "n/a"),
    ]
    rows = [
        {"transaction_id": tx_id, "customer_id": customer}
        for tx_id, customer in id_pairs
    ]
    delivery = write_delivery(
        tmp_path, transactions=rows, customers=[{"customer_id": "A"}, {}]
    )
    counts_df = run_cleaning(
        spark, delivery, f"{tmp_path}/silver", count_customers=True
    )
    df = counts_df.select(
        "table_name", "bronze_rows", "silver_rows", "orphan_rows", "customers"
    )
    assert {name: metrics for name, *metrics in df.collect()} == {
        "bronze_customers": [2, 2, None, 1],
        "bronze_cards": [0, 0, 0, 0],
        "bronze_transactions": [6, 5, 1, 2],
        "bronze_marketing_interactions": [0, 0, 0, 0],
        "bronze_merchant_catalog": [0, 0, None, None],
    }


def test_cleaning_checks_broadcast_size_once_per_parent(
    spark, odd_delivery, tmp_path, monkeypatch
):
    original_check = layer.keys_fit_broadcast
    checked_keys = []

    def spy_on_check(df, key: str) -> bool:
        checked_keys.append(key)
        return original_check(df, key)

    monkeypatch.setattr(layer, "keys_fit_broadcast", spy_on_check)
    run_cleaning(spark, odd_delivery, str(tmp_path))
    assert sorted(checked_keys) == ["customer_id", "merchant_code"]
    assert_silver_matches_sql(spark, odd_delivery, tmp_path)


def test_invalid_bronze_schema_leaves_silver_intact(
    spark, odd_delivery, outputs, tmp_path
):
    delivery = write_delivery(tmp_path)
    pq.write_table(
        create_raw_table(CARDS, []).drop_columns("issued_at"),
        bronze_path(delivery, CARDS),
    )
    with pytest.raises(ValueError, match="bronze_cards lacks the columns issued_at"):
        run_cleaning(spark, delivery, str(outputs / "silver"))
    assert_silver_matches_sql(spark, odd_delivery, outputs / "silver")


def test_catalog_source_maps_table_and_column_names(spark, odd_delivery):
    cards_df = spark.read.parquet(bronze_path(odd_delivery, CARDS))
    spark.sql("CREATE DATABASE raw")
    cards_df.withColumnRenamed("card_type", "product").write.saveAsTable("raw.plastic")
    name_mapping = {bronze_name(CARDS): "plastic", "card_type": "product"}
    assert_same_rows(open_source(spark, "catalog:raw", name_mapping)[CARDS], cards_df)


def test_directory_source_is_cast_to_bronze_schema(spark, odd_delivery, tmp_path):
    cards_df = spark.read.parquet(bronze_path(odd_delivery, CARDS))
    exported_df = cards_df.withColumn(
        "status_code", cards_df["status_code"].cast("long")
    )
    exported_df.write.parquet(str(tmp_path / bronze_name(CARDS)))
    loaded_df = open_source(spark, str(tmp_path))[CARDS]
    assert loaded_df.dtypes == cards_df.dtypes
    assert_same_rows(loaded_df, cards_df)


def test_silver_read_is_recursive_and_fails_without_data_files(
    spark, outputs, tmp_path
):
    silver_root = outputs / "silver"
    shutil.copytree(silver_root / CUSTOMERS, tmp_path / CUSTOMERS / "_temporary")
    (tmp_path / CUSTOMERS / "notes.txt").write_text("not a table")
    with pytest.raises(FileNotFoundError, match="No Parquet files"):
        silver.read_table(spark, str(tmp_path), CUSTOMERS)
    shutil.copytree(silver_root / CUSTOMERS, tmp_path / CUSTOMERS / "2026" / "05")
    loaded_df = silver.read_table(spark, str(tmp_path), CUSTOMERS)
    assert_same_rows(loaded_df, silver.read_table(spark, str(silver_root), CUSTOMERS))


def test_registered_outputs_can_be_queried_by_name(spark, odd_delivery, outputs):
    for _ in range(2):
        table_names = register_outputs(
            spark, "pilot", f"{outputs}/silver", f"{outputs}/gold"
        )
    assert len(table_names) == 6
    assert_same_rows(
        spark.table("pilot.silver_cards"), defined("silver_cards", odd_delivery)
    )
    assert_same_rows(
        spark.table("pilot.gold_ranking"), gold.read_ranking(spark, f"{outputs}/gold")
    )


def test_scoring_uses_lookback_from_saved_model(spark, outputs, tmp_path):
    silver_root = f"{outputs}/silver"
    model_root = f"{tmp_path}/model"
    train_root = f"{tmp_path}/trained"
    score_root = f"{tmp_path}/scored"
    train_run = run_targeting(
        spark, silver_root, train_root, model_root, Settings(lookback_days=20)
    )
    score_run = run_scoring(spark, silver_root, score_root, model_root)
    assert train_run.training_rows == score_run.training_rows > 0
    assert train_run.scored_candidates == score_run.scored_candidates > 0
    assert_same_rows(
        gold.read_ranking(spark, score_root), gold.read_ranking(spark, train_root)
    )
    with pytest.raises(FileNotFoundError, match="No saved model"):
        run_scoring(spark, silver_root, score_root, f"{tmp_path}/elsewhere")


def test_failed_targeting_never_exposes_mismatched_ranking_and_model(
    spark, outputs, tmp_path
):
    root = shutil.copytree(outputs, tmp_path / "outputs")
    paths = [f"{root}/{name}" for name in ("silver", "gold", "model")]
    short_lookback = Settings(lookback_days=9)
    with inject_failure(targeting, "ranking", at_call=1), pytest.raises(Stopped):
        run_targeting(spark, *paths, short_lookback)
    assert ModelArtifact.load(spark, f"{root}/model").settings == Settings()
    assert gold.read_ranking(spark, f"{root}/gold").count() > 0
    with inject_failure(ModelArtifact, "save", at_call=1), pytest.raises(Stopped):
        run_targeting(spark, *paths, short_lookback)
    with pytest.raises(RuntimeError, match="incomplete"):
        gold.read_ranking(spark, f"{root}/gold")


def test_snapshot_without_candidates_publishes_empty_ranking(spark, outputs, tmp_path):
    root = str(tmp_path)
    settings = Settings(snapshot=parse_iso_time("1990-01-01"))
    publication = run_scoring(
        spark, f"{outputs}/silver", root, f"{outputs}/model", settings
    )
    assert publication.scored_candidates == read_top_customers(spark, root).count() == 0
    (audit,) = to_records(targeting.ranking_audit(gold.read_ranking(spark, root)))
    assert (audit["customers"], audit["mean_score"]) == (0, None)


def test_quality_reports_are_written_even_if_training_fails(
    spark, empty_delivery, tmp_path
):
    run_cleaning(spark, empty_delivery, f"{tmp_path}/silver")
    with pytest.raises(ValueError, match="Training needs both values"):
        run_model_evaluation(spark, f"{tmp_path}/silver", f"{tmp_path}/reports")
    assert pq.read_table(tmp_path / "reports" / "eligibility_violations").num_rows == 12


class TestPublishedRanking:
    # Synthetic IDs covering CSV quoting, escaping, encoding and parsing edge cases.
    IDS = (
        " padded ",
        'a"b',
        "a,b",
        "a\nb",
        "a\r\nb",
        "back\\",
        "#1",
        "customer_id",
        "ñ",
        "007",
    )

    @pytest.fixture
    def root(self, spark, spread_out, tmp_path) -> str:
        customer_ids = [*self.IDS, *map(str, range(100, 160))]
        scores = [
            (customer_id, 1 / (i + 3)) for i, customer_id in enumerate(customer_ids)
        ]
        scores_df = create_df(
            spark, "customer_id string, priority_score double", scores
        )
        gold.publish_ranking(targeting.ranking(scores_df), str(tmp_path))
        return str(tmp_path)

    def test_csv_and_parquet_outputs_match_exactly(self, spark, root):
        dfs = (
            reader(spark, root) for reader in (gold.read_ranking, gold.read_ranking_csv)
        )
        parquet_rows, csv_rows = (to_records(df.orderBy("priority_rank")) for df in dfs)
        assert csv_rows == parquet_rows

    def test_lookup_rejects_incomplete_ranking(self, spark, root):
        with inject_failure(gold, "concurrently", at_call=1), pytest.raises(Stopped):
            gold.publish_ranking(gold.read_ranking(spark, root), root)
        with pytest.raises(RuntimeError, match="incomplete"):
            read_top_customers(spark, root)

    def test_csv_rows_are_sorted_by_rank_across_files(self, root):
        paths = sorted(Path(gold.csv_folder(root)).glob("*.csv"))
        ranks = []
        for path in paths:
            with path.open(newline="", encoding="utf-8") as file:
                ranks += [int(row["priority_rank"]) for row in csv.DictReader(file)]
        assert len(paths) > 1
        assert ranks == list(range(1, 71))

    @pytest.mark.parametrize(("limit", "rows"), [("3", 3), ("40", 40), (None, 70)])
    def test_lookup_returns_top_rows_across_files(self, spark, root, limit, rows):
        top_df = read_top_customers(spark, root, limit)
        assert column(top_df, "priority_rank") == list(range(1, rows + 1))


def test_resolve_limit_applies_default_and_bounds():
    expected = {
        None: 100,
        "abc": 100,
        "2.5": 100,
        "": 100,
        "-4": 1,
        " 7 ": 7,
        5000: 1000,
    }
    assert {limit: resolve_limit(limit) for limit in expected} == expected


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory) -> Path:
    """Write silver with half the customers, plus a late file with the rest and some duplicates."""
    base_dir = tmp_path_factory.mktemp("late")
    tables = generate_edge_case_tables()
    customers = tables.pop(CUSTOMERS)
    half = len(customers) // 2
    initial_delivery = write_delivery(
        base_dir / "first", customers=customers[:half], **tables
    )
    pq.write_table(
        create_raw_table(CUSTOMERS, customers[half - 20 :]), base_dir / "later.parquet"
    )
    run_cleaning(spark, initial_delivery, str(base_dir / "silver"))
    return base_dir


class TestLateCustomers:
    @pytest.fixture
    def root(self, deliveries, tmp_path) -> Path:
        return shutil.copytree(deliveries / "silver", tmp_path / "silver")

    @pytest.fixture
    def merge(self, spark, deliveries):
        return lambda root: run_customer_merge(
            spark, f"{deliveries}/later.parquet", str(root)
        )

    def test_merge_rewrites_only_orphans_and_is_idempotent(
        self, spark, odd_delivery, root, merge
    ):
        def list_non_orphan_files() -> set[Path]:
            paths = (root / TRANSACTIONS).rglob("*.parquet")
            return {path for path in paths if silver.ORPHAN_FOLDER not in path.parts}

        files_before = list_non_orphan_files()
        assert min(column(merge(root), "rows_corrected")) > 0
        assert column(merge(root), "rows_corrected") == [0, 0, 0]
        assert list_non_orphan_files() == files_before
        assert {path.name for path in root.iterdir() if path.is_dir()} == set(
            TABLE_COLUMNS
        )
        assert_silver_matches_sql(spark, odd_delivery, root)

    def test_failed_rewrite_recovers_without_data_loss(
        self, spark, odd_delivery, root, merge
    ):
        def truncate(rewrite, staged_df):
            staged_df.limit(0).write.parquet(rewrite.folder, mode="overwrite")

        with inject_failure(
            StagedRewrite, "_publish", at_call=2, after=truncate
        ), pytest.raises(Stopped):
            merge(root)
        assert {path.name for path in root.iterdir() if path.is_dir()} == set(
            TABLE_COLUMNS
        )
        merge(root)
        assert_silver_matches_sql(spark, odd_delivery, root)

    def test_unpartitioned_tables_are_fully_rewritten(
        self, spark, odd_delivery, root, merge, tmp_path
    ):
        for table in TABLE_COLUMNS:
            silver.read_table(spark, str(root), table).write.parquet(
                f"{tmp_path}/flat/{table}"
            )
        merge(tmp_path / "flat")
        assert_silver_matches_sql(spark, odd_delivery, tmp_path / "flat")
