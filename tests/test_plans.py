"""Tests for physical plan properties that affect query scalability."""

import re

import pytest
from pyspark.sql import functions as F

from cohortkit.operators import skew
from cohortkit.plans import pilot
from cohortkit.plans.cleaning import CleanedLayer, build_silver_table
from cohortkit.queries import cleaning, features, profiling, quality, rollout
from cohortkit.queries.delivery import load_silver
from cohortkit.runtime import materialize
from cohortkit.sources.schemas import CARDS, CUSTOMERS, TABLE_COLUMNS, TRANSACTIONS
from cohortkit.sources.silver import read_silver, write_table
from tests.support import assert_same_rows, defined, get_query_plan

# The JVM interprets larger methods instead of JIT-compiling them, which is several times slower.
MAX_METHOD_BYTES = 8000


@pytest.fixture
def as_if_large(monkeypatch):
    """Simulate large tables: one hot customer key, and only the merchant catalog is broadcast."""
    monkeypatch.setattr(CleanedLayer, "hot_keys", lambda *_: {4: ["C-hot"]})
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 5000)


def get_scanned_columns(plan: str) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (rollout.ownership_segments, [{"customer_id", "card_type"}]),
        (rollout.master_coverage, [{"customer_id"}] * 2),
        (quality.feed_completeness, [{"customer_id", "occurred_at"}]),
        (quality.approx_active_customers, [{"customer_id", "occurred_at"}]),
        (profiling.identity_collisions, [{"customer_id", "national_id"}]),
    ],
)
def test_columns_are_pruned_when_deduplication_is_not_needed(
    spark, odd_delivery, query, columns
):
    assert get_scanned_columns(get_query_plan(query(spark, odd_delivery))) == columns


def test_time_filter_is_pushed_down_to_transaction_scan(spark, odd_delivery, tmp_path):
    for table in (CUSTOMERS, CARDS, TRANSACTIONS):
        write_table(
            build_silver_table(load_silver(spark, odd_delivery), table),
            str(tmp_path),
            table,
        )
    plan = get_query_plan(pilot.period_panel(read_silver(spark, str(tmp_path))))
    assert get_scanned_columns(plan) == [
        {"transaction_id", "customer_id", "occurred_at", "amount"}
    ]
    (filters,) = re.findall("PushedFilters:.*", plan)
    assert (
        "GreaterThanOrEqual(occurred_at" in filters
        and "LessThan(occurred_at" in filters
    )
    assert len(re.findall(r"Exchange\nInput .*occurred_at", plan)) == 1


@pytest.mark.usefixtures("as_if_large", "spread_out")
@pytest.mark.parametrize(("has_hot_rows", "shuffles"), [(False, 1), (True, 2)])
def test_large_customer_join_reuses_deduplication_shuffle(
    spark, odd_delivery, monkeypatch, has_hot_rows, shuffles
):
    monkeypatch.setattr("cohortkit.plans.cleaning.has_hot_rows", lambda _: has_hot_rows)
    df = build_silver_table(load_silver(spark, odd_delivery), TRANSACTIONS)
    shuffle_keys = re.findall(r"Exchange\nInput .*amount.*\n(.*)", get_query_plan(df))
    assert len(shuffle_keys) == shuffles and skew.SALT in shuffle_keys[-1]
    assert (
        sum("amount" in columns for columns in get_scanned_columns(get_query_plan(df)))
        == 1
    )
    assert_same_rows(df, defined("silver_transactions", odd_delivery))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query", [features.lookback_features, features.snapshot_feature_backfill]
)
def test_features_shuffle_raw_transactions_once(spark, sample_delivery, query):
    plan = get_query_plan(query(spark, sample_delivery))
    assert len(re.findall(r"Exchange\nInput .*transaction_id", plan)) == 1


@pytest.mark.usefixtures("as_if_large")
def test_customer_with_many_cards_adds_no_extra_shuffle(spark, odd_delivery):
    plan = get_query_plan(features.lookback_features(spark, odd_delivery))
    (shuffle_keys,) = re.findall(r"Exchange\nInput .*transaction_id.*\n(.*)", plan)
    assert skew.SALT in shuffle_keys


def test_both_populations_share_one_customer_scan(spark, odd_delivery):
    scans = get_scanned_columns(
        get_query_plan(features.profile_features(spark, odd_delivery))
    )
    assert len(scans) == 3 and sum("city" in columns for columns in scans) == 1


@pytest.mark.usefixtures("as_if_large")
def test_cleaning_codegen_stays_below_jit_method_size_limit(
    spark, configure, odd_delivery
):
    configure({"spark.sql.adaptive.enabled": "false"})
    silver = load_silver(spark, odd_delivery)
    dfs = [
        *(build_silver_table(silver, table) for table in TABLE_COLUMNS),
        pilot.period_panel(silver),
        pilot.spend_by_category(silver),
        features.snapshot_feature_backfill(spark, odd_delivery),
        features.profile_features(spark, odd_delivery),
        rollout.nearest_prior_contact(spark, odd_delivery),
        rollout.monthly_counts(spark, odd_delivery),
        quality.missing_by_group(spark, odd_delivery),
        quality.oldest_unactivated_cards(spark, odd_delivery),
        quality.silver_value_frequencies(spark, odd_delivery),
        cleaning.standardize_categories(spark, odd_delivery),
    ]
    for df in dfs:
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < MAX_METHOD_BYTES, df.columns
        assert not re.search("Python|CartesianProduct|NestedLoop", get_query_plan(df))


@pytest.mark.usefixtures("spread_out")
def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id)) AS key"
    )
    lookup_df = skewed_df.groupBy("key").count()
    joined_df = skew.salted_join(skewed_df, lookup_df, "key", {64: ["0"]})
    (max_rows,) = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()
    )
    assert max_rows < 30_000 / 5


def test_materialize_uses_configured_checkpoint_dir(spark):
    materialize(spark.range(3))
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )
