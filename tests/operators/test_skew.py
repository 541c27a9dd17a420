import pytest
from pyspark.sql import functions as F

from cohortkit.operators import skew
from tests.support import assert_same_rows, column, create_df

ROW_COUNT = 30_000


@pytest.fixture
def events(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 10 = 1 THEN NULL ELSE string(id % 2000) END"
    return spark.range(0, ROW_COUNT, numPartitions=4).selectExpr(
        "id", f"{key_expr} AS key"
    )


@pytest.fixture
def hot(events):
    return skew.find_hot_keys(events, "key", min_slice_rows=500, sample_share=0.1)


def test_only_frequent_keys_are_hot(hot):
    assert {key for keys in hot.values() for key in keys} == {"hot", None}


def test_single_partition_table_has_no_hot_keys(events):
    assert not skew.find_hot_keys(events.coalesce(1), "key", min_slice_rows=1)


def test_salting_splits_hot_keys_into_small_buckets(events, hot):
    bucket_counts = skew.add_salt(events, "key", hot).groupBy("key", skew.SALT).count()
    assert max(column(bucket_counts, "count")) < ROW_COUNT / 50


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, spread_out, events, hot, how):
    lookup_df = create_df(
        spark, "key string, note int", [("hot", 1), ("hot", 2), ("5", 3), (None, 4)]
    )
    events = events.filter(F.col("id") < 3000)
    joined_df = skew.salted_join(events, lookup_df, "key", hot, how)
    assert_same_rows(joined_df, events.join(lookup_df, "key", how))


@pytest.mark.parametrize("max_listed", [10, 1], ids=["filtered", "joined"])
def test_split_by_keys_handles_small_and_large_key_sets(
    spark, events, hot, monkeypatch, max_listed
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", max_listed)
    events = events.filter("id < 300")
    keys = create_df(spark, "key string", [("hot",), ("5",)])
    matched_df, unmatched_df = skew.split_by_keys(events, keys, "key", hot)
    assert_same_rows(matched_df, events.filter("key IN ('hot', '5')"))
    assert_same_rows(unmatched_df, events.filter("key NOT IN ('hot', '5')"))


def test_salted_join_rejects_full_outer_join(events):
    with pytest.raises(ValueError, match="repeat unmatched"):
        skew.salted_join(events, events, "key", {2: ["hot"]}, "full")
