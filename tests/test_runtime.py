"""Tests for concurrent actions and shuffle partition sizing."""

import time
from threading import get_ident

import pytest

from cohortkit import runtime
from cohortkit.runtime import MAX_SHUFFLE_PARTITIONS, concurrently, shuffle_partitions
from cohortkit.sources.bronze import bronze_path, open_source
from cohortkit.sources.schemas import CARDS
from tests.support import Stopped

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def test_failed_action_cancels_concurrent_actions(spark):
    def fail() -> None:
        raise Stopped

    def run_long_job() -> None:
        time.sleep(0.3)
        spark.range(0, 10**14, numPartitions=1).selectExpr("max(hash(id))").collect()

    start = time.monotonic()
    with pytest.raises(Stopped):
        concurrently(spark, [run_long_job, fail])
    assert time.monotonic() - start < 60


def test_nested_concurrent_actions_run_on_calling_thread(spark):
    (thread_ids,) = concurrently(
        spark, [lambda: [get_ident(), *concurrently(spark, [get_ident] * 3)]]
    )
    assert len(set(thread_ids)) == 1


def test_shuffle_partitions_scale_with_input_size():
    assert shuffle_partitions(10**6, cores=8) == 8
    assert shuffle_partitions(2**40, cores=4000) == 16_384
    assert shuffle_partitions(10**14, cores=4000) == MAX_SHUFFLE_PARTITIONS


def test_catalog_source_sets_shuffle_partitions_unless_configured(
    spark, odd_delivery, monkeypatch
):
    monkeypatch.setattr(runtime, "STORED_BYTES_PER_SHUFFLE_PARTITION", 10)
    spark.sql("CREATE DATABASE sized")
    spark.read.parquet(bronze_path(odd_delivery, CARDS)).write.saveAsTable(
        "sized.bronze_cards"
    )
    session = spark.newSession()
    session.conf.unset(SHUFFLE_PARTITIONS_KEY)
    open_source(session, "catalog:sized")[CARDS]
    assert int(session.conf.get(SHUFFLE_PARTITIONS_KEY)) > 500
    session.conf.set(SHUFFLE_PARTITIONS_KEY, "3")
    open_source(session, "catalog:sized")[CARDS]
    assert session.conf.get(SHUFFLE_PARTITIONS_KEY) == "3"
