"""A test delivery with few transactions, padded to be large enough to need several tasks."""

import random
from collections.abc import Callable
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.sources import silver
from cohortkit.sources.schemas import TRANSACTIONS
from tests.support import Stopped, column, write_delivery

ROWS, SHARES = 2000, 4


def write_large_delivery(folder: Path) -> str:
    """Write about 30 MB of transactions, with their customers and cards."""
    # All rows are synthetic; the long random IDs only inflate the data size.
    rng = random.Random(0)
    customers = [{"customer_id": f"C-{i}"} for i in range(500)]
    transactions = [
        {
            **rng.choice(customers),
            "transaction_id": rng.randbytes(7500).hex(),
            "occurred_at": f"2026-{i % 12 + 1:02}-15",
            "amount": f"{i}.50",
        }
        for i in range(ROWS)
    ]
    return write_delivery(
        folder,
        customers=[
            {**customer, "registered_at": "2025-01-01"} for customer in customers
        ],
        cards=[
            {**customer, "card_type": "v", "issued_at": "2025-01-02"}
            for customer in customers
        ],
        transactions=transactions,
    )


def create_single_partition_session(spark: SparkSession) -> SparkSession:
    """Create a session that defaults to a single partition for scans and shuffles."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    return session


def measure_max_silver_task_rows(
    job: Callable, spark: SparkSession, folder: str
) -> int:
    """Run a job up to its Silver transactions write and return the maximum rows per partition."""
    partition_sizes = []

    def record_partition_sizes(df: DataFrame, root: str, table: str) -> None:
        if table == TRANSACTIONS:
            partition_sizes.extend(
                column(df.groupBy(F.spark_partition_id()).count(), "count")
            )
            raise Stopped

    with patch.object(silver, "write_table", record_partition_sizes), pytest.raises(
        Stopped
    ):
        job(spark, folder)
    assert sum(partition_sizes) == ROWS
    return max(partition_sizes)
