"""Structured Streaming file source for a raw table."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortkit import runtime
from cohortkit.functions.names import quote_identifiers
from cohortkit.plans.cleaning import clean_rows
from cohortkit.sources.bronze import conform_schema, raw_file_options, read_raw
from cohortkit.sources.files import child, exists, read_text, write_text
from cohortkit.sources.schemas import get_bronze_schema
from cohortkit.sources.updates import KeyedTable

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Applied only to options that are not already set on the session.
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """Source, checkpoint and trigger configuration for one stream.

    Spark fixes the number of state partitions on the first run. It is the shuffle partition count,
    or higher if the existing files require it. For a feed that starts small, size the shuffle
    partitions for its expected history. A backlog is processed in micro-batches sized to give each
    partition one task's worth of records.

    Attributes:
        source: Directory where raw Parquet files land, with any name and at any depth.
        state_root: Directory on shared storage dedicated to this stream. Restarting with the same
            directory resumes from the last checkpoint.
        interval: Trigger interval, such as ``"5 minutes"``. If unset, the stream stops after
            processing the files available at startup.
        max_files: Maximum number of files per micro-batch. Replaces the byte limit when set.
    """

    source: str
    state_root: str
    interval: str | None = None
    max_files: int | None = None

    def state(self, name: str) -> str:
        """Return the path of ``name`` under the stream's state directory."""
        return child(self.state_root, name)

    def claim(
        self, spark: SparkSession, table: KeyedTable, **parameters: object
    ) -> None:
        """Bind the stream's state to a table and parameters, raising ``ValueError`` on a mismatch.

        A new stream would double-count rows in an existing table, and a stream resumed with
        different parameters would update aggregates computed under another definition.
        """
        metadata = {"table": table.folder, **parameters}
        saved_json = read_text(spark, self.state("claim.json"))
        if not saved_json:
            if exists(spark, table.folder):
                raise ValueError(
                    f"{table.folder} was not written with the state {self.state_root}"
                )
            write_text(spark, self.state("claim.json"), json.dumps(metadata))
        elif json.loads(saved_json) != metadata:
            raise ValueError(
                f"The stream at {self.state_root} was started with {saved_json}"
            )

    def rows(self, spark: SparkSession, table: str) -> DataFrame:
        """Return a stream of cleaned rows, including duplicates. Raise if a column is missing."""
        reader = spark.readStream.schema(self._schema(spark, table))
        batch_bytes = self._partitions(spark) * runtime.RECORD_BYTES_PER_TASK
        runtime.tune_record_tasks(spark, batch_bytes)
        if self.max_files:
            reader = reader.option("maxFilesPerTrigger", self.max_files)
        else:
            reader = reader.option("maxBytesPerTrigger", batch_bytes)
        raw_df = reader.parquet(self.source, **raw_file_options(spark, self.source))
        return clean_rows(conform_schema(raw_df, table), table)

    def start(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start the query, calling ``process_batch`` with each micro-batch and its 0-based ID."""
        spark = stream_df.sparkSession
        for option, value in _STATE_STORE_DEFAULTS.items():
            if spark.conf.get(option, None) is None:
                spark.conf.set(option, value)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", self.state("checkpoint"))
            .trigger(**trigger)
        )
        with runtime.using_partitions(spark, self._partitions(spark)):
            return writer.start()

    def _present(self, spark: SparkSession) -> DataFrame | None:
        """Batch-read the existing source files, or return None if there are none yet."""
        try:
            return read_raw(spark, self.source)
        except AnalysisException as exc:
            if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None

    def _partitions(self, spark: SparkSession) -> int:
        """Return the state partition count, computed and saved on the first run.

        The count covers both the total input size and the largest file, because a file cannot be
        split across micro-batches.
        """
        if saved_count := read_text(spark, self.state("partitions")):
            return int(saved_count)
        source_df = self._present(spark)
        num_partitions = runtime.session_partitions(spark)
        if source_df is not None:
            total_bytes = runtime.table_bytes(source_df)
            num_partitions = runtime.shuffle_partitions(total_bytes, num_partitions)
            if runtime.record_task_count(total_bytes) > num_partitions:
                (max_file_bytes,) = source_df.select(
                    F.max("_metadata.file_size")
                ).first()
                num_partitions = max(
                    num_partitions, runtime.record_task_count(max_file_bytes or 0)
                )
        write_text(spark, self.state("partitions"), str(num_partitions))
        return num_partitions

    def _schema(self, spark: SparkSession, table: str) -> StructType:
        """Return the source schema, resolved and saved on the first run.

        It is inferred from the existing files, falling back to the declared Bronze schema.
        """
        if saved_json := read_text(spark, self.state("schema.json")):
            return StructType.fromJson(json.loads(saved_json))
        if (source_df := self._present(spark)) is None:
            schema = StructType.fromDDL(get_bronze_schema(table))
        else:
            conform_schema(source_df, table)
            schema = source_df.schema
        write_text(spark, self.state("schema.json"), schema.json())
        return schema


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. The batch timestamp, which is stable across restarts,
    distinguishes new rows from those already seen.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    groups = timestamped_df.groupBy(quote_identifiers(stream_df.columns))
    seen_df = groups.agg(
        F.min("_batch_time").alias("_first"), F.max("_batch_time").alias("_last")
    )
    return seen_df.filter("_first = _last").drop("_first", "_last")


def with_pair_rows(stream_df: DataFrame, *key_cols: str) -> DataFrame:
    """Follow each row with a copy that has ``is_pair`` set and nulls outside ``key_cols``.

    After ``deduplicate_stream``, these extra rows identify newly seen key combinations.
    """
    exploded_df = stream_df.withColumn("is_pair", F.explode(F.lit([False, True])))
    value_cols = [name for name in stream_df.columns if name not in key_cols]
    masked_cols = (
        F.when(~F.col("is_pair"), F.col(name)) for name in quote_identifiers(value_cols)
    )
    return exploded_df.withColumns(dict(zip(value_cols, masked_cols, strict=True)))
