"""Readers for the immutable Bronze (raw) layer.

Tables are always read with their actual columns and types. Profiling uses them as is; all other
consumers go through ``conform_schema``, which raises on missing columns.
"""

from collections.abc import Iterable, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cohortkit.functions.names import quote_identifiers
from cohortkit.runtime import with_tuned_tasks
from cohortkit.sources.files import child, exists, list_matching_names
from cohortkit.sources.layer import Layer
from cohortkit.sources.schemas import TABLE_COLUMNS, bronze_name, get_bronze_types

CATALOG_SCHEME = "catalog:"

# Maps standard table and column names to the source's names, where they differ.
ColumnMapping = Mapping[str, str]

# A plain cast would format the timestamp in the session time zone.
_IN_UTC = "timestampadd(SECOND, unix_seconds({}), TIMESTAMP_NTZ '1970-01-01')"


def bronze_path(folder: str, table: str) -> str:
    """Return the path of a table's Parquet file or folder within a delivery."""
    return child(folder, f"{bronze_name(table)}.parquet")


def extract_path(spark: SparkSession, folder: str, name: str) -> str:
    """Resolve the path of the named extract, with or without the ``.parquet`` extension."""
    base_path = child(folder, name)
    return base_path if exists(spark, base_path) else f"{base_path}.parquet"


def is_delivery(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains any raw table under its standard name."""
    return bool(list_matching_names(spark, folder, bronze_name("*")))


def raw_file_options(spark: SparkSession, path: str) -> dict[str, bool]:
    """Return batch and streaming reader options that find raw files of any name, at any depth."""
    is_partitioned = bool(list_matching_names(spark, path, "*=*"))
    return {"recursiveFileLookup": not is_partitioned}


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw Parquet file or folder, merging the schemas of all files."""
    df = spark.read.parquet(path, mergeSchema=True, **raw_file_options(spark, path))
    return with_tuned_tasks(df)


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named raw extract from a folder."""
    return read_raw(spark, extract_path(spark, folder, name))


def rename_source_columns(
    df: DataFrame, table: str, mapping: ColumnMapping | None
) -> DataFrame:
    """Rename source-specific columns to their standard names."""
    renames = {
        src: name
        for name, src in (mapping or {}).items()
        if name in TABLE_COLUMNS[table]
    }
    return df.withColumnsRenamed(renames) if renames else df


def require_columns(df: DataFrame, name: str, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` if the named extract is missing any of the columns."""
    if missing := [column for column in columns if column not in df.columns]:
        raise ValueError(f"{name} lacks the columns {', '.join(missing)}")


def conform_schema(
    df: DataFrame, table: str, required: Iterable[str] | None = None
) -> DataFrame:
    """Cast and select the table's standard columns, followed by any extra columns unchanged.

    Non-code columns are cast to string, so IDs exported as numbers still join. All standard columns
    are mandatory unless ``required`` lists a subset; missing optional columns are filled with null.
    """
    types = get_bronze_types(table)
    dtypes = dict(df.dtypes)
    require_columns(df, bronze_name(table), types if required is None else required)
    exprs = {
        c: _IN_UTC.format(c) if dtype == "timestamp" else c
        for c, dtype in dtypes.items()
    }
    casts = (
        f"try_cast({exprs.get(c, 'NULL')} AS {dtype}) AS {c}"
        for c, dtype in types.items()
    )
    return df.selectExpr(
        *casts, *quote_identifiers(name for name in dtypes if name not in types)
    )


def conform_layer(delivery: Layer) -> Layer:
    """Return a layer that conforms each table's schema on first access."""
    return Layer(lambda table: conform_schema(delivery[table], table))


def read_delivery(spark: SparkSession, folder: str) -> Layer:
    """Read the tables of a delivery folder with their original schemas."""
    return Layer(lambda table: read_extract(spark, folder, bronze_name(table)))


def read_bronze(spark: SparkSession, folder: str) -> Layer:
    """Read the tables of a delivery folder and conform their schemas."""
    return conform_layer(read_delivery(spark, folder))


def open_delivery(
    spark: SparkSession, source: str, mapping: ColumnMapping | None = None
) -> Layer:
    """Read the raw tables through the catalog, applying only the name mapping.

    ``catalog:<database>`` reads from that database. Files in a delivery folder are first registered
    as temp views, with a unique prefix to avoid shadowing other views in the session.
    """
    source = str(source)
    is_folder = not source.startswith(CATALOG_SCHEME)
    if is_folder:
        prefix = f"delivery_{uuid4().hex[:8]}_"
    else:
        database = source.removeprefix(CATALOG_SCHEME)
        prefix = f"{database}." if database else ""

    def load_table(table: str) -> DataFrame:
        name = (mapping or {}).get(bronze_name(table), bronze_name(table))
        if is_folder:
            read_extract(spark, source, name).createOrReplaceTempView(prefix + name)
        return rename_source_columns(
            with_tuned_tasks(spark.table(prefix + name)), table, mapping
        )

    return Layer(load_table)


def open_source(
    spark: SparkSession, source: str, mapping: ColumnMapping | None = None
) -> Layer:
    """Read the tables with ``open_delivery`` and conform their schemas."""
    return conform_layer(open_delivery(spark, source, mapping))
