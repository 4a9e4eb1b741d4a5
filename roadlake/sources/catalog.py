"""Register lake tables in the session's catalog so they can be queried by name."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.types import StructType

from roadlake.operators.frames import create_empty_df, union_by_name
from roadlake.sources import files
from roadlake.sources.lake import Lake
from roadlake.sources.scratch import materialize
from roadlake.sources.tables import (
    COMMIT_LOG,
    KEY_COLUMN,
    committed_rows_sql,
    current_rows_sql,
)

_REPORT_SCHEMA = (
    StructType()
    .add("table_name", "string")
    .add("action", "string")
    .add("table_rows", "long")
)


def crawl(lake: Lake, database: str) -> dict[str, str]:
    """Register each directory under `data/` in place by its name, and rejected messages as `quarantine`.

    Schemas are inferred from the files. Tables written by a stream are registered as views that return
    the rows committed at query time. All others are registered as external tables; recrawling picks up
    their new rows, columns, partitions and versions. Data files are never modified. Directories without
    data are skipped until a later crawl. Returns 'created' or 'refreshed' for each table.
    """
    spark = lake.spark
    database_location = files.qualify_path(spark, f"{lake.root}/catalog").replace(
        "'", "\\'"
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION '{database_location}'"
    )
    actions = {}

    def record_action_and_qualify(name: str) -> str:
        actions[name] = (
            "refreshed"
            if spark.catalog.tableExists(_quote_identifier(database, name))
            else "created"
        )
        return _quote_identifier(database, name)

    for name in lake.tables():
        table_dir = lake.versioned(name).location()
        schema = table_dir and _infer_schema(spark, table_dir)
        if not schema:
            continue
        location = files.qualify_path(spark, table_dir)
        if files.exists(spark, f"{location}/{COMMIT_LOG}"):
            build_view_sql = (
                current_rows_sql if KEY_COLUMN in schema.names else committed_rows_sql
            )
            spark.sql(
                f"CREATE OR REPLACE VIEW {record_action_and_qualify(name)} AS {build_view_sql(location)}"
            )
        else:
            _register_table(spark, record_action_and_qualify(name), location, schema)
    if quarantine_tables := lake.quarantined():
        subqueries = (
            committed_rows_sql(files.qualify_path(spark, table.path))
            for table in quarantine_tables
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {record_action_and_qualify('quarantine')} AS {' UNION ALL '.join(subqueries)}"
        )
    return actions


def read_catalog_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Read a registered table by name."""
    return spark.table(_quote_identifier(database, name))


def generate_database_name() -> str:
    """Generate a unique database name."""
    return f"roadlake_{uuid4().hex}"


def crawl_report(lake: Lake, database: str) -> DataFrame:
    """Crawl the lake and return each table's `table_name`, `action` and `table_rows`, counted immediately via the catalog."""
    count_dfs = (
        _count_table_rows(lake.spark, database, table).select(
            "table_name", lit(action).alias("action"), "table_rows"
        )
        for table, action in crawl(lake, database).items()
    )
    return materialize(
        union_by_name([create_empty_df(lake.spark, _REPORT_SCHEMA), *count_dfs])
    )


def describe_tables(
    spark: SparkSession, database: str, tables: Sequence[str]
) -> DataFrame:
    """Return one row per catalog column, with its ordinal position, its data type and the table's row count."""

    def describe_table(table: str) -> DataFrame:
        columns = [
            struct(
                lit(name).alias("column_name"),
                lit(ordinal).alias("ordinal"),
                lit(data_type).alias("data_type"),
            )
            for ordinal, (name, data_type) in enumerate(
                read_catalog_table(spark, database, table).dtypes, start=1
            )
        ]
        return _count_table_rows(spark, database, table).select(
            "table_name", inline(array(*columns)), "table_rows"
        )

    return union_by_name(describe_table(table) for table in tables)


def preview_table(
    spark: SparkSession,
    database: str,
    table: str,
    rows: int = 10,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Return a table's first rows sorted by `order_by` (ascending, nulls last), or arbitrary rows if it is empty."""
    sort_exprs = ", ".join(f"{_quote_identifier(name)} NULLS LAST" for name in order_by)
    order_by_clause = f"ORDER BY {sort_exprs}" if sort_exprs else ""
    return spark.sql(
        f"SELECT * FROM {_quote_identifier(database, table)} {order_by_clause} LIMIT {int(rows)}"
    )


def _count_table_rows(spark: SparkSession, database: str, table: str) -> DataFrame:
    df = read_catalog_table(spark, database, table)
    return df.select(lit(table).alias("table_name"), count("*").alias("table_rows"))


def _infer_schema(spark: SparkSession, location: str) -> StructType | None:
    try:
        return spark.read.option("mergeSchema", "true").parquet(location).schema
    except AnalysisException as error:
        if (
            error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
            or not files.has_visible_entries(spark, location)
        ):
            return None
        raise


def _register_table(
    spark: SparkSession, name: str, location: str, schema: StructType
) -> None:
    description = f"Lake table at {location}"
    if spark.catalog.tableExists(name):
        existing_table = spark.catalog.getTable(name)
        if existing_table.tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        if (
            existing_table.description != description
            or spark.table(name).schema.simpleString() != schema.simpleString()
        ):
            # Dropping an external table removes only its catalog entry, not its data.
            spark.sql(f"DROP TABLE {name}")
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(
            name, location, "parquet", description=description, mergeSchema="true"
        )
    if files.list_subfolders(spark, location, "*=*"):
        spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def _quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
