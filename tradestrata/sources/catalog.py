"""File-based external tables in the Spark catalog."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tradestrata.functions.quoting import literal, quote, quote_identifiers
from tradestrata.operators.conform import conform_to_schema
from tradestrata.sources.folders import Folder

DEFAULT_CATALOG = "spark_catalog"
DEFAULT_FORMAT = "parquet"


@dataclass(frozen=True)
class TableName:
    """A fully qualified table name; ``str()`` returns the quoted identifier."""

    database: str
    table: str
    catalog: str = DEFAULT_CATALOG

    @property
    def namespace(self) -> str:
        """The quoted catalog and database."""
        return f"{quote(self.catalog)}.{quote(self.database)}"

    def with_suffix(self, suffix: str) -> "TableName":
        """Return this table name with ``_<suffix>`` appended, in the same namespace."""
        return TableName(self.database, f"{self.table}_{suffix}", self.catalog)

    def __str__(self) -> str:
        return f"{self.namespace}.{quote(self.table)}"


def read_catalog_table(spark: SparkSession, name: TableName) -> DataFrame:
    """Refresh and read a catalog table, so writes from other applications are visible."""
    spark.catalog.refreshTable(str(name))
    return spark.table(str(name))


def in_even_files(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows to avoid writing many small files; Spark splits oversized partitions."""
    return df.hint("rebalance", *partition_by)


@dataclass
class Table:
    """An external table, optionally partitioned by one column.

    As with any Hive-style partitioning, an empty partition value reads back as null. Overwrite is
    unsupported because Spark deletes the old files first; use `VersionedTable` to overwrite safely.
    """

    spark: SparkSession
    path: str
    schema: StructType
    name: TableName
    partition_key: str | None = None
    table_format: str = DEFAULT_FORMAT

    def create_if_absent(self) -> Self:
        """Create the database and table if missing, preserving any existing data at the path."""
        if not self.spark.catalog.tableExists(str(self.name)):
            partition_by = [self.partition_key] if self.partition_key else []
            create_table(
                self.spark,
                self.name,
                self.schema,
                partition_by,
                self.path,
                self.table_format,
            )
            if partition_by and Folder(self.spark, self.path).names():
                self.spark.catalog.recoverPartitions(str(self.name))
        return self

    def read(self) -> DataFrame:
        """Return all rows, with the columns in their declared order."""
        return read_catalog_table(self.spark, self.name).select(*self.schema.names)

    def append(self, df: DataFrame) -> None:
        """Append rows in the catalog's column order, since ``insertInto`` matches by position."""
        target_schema = self.spark.table(str(self.name)).schema
        conform_to_schema(df, target_schema).write.insertInto(str(self.name))


def build_columns_ddl(fields: Iterable[StructField]) -> str:
    """Return comma-separated DDL column definitions."""
    return ", ".join(
        f"{quote(field.name)} {field.dataType.simpleString()}" for field in fields
    )


def create_table(
    spark: SparkSession,
    name: TableName,
    schema: StructType,
    partition_by: list[str],
    path: str,
    table_format: str = DEFAULT_FORMAT,
) -> None:
    """Create an external table and its database if they do not exist."""
    partition_clause = (
        f"PARTITIONED BY ({quote_identifiers(partition_by)})" if partition_by else ""
    )
    folder = Folder(spark, path)
    folder.create()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.namespace}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({build_columns_ddl(schema)}) USING {quote(table_format)}"
        f" {partition_clause} LOCATION {literal(folder.path)}"
    )
