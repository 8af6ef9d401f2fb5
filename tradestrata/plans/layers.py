"""Lakehouse layout: one database per layer, and one table per trade side in silver and gold."""

from dataclasses import dataclass, fields
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tradestrata.functions.quoting import literal, quote_identifiers
from tradestrata.operators.key_filter import key_filter_sql
from tradestrata.plans.bronze import BronzeRules, BronzeSettings
from tradestrata.schemas import (
    EXCHANGE_COUNT_SCHEMA,
    SIDES,
    STRING,
    TRADE_SCHEMA,
    build_schema,
)
from tradestrata.settings import Settings, setting
from tradestrata.sources.catalog import DEFAULT_CATALOG, DEFAULT_FORMAT, TableName
from tradestrata.sources.folders import Folder
from tradestrata.sources.scratch import new_scratch_path
from tradestrata.sources.versioned import DataFrameTransform, Version, VersionedTable

# Spark's partition directory name for rows with a null side.
_NULL_SIDE_PARTITION = "side=__HIVE_DEFAULT_PARTITION__"


class LayerTable(VersionedTable):
    """A layer's versioned table, partitioned by ``side``.

    An appended row with a null side is a tombstone: it deletes rows from earlier writes with the
    same ``operation_id`` (null-safe). Only existing IDs get tombstones, so new trades add no cost
    to the read-time anti join.
    """

    def replace(self, row_filter: DataFrameTransform, trades: DataFrame) -> None:
        """Atomically replace the rows selected by an ``operation_id`` filter with ``trades``."""
        snapshot, changes = self.version()
        existing_df = self._scan(snapshot + changes).filter(col("side").isNotNull())
        tombstones = row_filter(existing_df).select("operation_id").distinct()
        self.append(trades.unionByName(tombstones, allowMissingColumns=True))

    def _current_rows_sql(self, snapshot: str, changes: str, version: Version) -> str:
        tombstone_dirs = filter(
            self._folder.holds,
            (f"{w.folder}/{_NULL_SIDE_PARTITION}" for w in version.changes),
        )
        tombstone_sizes = [
            Folder(self.spark, f"{self.path}/{name}").size() for name in tombstone_dirs
        ]
        if not tombstone_sizes:
            return super()._current_rows_sql(snapshot, changes, version)
        columns = quote_identifiers(self._stored_schema.names)
        select_clause = (
            f"SELECT {columns}, int(substring_index(write_id, '-', 1)) AS _position"
        )
        inserts_sql = f"{select_clause} FROM {changes} WHERE side IS NOT NULL"
        stored_sql = f"({select_clause} FROM {snapshot} UNION ALL {inserts_sql})"
        tombstones_sql = f"({select_clause} FROM {changes} WHERE side IS NULL)"

        def build_live_rows_sql(relation: str, hint: str) -> str:
            return f"""
                SELECT /*+ {hint}(gone) */ {columns} FROM {relation} AS stored
                LEFT ANTI JOIN {tombstones_sql} AS gone
                ON stored.operation_id <=> gone.operation_id AND stored._position < gone._position
            """

        if self._may_broadcast_keys(sum(tombstone_sizes)):
            return build_live_rows_sql(stored_sql, "BROADCAST")
        unmatched_sql, matched_sql = (
            key_filter_sql(
                stored_sql,
                tombstones_sql,
                lambda alias: f"{alias}.operation_id",
                join_type,
            )
            for join_type in ("ANTI", "SEMI")
        )
        return f"SELECT {columns} FROM {unmatched_sql} UNION ALL {build_live_rows_sql(matched_sql, 'MERGE')}"


@dataclass(frozen=True)
class SideTables:
    """A layer's sales and purchases tables.

    They are the two ``side`` partitions of one versioned ``table``, so a write updates both
    atomically and readers never see a trade on both sides or on neither.
    """

    table: VersionedTable

    def read(self) -> dict[str, DataFrame]:
        """Return one DataFrame per side, both read from the same table version."""
        df = self.table.read()
        return {side: df.filter(col("side") == side).drop("side") for side in SIDES}

    def pooled(self, side_col: str) -> DataFrame:
        """Return the rows of both sides, with the side in a leading column named ``side_col``."""
        df = self.table.read().filter(col("side").isNotNull())
        return df.select(col("side").alias(side_col), *df.drop("side").columns)


@dataclass(frozen=True, kw_only=True)
class LayerSettings(Settings):
    """Input and output settings for a silver or gold job."""

    input_database: str = setting("database of the layer below")
    input_table: str = setting("table of the layer below, without a side's suffix")
    database: str = setting("database to write")
    table: str = setting("name of the tables to write, before _sales and _purchases")
    path: str = setting("folder that holds both tables")
    catalog: str = setting("catalog that holds both databases", DEFAULT_CATALOG)
    partition_key: str = setting("column that partitions the tables", "exchange")
    table_format: str = setting("Spark file format of the tables", DEFAULT_FORMAT)

    @property
    def input_name(self) -> TableName:
        """The input table name, without a side suffix."""
        return TableName(self.input_database, self.input_table, self.catalog)

    def open(self, spark: SparkSession, schema: StructType) -> SideTables:
        """Return the layer's tables, creating them and their database if they do not exist."""
        name = TableName(self.database, self.table, self.catalog)
        layer_table = LayerTable(
            spark,
            f"{self.path.rstrip('/')}/{self.table}",
            build_schema(schema, side=STRING),
            name.with_suffix("sides"),
            ("side", self.partition_key),
            table_format=self.table_format,
        ).create_if_absent()
        for side in SIDES:
            query = f"SELECT {quote_identifiers(schema.names)} FROM {layer_table.name} WHERE side = {literal(side)}"
            spark.sql(f"CREATE VIEW IF NOT EXISTS {name.with_suffix(side)} AS {query}")
        return SideTables(layer_table)


@dataclass(frozen=True, kw_only=True)
class Lakehouse(BronzeRules):
    """Bronze, silver and gold layers under one root, each in a database named ``<name>_<layer>``."""

    root: str = setting("folder that holds all layers")
    name: str = setting("start of the names of the three databases", "lakehouse")
    table: str = setting("name of the trades table in each layer", "trades")
    catalog: str = setting("catalog that holds the databases", DEFAULT_CATALOG)

    @classmethod
    def in_scratch(cls, spark: SparkSession, **settings) -> Self:
        """Create an isolated lakehouse stored entirely in scratch space."""
        root = new_scratch_path(spark, "lakehouse")
        lakehouse = cls(root=root, name=f"scratch_{uuid4().hex}", **settings)
        for layer in ("bronze", "silver", "gold"):
            database = lakehouse.table_name(layer).namespace
            location = literal(f"{root}/{layer}")
            spark.sql(f"CREATE DATABASE {database} LOCATION {location}")
        return lakehouse

    def register(self, spark: SparkSession) -> None:
        """Register any layers missing from the catalog, for example in a new session."""
        self.bronze.open(spark)
        self.silver.open(spark, TRADE_SCHEMA)
        self.gold.open(spark, EXCHANGE_COUNT_SCHEMA)

    def table_name(self, layer: str, table: str | None = None) -> TableName:
        """Return a table's qualified name; defaults to the trades table, without a side suffix."""
        return TableName(f"{self.name}_{layer}", table or self.table, self.catalog)

    def new_table(
        self,
        spark: SparkSession,
        layer: str,
        table: str,
        schema: StructType,
        partition_key: str | None = None,
    ) -> VersionedTable:
        """Return an additional table in a layer, creating it if it does not exist."""
        path = f"{self.root}/{layer}/{table}"
        name = self.table_name(layer, table)
        return VersionedTable(
            spark, path, schema, name, partition_key, table_format=self.table_format
        ).create_if_absent()

    def store(
        self, df: DataFrame, layer: str, table: str, partition_key: str | None = None
    ) -> DataFrame:
        """Overwrite an additional table in a layer with ``df`` and return the stored rows."""
        target = self.new_table(df.sparkSession, layer, table, df.schema, partition_key)
        target.overwrite(df)
        return target.read()

    @property
    def bronze(self) -> BronzeSettings:
        """Settings for the bronze table."""
        return BronzeSettings(
            database=f"{self.name}_bronze",
            table=self.table,
            path=f"{self.root}/bronze/{self.table}",
            catalog=self.catalog,
            **{field.name: getattr(self, field.name) for field in fields(BronzeRules)},
        )

    @property
    def silver(self) -> LayerSettings:
        """Settings for the silver job."""
        return self._layer("silver", below="bronze")

    @property
    def gold(self) -> LayerSettings:
        """Settings for the gold job."""
        return self._layer("gold", below="silver")

    def _layer(self, layer: str, below: str) -> LayerSettings:
        return LayerSettings(
            input_database=f"{self.name}_{below}",
            input_table=self.table,
            database=f"{self.name}_{layer}",
            table=self.table,
            path=f"{self.root}/{layer}",
            catalog=self.catalog,
            table_format=self.table_format,
        )
