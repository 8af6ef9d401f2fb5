"""File-based tables with atomic writes.

Each write goes to its own ``write_id=...`` partition and is committed once Spark adds a
``_SUCCESS`` marker. The table is a query over its latest snapshot and all subsequent changes.
Files are never modified or deleted, so a crash leaves the table unchanged, a plan can overwrite
the table it reads, and a batch replayed with the same label is detected and skipped.

A table supports one writer at a time, though compaction may run concurrently with its change writes.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, sequence
from pyspark.sql.types import StructType

from tradestrata.functions.quoting import literal, quote, quote_identifiers
from tradestrata.functions.times import SECONDS_PER_DAY, add_seconds, time_bucket_index
from tradestrata.operators.conform import conform_to_schema
from tradestrata.operators.skew import BROADCAST_BYTES, join_lookup, get_session_limit
from tradestrata.schemas import LONG, STRING, build_schema
from tradestrata.sources.catalog import (
    DEFAULT_FORMAT,
    TableName,
    build_columns_ddl,
    create_table,
    in_even_files,
)
from tradestrata.sources.folders import Folder

# CHANGE is an incremental write. The other two are snapshots: LOAD overwrites the table,
# and FOLD compacts earlier writes.
CHANGE, LOAD, FOLD = "change", "load", "fold"

# Auto-compaction runs after at most a day's worth of batches, or after a few once the changes reach
# a fraction of the snapshot size. That ratio bounds write amplification.
COMPACTION_THRESHOLD = 864
_FEW_WRITES = 16
_SNAPSHOT_SIZE_RATIO = 0.25

# Approximate upper bound on the in-memory size of keys, as a multiple of their files' size.
_EXPANSION_FACTOR = 4

# Filters stored rows before they are merged. It must keep or drop all rows for a key together.
DataFrameTransform = Callable[[DataFrame], DataFrame]

_WRITE_FOLDER_PATTERN = re.compile(
    rf"write_id=(\d+)-(\d+)-({CHANGE}|{LOAD}|{FOLD})-(\w+)", re.ASCII
)


@dataclass(frozen=True, order=True)
class Write:
    """A single write. Changes increment ``position``; snapshots at a position increment ``revision``."""

    position: int
    revision: int
    kind: str
    label: str

    @property
    def id(self) -> str:
        """The partition value, which sorts in write order."""
        return f"{self.position:09d}-{self.revision:09d}-{self.kind}-{self.label}"

    @property
    def folder(self) -> str:
        """The partition folder name."""
        return f"write_id={self.id}"


class Version(NamedTuple):
    """A table version: at most one snapshot, plus subsequent changes."""

    snapshot: list[Write]
    changes: list[Write]

    @property
    def position(self) -> int:
        """The position of the last change included in this version."""
        return max(
            (write.position for write in self.snapshot + self.changes), default=0
        )


class VersionedTable:
    """A table that can be appended to and overwritten atomically.

    If ``name`` is set, it is registered in the catalog: ``<name>_writes`` is the underlying
    partitioned table, and ``<name>`` is a view of its current rows. If ``compact_after`` is set,
    it is compacted automatically after at most that many changes.

    An unnamed table can be organized by the UTC day of the ``day_of`` timestamp column to support
    `days_near`. Snapshots are then partitioned by day, while changes, being small, are sorted by day.
    """

    # Columns that are stored with each row but hidden from readers.
    hidden_schema = build_schema()

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        name: TableName | None = None,
        partition_key: str | Sequence[str] | None = None,
        compact_after: int | None = None,
        table_format: str = DEFAULT_FORMAT,
        day_of: str | None = None,
    ):
        self.spark = spark
        self.schema = schema
        self.name = name
        self.compact_after = compact_after
        self.table_format = table_format
        self.day_of = day_of
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        is_single_column = isinstance(partition_key, str)
        self._partition_by = (
            [partition_key] if is_single_column else list(partition_key or ())
        )
        self._by_day = build_schema(day=LONG) if day_of else build_schema()
        self._finished: set[Write] = set()
        self._in_catalog: set[Write] = set()
        self._sizes: dict[Write, int] = {}

    def create_if_absent(self) -> Self:
        """Register a named table in the catalog, including any existing data at its path."""
        if self.name:
            name = self._writes_name
            schema = build_schema(self._stored_schema, write_id=STRING)
            partition_by = ["write_id", *self._partition_by]
            create_table(
                self.spark, name, schema, partition_by, self.path, self.table_format
            )
            existing_columns = self.spark.table(str(name)).columns
            if new_fields := [
                field for field in schema if field.name not in existing_columns
            ]:
                self.spark.sql(
                    f"ALTER TABLE {name} ADD COLUMNS ({build_columns_ddl(new_fields)})"
                )
            self._publish()
        return self

    def read(
        self, prefilter: DataFrameTransform = lambda df: df, with_hidden: bool = False
    ) -> DataFrame:
        """Read the current version; later writes do not affect the returned DataFrame."""
        schema = self._stored_schema if with_hidden else self.schema
        return self._rows_of(self.version(), prefilter).select(
            *map(quote, schema.names)
        )

    def days_near(self, df: DataFrame, margin_seconds: int = 0) -> DataFrameTransform:
        """Return a filter that prunes reads to days within ``margin_seconds`` of the times in ``df``."""
        day_bounds = (
            time_bucket_index(add_seconds(self.day_of, offset), SECONDS_PER_DAY)
            for offset in (-margin_seconds, margin_seconds)
        )
        # Safe to collect: the number of distinct calendar days is bounded.
        days = [
            day
            for (day,) in df.select(explode(sequence(*day_bounds))).distinct().collect()
        ]
        return lambda stored_df: stored_df.filter(
            f"day IN ({', '.join(map(str, days)) or 'NULL'})"
        )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows, unless a write with this label is already committed."""
        self._store(df, CHANGE, label)

    def overwrite(self, df: DataFrame, label: str | None = None) -> None:
        """Replace all rows, unless a write with this label is already committed."""
        self._store(df, LOAD, label)

    def delete(self, keys_df: DataFrame) -> None:
        """Delete rows matching the given distinct keys, skipping the write if none match."""
        current_df = self.read(with_hidden=True)
        if not join_lookup(
            current_df.select(*keys_df.columns), keys_df, keys_df.columns, "left_semi"
        ).isEmpty():
            self.overwrite(
                join_lookup(current_df, keys_df, keys_df.columns, "left_anti")
            )

    def compact(self) -> None:
        """Compact the current rows into a snapshot so that readers can skip all earlier writes."""
        version = self.version()
        if version.changes:
            self._fold(self._rows_of(version), version)

    def has_write(self, label: str) -> bool:
        """Return whether a write with this label is committed."""
        return any(
            write.label == label and self._is_finished(write)
            for write in self._writes()
        )

    def version(self, with_history: bool = False) -> Version:
        """Return the current version; ``with_history`` lists all changes since the last overwrite."""
        changes = []
        for write in reversed(self._writes()):
            if (with_history and write.kind == FOLD) or not self._is_finished(write):
                continue
            if write.kind != CHANGE:
                return Version([write], changes[::-1])
            changes.append(write)
        return Version([], changes[::-1])

    def superseded_folders(self) -> list[str]:
        """List the folders no longer needed by the current version or its history."""
        current = self.version()
        history = self.version(with_history=True)
        retained_writes = {*history.snapshot, *history.changes}
        return [
            f"{self.path}/{write.folder}"
            for write in self._writes()
            if current.snapshot
            and write < current.snapshot[0]
            and write not in retained_writes
        ]

    @property
    def _stored_schema(self) -> StructType:
        return build_schema(self.schema, self.hidden_schema, self._by_day)

    def _current_rows_sql(
        self, snapshot_sql: str, changes_sql: str, version: Version
    ) -> str:
        """Build the query for a version's rows from the SQL for its snapshot and changes."""
        columns = quote_identifiers(self._stored_schema.names)
        return f"SELECT {columns} FROM {snapshot_sql} UNION ALL SELECT {columns} FROM {changes_sql}"

    def _combine(
        self, snapshot_df: DataFrame, changes_df: DataFrame, version: Version
    ) -> DataFrame:
        query = self._current_rows_sql("{snapshot}", "{changes}", version)
        return self.spark.sql(query, snapshot=snapshot_df, changes=changes_df)

    def _rows_of(
        self, version: Version, prefilter: DataFrameTransform = lambda df: df
    ) -> DataFrame:
        snapshot_df = prefilter(self._scan(version.snapshot))
        if not version.changes:
            return snapshot_df
        return self._combine(
            snapshot_df, prefilter(self._scan(version.changes)), version
        )

    def _scan(self, writes: list[Write]) -> DataFrame:
        schema = build_schema(self._stored_schema, write_id=STRING)
        if not writes:
            null_exprs = [
                f"NULL::{f.dataType.simpleString()} AS {quote(f.name)}" for f in schema
            ]
            return self.spark.range(1).selectExpr(*null_exprs).limit(0)
        folders = [f"{self.path}/{write.folder}" for write in writes]
        return self.spark.read.load(
            folders, self.table_format, schema, basePath=self.path
        )

    def _bytes_of(self, writes: list[Write]) -> int:
        for write in set(writes) - self._sizes.keys():
            self._sizes[write] = Folder(
                self.spark, f"{self.path}/{write.folder}"
            ).size()
        return sum(self._sizes[write] for write in writes)

    def _has_few_changes(self, version: Version) -> bool:
        return self._may_broadcast_keys(self._bytes_of(version.changes))

    def _may_broadcast_keys(self, file_bytes: int) -> bool:
        return _EXPANSION_FACTOR * file_bytes <= get_session_limit(
            self.spark, BROADCAST_BYTES
        )

    def _is_due_for_compaction(self) -> bool:
        snapshot, changes = self.version()
        return len(changes) >= self.compact_after or (
            len(changes) >= _FEW_WRITES
            and self._bytes_of(changes)
            >= _SNAPSHOT_SIZE_RATIO * self._bytes_of(snapshot)
        )

    def _writes(self) -> list[Write]:
        """List all writes in order, including uncommitted ones."""
        matches = filter(
            None, map(_WRITE_FOLDER_PATTERN.fullmatch, self._folder.names())
        )
        return [
            Write(int(match[1]), int(match[2]), match[3], match[4]) for match in matches
        ]

    def _is_finished(self, write: Write) -> bool:
        if write not in self._finished and self._folder.holds(
            f"{write.folder}/_SUCCESS"
        ):
            self._finished.add(write)
        return write in self._finished

    def _fold(self, df: DataFrame, version: Version, label: str | None = None) -> None:
        balanced_df = in_even_files(df, self._partition_by + self._by_day.names)
        self._store(balanced_df, FOLD, label, version)

    def _store(
        self,
        df: DataFrame,
        kind: str,
        label: str | None,
        base_version: Version | None = None,
    ) -> None:
        if not (label and self.has_write(label)):
            write = self._next_write(kind, label or uuid4().hex, base_version)
            if not _WRITE_FOLDER_PATTERN.fullmatch(write.folder):
                raise ValueError(
                    f"A label has only letters, digits and underscores: {label!r}"
                )
            self._save(df, write)
        if self.name:
            self._publish()
        if kind == CHANGE and self.compact_after and self._is_due_for_compaction():
            self.compact()

    def _save(self, df: DataFrame, write: Write) -> None:
        extra_columns = {
            name: lit(None) for name in set(self.hidden_schema.names) - set(df.columns)
        }
        if self.day_of:
            extra_columns["day"] = time_bucket_index(self.day_of, SECONDS_PER_DAY)
        output_df = conform_to_schema(
            df.withColumns(extra_columns), self._stored_schema
        )
        partition_by = self._partition_by + self._by_day.names
        if self.day_of and write.kind == CHANGE:
            output_df = output_df.sortWithinPartitions("day")
            partition_by = self._partition_by
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(
            f"{self.path}/{write.folder}", self.table_format, partitionBy=partition_by
        )
        if not self._is_finished(write):
            raise ValueError(
                f"{self.table_format} is no file format that marks finished writes"
            )

    def _next_write(self, kind: str, label: str, base_version: Version | None) -> Write:
        """Allocate a write ID that no earlier attempt has used."""
        writes = self._writes()
        if kind == CHANGE:
            return Write(
                max((write.position for write in writes), default=0) + 1, 0, kind, label
            )
        position = (base_version or self.version()).position
        used_revisions = (
            write.revision for write in writes if write.position == position
        )
        return Write(position, max(used_revisions, default=0) + 1, kind, label)

    @property
    def _writes_name(self) -> TableName:
        return self.name.with_suffix("writes")

    def _publish(self) -> None:
        """Point the view at the current version in a single catalog update."""
        version = self.version()
        for write in {*version.snapshot, *version.changes} - self._in_catalog:
            self._add_partitions(write)
        snapshot_sql, changes_sql = map(self._catalog_scan, version)
        query = f"SELECT * FROM {snapshot_sql}"
        if version.changes:
            query = self._current_rows_sql(snapshot_sql, changes_sql, version)
        ddl_command = (
            "ALTER" if self.spark.catalog.tableExists(str(self.name)) else "CREATE"
        )
        columns = quote_identifiers(self.schema.names)
        self.spark.sql(
            f"{ddl_command} VIEW {self.name} AS SELECT {columns} FROM ({query})"
        )

    def _catalog_scan(self, writes: list[Write]) -> str:
        ids = ", ".join(literal(write.id) for write in writes)
        condition = f"write_id IN ({ids})" if writes else "false"
        return f"(SELECT * FROM {self._writes_name} WHERE {condition})"

    def _add_partitions(self, write: Write) -> None:
        specs = {f"{self.path}/{write.folder}": f"write_id = {literal(write.id)}"}
        for key in self._partition_by:
            specs = {
                f"{folder}/{name}": f"{spec}, {quote(key)} = {literal(unquote(value))}"
                for folder, spec in specs.items()
                for name in Folder(self.spark, folder).names()
                if (value := name.partition("=")[2])
            }
        if specs:
            partitions = " ".join(f"PARTITION ({spec})" for spec in specs.values())
            self.spark.sql(
                f"ALTER TABLE {self._writes_name} ADD IF NOT EXISTS {partitions}"
            )
        self._in_catalog.add(write)
