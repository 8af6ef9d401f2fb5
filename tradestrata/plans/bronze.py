"""The bronze layer: one current row per operation, plus its change history."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import NamedTuple, Self
from urllib import parse
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, struct, unix_micros
from pyspark.sql.types import StructType

from tradestrata.functions.quoting import quote
from tradestrata.functions.text import empty_to_null
from tradestrata.functions.times import BATCH_SECONDS
from tradestrata.operators.batches import deduplicate_per_batch
from tradestrata.operators.codec import json_decode
from tradestrata.operators.key_filter import key_filter
from tradestrata.operators.skew import broadcast_if_small
from tradestrata.operators.upsert import latest_per_key
from tradestrata.schemas import (
    LONG,
    MESSAGE_SCHEMA,
    STRING,
    TIMESTAMP,
    TRADE_SCHEMA,
    build_schema,
)
from tradestrata.settings import Settings, setting
from tradestrata.sources.catalog import (
    DEFAULT_CATALOG,
    DEFAULT_FORMAT,
    TableName,
    build_columns_ddl,
)
from tradestrata.sources.keyed import KeyedTable
from tradestrata.sources.scratch import stage
from tradestrata.sources.versioned import (
    COMPACTION_THRESHOLD,
    FOLD,
    DataFrameTransform,
    Version,
    Write,
)

# Conflict resolution policies: keep the version with the latest batch, or the latest event time.
ARRIVAL, EVENT_TIME = "arrival", "event_time"

REJECTED_LINE_SCHEMA = build_schema(file=STRING, payload=STRING)

# Prefixes for marker file names, and for the labels of rollback and compaction snapshots.
_RULE, _COLUMN = "_rule-", "_column-"
_WITHDRAWAL, _COMPACTION = "without_", "through_"

_MICROSECOND = timedelta(microseconds=1)
_EPOCH = datetime.fromtimestamp(0, UTC)


class BronzeUpdate(NamedTuple):
    """Replacement ``rows`` for a copy of bronze, or for the subset selected by the ``cut`` filter."""

    rows: DataFrame
    cut: DataFrameTransform | None = None


class BronzeTable(KeyedTable):
    """A keyed table of trades that tracks the batch each row arrived in.

    Versions of a trade are ranked by their column values, and null keys count as one trade per
    batch. The result is therefore independent of how the stream is split into writes, and of write
    order. Ties on event time are broken by ``tie_break`` and then by sequence number.
    """

    hidden_schema = build_schema(
        KeyedTable.hidden_schema, batch_start=TIMESTAMP, sequence_number=LONG
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        primary_key: str = "operation_id",
        partition_key: str | Sequence[str] = "exchange",
        policy: str = ARRIVAL,
        batch_seconds: int = BATCH_SECONDS,
        tie_break: Sequence[str] = (),
        schema: StructType = TRADE_SCHEMA,
        **options,
    ):
        self._within_batch = ("timestamp", *tie_break, "sequence_number")
        order_cols = {ARRIVAL: ("batch_start",), EVENT_TIME: ()}[
            policy
        ] + self._within_batch
        super().__init__(
            spark,
            path,
            schema,
            [primary_key],
            order_cols,
            partition_key=partition_key,
            **options,
        )
        self.primary_key = primary_key
        self.policy = policy
        self.batch_seconds = batch_seconds
        self._rule = (
            primary_key,
            *self._partition_by,
            policy,
            str(batch_seconds),
            *tie_break,
        )
        self.schema = build_schema(schema, *self._added_columns())
        self._batch_spans: dict[Write, list[int]] = {}

    def create_if_absent(self) -> Self:
        """Create the table, or validate that its settings match those it was created with.

        The table is merge-on-read, so a different key or policy would return different rows, and
        compaction would make that permanent.
        """
        expected_marker = _RULE + "-".join(self._rule)
        markers = [name for name in self._folder.names() if name.startswith(_RULE)]
        if not markers:
            self._folder.touch(expected_marker)
        elif markers != [expected_marker]:
            raise ValueError(
                f"{self.path} was created as {markers[0].removeprefix(_RULE)}"
            )
        return super().create_if_absent()

    def add_columns(self, columns: StructType) -> None:
        """Add columns to the schema, with nulls for existing rows. This is idempotent."""
        for field in columns:
            if field in self.current_schema():
                continue
            reserved = [
                *self._stored_schema.names,
                *MESSAGE_SCHEMA.names,
                "malformed",
                "write_id",
            ]
            if field.name.lower() in map(str.lower, reserved):
                raise ValueError(f"The column name {field.name} is taken")
            index = len(self._added_columns())
            self._folder.touch(
                f"{_COLUMN}{index:05d}-{parse.quote(build_columns_ddl([field]), '')}"
            )
        self.current_schema()

    def current_schema(self) -> StructType:
        """Refresh and return the schema, since another application may have added columns."""
        latest_schema = build_schema(self.schema, *self._added_columns())
        if latest_schema != self.schema:
            self.schema = latest_schema
            super().create_if_absent()
        return latest_schema

    def kept_rows(self, feed: DataFrame) -> DataFrame:
        """Conform incoming trades to the table schema and deduplicate by key and batch."""
        key = self.primary_key
        seconds = self.batch_seconds
        return deduplicate_per_batch(
            feed, key, seconds, self.schema, self._within_batch
        )

    def apply(self, feed: DataFrame, label: str | None = None) -> None:
        """Upsert incoming trades. Multiple batches take effect in order, each as a version."""
        self.upsert(self.kept_rows(feed), label)

    def with_rivals(self, incoming: DataFrame) -> DataFrame:
        """Union incoming rows, which must have ``batch_start``, with all their stored versions.

        Adds ``identity`` (the trade's key), ``rank`` (the version's sort key) and ``is_new``.
        The scan of stored rows is filtered to the incoming keys.
        """

        def add_identity(df: DataFrame) -> DataFrame:
            return df.alias("own").withColumn("identity", expr(self._key_sql("own")))

        # A tilde sorts after every committed write ID.
        new_df = add_identity(incoming).withColumns(
            {"is_new": lit(True), "write_id": lit("~")}
        )
        snapshot, changes = map(self._scan, self.version())
        existing_df = add_identity(snapshot.unionByName(changes)).join(
            broadcast_if_small(new_df.select("identity")), "identity", "left_semi"
        )
        combined = existing_df.withColumn("is_new", lit(False)).unionByName(
            new_df, allowMissingColumns=True
        )
        return combined.withColumn("rank", struct(*self.newest_by, "write_id"))

    def as_of(
        self, timestamp: datetime, row_filter: DataFrameTransform = lambda df: df
    ) -> DataFrame:
        """Return the table as of the batches that ended by ``timestamp``, excluding any rolled back.

        Replay starts from the latest compaction that contains no later batch. History is available
        back to the last overwrite. ``row_filter`` works like the filter passed to `read`.
        """
        max_batch_start = timestamp - timedelta(seconds=self.batch_seconds)
        version = self._history_before(_to_epoch_micros(max_batch_start) + 1)
        df = self._replay(version, col("batch_start") <= max_batch_start, row_filter)
        return df.select(*map(quote, self.schema.names))

    def changed_since(self, timestamp: datetime) -> DataFrameTransform:
        """Return a filter for the keys written by batches ending after ``timestamp``."""
        cutoff = timestamp - timedelta(seconds=self.batch_seconds)
        changes = self._scan(self._history_before(_to_epoch_micros(cutoff) + 1).changes)
        recent_changes = changes.filter(col("batch_start") > cutoff)
        changed_keys = broadcast_if_small(
            recent_changes.select(self.primary_key).distinct()
        )
        return lambda df: df.join(changed_keys, self.primary_key, "left_semi")

    def update_between(
        self, from_version: Version | None, to_version: Version
    ) -> BronzeUpdate:
        """Return the update that syncs a copy of the table from one version to a later one.

        An incremental update has all rows for each ``operation_id`` written in between, plus a few
        false positives. After a new snapshot, or with a different primary key, rows of any ID may
        have been removed, so the update is a full refresh.
        """
        key = "operation_id"
        if (
            not from_version
            or from_version.snapshot != to_version.snapshot
            or self.primary_key != key
        ):
            return BronzeUpdate(self._rows_of(to_version))
        changes = self._scan(
            [write for write in to_version.changes if write not in from_version.changes]
        )

        def filter_changed_keys(df: DataFrame) -> DataFrame:
            return key_filter(df, changes, key)

        return BronzeUpdate(
            self._rows_of(to_version, filter_changed_keys), filter_changed_keys
        )

    def batch_history(self, after: Version | None = None) -> DataFrame:
        """Return the rows written by each batch, with ``batch_start`` and ``sequence_number``."""
        changes = self.version(with_history=True).changes
        new_writes = [
            write for write in changes if not after or write.position > after.position
        ]
        return (
            self._scan(new_writes)
            .filter(self._is_standing())
            .drop("is_removal", "write_id")
        )

    def compact(self) -> None:
        """Compact the current rows into one snapshot, labeled with the latest batch it contains."""
        version = self.version()
        self.current_schema()
        if version.changes:
            snapshot, changes = (
                self._scan(writes).select("batch_start") for writes in version
            )
            last_batch = (
                snapshot.union(changes)
                .agg(unix_micros(F.max("batch_start")))
                .first()[0]
            )
            label = f"{_COMPACTION}{max(last_batch or 0, 0)}_{uuid4().hex}"
            self._fold(self._rows_of(version), version, label)

    def withdraw(self, batch_start: datetime) -> None:
        """Roll back one batch by rebuilding the table without it. This is idempotent."""
        if batch_start.timestamp() % self.batch_seconds and not batch_start.microsecond:
            raise ValueError(f"No batch starts at {batch_start}")
        history = self._history_before(_to_epoch_micros(batch_start))
        self.current_schema()
        rebuilt = self._replay(
            history, col("batch_start") != batch_start, lambda df: df
        )
        self._fold(rebuilt, history, f"{_WITHDRAWAL}{_to_epoch_micros(batch_start)}")

    def superseded_folders(self) -> list[str]:
        """List obsolete folders, except rollback folders, which are the only record of a rollback."""
        rollback_folders = {
            f"{self.path}/{write.folder}" for write in self._folds(_WITHDRAWAL)
        }
        return [
            folder
            for folder in super().superseded_folders()
            if folder not in rollback_folders
        ]

    def _added_columns(self) -> list[StructType]:
        markers = (name for name in self._folder.names() if name.startswith(_COLUMN))
        return [
            StructType.fromDDL(parse.unquote(name.split("-", 2)[2])) for name in markers
        ]

    def _key_sql(self, alias: str) -> str:
        key = f"{alias}.{quote(self.primary_key)}"
        return f"struct({key} AS key, if({key} IS NULL, {alias}.batch_start, NULL) AS batch)"

    def _may_win_sql(self, changes: str) -> str:
        if self.policy == ARRIVAL:
            return f"stored.batch_start >= (SELECT min(batch_start) FROM {changes})"
        return super()._may_win_sql(changes)

    def _snapshot_may_win(self, version: Version) -> bool:
        if self.policy != ARRIVAL:
            return super()._snapshot_may_win(version)
        snapshot_bounds = self._outer_batches(version.snapshot)
        change_bounds = self._outer_batches(version.changes) if snapshot_bounds else []
        return bool(change_bounds) and max(snapshot_bounds) >= min(change_bounds)

    def _outer_batches(self, writes: list[Write]) -> list[int]:
        """List each write's min and max ``batch_start``, if any, in epoch microseconds."""
        if uncached := [write for write in writes if write not in self._batch_spans]:
            batched = self._scan(uncached).filter(col("batch_start").isNotNull())
            start = unix_micros("batch_start")
            bounds = batched.groupBy("write_id").agg(array(F.min(start), F.max(start)))
            spans = dict(bounds.collect())
            self._batch_spans |= {write: spans.get(write.id, []) for write in uncached}
        return [start for write in writes for start in self._batch_spans[write]]

    def _history_before(self, cutoff_micros: int) -> Version:
        """Return the latest valid snapshot before the cutoff, and the changes since.

        A snapshot is valid if all its batches precede the cutoff and none has been rolled back.
        """
        history = self.version(with_history=True)
        rollbacks = self._folds(_WITHDRAWAL).items()
        for compaction, last_batch in reversed(self._folds(_COMPACTION).items()):
            is_invalidated = any(
                compaction < rollback and batch <= last_batch
                for rollback, batch in rollbacks
            )
            if (
                last_batch < cutoff_micros
                and not is_invalidated
                and history.snapshot < [compaction]
            ):
                return Version(
                    [compaction],
                    [w for w in history.changes if w.position > compaction.position],
                )
        return history

    def _replay(
        self, version: Version, batch_predicate: Column, row_filter: DataFrameTransform
    ) -> DataFrame:
        changes = self._scan(version.changes).filter(
            batch_predicate & self._is_standing()
        )
        return self._combine(
            row_filter(self._scan(version.snapshot)), row_filter(changes), version
        )

    def _is_standing(self) -> Column:
        return ~unix_micros("batch_start").isin(list(self._folds(_WITHDRAWAL).values()))

    def _folds(self, label_prefix: str) -> dict[Write, int]:
        """Map committed ``FOLD`` writes with this prefix, in order, to the batch in their label."""
        writes = (
            w
            for w in self._writes()
            if w.kind == FOLD and w.label.startswith(label_prefix)
        )
        return {
            write: int(write.label.split("_")[1])
            for write in writes
            if self._is_finished(write)
        }


@dataclass(frozen=True, kw_only=True)
class BronzeRules(Settings):
    """Key, partitioning, deduplication and storage settings for a bronze table."""

    primary_key: str = setting("column that identifies a trade", "operation_id")
    partition_key: str = setting("column that partitions bronze", "exchange")
    policy: str = setting(
        "which version of a trade wins", ARRIVAL, (ARRIVAL, EVENT_TIME)
    )
    tie_break: str | None = setting(
        "columns that decide equal trade times, with commas", None
    )
    batch_seconds: int = setting(
        "length of a batch, in seconds of arrival time", BATCH_SECONDS
    )
    compact_after: int = setting(
        "most writes between two compactions; 0 for none", COMPACTION_THRESHOLD
    )
    table_format: str = setting("Spark file format of the tables", DEFAULT_FORMAT)


@dataclass(frozen=True, kw_only=True)
class BronzeSettings(BronzeRules):
    """Settings for a bronze table, including its name and location."""

    database: str = setting("database of the bronze table")
    table: str = setting("name of the bronze table")
    path: str = setting("folder of the bronze table")
    catalog: str = setting("catalog that holds the database", DEFAULT_CATALOG)

    def open(self, spark: SparkSession) -> BronzeTable:
        """Return the table, creating it and its database if they do not exist."""
        return BronzeTable(
            spark,
            self.path,
            self.primary_key,
            self.partition_key,
            self.policy,
            self.batch_seconds,
            (
                [name.strip() for name in self.tie_break.split(",")]
                if self.tie_break
                else ()
            ),
            name=TableName(self.database, self.table, self.catalog),
            compact_after=self.compact_after,
            table_format=self.table_format,
        ).create_if_absent()


def load_json_lines(
    bronze: BronzeTable, input_path: str, rejects_path: str
) -> datetime:
    """Upsert a folder of JSON Lines files as one batch, quarantining malformed lines.

    Files have no arrival order, so ties on a key's latest event time go to the greatest payload.
    This makes the result independent of how lines are distributed across files. Returns the batch
    start time, whose nonzero microseconds prevent collisions with streaming batches.
    """
    lines = bronze.spark.read.text(input_path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("partition_key"), col("value").alias("payload")
    )
    decoded = stage(json_decode(lines, bronze.current_schema()))
    malformed = (
        decoded.filter("malformed")
        .select(*lines.columns)
        .toDF(*REJECTED_LINE_SCHEMA.names)
    )
    malformed.write.mode("append").parquet(rejects_path)

    trades = decoded.filter("NOT malformed").withColumn(
        "exchange", empty_to_null("exchange")
    )
    latest_trades = latest_per_key(
        trades, [bronze.primary_key], ["timestamp", "payload"]
    )
    now = datetime.now(UTC)
    batch_start = now.replace(microsecond=now.microsecond or 1)
    bronze.upsert(latest_trades.withColumn("batch_start", lit(batch_start)))
    return batch_start


def _to_epoch_micros(timestamp: datetime) -> int:
    return (timestamp.astimezone(UTC) - _EPOCH) // _MICROSECOND
