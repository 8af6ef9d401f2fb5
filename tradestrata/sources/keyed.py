"""Merge-on-read upserts for plain files, which do not support ``MERGE INTO``.

An upsert writes only its own batch, so its cost is independent of table size. Reads merge the
changes without shuffling unchanged snapshot rows. Small sets of changed keys are broadcast. Large
sets are summarized in a fixed-size Bloom filter, and only snapshot rows that pass it enter the
shuffle join. Changed keys missing from the snapshot are pruned from that join in the same way.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from tradestrata.functions.quoting import quote, quote_identifiers
from tradestrata.operators.key_filter import key_filter_sql
from tradestrata.schemas import BOOLEAN, build_schema
from tradestrata.sources.versioned import COMPACTION_THRESHOLD, Version, VersionedTable


class KeyedTable(VersionedTable):
    """A versioned table in which an upserted row replaces all existing rows with the same key.

    A null key never matches, as in SQL. A composite key is compared as a struct, so its
    fields may be null. Compaction is automatic.

    The last write wins unless ``newest_by`` is set. In that case, the row with the highest values
    in those columns wins, with nulls ranked lowest and ties going to the last write.
    """

    hidden_schema = build_schema(is_removal=BOOLEAN)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        newest_by: Sequence[str] = (),
        compact_after: int | None = COMPACTION_THRESHOLD,
        **options,
    ):
        super().__init__(spark, path, schema, compact_after=compact_after, **options)
        self.key = tuple(key)
        self.newest_by = tuple(newest_by)

    def upsert(
        self,
        df: DataFrame,
        label: str | None = None,
        remove_where: Column | None = None,
    ) -> None:
        """Upsert one row per key; rows matching ``remove_where`` become delete tombstones."""
        if remove_where is not None:
            value_columns = set(self.schema.names) - {*self.key, *self.newest_by}
            df = df.withColumn("is_removal", remove_where.eqNullSafe(True)).withColumns(
                {name: when(~col("is_removal"), col(name)) for name in value_columns}
            )
        self.append(df, label)

    def _key_sql(self, alias: str) -> str:
        return _build_tuple_sql(alias, self.key)

    def _may_win_sql(self, changes: str) -> str:
        """Return a cheap SQL prefilter that keeps every ``stored`` row newer than some change."""
        return "true"

    def _snapshot_may_win(self, version: Version) -> bool:
        """Return whether any row in a version's snapshot may be newer than one of its changes."""
        return bool(self.newest_by)

    def _current_rows_sql(self, snapshot: str, changes: str, version: Version) -> str:
        if self._has_few_changes(version):
            return self._merged_sql(snapshot, changes, version, "BROADCAST")
        unchanged_rows = key_filter_sql(snapshot, changes, self._key_sql, "ANTI")
        candidate_rows = key_filter_sql(snapshot, changes, self._key_sql, "SEMI")
        return f"""
            SELECT {quote_identifiers(self._stored_schema.names)} FROM {unchanged_rows}
            UNION ALL
            {self._merged_sql(candidate_rows, changes, version, "MERGE")}
        """

    def _merged_sql(
        self, snapshot: str, changes: str, version: Version, hint: str
    ) -> str:
        columns = quote_identifiers(self._stored_schema.names)
        stored_key = self._key_sql("stored")
        incoming_key = self._key_sql("incoming")
        order_by = ", ".join(
            f"{quote(name)} DESC" for name in (*self.newest_by, "write_id")
        )
        applicable_changes = anti_join_changes = changes
        if self._snapshot_may_win(version):
            applicable_changes = self._unbeaten_sql(snapshot, changes, hint)
            anti_join_changes = _isolate_join_partitioning(applicable_changes, hint)
        elif hint == "MERGE":
            anti_join_changes = key_filter_sql(changes, snapshot, self._key_sql, "SEMI")
        return f"""
            SELECT /*+ {hint}(incoming) */ {columns} FROM {snapshot} AS stored
            LEFT ANTI JOIN {anti_join_changes} AS incoming ON {stored_key} = {incoming_key}
            UNION ALL
            SELECT {columns} FROM (
                SELECT *, row_number() OVER (PARTITION BY {incoming_key} ORDER BY {order_by}) AS _place
                FROM {applicable_changes} AS incoming WHERE {incoming_key} IS NOT NULL
            ) WHERE _place = 1 AND is_removal IS NOT TRUE
            UNION ALL
            SELECT {columns} FROM {changes} AS incoming
            WHERE {incoming_key} IS NULL AND is_removal IS NOT TRUE
        """

    def _unbeaten_sql(self, snapshot: str, changes: str, hint: str) -> str:
        """Build a subquery of changes, excluding keys whose latest row is in the snapshot."""
        stored_key = self._key_sql("stored")
        incoming_key = self._key_sql("incoming")
        stored_rank = _build_tuple_sql("stored", self.newest_by, as_struct=True)
        incoming_rank = _build_tuple_sql("incoming", self.newest_by, as_struct=True)
        latest_changes = f"""(
            SELECT {incoming_key} AS _key, max({incoming_rank}) AS _rank
            FROM {changes} AS incoming GROUP BY ALL
        )"""
        newer_snapshot_keys = f"""(
            SELECT /*+ {hint}(newest) */ {stored_key} AS _key FROM {snapshot} AS stored
            LEFT SEMI JOIN {_isolate_join_partitioning(latest_changes, hint)} AS newest
            ON {stored_key} = _key AND {stored_rank} > _rank WHERE {self._may_win_sql(changes)}
        )"""
        return f"""(
            SELECT /*+ {hint}(beaten) */ * FROM {changes} AS incoming
            LEFT ANTI JOIN (SELECT DISTINCT _key FROM {_isolate_join_partitioning(newer_snapshot_keys, hint)}) AS beaten
            ON {incoming_key} = _key
        )"""


class AggregateTable(KeyedTable):
    """A table that appends partial aggregates on write and combines them on read.

    ``aggregates`` maps each aggregate column to the SQL expression that combines its partial
    results; the remaining columns form the key. Writes read no existing data and hold no state, so
    late data is never dropped. Keys whose aggregates fail ``keep_where`` are omitted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        aggregates: Mapping[str, str],
        hidden_schema: StructType = build_schema(),
        keep_where: str = "true",
    ):
        super().__init__(
            spark,
            path,
            schema,
            [name for name in schema.names if name not in aggregates],
        )
        self.hidden_schema = hidden_schema
        self._totals = aggregates
        self._keep_where = keep_where

    def _has_few_changes(self, version: Version) -> bool:
        return False

    def _merged_sql(
        self, snapshot: str, changes: str, version: Version, hint: str
    ) -> str:
        names = self._stored_schema.names
        columns = ", ".join(
            f"{self._totals.get(n, quote(n))} AS {quote(n)}" for n in names
        )
        selects = (
            f"SELECT {quote_identifiers(names)} FROM {source}"
            for source in (snapshot, changes)
        )
        return f"""
            SELECT * FROM (
                SELECT {columns} FROM ({" UNION ALL ".join(selects)}) GROUP BY {quote_identifiers(self.key)}
            ) WHERE {self._keep_where}
        """


def build_sum_aggregates(*columns: str) -> dict[str, str]:
    """Map each column to a SQL ``sum`` expression for use in an `AggregateTable`."""
    return {name: f"sum({quote(name)})" for name in columns}


def _isolate_join_partitioning(relation: str, hint: str) -> str:
    """Rebalance a relation so a shuffle join does not share partitioning with adjacent operators.

    Spark only splits skewed snapshot keys if the join shares no partitioning upstream or downstream.
    """
    return (
        relation
        if hint == "BROADCAST"
        else f"(SELECT /*+ REBALANCE */ * FROM {relation})"
    )


def _build_tuple_sql(
    alias: str, columns: Sequence[str], as_struct: bool = False
) -> str:
    """Build a SQL expression that references a relation's columns as a single value."""
    column_refs = ", ".join(f"{alias}.{quote(name)}" for name in columns)
    return f"struct({column_refs})" if as_struct or len(columns) > 1 else column_refs
