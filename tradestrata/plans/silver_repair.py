"""Repair silver tables that contain duplicates from repeated appends or lag behind bronze."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from tradestrata.operators.skew import explode_range, join_lookup
from tradestrata.plans.layers import SideTables
from tradestrata.plans.silver import with_side
from tradestrata.schemas import TRADE_COLUMNS
from tradestrata.sources.scratch import stage

_ROW_COLUMNS = ("side", *TRADE_COLUMNS)

# Deduplication keeps the version of a trade that sorts highest on these columns. All but the first
# are tie-breakers that make the result deterministic.
_DEDUP_ORDER = (
    "timestamp",
    "side",
    "price",
    "exchange",
    "symbol",
    "person_name",
    "currency",
    "operation",
)


def deduplicate_trades(silver: SideTables) -> DataFrame:
    """Return one row per trade across both tables, with its ``side`` and row count (``copies``).

    Rows with a null ID are duplicates only if they are identical and in the same table.
    """
    version = struct(*_DEDUP_ORDER)
    fallback_key = when(col("operation_id").isNull(), version)
    return (
        silver.table.read()
        .groupBy("operation_id", fallback_key)
        .agg(F.max(version).alias("kept"), count("*").alias("copies"))
        .select("operation_id", "kept.*", "copies")
        .select(*_ROW_COLUMNS, "copies")
    )


def repair_duplicates(silver: SideTables) -> DataFrame:
    """Atomically overwrite both tables with the result of `deduplicate_trades`, and return it."""
    deduped = stage(deduplicate_trades(silver))
    silver.table.overwrite(deduped)
    return deduped.withColumnRenamed("side", "silver_table")


def diff_with_bronze(bronze: DataFrame, silver: SideTables) -> DataFrame:
    """Return the rows whose counts differ between bronze and silver, per ``side``.

    ``action`` is insert or delete, ``copies`` is the difference, and ``wanted`` the expected count.
    """
    expected = with_side(bronze).withColumn("is_wanted", lit(True))
    actual = silver.table.read().withColumn("is_wanted", lit(False))
    counts = (
        expected.unionByName(actual)
        .groupBy(*_ROW_COLUMNS)
        .agg(
            count_if("is_wanted").alias("wanted"),
            count_if(~col("is_wanted")).alias("stored"),
        )
    )
    count_delta = col("wanted") - col("stored")
    return counts.filter(count_delta != 0).select(
        "side",
        when(count_delta > 0, "insert").otherwise("delete").alias("action"),
        *TRADE_COLUMNS,
        F.abs(count_delta).alias("copies"),
        "wanted",
    )


def sync_with_bronze(bronze: DataFrame, silver: SideTables) -> DataFrame:
    """Atomically apply the changes from `diff_with_bronze` to both silver tables, and return them.

    Insert-only changes are appended. Deletes require a new snapshot because rows cannot be removed
    from existing files.
    """
    changes = stage(diff_with_bronze(bronze, silver))
    actions = {row.action for row in changes.select("action").distinct().collect()}
    if "delete" in actions:
        row = struct(*_ROW_COLUMNS).alias("row")
        stored = silver.table.read().select(row)
        unchanged = join_lookup(
            stored, changes.select(row), ["row"], "left_anti"
        ).select("row.*")
        silver.table.overwrite(unchanged.union(_replicate_rows(changes, col("wanted"))))
    elif actions:
        silver.table.append(_replicate_rows(changes, col("copies")))
    return changes.drop("wanted").withColumnRenamed("side", "silver_table")


def _replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    start = lit(1).cast("long")
    return explode_range(df.filter(num_copies > 0), start, num_copies, "copy").select(
        *_ROW_COLUMNS
    )
