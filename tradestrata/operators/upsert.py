"""Operators that deduplicate to the latest row per key and upsert rows into a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc_nulls_last, lit, row_number

from tradestrata.operators.skew import broadcast_if_small
from tradestrata.sources.scratch import stage


def latest_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ranked by the ``order`` columns descending with nulls last.

    Null keys form one group. Spark discards lower-ranked rows in each partition before the
    shuffle, so hot keys add little cost.
    """
    window = Window.partitionBy(*key).orderBy(*map(desc_nulls_last, order))
    ranked = df.withColumn("_place", row_number().over(window))
    return ranked.filter("_place = 1").drop("_place")


def merge_upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Upsert a source with unique keys into a target, recording each row's outcome in ``action``.

    A source row replaces all target rows with its key (``updated``) or is added (``inserted``).
    Unmatched target rows are ``kept``. Null keys never match.

    The target is scanned once, and is not shuffled if the source keys fit the broadcast limit. That
    scan separates unmatched rows from matched keys, whereas a full outer join would send all rows
    of a hot key to one task.
    """
    source = stage(source.select(*target.columns))
    source_keys = broadcast_if_small(source.select(key, lit("updated").alias("action")))
    tagged = stage(
        target.join(source_keys, key, "left").fillna({"action": "kept"}), "action"
    )
    matched_keys = tagged.filter("action = 'updated'").select(key, "action").distinct()
    upserts = source.join(matched_keys, key, "left").fillna({"action": "inserted"})
    return (
        tagged.filter("action = 'kept'")
        .unionByName(upserts)
        .select(*target.columns, "action")
    )
