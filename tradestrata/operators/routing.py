"""Route rows to multiple tables, and union those tables back together."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def route_by_value(
    df: DataFrame, routing_col: str, routes: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Split rows into routes by exact match on ``routing_col``, dropping unmatched rows."""
    return {
        route: df.filter(col(routing_col) == value) for route, value in routes.items()
    }


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending a column that identifies each row's source."""
    labelled = (df.select(lit(name).alias(label_col), "*") for name, df in dfs.items())
    return reduce(lambda acc, df: acc.unionByName(df), labelled)
