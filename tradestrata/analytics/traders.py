"""Trader activity analytics. Expect skew: one trader may account for a third of all trades."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lag,
    min_by,
    month,
    row_number,
    struct,
    when,
    year,
)

from tradestrata.functions.times import (
    SECONDS_PER_HOUR,
    time_bucket_index,
    utc_day,
    utc_month,
)
from tradestrata.functions.trades import (
    all_not_null,
    has_side,
    is_purchase,
    is_quote,
    is_sale,
    turnover,
)
from tradestrata.operators.graph import page_rank
from tradestrata.operators.skew import build_hot_key_predicate, number_rows
from tradestrata.sources.scratch import stage


def top_traders(trades: DataFrame, places: int = 100) -> DataFrame:
    """Rank the most active traders, with their turnover and their most traded symbol."""
    per_symbol = (
        trades.filter(all_not_null("person_name") & has_side())
        .groupBy("person_name", "symbol")
        .agg(count("*").alias("trades"), turnover().alias("turnover"))
    )
    symbol_sort_key = when(all_not_null("symbol"), struct(-col("trades"), "symbol"))
    traders = per_symbol.groupBy("person_name").agg(
        F.sum("trades").alias("trades"),
        F.sum("turnover").alias("turnover"),
        count("symbol").alias("symbols"),
        min_by("symbol", symbol_sort_key).alias("top_symbol"),
    )
    order = (desc("trades"), "person_name")
    leaders = traders.orderBy(*order).limit(places)
    return leaders.select(row_number().over(Window.orderBy(*order)).alias("place"), "*")


def positions(trades: DataFrame) -> DataFrame:
    """Compute the running net position per trader and symbol, for each day with trades."""
    running_window = Window.partitionBy("person_name", "symbol").orderBy("day")
    return (
        trades.filter(all_not_null("person_name", "symbol", "timestamp") & has_side())
        .groupBy("person_name", "symbol", utc_day("timestamp").alias("day"))
        .agg(count_if(is_purchase()).alias("bought"), count_if(is_sale()).alias("sold"))
        .withColumn(
            "net_position", F.sum(col("bought") - col("sold")).over(running_window)
        )
    )


def realized_gains(trades: DataFrame) -> DataFrame:
    """Compute FIFO gains by matching each trader's n-th purchase and n-th sale of a symbol."""
    lots = number_rows(
        trades.filter(all_not_null("person_name") & is_quote() & has_side()),
        key=["person_name", "symbol", "operation"],
        order=["timestamp", "price"],
        slice_by=time_bucket_index("timestamp", SECONDS_PER_HOUR),
        name="lot",
    )
    timestamp = col("timestamp")
    price = col("price")
    return (
        lots.groupBy("person_name", "symbol", "lot")
        .agg(
            F.max(when(is_purchase(), timestamp)).alias("bought_at"),
            F.max(when(is_sale(), timestamp)).alias("sold_at"),
            F.sum(when(is_sale(), price).otherwise(-price)).alias("gain"),
        )
        .filter(all_not_null("bought_at", "sold_at"))
        .withColumn("short_sale", col("sold_at") < col("bought_at"))
    )


def cohorts(trades: DataFrame) -> DataFrame:
    """Compute monthly active traders and retention, with cohorts by month of first trade."""
    active_months = (
        trades.filter(all_not_null("person_name", "timestamp"))
        .select("person_name", utc_month("timestamp").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("person_name"))
        )
    )
    year_diff = year("month") - year("cohort_month")
    months_since = 12 * year_diff + month("month") - month("cohort_month")
    cohort_size = F.max("active_traders").over(Window.partitionBy("cohort_month"))
    return (
        active_months.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_traders"))
        .withColumn("retention", col("active_traders") / cohort_size)
    )


def count_symbol_transitions(trades: DataFrame) -> DataFrame:
    """Count symbol changes between each trader's consecutive trades, as the edge ``weight``.

    To limit skew, hot-key traders are partitioned by hour. Transitions within an hour and those
    between consecutive active hours are then computed separately.
    """
    events = trades.filter(all_not_null("person_name", "symbol", "timestamp")).select(
        "person_name", struct("timestamp", "symbol").alias("visit")
    )
    is_hot_key = build_hot_key_predicate(events, ["person_name"])
    if is_hot_key is None:
        transitions = _get_transitions(events, ["person_name"])
    else:
        hot_events = events.filter(is_hot_key).withColumn(
            "hour", time_bucket_index("visit.timestamp", SECONDS_PER_HOUR)
        )
        hourly_bounds = hot_events.groupBy("person_name", "hour").agg(
            F.min("visit").alias("visit"), F.max("visit").alias("last_visit")
        )
        transitions = (
            _get_transitions(events.filter(~is_hot_key), ["person_name"])
            .union(_get_transitions(hot_events.distinct(), ["person_name", "hour"]))
            .union(
                _get_transitions(hourly_bounds, ["person_name"], leaving="last_visit")
            )
        )
    per_edge = transitions.filter("source != target").groupBy("source", "target")
    return per_edge.agg(count("*").alias("weight"))


def symbol_flow_rank(trades: DataFrame) -> DataFrame:
    """Score symbols by PageRank over the edges from `count_symbol_transitions`."""
    valid_trades = trades.filter(all_not_null("person_name", "symbol", "timestamp"))
    symbols = valid_trades.select(col("symbol").alias("node")).distinct()
    return page_rank(
        symbols, stage(count_symbol_transitions(valid_trades))
    ).withColumnRenamed("node", "symbol")


def _get_transitions(
    events: DataFrame, key: list[str], leaving: str = "visit"
) -> DataFrame:
    source = lag(col(leaving).symbol).over(Window.partitionBy(*key).orderBy("visit"))
    return events.select(source.alias("source"), col("visit.symbol").alias("target"))
