"""Predicates and measures over the trade columns."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from tradestrata.functions.prices import is_market_price
from tradestrata.schemas import PURCHASE, SALE, SIDES


def all_not_null(*columns: str) -> Column:
    """Check that none of the given columns is null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def is_sale() -> Column:
    """Check whether the operation exactly matches ``SALE``."""
    return col("operation") == SALE


def is_purchase() -> Column:
    """Check whether the operation exactly matches ``PURCHASE``."""
    return col("operation") == PURCHASE


def has_side() -> Column:
    """Check whether the trade is a sale or a purchase; null if the operation is null."""
    return col("operation").isin(SALE, PURCHASE)


def has_market_price() -> Column:
    """Check whether the price is finite and positive."""
    return is_market_price(col("price"))


def is_quote() -> Column:
    """Check whether the trade has a symbol, a timestamp and a valid market price."""
    return all_not_null("symbol", "timestamp") & has_market_price()


def turnover() -> Column:
    """Sum a group's valid market prices, assuming one unit per trade; 0 if none is valid."""
    return F.sum(when(has_market_price(), col("price")).otherwise(0.0))


def side_table_name() -> Column:
    """Return the silver and gold table name for the trade's side, or null if it has no side."""
    return coalesce(*(when(col("operation") == op, side) for side, op in SIDES.items()))
