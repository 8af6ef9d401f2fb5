"""Column expressions for parsing, validating and rounding prices."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import bround, when

# The JSON number grammar from RFC 8259.
_JSON_NUMBER_PATTERN = r"\A-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?\z"


def cast_price(text: Column) -> Column:
    """Cast a string to double if it is a valid JSON number; otherwise return null."""
    return when(text.rlike(_JSON_NUMBER_PATTERN), text.try_cast("double"))


def is_finite(price: Column) -> Column:
    """Check that a price is finite. Spark sorts NaN above infinity, so two comparisons suffice."""
    return (price > -math.inf) & (price < math.inf)


def is_market_price(price: Column) -> Column:
    """Check that a price is finite and positive."""
    return (price > 0) & (price < math.inf)


def round_to_cents(price: Column) -> Column:
    """Round half to even at two decimal places; return null for non-finite prices."""
    return when(is_finite(price), bround(price, 2))
