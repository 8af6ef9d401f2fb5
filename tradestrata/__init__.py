"""A bronze, silver and gold lakehouse for stock trades, built on PySpark."""

__version__ = "0.1.0"
