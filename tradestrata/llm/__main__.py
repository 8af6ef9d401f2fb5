"""Run a corpus operator on a directory of Parquet tables and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tradestrata.llm import queries
from tradestrata.session import build_session
from tradestrata.sources.scratch import temporary_stages


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected operator."""
    operators = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__ and not name.startswith("_")
    }
    parser = argparse.ArgumentParser("tradestrata.llm", description=__doc__)
    parser.add_argument("name", choices=operators)
    parser.add_argument(
        "--data-dir", required=True, help="folder of <table>.parquet inputs"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    session = spark or build_session(f"tradestrata {args.name}")
    with temporary_stages():
        operators[args.name](session, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
