"""CLI entry point for ``python -m tradestrata`` and spark-submit."""

from tradestrata.cli import main

if __name__ == "__main__":
    main()
