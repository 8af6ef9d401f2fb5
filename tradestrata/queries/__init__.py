"""Self-contained queries that run each job and report on a directory of Parquet tables.

Each function takes ``(spark, data_dir)`` and returns its result. Any output is written to a new
directory in the shared scratch space. The ``*_SQL`` constant above a function is the equivalent
DuckDB query, and the tests compare the two results.
"""

TOPICS = (
    "messages",
    "ingest",
    "history",
    "layers",
    "live",
    "quality",
    "activity",
    "prices",
    "traders",
    "estimates",
    "models",
    "steps",
)
