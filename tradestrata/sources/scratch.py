"""Scratch space that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tradestrata.sources.folders import Folder

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Directories created by `stage` within the innermost `temporary_stages` block.
_TEMP_STAGING_FOLDERS: ContextVar[list[Folder]] = ContextVar("temporary_stages")


def ensure_scratch_root(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, making sure that Spark uses one too.

    A local session without the setting gets a temporary folder. A cluster must name its own.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise ValueError(
                f"Set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tradestrata-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{ensure_scratch_root(spark)}/{prefix}-{uuid4().hex}"


def stage(rows: DataFrame, partition_key: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet in scratch space so multiple plans can reuse it."""
    path = new_scratch_path(rows.sparkSession, "stage")
    rows.write.parquet(path, partitionBy=partition_key)
    if (staging_folders := _TEMP_STAGING_FOLDERS.get(None)) is not None:
        staging_folders.append(Folder(rows.sparkSession, path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """On exit, delete only the tables staged by the current thread inside the block."""
    staging_folders: list[Folder] = []
    token = _TEMP_STAGING_FOLDERS.set(staging_folders)
    try:
        yield
    finally:
        _TEMP_STAGING_FOLDERS.reset(token)
        for folder in staging_folders:
            folder.remove()


def stage_result(func: Callable[..., DataFrame], *args) -> DataFrame:
    """Stage the result of ``func``, then delete any intermediate tables it staged."""
    outer_context = copy_context()
    with temporary_stages():
        return outer_context.run(stage, func(*args))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint; cheaper than `stage` for small results.

    Columns get new expression IDs, so the result can be joined to its source without ambiguity.
    """
    ensure_scratch_root(rows.sparkSession)
    return rows.toDF(*rows.columns).checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block; lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
