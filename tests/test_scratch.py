"""Tests for the cleanup of staged tables."""

import pytest

from tests.comparison import assert_rows_equal
from tradestrata.sources.folders import Folder
from tradestrata.sources.scratch import (
    ensure_scratch_root,
    stage,
    stage_result,
    temporary_stages,
)


@pytest.fixture
def staged(spark):
    """Return a function that lists the staging directories created since the test started."""
    root = Folder(spark, ensure_scratch_root(spark))
    initial_dirs = set(root.names())
    return lambda: set(root.names()) - initial_dirs


def test_temporary_stages_removes_only_its_own_tables_on_error(spark, staged):
    existing_df = stage(spark.range(2))
    dirs_before = staged()
    with pytest.raises(ZeroDivisionError), temporary_stages():
        stage(existing_df)
        assert len(staged()) == 2
        raise ZeroDivisionError
    assert staged() == dirs_before
    assert_rows_equal(existing_df, [(0,), (1,)])


def test_stage_result_removes_intermediates_and_keeps_result_until_context_exit(
    spark, staged
):
    def double_ids(df):
        return stage(stage(df).selectExpr("2 * id AS id"))

    with temporary_stages():
        result_df = stage_result(double_ids, spark.range(2))
        assert len(staged()) == 1
        assert_rows_equal(result_df, [(0,), (2,)])
    assert not staged()
