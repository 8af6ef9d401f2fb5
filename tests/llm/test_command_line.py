"""CLI tests for every operator, using synthetic rows with deliberately invalid UTF-8."""

import pytest

from tests.builders import create_df_from_tuples
from tradestrata.llm.__main__ import main
from tradestrata.sources.datasets import get_input_path

TABLES = {
    "documents": ("id AS doc_id", "text", "string(NULL) AS lang", "text AS source"),
    "embeddings": ("id AS vec_id", "array(float(id), 1f) AS embedding"),
    "labels": ("id AS doc_id", "int(id) AS toxic"),
    "pages": ("id AS page_id", "text AS url", "text AS html"),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("broken"))
    raw_df = create_df_from_tuples(
        spark,
        enumerate([b"cut off \xe2\x82", b"stray \xff byte"]),
        "id long, raw binary",
    )
    for name, columns in TABLES.items():
        df = raw_df.selectExpr("id", "string(raw) AS text").selectExpr(*columns)
        df.write.parquet(get_input_path(input_dir, name))
    return input_dir


@pytest.mark.parametrize(
    "name",
    [
        "best_fit_packing",
        "embedding_near_dedup",
        "html_extraction",
        "license_scan",
        "line_dedup",
        "minhash_near_dedup",
        "quality_rules",
        "secret_scan",
        "source_mixing",
        "toxicity",
    ],
)
def test_operator_writes_one_row_per_input_row(
    spark, definition, data_dir, tmp_path, name
):
    main([name, "--data-dir", data_dir, "--output", str(tmp_path / "result")], spark)
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2
