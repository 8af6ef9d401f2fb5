"""Tests for line deduplication against Python and SQL reference implementations."""

from collections import defaultdict
from random import Random

import duckdb

from tests.comparison import assert_rows_equal, assert_tables_equal, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WHITESPACE,
    ascii_lower,
    create_documents_df,
)
from tradestrata.llm import queries
from tradestrata.llm.line_dedup import drop_repeated_lines, compute_keep_bitmaps
from tradestrata.sources.datasets import get_input_path

COMMON = "A line that very many documents share"


def reference_line_dedup(rows):
    def normalize_line(line):
        return ascii_lower(line.strip(WHITESPACE))

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_key[normalize_line(line)].add(doc_id)
    repeated_keys = (
        key for key, ids in doc_ids_by_key.items() if len(key) >= 20 and len(ids) >= 3
    )
    owner_ids = {key: max(doc_ids_by_key[key] - {None}) for key in repeated_keys}

    def deduplicate_text(doc_id, text):
        lines = text.split("\n")
        return "\n".join(
            line
            for line in lines
            if owner_ids.get(normalize_line(line), doc_id) == doc_id
        )

    return [(doc_id, text and deduplicate_text(doc_id, text)) for doc_id, text in rows]


def test_matches_python_reference_on_edge_case_rows(spark):
    rng = Random(1)
    variants = [
        COMMON,
        COMMON.upper(),
        f" \t{COMMON}\r",
        f"\u00a0{COMMON}",
        "",
        "é" * 19,
        "é" * 20,
    ]
    line_pool = [
        *variants * 30,
        "É" * 20,
        *(f"one of the rarer lines, number {n}" for n in range(400)),
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 8))) for _ in range(300)]
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, "\n".join([COMMON, "short"] * 40_000), *texts], -5)
    )
    rows += [*rows[20:25], (30, texts[0]), (None, texts[1]), (None, None)]
    docs = create_documents_df(spark, rows)
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(deduped_df.select("doc_id", "text"), reference_line_dedup(rows))


def test_keep_bitmaps_are_run_length_encoded(spark):
    texts = [f"a\nb\n{COMMON}\n{COMMON}\nc", COMMON, f"{COMMON}\n{COMMON}"]
    bitmaps_df = compute_keep_bitmaps(create_documents_df(spark, enumerate(texts)))
    runs = {row.doc_id: row.keep_runs for row in bitmaps_df.collect()}
    assert runs == {0: [(0, 2), (4, 1)], 1: [], 2: [(0, 2)]}
    plan = get_physical_plan(bitmaps_df)
    assert (
        "rangepartitioning(high" in plan
        and "Python" not in plan
        and "text#" not in plan
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(create_documents_df(spark, [])).isEmpty()


def test_query_matches_sql_reference(spark, sample_dir):
    connection = duckdb.connect()
    data_dir = sample_dir("sf0.01")
    connection.read_parquet(get_input_path(data_dir, "documents")).create_view(
        "documents"
    )
    expected = connection.sql(queries.RETAINED_LINES_SQL).to_arrow_table()
    assert_tables_equal(queries.line_dedup(spark, data_dir).toArrow(), expected)
