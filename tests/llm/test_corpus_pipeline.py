"""Tests for the corpus pipeline on synthetic data with known duplicates and toxic documents."""

from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import create_df_from_tuples
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import generate_text, collect_dicts, with_conflicting_columns
from tradestrata.llm.packing import assemble_sequences
from tradestrata.sources.datasets import get_input_path
from tradestrata.sources.scratch import stage

DOCUMENTS_DDL = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "A footer that a great many documents end with"

pytestmark = pytest.mark.usefixtures("definition")


def write_corpus(spark, data_dir, texts):
    rows = [
        (n, texts[n], None if n % 2 else "en", "hot" if n % 4 else None, None)
        for n in texts
    ]
    labels = [(n, int("grobnik" in (text or ""))) for n, text in texts.items()]
    with_conflicting_columns(
        create_df_from_tuples(spark, rows, DOCUMENTS_DDL)
    ).write.parquet(get_input_path(data_dir, "documents"))
    create_df_from_tuples(spark, labels, "doc_id long, toxic int").write.parquet(
        get_input_path(data_dir, "labels")
    )


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng, data_dir = Random(1), str(tmp_path)
    clean = {n: f"{generate_text(rng, 80)}\n{FOOTER}" for n in range(400)} | {
        400: None,
        401: "",
    }
    near_duplicates = {500 + n: f"copied {clean[n]}" for n in range(20)}
    toxic = {
        600 + n: f"grobnik {generate_text(rng, 80)} grobnik\n{FOOTER}"
        for n in range(40)
    }
    write_corpus(spark, data_dir, clean | near_duplicates | toxic)

    results = [spark.read.parquet(get_input_path(data_dir, "documents"))]
    for _, stage_fn in corpus_pipeline.PIPELINE_STAGES:
        results.append(stage(stage_fn(spark, results[-1], data_dir)))
    *filtered_dfs, packed_df = results[1:]
    assert all(df.dtypes == results[0].dtypes for df in filtered_dfs)
    non_toxic, line_deduped, near_deduped, mixed = (
        {r["doc_id"]: r for r in collect_dicts(df)} for df in filtered_dfs
    )

    assert non_toxic.keys() == line_deduped.keys() == (clean | near_duplicates).keys()
    assert [n for n, row in line_deduped.items() if FOOTER in (row["text"] or "")] == [
        519
    ]
    assert all(
        row["n_chars"] == len(row["text"])
        for n, row in line_deduped.items()
        if n != 400
    )
    assert near_deduped == {n: line_deduped[n] for n in clean}
    assert (
        all(row == near_deduped[n] for n, row in mixed.items())
        and 200 < len(mixed) < 280
    )
    assert sum(row["source"] == "hot" for row in mixed.values()) < 0.7 * len(mixed)
    assert {row["doc_id"] for row in collect_dicts(packed_df)} == mixed.keys()
    assert_rows_equal(
        corpus_pipeline.run(spark, data_dir), collect_sorted_rows(packed_df)
    )


def test_packing_preserves_all_tokens(spark, definition, tmp_path):
    rng = Random(2)
    tokenizer = Tokenizer.from_str(definition)
    texts = [generate_text(rng, 3_000), generate_text(rng, 40), "", None]
    docs = create_df_from_tuples(spark, enumerate(texts), "doc_id long, text string")
    packed_df = stage(corpus_pipeline.pack_sequences(spark, docs, str(tmp_path)))
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    }

    tokens_by_doc = [[] for _ in texts]
    for chunk in collect_dicts(packed_df.orderBy("piece")):
        token_ids = np.frombuffer(sequences[chunk["sequence_id"]], "<u4")
        tokens_by_doc[chunk["doc_id"]] += token_ids[chunk["offset"] :][
            : chunk["length"]
        ].tolist()
    assert len(tokens_by_doc[0]) > 2048
    assert tokens_by_doc == [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, str(tmp_path), {})
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
