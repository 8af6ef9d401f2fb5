"""Tests for quality rules, using a pure-Python reference and synthetic low-quality text."""

from collections import Counter
from random import Random

from tests.builders import read_table
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    collect_dicts,
    split_words,
)
from tradestrata.llm import queries
from tradestrata.llm.quality_rules import QualityRule, evaluate_quality

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force_on_edge_cases(spark):
    rng = Random(1)
    texts = ["".join(rng.choices("aab#| \n\r\té", k=size)) for size in range(0, 600, 3)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts, "a a a a", generate_text(rng, 150_000)]),
        (None, "x"),
    ]
    rows += rows[:3]
    quality_df = evaluate_quality(create_documents_df(spark, rows))
    assert_rows_equal(
        quality_df.select(*COUNT_COLUMNS),
        [(doc_id, *reference_counts(text)) for doc_id, text in rows],
    )


def test_each_rule_flags_its_violation(spark):
    rng = Random(2)
    lines = [generate_text(rng, 12) for _ in range(10)]
    cases = {
        "": "\n".join(lines),
        "too_short": generate_text(rng, 49),
        "repeated_words": f"{generate_text(rng, 40)} " * 2,
        "odd_word_length": f"{generate_text(rng, 60)} {'x' * 900}",
        "many_symbols": f"{generate_text(rng, 60)} #######",
        "few_stop_words": generate_text(rng, 60).upper(),
        "repeated_lines": "\n".join(
            f"{generate_text(rng, 4)}\n{'y' * 25}" for _ in range(12)
        ),
        "mostly_bullets": "\n".join(f"- {line[4:]}" for line in lines),
        "cut_off_lines": "...\n".join(lines),
    }
    results = collect_dicts(
        evaluate_quality(create_documents_df(spark, enumerate(cases.values())))
    )
    assert [",".join(row["failed_rules"]) for row in results] == list(cases)
    assert [row["doc_id"] for row in results if row["kept"]] == [0]


def test_bounds_are_inclusive_and_custom_rules_are_supported(spark):
    docs = create_documents_df(spark, enumerate(["a", "a b", "a b c", "a b c d"]))
    rules = [QualityRule("length", "n_words", at_least=2, at_most=3)]
    assert_rows_equal(
        evaluate_quality(docs, rules).filter("kept").select("n_words"), [(2,), (3,)]
    )
    assert evaluate_quality(docs, []).filter("kept").count() == 4
    assert evaluate_quality(create_documents_df(spark, [])).isEmpty()


def test_query_keeps_good_documents_without_shuffle_or_python_udfs(spark, sample_dir):
    quality_df = queries.quality_rules(spark, sample_dir("sf0.01"))
    plan = get_physical_plan(quality_df.filter("kept"))
    assert (
        "Exchange" not in plan
        and "Python" not in plan
        and plan.count("sort_array(") == 2
    )
    results_by_id = {row["doc_id"]: row for row in collect_dicts(quality_df)}
    for row in results_by_id.values():
        is_base_failure = (
            row["n_words"] < 50 or 100 * row["n_repeat_words"] > 50 * row["n_words"]
        )
        assert row["base_failed"] == is_base_failure and not (
            is_base_failure and row["kept"]
        )
    labels = read_table(sample_dir("sf0.01"), "labels")
    labelled_rows = [
        (results_by_id[label["doc_id"]], label["quality"]) for label in labels
    ]
    label_matches = [
        row["kept"] == bool(quality)
        for row, quality in labelled_rows
        if not row["base_failed"]
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
