"""Tests for the license scan against a brute-force window search. All documents are synthetic."""

import re
from random import Random

import pytest

from tests.builders import read_table
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    collect_dicts,
)
from tradestrata.llm import queries
from tradestrata.llm.license_scan import ROWS_PER_BAND, compute_num_bands, scan_licenses
from tradestrata.llm.license_texts import LICENSE_TEMPLATES


def get_shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:], strict=False))


def best_containment(text, template):
    doc_shingles = get_shingles(text)
    template_shingles = get_shingles(template)
    stride = 1 << (len(template_shingles) - 1).bit_length()
    windows = (
        set(doc_shingles[max(start, 0) : start + 2 * stride])
        for start in range(-stride, len(doc_shingles), stride)
    )
    return max(len(window & set(template_shingles)) for window in windows) / len(
        set(template_shingles)
    )


def test_detects_only_inserted_license_at_correct_offset(spark):
    rng = Random(1)
    cases = [
        (name, template, rng.randrange(90)) for name, template in LICENSE_TEMPLATES * 3
    ]
    cases.append((*LICENSE_TEMPLATES[0], 100_000))
    texts = [
        f"{generate_text(rng, start)}\n// {template.upper()} Read on."
        for _, template, start in cases
    ]
    scanned_df = scan_licenses(create_documents_df(spark, enumerate(texts)))
    assert "Python" not in get_physical_plan(scanned_df)
    for row in collect_dicts(scanned_df):
        name, template, start = cases[row["doc_id"]]
        end = start + len(get_shingles(template)) + 2
        assert [tuple(match.values()) for match in row["matches"]] == [
            (name, 1.0, start, end)
        ]


def test_fuzzy_matching_with_custom_templates_matches_brute_force(spark):
    rng = Random(2)
    templates = [
        (f"L{size:02d}", generate_text(rng, size))
        for size in (4, 7, 12, 19, 20, 35, 36, 60)
    ]

    def add_typos(template):
        return " ".join(
            "typo" if rng.random() < 0.05 else word for word in template.split()
        )

    texts = [
        " ".join(add_typos(template) for _, template in rng.choices(templates, k=4))
        for _ in range(60)
    ]
    expected = [
        (
            doc_id,
            [
                name
                for name, template in templates
                if best_containment(text, template) >= 0.8
            ],
        )
        for doc_id, text in enumerate(texts)
    ]
    scanned_df = scan_licenses(create_documents_df(spark, enumerate(texts)), templates)
    assert_rows_equal(scanned_df.drop("matches"), expected)


def test_handles_edge_case_rows(spark):
    fragmented_notice = f"under the MIT {generate_text(Random(3), 30)} the MIT License"
    unmatched_rows = list(enumerate([*EDGE_CASE_TEXTS, fragmented_notice]))
    duplicate_rows = [(None, "All rights reserved. " * 300)] * 2
    scanned_df = scan_licenses(
        create_documents_df(spark, unmatched_rows + duplicate_rows)
    ).drop("matches")
    assert_rows_equal(
        scanned_df,
        [*((doc_id, []) for doc_id, _ in unmatched_rows), (None, ["Proprietary"])],
    )
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(create_documents_df(spark, []), [("MIT", "MIT License")])


def test_num_bands_is_minimal_for_target_false_negative_rate():
    n_bands = compute_num_bands(20, 32, 0.8, 1e-3)
    collision_prob = (16 / (64 + 4)) ** ROWS_PER_BAND
    assert (
        (1 - collision_prob) ** n_bands <= 1e-3 < (1 - collision_prob) ** (n_bands - 1)
    )


def test_query_detects_licenses_in_sample_data(spark, sample_dir):
    license_phrases = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "MIT": "the MIT License",
        "Proprietary": "All rights reserved",
    }
    expected = [
        (
            row["doc_id"],
            ",".join(
                name
                for name, phrase in license_phrases.items()
                if phrase in row["text"]
            ),
        )
        for row in read_table(sample_dir("sf0.01"), "documents")
    ]
    scanned_df = queries.license_scan(spark, sample_dir("sf0.01"))
    assert_rows_equal(scanned_df.select("doc_id", "licenses"), expected)
