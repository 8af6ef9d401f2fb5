"""Tests for secret scanning. All credentials, hosts and addresses here are fake."""

import re
from hashlib import sha256
from random import Random

from tests.comparison import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, collect_dicts
from tradestrata.llm import queries
from tradestrata.llm.secret_scan import scan_secrets
from tradestrata.sources.datasets import get_input_path

FAKE_ACCESS_KEY_ID = "AKIA" + "MADEUP42" * 2
FAKE_SECRET_KEY = "MadeUp0Key/" * 4
SECRET_KINDS = ("assign", "access", "hex")


def reference_secret_summary(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = (
        [
            match
            for match in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(match[2]) >= 6
        ],
        [match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20],
        [match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24],
    )
    spans = sorted(
        (m.start(), kind, m.end())
        for kind, matches in enumerate(matches_by_kind)
        for m in matches
    )
    serialized_spans = ",".join(
        f"{SECRET_KINDS[kind]}:{start}:{end}" for start, kind, end in spans
    )
    return *map(len, matches_by_kind), sha256(serialized_spans.encode()).hexdigest()


def test_high_confidence_secrets_match_reference_regexes_on_edge_cases(spark, tmp_path):
    rng = Random(1)
    fragments = [
        "token",
        "API_key",
        "apikey",
        "toKen",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "\n",
    ]
    fragments += [
        "\U0001f600",
        "abc",
        "0123456789ab",
        "AKIA",
        "MADEUP42",
        "token=",
        "passwd: ",
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(2_000)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts, "é " * 500_000 + FAKE_ACCESS_KEY_ID]),
        *[(None, FAKE_ACCESS_KEY_ID)] * 2,
    ]
    create_documents_df(spark, rows).write.parquet(
        get_input_path(str(tmp_path), "documents")
    )
    scanned_df = queries.secret_scan(spark, str(tmp_path)).drop("spans")
    assert_rows_equal(
        scanned_df,
        [(doc_id, *reference_secret_summary(text or "")) for doc_id, text in rows],
    )


def test_low_confidence_match_requires_nearby_complementary_match(spark):
    cases = {
        FAKE_SECRET_KEY: [],
        "user = ada\nhost = db.example.test": [],
        FAKE_ACCESS_KEY_ID: ["access"],
        f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": ["access+", "random+"],
        f"{FAKE_ACCESS_KEY_ID}\n\n{FAKE_SECRET_KEY}": ["access"],
        f"[one]\n{FAKE_ACCESS_KEY_ID}\n[two]\n{FAKE_SECRET_KEY}": ["access"],
        f"{FAKE_SECRET_KEY}{' ' * 200}{FAKE_ACCESS_KEY_ID}": ["random+", "access+"],
        f"{FAKE_SECRET_KEY}{' ' * 201}{FAKE_ACCESS_KEY_ID}": ["access"],
        f"{FAKE_ACCESS_KEY_ID} {'notrandom' * 5}": ["access"],
        "Server=db.example.test;User Id=ada;Pwd=made!up": [
            "host+",
            "login+",
            "passphrase+",
        ],
        "see https://example.test/page": [],
        "postgres://ada:madeup@example.test/db": ["url+", "url_login+"],
        "192.0.2.1 password: madeup": ["address+", "assign+"],
    }
    results = collect_dicts(scan_secrets(create_documents_df(spark, enumerate(cases))))
    actual = [
        [span["kind"] + "+" * span["linked"] for span in row["spans"]]
        for row in results
    ]
    assert actual == list(cases.values())


def test_many_matches_in_one_scope_avoid_pairwise_comparison(spark):
    [row] = collect_dicts(
        scan_secrets(create_documents_df(spark, [(1, "user=ada pwd=madeup " * 30_000)]))
    )
    assert len(row["spans"]) == 60_000
    assert scan_secrets(create_documents_df(spark, [])).isEmpty()
