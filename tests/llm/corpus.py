"""Helpers for building small test corpora. All texts are synthetic."""

import re
import string
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import create_df_from_tuples

WHITESPACE = " \t\n\v\f\r"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "ONE",
    "Ünï ÇÖDÉ \U0001f600 İstanbul ſ K",
    "no\u00a0break\u2003and\u0085other spaces",
    "nul\0 and \x1c\x1f controls",
    "x" * 5_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bucket cell class classes component count doc draw high hits host kept key leader low n_lines "
    "n_tokens node page position probability rank row sampled score side slice spans start "
    "text_hash tile weight"
).split()


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    """Split on ASCII whitespace only."""
    return re.findall(f"[^{WHITESPACE}]+", text or "")


def generate_text(rng: Random, n_words: int) -> str:
    """Generate random text in which every third word is a stop word."""

    def generate_word(position: int) -> str:
        if position % 3 == 0:
            return rng.choice(["the", "of", "and", "to", "with"])
        return "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 9)))

    return " ".join(map(generate_word, range(n_words)))


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (id, text) pairs, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_df_from_tuples(spark, rows, "doc_id long, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a constant column for each name in `CONFLICTING_COLUMN_NAMES`."""
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def brute_force_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, by brute force."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
