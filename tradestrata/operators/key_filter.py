"""Approximate semi and anti joins against a large key set, using a Bloom filter.

The filter has a bounded size and is broadcast regardless of the key count, so the input rows are
not shuffled. Rows with the same key get the same result, and null is treated as a regular key.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tradestrata.functions.quoting import quote

# Maximum filter size in 64-bit words. Each key sets three bits in one word, each selected by the
# six bits of its hash starting at one of these offsets.
_FILTER_WORDS = 2**21
_HASH_BIT_OFFSETS = (40, 46, 52)


def key_filter(
    df: DataFrame, keys_df: DataFrame, key_col: str, join_type: str = "SEMI"
) -> DataFrame:
    """Keep the rows whose key may be in ``keys_df`` (SEMI), or is definitely not (ANTI)."""
    statement = key_filter_sql(
        "{rows}", "{wanted}", lambda alias: f"{alias}.{quote(key_col)}", join_type
    )
    return df.sparkSession.sql(statement, rows=df, wanted=keys_df)


def key_filter_sql(
    source_table: str, keys_table: str, key_sql: Callable[[str], str], join_type: str
) -> str:
    """Build the `key_filter` SQL; ``key_sql`` maps a relation alias to its key expression."""

    def build_word_and_mask(alias: str) -> tuple[str, str]:
        key_hash = f"xxhash64({key_sql(alias)})"
        bits = (
            f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
            for offset in _HASH_BIT_OFFSETS
        )
        return f"pmod({key_hash}, {_FILTER_WORDS})", f"({' | '.join(bits)})"

    (build_word, build_mask), (probe_word, probe_mask) = map(
        build_word_and_mask, ("wanted", "stored")
    )
    return f"""(
        SELECT /*+ BROADCAST(words) */ * FROM {source_table} AS stored LEFT {join_type} JOIN (
            SELECT {build_word} AS _word, bit_or({build_mask}) AS _bits FROM {keys_table} AS wanted GROUP BY 1
        ) AS words ON {probe_word} = _word AND ({probe_mask} & ~_bits) = 0
    )"""
