"""Corpus-wide line deduplication using line hashes and per-document keep bitmaps.

Only built-in functions are used, and no text is shuffled until a bitmap is applied.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    btrim,
    col,
    collect_set,
    concat_ws,
    dense_rank,
    desc,
    flatten,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tradestrata.functions.text import ascii_lower
from tradestrata.llm.columns import WHITESPACE, let, split_lines, text_or_empty
from tradestrata.operators.skew import get_shuffle_partitions
from tradestrata.sources.scratch import stage

_DOC_VERSION_KEYS = ("doc_id", "text_hash")
_HASH_SLICE_KEYS = ("high", "low", "slice")
_FINAL_SLICE = -1


def compute_keep_bitmaps(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Compute a bitmap of the lines to keep in each document.

    Lines are normalized into keys by trimming ASCII whitespace and lower-casing A to Z. A key of
    at least ``min_chars`` code points that appears in at least ``min_docs`` documents is kept only
    in the document with the largest ``doc_id``. Keys are compared by 128-bit hash.

    The result has ``doc_id``, ``text_hash``, ``n_lines``, ``n_dropped`` and ``keep_runs``: the
    bitmap of kept lines, run-length encoded as the ``start`` and ``length`` of each run of ones.

    Texts are never truncated; a null or empty text counts as one empty line. Rows that share an id
    count as one document and get one bitmap per distinct text; a null id sorts lowest. Other
    columns are ignored, and empty input produces an empty result.
    """
    text = text_or_empty()
    line_hashes = transform(
        split_lines(text), lambda line: _hash_line_key(line, min_chars)
    )
    # Stage the hashes so that range partitioning's sampling pass does not split the texts again.
    hashed_docs = stage(
        docs.select(
            "doc_id", xxhash64(text).alias("text_hash"), line_hashes.alias("keys")
        )
    )
    lines = hashed_docs.select(
        *_DOC_VERSION_KEYS, posexplode("keys").alias("position", "key")
    )
    lines = lines.filter(col("key").isNotNull()).select(
        *_DOC_VERSION_KEYS, "position", "key.*"
    )

    line_counts = hashed_docs.select(*_DOC_VERSION_KEYS, size("keys").alias("n_lines"))
    counts_and_duplicates = line_counts.unionByName(
        _find_repeated_lines(lines, min_docs), allowMissingColumns=True
    )
    per_version = counts_and_duplicates.groupBy(*_DOC_VERSION_KEYS).agg(
        F.max("n_lines").alias("n_lines"),
        sort_array(collect_set("position")).alias("dropped"),
    )
    return per_version.select(
        *_DOC_VERSION_KEYS,
        col("n_lines").cast("long"),
        size("dropped").cast("long").alias("n_dropped"),
        _get_retained_ranges(col("dropped"), col("n_lines")).alias("keep_runs"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each input row as a ``doc`` struct with its ``kept_text`` and line counts."""
    wrapped_docs = docs.select(struct("*").alias("doc"))
    text = text_or_empty("doc.text")
    join_condition = col("doc.doc_id").eqNullSafe(col("doc_id")) & (
        xxhash64(text) == col("text_hash")
    )

    def select_kept_lines(lines: Column) -> Column:
        def expand_run(run: Column) -> Column:
            return sequence(run["start"], run["start"] + run["length"] - 1)

        return transform(
            flatten(transform("keep_runs", expand_run)), lambda index: lines[index]
        )

    deduped_text = concat_ws("\n", let(split_lines(text), select_kept_lines))
    kept_text = when(col("n_dropped") == 0, text).otherwise(deduped_text)
    # A shuffle hash join with the small bitmaps as the build side avoids sorting the texts.
    joined = wrapped_docs.join(bitmaps.hint("shuffle_hash"), join_condition)
    return joined.select("doc", kept_text.alias("kept_text"), "n_lines", "n_dropped")


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    """Filter ``text`` with `compute_keep_bitmaps`, preserving all rows, columns and null texts."""
    deduped_docs = apply_bitmaps(docs, compute_keep_bitmaps(docs, min_chars, min_docs))
    text = when(col("doc.text").isNotNull(), col("kept_text"))
    return deduped_docs.select(col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _hash_line_key(line: Column, min_chars: int) -> Column:
    def hash_key(key: Column) -> Column:
        hash_parts = xxhash64(key).alias("high"), xxhash64(lit(1), key).alias("low")
        return when(length(key) >= min_chars, struct(*hash_parts))

    return let(ascii_lower(btrim(line, lit(WHITESPACE))), hash_key)


def _find_repeated_lines(lines: DataFrame, min_docs: int) -> DataFrame:
    """Find lines to drop by streaming each hash's occurrences in descending ``doc_id`` order.

    Each hash is salted into slices by document, spreading hot keys across range partitions. An
    occurrence ranked outside its slice's top ``min_docs`` documents is dropped regardless of the
    other slices. Only the top documents of each slice are ranked globally to choose which to keep.
    """
    slice_window = Window.partitionBy(*_HASH_SLICE_KEYS)
    rank = dense_rank().over(slice_window.orderBy(desc("doc_id")))
    salted_lines = lines.withColumn(
        "slice", pmod(xxhash64("doc_id"), lit(get_shuffle_partitions(lines)))
    )
    sorted_lines = salted_lines.repartitionByRange(
        *_HASH_SLICE_KEYS
    ).sortWithinPartitions(*_HASH_SLICE_KEYS, desc("doc_id"), "position")
    next_slice = when(rank <= min_docs, _FINAL_SLICE).otherwise(col("slice"))
    ranked_lines = sorted_lines.withColumn("slice", next_slice).withColumn("rank", rank)
    with_doc_counts = ranked_lines.withColumn(
        "n_docs", F.max("rank").over(slice_window)
    )
    is_global_duplicate = (col("rank") > 1) & (col("n_docs") >= min_docs)
    is_local_duplicate = col("slice") != _FINAL_SLICE
    return with_doc_counts.filter(is_local_duplicate | is_global_duplicate).select(
        *_DOC_VERSION_KEYS, "position"
    )


def _get_retained_ranges(dropped_positions: Column, n_lines: Column) -> Column:
    def build_run(prev_dropped: Column, next_dropped: Column) -> Column:
        return struct(
            (prev_dropped + 1).alias("start"),
            (next_dropped - prev_dropped - 1).alias("length"),
        )

    runs = zip_with(
        array_prepend(dropped_positions, -1),
        array_append(dropped_positions, n_lines),
        build_run,
    )
    return F.filter(runs, lambda run: run["length"] > 0)
