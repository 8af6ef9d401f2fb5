"""Queries that run each corpus operator on a directory of Parquet tables with production settings.

Each function takes ``(spark, data_dir)`` and returns its full result. A ``*_SQL`` constant is the
DuckDB reference query for the function below it, and the tests compare their results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tradestrata.llm import recipe
from tradestrata.llm.embedding_dedup import cluster_embeddings
from tradestrata.llm.html_extraction import extract_main_text
from tradestrata.llm.license_scan import scan_licenses
from tradestrata.llm.line_dedup import apply_bitmaps, compute_keep_bitmaps
from tradestrata.llm.mixing import calibrate_sampling
from tradestrata.llm.near_dedup import cluster_near_duplicates
from tradestrata.llm.packing import pack_sequences
from tradestrata.llm.quality_rules import evaluate_quality
from tradestrata.llm.recipe import read_table
from tradestrata.llm.secret_scan import scan_secrets
from tradestrata.llm.tokens import tokenize_and_chunk
from tradestrata.llm.toxicity import THRESHOLD, score_toxicity


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at a cosine similarity of 0.95 and keep the first in each cluster."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


RETAINED_LINES_SQL = r"""
    WITH split AS (
        SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
    ), lines AS (
        SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
    ), keyed AS (
        SELECT *, translate(
            regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS key FROM lines
    ), common AS (
        SELECT key, max(doc_id) AS owner FROM keyed WHERE length(key) >= 20
        GROUP BY key HAVING count(DISTINCT doc_id) >= 3
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (owner <> doc_id) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY position)
            FILTER (owner IS NULL OR owner = doc_id), '')) AS kept_sha256
    FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id
"""


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the lines that many documents share, and give a digest of what each one keeps."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = sha2("kept_text", 256).alias("kept_sha256")
    deduped = apply_bitmaps(docs, compute_keep_bitmaps(docs))
    return deduped.select("doc.doc_id", "n_lines", "n_dropped", digest)


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share 75% of their shingles and keep the first in each cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence notices detected in each document, with their word offsets."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id",
        size("licenses").cast("long").alias("n_licenses"),
        concat_ws(",", "licenses").alias("licenses"),
        _format_struct_array(col("matches"), "license", "first_word", "end_word").alias(
            "matches"
        ),
        array_max("matches.containment").alias("best_containment"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack their chunks into sequences of 2048 tokens."""
    chunks = tokenize_and_chunk(
        read_table(spark, data_dir, "documents"), recipe.SEQUENCE_LENGTH
    )
    return pack_sequences(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), recipe.SEQUENCE_LENGTH
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it was sampled."""
    calibrated = calibrate_sampling(
        read_table(spark, data_dir, "documents"), **recipe.get_mixture_config()
    )
    return calibrated.select(
        "doc.doc_id", "classes.*", "n_tokens", "probability", "sampled"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's high-confidence secrets and list them with any linked weak matches."""
    strong_spans = F.filter("spans", lambda span: span["strong"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, ("assign", "access", "hex")),
        sha2(_format_struct_array(strong_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_struct_array(col("spans"), "kind", "start", "end").alias("spans"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using its host's template."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag the 25% held out from training."""
    model = recipe.train_toxicity_model(spark, data_dir)
    return score_toxicity(read_table(spark, data_dir, "documents"), model).select(
        "doc_id",
        recipe.is_holdout().alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against the default rules; the first two are the base rules."""
    base_failed = arrays_overlap("failed_rules", lit(["too_short", "repeated_words"]))
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        concat_ws(",", "failed_rules").alias("failed_rules"),
    )


def _format_struct_array(items: Column, *fields: str) -> Column:
    """Format an array of structs as a string, with colons between fields and commas between items."""
    formatted = transform(
        items, lambda item: concat_ws(":", *(item[name] for name in fields))
    )
    return concat_ws(",", formatted)
