"""License detection using MinHash LSH over sliding windows, verified by shingle containment.

Only built-in functions are used. Texts are read once and never shuffled.

A template with n shingles is matched against windows of stride s and length 2s, where s is n
rounded up to a power of two, so every occurrence fits entirely within a window. This gives a lower
bound on the Jaccard similarity between a template and a window that contains it. Each window size
uses enough bands to keep the false negative rate at that bound below ``max_miss``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_max,
    array_min,
    ceil,
    col,
    collect_set,
    concat_ws,
    exists,
    explode,
    floor,
    inline,
    lit,
    log2,
    lower,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tradestrata.llm.columns import let, index_range, text_or_empty
from tradestrata.llm.license_texts import LICENSE_TEMPLATES
from tradestrata.operators.skew import broadcast_if_small, get_shuffle_partitions
from tradestrata.sources.scratch import stage

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2
_DOC_VERSION_KEYS = ("doc_id", "text_hash")


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
    min_containment: float = 0.8,
    max_miss: float = 1e-3,
) -> DataFrame:
    """Return each document's ``doc_id``, sorted ``licenses`` and supporting ``matches``.

    Words are lower-cased runs of letters and digits. A template is a (license, text) pair and
    matches if a window contains at least ``min_containment`` of its distinct three-word shingles.
    A match is suppressed if another with higher containment covers all of its positions. Each
    match has the ``license``, the highest ``containment``, and the ``first_word`` and exclusive
    ``end_word`` of the earliest span with that score.

    Texts are never truncated; null and empty texts have no matches. The result has one row per
    distinct id and text, including null ids. Other columns are ignored, and empty input produces
    an empty result.
    """
    template_df = _build_template_df(docs.sparkSession, templates)
    template_rows = template_df.collect()
    if not template_rows or not all(template.wanted for template in template_rows):
        raise ValueError(f"Give templates of at least {SHINGLE_WORDS} words each")
    sizes = _window_sizes(template_rows, min_containment, max_miss)
    vocabulary = sorted(
        {shingle for template in template_rows for shingle in template.wanted}
    )

    text = text_or_empty()
    known_shingles = let(
        _words(text), lambda words: _find_known_shingles(words, vocabulary)
    )
    hits = stage(
        docs.select(
            "doc_id", xxhash64(text).alias("text_hash"), known_shingles.alias("hits")
        )
    )

    sized_templates = template_df.select("*", inline(sizes)).filter(
        col("own_stride") == col("stride")
    )
    band_index = sized_templates.select(
        "license", "wanted", explode(_band_keys("wanted")).alias("band")
    )
    probes = _build_candidate_windows(hits, sizes).select(
        *_DOC_VERSION_KEYS, "hits", explode(_band_keys("hits.shingle")).alias("band")
    )
    candidates = (
        probes.join(broadcast_if_small(band_index), "band").drop("band").distinct()
    )
    matches = _verify_candidates(candidates, min_containment)

    docs_and_matches = hits.select(*_DOC_VERSION_KEYS).unionByName(
        matches, allowMissingColumns=True
    )
    per_version = docs_and_matches.groupBy(*_DOC_VERSION_KEYS).agg(
        collect_set("match").alias("matches")
    )
    best_matches = per_version.select(
        "doc_id", _best_match_per_license(col("matches")).alias("matches")
    )
    return best_matches.select(
        "doc_id", col("matches.license").alias("licenses"), "matches"
    )


def compute_num_bands(
    n_shingles: int, stride: int, min_containment: float, max_miss: float
) -> int:
    """Return the number of LSH bands needed to meet ``max_miss`` at the worst-case similarity."""
    min_overlap = min_containment * n_shingles
    similarity = min_overlap / (2 * stride + n_shingles - min_overlap)
    return math.ceil(math.log(max_miss) / math.log1p(-(similarity**ROWS_PER_BAND)))


def _words(text: Column) -> Column:
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def _shingle_starts(words: Column) -> Column:
    return index_range(size(words) - SHINGLE_WORDS + 1)


def _shingle_at(words: Column, start: Column) -> Column:
    return concat_ws(" ", *(words[start + offset] for offset in range(SHINGLE_WORDS)))


def _build_template_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    def build_shingles(words: Column) -> Column:
        return transform(
            _shingle_starts(words), lambda start: _shingle_at(words, start)
        )

    pairs = array(*(lit(list(template)) for template in templates)).cast(
        "array<array<string>>"
    )
    pairs_df = spark.range(1, numPartitions=1).select(explode(pairs).alias("pair"))
    shingles = let(_words(pairs_df.pair[1]), build_shingles)
    return pairs_df.select(
        pairs_df.pair[0].alias("license"),
        array_distinct(shingles).alias("wanted"),
        F.pow(lit(2), ceil(log2(size(shingles)))).cast("int").alias("own_stride"),
    )


def _window_sizes(
    templates: list[Row], min_containment: float, max_miss: float
) -> Column:
    """List each ``stride`` with the ``n_bands`` and ``min_hits`` of its smallest template."""
    sizes = []
    for stride in sorted({template.own_stride for template in templates}):
        min_shingles = min(
            len(template.wanted)
            for template in templates
            if template.own_stride == stride
        )
        fields = {
            "stride": stride,
            "n_bands": compute_num_bands(
                min_shingles, stride, min_containment, max_miss
            ),
            "min_hits": math.floor(min_containment * min_shingles),
        }
        sizes.append(
            struct(*(lit(value).alias(name) for name, value in fields.items()))
        )
    return array(*sizes)


def _find_known_shingles(words: Column, vocabulary: list[str]) -> Column:
    """Return each ``shingle`` found in the template vocabulary, with its ``position``.

    Dropping other shingles from a window leaves containment unchanged and can only increase its
    similarity to a template. A word-level prefilter rejects most of them before concatenation.
    """
    known_words = sorted(
        {word for shingle in vocabulary for word in shingle.split(" ")}
    )

    def starts_with_known_words(start: Column) -> Column:
        return words[start].isin(known_words) & words[start + 1].isin(known_words)

    def build_hit(start: Column) -> Column:
        return struct(
            start.alias("position"), _shingle_at(words, start).alias("shingle")
        )

    shingles = transform(
        F.filter(_shingle_starts(words), starts_with_known_words), build_hit
    )
    return F.filter(shingles, lambda hit: hit["shingle"].isin(vocabulary))


def _build_candidate_windows(hits: DataFrame, sizes: Column) -> DataFrame:
    """Group ``hits`` into windows with at least ``min_hits``; each hit maps to two per size."""
    exploded_hits = hits.select(*_DOC_VERSION_KEYS, explode("hits").alias("hit"))
    exploded_hits = exploded_hits.repartition(
        get_shuffle_partitions(hits), *_DOC_VERSION_KEYS
    ).select("*", inline(sizes))
    window_index = floor(col("hit.position") / col("stride"))
    windowed_hits = exploded_hits.withColumn(
        "window", explode(array(window_index - 1, window_index))
    )
    windows = windowed_hits.groupBy(
        *_DOC_VERSION_KEYS, "stride", "n_bands", "min_hits", "window"
    ).agg(sort_array(collect_set("hit")).alias("hits"))
    return windows.filter(size("hits") >= col("min_hits")).drop("window").distinct()


def _band_keys(shingles_col: str) -> Column:
    def hash_bands(shingle_hashes: Column) -> Column:
        def hash_band(band: Column) -> Column:
            def compute_minhash(row: int) -> Column:
                seed = band * ROWS_PER_BAND + row
                return array_min(
                    transform(shingle_hashes, lambda value: xxhash64(value, seed))
                )

            return xxhash64("stride", band, *map(compute_minhash, range(ROWS_PER_BAND)))

        return transform(index_range(col("n_bands")), hash_band)

    return let(transform(shingles_col, lambda shingle: xxhash64(shingle)), hash_bands)


def _verify_candidates(candidates: DataFrame, min_containment: float) -> DataFrame:
    template_hits = F.filter(
        "hits", lambda hit: array_contains("wanted", hit["shingle"])
    )
    with_template_hits = candidates.withColumn("own", template_hits)
    containment = size(array_distinct("own.shingle")) / size("wanted")
    match = struct(
        "license", containment.alias("containment"), col("own.position").alias("at")
    )
    return with_template_hits.filter(containment >= min_containment).select(
        *_DOC_VERSION_KEYS, match.alias("match")
    )


def _best_match_per_license(matches: Column) -> Column:
    def is_dominated(match: Column) -> Column:
        def dominates_match(other: Column) -> Column:
            covers_positions = size(array_except(match["at"], other["at"])) == 0
            return (other["containment"] > match["containment"]) & covers_positions

        return (match["containment"] < 1) & exists(matches, dominates_match)

    def add_sort_key(match: Column) -> Column:
        return struct(match["containment"], -match["at"][0], match.alias("match"))

    def select_best_matches(candidates: Column) -> Column:
        def select_best_match(license_id: Column) -> Column:
            license_matches = F.filter(
                candidates, lambda match: match["license"] == license_id
            )
            return let(
                array_max(transform(license_matches, add_sort_key))["match"],
                _build_match_struct,
            )

        return transform(
            sort_array(array_distinct(candidates["license"])), select_best_match
        )

    return let(
        F.filter(matches, lambda match: ~is_dominated(match)), select_best_matches
    )


def _build_match_struct(match: Column) -> Column:
    return struct(
        match["license"].alias("license"),
        match["containment"].alias("containment"),
        array_min(match["at"]).alias("first_word"),
        (array_max(match["at"]) + SHINGLE_WORDS).alias("end_word"),
    )
