"""Threshold-based quality rules, compiled into a single projection without UDFs."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat_ws,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tradestrata.llm.columns import (
    WORD_PATTERN,
    let,
    split_lines,
    index_range,
    text_or_empty,
    split_words,
)

# The most common function words in English, French, German and Spanish.
STOP_WORDS = (
    "a and are as at be by for from have in is it of on that the this to was with "
    "au dans de des du en est et la le les par pas pour que qui un une "
    "als auf das dem den der die ein eine für ist mit nicht sich und von zu "
    "al con del el las lo los no por se su una y"
).split()

SYMBOL_PATTERN = "[#*$%&|<>]"
_BULLET_LINE_PATTERN = r"^\s*[-*•‣◦]\s"
_ELLIPSIS_SUFFIXES = ("...", "…")
_WINDOW_WORDS = 3
_POSITION_BITS = 32


@dataclass(frozen=True)
class QualityRule:
    """A rule that a document passes if its signal lies within the inclusive bounds."""

    name: str
    signal: str
    at_least: float = float("-inf")
    at_most: float = float("inf")


DEFAULT_RULES = (
    QualityRule("too_short", "n_words", at_least=50),
    QualityRule("repeated_words", "repeat_word_share", at_most=0.5),
    QualityRule("odd_word_length", "mean_word_length", at_least=2.5, at_most=12),
    QualityRule("many_symbols", "symbols_per_word", at_most=0.1),
    QualityRule("few_stop_words", "stop_word_share", at_least=0.04),
    QualityRule("repeated_lines", "dup_line_char_share", at_most=0.3),
    QualityRule("mostly_bullets", "bullet_line_share", at_most=0.9),
    QualityRule("cut_off_lines", "cut_off_line_share", at_most=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, text counts, ``failed_rules`` and ``kept`` flag.

    A rule may reference any count or ratio in this module. Words are split on ASCII whitespace.
    Each row is evaluated independently on its full text, so there is no shuffle; duplicate rows and
    null ids are preserved. Null text is treated as empty, with all ratios 0. Columns other than
    ``doc_id`` and ``text`` are ignored, and empty input returns an empty result.
    """

    def add_rule_results(counts: Column) -> Column:
        failed = _get_failed_rules(counts, rules)
        return counts.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    # Unpack with a generator so that predicate pushdown cannot duplicate the whole expression.
    results = transform(
        array(_compute_counts(text_or_empty(), stop_words)), add_rule_results
    )
    return docs.select("doc_id", inline(results))


def _get_failed_rules(counts: Column, rules: Sequence[QualityRule]) -> Column:
    ratios = _compute_ratios(counts)

    def get_name_if_failed(rule: QualityRule) -> Column:
        signal = ratios[rule.signal] if rule.signal in ratios else counts[rule.signal]
        return when(~signal.between(rule.at_least, rule.at_most), rule.name)

    return array_compact(array(*map(get_name_if_failed, rules)).cast("array<string>"))


def _compute_ratios(counts: Column) -> dict[str, Column]:
    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "mean_word_length": ratio("word_chars", "n_words"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "stop_word_share": ratio("n_stop_words", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "dup_line_char_share": ratio("dup_line_chars", "line_chars"),
        "bullet_line_share": ratio("n_bullet_lines", "n_lines"),
        "cut_off_line_share": ratio("n_cut_off_lines", "n_lines"),
    }


def _compute_counts(text: Column, stop_words: Iterable[str]) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def ends_with_ellipsis(line: Column) -> Column:
        return greatest(
            *(rtrim(line).endswith(suffix) for suffix in _ELLIPSIS_SUFFIXES)
        )

    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": size(words),
            "word_chars": _count_chars(words),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": let(words, _count_repeated_words),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_lines": size(lines),
            "line_chars": _count_chars(lines),
            "dup_line_chars": _count_chars(lines) - _count_chars(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE_PATTERN))
            ),
            "n_cut_off_lines": size(F.filter(lines, ends_with_ellipsis)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    lines_with_words = F.filter(
        split_lines(text), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        struct(split_words(text).alias("words"), lines_with_words.alias("lines")),
        build_counts,
    )


def _count_chars(texts: Column) -> Column:
    return length(concat_ws("", texts))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Each trigram is packed into a long, with its hash in the high bits and its position in the low
    bits. Sorting these yields a few candidates, which are compared by text to rule out collisions.
    """

    def pack_hash_and_position(start: Column) -> Column:
        ngram = (words[start + offset] for offset in range(_WINDOW_WORDS))
        return shiftleft(xxhash64(*ngram), _POSITION_BITS) + start

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        ngram = concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return struct(ngram.alias("window"), start.alias("start"))

    packed_ngrams = transform(
        index_range(size(words) - _WINDOW_WORDS + 1), pack_hash_and_position
    )
    candidates = _filter_to_duplicate_keys(
        packed_ngrams, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    duplicates = _filter_to_duplicate_keys(
        transform(candidates, resolve_ngram), lambda item: item["window"]
    )
    positions = transform(
        duplicates["start"], lambda start: sequence(start, start + _WINDOW_WORDS - 1)
    )
    return size(array_distinct(flatten(positions)))


def _filter_to_duplicate_keys(items: Column, key) -> Column:
    """Keep the items whose key occurs more than once; items must sort by their key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_item = get(sorted_items, index - 1)
            next_item = get(sorted_items, index + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return let(sort_array(items), keep_adjacent_duplicates)
