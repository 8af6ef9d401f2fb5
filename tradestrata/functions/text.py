"""String normalization that affects only ASCII letters and the space character."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def normalize_spaces(text: Column | str) -> Column:
    """Trim leading and trailing spaces and collapse consecutive spaces into one."""
    has_double_space = contains(text, lit("  "))
    return when(has_double_space, regexp_replace(trim(text), " +", " ")).otherwise(
        trim(text)
    )


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(_is_ascii(text), lower(text)).otherwise(translated)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, ascii_lowercase, ascii_uppercase)
    return when(_is_ascii(text), upper(text)).otherwise(translated)


def _is_ascii(text: Column | str) -> Column:
    """Check for ASCII-only strings, where Spark's much faster case functions are equivalent."""
    return length(text) == octet_length(text)
