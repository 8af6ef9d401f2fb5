"""Quoting and escaping for SQL identifiers and literals."""

from collections.abc import Iterable
from itertools import count


def quote(identifier: str) -> str:
    """Quote a SQL identifier with backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def quote_identifiers(identifiers: Iterable[str]) -> str:
    """Quote identifiers and join them with commas."""
    return ", ".join(map(quote, identifiers))


def literal(text: str | None) -> str:
    """Return a SQL literal, escaping ``$`` to prevent Spark's ``${...}`` variable substitution."""
    if text is None:
        return "NULL"
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Add numeric suffixes to duplicate column names, ignoring case as Spark does."""
    names, seen, unique = list(names), set(), []
    reserved = set(map(str.lower, names))
    for name in names:
        candidates = (f"{name}_{suffix}" for suffix in count(2))
        is_duplicate = name.lower() in seen
        unique.append(
            next(n for n in candidates if n.lower() not in reserved)
            if is_duplicate
            else name
        )
        seen.add(name.lower())
        reserved.add(unique[-1].lower())
    return unique
