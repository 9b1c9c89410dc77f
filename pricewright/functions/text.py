"""Text normalization for descriptive columns."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import expr, translate

from pricewright.functions.literals import sql_string

# Characters with the Unicode White_Space property. By default, Spark's trim removes only spaces.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
MISSING_TEXT = "nan"


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def lower_sql(text: str) -> str:
    """Return SQL that lowercases text by Unicode rules. Plain `lower` depends on the JVM locale."""
    return f"collate(lower(collate({text}, 'UNICODE')), 'UTF8_BINARY')"


def strip_sql(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"btrim({text}, {sql_string(WHITESPACE)})"


def strip_to_null(text: str) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return expr(f"nullif({strip_sql(text)}, '')")


def normalize_text(
    text: str, lower: bool = False, missing: str | None = MISSING_TEXT
) -> Column:
    """Trim whitespace, optionally lowercase, and fill nulls with `missing`."""
    normalized_sql = lower_sql(strip_sql(text)) if lower else strip_sql(text)
    return expr(
        normalized_sql
        if missing is None
        else f"coalesce({normalized_sql}, {sql_string(missing)})"
    )


def distinct_tags(text: str) -> Column:
    """Split comma-separated text into distinct, non-empty tags, trimmed and lowercased."""
    tags_sql = (
        f"transform(split({lower_sql(text)}, ','), piece -> {strip_sql('piece')})"
    )
    return expr(f"array_remove(array_distinct({tags_sql}), '')")
