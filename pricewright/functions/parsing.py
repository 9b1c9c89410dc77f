"""Strict parsing of numeric strings. Invalid input becomes null and never fails a job."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Spark's casts also accept '12d', '0x1p3' and 'NaN', so the format is validated first.
_NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_INTEGER_PATTERN = r"\A\s*+[+-]?+\d++\s*+\z"


def parse_number(text: str) -> Column:
    """Parse a finite double in decimal or scientific notation, ignoring surrounding ASCII whitespace."""
    cast_sql = f"try_cast({text} AS DOUBLE)"
    return expr(
        f"IF({text} RLIKE r'{_NUMBER_PATTERN}' AND abs({cast_sql}) < double('inf'), {cast_sql}, NULL)"
    )


def parse_integer(text: str) -> Column:
    """Parse a 64-bit integer from an optional sign and digits; '3.0' and '1e3' become null."""
    return expr(
        f"IF({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS BIGINT), NULL)"
    )
