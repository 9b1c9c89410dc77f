"""Expressions that split a CSV record into fields and parse them.

`from_csv` pads or truncates a record to fit a schema, which loses the original field count.
These expressions preserve the count, which is needed to detect malformed records.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from pricewright.functions.literals import sql_string

# Strings that spreadsheets and data tools write for a missing value.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Matches a field and its trailing comma. Quoting escapes commas only if it starts the field.
_FIELD_PATTERN = r'((?>"[^"]*")*+[^,]*),'


def _split_fields_sql(record: str) -> str:
    return f"regexp_extract_all(concat({record}, ','), r'{_FIELD_PATTERN}', 1)"


def _unquote_sql(field: str) -> str:
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""IF({field} LIKE '"%"', replace({inner}, '""', '"'), {field})"""


def split_raw_fields(record: str) -> Column:
    """Split a record into raw fields, preserving quotes. A blank record yields an empty array."""
    return expr(
        f"IF(btrim({record}, ' \\t') = '', array(), {_split_fields_sql(record)})"
    )


def unquote_fields(fields: str) -> Column:
    """Unquote each field returned by `split_raw_fields`."""
    return expr(f"transform({fields}, field -> {_unquote_sql('field')})")


def parse_field(field: str) -> Column:
    """Unquote one field from `split_raw_fields`, or return null if it is a null marker."""
    markers_sql = ", ".join(
        sql_string(variant)
        for marker in NULL_MARKERS
        for variant in (marker, f'"{marker}"')
    )
    return expr(f"IF({field} IN ({markers_sql}), NULL, {_unquote_sql(field)})")
