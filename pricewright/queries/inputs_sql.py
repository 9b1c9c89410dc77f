"""DuckDB expressions and CTEs for the preparation stages, shared by the reference queries."""

_ASCII_SPACE = r"[ \t\n\x0b\f\r]*"
_UNICODE_SPACE = r"[\t-\r\x{85}\p{Z}]+"


def number(column: str) -> str:
    """Build SQL that parses a string column as a finite double, or null if invalid."""
    number_pattern = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    pattern = f"^{_ASCII_SPACE}({number_pattern}){_ASCII_SPACE}$"
    value = f"try_cast(regexp_extract({column}, '{pattern}', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_integer_sql(column: str) -> str:
    """Build SQL that parses a string column as a 64-bit integer, or null if invalid."""
    pattern = f"^{_ASCII_SPACE}([+-]?[0-9]+){_ASCII_SPACE}$"
    return f"try_cast(regexp_extract({column}, '{pattern}', 1) AS BIGINT)"


def strip_text_sql(column: str) -> str:
    """Build SQL that trims leading and trailing whitespace and replaces null with 'nan'."""
    pattern = f"^{_UNICODE_SPACE}|{_UNICODE_SPACE}$"
    return f"coalesce(regexp_replace({column}, '{pattern}', '', 'g'), 'nan')"


def category(rules_table: str = "category_rules") -> str:
    """Build SQL that classifies a row's `categories` text by the first matching keyword rule."""
    return f"""coalesce(
        (SELECT arg_min(r.category, r.rule_order) FROM {rules_table} r
         WHERE contains(lower(categories), r.keyword)),
        'Other Electronics')"""


def build_cleaning_ctes(source: str, prefix: str = "") -> str:
    """Build the `parsed`, `priced`, `bounds` and `clean` CTEs over a raw table."""
    return f"""
    {prefix}parsed AS (
        SELECT *,
            {number("amount_max")} AS actual_price,
            {number("amount_min")} AS discounted_price,
            CASE
                WHEN actual_price IS NULL OR discounted_price IS NULL THEN NULL
                WHEN actual_price != 0 THEN
                    least(greatest((actual_price - discounted_price) / actual_price * 100, 0), 95)
                WHEN discounted_price > 0 THEN 0
                WHEN discounted_price < 0 THEN 95
            END AS discount_percentage,
            CASE WHEN actual_price > -1 THEN ln(1 + actual_price) END AS log_actual_price,
            actual_price / (discount_percentage + 1) AS price_disc_ratio,
            {category()} AS category
        FROM {source}
    ),
    {prefix}priced AS (
        SELECT * FROM {prefix}parsed
        WHERE discount_percentage IS NOT NULL AND discounted_price <= actual_price
    ),
    {prefix}bounds AS (
        SELECT quantile_cont(discounted_price, 0.01::DOUBLE) AS low_bound,
               quantile_cont(discounted_price, 0.99::DOUBLE) AS high_bound
        FROM {prefix}priced
    ),
    {prefix}clean AS (
        SELECT * FROM {prefix}priced
        WHERE discounted_price BETWEEN (SELECT low_bound FROM {prefix}bounds)
                                   AND (SELECT high_bound FROM {prefix}bounds)
    )"""


LISTING_CTES = build_cleaning_ctes("listings")
UPDATE_CTES = build_cleaning_ctes("(SELECT DISTINCT * FROM listing_updates)", "update_")

MENU_CTE = """
    menu AS (
        SELECT category,
               (row_number() OVER (ORDER BY category))::INT AS option_number,
               option_number - 1 AS category_encoded
        FROM (SELECT DISTINCT category FROM clean)
    )"""

MERGED_CTE = """
    merged AS (
        SELECT * FROM (
            SELECT row_id, NULL::BIGINT AS update_id, * EXCLUDE (row_id) FROM listings
            UNION ALL BY NAME
            SELECT * FROM listing_updates WHERE row_id IS NOT NULL
        )
        QUALIFY row_number() OVER (
            PARTITION BY row_id ORDER BY seen_at DESC NULLS LAST, update_id DESC NULLS LAST) = 1
    )"""

REQUEST_VALIDATION_CTES = f"""
    typed AS (
        SELECT DISTINCT request_id, submitted_at,
            {parse_integer_sql("r.category_number")} AS category_number,
            {number("r.actual_price")} AS actual_price,
            {number("r.discount_percentage")} AS discount_percentage,
            {number("r.rating")} AS rating,
            {parse_integer_sql("r.rating_count")} AS rating_count
        FROM price_requests r
    ),
    checked AS (
        SELECT *,
            (category_number >= 1) IS NOT TRUE AS bad_category_number,
            (actual_price >= 1) IS NOT TRUE AS bad_actual_price,
            (discount_percentage BETWEEN 0 AND 90) IS NOT TRUE AS bad_discount_percentage,
            (rating BETWEEN 1 AND 5) IS NOT TRUE AS bad_rating,
            (rating_count >= 0) IS NOT TRUE AS bad_rating_count,
            nullif(concat_ws(',',
                if(bad_category_number, 'category_number', NULL),
                if(bad_actual_price, 'actual_price', NULL),
                if(bad_discount_percentage, 'discount_percentage', NULL),
                if(bad_rating, 'rating', NULL),
                if(bad_rating_count, 'rating_count', NULL)), '') AS errors
        FROM typed
    )"""

FEED_FIELD_CTES = """
    split_lines AS (
        SELECT file_name, line_no,
            CASE WHEN trim(line_text, ' ' || chr(9)) = '' THEN [] ELSE [
                CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
                FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            ] END AS fields
        FROM (
            SELECT * REPLACE (if(line_no = 0, ltrim(line_text, chr(65279)), line_text) AS line_text)
            FROM feed_lines
        )
    ),
    headers AS (
        SELECT file_name, coalesce(any_value(fields) FILTER (line_no = 0), []) AS names,
            len([name FOR name IN [
                'prices.amountMax', 'prices.amountMin', 'prices.condition', 'prices.availability',
                'prices.isSale', 'prices.shipping', 'prices.merchant', 'brand', 'name', 'categories'
            ] IF NOT list_contains(coalesce(any_value(fields) FILTER (line_no = 0), []), name)])
                AS missing_columns
        FROM split_lines GROUP BY file_name
    ),
    records AS (SELECT * FROM split_lines WHERE line_no != 0 AND len(fields) > 0)"""
