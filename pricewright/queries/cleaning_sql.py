"""DuckDB reference SQL for the cleaning queries."""

from pricewright.queries.inputs_sql import (
    FEED_FIELD_CTES,
    LISTING_CTES,
    MENU_CTE,
    MERGED_CTE,
    build_cleaning_ctes,
    strip_text_sql,
)

FEED_FILE_AUDIT = f"""
WITH {FEED_FIELD_CTES}
SELECT file_name,
    len([n FOR n IN names IF n != '' AND n NOT LIKE 'Unnamed%'])::INT AS named_columns,
    len([n FOR n IN names IF n = '' OR n LIKE 'Unnamed%'])::INT AS unnamed_columns,
    missing_columns::INT AS missing_columns,
    count(fields) AS n_records,
    count(*) FILTER (len(fields) > len(names)) AS long_records,
    count(*) FILTER (len(fields) < len(names)) AS short_records,
    count(*) FILTER (len(fields) <= len(names) AND missing_columns = 0) AS loaded_rows
FROM headers LEFT JOIN records USING (file_name)
GROUP BY file_name, names, missing_columns
"""

PARSE_PRICES = f"""
WITH {LISTING_CTES}
SELECT row_id, actual_price, discounted_price, discount_percentage, log_actual_price,
    price_disc_ratio
FROM parsed
"""

NORMALIZE_LISTING_TEXT = f"""
SELECT row_id,
    lower({strip_text_sql("item_condition")}) AS item_condition,
    lower({strip_text_sql("availability")}) AS availability,
    lower({strip_text_sql("is_sale")}) AS is_sale,
    {strip_text_sql("brand")} AS brand,
    {strip_text_sql("item_name")} AS product_name,
    {strip_text_sql("categories")} AS categories_raw
FROM listings
"""

CLASSIFY_LISTINGS = """
SELECT row_id,
    coalesce(arg_min(category, rule_order), 'Other Electronics') AS category,
    min(rule_order) AS rule_order
FROM listings LEFT JOIN category_rules ON contains(lower(categories), keyword)
GROUP BY row_id
"""

PRICE_PERCENT_RANK = f"""
WITH {LISTING_CTES}
SELECT row_id, actual_price,
    CASE WHEN actual_price IS NOT NULL THEN
        (rank() OVER (ORDER BY actual_price NULLS LAST)
            + (count(*) OVER (PARTITION BY actual_price) - 1) / 2) / count(actual_price) OVER ()
    END AS price_rank
FROM parsed
"""

_REJECTION_REASON_CTE = """
    judged AS (
        SELECT *, CASE
            WHEN amount_max IS NULL OR amount_min IS NULL THEN 'missing_amount'
            WHEN actual_price IS NULL OR discounted_price IS NULL THEN 'bad_amount'
            WHEN actual_price = 0 AND discounted_price = 0 THEN 'both_zero'
            WHEN discounted_price > actual_price THEN 'above_list_price'
            WHEN discounted_price < (SELECT low_bound FROM bounds) THEN 'too_low'
            WHEN discounted_price > (SELECT high_bound FROM bounds) THEN 'too_high'
        END AS reason
        FROM parsed
    )"""

LISTING_REJECTIONS = f"""
WITH {LISTING_CTES}, {_REJECTION_REASON_CTE}
SELECT row_id, reason, actual_price, discounted_price FROM judged WHERE reason IS NOT NULL
"""

CLEANING_FUNNEL = f"""
WITH {LISTING_CTES}
SELECT (SELECT count(*) FROM parsed) AS raw_rows,
    (SELECT count(discount_percentage) FROM parsed) AS complete_rows,
    (SELECT count(*) FROM priced) AS priced_rows,
    (SELECT low_bound FROM bounds) AS low_bound,
    (SELECT high_bound FROM bounds) AS high_bound,
    count(*) AS clean_rows,
    min(discounted_price) AS min_price,
    max(discounted_price) AS max_price
FROM clean
"""

MERCHANT_DATA_QUALITY = f"""
WITH {LISTING_CTES}, {_REJECTION_REASON_CTE}
SELECT {strip_text_sql("merchant")} AS merchant,
    count(*) AS n_listings,
    count(*) FILTER (discount_percentage IS NULL) AS n_incomplete,
    count(*) FILTER (reason = 'above_list_price') AS n_above_list,
    count(*) FILTER (reason LIKE 'too_%') AS n_trimmed,
    count(*) FILTER (reason IS NULL) AS n_clean,
    n_clean / n_listings AS clean_share
FROM judged GROUP BY 1
"""

CATEGORY_OPTIONS = f"WITH {LISTING_CTES}, {MENU_CTE} SELECT * FROM menu"

MERGE_LISTING_UPDATES = f"WITH {MERGED_CTE} SELECT * FROM merged"

REFRESH_CLEAN_LISTINGS = f"""
WITH {LISTING_CTES}, {MERGED_CTE}, {build_cleaning_ctes("merged", "merged_")}
SELECT row_id,
    CASE WHEN b.category IS NULL THEN 'added' WHEN a.category IS NULL THEN 'removed'
         ELSE 'changed' END AS change_kind,
    b.actual_price AS old_list_price, b.discounted_price AS old_price, b.category AS old_category,
    a.actual_price AS new_list_price, a.discounted_price AS new_price, a.category AS new_category
FROM clean b FULL JOIN merged_clean a USING (row_id)
WHERE b.actual_price IS DISTINCT FROM a.actual_price
    OR b.discounted_price IS DISTINCT FROM a.discounted_price
    OR b.category IS DISTINCT FROM a.category
"""
