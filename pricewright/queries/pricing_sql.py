"""DuckDB reference SQL for the pricing queries that do not depend on model predictions."""

from pricewright.queries.inputs_sql import (
    REQUEST_VALIDATION_CTES,
    LISTING_CTES,
    MENU_CTE,
    MERGED_CTE,
    category,
    build_cleaning_ctes,
    strip_text_sql,
)

VALIDATE_REQUESTS = f"""
WITH {REQUEST_VALIDATION_CTES}
SELECT request_id, errors IS NULL AS is_valid, errors FROM checked
"""

_FEATURE_CTES = f"""{LISTING_CTES}, {MENU_CTE}, {REQUEST_VALIDATION_CTES},
    features AS (
        SELECT request_id, category, actual_price, discount_percentage, rating, rating_count,
            category_encoded,
            ln(1 + actual_price) AS log_actual_price,
            actual_price / (discount_percentage + 1) AS price_disc_ratio,
            actual_price * (1 - discount_percentage / 100) AS formula_price
        FROM (
            SELECT *, least(category_number, (SELECT count(*) FROM menu)) AS option_number
            FROM checked WHERE errors IS NULL
        ) LEFT JOIN menu USING (option_number)
    )"""

REQUEST_FEATURES = f"WITH {_FEATURE_CTES} SELECT * FROM features"

REQUEST_MARKET_POSITION = f"""
WITH {_FEATURE_CTES}
SELECT request_id, category, formula_price, count(row_id) AS n_listings,
    count(*) FILTER (formula_price - c.discounted_price > 1e-7) AS n_cheaper,
    coalesce(f.actual_price BETWEEN min(c.actual_price) AND max(c.actual_price), false) AS in_range
FROM features f LEFT JOIN clean c USING (category)
GROUP BY request_id, category, formula_price, f.actual_price
"""

PUBLISH_CATEGORY_MENU = f"""
WITH {LISTING_CTES}, {MENU_CTE}, {MERGED_CTE}, {build_cleaning_ctes("merged", "merged_")},
    next_menu AS (
        SELECT category, (row_number() OVER (ORDER BY category))::INT AS next_option_number
        FROM (
            SELECT DISTINCT {category("draft_rules")} AS category
            FROM (SELECT categories FROM merged_clean)
        )
    )
SELECT * FROM menu FULL JOIN next_menu USING (category)
"""

RECOMMEND_OFFER_PRICES = f"""
WITH {LISTING_CTES},
    named AS (
        SELECT row_id, {strip_text_sql("item_name")} AS product,
            lower({strip_text_sql("item_condition")}) AS item_condition,
            {strip_text_sql("merchant")} AS merchant, discounted_price, seen_at
        FROM clean WHERE item_name IS NOT NULL AND clean.merchant IS NOT NULL
    ),
    standing AS (
        SELECT * EXCLUDE (seen_at) FROM named WHERE product != '' AND merchant != ''
        QUALIFY row_number() OVER (
            PARTITION BY product, item_condition, merchant
            ORDER BY seen_at DESC NULLS LAST, row_id DESC) = 1
    )
SELECT own.row_id, own.product, own.item_condition, own.merchant, own.discounted_price,
    count(rival.row_id) AS n_rivals,
    count(*) FILTER (rival.discounted_price < own.discounted_price) AS n_cheaper,
    min(rival.discounted_price) AS lowest_rival_price,
    median(rival.discounted_price) AS recommended_price
FROM standing own LEFT JOIN standing rival ON rival.product = own.product
    AND rival.item_condition = own.item_condition AND rival.merchant != own.merchant
GROUP BY ALL
"""
