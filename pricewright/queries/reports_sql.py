"""DuckDB reference SQL for the expected results of the report queries."""

from pricewright.queries.inputs_sql import (
    LISTING_CTES,
    UPDATE_CTES,
    category,
    strip_text_sql,
)

MISSING_VALUE_PROFILE = """
SELECT unnest([
    {field_label: 'original_price', source_column: 'amount_max', kind: 'numeric',
     missing_rows: count(*) - count(amount_max)},
    ('discounted_price', 'amount_min', 'numeric', count(*) - count(amount_min)),
    ('purchased_last_month', 'shipping', 'numeric', count(*) - count(shipping)),
    ('product_rating', NULL, 'numeric', count(*)),
    ('total_reviews', NULL, 'numeric', count(*)),
    ('product_category', 'categories', 'categorical', count(*) - count(categories)),
    ('is_best_seller', 'is_sale', 'categorical', count(*) - count(is_sale)),
    ('is_sponsored', 'merchant', 'categorical', count(*) - count(merchant)),
    ('has_coupon', 'item_condition', 'categorical', count(*) - count(item_condition)),
    ('buy_box_availability', 'availability', 'categorical', count(*) - count(availability))
], recursive := true)
FROM listings
"""

CATEGORY_COUNTS = f"""
WITH {LISTING_CTES}
SELECT category, count(*) AS n_listings,
    (row_number() OVER (ORDER BY count(*), category))::INT AS sort_position
FROM clean GROUP BY category
"""

CATEGORY_MEAN_PRICE = f"""
WITH {LISTING_CTES}
SELECT category, avg(discounted_price) AS mean_price,
    (row_number() OVER (ORDER BY avg(discounted_price), category))::INT AS sort_position
FROM clean GROUP BY category
"""

_OUTLIER_BOUNDS_CTE = """
    fenced AS (
        SELECT *,
            quantile_cont(discounted_price, 0.25) OVER (PARTITION BY category) AS q1,
            quantile_cont(discounted_price, 0.75) OVER (PARTITION BY category) AS q3,
            q1 - 1.5 * (q3 - q1) AS low_fence,
            q3 + 1.5 * (q3 - q1) AS high_fence,
            CASE WHEN discounted_price < low_fence - 1e-6 THEN 'low'
                 WHEN discounted_price > high_fence + 1e-6 THEN 'high' END AS side
        FROM clean
    )"""

CATEGORY_PRICE_BOXES = f"""
WITH {LISTING_CTES}, {_OUTLIER_BOUNDS_CTE}
SELECT category, count(*) AS n_listings, q1, median(discounted_price) AS median_price, q3,
    least(min(discounted_price) FILTER (side IS NULL), q1) AS low_whisker,
    greatest(max(discounted_price) FILTER (side IS NULL), q3) AS high_whisker,
    count(side) AS n_outliers,
    (row_number() OVER (ORDER BY round(median(discounted_price), 6), category))::INT
        AS sort_position
FROM fenced GROUP BY category, q1, q3
"""

CATEGORY_PRICE_OUTLIERS = f"""
WITH {LISTING_CTES}, {_OUTLIER_BOUNDS_CTE}
SELECT row_id, category, discounted_price, side, if(side = 'low', low_fence, high_fence) AS fence
FROM fenced WHERE side IS NOT NULL
"""

PRICE_HISTOGRAM = f"""
WITH {LISTING_CTES},
    ends AS (
        SELECT if(min(discounted_price) = max(discounted_price), 0.5, 0) AS margin,
            min(discounted_price) - margin AS lo, max(discounted_price) + margin AS hi
        FROM clean HAVING count(*) > 0
    ),
    bins AS (
        SELECT bin::INT AS bin, lo + bin * ((hi - lo) / 60) AS lower_edge,
            if(bin = 59, hi, lo + (bin + 1) * ((hi - lo) / 60)) AS upper_edge
        FROM (SELECT *, unnest(range(60)) AS bin FROM ends)
    )
SELECT bin, lower_edge, upper_edge, count(discounted_price) AS n_listings
FROM bins LEFT JOIN clean
    ON discounted_price >= lower_edge AND (discounted_price < upper_edge OR bin = 59)
GROUP BY ALL
"""

BRAND_PRICE_SUMMARY = f"""
WITH {LISTING_CTES},
    usual AS (SELECT category, median(discounted_price) AS usual_price FROM clean GROUP BY ALL)
SELECT {strip_text_sql("brand")} AS brand, category, count(*) AS n_listings,
    avg(discounted_price) AS mean_price,
    median(discounted_price) AS median_price,
    avg(discount_percentage) AS mean_discount,
    median_price / nullif(any_value(usual_price), 0) AS price_index
FROM clean JOIN usual USING (category) GROUP BY 1, 2
"""

DISCOUNT_CUBE = f"""
WITH {LISTING_CTES},
    normal AS (
        SELECT * REPLACE (
            lower({strip_text_sql("item_condition")}) AS item_condition,
            lower({strip_text_sql("is_sale")}) AS is_sale)
        FROM clean
    )
SELECT category, item_condition, is_sale, count(*) AS n_listings,
    count(*) FILTER (discounted_price < actual_price) AS n_discounted,
    avg(discounted_price) AS mean_price,
    avg(discount_percentage) AS mean_discount
FROM normal GROUP BY CUBE (category, item_condition, is_sale) HAVING count(*) > 0
"""

CATEGORY_CORRELATIONS = f"""
WITH {LISTING_CTES},
    observed AS (
        SELECT row_id, category, unnest(range(5)) AS place,
            unnest(['discounted_price', 'actual_price', 'discount_percentage', 'log_actual_price',
                    'price_disc_ratio']) AS variable,
            unnest([discounted_price, actual_price, discount_percentage, log_actual_price,
                    price_disc_ratio]) AS x
        FROM clean
    ),
    paired AS (
        SELECT a.category, a.variable AS variable_a, b.variable AS variable_b,
            a.x + 0 * b.x AS x, b.x + 0 * a.x AS y
        FROM observed a JOIN observed b ON a.row_id = b.row_id AND a.place < b.place
    )
SELECT category, variable_a, variable_b, count(x) AS n_pairs,
    CASE WHEN min(x) < max(x) AND min(y) < max(y)
         THEN if(abs(corr(x, y)) < 1e-6, 0, corr(x, y)) END AS correlation
FROM paired GROUP BY ALL
"""

MONTHLY_PRICE_TREND = f"""
WITH {LISTING_CTES},
    months AS (
        SELECT category, date_trunc('month', seen_at)::DATE AS month_start, count(*) AS n_listings,
            median(discounted_price) AS median_price, avg(discount_percentage) AS mean_discount
        FROM clean WHERE seen_at IS NOT NULL GROUP BY ALL
    )
SELECT m.*, m.median_price / nullif(p.median_price, 0) AS median_ratio
FROM months m LEFT JOIN months p
    ON m.category = p.category AND m.month_start = p.month_start + INTERVAL 1 MONTH
"""

REPEATED_OUTLIER_TRIM = f"""
WITH RECURSIVE {LISTING_CTES},
    trims AS (
        SELECT category, 0 AS n_rounds, count(*) AS priced_rows, list(discounted_price) AS prices
        FROM priced GROUP BY category
        UNION ALL
        SELECT category, n_rounds + 1, priced_rows, kept FROM (
            SELECT *, [p FOR p IN prices
                       IF p BETWEEN q1 - 1.5 * (q3 - q1) - 1e-6 AND q3 + 1.5 * (q3 - q1) + 1e-6]
                AS kept
            FROM (
                SELECT *, list_aggregate(prices, 'quantile_cont', 0.25) AS q1,
                    list_aggregate(prices, 'quantile_cont', 0.75) AS q3
                FROM trims
            )
        ) WHERE len(kept) < len(prices)
    )
SELECT category, priced_rows, len(prices) AS kept_rows, n_rounds, list_min(prices) AS min_price,
    list_median(prices) AS median_price, list_max(prices) AS max_price
FROM trims QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY category)
"""

PRICE_DRIFT = f"""
WITH {LISTING_CTES}, {UPDATE_CTES},
    observed AS (
        SELECT category, is_new,
            unnest(['actual_price', 'discounted_price', 'discount_percentage']) AS feature,
            unnest([actual_price, discounted_price, discount_percentage]) AS x
        FROM (
            SELECT *, 0 AS is_new FROM priced
            UNION ALL BY NAME
            SELECT *, 1 AS is_new FROM update_priced
        )
    ),
    shares AS (
        SELECT *,
            sum(1 - is_new) OVER upto / nullif(sum(1 - is_new) OVER whole, 0) AS old_share,
            sum(is_new) OVER upto / nullif(sum(is_new) OVER whole, 0) AS new_share
        FROM observed
        WINDOW whole AS (PARTITION BY category, feature),
            upto AS (PARTITION BY category, feature ORDER BY x)
    )
SELECT category, feature, sum(1 - is_new)::BIGINT AS n_old, sum(is_new)::BIGINT AS n_new,
    max(abs(old_share - new_share)) AS max_gap
FROM shares GROUP BY ALL
"""

KEYWORD_RULE_AUDIT = """
WITH hits AS (
    SELECT rule_order,
        min(rule_order) OVER (PARTITION BY row_id) AS winning_rule,
        arg_min(category, rule_order) OVER (PARTITION BY row_id) AS winning_category
    FROM listings JOIN category_rules ON contains(lower(categories), keyword)
)
SELECT rule_order, category, keyword, count(winning_rule) AS n_matched,
    count(*) FILTER (winning_rule = rule_order) AS n_decided,
    count(*) FILTER (winning_category != category) AS n_lost
FROM category_rules LEFT JOIN hits USING (rule_order) GROUP BY ALL
"""

RULE_CHANGE_IMPACT = f"""
SELECT old_category, new_category, count(*) AS n_listings,
    count(*) / sum(count(*)) OVER (PARTITION BY old_category) AS share_of_old
FROM (
    SELECT {category()} AS old_category, {category("draft_rules")} AS new_category FROM listings
)
GROUP BY old_category, new_category
"""

UNCLASSIFIED_TAGS = f"""
WITH pieces AS (
        SELECT row_id, unnest(string_split(lower(categories), ',')) AS piece,
            NOT EXISTS (SELECT 1 FROM category_rules WHERE contains(lower(categories), keyword))
                AS unclassified
        FROM listings
    ),
    tags AS (SELECT DISTINCT row_id, unclassified, {strip_text_sql("piece")} AS tag FROM pieces)
SELECT tag, count(*) FILTER (unclassified) AS n_unclassified, count(*) AS n_listings,
    n_unclassified / n_listings AS unclassified_share
FROM tags WHERE tag != '' GROUP BY tag HAVING n_unclassified > 0
"""
