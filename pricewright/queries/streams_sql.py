"""DuckDB reference SQL for the final results of the streaming queries that need no model."""

from pricewright.queries.inputs_sql import (
    REQUEST_VALIDATION_CTES,
    LISTING_CTES,
    MERGED_CTE,
    UPDATE_CTES,
)

STREAM_CLEAN_LISTINGS = f"""
WITH {LISTING_CTES}, {UPDATE_CTES}
SELECT update_id, row_id, actual_price, discounted_price, discount_percentage, log_actual_price,
    price_disc_ratio, category
FROM update_priced
WHERE discounted_price BETWEEN (SELECT low_bound FROM bounds) AND (SELECT high_bound FROM bounds)
"""

STREAM_CATEGORY_PRICES = f"""
WITH {LISTING_CTES}
SELECT category, count(*) AS n_listings, avg(discounted_price) AS mean_price,
    min(discounted_price) AS min_price, max(discounted_price) AS max_price
FROM clean GROUP BY category
"""

STREAM_DAILY_PRICES = f"""
WITH {UPDATE_CTES}
SELECT seen_at::DATE AS seen_day, category, count(*) AS n_updates,
    avg(discounted_price) AS mean_price, min(discounted_price) AS min_price,
    max(discounted_price) AS max_price, avg(discount_percentage) AS mean_discount
FROM update_priced WHERE seen_at IS NOT NULL GROUP BY ALL
"""

STREAM_MERGE_UPDATES = f"""
WITH {MERGED_CTE}
SELECT row_id, row_id NOT IN (SELECT row_id FROM listings) AS is_new, update_id, amount_max,
    amount_min, availability, seen_at
FROM merged WHERE row_id IN (SELECT row_id FROM listing_updates)
"""

STREAM_REQUEST_ERRORS = f"""
WITH {REQUEST_VALIDATION_CTES}
SELECT submitted_at::DATE AS request_day, hour(submitted_at)::INT AS request_hour,
    count(*) AS n_requests, count(errors) AS n_invalid, sum(COLUMNS('^bad_')::INT)::BIGINT
FROM checked WHERE submitted_at IS NOT NULL GROUP BY 1, 2
"""
