"""DuckDB reference SQL for the model queries that do not depend on random sampling."""

from pricewright.queries.inputs_sql import LISTING_CTES

_ERROR_METRICS = """
    avg(abs(e)) AS mae,
    sqrt(avg(e * e)) AS rmse,
    100 * avg(abs(e) / greatest(abs(y), pow(2, -52))) AS mape"""

TABLE_SHAPE = f"""
WITH {LISTING_CTES}
SELECT (SELECT count(*) FROM listings) AS raw_rows,
    (SELECT count(*)::INT FROM (DESCRIBE listings)) AS raw_columns,
    count(*) AS clean_rows,
    4 * count(log_actual_price) // 5 AS train_rows,
    count(log_actual_price) - train_rows AS test_rows
FROM clean
"""

BASELINE_ERRORS = f"""
WITH {LISTING_CTES},
    baselines AS (SELECT unnest(['list_price', 'formula', 'category_discount']) AS baseline),
    guesses AS (
        SELECT discounted_price AS y, actual_price AS list_price,
            actual_price * (1 - discount_percentage / 100) AS formula,
            actual_price * (1 - avg(discount_percentage) OVER (PARTITION BY category) / 100)
                AS category_discount
        FROM clean
    ),
    errors AS (
        SELECT baseline, y, if(abs(y - p) < 1e-6, 0, y - p) AS e
        FROM guesses UNPIVOT (p FOR baseline IN (list_price, formula, category_discount))
    )
SELECT baseline, count(y) AS n_listings,
    CASE WHEN count(y) < 2 THEN NULL
         WHEN min(y) = max(y) THEN if(max(abs(e)) = 0, 100, 0)
         ELSE 100 * (1 - avg(e * e) / var_pop(y)) END AS r2,
    {_ERROR_METRICS}
FROM baselines LEFT JOIN errors USING (baseline) GROUP BY baseline
"""

CATEGORY_PRICE_LINES = f"""
WITH {LISTING_CTES},
    points AS (SELECT category, actual_price AS x, discounted_price AS y FROM clean),
    lines AS (
        SELECT category, if(min(x) = max(x), 0, regr_slope(y, x)) AS slope,
            avg(y) - slope * avg(x) AS level
        FROM points GROUP BY category
    ),
    fits AS (
        SELECT category, count(*) AS n_listings, slope, level,
            avg(pow(y - level - slope * x, 2)) AS mse,
            CASE WHEN count(*) < 2 THEN NULL WHEN min(y) = max(y) THEN 100
                 ELSE 100 * (1 - mse / var_pop(y)) END AS explained
        FROM points JOIN lines USING (category) GROUP BY category, slope, level
    )
SELECT category, n_listings, slope, if(abs(level) < 1e-4, 0, level) AS intercept,
    if(abs(explained) < 1e-4, 0, explained) AS r2, if(sqrt(mse) < 1e-4, 0, sqrt(mse)) AS rmse
FROM fits
"""

MONTHLY_BACKTEST = f"""
WITH {LISTING_CTES},
    dated AS (
        SELECT date_trunc('month', seen_at)::DATE AS month_start, actual_price AS a,
            log_actual_price AS b, discounted_price AS y
        FROM clean WHERE seen_at IS NOT NULL AND actual_price > -1
    ),
    fits AS (
        SELECT m.month_start, count(*) AS train_rows,
            var_pop(a) * var_pop(b) - pow(covar_pop(a, b), 2) AS determinant,
            (covar_pop(a, y) * var_pop(b) - covar_pop(b, y) * covar_pop(a, b)) / determinant AS wa,
            (covar_pop(b, y) * var_pop(a) - covar_pop(a, y) * covar_pop(a, b)) / determinant AS wb,
            avg(y) - wa * avg(a) - wb * avg(b) AS level
        FROM (SELECT DISTINCT month_start FROM dated) m
        JOIN dated earlier ON earlier.month_start < m.month_start
        GROUP BY m.month_start HAVING count(DISTINCT a) >= 3
    ),
    errors AS (
        SELECT month_start, train_rows, y, y - (level + wa * a + wb * b) AS miss,
            if(abs(miss) < 1e-6, 0, miss) AS e
        FROM dated JOIN fits USING (month_start)
    )
SELECT month_start, train_rows, count(*) AS test_rows, {_ERROR_METRICS}
FROM errors GROUP BY month_start, train_rows
"""
