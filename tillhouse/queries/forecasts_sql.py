"""DuckDB reference queries for the :mod:`tillhouse.queries.forecasts` jobs that do not need a fitted model."""

from tillhouse.queries.sql_terms import exact_sum

TRAINING_MONTHS = f"""
    WITH months AS (
        SELECT region, category, year(order_date)::INT AS year, month(order_date)::INT AS month,
            coalesce({exact_sum("sales")}, 0) AS sales
        FROM silver_lines WHERE order_date IS NOT NULL GROUP BY ALL
    )
    SELECT *, lag(sales) OVER newest_first AS next_month_sales,
        if(5 * (row_number() OVER newest_first - 2) < count(*) OVER series - 1, 'test', 'train') AS split
    FROM months
    WINDOW series AS (PARTITION BY region, category), newest_first AS (series ORDER BY year DESC, month DESC)
    QUALIFY next_month_sales IS NOT NULL"""

NAIVE_BASELINE_METRICS = f"""
    SELECT region, category, count(*) AS test_rows,
        1 - avg((next_month_sales - sales) ** 2) / nullif(var_pop(next_month_sales), 0) AS r2,
        sqrt(avg((next_month_sales - sales) ** 2)) AS rmse
    FROM ({TRAINING_MONTHS}) WHERE split = 'test' GROUP BY ALL"""
