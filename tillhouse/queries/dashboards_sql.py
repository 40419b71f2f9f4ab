"""DuckDB reference queries for :mod:`tillhouse.queries.dashboards`."""

from tillhouse.queries.gold_sql import LIFETIME_MART
from tillhouse.queries.sql_terms import MARGIN, SALES_AND_PROFIT, decimal_sum, exact_sum

HEADLINE_KPIS = f"""
    SELECT *, sales / nullif(orders, 0) AS avg_order_value
    FROM (SELECT {SALES_AND_PROFIT}, count(DISTINCT order_id) AS orders FROM star_fact)"""

STATE_TOTALS = f"""
    SELECT region, country, state, {SALES_AND_PROFIT}, count(DISTINCT order_id) AS orders, {MARGIN} AS margin_pct
    FROM star_fact LEFT JOIN star_region USING (region_sk) GROUP BY ALL"""

REGION_CATEGORY_MATRIX = f"""
    WITH sold AS (
        SELECT region, category, sales, profit
        FROM star_fact LEFT JOIN star_region USING (region_sk) LEFT JOIN star_product USING (product_sk)
    ),
    cells AS (SELECT region, unnest((SELECT list(DISTINCT category) FROM sold)) AS category FROM sold GROUP BY region)
    SELECT region, category, {SALES_AND_PROFIT}, {MARGIN} AS margin_pct
    FROM (FROM sold UNION ALL BY NAME FROM cells) GROUP BY ALL"""

SEGMENT_VALUES = f"""
    SELECT segment, count(*) AS customers, {exact_sum("sales")} AS total_sales,
        {exact_sum("sales")} / count(sales) AS mean_sales
    FROM ({LIFETIME_MART}) GROUP BY ALL"""

SHIP_MODE_TOTALS = f"""
    SELECT ship_mode, {SALES_AND_PROFIT}, count(DISTINCT star_fact.order_id) AS orders, avg(ship_days) AS avg_ship_days
    FROM star_fact LEFT JOIN star_order USING (order_sk) GROUP BY ALL"""

GAP_FILLED_MONTHS = f"""
    WITH months AS (
        SELECT unnest(generate_series(date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH)) AS start
        FROM star_fact
    )
    SELECT strftime(start, '%Y-%m') AS year_month, count(order_date) AS fact_rows,
        coalesce({exact_sum("sales")}, 0) AS sales, coalesce({exact_sum("profit")}, 0) AS profit
    FROM months LEFT JOIN star_fact ON date_trunc('month', order_date) = start GROUP BY ALL"""

WEST_2017_TOTALS = f"""
    SELECT 'West' AS region, 2017 AS year, count(*) AS fact_rows, {SALES_AND_PROFIT}
    FROM star_fact JOIN star_region USING (region_sk) WHERE star_region.region = 'West' AND year(order_date) = 2017"""

FURNITURE_VS_TECHNOLOGY = f"""
    SELECT region, a::DOUBLE AS sales_a, b::DOUBLE AS sales_b, (a - b)::DOUBLE AS difference
    FROM (
        SELECT region, {decimal_sum("sales")} FILTER (category = 'Furniture') AS a,
            {decimal_sum("sales")} FILTER (category = 'Technology') AS b
        FROM star_fact JOIN star_product USING (product_sk) LEFT JOIN star_region USING (region_sk)
        WHERE category IN ('Furniture', 'Technology') GROUP BY ALL
    )"""

SEGMENT_GROWTH = f"""
    WITH years AS (
        SELECT segment, year(order_date)::INT AS year, {exact_sum("sales")} AS sales
        FROM star_fact JOIN star_customer USING (customer_sk)
        WHERE segment IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
    ),
    compared AS (
        SELECT *, (sales - prior_sales) / nullif(prior_sales, 0) AS growth
        FROM years LEFT JOIN (SELECT segment, year + 1 AS year, sales AS prior_sales FROM years) USING (segment, year)
    )
    SELECT *, if(growth IS NULL, NULL, rank() OVER (PARTITION BY year ORDER BY growth DESC))::INT AS growth_rank
    FROM compared"""

TOP_SOUTH_CUSTOMERS = f"""
    SELECT row_number() OVER (ORDER BY profit DESC, customer_id)::INT AS position, *
    FROM (
        SELECT customer_id, min(customer_name) AS customer_name, {exact_sum("profit")} AS profit
        FROM star_fact JOIN star_region USING (region_sk) JOIN star_customer USING (customer_sk)
        WHERE region = 'South' AND customer_id IS NOT NULL AND profit IS NOT NULL GROUP BY ALL
    )
    ORDER BY position LIMIT 5"""
