"""DuckDB reference queries for :mod:`tillhouse.queries.gold`."""

from tillhouse.queries.sql_terms import lifetime_mart, monthly_mart


def _dense_key(hash_exprs: str, tiebreakers: str) -> str:
    nulls_first = ", ".join(
        f"{column} NULLS FIRST" for column in tiebreakers.split(", ")
    )
    return f"row_number() OVER (ORDER BY sha256(concat_ws('||', {hash_exprs})), {nulls_first})"


def _dimension_sql(surrogate_key: str, columns: str, *blank_if_null: str) -> str:
    column_names = columns.split(", ")
    hash_exprs = ", ".join(
        f"coalesce({name}::VARCHAR, '')" if name in blank_if_null else name
        for name in column_names
    )
    return f"SELECT {_dense_key(hash_exprs, columns)} AS {surrogate_key}, {columns} FROM silver_lines GROUP BY {columns}"


DIM_CUSTOMER = _dimension_sql(
    "customer_sk", "customer_id, customer_name, segment", "segment"
)
DIM_PRODUCT = _dimension_sql(
    "product_sk", "product_id, category, sub_category, product_name"
)
DIM_REGION = _dimension_sql(
    "region_sk", "country, region, state, city, postal_code", "postal_code"
)

DIM_ORDER = f"""
    SELECT *, CASE
        WHEN ship_days > 5 THEN '6+ days' WHEN ship_days > 2 THEN '3-5 days' WHEN ship_days <= 2 THEN '0-2 days'
        ELSE 'Unknown' END AS ship_speed_bucket
    FROM ({_dimension_sql("order_sk", "order_id, order_date, ship_date, ship_mode, ship_days", "ship_mode", "ship_days")})
"""

DIM_DATE = f"""
    SELECT {_dense_key("day", "day")} AS date_sk, day AS date, year(day)::INT AS year, quarter(day)::INT AS quarter,
        'Q' || quarter(day) AS quarter_label, month(day)::INT AS month, monthname(day) AS month_name,
        strftime(day, '%Y-%m') AS year_month, week(day)::INT AS week_of_year, day(day)::INT AS day_of_month,
        strftime(day, '%a') AS weekday_name, (isodow(day) <= 5)::INT AS is_weekday
    FROM (
        SELECT unnest(generate_series(
            ifnull(min(order_date), DATE '2013-01-01'), ifnull(max(order_date), DATE '2018-12-31'), INTERVAL 1 DAY
        ))::DATE AS day
        FROM silver_lines
    )"""

_FOREIGN_KEYS = "order_sk, customer_sk, product_sk, region_sk"
_LINES_WITH_DIMENSION_KEYS = f"""
    SELECT lines.*, {_FOREIGN_KEYS}
    FROM (
        SELECT *, coalesce(postal_code, '') AS postal_text, row_number() OVER () AS line_no FROM silver_lines
    ) AS lines
    LEFT JOIN (SELECT order_id, order_sk FROM ({DIM_ORDER})) USING (order_id)
    LEFT JOIN (SELECT customer_id, customer_sk FROM ({DIM_CUSTOMER})) USING (customer_id)
    LEFT JOIN (SELECT product_id, product_sk FROM ({DIM_PRODUCT})) USING (product_id)
    LEFT JOIN (SELECT *, coalesce(postal_code, '') AS postal_text FROM ({DIM_REGION}))
        USING (country, region, state, city, postal_text)"""


def _fact_sql(source_query: str) -> str:
    return f"""
    SELECT {_dense_key("row_id, order_id, product_id, order_date", _FOREIGN_KEYS)} AS fact_sk, {_FOREIGN_KEYS},
        row_id, order_id, order_date, order_year, order_month, order_ym, ship_date, ship_days,
        sales, quantity, discount, profit
    FROM ({source_query})"""


FACT = _fact_sql(_LINES_WITH_DIMENSION_KEYS)
FACT_ONE_PER_LINE = _fact_sql(
    f"{_LINES_WITH_DIMENSION_KEYS} QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY {_FOREIGN_KEYS}) = 1"
)

MONTHLY_MART = monthly_mart("silver_lines")
LIFETIME_MART = lifetime_mart("silver_lines")

STAR_TABLES = {
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_region": DIM_REGION,
    "dim_order": DIM_ORDER,
    "fact_sales": FACT,
}
WITH_STAR = "WITH " + ", ".join(
    f"{name} AS ({query})" for name, query in STAR_TABLES.items()
)

_INVENTORY_QUERIES = [
    *(
        f"SELECT '{name}', 'table', count(*), nullif(count(*), 0) FROM {name}"
        for name in STAR_TABLES
    ),
    *(
        f"SELECT 'v_{name}', 'view', count(*), nullif(count(*), 0) FROM {name}"
        for name in STAR_TABLES
    ),
    f"SELECT 'agg_monthly_region_product', 'table', count(*), NULL FROM ({MONTHLY_MART})",
    f"SELECT 'agg_customer_lifetime', 'table', count(*), NULL FROM ({LIFETIME_MART})",
]
INVENTORY = f"{WITH_STAR} FROM ({' UNION ALL '.join(_INVENTORY_QUERIES)}) AS objects(object_name, kind, row_count, max_key)"
