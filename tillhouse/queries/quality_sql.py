"""DuckDB reference queries for :mod:`tillhouse.queries.quality`."""

from tillhouse.queries.gold_sql import WITH_STAR
from tillhouse.queries.sql_terms import (
    BAD_DISCOUNT,
    BAD_QUANTITY,
    MISSING_SALES,
    SALES_AND_PROFIT,
    VIOLATIONS,
)

_GEOGRAPHY_KEY = "country, region, state, city, postal_code"


def _duplicates_sql(table: str, columns: str) -> str:
    return f"(FROM (SELECT {columns}, count(*) AS row_count FROM {table} GROUP BY ALL) WHERE row_count > 1)"


_UNIQUE_COLUMNS = [
    ("dim_date", "date_sk"),
    ("dim_date", "date"),
    ("dim_customer", "customer_sk"),
    ("dim_product", "product_sk"),
    ("dim_region", "region_sk"),
    ("dim_order", "order_sk"),
    ("dim_order", "order_id"),
    ("fact_sales", "fact_sk"),
]
_NOT_NULL_COLUMNS = [
    *_UNIQUE_COLUMNS,
    ("dim_customer", "customer_id"),
    ("dim_product", "product_id"),
    *(
        ("fact_sales", column)
        for column in (
            "order_sk",
            "customer_sk",
            "product_sk",
            "region_sk",
            "order_date",
        )
    ),
]
_TEST_QUERIES = [
    *(
        f"SELECT '{table}', '{name}', 'unique', count({name}) FROM {_duplicates_sql(table, name)}"
        for table, name in _UNIQUE_COLUMNS
    ),
    *(
        f"SELECT '{table}', '{name}', 'not_null', count(*) - count({name}) FROM {table}"
        for table, name in _NOT_NULL_COLUMNS
    ),
]
SCHEMA_TEST_RESULTS = f"""
    {WITH_STAR} SELECT *, failures = 0 AS passed
    FROM ({" UNION ALL ".join(_TEST_QUERIES)}) AS tests(table_name, column_name, test, failures)"""

_FANOUT_ORDERS = """(
    SELECT order_id, count(*) AS cnt_s,
        (SELECT count(*) FROM fact_sales WHERE fact_sales.order_id = silver_lines.order_id) AS cnt_f
    FROM silver_lines WHERE order_id IS NOT NULL GROUP BY order_id
) WHERE cnt_s <> cnt_f"""
LARGEST_FANOUT_ORDERS = (
    f"{WITH_STAR} FROM {_FANOUT_ORDERS} ORDER BY cnt_f DESC, order_id LIMIT 50"
)

_AUDIT_QUERIES = {
    "line_count_mismatch": _FANOUT_ORDERS,
    "duplicate_product": _duplicates_sql("dim_product", "product_id"),
    "duplicate_customer": _duplicates_sql("dim_customer", "customer_id"),
    "duplicate_order": _duplicates_sql("dim_order", "order_id"),
    "duplicate_geography": _duplicates_sql("dim_region", _GEOGRAPHY_KEY),
    "bad_discounts": f"fact_sales WHERE {BAD_DISCOUNT}",
    "bad_qty": f"fact_sales WHERE {BAD_QUANTITY}",
    "sales_null_with_qty": f"fact_sales WHERE {MISSING_SALES}",
}
AUDIT_COUNTS = WITH_STAR + " UNION ALL".join(
    f" SELECT '{audit}' AS audit, count(*) AS findings FROM {from_clause}"
    for audit, from_clause in _AUDIT_QUERIES.items()
)

_MONTHLY_TOTALS_SELECT = f"SELECT strftime(order_date, '%Y-%m') AS year_month, count(*) AS n, {SALES_AND_PROFIT}"
MART_AND_FACT_TOTALS = f"""
    {WITH_STAR}
    SELECT mart.year_month, mart.n AS silver_rows, fact.n AS fact_rows,
        mart.sales AS mart_sales, mart.profit AS mart_profit, fact.sales AS fact_sales, fact.profit AS fact_profit
    FROM ({_MONTHLY_TOTALS_SELECT} FROM silver_lines GROUP BY ALL) AS mart
    JOIN ({_MONTHLY_TOTALS_SELECT} FROM fact_sales GROUP BY ALL) AS fact ON mart.year_month IS NOT DISTINCT FROM fact.year_month"""


def _conflicts_sql(dim: str, *attributes: str) -> str:
    conflict_exprs = ", ".join(
        f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in attributes
    )
    return f"""
    SELECT '{dim}' AS dim, {dim}_id AS natural_key, count(DISTINCT ({", ".join(attributes)})) AS variants,
        concat_ws(',', {conflict_exprs}) AS conflicting_columns, count(*) * (variants - 1) AS extra_rows
    FROM silver_lines WHERE {dim}_id IS NOT NULL GROUP BY {dim}_id HAVING variants > 1"""


CONFLICTING_IDS = f"""
    {_conflicts_sql("product", "category", "sub_category", "product_name")}
    UNION ALL {_conflicts_sql("customer", "customer_name", "segment")}
    UNION ALL {_conflicts_sql("order", "order_date", "ship_date", "ship_mode", "ship_days")}"""

DUPLICATE_NATURAL_KEYS = " UNION ALL ".join(
    f"SELECT '{dim}' AS dim, {dim}_id AS natural_key, row_count FROM {_duplicates_sql(f'star_{dim}', f'{dim}_id')}"
    for dim in ("product", "customer", "order")
)

TOP_DUPLICATE_GEOGRAPHIES = f"""
    FROM {_duplicates_sql("star_region", _GEOGRAPHY_KEY)}
    ORDER BY row_count DESC, {_GEOGRAPHY_KEY.replace(",", " NULLS FIRST,")} NULLS FIRST LIMIT 50"""

ORPHANED_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{dim}_sk' AS foreign_key, {dim}_sk AS missing_sk, count(*) AS fact_rows
    FROM star_fact ANTI JOIN star_{dim} USING ({dim}_sk) WHERE {dim}_sk IS NOT NULL GROUP BY ALL"""
    for dim in ("order", "customer", "product", "region")
)

ROWS_WITH_INVALID_DISCOUNT = f"FROM star_fact WHERE {BAD_DISCOUNT}"
LARGEST_SUSPICIOUS_QUANTITIES = (
    f"FROM star_fact WHERE {BAD_QUANTITY} ORDER BY quantity DESC, fact_sk LIMIT 50"
)
ROWS_WITHOUT_SALES = f"FROM star_fact WHERE {MISSING_SALES}"
VIOLATION_COUNTS = f"SELECT {VIOLATIONS} FROM star_fact"
