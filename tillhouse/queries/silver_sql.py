"""DuckDB reference queries for :mod:`tillhouse.queries.silver`."""

from tillhouse.queries.sql_terms import decimal_sum, lifetime_mart, parse_date
from tillhouse.schemas import LINE_VALUE_COLUMNS


def _parse_amount(column: str) -> str:
    cleaned_expr = f"regexp_replace({column}, '[^0-9.+-]', '', 'g')"
    return rf"CASE WHEN regexp_full_match({cleaned_expr}, '[+-]?\d*\.?\d+') THEN {cleaned_expr}::DOUBLE END"


def _count(column: str) -> str:
    cleaned_expr = f"regexp_replace({column}, '[^0-9+-]', '', 'g')"
    return rf"CASE WHEN regexp_full_match({cleaned_expr}, '[+-]?\d+') THEN try_cast({cleaned_expr} AS INTEGER) END"


_PARSE_EXPRS = {
    "order_date": parse_date("order_date"),
    "ship_date": parse_date("ship_date"),
    "sales": _parse_amount("sales"),
    "quantity": _count("quantity"),
    "discount": _parse_amount("discount"),
    "profit": _parse_amount("profit"),
}


def _clean_column(column: str) -> str:
    if column.endswith("_id"):
        return column
    if column == "postal_code":
        return "if(postal_code LIKE '%.0', postal_code[:-3], postal_code)"
    return _PARSE_EXPRS.get(
        column,
        rf"replace(regexp_replace(trim({column}, ' '), '[ \t-\r]+', ' ', 'g'), chr(160), ' ')",
    )


def clean_fields(source: str) -> str:
    """Build a query that cleans the fields of every row in ``source``, a bronze table or parenthesized subquery."""
    return f"SELECT * REPLACE ({', '.join(f'{_clean_column(name)} AS {name}' for name in LINE_VALUE_COLUMNS)}) FROM {source}"


def deduplicate_lines(
    source: str, key: str = "row_id", recency: str = "order_date DESC, ship_date DESC"
) -> str:
    """Build a query that returns the latest record per key in the silver schema.

    DuckDB sorts nulls last in both ascending and descending order.
    """
    return f"""
    SELECT * EXCLUDE (load_date),
        year(order_date)::INTEGER AS order_year, month(order_date)::INTEGER AS order_month,
        strftime(order_date, '%Y-%m') AS order_ym, (ship_date - order_date)::INTEGER AS ship_days
    FROM ({clean_fields(source)})
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {recency}, load_date DESC, {", ".join(LINE_VALUE_COLUMNS)}) = 1"""


CLEAN_LINES = deduplicate_lines("bronze_lines")

LATEST_PER_ORDER_PRODUCT = deduplicate_lines(
    "(SELECT * EXCLUDE (row_id) FROM bronze_lines)",
    key="order_id, product_id",
    recency="order_date DESC",
)

UNPARSEABLE_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, {name} AS raw_value, count(*) AS row_count,
        min(load_date) AS first_load, max(load_date) AS last_load
    FROM bronze_lines WHERE {name} IS NOT NULL AND ({parse_expr}) IS NULL GROUP BY ALL"""
    for name, parse_expr in _PARSE_EXPRS.items()
)

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(incoming.{name} IS DISTINCT FROM standing.{name}, '{name}', NULL)"
    for name in LINE_VALUE_COLUMNS
)
MERGE_CHANGES = f"""
    SELECT incoming.row_id,
        CASE WHEN standing.row_id IS NULL THEN 'insert' WHEN concat({_CHANGED_COLUMN_EXPRS}) = '' THEN 'unchanged' ELSE 'update'
        END AS action,
        if(standing.row_id IS NULL, '', concat_ws(',', {_CHANGED_COLUMN_EXPRS})) AS changed_columns,
        (incoming.order_date < standing.order_date) IS TRUE AS older
    FROM ({CLEAN_LINES}) AS incoming LEFT JOIN silver_lines AS standing ON incoming.row_id = standing.row_id"""

MERGED_LINES = f"SELECT * FROM silver_lines ANTI JOIN bronze_lines USING (row_id) UNION ALL ({CLEAN_LINES})"

MERGED_LIFETIME_MART = lifetime_mart(f"({MERGED_LINES})")

MONTHLY_TOTALS = f"""
    SELECT order_ym, round({decimal_sum("sales")}, 2)::DOUBLE AS sales,
        round({decimal_sum("profit")}, 2)::DOUBLE AS profit
    FROM silver_lines GROUP BY ALL"""
