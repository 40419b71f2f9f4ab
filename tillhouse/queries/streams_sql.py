"""DuckDB batch queries over the full input that reproduce the final results of :mod:`tillhouse.queries.streams`."""

from tillhouse.queries.silver_sql import CLEAN_LINES, clean_fields
from tillhouse.queries.sql_terms import VIOLATIONS, monthly_mart

DEDUPLICATED_MONTHLY_MART = monthly_mart(f"({CLEAN_LINES})")

COUNTS_PER_LOAD = f"""
    SELECT load_date, count(*) AS row_count, count(*) - count(row_id) AS null_row_ids,
        count(*) - count(order_date) AS undated, {VIOLATIONS}
    FROM ({clean_fields("bronze_lines")}) GROUP BY ALL"""
