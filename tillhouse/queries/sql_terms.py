"""DuckDB SQL fragments shared by the ``*_sql`` modules."""


def decimal_sum(amount: str) -> str:
    """Return SQL that sums an amount as a decimal."""
    return f"sum(({amount})::DECIMAL(38, 6))"


def exact_sum(amount: str) -> str:
    """Return SQL that sums an amount as a decimal and casts the result to a double."""
    return f"{decimal_sum(amount)}::DOUBLE"


SALES_AND_PROFIT = f"{exact_sum('sales')} AS sales, {exact_sum('profit')} AS profit"
MARGIN = f"{exact_sum('profit')} / nullif({exact_sum('sales')}, 0)"

BAD_DISCOUNT = "discount < 0 OR discount > 1"
BAD_QUANTITY = "quantity <= 0 OR quantity > 100"
MISSING_SALES = "sales IS NULL AND quantity IS NOT NULL"
VIOLATIONS = f"""
    count(*) FILTER ({BAD_DISCOUNT}) AS bad_discounts,
    count(*) FILTER ({BAD_QUANTITY}) AS bad_qty,
    count(*) FILTER ({MISSING_SALES}) AS sales_null_with_qty"""


def parse_date(text: str) -> str:
    """Return SQL that parses a ``yyyy-MM-dd`` or ``M/d/yyyy`` date string, yielding null if it is invalid."""
    trimmed = f"trim({text}, ' ')"
    return rf"""CASE
        WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({trimmed}, '%Y-%m-%d')
        WHEN regexp_full_match({trimmed}, '\d\d?/\d\d?/\d{{4}}') THEN try_strptime({trimmed}, '%m/%d/%Y')
    END::DATE"""


def parse_csv_lines(archive: str, text: str) -> str:
    """Return SQL that parses an archive's non-blank lines into ``(file_name, line_no, fields)``.

    Empty fields become nulls.
    """
    return rf"""
    SELECT file_name, line_no, [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM (
        SELECT file_name, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT file_name, string_split_regex({text}, '\r?\n') AS lines FROM {archive})
    )
    WHERE regexp_matches(line, '\S')"""


def monthly_mart(source: str) -> str:
    """Return the monthly mart SQL for a table or parenthesised subquery of silver lines."""
    return f"""
    SELECT strftime(order_date, '%Y-%m') AS year_month, region, category, sub_category,
        {SALES_AND_PROFIT}, sum(quantity)::BIGINT AS units, {MARGIN} AS margin_pct
    FROM {source} GROUP BY ALL"""


def lifetime_mart(source: str) -> str:
    """Return the customer lifetime mart SQL for a table or parenthesised subquery of silver lines.

    The margin is rounded using integer arithmetic.
    """
    return f"""
    SELECT * EXCLUDE (s, p), round(s, 2)::DOUBLE AS sales, round(p, 2)::DOUBLE AS profit,
        sign(p) * sign(s) * (((abs(p) * 1000000)::HUGEINT * 20000 // nullif((abs(s) * 1000000)::HUGEINT, 0) + 1) // 2)
            / 10000 AS margin_pct
    FROM (
        SELECT customer_id, customer_name, segment,
            min(order_date) AS first_order_date, max(order_date) AS last_order_date,
            count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units,
            {decimal_sum("sales")} AS s, {decimal_sum("profit")} AS p
        FROM {source} GROUP BY ALL
    )"""
