"""DuckDB reference queries for the :mod:`tillhouse.queries.classifiers` jobs that do not need a fitted model."""

from tillhouse.ml.features import CATEGORICAL_FEATURES
from tillhouse.queries.sql_terms import parse_csv_lines, parse_date
from tillhouse.schemas import SOURCE_COLUMNS

_LATIN_1_TEXT = "array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content), '..')], '')"
_NUMERIC_TYPES = {
    "row_id": "BIGINT",
    "sales": "DOUBLE",
    "quantity": "INTEGER",
    "discount": "DOUBLE",
    "profit": "DOUBLE",
}


def _fill_null(column: str) -> str:
    if column.endswith("_date"):
        return parse_date(column)
    return (
        f"coalesce({column}, 0)"
        if column in _NUMERIC_TYPES
        else f"coalesce({column}, 'Unknown')"
    )


_TYPED_FIELDS = ", ".join(
    f"try_cast(fields[{position}] AS {_NUMERIC_TYPES.get(name, 'VARCHAR')}) AS {name}"
    for position, name in enumerate(SOURCE_COLUMNS, start=1)
)
CLEAN_EXTRACT = f"""
    WITH records AS (
        SELECT DISTINCT {_TYPED_FIELDS}, fields[22] AS remarks
        FROM ({parse_csv_lines("extract_files", _LATIN_1_TEXT)}) WHERE line_no > 1
    )
    FROM (
        SELECT {", ".join(f"{_fill_null(name)} AS {name}" for name in SOURCE_COLUMNS)},
            CASE WHEN count(remarks) OVER () > 0 THEN {_fill_null("remarks")} END AS remarks
        FROM records
    )
    WHERE order_date IS NOT NULL AND ship_date IS NOT NULL"""

_CATEGORY_CODE_EXPRS = ", ".join(
    f"(dense_rank() OVER (ORDER BY coalesce({name}, 'Unknown')) - 1)::INT AS {name}_code"
    for name in CATEGORICAL_FEATURES
)
PROFIT_FEATURES = f"""
    SELECT row_id, coalesce(sales, 0) AS sales, coalesce(quantity, 0) AS quantity, coalesce(discount, 0) AS discount,
        {_CATEGORY_CODE_EXPRS}, ((profit > 0) IS TRUE)::INT AS profit_label
    FROM silver_lines WHERE row_id IS NOT NULL AND order_date IS NOT NULL AND ship_date IS NOT NULL"""

DISCOUNT_RULE_REPORT = """
    WITH scored AS (
        SELECT (coalesce(profit, 0) > 0)::INT AS label, (coalesce(discount, 0) <= 0.2)::INT AS prediction
        FROM silver_lines
    ),
    classes AS (
        SELECT class,
            coalesce((SELECT avg((label = class)::INT) FROM scored WHERE prediction = class), 0) AS p,
            coalesce((SELECT avg((prediction = class)::INT) FROM scored WHERE label = class), 0) AS r,
            (SELECT count(*) FROM scored WHERE label = class) AS n
        FROM (VALUES (0), (1)) AS known(class)
    ),
    scores AS (SELECT *, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f, n / greatest(sum(n) OVER (), 1) AS w FROM classes)
    SELECT *, (SELECT round(coalesce(avg((label = prediction)::INT), 0), 3) FROM scored) AS accuracy
    FROM (
        SELECT class::VARCHAR, p, r, f, n FROM scores
        UNION ALL SELECT 'macro', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM scores
        UNION ALL SELECT 'weighted', sum(w * p), sum(w * r), sum(w * f), sum(n)::BIGINT FROM scores
    ) AS entries(entry, "precision", recall, f1, support)"""
