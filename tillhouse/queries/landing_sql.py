"""DuckDB reference queries for :mod:`tillhouse.queries.landing`."""

from tillhouse.queries.silver_sql import deduplicate_lines
from tillhouse.queries.sql_terms import parse_csv_lines, monthly_mart
from tillhouse.schemas import LINE_VALUE_COLUMNS

_LINES = parse_csv_lines("landing_files", "decode(content)")

BRONZE_RECORDS = rf"""
    SELECT if(regexp_full_match(fields[1], '[+-]?\d+'), try_cast(fields[1] AS BIGINT), NULL) AS row_id,
        {", ".join(f"fields[{position}] AS {name}" for position, name in enumerate(LINE_VALUE_COLUMNS, start=2))}
    FROM ({_LINES}) WHERE line_no > 1"""

ROWS_PER_RUN = f"""
    WITH records AS (
        SELECT if(landed_at < TIMESTAMPTZ '2026-09-01 00:00:00+00', 1, 2) AS taken_in
        FROM ({_LINES}) JOIN landing_files USING (file_name) WHERE line_no > 1
    )
    SELECT run_no,
        (SELECT count(*) FROM records WHERE taken_in = run_no) AS rows_added,
        (SELECT count(*) FROM records WHERE taken_in <= run_no) AS rows_total
    FROM (VALUES (1), (2), (3)) AS runs(run_no)"""

_INFERRED_TYPE = r"""CASE
    WHEN bool_and(regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS INTEGER) IS NOT NULL) THEN 'int'
    WHEN bool_and(regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS BIGINT) IS NOT NULL) THEN 'bigint'
    WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
    WHEN bool_and(regexp_full_match(value, '\d{4}-\d\d-\d\d') AND try_cast(value AS DATE) IS NOT NULL) THEN 'date'
    ELSE 'string' END"""
COLUMN_TYPES = f"""
    WITH cells AS (
        SELECT file_name, line_no, unnest(fields) AS value, generate_subscripts(fields, 1)::INTEGER AS position
        FROM ({_LINES})
    ),
    filled AS (SELECT * FROM cells WHERE line_no > 1 AND value IS NOT NULL),
    per_file AS (SELECT file_name, position, {_INFERRED_TYPE} AS kind, count(*) AS n FROM filled GROUP BY 1, 2),
    per_folder AS (SELECT position, {_INFERRED_TYPE} AS kind FROM filled GROUP BY 1)
    SELECT file_name, position, translate(lower(trim(coalesce(value, ''))), ' -/', '___') AS column_name,
        coalesce(per_file.kind, 'string') AS file_type, coalesce(per_folder.kind, 'string') AS folder_type,
        coalesce(n, 0) AS filled
    FROM cells LEFT JOIN per_file USING (file_name, position) LEFT JOIN per_folder USING (position)
    WHERE line_no = 1"""

LANDING_FILE_SUMMARY = f"""
    WITH records AS (
        SELECT file_name, len(fields) - first(len(fields)) OVER (PARTITION BY file_name ORDER BY line_no) AS surplus
        FROM ({_LINES}) QUALIFY line_no > 1
    ),
    files AS (
        SELECT file_name, content, first(file_name) OVER (PARTITION BY content ORDER BY landed_at, file_name) AS origin
        FROM landing_files
    )
    SELECT file_name, if(octet_length(content) > 0 AND origin <> file_name, origin, NULL) AS resent_from,
        count(surplus) AS records,
        count(*) FILTER (surplus < 0) AS short_records, count(*) FILTER (surplus > 0) AS long_records
    FROM files LEFT JOIN records USING (file_name) GROUP BY ALL"""

LANDED_LINES = deduplicate_lines(
    f"(SELECT *, NULL::DATE AS load_date FROM ({BRONZE_RECORDS}))"
)
LANDED_MONTHLY_MART = monthly_mart(f"({LANDED_LINES})")
