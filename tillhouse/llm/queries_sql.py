"""Brute-force DuckDB reference queries for testing the :mod:`tillhouse.llm.queries` jobs that SQL can express."""


def _connected_components_sql(nodes: str) -> str:
    """Build CTEs giving ``(id, n_links, smallest)`` for each id in ``nodes``. ``links (a, b)`` must be symmetric."""
    return f"""
    reach(id, other) AS (SELECT id, id FROM {nodes} UNION SELECT id, b FROM reach JOIN links ON other = a),
    components AS (
        SELECT id, (SELECT count(*) FROM links WHERE a = id) AS n_links, min(other) AS smallest FROM reach GROUP BY id
    )"""


COSINE_COMPONENTS = f"""
    WITH RECURSIVE vectors AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
    usable AS MATERIALIZED (
        FROM vectors
        WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
    ),
    links AS (
        SELECT one.id AS a, other.id AS b FROM usable AS one JOIN usable AS other USING (label)
        WHERE a <> b AND list_cosine_similarity(one.vector, other.vector) >= 0.98
    ),
    {_connected_components_sql("vectors")}
    SELECT id AS vec_id, n_links, smallest AS component_id, id = smallest AS kept FROM components"""

JACCARD_CLASSES = rf"""
    WITH RECURSIVE texts AS (
        SELECT doc_id AS id, regexp_extract_all(lower(text), '[^\s\pZ\x0B\x1C-\x1F\x85]+') AS words FROM documents
    ),
    shingles AS (
        SELECT DISTINCT id, unnest([words[n + 1 : n + 5] FOR n IN range(greatest(len(words) - 4, 1))]) AS shingle
        FROM texts WHERE len(words) > 0
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles),
    links AS (
        SELECT one.id AS a, other.id AS b FROM sized AS one JOIN sized AS other USING (shingle) WHERE a <> b
        GROUP BY a, b, one.size, other.size HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
    ),
    {_connected_components_sql("texts")}
    SELECT id AS doc_id, smallest AS class_id, n_links, id = smallest AS kept FROM components"""
