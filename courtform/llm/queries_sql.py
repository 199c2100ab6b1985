"""DuckDB reference SQL that computes the expected results of corpus queries for the tests."""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_URL_PART_SQL = "regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', {})"
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UNNEST_TERMS_SQL = (
    f"unnest(regexp_extract_all({_LOWER.format('text')}, '{_TERM}')) AS term"
)

PAGE_VERDICTS = f"""
WITH rules(verdict, domain, prefix) AS (VALUES
    ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
    ('allow', 'com', '/fr/'), ('block', 'com', '/de/')),
addresses AS (
    SELECT row_number() OVER () AS line, page_id, {_LOWER.format(_URL_PART_SQL.format(1))} AS host,
        {_URL_PART_SQL.format(2)} AS path
    FROM pages)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses
LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY line ORDER BY length(domain || prefix) DESC) = 1
"""

BENCHMARK_MATCHES = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_UNNEST_TERMS_SQL} FROM documents)
    GROUP BY ALL),
sizes AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY ALL),
norms AS (SELECT doc_id, 25 + 75 * n * count(*) OVER () // sum(n) OVER () AS m FROM sizes),
weights AS (
    SELECT term,
        floor(1000 * ln((2 * (SELECT count(*) FROM sizes) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings GROUP BY term),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_UNNEST_TERMS_SQL} FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL)
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
