"""Reference DuckDB SQL for some of the queries, written against views named after the tables."""

NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
    )
    SELECT
        query.vec_id AS query_id,
        row_number() OVER (PARTITION BY query.vec_id ORDER BY score DESC, other.vec_id)::INT
            AS rank,
        other.vec_id,
        score
    FROM vectors AS query
    JOIN vectors AS other ON other.vec_id != query.vec_id,
    LATERAL (SELECT list_inner_product(query.vector, other.vector)::BIGINT AS score)
    WHERE query.vec_id % 20 = 0
    QUALIFY rank <= 20
"""

URL_VERDICTS_SQL = """
    WITH rules(action, host, path) AS (
        VALUES
            ('block', 'net', '/'),
            ('allow', 'example.net', '/en/'),
            ('block', 'example.com', '/de/'),
            ('allow', 'org', '/fr/')
    ),
    located AS (
        SELECT
            page_id,
            translate(
                regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz'
            ) AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, rule, coalesce(action, 'allow') AS verdict
    FROM located
    LEFT JOIN LATERAL (
        SELECT rules.host || rules.path AS rule, action
        FROM rules
        WHERE ends_with('.' || located.host, '.' || rules.host)
            AND starts_with(located.path, rules.path)
        ORDER BY length(rule) DESC
        LIMIT 1
    ) ON true
"""
