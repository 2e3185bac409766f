-- Exact search: every query against every vector.
WITH vectors AS (
    SELECT DISTINCT vec_id, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), FALSE) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        list_dot_product(q.v, c.v)
            / (sqrt(list_dot_product(q.v, q.v)) * sqrt(list_dot_product(c.v, c.v))) AS score
    FROM vectors q
    JOIN vectors c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
