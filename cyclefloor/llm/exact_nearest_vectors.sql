-- Brute force, by which the recall of the permutation index is measured.
SELECT
    query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank,
    vec_id, score
FROM (
    SELECT
        q.vec_id AS query_id, c.vec_id,
        list_cosine_similarity(q.embedding::DOUBLE[], c.embedding::DOUBLE[]) AS score
    FROM embeddings q JOIN embeddings c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
QUALIFY rank <= 5
