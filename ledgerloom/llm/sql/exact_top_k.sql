-- The 20 highest integer inner products of every twentieth embedding with all others.
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_inner_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors AS asking JOIN vectors AS other ON asking.vec_id != other.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
