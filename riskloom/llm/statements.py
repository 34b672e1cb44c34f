"""Reference DuckDB queries over an `embeddings` view, for validating search results on small datasets."""

_TOP_FIVE_SQL_TEMPLATE = """
WITH vectors AS (
    SELECT vec_id, {vector} AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding) AND {usable}
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM (
    SELECT query.vec_id AS query_id, candidate.vec_id, {score} AS score
    FROM vectors query JOIN vectors candidate ON query.vec_id <> candidate.vec_id
    WHERE query.vec_id % 50 = 0
)
QUALIFY rank <= 5
"""

HIGHEST_INNER_PRODUCTS_SQL = _TOP_FIVE_SQL_TEMPLATE.format(
    vector="list_transform(embedding, lambda x: floor(256 * x::DOUBLE))",
    usable="true",
    score="list_inner_product(query.vector, candidate.vector)::BIGINT",
)

NEAREST_NEIGHBOURS_SQL = _TOP_FIVE_SQL_TEMPLATE.format(
    vector="embedding::DOUBLE[]",
    usable="len(list_filter(embedding, lambda x: x <> 0)) > 0",
    score="list_cosine_similarity(query.vector, candidate.vector)",
)
