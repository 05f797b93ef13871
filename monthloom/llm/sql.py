"""DuckDB reference queries for testing the corpus operations that can be expressed in SQL."""

EXACT_COPIES = r"""
    SELECT doc_id, first_value(doc_id) OVER (copies ORDER BY chars DESC, doc_id) AS keep_id,
        count(*) OVER copies AS group_size, doc_id = keep_id AS kept, sha256(body) AS text_sha256
    FROM (
        SELECT doc_id, length(coalesce(text, '')) AS chars,
            regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body
        FROM documents)
    WINDOW copies AS (PARTITION BY body)"""

NEAREST_VECTORS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS terms
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
    scored AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.terms, v.terms)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id % 50 = 0 AND q.vec_id <> v.vec_id)
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT
        AS rank, vec_id, score
    FROM scored QUALIFY rank <= 5"""
