-- Exact top-k documents per accepted search request by cosine similarity.
WITH req AS (
    SELECT query_id, coalesce(top_k, 3) AS k, CAST(query_vector AS DOUBLE[]) AS v
    FROM search_requests
    WHERE query IS NOT NULL AND coalesce(top_k, 3) BETWEEN 1 AND 10
      AND query_vector IS NOT NULL AND len(query_vector) = 64 AND list_count(query_vector) = 64
      AND len(list_filter(query_vector, lambda x: isnan(x))) = 0
      AND len(list_filter(query_vector, lambda x: x <> 0)) > 0
), docs AS (
    SELECT doc_id, CAST(content_vector AS DOUBLE[]) AS v
    FROM knowledge_docs
    WHERE content_vector IS NOT NULL AND len(content_vector) = 64 AND list_count(content_vector) = 64
      AND len(list_filter(content_vector, lambda x: isnan(x))) = 0
      AND len(list_filter(content_vector, lambda x: x <> 0)) > 0
), scored AS (
    SELECT r.query_id, r.k, d.doc_id,
           list_dot_product(r.v, d.v) / (sqrt(list_dot_product(r.v, r.v)) * sqrt(list_dot_product(d.v, d.v))) AS score
    FROM req r, docs d
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS rank FROM scored
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM ranked WHERE rank <= k
