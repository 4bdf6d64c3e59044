-- Top-3 catalog context lines of each accepted request with a usable vector.
WITH req AS (
    SELECT query_id, CAST(query_vector AS DOUBLE[]) AS v
    FROM search_requests
    WHERE query IS NOT NULL AND coalesce(top_k, 3) BETWEEN 1 AND 10
      AND query_vector IS NOT NULL AND len(query_vector) = 64 AND list_count(query_vector) = 64
      AND len(list_filter(query_vector, lambda x: isnan(x))) = 0
      AND len(list_filter(query_vector, lambda x: x <> 0)) > 0
), docs AS (
    SELECT doc_id, content, source, CAST(content_vector AS DOUBLE[]) AS v
    FROM knowledge_docs
    WHERE content_vector IS NOT NULL AND len(content_vector) = 64 AND list_count(content_vector) = 64
      AND len(list_filter(content_vector, lambda x: isnan(x))) = 0
      AND len(list_filter(content_vector, lambda x: x <> 0)) > 0
), scored AS (
    SELECT r.query_id, d.doc_id, d.content, d.source,
           list_dot_product(r.v, d.v) / (sqrt(list_dot_product(r.v, r.v)) * sqrt(list_dot_product(d.v, d.v))) AS score
    FROM req r, docs d
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS rank FROM scored
), lines AS (
    SELECT query_id,
           string_agg('- {"content": ' || to_json(content) || ', "source": ' || coalesce(to_json(source), 'null') || '}',
                      chr(10) ORDER BY rank) AS context
    FROM ranked WHERE rank <= 3 GROUP BY query_id
)
SELECT r.query_id, coalesce(l.context, '') AS context FROM req r LEFT JOIN lines l USING (query_id)
