-- Knowledge documents whose vector is valid and 64 wide.
SELECT doc_id, content, source, content_vector FROM knowledge_docs
WHERE content_vector IS NOT NULL AND len(content_vector) = 64 AND list_count(content_vector) = 64
  AND len(list_filter(content_vector, lambda x: isnan(x))) = 0
