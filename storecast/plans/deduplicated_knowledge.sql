-- One knowledge document per group of copies, the smallest doc_id.
SELECT min(doc_id) AS doc_id, content, source, content_vector
FROM knowledge_docs
GROUP BY content, source, content_vector
