-- DuckDB has no crc32; the tests supply zlib's.
SELECT doc_id, strlen(coalesce(text, '')) + 1 AS size, crc32(coalesce(text, '')) AS text_crc32
FROM documents
