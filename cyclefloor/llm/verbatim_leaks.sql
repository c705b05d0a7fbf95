-- The documents that quote benchmark items letter for letter.
SELECT doc_id, count(*) AS n_items
FROM documents JOIN benchmark ON contains(documents.text, benchmark.text)
GROUP BY doc_id
