SELECT *, CASE WHEN json_valid(content) THEN content::JSON END AS doc, $place FROM raw_documents
