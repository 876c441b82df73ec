SELECT * FROM @flattened_documents
