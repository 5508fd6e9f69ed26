SELECT * FROM {{claimed_documents}} LEFT JOIN {{stream_document_filing}} USING (kind, order_digits)
