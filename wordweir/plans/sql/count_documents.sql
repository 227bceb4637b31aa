SELECT count(*) AS n_documents FROM text_lines
