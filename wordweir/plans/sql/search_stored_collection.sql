SELECT * FROM search_text_index
