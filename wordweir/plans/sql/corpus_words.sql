SELECT text_id AS line_id, cleaned, words FROM mining_texts WHERE corpus = 'posts'
