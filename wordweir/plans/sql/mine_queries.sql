SELECT rank_no, w1, w2, n, payload FROM ranked_pairs WHERE corpus = 'posts' AND rank_no <= 100
