SELECT w1, w2, n, n_lines, n >= 5 AS is_frequent FROM pair_counts WHERE corpus = 'posts'
