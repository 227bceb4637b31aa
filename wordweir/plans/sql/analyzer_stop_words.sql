SELECT word FROM stop_words WHERE list_name = 'analyzer'
