SELECT DISTINCT phrase_no, unnest(regexp_extract_all(
    lower(phrase), '[\pL\pM\pN_]+(?:[.''’][\pL\pM\pN_]+)*')) AS token
FROM watch_phrases
