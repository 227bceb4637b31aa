SELECT DISTINCT line_id, file_name, unnest(regexp_extract_all(
    lower(text), '[\pL\pM\pN_]+(?:[.''’][\pL\pM\pN_]+)*')) AS token
FROM read_json_lines
