SELECT line_id, file_name, line_no, phrase_no, line_no || ':' || phrase || ':' || text AS report
FROM (SELECT line_id, min(phrase_no) AS phrase_no
      FROM feed_tokens JOIN watch_phrase_tokens USING (token)
      GROUP BY ALL)
JOIN watch_phrases USING (phrase_no)
JOIN read_json_lines USING (line_id)
