WITH token_sets AS (
    SELECT query_id, occur, array_to_string(list_sort(list(DISTINCT token)), ' ') AS token_set
    FROM compile_clauses
    GROUP BY query_id, occur, CASE WHEN occur = 'must' THEN clause_no END
    QUALIFY occur = min(occur) OVER (PARTITION BY query_id))
SELECT query_id, list_sort(list(DISTINCT token_set)) AS form FROM token_sets GROUP BY ALL
