SELECT sample_id,
       CASE WHEN moment IS NULL THEN 'bad'
            WHEN sample_id > min(sample_id) OVER (PARTITION BY trial_id, engine, sample_text)
                THEN 'repeat'
            ELSE 'ok' END AS status,
       moment AT TIME ZONE 'UTC' AS sampled_at,
       CASE WHEN moment IS NOT NULL THEN fields[2]::BIGINT END AS worker_no,
       CASE WHEN moment IS NOT NULL THEN fields[3]::BIGINT END AS n_handled
FROM (SELECT *, string_split(sample_text[2:-2], ', ') AS fields,
             CASE WHEN regexp_full_match(
                 sample_text, '\(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d:\d{3}, -?\d{1,10}, \d{1,10}\)')
             THEN try_strptime(fields[1], '%Y-%m-%d %H:%M:%S:%g') END AS moment
      FROM throughput_samples)
