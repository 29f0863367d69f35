WITH delivery AS (
    SELECT file_path, entity, list((line_no, line_text) ORDER BY line_no) AS content
    FROM inbox_line WHERE entity IS NOT NULL GROUP BY file_path, entity
),
compared AS (
    SELECT d.file_path, d.entity, min(earlier.file_path) AS resent_from
    FROM delivery d
    LEFT JOIN delivery earlier ON earlier.content = d.content AND earlier.file_path < d.file_path
    GROUP BY d.file_path, d.entity
)
SELECT file_path, entity, count(line_no) AS records, count(reason) AS bad_records,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
       count(DISTINCT cells[1]) FILTER (reason IS NULL) AS distinct_keys,
       CASE WHEN records = 0 THEN 'empty' WHEN bad_records > 0 THEN 'failed' ELSE 'loaded' END AS outcome,
       resent_from
FROM compared LEFT JOIN checked_record USING (file_path, entity)
GROUP BY file_path, entity, resent_from
