SELECT *, CASE WHEN entity IS NOT NULL
               THEN row_number() OVER (PARTITION BY entity ORDER BY arrived_at, file_path)
          END AS queue_position
FROM (
    SELECT file_path, entity, min(arrived_at) AS arrived_at, count(*) FILTER (is_record) AS records
    FROM inbox_line GROUP BY file_path, entity
)
