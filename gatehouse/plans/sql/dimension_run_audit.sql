WITH landed (entity, loaded_at, key) AS (
    SELECT 'persons', loaded_at, person_key FROM person_landing
    UNION ALL SELECT 'departments', loaded_at, department_key FROM department_landing
    UNION ALL SELECT 'gates', loaded_at, gate_key::TEXT FROM gate_landing
    UNION ALL SELECT 'locations', loaded_at, location_key FROM location_landing
    UNION ALL SELECT 'passcards', loaded_at, passcard_key::TEXT FROM passcard_landing
),
row_counts AS (
    SELECT entity, timezone('UTC', loaded_at) AS loaded_at, count(*) AS rows_read,
           count(*) - count(key) AS keyless_rows, count(key) - count(DISTINCT key) AS superseded_rows
    FROM landed GROUP BY ALL
),
compared AS (
    SELECT *, lag(cells) OVER (PARTITION BY entity, cells[1] ORDER BY loaded_at) AS earlier FROM landed_cells
)
SELECT row_counts.*, count(cells) FILTER (earlier IS NULL) AS new_keys,
       count(earlier) FILTER (earlier IS DISTINCT FROM cells) AS changed_keys,
       count(earlier) FILTER (earlier IS NOT DISTINCT FROM cells) AS same_keys
FROM row_counts LEFT JOIN compared USING (entity, loaded_at)
GROUP BY ALL
