WITH last_row AS (
    SELECT *, loaded_at >= TIMESTAMP '2024-03-15' AS is_incoming FROM person_row
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY person_key, is_incoming)
),
compared AS (
    SELECT person_key, s.row_id AS stored_row, i.row_id AS incoming_row, concat_ws(',',
        CASE WHEN s.department_id IS DISTINCT FROM i.department_id THEN 'department_id' END,
        CASE WHEN s.position_id IS DISTINCT FROM i.position_id THEN 'position_id' END,
        CASE WHEN s.name IS DISTINCT FROM i.name THEN 'name' END,
        CASE WHEN s.surname IS DISTINCT FROM i.surname THEN 'surname' END,
        CASE WHEN s.salary IS DISTINCT FROM i.salary THEN 'salary' END,
        CASE WHEN s.phone IS DISTINCT FROM i.phone THEN 'phone' END,
        CASE WHEN s.start_date IS DISTINCT FROM i.start_date THEN 'start_date' END,
        CASE WHEN s.end_date IS DISTINCT FROM i.end_date THEN 'end_date' END) AS differing
    FROM (SELECT * FROM last_row WHERE NOT is_incoming) s
    FULL JOIN (SELECT * FROM last_row WHERE is_incoming) i USING (person_key)
)
SELECT person_key,
       CASE WHEN stored_row IS NULL THEN 'new' WHEN incoming_row IS NULL THEN 'absent'
            WHEN differing <> '' THEN 'changed' ELSE 'same' END AS change_type,
       CASE WHEN change_type = 'changed' THEN differing END AS changed_columns
FROM compared
