WITH RECURSIVE descent (department_key, status, path) AS (
    SELECT d.department_key, if(d.parent_id IS NULL, 'rooted', 'orphaned'), [d.department_key]
    FROM latest_department d ANTI JOIN latest_department parent ON parent.department_key = d.parent_id
    UNION ALL
    SELECT d.department_key, status, list_append(path, d.department_key)
    FROM descent JOIN latest_department d ON d.parent_id = descent.department_key
)
SELECT department_key, coalesce(status, 'looped') AS status, path[1] AS top_key,
       (len(path) - 1)::INT AS depth, path
FROM latest_department LEFT JOIN descent USING (department_key)
