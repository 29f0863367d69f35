WITH attribute_value AS (
    SELECT cells[1] AS person_key, loaded_at, unnest(cells[2:]) AS new_value,
           unnest(['department_id', 'position_id', 'name', 'surname', 'salary', 'phone', 'start_date',
                   'end_date']) AS attribute
    FROM landed_cells WHERE entity = 'persons'
)
SELECT person_key, loaded_at AS changed_at, attribute, lag(new_value) OVER w AS old_value, new_value
FROM attribute_value
WINDOW w AS (PARTITION BY person_key, attribute ORDER BY loaded_at)
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
