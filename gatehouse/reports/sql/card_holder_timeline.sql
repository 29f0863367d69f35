WITH load_time AS (SELECT DISTINCT loaded_at AS moment FROM landed_cells),
card AS (SELECT passcard_key, min(loaded_at) AS first_loaded_at FROM passcard_row GROUP BY ALL),
state AS (
    SELECT card.passcard_key, moment, c.person_id, c.security_id, p.department_id, p.position_id,
           d.name AS department_name, d.building_id
    FROM card JOIN load_time ON moment >= first_loaded_at
    ASOF JOIN passcard_row c ON c.passcard_key = card.passcard_key AND moment >= c.loaded_at
    ASOF LEFT JOIN person_row p ON p.person_key = c.person_id AND moment >= p.loaded_at
    ASOF LEFT JOIN department_row d ON d.department_key = p.department_id AND moment >= d.loaded_at
),
change AS (
    SELECT *, [person_id, security_id::TEXT, department_id, position_id::TEXT, department_name, building_id::TEXT] AS cells
    FROM state
    QUALIFY cells IS DISTINCT FROM lag(cells) OVER (PARTITION BY passcard_key ORDER BY moment)
)
SELECT passcard_key, moment AS valid_from, lead(moment) OVER (PARTITION BY passcard_key ORDER BY moment) AS valid_to,
       person_id, security_id, department_id, position_id, department_name, building_id
FROM change
