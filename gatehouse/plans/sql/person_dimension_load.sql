WITH person AS (
    SELECT *, cells[1] AS person_key, cells[2] AS department_id,
           lag(cells[2]) OVER (PARTITION BY cells[1] ORDER BY effective_start_date) AS department_before
    FROM loaded_version WHERE entity = 'persons'
),
transfer AS (
    SELECT person_key, effective_start_date AS moved_at, department_before
    FROM person WHERE department_id IS DISTINCT FROM department_before
)
SELECT surrogate_key AS dm_person_id, p.person_key, department_id,
       t.department_before AS prev_department_id, d.since AS department_since,
       cells[3]::BIGINT AS position_id, cells[4] AS name, cells[5] AS surname,
       cells[6]::BIGINT AS salary, cells[7] AS phone,
       cells[8]::DATE AS start_date, replace(cells[8], '-', '')::INT AS start_date_id,
       cells[9]::DATE AS end_date, replace(cells[9], '-', '')::INT AS end_date_id,
       effective_start_date, effective_end_date, current_flag, hash_key
FROM person p
ASOF LEFT JOIN transfer t ON t.person_key = p.person_key AND t.moved_at <= p.effective_start_date
ASOF LEFT JOIN (SELECT * FROM landed_version WHERE entity = 'departments') d
    ON d.key = p.department_id AND d.since <= p.effective_start_date
